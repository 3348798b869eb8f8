"""Market trends, price index and buyer activity against plain Python on small tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from estatelake.operators.comparables import candidate_pairs, comparable_sales
from estatelake.operators.engagement import deal_lead_attribution, properties_with_shared_buyers
from estatelake.operators.markets import monthly_trend_anomalies, repeat_sales_price_index, time_to_sale_curves
from estatelake.schemas import INTERACTIONS
from tests.builders import D, deal, deals, frame, listings


def test_price_index_equals_least_squares_over_all_pairs(spark):
    pick = random.Random(1)
    rows = [{"transaction_id": f"T{i:04}", "property_id": pick.choice(["hot", *(f"P{j}" for j in range(25)), None]),
             "deal_date": D(2020, 1, 1) + dt.timedelta(days=pick.randrange(900)), "deal_price": float(pick.randint(50, 150))}
            for i in range(160)]
    rows += [{"transaction_id": f"U{i}", "property_id": "apart", "deal_date": D(2030, 1 + 6 * i, 1), "deal_price": 7.0} for i in (0, 1)]
    city = {row["property_id"]: "rome" if row["property_id"] in ("hot", "apart") or row["property_id"] < "P2" else None
            for row in rows if row["property_id"]}
    sales, pairs = {}, {}
    for row in sorted((r for r in rows if r["property_id"]), key=lambda r: (r["deal_date"], r["transaction_id"])):
        sales.setdefault(row["property_id"], []).append(
            (f"{row['deal_date'].year}-Q{(row['deal_date'].month + 2) // 3}", row["deal_price"]))
    for key, own in sales.items():
        pairs.setdefault(city[key], []).extend((a, b, math.log(q / p)) for (a, p), (b, q) in zip(own, own[1:]) if a != b)
    want = {}
    for name, own in pairs.items():
        quarters = sorted({q for a, b, _ in own for q in (a, b)})
        linked = {quarters[0]}
        for _ in quarters:
            linked |= {q for a, b, _ in own if {a, b} & linked for q in (a, b)}
        free = [q for q in quarters if q in linked][1:]
        used = [pair for pair in own if pair[0] in linked]
        system = np.array([[(b == q) - (a == q) for q in free] for a, b, _ in used], float)
        level = dict(zip(free, np.linalg.lstsq(system, [r for *_, r in used], rcond=None)[0])) | {quarters[0]: 0}
        for q in quarters:
            want[name, q] = sum(q in pair for pair in own), 100 * math.exp(level[q]) if q in level else None
    properties = spark.createDataFrame([(k, v) for k, v in city.items() if v], "property_id string, city string")
    found = repeat_sales_price_index(deals(spark, [deal(**row) for row in rows]), properties).collect()
    assert {(r.property_city, r.quarter): (r.pairs, r.price_index and pytest.approx(r.price_index)) for r in found} == want
    assert want["rome", "2030-Q1"] == (1, None)


def test_any_change_after_equal_months_breaks_the_trend(spark):
    price = 1234567.1
    rows = [deal(transaction_id=f"T{m}", city="even", deal_date=D(2020 + m // 12, 1 + m % 12, 3), deal_price=price) for m in range(13)]
    rows += [deal(transaction_id="X", city="even", deal_date=D(2021, 2, 1), deal_price=price + 1),
             deal(transaction_id="Y", city=None, deal_date=D(2021, 4, 1))]
    found = {(r.city, r.year_month): r for r in monthly_trend_anomalies(deals(spark, rows)).collect()}
    assert len(found) == 32 and found["even", "2020-12"].expected_deals is None
    breaks = {key: (r.deals_anomaly, r.revenue_anomaly) for key, r in found.items() if r.deals_anomaly or r.revenue_anomaly}
    assert breaks == {("even", "2021-02"): (False, True), ("even", "2021-03"): (True, True),
                      ("even", "2021-04"): (True, True), (None, "2021-04"): (True, True)}


def test_touches_at_the_edges_of_the_time_before_a_deal(spark):
    midnight = dt.datetime(2022, 6, 1)
    times = {"b": midnight - dt.timedelta(days=10), "a": midnight - dt.timedelta(days=10), "early": midnight - dt.timedelta(days=10, seconds=1),
             "same-day": midnight, "last": midnight - dt.timedelta(seconds=1)}
    events = [{"interaction_id": key, "customer_id": "C1", "interaction_type": f" {key.upper()} ", "interaction_time": at, "received_at": at}
              for key, at in times.items()]
    events += [events[0], {**events[1], "interaction_id": "nobody", "customer_id": None}]
    sold = [deal(deal_date=D(2022, 6, 1)), deal(transaction_id="T2", customer_id=None), deal(transaction_id="T3", deal_date=D(2022, 5, 22))]
    found = {r.transaction_id: tuple(r)[3:] for r in deal_lead_attribution(deals(spark, sold), frame(spark, INTERACTIONS, events), 10).collect()}
    assert found == {"T1": (3, "a", "last", times["last"]), "T2": (0, None, None, None),
                     "T3": (1, "early", "early", times["early"])}


def test_unsold_listings_count_as_not_sold_yet(spark):
    rows = [(1, 1), (2, None), (3, 1), (3, 0), (4, 1), (9, 0)]
    offers = listings(spark, [{"listing_id": f"L{i}", "property_id": "P", "listed_price": 5.0, "days_on_market": day, "sold_flag": sold}
                              for i, (day, sold) in enumerate([*rows, (-1, 1)])])
    found = time_to_sale_curves(offers, spark.createDataFrame([("P", "flat")], "property_id string, property_type string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("flat", 1, 6, 1, pytest.approx(5 / 6), 4), ("flat", 3, 4, 1, pytest.approx(5 / 8), 4), ("flat", 4, 2, 1, pytest.approx(5 / 16), 4)]


def test_a_very_active_buyers_properties_are_paired_in_chunks(spark):
    seen = [("busy", f"P{i:02}") for i in range(40)] + [("calm", "P03"), ("calm", "P01"), ("calm", "P01"), (None, "P01"), ("calm", None)]
    events = frame(spark, INTERACTIONS, [{"interaction_time": dt.datetime(2020, 1, 1), "received_at": dt.datetime(2020, 1, 1), "interaction_id": f"I{i}", "customer_id": c, "property_id": p} for i, (c, p) in enumerate(seen)])
    found = {(r.property_a, r.property_b): (r.shared_buyers, r.similarity) for r in properties_with_shared_buyers(events, chunk=7).collect()}
    assert len(found) == 40 * 39 // 2 and found["P01", "P03"] == (2, 1.0) and found["P00", "P01"] == (1, 0.5)


def test_comparables_where_most_properties_are_alike(spark):
    pick = random.Random(2)
    rows = [(f"P{i:03}", "flat", "rome", *((50.0, 900.0, 1990) if i % 3 else (pick.uniform(20, 400), pick.uniform(100, 9000), pick.choice([None, 1950, 2001]))))
            for i in range(240)] + [("Q1", "villa", "rome", 9.0, 9.0, None)]
    sold = [deal(transaction_id=f"T{i}", property_id=row[0], deal_price=100.0 + i) for i, row in enumerate(rows) if i % 4]

    def distance(s, c):
        return abs(c[3] - s[3]) / s[3] + abs(c[4] - s[4]) / s[4] + (abs(c[5] - s[5]) / 20 if c[5] and s[5] else 1)

    want = {}
    for s in rows:
        nearest = sorted((distance(s, c), c[0]) for i, c in enumerate(rows) if i % 4 and c[0] != s[0] and c[1] == s[1])[:5]
        want |= {(s[0], rank): (other, pytest.approx(far)) for rank, (far, other) in enumerate(nearest, 1)}
    properties = spark.createDataFrame(rows, "property_id string, property_type string, city string, size_sqm double, list_price double, year_built int")
    found = comparable_sales(properties, deals(spark, sold)).collect()
    assert {(r.property_id, r.comparable_rank): (r.comparable_id, r.distance) for r in found} == want


def test_comparables_in_a_large_market_need_few_pairs(spark):
    pick = random.Random(5)
    # Made-up properties: most differ, some have no year, some are far off in size or price.
    rows = [(f"P{i:04}", "flat", "rome", pick.lognormvariate(4.6, 0.5) * pick.choice([1] * 99 + [20]),
             pick.lognormvariate(16, 0.8) * pick.choice([1] * 99 + [0.001]), pick.choice([None, *range(1950, 2025)]),
             pick.choice([1e6, 2e6, None])) for i in range(3000)]
    names = "property_id string, property_type string, city string, size_sqm double, list_price double, year_built int"
    properties = spark.createDataFrame(rows, names + ", sale_price double")
    assert candidate_pairs(properties, 5).count() < 300 * len(rows)

    sold = [r for r in rows if r[6]]
    found = comparable_sales(properties.drop("sale_price"), deals(spark, [
        deal(transaction_id=r[0], property_id=r[0], deal_price=r[6]) for r in sold])).collect()
    got = {(r.property_id, r.comparable_rank): r.comparable_id for r in found}
    assert len(got) == len(found) == 5 * len(rows)

    def distance(s, c):
        years = 1.0 if s[5] is None or c[5] is None else abs(c[5] - s[5]) / 20.0
        return abs(c[3] - s[3]) / s[3] + abs(c[4] - s[4]) / s[4] + years

    odd = [r for r in rows if r[5] is None or r[3] > 1500 or r[4] < 1e5]
    for s in [*odd, *rows[::20]]:
        want = sorted((distance(s, c), c[0]) for c in sold if c[0] != s[0])[:5]
        assert [got[s[0], n + 1] for n in range(5)] == [c for _, c in want]


def test_comparables_next_to_an_infinite_price(spark):
    rows = [(f"P{i}", "flat", "rome", 50.0, price, 1990) for i, price in enumerate([100.0, 110.0, 130.0, math.inf])]
    properties = spark.createDataFrame(
        rows, "property_id string, property_type string, city string, size_sqm double, list_price double, year_built int")
    found = comparable_sales(properties, deals(spark, [deal(transaction_id=r[0], property_id=r[0]) for r in rows])).collect()
    assert {(r.property_id, r.comparable_rank): r.comparable_id for r in found if r.property_id == "P0"} == {
        ("P0", 1): "P1", ("P0", 2): "P2", ("P0", 3): "P3"}
    assert len(found) == 12
