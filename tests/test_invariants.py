"""Property tests: the cleaners against a brute-force Python version, and KPI invariants."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estatelake.operators import cleaners, kpis
from estatelake.operators.fact import build_fact
from estatelake.schemas import AGENTS, CUSTOMERS, LISTINGS, PROPERTY_UNITS
from tests.builders import deals, frame

ids = st.sampled_from(["T1", "T2", "T3", None])
texts = st.sampled_from([None, "", " ", "Alpha", " alpha ", "ALPHA ", "Beta", "ü"])
statuses = st.sampled_from([None, "Completed", " complete ", "CANCELLED", "canceled", "Pending", "On Hold"])
money = st.sampled_from([None, -1.0, 0.0, 1.0, 5.0, 4_999_999.0, 5_000_000.0, 40_000_000.0])
dates = st.sampled_from([None, dt.date(2020, 1, 31), dt.date(2020, 2, 1), dt.date(2031, 12, 31)])
deal_rows = st.lists(st.fixed_dictionaries({
    "transaction_id": ids, "customer_id": st.sampled_from([None, "C1", "C2"]),
    "property_id": st.sampled_from([None, "P1"]), "agent_id": st.sampled_from([None, "A1", "A2"]),
    "city": texts, "deal_date": dates, "deal_price": money, "commission_amount": money,
    "payment_mode": texts, "deal_status": statuses,
}), min_size=0, max_size=12)

COLUMNS = ["transaction_id", "customer_id", "property_id", "agent_id", "city", "deal_date",
           "deal_price", "commission_amount", "payment_mode", "deal_status"]


def _norm(s):
    return None if s is None else s.strip(" ").lower()


def brute_force_clean_deals(rows):
    """Straight-line statement of the deal rules, independent of the Spark code."""
    valid = [r for r in rows if r["transaction_id"] is not None and r["deal_date"] is not None
             and r["deal_price"] is not None and r["deal_price"] > 0
             and r["commission_amount"] is not None and 0 < r["commission_amount"] < r["deal_price"]]
    kept = {}
    for r in valid:
        key = tuple((0,) if r[c] is None else (1, r[c]) for c in COLUMNS[1:])
        if r["transaction_id"] not in kept or key < kept[r["transaction_id"]][0]:
            kept[r["transaction_id"]] = (key, r)
    out = []
    for _, r in kept.values():
        status = _norm(r["deal_status"])
        status = ("completed" if status in ("completed", "complete")
                  else "cancelled" if status in ("cancelled", "canceled") else "unknown")
        p = r["deal_price"]
        band = "low" if p < 5e6 else "mid" if p < 15e6 else "high" if p < 30e6 else "luxury"
        out.append((r["transaction_id"], r["customer_id"], r["property_id"], r["agent_id"], _norm(r["city"]),
                    r["deal_date"], p, r["commission_amount"], _norm(r["payment_mode"] if r["payment_mode"] is not None else "unknown"),
                    status, r["deal_date"].strftime("%Y-%m"), r["deal_date"].year, band))
    return sorted(out, key=repr)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=deal_rows)
def test_clean_deals_matches_brute_force(spark, rows):
    got = sorted((tuple(r) for r in cleaners.clean_deals(deals(spark, rows)).collect()), key=repr)
    assert got == brute_force_clean_deals(rows)


@SETTINGS
@given(rows=deal_rows)
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = deals(spark, rows)
    one = cleaners.clean_deals(df.coalesce(1))
    many = cleaners.clean_deals(df.repartition(5))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


@SETTINGS
@given(rows=deal_rows)
def test_kpi_totals_agree_with_the_deals(spark, rows):
    fact = build_fact(
        cleaners.clean_deals(deals(spark, rows)),
        cleaners.clean_customers(frame(spark, CUSTOMERS, [])),
        cleaners.clean_property_units(frame(spark, PROPERTY_UNITS, [])),
        cleaners.clean_agents(frame(spark, AGENTS, [])),
        cleaners.clean_listings(frame(spark, LISTINGS, [])))

    row = kpis.kpi_consistency_checks(fact).collect()[0]
    assert row.consistent is True
    assert row.fact_rows == len(brute_force_clean_deals(rows))
