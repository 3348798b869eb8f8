"""Boundary, NULL and tie cases of the row rules and the entity cleaners."""

import datetime as dt

from pyspark.sql import functions as F

from estatelake.functions import bucketize, map_closed, map_open, mismatch_flag, normalize_text
from estatelake.operators import cleaners
from estatelake.operators.rows import best_row_per_key, dedupe_by_key, keep_valid
from tests.builders import D, agents, customers, deal, deals, listings, properties


def test_commission_must_be_strictly_between_zero_and_price(spark):
    rows = [deal(transaction_id=f"T{i}", commission_amount=c) for i, c in enumerate([None, 0.0, 99.0, 100.0, 101.0])]
    out = cleaners.clean_deals(deals(spark, rows)).collect()
    assert [r.commission_amount for r in out] == [99.0]


def test_price_bands_use_exclusive_upper_bounds(spark):
    prices = [4_999_999.0, 5_000_000.0, 15_000_000.0, 30_000_000.0]
    rows = [deal(transaction_id=f"T{i}", deal_price=p, commission_amount=1.0) for i, p in enumerate(prices)]
    out = {r.deal_price: r.price_category for r in cleaners.clean_deals(deals(spark, rows)).collect()}
    assert [out[p] for p in prices] == ["low", "mid", "high", "luxury"]


def test_deal_status_and_payment_mode_and_city(spark):
    statuses = [" Complete ", "CANCELED", "pending", None]
    rows = [deal(transaction_id=f"T{i}", deal_status=s) for i, s in enumerate(statuses)]
    rows += [deal(transaction_id="T8", payment_mode=None, city=None),
             deal(transaction_id="T9", payment_mode=" ", city="Beta  ")]
    out = {r.transaction_id: r for r in cleaners.clean_deals(deals(spark, rows)).collect()}
    assert [out[f"T{i}"].deal_status for i in range(4)] == ["completed", "cancelled", "unknown", "unknown"]
    assert out["T8"].payment_mode == "unknown" and out["T8"].city is None
    # Only U+0020 is trimmed: a blank mode becomes empty, a trailing NBSP stays.
    assert out["T9"].payment_mode == "" and out["T9"].city == "beta "


def test_calendar_columns(spark):
    out = cleaners.clean_deals(deals(spark, [deal(deal_date=D(2021, 3, 9))])).collect()[0]
    assert (out.year_month, out.deal_year) == ("2021-03", 2021)


def test_dedupe_keeps_row_whose_other_columns_sort_first_null_first(spark):
    rows = [deal(customer_id="C2"), deal(customer_id=None), deal(customer_id="C1"),
            deal(transaction_id="T2", city="b"), deal(transaction_id="T2", city="B")]
    out = {r.transaction_id: r for r in cleaners.clean_deals(deals(spark, rows)).collect()}
    assert out["T1"].customer_id is None
    # Code-point order: 'B' (0x42) sorts before 'b' (0x62); the kept raw city is then cleaned.
    assert out["T2"].city == "b"


def test_invalid_copy_does_not_hide_a_valid_one(spark):
    rows = [deal(deal_price=-5.0, customer_id="A"), deal(deal_price=200.0, customer_id="Z")]
    out = cleaners.clean_deals(deals(spark, rows)).collect()
    assert [(r.deal_price, r.customer_id) for r in out] == [(200.0, "Z")]


def test_customers_income_bands_and_age_rule(spark):
    bands = [" N/A ", " ", "Upper", "lower_mid", "Affluent", None, "MIDDLE", "upper_mid", "NULL"]
    rows = [{"customer_id": f"C{i}", "age": 30, "income_band": b} for i, b in enumerate(bands)]
    rows += [{"customer_id": "K", "age": 0, "home_city": "x"}, {"customer_id": "K", "age": 30, "home_city": "y"},
             {"customer_id": "N", "age": None}, {"customer_id": None, "age": 40}]
    out = {r.customer_id: r for r in cleaners.clean_customers(customers(spark, rows)).collect()}
    assert [out[f"C{i}"].income_band for i in range(len(bands))] == [
        "unknown", "unknown", "high", "lower-mid", "affluent", "unknown", "mid", "upper-mid", "unknown"]
    assert out["K"].age == 30 and out["K"].home_city == "y"
    assert "N" not in out and None not in out
    assert out["C0"].segment == "unknown" and out["C0"].signup_year is None


def test_properties_rules_and_age(spark):
    rows = [{"property_id": "P0", "size_sqm": 0.0, "list_price": 1.0},
            {"property_id": "P1", "size_sqm": 50.0, "list_price": 5_000_000.0, "year_built": 2004},
            {"property_id": "P2", "size_sqm": 40.0, "list_price": 100.0, "year_built": None, "property_type": None}]
    out = {r.property_id: r for r in cleaners.clean_property_units(
        properties(spark, rows), F.lit(dt.date(2001, 6, 30))).collect()}
    assert "P0" not in out
    assert out["P1"].property_age == -3 and out["P1"].price_per_sqm == 100_000.0
    assert out["P1"].property_category == "mid"
    assert out["P2"].property_age is None and out["P2"].property_type == "unknown"


def test_agents_rating_and_bands(spark):
    ratings = [0.0, 5.0, 5.5, None, -1.0]
    rows = [{"agent_id": f"A{i}", "agent_rating": r} for i, r in enumerate(ratings)]
    exp = [2.9, 3.0, 8.0, None]
    rates = [0.0199, 0.02, 0.05, None]
    rows += [{"agent_id": f"E{i}", "agent_rating": 4.0, "experience_years": e, "base_commission_rate": r}
             for i, (e, r) in enumerate(zip(exp, rates))]
    out = {r.agent_id: r for r in cleaners.clean_agents(agents(spark, rows)).collect()}
    assert {"A0", "A1"} <= set(out) and not {"A2", "A3", "A4"} & set(out)
    assert [out[f"E{i}"].experience_level for i in range(4)] == ["junior", "mid", "senior", "senior"]
    assert [out[f"E{i}"].commission_category for i in range(4)] == ["low", "medium", "high", "high"]
    assert out["A0"].agent_city == "unknown"


def test_listings_keep_highest_price_then_smallest_id(spark):
    rows = [{"listing_id": "L1", "property_id": "P", "listed_price": 900.0, "days_on_market": -1},
            {"listing_id": "L3", "property_id": "P", "listed_price": 800.0, "days_on_market": 0},
            {"listing_id": "L2", "property_id": "P", "listed_price": 800.0, "days_on_market": 0,
             "listing_channel": " Open "},
            {"listing_id": "L9", "property_id": "Q", "listed_price": 5.0, "days_on_market": None},
            {"listing_id": None, "property_id": "R", "listed_price": 5.0, "days_on_market": 1}]
    out = cleaners.clean_listings(listings(spark, rows)).collect()
    assert [(r.property_id, r.listing_id, r.listing_channel) for r in out] == [("P", "L2", "open")]


def test_row_operators_on_plain_frames(spark):
    df = spark.createDataFrame([(1, "b", None), (1, "a", 3), (2, None, 1), (2, None, None)], "k int, s string, n int")
    assert sorted(tuple(r) for r in dedupe_by_key(df, ["k"]).collect()) == [(1, "a", 3), (2, None, None)]
    best = best_row_per_key(df, ["k"], [("n", False)]).collect()
    assert sorted(tuple(r) for r in best) == [(1, "a", 3), (2, None, 1)]
    assert keep_valid(df, [F.col("n") > 1]).count() == 1


def test_column_functions(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", None), (None, None)], "x string, y string")
    assert [r.f for r in df.select(mismatch_flag("x", "y").alias("f")).collect()] == [0, 1, 1, 1]
    vals = spark.createDataFrame([(" X ",), ("y",), (None,)], "v string")
    got = vals.select(map_closed(normalize_text("v"), {"ex": ["x"]}, "other").alias("c"),
                      map_open(normalize_text("v"), {"ex": ["x"]}).alias("o")).collect()
    assert [(r.c, r.o) for r in got] == [("ex", "ex"), ("other", "y"), ("other", None)]
    nums = spark.createDataFrame([(1.0,), (None,)], "v double")
    assert [r.b for r in nums.select(bucketize("v", [2.0], ["lo", "hi"]).alias("b")).collect()] == ["lo", "hi"]
