"""Rows that are moved in a short form, or not at all, come out as they were."""

from estatelake.operators import cleaners
from estatelake.operators.fact import build_fact, fact_from_raw
from estatelake.operators.rows import dedupe_by_key, dedupe_few_copies
from estatelake.operators.texts import few_values, restore, shorten
from estatelake.sources.inputs import RawInputs
from tests.builders import agents, customers, deal, deals, listings, properties


def test_texts_survive_as_one_number(spark):
    rows = [(1, "b", None, "x1"), (2, None, None, "x2"), (3, "", None, "x3"), (4, "a", None, "x1"), (5, "é", None, None)]
    df = spark.createDataFrame(rows, "id int, city string, none string, many string")
    values = few_values(df, ["city", "none", "many"], most=4)
    assert values == {"city": ["", "a", "b", "é"], "many": ["x1", "x2", "x3"]}
    assert few_values(df, ["city", "many"], most=3) == {"many": ["x1", "x2", "x3"]}
    short = shorten(df, values, "texts")
    assert short.dtypes == [("id", "int"), ("none", "string"), ("texts", "bigint")]
    back = restore(short, values, "texts", df.columns).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == rows
    # NULL must still be told from a text after a further step.
    assert {r[0] for r in back.groupBy("city").count().collect()} == {None, "", "a", "b", "é"}


def test_fact_moves_no_text_that_it_can_shorten(spark):
    raw = RawInputs(deals(spark, [deal(), deal(transaction_id="T2", city=None, customer_id=None, property_id="none")]),
                    customers(spark, [{"customer_id": "C1", "age": 30, "home_city": "Alpha"}]),
                    properties(spark, [{"property_id": "P1", "size_sqm": 10.0, "list_price": 5.0, "city": "Alpha"}]),
                    agents(spark, [{"agent_id": "A1", "agent_rating": 3.0}]), listings(spark, []))
    moved = []
    fact = build_fact(cleaners.clean_deals(raw.deals), cleaners.clean_customers(raw.customers), cleaners.clean_property_units(raw.property_units),
                      cleaners.clean_agents(raw.agents), cleaners.clean_listings(raw.listings),
                      arrange=lambda df: moved.append(df.columns) or df,
                      values={"city": ["alpha"], "property_city": ["alpha"], "home_city": ["alpha"]})
    assert not {"city", "property_city", "home_city"} & set(moved[0])
    assert sorted(map(str, fact.collect())) == sorted(map(str, fact_from_raw(raw).collect()))


def test_only_rows_of_repeated_keys_are_compared(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5), ("c", None), ("c", 0), ("d", 7), (None, 3), (None, 2)], "id string, n int")
    expected = sorted(map(str, dedupe_by_key(df, ["id"]).collect()))
    for most in (100, 1):
        assert sorted(map(str, dedupe_few_copies(df, "id", most).collect())) == expected
