"""Approximate aggregates stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from estatelake.operators import approx
from estatelake.plans.common import fact_from_folder
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, scale):
    fact = fact_from_folder(spark, data_dir(scale))
    exact = {r.city: r.n for r in fact.groupBy("city").agg(F.countDistinct("customer_id").alias("n")).collect()}
    est = {r.city: r.approx_buyers for r in approx.approx_distinct_buyers_by_city(fact).collect()}
    assert est.keys() == exact.keys()
    for city, n in exact.items():
        assert (est[city] == 0) if n == 0 else abs(est[city] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_group_values_within_one_percent_of_rank(spark, scale):
    fact = fact_from_folder(spark, data_dir(scale))
    prices = {}
    for r in fact.select("property_type", "deal_price").collect():
        prices.setdefault(r.property_type, []).append(r.deal_price)
    for r in approx.approx_price_quantiles_by_type(fact).collect():
        values = sorted(prices[r.property_type])
        assert r.deals == len(values)
        for q, got in ((0.5, r.p50_price), (0.9, r.p90_price)):
            assert got in values
            lo = sum(v < got for v in values) / len(values)
            hi = sum(v <= got for v in values) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01


def test_thousands_of_small_cities_stay_within_the_bound(spark):
    fact = spark.range(60_000).select(F.pmod("id", F.lit(4000)).alias("city"), F.col("id").cast("string").alias("customer_id"))
    estimates = approx.approx_distinct_buyers_by_city(fact)
    assert estimates.where("abs(approx_buyers - 15) > 0.75").count() == 0 and estimates.count() == 4000
