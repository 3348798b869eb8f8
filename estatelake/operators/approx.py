"""Approximate aggregates with stated error bounds, for cheap exploration at scale.

Both are mergeable sketches (HyperLogLog and Greenwald-Khanna), so they
aggregate partially on the map side like any other aggregate and a hot
group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits that choose a register of the distinct-count sketch: with 14, its standard error is 0.65%, and small counts are exact.
DISTINCT_BITS = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_city(fact: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Estimated number of distinct non-NULL buyers per deal city (orphan ids count)."""
    return fact.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)).cast("long").alias("approx_buyers"))


def approx_price_quantiles_by_type(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th-percentile deal price per property type, with the exact count.

    Each estimate is an actual deal price of its group.
    """
    q = F.percentile_approx("deal_price", [0.5, 0.9], accuracy)
    return (fact.groupBy("property_type")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("deals"))
            .select("property_type", F.col("q")[0].alias("p50_price"),
                    F.col("q")[1].alias("p90_price"), "deals"))
