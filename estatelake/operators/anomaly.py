"""Deal anomaly flags: prices and commissions far from those of comparable deals.

Comparable deals for a price are the deals of the same property type in
the same deal city; a price is scored by the z-score of its logarithm in
that group (prices are multiplicative, so the log scale keeps a villa
and a studio comparable within their own groups).  Comparable deals for
a commission are the other deals of the same agent, scored by the
z-score of the commission-to-price ratio.  A small group says little about
what is usual, so every group's mean and variance are blended with those
of the other deals around it (of the property type, and these with all
further deals; for an agent, the deals of all other agents), which count
as much as ``wider_weight`` deals, or as many as there are.
One more deal so never changes the yardstick abruptly.  Only where nothing
varies is there no score and no flag.

The group statistics are mergeable aggregates (count, mean, variance) computed for all groupings in one pass with grouping sets,
then joined back to the deals.  The statistics table holds one row per
group; it is broadcast only after its size has been checked, so a hot
group (an agent with a tenth of all deals) never concentrates the fact
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.sizing import broadcast_if_bounded, materialize

MAX_BROADCAST_GROUPS = 1_000_000


def _statistics(value: str) -> F.Column:
    return F.struct(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("variance"))


def _without(whole: str, part: str) -> F.Column:
    """The statistics of the deals of ``whole`` that are not in ``part``."""
    n, own = F.col(f"{whole}.n") - F.col(f"{part}.n"), F.coalesce(f"{part}.n", F.lit(0))
    own_mean, own_variance = (F.coalesce(f"{part}.{c}", F.lit(0.0)) for c in ("mean", "variance"))
    mean = F.try_divide(F.col(f"{whole}.n") * F.col(f"{whole}.mean") - own * own_mean, n)
    squares = (F.col(f"{whole}.n") * F.col(f"{whole}.variance") - own * own_variance
               - F.try_divide(own * n, f"{whole}.n") * (own_mean - mean) ** 2)
    return F.struct(n.alias("n"), mean.alias("mean"), F.greatest(F.try_divide(squares, n), F.lit(0.0)).alias("variance"))


def _blended(own: str, wider: str, weight: float) -> F.Column:
    """The statistics of the group's deals together with ``weight`` deals spread like the wider group's, or as many as it has."""
    n, mean, wider_mean = F.col(f"{own}.n"), F.coalesce(f"{own}.mean", f"{wider}.mean"), F.coalesce(f"{wider}.mean", f"{own}.mean")
    share = F.try_divide(n, n + F.least(F.col(f"{wider}.n"), F.lit(weight)))
    within = (share * F.coalesce(f"{own}.variance", F.lit(0.0)) + (1 - share) * F.coalesce(f"{wider}.variance", F.lit(0.0)))
    return F.struct((n + F.col(f"{wider}.n")).alias("n"), (share * mean + (1 - share) * wider_mean).alias("mean"),
                    (within + share * (1 - share) * (mean - wider_mean) ** 2).alias("variance"))


def _zscore(value: str, group: str) -> F.Column:
    return F.when(F.col(f"{group}.variance") > 0,
                  (F.col(value) - F.col(f"{group}.mean")) / F.sqrt(f"{group}.variance"))


def deal_anomalies(fact: DataFrame, threshold: float = 3.0, wider_weight: float = 20.0) -> DataFrame:
    """Every fact deal with its price and commission z-scores and anomaly flags."""
    base = fact.select(
        "transaction_id", "agent_id", "property_type", "city", "deal_date", "deal_price",
        "commission_amount",
        F.log(F.when(F.col("deal_price") > 0, F.col("deal_price"))).alias("log_price"),
        F.try_divide(F.col("commission_amount"), F.col("deal_price")).alias("commission_ratio"),
    )
    price_keys, agent_keys = ["property_type", "city"], ["agent_id"]
    # All groupings in one aggregate pass over the deals (grouping sets), stored once.
    stats = materialize(base.groupingSets([price_keys, price_keys[:1], agent_keys, []], *price_keys, *agent_keys).agg(
        F.grouping_id().alias("gid"), _statistics("log_price").alias("price"),
        _statistics("commission_ratio").alias("commission")))
    city_gid, type_gid, agent_gid, all_gid = 1, 3, 6, 7  # grouping_id bits mark the columns left out of each set

    def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        right = right.withColumnsRenamed({k: f"__stat_{k}" for k in keys})
        cond = None
        for k in keys:
            eq = F.col(k).eqNullSafe(F.col(f"__stat_{k}"))
            cond = eq if cond is None else cond & eq
        return left.join(right, cond, "left").drop(*[f"__stat_{k}" for k in keys])

    overall = F.broadcast(stats.filter(F.col("gid") == all_gid).select(
        F.col("price").alias("all_price"), F.col("commission").alias("all_commission")))
    by_type = stats.filter(F.col("gid") == type_gid).select("property_type", F.col("price").alias("type_price"))
    price_stats = (null_safe_join(stats.filter(F.col("gid") == city_gid), by_type, ["property_type"]).crossJoin(overall)
                   .withColumns({"same_type": _without("type_price", "price"), "others": _without("all_price", "type_price")})
                   .withColumn("wider", _blended("same_type", "others", wider_weight))
                   .select(*price_keys, _blended("price", "wider", wider_weight).alias("price")))
    agent_stats = (stats.filter(F.col("gid") == agent_gid).crossJoin(overall)
                   .withColumn("others", _without("all_commission", "commission"))
                   .select(*agent_keys, _blended("commission", "others", wider_weight).alias("commission")))
    price_stats, agent_stats = (broadcast_if_bounded(s, MAX_BROADCAST_GROUPS) for s in (price_stats, agent_stats))

    scored = null_safe_join(null_safe_join(base, price_stats, price_keys), agent_stats, agent_keys)
    scored = scored.withColumns({"price_zscore": _zscore("log_price", "price"),
                                 "commission_zscore": _zscore("commission_ratio", "commission")})

    def flag(c: str) -> F.Column:
        return F.coalesce(F.abs(F.col(c)) > F.lit(threshold), F.lit(False))

    return scored.select(
        "transaction_id", "agent_id", "property_type", "city", "deal_date", "deal_price",
        "commission_amount", "commission_ratio", "price_zscore", "commission_zscore",
        flag("price_zscore").alias("price_anomaly"),
        flag("commission_zscore").alias("commission_anomaly"),
        (flag("price_zscore") | flag("commission_zscore")).alias("is_anomaly"),
    )
