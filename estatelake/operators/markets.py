"""How markets move: trends and their breaks, prices of the same property over time, and time to sale.

Everything is first summed per calendar unit (a month, a quarter, a number of days on the market)
with aggregates that combine before the shuffle.  Windows and solvers then see only these sums,
whose number the calendar bounds, so a city or property with a third of all rows costs no more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.operators.cleaners import listing_rules
from estatelake.operators.rows import dedupe_by_key, keep_valid

#: Differences below this share of the values compared are rounding errors.
ROUNDING = 1e-12


def _breaks_trend(value: str, mean: Column, deviation: Column, times: float) -> Column:
    limit = times * deviation
    return F.coalesce(F.abs(F.col(value) - mean) > limit + ROUNDING * (F.abs(mean) + limit), F.lit(False))


def monthly_trend_anomalies(deals: DataFrame, months: int = 12, times: float = 3.0) -> DataFrame:
    """Per deal city and month, whether deals or revenue break with the city's preceding months.

    ``deals`` are clean deals.  Every city has a row for every month between the first and the last deal of all,
    with zeros where it had none.  Expected are the means over the ``months`` months before; a break is a difference
    of more than ``times`` their sample standard deviation.  The first ``months`` months have nothing to compare with.
    """
    month = F.trunc("deal_date", "month").alias("month")
    sums = deals.groupBy("city", month).agg(F.count("*").alias("deals"), F.sum("deal_price").alias("revenue"))
    span = sums.agg(F.min("month").alias("first"), F.max("month").alias("last"))  # a single row
    every = (sums.select("city").distinct().crossJoin(F.broadcast(span))
             .select(F.col("city").alias("c"), "first", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("m")))
    filled = every.join(sums, F.col("c").eqNullSafe(F.col("city")) & (F.col("m") == F.col("month")), "left").select(
        F.col("c").alias("city"), "m", "first", F.coalesce("deals", F.lit(0)).alias("deals"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    before = Window.partitionBy("city").orderBy("m").rowsBetween(-months, -1)
    full = F.months_between("m", "first") >= months

    def known(statistic: Column) -> Column:
        return F.when(full, statistic.over(before))

    return filled.select(
        "city", F.date_format("m", "yyyy-MM").alias("year_month"), "deals", "revenue",
        known(F.avg("deals")).alias("expected_deals"), known(F.avg("revenue")).alias("expected_revenue"),
        _breaks_trend("deals", known(F.avg("deals")), known(F.stddev_samp("deals")), times).alias("deals_anomaly"),
        _breaks_trend("revenue", known(F.avg("revenue")), known(F.stddev_samp("revenue")), times).alias("revenue_anomaly"))


def solve_index(pairs: pd.DataFrame) -> pd.DataFrame:
    """The index of one city's quarters from its summed pairs (``earlier``, ``later``, ``n``, ``log_ratio``).

    The squares are least where the graph's Laplacian times the levels gives each quarter's sum of
    ratios.  It is solved on the quarters linked to the first one, whose level is 0; others get None.
    """
    quarters, at = np.unique(pairs[["earlier", "later"]].to_numpy(str), return_inverse=True)
    i, j = at.reshape(-1, 2).T
    n = pairs["n"].to_numpy(float)
    laplacian, right = np.zeros((len(quarters),) * 2), np.zeros(len(quarters))
    np.add.at(laplacian, (i, i), n)
    np.add.at(laplacian, (j, j), n)
    touching = laplacian.diagonal().astype(int)
    np.add.at(laplacian, (i, j), -n)
    np.add.at(laplacian, (j, i), -n)
    np.add.at(right, j, pairs["log_ratio"])
    np.add.at(right, i, -pairs["log_ratio"])
    linked = np.arange(len(quarters)) == 0
    while (more := linked | (laplacian[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = more
    levels = np.full(len(quarters), np.nan)
    levels[0], others = 0, np.flatnonzero(linked)[1:]
    levels[others] = np.linalg.solve(laplacian[np.ix_(others, others)], right[others])
    return pd.DataFrame({"quarter": quarters, "pairs": touching, "price_index": 100 * np.exp(levels)})


def repeat_sales_price_index(deals: DataFrame, properties: DataFrame) -> DataFrame:
    """Quarterly price index per property city from successive sales of the same property.

    ``deals`` and ``properties`` are clean.  A pair is a sale and the property's next one in a later quarter, so
    only a property's first and last sale of each quarter matter.  The index starts at 100 in the first quarter that
    has a pair; quarters that no chain of pairs links to it get NULL.  Deals on unknown properties form the NULL city.
    """
    sale = F.struct("deal_date", "transaction_id", "deal_price")
    quarter = F.concat_ws("-Q", F.year("deal_date"), F.quarter("deal_date")).alias("later")
    per_quarter = (deals.where(F.col("property_id").isNotNull()).groupBy("property_id", quarter)
                   .agg(F.min(sale).alias("first"), F.max(sale).alias("last")))
    by_date = Window.partitionBy("property_id").orderBy("first.deal_date")
    pairs = per_quarter.select("property_id", "later", F.lag("later").over(by_date).alias("earlier"),
                               F.log(F.col("first.deal_price") / F.lag("last.deal_price").over(by_date)).alias("log_ratio"))
    sums = (pairs.where("earlier IS NOT NULL")
            .join(properties.select("property_id", F.col("city").alias("property_city")), "property_id", "left")
            .groupBy("property_city", "earlier", "later").agg(F.count("*").alias("n"), F.sum("log_ratio").alias("log_ratio")))

    def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        solved = solve_index(rows)
        solved.insert(0, "property_city", [key[0]] * len(solved))
        return solved

    solved = sums.groupBy("property_city").applyInPandas(
        solve, "property_city string, quarter string, pairs bigint, price_index double")
    return solved.withColumn("price_index", F.nanvl("price_index", F.lit(None).cast("double")))


def time_to_sale_curves(listings: DataFrame, properties: DataFrame) -> DataFrame:
    """Per property type and day: the share of listings still unsold, counting those not sold yet (Kaplan-Meier).

    ``listings`` are raw rows, of which each valid listing_id counts once; ``properties`` are clean.  A listing leaves
    those at risk after its days on the market, sold or not.  ``median_days`` is the first day on which at most half
    are unsold, NULL if that day has not come.
    """
    valid = dedupe_by_key(keep_valid(listings, listing_rules()), ["listing_id"])
    sold = F.coalesce(F.col("sold_flag") == 1, F.lit(False))
    per_day = (valid.groupBy("property_id", "days_on_market").agg(F.count("*").alias("n"), F.count_if(sold).alias("sold"))
               .join(properties.select("property_id", "property_type"), "property_id", "left")
               .groupBy("property_type", F.col("days_on_market").alias("day")).agg(F.sum("n").alias("n"), F.sum("sold").alias("sold")))
    kind = Window.partitionBy("property_type")
    so_far = kind.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(kind.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).where("sold > 0")
    curve = at_risk.withColumn("unsold_share", F.product(1 - F.col("sold") / F.col("at_risk")).over(so_far))
    half = F.when(F.col("unsold_share") <= 0.5 * (1 + ROUNDING), F.col("day"))
    return curve.select("property_type", "day", "at_risk", "sold", "unsold_share", F.min(half).over(kind).alias("median_days"))
