"""How likely each buyer is to buy soon, learned from how buyers' past activity was followed by purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.cleaners import clean_deals
from estatelake.operators.engagement import clean_monthly_metrics
from estatelake.operators.sizing import materialize

#: Days within which a purchase counts, and how many such periods before the cutoff are learned from.
PERIOD, PERIODS = 90, 4
FEATURES = ("deals_a_year", "log_deals", "log_recent_deals", "log_events", "log_metrics")


def _histories(customers: DataFrame, deals: DataFrame, interactions: DataFrame, metrics: DataFrame,
               days: list[dt.date]) -> DataFrame:
    """Per buyer and day, the activity before that day as yearly rates, and whether a deal followed within the period.

    Each table is read once for all days, and summed per buyer.
    """
    start = deals.agg(F.min("deal_date")).first()[0] or days[-1]

    def per_buyer(rows: DataFrame, **counts) -> DataFrame:
        return rows.groupBy("customer_id").agg(*[
            count(F.lit(day), F.lit(day - dt.timedelta(365)), F.lit(day + dt.timedelta(PERIOD))).alias(f"{name}_{i}")
            for i, day in enumerate(days) for name, count in counts.items()])

    date = F.col("deal_date")
    bought = per_buyer(deals, deals=lambda day, year, end: F.count_if(date < day),
                       recent=lambda day, year, end: F.count_if((date < day) & (date >= year)),
                       follow=lambda day, year, end: F.count_if((date >= day) & (date < end)))
    seen = per_buyer(interactions.select("interaction_id", "customer_id", "interaction_time").dropDuplicates(["interaction_id"]),
                     events=lambda day, year, end: F.count_if(F.to_date("interaction_time") < day))
    total = F.expr("coalesce(visits, 0) + coalesce(inquiries, 0) + coalesce(saved_listings, 0)")
    # A month counts once it is over.
    active = per_buyer(clean_monthly_metrics(metrics), metrics=lambda day, year, end: F.sum(
        F.when(F.col("year_month") < F.date_format(day, "yyyy-MM"), total).otherwise(0)))
    joined = customers.select("customer_id")
    for part in (bought, seen, active):
        joined = joined.join(part, "customer_id", "left")

    def rates(i: int, day: dt.date) -> Column:
        years = max((day - start).days, PERIOD) / 365
        deals, recent, follow, events, metrics = (
            F.greatest(F.coalesce(f"{name}_{i}", F.lit(0)), F.lit(0)) for name in ("deals", "recent", "follow", "events", "metrics"))
        return F.struct(F.lit(day).alias("day"), (follow > 0).cast("double").alias("label"), (deals / years).alias("deals_a_year"),
                        F.log1p(deals / years).alias("log_deals"), F.log1p(recent).alias("log_recent_deals"),
                        F.log1p(events / years).alias("log_events"), F.log1p(metrics / years).alias("log_metrics"))

    return joined.select("customer_id", F.inline(F.array(*[rates(i, day) for i, day in enumerate(days)])))


def purchase_propensity(customers: DataFrame, deals: DataFrame, interactions: DataFrame, metrics: DataFrame,
                        cutoff: dt.date) -> DataFrame:
    """Per clean buyer, the estimated chance of a deal within 90 days from ``cutoff``, and whether there was one.

    ``customers`` is clean, the others are raw.  A logistic regression learns from the four periods before
    ``cutoff`` how often buyers with a given activity bought.  Nothing dated on or after ``cutoff`` is used, so
    deals are cleaned without such rows: a later copy of a deal can't displace an earlier one.  Where the past holds
    no purchase, or nothing else, everybody gets the same chance, strictly between 0 and 1.
    """
    past = clean_deals(deals.where(F.col("deal_date") < F.lit(cutoff)))
    days = [cutoff - dt.timedelta(PERIOD * n) for n in range(PERIODS + 1)]
    histories = materialize(_histories(customers, past, interactions, metrics, days))
    known, now = histories.where(F.col("day") < F.lit(cutoff)), histories.where(F.col("day") == F.lit(cutoff))
    rows, purchases = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < purchases < rows:
        known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
        model = LogisticRegression(regParam=1e-3, tol=1e-10, maxIter=200).fit(known.select("features", "label"))
        # The model's formula as plain columns: its own functions on vectors can't always be sent to the tasks.
        margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True)),
                     F.lit(model.intercept))
        scored = now.select("customer_id", (1 / (1 + F.exp(-margin))).alias("propensity"))
    else:
        scored = now.select("customer_id", F.lit((purchases + 1) / (rows + 2)).alias("propensity"))
    date = F.col("deal_date")
    bought = (clean_deals(deals).where((date >= F.lit(cutoff)) & (date < F.lit(cutoff + dt.timedelta(PERIOD))))
              .select("customer_id", F.lit(True).alias("bought")).distinct())
    return (scored.join(bought, "customer_id", "left")
            .select("customer_id", "propensity", F.coalesce("bought", F.lit(False)).alias("bought")))
