"""Buyer engagement: the monthly metrics and the web interaction log, related to sales.

Monthly metrics arrive with some months spelled ``yyyy/MM`` or ``yyyy-M``
and with repeated (buyer, month) pairs carrying other counts.  Months are
normalised to ``yyyy-MM`` (unparseable months and NULL buyers are
dropped), and a repeated pair keeps the largest value of each counter:
the counters only grow within a month, so the largest is the latest
snapshot.  Every step is a keyed aggregate that combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions import normalize_text, ratio
from estatelake.operators.cleaners import UNKNOWN

# A month written as four-digit year, '-' or '/', and a one- or two-digit month.
MONTH_PATTERN = r"^(\d{4})[-/](\d{1,2})$"
# Interaction types (after trimming and lower-casing) counted by the funnel, and their output columns.
FUNNEL_STEPS = {"view": "views", "inquiry": "inquiries", "visit": "visits"}


def normalize_year_month(c: str | Column) -> Column:
    """``yyyy-MM`` for a month spelled ``yyyy-MM``, ``yyyy/MM``, ``yyyy-M`` or ``yyyy/M``; else NULL."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    year = F.regexp_extract(col, MONTH_PATTERN, 1)
    month = F.regexp_extract(col, MONTH_PATTERN, 2)
    valid = (year != "") & (month.try_cast("int").between(1, 12))
    return F.when(valid, F.concat(year, F.lit("-"), F.lpad(month, 2, "0")))


def clean_monthly_metrics(metrics: DataFrame) -> DataFrame:
    """One row per (customer_id, year_month) with the largest reported value of each counter."""
    months = metrics.select("customer_id", normalize_year_month("year_month").alias("year_month"),
                            "visits", "inquiries", "saved_listings")
    return (months.where(F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
            .groupBy("customer_id", "year_month")
            .agg(F.max("visits").alias("visits"), F.max("inquiries").alias("inquiries"),
                 F.max("saved_listings").alias("saved_listings")))


def customer_engagement_by_month(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (month, buyer segment): active buyers, visits, inquiries, saved listings and inquiries per visit.

    ``customers`` is the cleaned buyer table; buyers missing from it are
    counted in segment 'unknown'.  Activity without a buyer id adds to the
    sums of that segment, row by row, but not to its buyers.
    """
    nobody = (metrics.where(F.col("customer_id").isNull())
              .select("customer_id", normalize_year_month("year_month").alias("year_month"),
                      "visits", "inquiries", "saved_listings", F.lit(None).cast("string").alias("segment"))
              .where(F.col("year_month").isNotNull()))
    per_buyer = clean_monthly_metrics(metrics).join(
        customers.select("customer_id", "segment"), "customer_id", "left").unionByName(nobody)
    segment = F.coalesce(F.col("segment"), F.lit(UNKNOWN)).alias("segment")
    totals = per_buyer.groupBy("year_month", segment).agg(
        F.count("customer_id").alias("buyers"),
        F.sum("visits").cast("long").alias("visits"),
        F.sum("inquiries").cast("long").alias("inquiries"),
        F.sum("saved_listings").cast("long").alias("saved_listings"))
    return totals.withColumn("inquiries_per_visit", ratio("inquiries", "visits", 4))


def interaction_funnel_by_property_type(interactions: DataFrame, properties: DataFrame,
                                        fact: DataFrame) -> DataFrame:
    """Per property type: distinct views, inquiries and visits, interacting buyers, and how many bought.

    Redelivered events share an ``interaction_id`` and are counted once.
    ``properties`` is the cleaned property table; a buyer converts when the
    fact holds a deal of theirs on a property of the same known type.
    Events on unknown properties form the NULL type, which never converts.
    """
    kind = normalize_text("interaction_type")
    events = interactions.select("interaction_id", "customer_id", "property_id", kind.alias("kind"))
    typed = events.join(properties.select("property_id", "property_type"), "property_id", "left")
    steps = [F.count_distinct(F.when(F.col("kind") == kind_name, F.col("interaction_id"))).alias(column)
             for kind_name, column in FUNNEL_STEPS.items()]
    funnel = typed.groupBy("property_type").agg(
        *steps, F.count_distinct("customer_id").alias("interacting_buyers"))
    buyers = typed.where(F.col("customer_id").isNotNull()).select("property_type", "customer_id").distinct()
    bought = fact.where(F.col("customer_id").isNotNull()).select("property_type", "customer_id").distinct()
    converted = (buyers.join(bought, ["property_type", "customer_id"], "left_semi")
                 .groupBy("property_type").agg(F.count(F.lit(1)).alias("converted_buyers")))
    out = funnel.join(converted, funnel["property_type"].eqNullSafe(converted["property_type"]), "left")
    return out.select(
        funnel["property_type"], *[F.col(c) for c in FUNNEL_STEPS.values()], "interacting_buyers",
        F.coalesce(F.col("converted_buyers"), F.lit(0)).cast("long").alias("converted_buyers"),
    ).withColumn("conversion_rate", ratio("converted_buyers", "interacting_buyers", 4))


def _rank_by_value(df: DataFrame, value: str, rank: str) -> DataFrame:
    """Add ``1 + rows with a higher value``; NULL values have no rank.

    Only the distinct values are ordered: there are few, whatever the number of rows.
    """
    higher = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    values = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    return df.join(values.select(value, (1 + F.coalesce(F.sum("n").over(higher), F.lit(0))).cast("int").alias(rank)),
                   value, "left")


def interaction_funnel_by_property(interactions: DataFrame, clean_deals: DataFrame) -> DataFrame:
    """Per property: distinct views, inquiries and visits, interested and converted buyers, deals, and ranks.

    A buyer is interested after any event on the property, and converted with
    a clean deal on that property, before or after it.  Properties appear if
    they have an event or a deal.
    """
    kind = normalize_text("interaction_type")
    deals = clean_deals.where(F.col("property_id").isNotNull())
    bought = (deals.where(F.col("customer_id").isNotNull()).select("property_id", "customer_id").distinct()
              .withColumn("bought", F.lit(1)))
    per_buyer = (interactions.dropDuplicates(["interaction_id"]).where(F.col("property_id").isNotNull())
                 .groupBy("property_id", "customer_id")
                 .agg(*[F.count_if(kind == name).alias(column) for name, column in FUNNEL_STEPS.items()]))
    funnel = per_buyer.join(bought, ["property_id", "customer_id"], "left").groupBy("property_id").agg(
        *[F.sum(c).alias(c) for c in FUNNEL_STEPS.values()],
        F.count("customer_id").alias("interested_buyers"), F.count("bought").alias("converted_buyers"))
    counts = [*FUNNEL_STEPS.values(), "interested_buyers", "converted_buyers", "deals"]
    both = (funnel.join(deals.groupBy("property_id").agg(F.count(F.lit(1)).alias("deals")), "property_id", "full")
            .select("property_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
            .withColumn("conversion_rate", F.try_divide("converted_buyers", "interested_buyers")))
    ranked = _rank_by_value(_rank_by_value(both, "interested_buyers", "interest_rank"), "conversion_rate", "conversion_rank")
    return ranked.select("property_id", *counts, "conversion_rate", "interest_rank", "conversion_rank")


def customer_360(customers: DataFrame, deals: DataFrame, interactions: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per clean buyer with purchases, web interactions and monthly activity.

    ``customers`` and ``deals`` are clean, the others raw.  An event counts once however often it was delivered.  Of
    several rows for one month each counter takes its largest value; months are told apart as written, but for the four
    ways of writing a year and a month.  Without activity, counts and sums are 0 and dates NULL.  All four parts are
    totals per buyer, so the joins need no further shuffle and a busy buyer is one row.
    """
    bought = deals.groupBy("customer_id").agg(
        F.count("*").alias("purchases"), F.sum("deal_price").alias("total_spent"),
        F.min("deal_date").alias("first_deal_date"), F.max("deal_date").alias("last_deal_date"))
    events = interactions.select("interaction_id", "customer_id", "interaction_time").dropDuplicates(["interaction_id"])
    seen = events.groupBy("customer_id").agg(
        F.count("*").alias("interactions"), F.max("interaction_time").alias("last_interaction"))
    counters = ["visits", "inquiries", "saved_listings"]
    written = F.regexp_extract("year_month", r"\A(\d{4})[-/](0?[1-9]|1[0-2])\z", 1)
    month = F.when(written != "", F.concat(written, F.lit("-"), F.lpad(F.regexp_extract("year_month", r"(\d+)\z", 1), 2, "0")))
    active = (metrics.groupBy("customer_id", F.coalesce(month, "year_month").alias("month"))
              .agg(*[F.max(c).alias(c) for c in counters])
              .groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in counters]))
    joined = customers.join(bought, "customer_id", "left").join(seen, "customer_id", "left").join(active, "customer_id", "left")

    def or_zero(column: str, kind: str = "bigint") -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)

    return joined.select(
        "customer_id", "segment", "home_city", "income_band", or_zero("purchases"), or_zero("total_spent", "double"),
        "first_deal_date", "last_deal_date", or_zero("interactions"), "last_interaction", *map(or_zero, counters))


def deal_lead_attribution(deals: DataFrame, interactions: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Per clean deal, the buyer's web events in the ``lookback_days`` days before the deal's date.

    ``touches`` counts them, on any property, each event once.  Of events at the same time, the one with the smaller
    id is the earlier.  The time covered is whole days, so events are first summed per buyer and day, and only the
    days on which a buyer bought are looked up: however busy the buyer, the calendar bounds both.  Days are
    matched within spans of ``lookback_days`` days, of which a deal's time covers parts of at most two.
    """
    event = F.struct("interaction_time", "interaction_id", F.expr("lower(trim(interaction_type))").alias("type"))
    days = (interactions.where(F.col("customer_id").isNotNull()).dropDuplicates(["interaction_id"])
            .groupBy("customer_id", F.unix_date(F.to_date("interaction_time")).alias("event_day"))
            .agg(F.count("*").alias("n"), F.min(event).alias("first"), F.max(event).alias("last"))
            .withColumn("span", F.floor(F.col("event_day") / lookback_days)))
    deal_day = F.unix_date("deal_date").alias("deal_day")
    wanted = (deals.where(F.col("customer_id").isNotNull()).select("customer_id", deal_day).distinct()
              .select("customer_id", "deal_day", F.explode(F.array_distinct(F.array(*[
                  F.floor((F.col("deal_day") - back) / lookback_days) for back in (1, lookback_days)]))).alias("span")))
    touches = (wanted.join(days, ["customer_id", "span"])
               .where((F.col("event_day") < F.col("deal_day")) & (F.col("event_day") >= F.col("deal_day") - lookback_days))
               .groupBy("customer_id", "deal_day")
               .agg(F.sum("n").alias("touches"), F.min("first").alias("first"), F.max("last").alias("last")))
    return deals.select("*", deal_day).join(touches, ["customer_id", "deal_day"], "left").select(
        "transaction_id", "customer_id", "deal_price", F.coalesce("touches", F.lit(0)).alias("touches"),
        F.col("first.type").alias("first_touch_type"), F.col("last.type").alias("last_touch_type"),
        F.col("last.interaction_time").alias("last_touch_at"))


def _seen(interactions: DataFrame) -> DataFrame:
    """Each buyer's properties, once, whatever the number and type of events."""
    return (interactions.where("customer_id IS NOT NULL AND property_id IS NOT NULL")
            .select("customer_id", "property_id").distinct())


def _shared_buyers(seen: DataFrame, chunk: int, about: tuple[str, ...] = ()) -> DataFrame:
    """Per pair of properties, ``property_a`` being the smaller one, how many buyers looked at both.

    ``about`` names further columns of ``seen`` that depend on the property alone; the pair gets both properties' values.

    A buyer's properties are dealt out to chunks of about ``chunk``, and each pair of chunks is
    matched on its own, so the pairs of a very active buyer are made by many tasks.
    """
    chunks = seen.groupBy("customer_id").agg(F.ceil(F.count("*") / chunk).alias("chunks")).where("chunks > 1")
    dealt = (seen.join(chunks, "customer_id", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("property_id"), "chunks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("customer_id", "property_id", *about, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    a, b = (dealt.withColumnsRenamed({"property_id": f"property_{side}", **{c: f"{c}_{side}" for c in ("own", *about)}})
            for side in "ab")
    return (a.join(b, ["customer_id", "low", "high"])
            .where("property_a < property_b AND (low = high OR own_a <> own_b)")
            .groupBy("property_a", "property_b", *[f"{c}_{side}" for c in about for side in "ab"])
            .agg(F.count("*").alias("shared_buyers")))


def properties_with_shared_buyers(interactions: DataFrame, chunk: int = 500) -> DataFrame:
    """Per pair of properties that the same buyers looked at: how many did, and their share of all who saw either."""
    seen = _seen(interactions)
    pairs = _shared_buyers(seen, chunk)
    buyers = seen.groupBy("property_id").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(buyers.withColumnsRenamed({"property_id": f"property_{side}", "n": f"n_{side}"}), f"property_{side}")
    return pairs.select("property_a", "property_b", "shared_buyers",
                        (F.col("shared_buyers") / (F.col("n_a") + F.col("n_b") - F.col("shared_buyers"))).alias("similarity"))


def recommend_properties(interactions: DataFrame, listings: DataFrame, deals: DataFrame, k: int = 10,
                         chunk: int = 500) -> DataFrame:
    """Per buyer, the ``k`` unsold properties that buyers with the same interests looked at most.

    ``listings`` and ``deals`` are clean.  A property scores one point for each other buyer who looked at it
    and each property that this buyer looked at too.  So its score is the sum, over the buyer's own properties, of
    the buyers whom each shares with it: those sums are taken from counts per pair of properties, and buyers are
    never paired with buyers.  Properties that the buyer knows or bought are left out; ties go to the smaller id.
    """
    seen = _seen(interactions)
    unsold = listings.where("coalesce(sold_flag, 0) <> 1").select("property_id", F.lit(True).alias("unsold"))
    pairs = _shared_buyers(seen.join(unsold, "property_id", "left"), chunk, about=("unsold",))
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("property_a").alias("property_id"), F.col("property_b").alias("candidate"), "shared_buyers",
                 F.col("unsold_b").alias("unsold")),
        F.struct(F.col("property_b").alias("property_id"), F.col("property_a").alias("candidate"), "shared_buyers",
                 F.col("unsold_a").alias("unsold")))).alias("pair"))
    offers = both_ways.select("pair.*").where("unsold").drop("unsold")
    known = seen.union(deals.select("customer_id", "property_id")).withColumnRenamed("property_id", "candidate")
    scores = (seen.join(offers, "property_id").groupBy("customer_id", "candidate").agg(F.sum("shared_buyers").alias("score"))
              .join(known, ["customer_id", "candidate"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "candidate"))
    return (scores.withColumn("recommendation_rank", rank).where(F.col("recommendation_rank") <= k)
            .select("customer_id", "recommendation_rank", F.col("candidate").alias("property_id"), "score"))
