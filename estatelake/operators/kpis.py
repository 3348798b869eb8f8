"""Gold KPIs: pure functions from the silver fact to a small table.

Every KPI is an aggregate with map-side partial aggregation, so a hot key
(one agent with a tenth of all deals, the group of NULL keys) reaches the
shuffle as a single partial row per map task.  NULL keys form their own
group, and no KPI filters on deal status: cancelled, pending and
future-dated deals count.  Sorting is a presentation concern and is left
to the caller, except for the top-k reports, where it is the feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions import round_half_up
from estatelake.operators.cleaners import UNKNOWN
from estatelake.operators.ordering import global_rank, running_sum
from estatelake.operators.sizing import broadcast_if_bounded, materialize


def _known_band() -> F.Column:
    return F.col("income_band").isNotNull() & (F.col("income_band") != F.lit(UNKNOWN))


def _rows() -> F.Column:
    return F.count(F.lit(1))


def _sold_sum() -> F.Column:
    # sold_flag is 0/1/NULL; a boolean flag would be counted the same way.
    return F.sum(F.col("sold_flag").cast("int")).cast("long")


def revenue_by_city(fact: DataFrame) -> DataFrame:
    """Total deal value per (cleaned) deal city; NULL city is one row."""
    return fact.groupBy("city").agg(F.sum("deal_price").alias("total_revenue"))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Number of deals (not money) per ``yyyy-MM`` month; months without deals are absent."""
    return fact.groupBy("year_month").agg(_rows().alias("total_sales"))


def agent_totals(fact: DataFrame, by: tuple[str, ...] = ("agent_id", "agent_city")) -> DataFrame:
    """Per (agent_id, agent_city): deals, revenue, commission and the rounded-ratio sum.

    agent_city is a function of agent_id in the fact, so this is one row per
    agent.  The shared pre-aggregate of the agent reports.
    """
    ratio4 = round_half_up(F.try_divide(F.col("commission_amount"), F.col("deal_price")), 4)
    return fact.groupBy(*by).agg(
        _rows().alias("deals"),
        F.sum("deal_price").alias("revenue"),
        F.sum("commission_amount").alias("total_commission"),
        # Summed as exact decimals, so the mean does not depend on row order.
        F.sum(ratio4.cast("decimal(20,4)")).alias("ratio_sum"),
        F.count(ratio4).alias("ratio_count"),
    )


def agent_totals_of_deals(deals: DataFrame, agents: DataFrame) -> DataFrame:
    """The same totals from clean deals and agents: deals are summed first, so a busy agent is one row in the join."""
    totals = agent_totals(deals, by=("agent_id",)).join(agents.select("agent_id", "agent_city"), "agent_id", "left")
    return totals.withColumn("agent_city", F.coalesce("agent_city", F.lit(UNKNOWN)))


def _mean_ratio() -> F.Column:
    return F.try_divide(F.col("ratio_sum").cast("double"), F.col("ratio_count").cast("double"))


def top_agents(fact: DataFrame) -> DataFrame:
    """Every agent's total commission with a global rank (ties share a rank and leave a gap).

    The rank is computed over range-partitioned slices of the per-agent
    totals, never by moving all agents into one task.
    """
    totals = fact.groupBy("agent_id").agg(F.sum("commission_amount").alias("total_commission"))
    return global_rank(totals, "total_commission", "rank")


def top_expensive_properties(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` fact rows with the highest deal price; ties go to the smallest transaction_id.

    Planned as a distributed top-k (each task keeps its own best ``n``).
    """
    return fact.orderBy(F.col("deal_price").desc_nulls_last(),
                        F.col("transaction_id").asc_nulls_first()).limit(n)


def avg_price_by_property_type(fact: DataFrame) -> DataFrame:
    """Mean deal price per property type; deals without a matched property form the NULL row."""
    return fact.groupBy("property_type").agg(F.avg("deal_price").alias("avg_price"))


def customer_purchase_frequency(fact: DataFrame) -> DataFrame:
    """Number of deals per buyer; all NULL buyers form one row."""
    return fact.groupBy("customer_id").agg(_rows().alias("purchase_count"))


def property_demand(fact: DataFrame) -> DataFrame:
    """Per deal city: deals, mean days on market and deals whose best listing sold."""
    return fact.groupBy("city").agg(
        _rows().alias("total_transactions"),
        F.avg("days_on_market").alias("avg_days_on_market"),
        _sold_sum().alias("sold_properties"),
    )


def buyer_type(fact: DataFrame) -> DataFrame:
    """Each buyer as 'Repeat' (more than one deal) or 'New'."""
    return customer_purchase_frequency(fact).withColumn(
        "buyer_type", F.when(F.col("purchase_count") > 1, F.lit("Repeat")).otherwise(F.lit("New")))


def daily_revenue(fact: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (keys, deal_date): the day's deal value and the running value up to that day.

    The running sum runs over the per-day aggregate (one row per day and
    key), in range-partitioned slices, never over the fact rows themselves.
    """
    daily = fact.groupBy(*keys, "deal_date").agg(F.sum("deal_price").alias("daily_revenue"))
    return running_sum(daily, "deal_date", "daily_revenue", "running_revenue", by=keys)


def running_revenue(fact: DataFrame, max_broadcast_days: int = 2_000_000) -> DataFrame:
    """Every fact row plus the cumulative deal value up to and including its deal date.

    Rows of one date share a value.  Instead of a global window over the
    fact (which would move every row into one partition), the running total
    is computed on the per-day table and joined back.  That table has one
    row per calendar day; it is materialised, its size checked, and only
    then broadcast, falling back to a shuffle join beyond the bound.
    """
    per_day = daily_revenue(fact).select(F.col("deal_date").alias("__day"), "running_revenue")
    per_day = broadcast_if_bounded(per_day, max_broadcast_days)
    joined = fact.join(per_day, F.col("deal_date").eqNullSafe(F.col("__day")), "left")
    return joined.select(*fact.columns, "running_revenue")


def running_revenue_by_city(fact: DataFrame) -> DataFrame:
    """Per (deal city, date): the day's deal value and the city's running value up to it."""
    return daily_revenue(fact, ("city",)).select("city", "deal_date", "daily_revenue", "running_revenue")


def monthly_revenue_by_city(fact: DataFrame) -> DataFrame:
    """Deal count and deal value per month and deal city."""
    return fact.groupBy("year_month", "city").agg(
        _rows().alias("deals"), F.sum("deal_price").alias("revenue"))


def agent_ranking(fact: DataFrame) -> DataFrame:
    """Agents ranked by deal value within their own agent city (not the deal city)."""
    return rank_agents(agent_totals(fact))


def rank_agents(totals: DataFrame) -> DataFrame:
    """The ranking from :func:`agent_totals`."""
    return global_rank(totals.select("agent_id", "agent_city", "revenue"), "revenue", "rank", by=("agent_city",))


def revenue_by_property_category(fact: DataFrame) -> DataFrame:
    """Total deal value per list-price band; unmatched properties form the NULL row."""
    return fact.groupBy("property_category").agg(F.sum("deal_price").alias("total_revenue"))


def sales_by_income_band(fact: DataFrame) -> DataFrame:
    """Number of deals per buyer income band, NULL counted as 'unknown'."""
    band = F.coalesce(F.col("income_band"), F.lit(UNKNOWN)).alias("income_band")
    return fact.groupBy(band).agg(_rows().alias("total_sales"))


def commission_ratio_by_agent(fact: DataFrame) -> DataFrame:
    """Per agent: the mean of commission/price ratios, each rounded half-up to 4 places."""
    ratio4 = round_half_up(F.try_divide(F.col("commission_amount"), F.col("deal_price")), 4)
    sums = fact.groupBy("agent_id").agg(
        F.sum(ratio4.cast("decimal(20,4)")).alias("ratio_sum"), F.count(ratio4).alias("ratio_count"))
    return sums.select("agent_id", _mean_ratio().alias("avg_commission_ratio"))


def commission_efficiency(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` agents with the highest mean rounded commission ratio.

    Ties at the cut go to the smallest agent_id, NULL first.
    """
    means = commission_ratio_by_agent(fact).filter(F.col("avg_commission_ratio").isNotNull())
    return means.orderBy(F.col("avg_commission_ratio").desc(),
                         F.col("agent_id").asc_nulls_first()).limit(n)


def listing_conversion_rate(fact: DataFrame) -> DataFrame:
    """Per listing channel: deals, deals whose listing sold, and their ratio (4 places)."""
    agg = fact.groupBy("listing_channel").agg(
        _rows().alias("total_listings"), _sold_sum().alias("sold_count"))
    rate = round_half_up(F.try_divide(F.col("sold_count").cast("double"),
                                      F.col("total_listings").cast("double")), 4)
    return agg.withColumn("conversion_rate", rate)


def city_variation_impact(fact: DataFrame) -> DataFrame:
    """Deal count and mean price per (city_variation_flag, deal city)."""
    return fact.groupBy("city_variation_flag", "city").agg(
        _rows().alias("total_transactions"), F.avg("deal_price").alias("avg_price"))


def market_speed_analysis(fact: DataFrame) -> DataFrame:
    """Mean days on market and deal count per property type."""
    return fact.groupBy("property_type").agg(
        F.avg("days_on_market").alias("avg_days"), _rows().alias("transactions"))


def fastest_selling_category(fact: DataFrame) -> DataFrame:
    """Mean days on market and deal count per list-price band (every band is returned)."""
    return fact.groupBy("property_category").agg(
        F.avg("days_on_market").alias("avg_days_on_market"), _rows().alias("total_sales"))


def high_value_buyers(fact: DataFrame) -> DataFrame:
    """Mean deal value and deal count per known income band (no price threshold)."""
    return fact.filter(_known_band()).groupBy("income_band").agg(
        F.avg("deal_price").alias("avg_purchase_value"), _rows().alias("total_transactions"))


def premium_buyers(fact: DataFrame, categories: tuple[str, ...] = ("high",)) -> DataFrame:
    """Deals on properties of the given list-price bands (default exactly 'high'), per known band."""
    return (fact.filter(_known_band() & F.col("property_category").isin(list(categories)))
            .groupBy("income_band")
            .agg(_rows().alias("premium_purchases"), F.avg("deal_price").alias("avg_price")))


def agent_scorecard(fact: DataFrame) -> DataFrame:
    """One row per agent: deals, revenue, commission, global and city ranks, mean ratio.

    One aggregate feeds both ranks, so the fact is scanned and shuffled once;
    the ranks run over range-partitioned slices of the per-agent rows.
    """
    return score_agents(agent_totals(fact))


def score_agents(totals: DataFrame) -> DataFrame:
    """The scorecard from :func:`agent_totals`."""
    ranked = global_rank(totals, "total_commission", "commission_rank")
    ranked = global_rank(ranked, "revenue", "city_rank", by=("agent_city",))
    return ranked.select(
        "agent_id", "agent_city", "deals", "revenue", "total_commission",
        "commission_rank", "city_rank", _mean_ratio().alias("avg_commission_ratio"),
    )


def kpi_consistency_checks(fact: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """One row checking that the count and revenue KPIs agree with each other and the fact.

    The totals of monthly_sales, customer_purchase_frequency and
    sales_by_income_band must equal the fact's row count; revenue_by_city,
    revenue_by_property_category and the last running total must equal the
    fact's deal value.
    """
    def total(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.agg(F.sum(column).alias(name))

    # Seven KPIs read the fact: compute the columns they need once.
    fact = materialize(fact, ["city", "deal_price", "year_month", "customer_id", "income_band",
                              "property_category", "deal_date"])

    parts = [
        fact.agg(_rows().alias("fact_rows"), F.sum("deal_price").alias("fact_revenue")),
        total(monthly_sales(fact), "total_sales", "monthly_sales_total"),
        total(customer_purchase_frequency(fact), "purchase_count", "purchase_frequency_total"),
        total(sales_by_income_band(fact), "total_sales", "income_band_total"),
        total(revenue_by_city(fact), "total_revenue", "city_revenue_total"),
        total(revenue_by_property_category(fact), "total_revenue", "category_revenue_total"),
        daily_revenue(fact).agg(F.max("running_revenue").alias("final_running_revenue")),
    ]
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(part)  # every part is a single-row global aggregate

    def close(a: str, b: str) -> F.Column:
        diff = F.abs(F.coalesce(F.col(a), F.lit(0.0)) - F.coalesce(F.col(b), F.lit(0.0)))
        scale = F.greatest(F.abs(F.coalesce(F.col(a), F.lit(0.0))), F.lit(1.0))
        return diff <= F.lit(rel_tol) * scale

    counts_ok = [F.coalesce(F.col(c), F.lit(0)) == F.col("fact_rows")
                 for c in ("monthly_sales_total", "purchase_frequency_total", "income_band_total")]
    sums_ok = [close(c, "fact_revenue")
               for c in ("city_revenue_total", "category_revenue_total", "final_running_revenue")]
    consistent = counts_ok[0]
    for cond in counts_ok[1:] + sums_ok:
        consistent = consistent & cond
    return row.select(
        F.col("fact_rows").cast("long"), F.col("monthly_sales_total").cast("long"),
        F.col("purchase_frequency_total").cast("long"), F.col("income_band_total").cast("long"),
        "fact_revenue", "city_revenue_total", "category_revenue_total", "final_running_revenue",
        consistent.alias("consistent"),
    )


def listing_price_realisation(fact: DataFrame) -> DataFrame:
    """Per property type: how deal prices compare with the property's best listed price.

    Only deals with a matched listing count.  ``mean_realisation`` is the
    mean of deal_price / listed_price (each rounded half-up to 4 places,
    summed exactly); ``above_list`` counts deals closed above the listed
    price.
    """
    listed = fact.where(F.col("listed_price").isNotNull() & (F.col("listed_price") > 0))
    ratio4 = round_half_up(F.try_divide(F.col("deal_price"), F.col("listed_price")), 4)
    agg = listed.groupBy("property_type").agg(
        _rows().alias("listed_deals"),
        F.sum(ratio4.cast("decimal(24,4)")).alias("ratio_sum"),
        F.count(ratio4).alias("ratio_count"),
        F.count_if(F.col("deal_price") > F.col("listed_price")).cast("long").alias("above_list"),
    )
    return agg.select("property_type", "listed_deals", _mean_ratio().alias("mean_realisation"), "above_list")


def listing_price_realisation_by_city(fact: DataFrame) -> DataFrame:
    """Per property type and property city: deals with a matched listing, their mean price ratio, and those above it."""
    return fact.where(F.col("listed_price").isNotNull()).groupBy("property_type", "property_city").agg(
        _rows().alias("deals"),
        F.avg(F.try_divide("deal_price", "listed_price")).alias("avg_price_ratio"),
        F.count_if(F.col("deal_price") > F.col("listed_price")).cast("long").alias("deals_above_listing"))


def agent_listing_workload(listings: DataFrame, fact: DataFrame) -> DataFrame:
    """Per agent: valid listings handled, those sold, their sold share, and fact deals closed.

    ``listings`` are raw listing rows; a listing counts once per listing_id
    when it passes the listing rules (non-NULL ids, positive price, days on
    market not negative).  Agents appear if they handled a listing or
    closed a deal; NULL agent ids form one row.
    """
    valid = listings.where(F.col("listing_id").isNotNull() & F.col("property_id").isNotNull()
                           & (F.col("listed_price") > 0) & (F.col("days_on_market") >= 0))
    per_listing = valid.groupBy("agent_id", "listing_id").agg(F.max("sold_flag").alias("sold"))
    handled = per_listing.groupBy("agent_id").agg(
        _rows().alias("listings"), F.count_if(F.col("sold") == 1).cast("long").alias("sold_listings"))
    closed = fact.groupBy("agent_id").agg(_rows().alias("deals"))
    joined = handled.join(closed, handled["agent_id"].eqNullSafe(closed["agent_id"]), "full")
    return joined.select(
        F.coalesce(handled["agent_id"], closed["agent_id"]).alias("agent_id"),
        F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
        F.coalesce(F.col("sold_listings"), F.lit(0)).cast("long").alias("sold_listings"),
        round_half_up(F.try_divide(F.col("sold_listings").cast("double"), F.col("listings").cast("double")), 4)
        .alias("sold_share"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("long").alias("deals"),
    )
