"""Every report as a job over a landing folder: ``job(spark, source_dir, ...) -> DataFrame``.

Each job reads the raw inputs, cleans them, builds the fact and computes
one result, all as a single lazy plan for Catalyst to optimise: a KPI
that reads no dimension column never pays for the dimension joins, and
column pruning reaches the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import approx, cleaners, comparables, cube, engagement, fact as fact_ops, kpis, markets, propensity, quality
from estatelake.operators.anomaly import deal_anomalies
from estatelake.operators.sizing import materialize
from estatelake.plans.common import AsOf, as_of_column, fact_from_folder
from estatelake.schemas import INPUTS
from estatelake.sources.inputs import RawInputs, read_input


def clean_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaners.clean_deals(read_input(spark, source_dir, "deals"))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaners.clean_customers(read_input(spark, source_dir, "customers"))


def clean_property_units(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return cleaners.clean_property_units(read_input(spark, source_dir, "property_units"), as_of_column(as_of))


def clean_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaners.clean_agents(read_input(spark, source_dir, "agents"))


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaners.clean_listings(read_input(spark, source_dir, "listings"))


def build_fact(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return fact_from_folder(spark, source_dir, as_of)


def dropped_rows(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return fact_ops.dropped_rows(read_input(spark, source_dir, "deals"), fact_from_folder(spark, source_dir, as_of))


def _kpi(fn):
    def job(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
        return fn(fact_from_folder(spark, source_dir, as_of))
    job.__name__ = job.__qualname__ = fn.__name__
    job.__doc__ = f"{fn.__doc__}\n\n    Computed on the fact built from ``source_dir``."
    return job


revenue_by_city = _kpi(kpis.revenue_by_city)
monthly_sales = _kpi(kpis.monthly_sales)
top_agents = _kpi(kpis.top_agents)


def top_expensive_properties(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The ten fact rows with the highest deal price: the deals are chosen first, since every join keeps them."""
    raw = RawInputs.from_folder(spark, source_dir)
    best = kpis.top_expensive_properties(cleaners.clean_deals(raw.deals))
    return fact_ops.build_fact(
        best, cleaners.clean_customers(raw.customers), cleaners.clean_property_units(raw.property_units, as_of_column(as_of)),
        cleaners.clean_agents(raw.agents), cleaners.clean_listings(raw.listings))


avg_price_by_property_type = _kpi(kpis.avg_price_by_property_type)
customer_purchase_frequency = _kpi(kpis.customer_purchase_frequency)
property_demand = _kpi(kpis.property_demand)
buyer_type = _kpi(kpis.buyer_type)


def running_revenue(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every fact row plus the cumulative deal value up to its date; the clean deals are stored, as they are read twice."""
    raw = RawInputs.from_folder(spark, source_dir)
    return kpis.running_revenue(fact_ops.build_fact(
        materialize(cleaners.clean_deals(raw.deals), list(fact_ops.JOINED_DEAL_COLUMNS)), cleaners.clean_customers(raw.customers),
        cleaners.clean_property_units(raw.property_units, as_of_column(as_of)),
        cleaners.clean_agents(raw.agents), cleaners.clean_listings(raw.listings)))


revenue_by_property_category = _kpi(kpis.revenue_by_property_category)
sales_by_income_band = _kpi(kpis.sales_by_income_band)
commission_efficiency = _kpi(kpis.commission_efficiency)
listing_conversion_rate = _kpi(kpis.listing_conversion_rate)
city_variation_impact = _kpi(kpis.city_variation_impact)
market_speed_analysis = _kpi(kpis.market_speed_analysis)
fastest_selling_category = _kpi(kpis.fastest_selling_category)
high_value_buyers = _kpi(kpis.high_value_buyers)
premium_buyers = _kpi(kpis.premium_buyers)
listing_price_realisation = _kpi(kpis.listing_price_realisation)
listing_price_realisation_by_city = _kpi(kpis.listing_price_realisation_by_city)
monthly_revenue_by_city = _kpi(kpis.monthly_revenue_by_city)
running_revenue_by_city = _kpi(kpis.running_revenue_by_city)
kpi_consistency_checks = _kpi(kpis.kpi_consistency_checks)
approx_distinct_buyers_by_city = _kpi(approx.approx_distinct_buyers_by_city)
approx_price_quantiles_by_type = _kpi(approx.approx_price_quantiles_by_type)
deal_anomaly_detection = _kpi(deal_anomalies)

table_shape = _kpi(quality.table_shape)
city_consistency = _kpi(quality.city_consistency)
commission_rule_check = _kpi(quality.commission_rule_check)
join_integrity = _kpi(quality.join_integrity)
listing_coverage = _kpi(quality.listing_coverage)
value_distribution = _kpi(quality.value_distribution)
critical_key_nulls = _kpi(quality.critical_key_nulls)
null_date_check = _kpi(quality.null_date_check)


def agent_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agents ranked by deal value within their own agent city."""
    return kpis.rank_agents(kpis.agent_totals_of_deals(clean_deals(spark, source_dir), clean_agents(spark, source_dir)))


def agent_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per agent: deals, revenue, commission, global and city ranks, mean ratio."""
    return kpis.score_agents(kpis.agent_totals_of_deals(clean_deals(spark, source_dir), clean_agents(spark, source_dir)))


def future_date_check(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Fact deals by whether they are dated after ``as_of`` (also the fact's reference date)."""
    return quality.future_date_check(fact_from_folder(spark, source_dir, as_of), as_of_column(as_of))


def readiness_gate(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """The production-readiness verdict of the fact built from ``source_dir``."""
    return quality.readiness_gate(fact_from_folder(spark, source_dir, as_of), as_of_column(as_of))


def retention(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of raw deal rows that survive into the fact."""
    return quality.retention(read_input(spark, source_dir, "deals"), fact_from_folder(spark, source_dir, as_of))


def drop_reasons(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Size of the dropped raw deals and how many of them lack a price."""
    return quality.drop_reasons(dropped_rows(spark, source_dir, as_of))


def silver_validation_report(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                             fail_when_not_ready: bool = False) -> DataFrame:
    """The whole silver validation suite in one row.

    With ``fail_when_not_ready`` the job raises when the verdict is not
    'PRODUCTION READY', so a scheduled refresh stops before publishing.
    """
    raw = read_input(spark, source_dir, "deals")
    # The checks read the fact three times (row measures, repeated keys, dropped rows):
    # compute the columns they need once.
    fact = materialize(fact_from_folder(spark, source_dir, as_of), list(quality.VALIDATION_COLUMNS))
    report = quality.silver_validation_report(raw, fact, fact_ops.dropped_rows(raw, fact), as_of_column(as_of))
    if fail_when_not_ready:
        quality.assert_ready(report)
    return report


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the raw deals."""
    return quality.null_profile(read_input(spark, source_dir, "deals"))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw deal keys occurring more than once, with their counts."""
    return quality.duplicate_keys(read_input(spark, source_dir, "deals"), "transaction_id")


def bronze_quality_profile_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column of all seven raw inputs, with row and repeated-key counts."""
    frames = [quality.keyed_profile(read_input(spark, source_dir, name), name, key)
              for name, (_, key) in INPUTS.items()]
    return quality.union_all(frames)


def customer_engagement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly buyer engagement per segment, from the monthly metrics and the cleaned buyers."""
    return engagement.customer_engagement_by_month(
        read_input(spark, source_dir, "customer_monthly_metrics"),
        cleaners.clean_customers(read_input(spark, source_dir, "customers")))


def interaction_funnel_by_property_type(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Views, inquiries, visits, interacting and converted buyers per property type."""
    return engagement.interaction_funnel_by_property_type(
        read_input(spark, source_dir, "interactions"),
        cleaners.clean_property_units(read_input(spark, source_dir, "property_units"), as_of_column(as_of)),
        fact_from_folder(spark, source_dir, as_of))


def agent_listing_workload(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Listings handled and sold, and deals closed, per agent."""
    return kpis.agent_listing_workload(read_input(spark, source_dir, "listings"),
                                       fact_from_folder(spark, source_dir, as_of))


def interaction_funnel_by_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web interest, deals and conversion of each property, with ranks."""
    return engagement.interaction_funnel_by_property(
        read_input(spark, source_dir, "interactions"), clean_deals(spark, source_dir))


def reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each raw table lose their buyer, property or agent, and why."""
    raw = {name: read_input(spark, source_dir, name) for name in INPUTS}
    columns = {"deals": ["customer_id", "property_id", "agent_id"], "listings": ["property_id", "agent_id"],
               "interactions": ["customer_id", "property_id"], "customer_monthly_metrics": ["customer_id"]}
    return quality.reference_integrity(
        {name: (raw[name], own) for name, own in columns.items()},
        {"customer_id": ("customers", raw["customers"], cleaners.clean_customers(raw["customers"])),
         "property_id": ("property_units", raw["property_units"], cleaners.clean_property_units(raw["property_units"])),
         "agent_id": ("agents", raw["agents"], cleaners.clean_agents(raw["agents"]))})


def _inputs(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, source_dir, name) for name in names]


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per buyer for segmentation and targeting."""
    return engagement.customer_360(clean_customers(spark, source_dir), clean_deals(spark, source_dir),
                                   *_inputs(spark, source_dir, "interactions", "customer_monthly_metrics"))


def deal_lead_attribution(spark: SparkSession, source_dir: str, lookback_days: int = 90) -> DataFrame:
    """The web activity that preceded each deal."""
    return engagement.deal_lead_attribution(clean_deals(spark, source_dir), *_inputs(spark, source_dir, "interactions"),
                                            lookback_days)


def properties_with_shared_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of properties that interest the same buyers, to show similar offers."""
    return engagement.properties_with_shared_buyers(*_inputs(spark, source_dir, "interactions"))


def monthly_trend_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a city's deals or revenue break with the past year."""
    return markets.monthly_trend_anomalies(clean_deals(spark, source_dir))


def repeat_sales_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly price index per property city from repeated sales of the same property."""
    return markets.repeat_sales_price_index(clean_deals(spark, source_dir), clean_property_units(spark, source_dir))


def time_to_sale_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long properties of each type take to sell."""
    return markets.time_to_sale_curves(*_inputs(spark, source_dir, "listings"), clean_property_units(spark, source_dir))


def comparable_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most similar sold properties of each property, and the value they suggest."""
    return comparables.comparable_sales(clean_property_units(spark, source_dir), clean_deals(spark, source_dir))


def recommend_properties(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Unsold properties to offer to each buyer, from what buyers with the same interests looked at."""
    return engagement.recommend_properties(*_inputs(spark, source_dir, "interactions"), clean_listings(spark, source_dir),
                                           clean_deals(spark, source_dir), k)


def sales_cube(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sales figures with all subtotals, as one table for dashboards."""
    columns = [*cube.CUBE_DIMENSIONS, "customer_id", "deal_price"]
    return cube.sales_cube(materialize(fact_from_folder(spark, source_dir, as_of), columns))


def purchase_propensity(spark: SparkSession, source_dir: str, cutoff: str = "2025-10-01") -> DataFrame:
    """How likely each buyer is to buy within 90 days, so that agents call the right ones first."""
    return propensity.purchase_propensity(
        clean_customers(spark, source_dir), *_inputs(spark, source_dir, "deals", "interactions", "customer_monthly_metrics"),
        dt.date.fromisoformat(cutoff))
