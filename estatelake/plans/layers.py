"""Layer refreshes: raw -> bronze -> silver -> gold, each reading only stored tables of the layer before.

Each writer replaces its table (never appends), so a rerun on the same
input with the same reference date leaves identical tables.  Counts are
collected while writing (``DataFrame.observe``) instead of re-scanning
the input, and each KPI is computed once and counted from its stored
table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import calendar_parts
from estatelake.operators import cleaners, kpis, quality
from estatelake.operators.fact import build_fact, quarantine_rejected_deals
from estatelake.operators.texts import few_values
from estatelake.plans.common import AsOf, as_of_column
from estatelake.schemas import FACT_COLUMNS, INPUTS
from estatelake.sources.catalog import Lakehouse
from estatelake.sources.inputs import read_input

INGEST_REPORT_SCHEMA = ("table_name string, source_rows bigint, stored_rows bigint, status string, "
                        "null_columns int, duplicate_keys bigint")
TABLE_COUNTS_SCHEMA = "table_name string, row_count bigint"

SILVER_TABLES = {
    "customers": "silver_customers",
    "property_units": "silver_properties",
    "agents": "silver_agents",
    "listings": "silver_listings",
}
FACT_TABLE = "silver_real_estate_fact"
# The stored fact is partitioned by deal month, so merges rewrite only the months they touch.
FACT_PARTITION = "year_month"
QUARANTINE_TABLE = "silver_quarantine_deals"

# Gold table name -> KPI computed from the silver fact.
GOLD_TABLES = {
    "total_revenue_by_city": kpis.revenue_by_city,
    "monthly_property_sales_trend": kpis.monthly_sales,
    "top_performing_agents": kpis.top_agents,
    "most_expensive_properties_sold": kpis.top_expensive_properties,
    "average_price_by_property_type": kpis.avg_price_by_property_type,
    "customer_purchase_frequency": kpis.customer_purchase_frequency,
    "property_demand_by_location": kpis.property_demand,
    "repeat_vs_new_customers": kpis.buyer_type,
    "running_total_revenue": kpis.running_revenue,
    "agent_sales_ranking_by_city": kpis.agent_ranking,
}


def bronze_table_name(input_name: str) -> str:
    return f"bronze_{input_name}"


def audit_columns(df: DataFrame, source_file: str, at: dt.datetime, layer: str = "bronze") -> DataFrame:
    """Append ingestion_time (one value for the whole run), source_file and layer."""
    return df.withColumns({
        "ingestion_time": F.lit(at).cast("timestamp"),
        "source_file": F.lit(source_file),
        "layer": F.lit(layer),
    })


def concurrently(fn, items: list, max_workers: int = 4) -> list:
    """Run ``fn`` over independent items as concurrent Spark jobs; results keep the items' order.

    Each call submits its own jobs; running them side by side keeps the
    cluster busy while small tables are written.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(fn, items))


def run_time() -> dt.datetime:
    """The run's start as a time-zone-aware instant (stored as a Spark TIMESTAMP)."""
    return dt.datetime.now(dt.timezone.utc)


def ingest_table(lake: Lakehouse, df: DataFrame, input_name: str, key: str | None,
                 at: dt.datetime | None = None) -> tuple[DataFrame, dict]:
    """Store one raw input unchanged as ``bronze_<name>`` with audit columns, and report on it.

    The source row count and per-column NULL counts are observed during
    the write itself (one scan of the input); repeated keys are counted on
    the stored table.  No row is dropped, changed or added.
    """
    at = at or run_time()
    columns = df.columns
    obs = Observation(f"ingest_{input_name}_{id(df)}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(columns)])
    stored = lake.overwrite(audit_columns(observed, f"{input_name}.csv", at), lake.bronze,
                            bronze_table_name(input_name), keep_schema=True)
    metrics = obs.get
    source_rows = int(metrics["rows"])
    if key is None:
        stored_rows, dup_keys = stored.count(), None
    else:
        # One keyed aggregate gives both the stored row count and the repeated keys.
        per_key = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        totals = per_key.agg(F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("dups")).collect()[0]
        stored_rows, dup_keys = int(totals["rows"] or 0), int(totals["dups"])
    report = {
        "table_name": input_name,
        "source_rows": source_rows,
        "stored_rows": stored_rows,
        "status": "OK" if source_rows == stored_rows else "MISMATCH",
        "null_columns": sum(1 for i in range(len(columns)) if int(metrics[f"null_{i}"]) > 0),
        "duplicate_keys": dup_keys,
    }
    return stored, report


def ingest_bronze_all(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                      at: dt.datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Load all seven raw inputs (Parquet or CSV files) into bronze and report counts,
    NULL columns and repeated keys."""
    lake = lake or Lakehouse(spark)
    at = at or run_time()
    lake.ensure_database(lake.bronze)

    def ingest(item):
        name, (_, key) = item
        return ingest_table(lake, read_input(spark, source_dir, name, fmt), name, key, at)[1]

    reports = concurrently(ingest, list(INPUTS.items()))
    return spark.createDataFrame([tuple(r.values()) for r in reports], INGEST_REPORT_SCHEMA)


def ingest_bronze_deals(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                        at: dt.datetime | None = None) -> DataFrame:
    """Store the raw deals as ``bronze_deals`` with audit columns; returns the stored table."""
    lake = lake or Lakehouse(spark)
    stored, report = ingest_table(lake, read_input(spark, source_dir, "deals"), "deals", "transaction_id", at)
    if report["status"] != "OK":
        raise RuntimeError(f"bronze_deals count mismatch: {report}")
    return stored


def bronze_input(lake: Lakehouse, name: str) -> DataFrame:
    """A stored bronze table narrowed to the input's own columns (audit columns dropped)."""
    schema, _ = INPUTS[name]
    return lake.table(lake.bronze, bronze_table_name(name)).select(*schema.fieldNames())


def _counts(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the tables just written, taken now (one job) and returned as a small table.

    The report must describe this run's tables even after a later run
    replaces them, so it is not left as a lazy plan over their files.
    """
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in stored.items()]
    rows = [(r["table_name"], r["row_count"]) for r in quality.union_all(frames).collect()]
    return spark.createDataFrame(rows, TABLE_COUNTS_SCHEMA)


def publish_silver(spark: SparkSession, lake: Lakehouse | None = None, as_of: AsOf = None) -> DataFrame:
    """Clean the four dimensions, build the fact from the stored dimensions, save all five.

    Cleaned deals are not saved on their own.  Returns one row per written
    table with its stored row count.
    """
    lake = lake or Lakehouse(spark)
    ref = as_of_column(as_of)
    cleaned = {
        "customers": cleaners.clean_customers(bronze_input(lake, "customers")),
        "property_units": cleaners.clean_property_units(bronze_input(lake, "property_units"), ref),
        "agents": cleaners.clean_agents(bronze_input(lake, "agents")),
        "listings": cleaners.clean_listings(bronze_input(lake, "listings")),
    }
    lake.ensure_database(lake.silver)
    written = concurrently(lambda item: lake.overwrite(item[1], lake.silver, SILVER_TABLES[item[0]]),
                           list(cleaned.items()))
    stored = {SILVER_TABLES[n]: df for n, df in zip(cleaned, written)}
    deals = bronze_input(lake, "deals")
    fact = build_fact(
        cleaners.clean_deals(deals, count_copies=True),
        stored["silver_customers"], stored["silver_properties"],
        stored["silver_agents"], stored["silver_listings"], arrange=by_month,
        values=_fact_values(cleaners.standardize_deals(deals), *written),
    )
    stored[FACT_TABLE] = lake.overwrite(fact, lake.silver, FACT_TABLE, partition_by=[FACT_PARTITION])
    return _counts(spark, stored)


def _fact_values(deals: DataFrame, customers: DataFrame, properties: DataFrame, agents: DataFrame,
                 listings: DataFrame) -> dict[str, list[str]]:
    """The values of the fact's text columns that have few."""
    texts = [deals.select("city", "payment_mode", "deal_status"), customers.select("home_city", "segment", "income_band"),
             properties.select("property_type", F.col("city").alias("property_city"), "property_category"),
             listings.select("listing_channel")]
    return {c: values for found in concurrently(lambda df: few_values(df, df.columns), texts) for c, values in found.items()}


def by_month(fact: DataFrame, month: Column | None = None) -> DataFrame:
    """Fact rows range-partitioned by (month, transaction id) for a month-partitioned write.

    Each task then writes few months, so the table gets about one file per
    task instead of one per task and month, and a busy month is still
    spread over several tasks.  The month is that of the deal's date unless given.
    """
    month = calendar_parts("deal_date")[0] if month is None else month
    slices = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fact.repartitionByRange(slices, month, "transaction_id")


def read_fact(lake: Lakehouse) -> DataFrame:
    """The stored silver fact with its columns in fact order."""
    return lake.table(lake.silver, FACT_TABLE).select(*FACT_COLUMNS)


def publish_gold(spark: SparkSession, lake: Lakehouse | None = None) -> DataFrame:
    """Compute the ten saved KPIs from the stored silver fact and write them to gold."""
    lake = lake or Lakehouse(spark)
    fact = read_fact(lake)
    lake.ensure_database(lake.gold)
    written = concurrently(lambda item: lake.overwrite(item[1](fact), lake.gold, item[0]),
                           list(GOLD_TABLES.items()))
    stored = dict(zip(GOLD_TABLES, written))
    return _counts(spark, stored)


def refresh_all_layers(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                       as_of: AsOf = None, fmt: str = "parquet") -> DataFrame:
    """Raw -> bronze -> silver -> gold in order; one row per written table with its layer and count."""
    lake = lake or Lakehouse(spark)
    bronze = ingest_bronze_all(spark, source_dir, lake, fmt=fmt)
    silver = publish_silver(spark, lake, as_of)
    gold = publish_gold(spark, lake)
    bronze_counts = bronze.select(F.lit("bronze").alias("layer"),
                                  F.concat(F.lit("bronze_"), "table_name").alias("table_name"),
                                  F.col("stored_rows").alias("row_count"))
    return (bronze_counts
            .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"))
            .unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")))


def quarantine_deals(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write raw deal rows that break a validity rule, with the first broken rule, beside silver."""
    lake = lake or Lakehouse(spark)
    rejected = quarantine_rejected_deals(read_input(spark, source_dir, "deals"))
    return lake.overwrite(rejected, lake.silver, QUARANTINE_TABLE)


def publish_silver_from_raw(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                            as_of: AsOf = None) -> DataFrame:
    """Ingest the five silver inputs into bronze, then publish the silver tables (repeated keys are not counted)."""
    lake = lake or Lakehouse(spark)
    at = run_time()
    for name in ("deals", "customers", "property_units", "agents", "listings"):
        ingest_table(lake, read_input(spark, source_dir, name), name, None, at)
    return publish_silver(spark, lake, as_of)


def publish_gold_from_raw(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None,
                          as_of: AsOf = None) -> DataFrame:
    """Refresh bronze and silver from ``source_dir``, then publish the ten gold tables."""
    lake = lake or Lakehouse(spark)
    publish_silver_from_raw(spark, source_dir, lake, as_of)
    return publish_gold(spark, lake)
