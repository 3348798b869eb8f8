"""Streaming jobs over raw deal files.

``ingest_deal_files`` appends each newly landed file to bronze exactly
once.  ``maintain_deal_kpis`` keeps monthly deal counts and revenue per
city current while deals stream in, in any order: per transaction id the
row counts that a batch clean would keep (the valid row whose other
columns sort first), and when a later copy replaces it, the old row's
contribution is retracted and the new one's added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake.functions import calendar_parts, normalize_text
from estatelake.operators.cleaners import deal_rules
from estatelake.operators.rows import keep_valid
from estatelake.plans.layers import audit_columns, concurrently
from estatelake.schemas import DEALS
from estatelake.sources.catalog import DELIVERY, Lakehouse
from estatelake.streaming.common import register_table, start

MONTHLY_TABLE = "monthly_sales_stream"
CITY_TABLE = "revenue_by_city_stream"
MONTH_CITY_TABLE = "monthly_revenue_by_city_stream"

# Per batch of a stream, its valid rows, and what it changed per month and city.
ARRIVED_TABLE, CHANGES_TABLE = "silver_deal_stream_rows", "silver_deal_stream_changes"

# Columns compared, in table order, to choose the kept row of a transaction id.
KEPT_COLUMNS = [f.name for f in DEALS.fields if f.name != "transaction_id"]


def read_deal_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw deal files landing in ``landing_dir`` (any depth) as a stream under the declared schema."""
    reader = spark.readStream.schema(DEALS).option("recursiveFileLookup", True)
    if fmt == "csv":
        # A stream binds the declared schema by position; checking each file's header
        # against it makes a file with other column order fail instead of misbinding.
        reader = (reader.option("header", True).option("enforceSchema", False)
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(landing_dir)


def ingest_deal_files(spark: SparkSession, landing_dir: str, lake: Lakehouse, checkpoint: str,
                      fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Append newly landed deal files to ``bronze_deals``, each file once, values unchanged.

    ``source_file`` is the file's name and ``ingestion_time`` the time its
    micro-batch was stored.  The file source records every file it has
    taken in ``checkpoint``, so a restart reads only files not seen before,
    and the file sink's commit log keeps the append exactly-once.
    """
    deals = read_deal_stream(spark, landing_dir, fmt)
    stored = deals.select(*DEALS.fieldNames(),
                          F.current_timestamp().alias("ingestion_time"),
                          F.col("_metadata.file_name").alias("source_file"),
                          F.lit("bronze").alias("layer"))
    location = register_table(spark, lake, lake.bronze, "bronze_deals",
                              audit_columns(spark.createDataFrame([], DEALS), "", None))
    writer = (stored.writeStream.format(lake.fmt).outputMode("append")
              .option("path", location).option("checkpointLocation", checkpoint)
              .queryName("ingest_bronze_deals_files"))
    return start(writer, trigger)


def kept_row_deltas(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Signed changes of the kept row per transaction id when the ``arrived`` rows follow the ``earlier`` ones.

    The arrived rows are moved to their transaction ids once, for choosing the first of each and for comparing it.
    """
    row = F.struct(*KEPT_COLUMNS)
    before = (earlier.join(arrived, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.min(row).alias("old")))
    changed = (arrived.groupBy("transaction_id").agg(F.min(row).alias("new")).join(before, "transaction_id", "left")
               .where("old IS NULL OR new < old"))
    signed = [F.struct(F.lit(sign).alias("sign"), *[F.col(f"{side}.{c}").alias(c) for c in ("city", "deal_date", "deal_price")])
              for sign, side in ((1, "new"), (-1, "old"))]
    return changed.select("transaction_id", F.inline(F.array(*signed))).where("deal_date IS NOT NULL")


def month_city_totals(deltas: DataFrame) -> DataFrame:
    """Net deal count and revenue per (month, cleaned city): a small, bounded aggregate."""
    year_month, _ = calendar_parts("deal_date")
    return (deltas.groupBy(year_month.alias("year_month"), normalize_text("city").alias("city"))
            .agg(F.sum("sign").cast("long").alias("deals"),
                 F.sum(F.col("sign") * F.col("deal_price")).alias("revenue")))


def maintain_deal_kpis(spark: SparkSession, landing_dir: str, lake: Lakehouse, checkpoint: str,
                       fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Keep gold monthly deal counts and revenue per city current as deals stream in.

    The valid rows of each micro-batch are stored once and compared with the earlier rows of their ids.  What it changes per month and city is stored once, too, and the gold tables are overwritten with the sum of
    all changes: replaying a batch writes the same tables again.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream's id stays the same over restarts from its checkpoint.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        delivery = f"{stream}-{batch_id:012}"
        valid = keep_valid(batch, [rule for _, rule in deal_rules()]).select(*DEALS.fieldNames())
        lake.append(valid, lake.silver, ARRIVED_TABLE, delivery)
        rows = lake.table(lake.silver, ARRIVED_TABLE)
        own = F.col(DELIVERY).between(f"{stream}-", delivery)
        deltas = kept_row_deltas(rows.where(F.col(DELIVERY) == delivery), rows.where(own & (F.col(DELIVERY) < delivery)))
        lake.append(month_city_totals(deltas), lake.silver, CHANGES_TABLE, delivery)
        totals = (lake.table(lake.silver, CHANGES_TABLE).where(own).groupBy("year_month", "city")
                  .agg(F.sum("deals").alias("deals"), F.sum("revenue").alias("revenue")))
        stored = lake.overwrite(totals.where("deals != 0"), lake.gold, MONTH_CITY_TABLE)
        kpis = {MONTHLY_TABLE: stored.groupBy("year_month").agg(F.sum("deals").cast("long").alias("total_sales")),
                CITY_TABLE: stored.groupBy("city").agg(F.sum("revenue").alias("total_revenue"))}
        concurrently(lambda kpi: lake.overwrite(kpi[1], lake.gold, kpi[0]), list(kpis.items()))

    writer = (read_deal_stream(spark, landing_dir, fmt).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("deal_kpis"))
    return start(writer, trigger)
