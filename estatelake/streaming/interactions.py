"""Streaming jobs over the web-interaction event log.

Events may land in any order and be delivered again at any time; a
redelivery is recognised by its ``interaction_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake.functions import normalize_text
from estatelake.schemas import INTERACTIONS
from estatelake.sources.catalog import Lakehouse
from estatelake.streaming.common import start

BRONZE_TABLE = "bronze_interactions"
DAILY_COUNTS_LOG = "interaction_counts_by_day_updates"
DAILY_COUNTS_TABLE = "interaction_counts_by_day"


def read_interaction_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Interaction files landing in ``landing_dir`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(INTERACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _event_time() -> F.Column:
    """When an event happened, but no later than it was received: a date in the future must not move the watermark.

    Watermarks need a TIMESTAMP; the local wall-clock value is read in the session time zone.
    """
    return F.least("interaction_time", "received_at").cast("timestamp")


def ingest_interactions(spark: SparkSession, landing_dir: str, lake: Lakehouse, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Store each event once in ``bronze_interactions``, all seven columns unchanged, however late it lands.

    Copies of an event share their receipt time, so a micro-batch is compared
    with the stored events of its own span of receipt dates only.  Each batch is one
    partition, sorted by receipt time, so the statistics of its few files show
    whether they hold such dates.  A batch that is run again after a failure
    replaces its own partition and is not compared with it.
    """
    fields = INTERACTIONS.fieldNames()
    lake.ensure_database(lake.bronze)
    table = lake.name(lake.bronze, BRONZE_TABLE)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in INTERACTIONS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, batch_id bigint) USING {lake.fmt} "
              f"PARTITIONED BY (batch_id) LOCATION '{lake.location(lake.bronze, BRONZE_TABLE)}'")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.dropDuplicates(["interaction_id"]).select(*fields, F.lit(batch_id).alias("batch_id"))
        first, last = events.agg(*[F.to_date(f("received_at")) for f in (F.min, F.max)]).first()
        stored = (batch.sparkSession.table(table)
                  .where(F.col("received_at").between(F.lit(first), F.date_add(F.lit(last), 1)) & (F.col("batch_id") != batch_id))
                  .select("interaction_id"))
        new = events.join(stored, "interaction_id", "left_anti").select(events.columns).sort("received_at").checkpoint()
        # The stream has a session of its own, so the setting stays there.
        batch.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        new.write.insertInto(table, overwrite=True)

    writer = (read_interaction_stream(spark, landing_dir).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(f"ingest_{BRONZE_TABLE}"))
    return start(writer, trigger)


def bronze_interactions(lake: Lakehouse) -> DataFrame:
    return lake.table(lake.bronze, BRONZE_TABLE).select(*INTERACTIONS.fieldNames())


def on_time_daily_counts(events: DataFrame, max_delay: str) -> DataFrame:
    """Streaming counts of distinct on-time events per (day, normalised type).

    An event is late when it was received more than ``max_delay`` after it
    happened; late events are filtered out by that rule, never by arrival
    order.  State is bounded: the watermark on event time lets a day's
    counts and its deduplication keys go once ``max_delay`` has passed.
    """
    late = F.col("received_at") > F.col("interaction_time") + F.expr(f"INTERVAL {max_delay}")
    on_time = events.filter(~F.coalesce(late, F.lit(True)))
    return (on_time.withColumn("__event", _event_time())
            .withWatermark("__event", max_delay)
            .dropDuplicatesWithinWatermark(["interaction_id"])
            .groupBy(F.window("__event", "1 day").alias("__day"),
                     F.to_date("interaction_time").alias("activity_date"),
                     normalize_text("interaction_type").alias("interaction_type"))
            .agg(F.count(F.lit(1)).alias("interactions"))
            .select(F.col("__day.start").alias("window_start"), "activity_date",
                    "interaction_type", "interactions"))


def count_interactions_by_day(spark: SparkSession, landing_dir: str, lake: Lakehouse, checkpoint: str,
                              max_delay: str = "48 hours", trigger: dict | None = None) -> StreamingQuery:
    """Maintain daily on-time interaction counts as events stream in.

    Each micro-batch emits the current count of every (day, type) it
    changed; the rows are appended to an update log, one partition per
    batch id and overwritten on replay, so the log is exactly-once.
    Counts only grow, so the current value of a group is its largest
    logged count (see :func:`daily_interaction_counts`).
    """
    counts = on_time_daily_counts(read_interaction_stream(spark, landing_dir), max_delay)
    location = lake.location(lake.gold, DAILY_COUNTS_LOG)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .format(lake.fmt).save(location))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("interaction_counts_by_day"))
    return start(writer, trigger)


def daily_interaction_counts(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Current daily counts: the latest (largest) logged count of each group, summed per day and type."""
    log = spark.read.format(lake.fmt).load(lake.location(lake.gold, DAILY_COUNTS_LOG))
    latest = log.groupBy("window_start", "activity_date", "interaction_type").agg(
        F.max("interactions").alias("interactions"))
    return latest.groupBy("activity_date", "interaction_type").agg(
        F.sum("interactions").cast("long").alias("interactions"))


def publish_daily_interaction_counts(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Write the current daily counts to the gold table ``interaction_counts_by_day``.

    Run after a stream run (or on a schedule) to give readers a compact
    table instead of the update log.
    """
    return lake.overwrite(daily_interaction_counts(spark, lake), lake.gold, DAILY_COUNTS_TABLE)
