"""Search phases: a buyer's web activity without long breaks, kept up to date while events arrive.

A phase stays open while an event that still counts could extend it.  The events of open phases
are the only state: each micro-batch stores them anew, as the partition of its batch number, and adds
the phases that it closed.  A batch that is run again after a failure starts from the same
earlier partition and replaces its own, so nothing is counted twice.  Events are expected in
order of receipt; their own times may be in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake.sources.catalog import Lakehouse
from estatelake.streaming.common import start
from estatelake.streaming.interactions import read_interaction_stream

OPEN_EVENTS = "search_phase_open_events"
CLOSED_PHASES = "search_phases_closed"
EVENT = "interaction_id string, customer_id string, property_id string, interaction_time timestamp_ntz"
PHASE = "customer_id string, phase_start timestamp_ntz, phase_end timestamp_ntz, events bigint, properties bigint"


def search_phases(events: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per buyer and phase: the longest runs of events that are each less than ``gap_days`` days apart.

    Each event must occur once.  Events of one day are always in the same phase, so runs are found over days:
    a very active buyer has no more of them than others.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    dated = events.withColumn("day", F.to_date("interaction_time"))
    days = dated.groupBy("customer_id", "day").agg(
        F.min("interaction_time").alias("first"), F.max("interaction_time").alias("last"), F.count("*").alias("n"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    apart = F.col("first") >= F.lag("last").over(by_day) + F.expr(f"INTERVAL {gap_days} DAYS")
    phased = (days.withColumn("begins", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("phase", F.sum("begins").over(by_day)))
    seen = (dated.where("property_id IS NOT NULL").select("customer_id", "day", "property_id").distinct()
            .join(phased.select("customer_id", "day", "phase"), ["customer_id", "day"])
            .select("customer_id", "phase", "property_id").distinct()
            .groupBy("customer_id", "phase").agg(F.count("*").alias("properties")))
    return (phased.groupBy("customer_id", "phase")
            .agg(F.min("first").alias("phase_start"), F.max("last").alias("phase_end"), F.sum("n").alias("events"))
            .join(seen, ["customer_id", "phase"], "left")
            .select("customer_id", "phase_start", "phase_end", "events", F.coalesce("properties", F.lit(0)).alias("properties")))


def maintain_search_phases(spark: SparkSession, landing_dir: str, lake: Lakehouse, checkpoint: str, gap_days: int = 30,
                           max_delay: str = "48 hours", trigger: dict | None = None) -> StreamingQuery:
    """Follow landing interaction files; read the result with :func:`buyer_search_phases`.

    Events without a buyer and those received more than ``max_delay`` after they happened never count.
    """
    lake.ensure_database(lake.gold)
    for table, columns in ((OPEN_EVENTS, EVENT), (CLOSED_PHASES, PHASE)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.name(lake.gold, table)} ({columns}, batch_id bigint) USING {lake.fmt} "
                  f"PARTITIONED BY (batch_id) LOCATION '{lake.location(lake.gold, table)}'")
    delay, gap = F.expr(f"INTERVAL {max_delay}"), F.expr(f"INTERVAL {gap_days} DAYS")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        received = batch.agg(F.max("received_at")).first()[0]
        on_time = batch.where(F.col("customer_id").isNotNull() & (F.col("received_at") <= F.col("interaction_time") + delay))
        earlier = session.table(lake.name(lake.gold, OPEN_EVENTS)).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        events = earlier.unionByName(on_time.select(earlier.columns)).dropDuplicates(["interaction_id"]).checkpoint()
        # Later events that count happened no earlier than the last receipt less the delay.
        closed = F.col("phase_end") + gap <= F.lit(received).cast("timestamp_ntz") - delay
        phases = search_phases(events, gap_days).withColumn("closed", closed).checkpoint()
        still_open = phases.where("NOT closed").select(F.col("customer_id").alias("buyer"), "phase_start", "phase_end")
        kept = events.join(still_open, (F.col("buyer") == F.col("customer_id"))
                           & F.col("interaction_time").between(F.col("phase_start"), F.col("phase_end")), "left_semi")
        # The stream has a session of its own, so the setting stays there.
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        for rows, table in ((phases.where("closed").drop("closed"), CLOSED_PHASES), (kept, OPEN_EVENTS)):
            rows.withColumn("batch_id", F.lit(batch_id)).write.insertInto(lake.name(lake.gold, table), overwrite=True)

    writer = (read_interaction_stream(spark, landing_dir).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("search_phases"))
    return start(writer, trigger)


def buyer_search_phases(lake: Lakehouse, gap_days: int = 30) -> DataFrame:
    """All phases so far, those still open included."""
    closed, events = (lake.table(lake.gold, table) for table in (CLOSED_PHASES, OPEN_EVENTS))
    last = closed.select("batch_id").union(events.select("batch_id")).agg(F.max("batch_id")).first()[0]
    current = events.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
    return closed.drop("batch_id").unionByName(search_phases(current, gap_days))
