"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from estatelake.sources.catalog import Lakehouse

# State store that keeps keyed state on local disk (RocksDB) instead of the JVM heap;
# set it on the session before starting jobs whose state grows with the number of keys.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer, trigger: dict | None) -> StreamingQuery:
    """Start a stream; the default trigger processes what has landed and stops (resumable)."""
    trigger = trigger if trigger is not None else {"availableNow": True}
    return writer.trigger(**trigger).start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish, raising if the stream failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def register_table(spark: SparkSession, lake: Lakehouse, database: str, table: str, df: DataFrame) -> str:
    """Register an (initially empty) Parquet table at its lakehouse location; returns its location.

    A file sink writing there keeps a commit log beside the data, and reads
    of the table list only committed files, so the table belongs to that
    stream; batch writes to the same table would be hidden from readers.
    """
    lake.ensure_database(database)
    location = lake.location(database, table)
    if not lake.exists(database, table):
        spark.catalog.createTable(f"{database}.{table}", path=location, source=lake.fmt, schema=df.schema)
    return location
