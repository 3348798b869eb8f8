"""Intermediate tables that outlive the loss of an executor.

A written table cuts lineage like a checkpoint does, but keeps column
pruning and lets adaptive execution split skewed joins on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; where none is set, one beneath the warehouse, which is shared too."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate").rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """The path of a folder beneath the shared one that no other run uses."""
    return f"{shared_folder(spark)}/stored-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new Parquet folder beneath the shared folder and read it from there."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
