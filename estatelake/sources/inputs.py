"""Read the raw inputs of one landing folder under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from estatelake.schemas import INPUTS
from estatelake.sources.csv import read_csv_by_header


def read_input(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw input, ``<source_dir>/<name>.parquet`` or ``<name>.csv``, typed by its declared schema.

    CSV inputs (a file or a folder of files with a header) are bound to the
    schema by header name; a field that does not parse becomes NULL.
    """
    schema, _ = INPUTS[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv_by_header(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


@dataclass(frozen=True)
class RawInputs:
    """The five inputs that feed the silver layer, as lazy DataFrames."""

    deals: DataFrame
    customers: DataFrame
    property_units: DataFrame
    agents: DataFrame
    listings: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "RawInputs":
        return cls(*(read_input(spark, source_dir, n) for n in
                     ("deals", "customers", "property_units", "agents", "listings")))
