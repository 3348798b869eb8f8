"""Shared plumbing of the jobs: reference dates and the fact built from a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.fact import fact_from_raw
from estatelake.sources.inputs import RawInputs

AsOf = dt.date | str | None


def as_of_column(as_of: AsOf) -> Column:
    """The reference date as a DATE column; None means the run date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def fact_from_folder(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean the raw inputs of ``source_dir`` and build the silver fact (not stored)."""
    return fact_from_raw(RawInputs.from_folder(spark, source_dir), as_of_column(as_of))
