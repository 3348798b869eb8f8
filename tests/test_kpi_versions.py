"""Kept KPI versions, their differences, and the erasure of buyers from everything stored."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from estatelake.plans.erasure import _distinct_ids, _without_ids, erase_buyers
from estatelake.plans.kpi_versions import compare_kpi_versions, keep_kpi_version, row_changes


def test_rows_match_by_key_and_within_rounding(spark):
    schema = "city string, total double, n int"
    old = spark.createDataFrame([("a", 1.0, 1), (None, 2.0, None), ("gone", 1.0, 1), ("c", None, 1), ("d", 5.0, 5), ("e", float("nan"), 1)], schema)
    new = spark.createDataFrame([("a", 1.0 + 1e-12, 1), (None, 2.0, None), ("new", 1.0, 1), ("c", 0.0, 1), ("d", 5.0, 6), ("e", float("nan"), 1)], schema)
    found = {(r.change, r.old and r.old.city, r.new and r.new.city) for r in row_changes(old, new, ("city",)).collect()}
    assert found == {("removed", "gone", None), ("added", None, "new"), ("changed", "c", "c"), ("changed", "d", "d")}
    assert row_changes(new, new, ("city",)).isEmpty()


def test_texts_are_compared_as_numbers(spark):
    columns = [f"t{i}" for i in range(9)]
    old = spark.createDataFrame([("k1", *"abcdefghi"), ("k2", *"abcdefghi"), ("k3", *[None] * 9)], ["k", *columns])
    new = spark.createDataFrame([("k1", *"abcdefghi"), ("k2", *"abcdefgh", None), ("k4", *"xbcdefghi")], ["k", *columns])
    changes = row_changes(old, new, ("k",))
    found = {r.change: (r.old and tuple(r.old), r.new and tuple(r.new)) for r in changes.collect()}
    assert found == {"changed": (("k2", *"abcdefghi"), ("k2", *"abcdefgh", None)), "removed": (("k3", *[None] * 9), None),
                     "added": (None, ("k4", *"xbcdefghi"))}
    assert "array_position" in changes._jdf.queryExecution().optimizedPlan().toString()


def parquet_values(folder: str, column: str) -> set:
    """All values of a column in any file beneath a folder, wherever the catalog points."""
    found = set()
    for file in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(file).read()
        for name in ("old", "new"):
            if name in table.column_names:
                found |= {row[column] for row in table.column(name).to_pylist() if row and column in row}
        if column in table.column_names:
            found |= set(table.column(column).to_pylist())
    return found


def test_few_buyers_are_found_without_moving_the_rows(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([("C1", 1), ("C2", 2), (None, 3)], "customer_id string, n int")
        kept = _without_ids(rows, _distinct_ids(spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string")))
        assert sorted(kept.collect(), key=lambda r: r.n) == [(None, 1), ("C2", 2), (None, 3)]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
