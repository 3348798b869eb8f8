"""The command line lists reports and runs one end to end."""

from estatelake.__main__ import _report_names, main
from tests.conftest import data_dir


def test_lists_every_report():
    names = _report_names()
    assert {"revenue_by_city", "build_fact", "silver_validation_report", "top_agents"} <= set(names)


def test_report_writes_parquet(spark, scratch_dir, capsys):
    out = f"{scratch_dir}/revenue"
    assert main(["report", "revenue_by_city", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["city", "total_revenue"]


def test_validate_exit_status(spark):
    # Deals dated after this reference date make the fact not production ready.
    assert main(["validate", data_dir("sf0.001"), "--as-of", "2001-01-01"]) == 1
