"""Physical-plan checks: no Python in batch plans, pruned scans, and no fact rows funnelled into one task."""

import uuid

import pytest

from estatelake.plans import reports
from tests.conftest import data_dir


def plan_of(spark, df) -> str:
    view = f"plan_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect()[0][0]


@pytest.mark.parametrize("name", ["build_fact", "revenue_by_city", "agent_scorecard", "silver_validation_report",
                                  "commission_efficiency", "deal_anomaly_detection", "bronze_quality_profile_all"])
def test_batch_plans_run_no_python(spark, name):
    plan = plan_of(spark, getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_kpi_without_dimension_columns_skips_the_dimension_joins(spark):
    plan = plan_of(spark, reports.revenue_by_city(spark, data_dir("sf0.001")))
    assert "Join" not in plan
    assert "GreaterThan(deal_price,0.0)" in plan


def test_running_revenue_never_moves_fact_rows_into_one_partition(spark):
    plan = plan_of(spark, reports.running_revenue(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["top_expensive_properties", "commission_efficiency"])
def test_top_k_reports_plan_a_distributed_top_k(spark, name):
    plan = plan_of(spark, getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_fact_join_never_shuffles_null_keys_to_one_partition(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(spark, reports.build_fact(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    # Deals are shuffled on the spread keys, which replace a NULL foreign key by the deal's id.
    assert "hashpartitioning(__key_customer_id" in plan and "hashpartitioning(__key_property_id" in plan


def test_running_revenue_cleans_the_deals_once(spark):
    plan = plan_of(spark, reports.running_revenue(spark, data_dir("sf0.001")))
    assert "GreaterThan(deal_price,0.0)" not in plan
