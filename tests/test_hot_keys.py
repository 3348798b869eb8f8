"""Inputs where one key holds a third of all rows: results stay whole and exact."""

import datetime as dt

from pyspark.sql import functions as F

from estatelake.operators import cleaners, kpis
from estatelake.operators.fact import build_fact, dropped_rows
from estatelake.schemas import AGENTS, CUSTOMERS, DEALS, LISTINGS, PROPERTY_UNITS
from tests.builders import frame
from tests.test_plans import plan_of


def _hot_deals(spark, n=3000):
    # Made-up deals: a third have no buyer, a third go to one agent, a third repeat one id.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("T"), F.col("id"))).alias("transaction_id"),
        F.when(F.col("id") % 3 == 1, F.lit(None)).otherwise(F.concat(F.lit("C"), F.col("id") % 50)).alias("customer_id"),
        F.concat(F.lit("P"), F.col("id") % 40).alias("property_id"),
        F.when(F.col("id") % 3 == 2, F.lit("HOT_AGENT")).otherwise(F.concat(F.lit("A"), F.col("id") % 20)).alias("agent_id"),
        F.lit("Alpha").alias("city"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 400).cast("int")).alias("deal_date"),
        (F.lit(1000.0) + F.col("id")).alias("deal_price"),
        F.lit(10.0).alias("commission_amount"),
        F.lit("Cash").alias("payment_mode"), F.lit("Completed").alias("deal_status"),
    ).repartition(7)


def test_fact_and_kpis_with_hot_keys(spark):
    raw = _hot_deals(spark)
    assert raw.schema.fieldNames() == DEALS.fieldNames()
    customers = frame(spark, CUSTOMERS, [{"customer_id": f"C{i}", "age": 30, "home_city": "x"} for i in range(50)])
    agents = frame(spark, AGENTS, [{"agent_id": a, "agent_rating": 3.0} for a in [f"A{i}" for i in range(20)] + ["HOT_AGENT"]])
    fact = build_fact(cleaners.clean_deals(raw), cleaners.clean_customers(customers),
                      cleaners.clean_property_units(frame(spark, PROPERTY_UNITS, [])),
                      cleaners.clean_agents(agents), cleaners.clean_listings(frame(spark, LISTINGS, [])))
    # 2000 distinct ids plus the one hot id; its kept row is the smallest by the other columns.
    assert fact.count() == 2001
    hot = fact.filter("transaction_id = 'HOT'").collect()[0]
    assert hot.customer_id == "C0" and hot.agent_id == "A0"
    assert fact.filter("customer_id IS NULL").count() == 1000
    assert fact.filter("customer_id IS NULL AND home_city IS NOT NULL").count() == 0
    ranks = {r.agent_id: (r.total_commission, r.rank) for r in kpis.top_agents(fact).collect()}
    assert ranks["HOT_AGENT"] == (10.0 * 1000, 1)
    assert fact.filter("agent_id = 'HOT_AGENT' AND experience_level IS NULL").count() == 0
    # Surplus copies of the hot id survive through its kept row, so none is dropped.
    assert dropped_rows(raw, fact).count() == 0
    assert kpis.kpi_consistency_checks(fact).collect()[0].consistent


def test_a_hot_agents_deals_are_joined_in_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    agents = frame(spark, AGENTS, [{"agent_id": "HOT_AGENT", "agent_rating": 3.0, "agent_city": "Rome"}])
    empty = [clean(frame(spark, schema, [])) for clean, schema in (
        (cleaners.clean_customers, CUSTOMERS), (cleaners.clean_property_units, PROPERTY_UNITS), (cleaners.clean_listings, LISTINGS))]
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = build_fact(cleaners.clean_deals(_hot_deals(spark)), *empty[:2], cleaners.clean_agents(agents), empty[2])
        tasks = fact.where("agent_id = 'HOT_AGENT'").groupBy(F.spark_partition_id().alias("task"), "agent_city").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert {row.agent_city for row in tasks} == {"rome"}
    assert sum(row["count"] for row in tasks) == 1000 and max(row["count"] for row in tasks) < 500


def test_few_agents_are_joined_where_the_deals_lie_and_many_in_parts(spark):
    deals = cleaners.clean_deals(_hot_deals(spark))
    agents = cleaners.clean_agents(frame(spark, AGENTS, [{"agent_id": "HOT_AGENT", "agent_rating": 3.0, "agent_city": "Rome"}]))
    empty = [clean(frame(spark, schema, [])) for clean, schema in (
        (cleaners.clean_customers, CUSTOMERS), (cleaners.clean_property_units, PROPERTY_UNITS), (cleaners.clean_listings, LISTINGS))]
    few, many = (build_fact(deals, *empty[:2], agents, empty[2], few_agents=n) for n in (1, 0))
    assert sorted(few.collect(), key=str) == sorted(many.collect(), key=str)
    assert "__part" not in plan_of(spark, few) and "__part" in plan_of(spark, many)
