"""Quality checks: verdicts, percentages, and empty inputs (zero counts, NULL percentages)."""

import datetime as dt

from pyspark.sql import functions as F

from estatelake.operators import cleaners, quality
from estatelake.operators.fact import build_fact, dropped_rows
from tests.builders import D, agents, customers, deal, deals, listings, properties


def as_of():
    return F.lit(dt.date(2021, 1, 1))


def _fact(spark, deal_rows, agent_rows=()):
    return build_fact(
        cleaners.clean_deals(deals(spark, deal_rows)), cleaners.clean_customers(customers(spark, [])),
        cleaners.clean_property_units(properties(spark, []), as_of()),
        cleaners.clean_agents(agents(spark, list(agent_rows))), cleaners.clean_listings(listings(spark, [])))


def test_join_integrity_one_row_missing_only_its_agent(spark):
    fact = build_fact(
        cleaners.clean_deals(deals(spark, [deal()])),
        cleaners.clean_customers(customers(spark, [{"customer_id": "C1", "age": 30, "home_city": "a"}])),
        cleaners.clean_property_units(properties(spark, [{"property_id": "P1", "size_sqm": 1.0, "list_price": 1.0}]), as_of()),
        cleaners.clean_agents(agents(spark, [])), cleaners.clean_listings(listings(spark, [])))
    r = quality.join_integrity(fact).collect()[0]
    assert (r.missing_customers, r.missing_properties, r.missing_agents) == (0, 0, 1)
    assert (r.join_success, r.join_success_legacy, r.pct_missing_agents) == (66.67, 100.0, 100.0)


def test_empty_inputs_give_zero_counts_and_null_percentages(spark):
    fact = _fact(spark, [])
    ji = quality.join_integrity(fact).collect()[0]
    assert ji.total_rows == 0 and ji.missing_agents == 0 and ji.pct_missing_agents is None and ji.join_success is None
    assert quality.listing_coverage(fact).collect()[0].pct_missing_listings is None
    ret = quality.retention(deals(spark, []), fact).collect()[0]
    assert (ret.bronze_rows, ret.fact_rows, ret.retention_pct, ret.drop_pct) == (0, 0, None, None)
    prof = quality.null_profile(deals(spark, [])).collect()
    assert len(prof) == 10 and all(r.null_count == 0 for r in prof)
    assert [r.position for r in prof] == list(range(1, 11))


def test_readiness_gate_verdicts(spark):
    ok = quality.readiness_gate(_fact(spark, [deal(deal_date=D(2020, 1, 1))]), as_of()).collect()[0]
    assert ok.verdict == "PRODUCTION READY"
    bad = quality.readiness_gate(_fact(spark, [deal(agent_id=None)]), as_of()).collect()[0]
    assert (bad.critical_nulls, bad.verdict) == (1, "NEEDS ATTENTION")
    future = quality.readiness_gate(_fact(spark, [deal(deal_date=D(2022, 1, 1))]), as_of()).collect()[0]
    assert (future.future_dates, future.verdict) == (1, "NEEDS ATTENTION")


def test_commission_rule_check_on_raw_rows_allows_equality(spark):
    raw = deals(spark, [deal(transaction_id="1", commission_amount=100.0), deal(transaction_id="2", commission_amount=101.0)])
    got = {r.invalid_commission: r.row_count for r in quality.commission_rule_check(raw).collect()}
    assert got == {False: 1, True: 1}


def test_retention_and_drop_reasons(spark):
    raw = deals(spark, [deal(transaction_id="1"), deal(transaction_id="1"), deal(transaction_id="2", deal_price=None),
                        deal(transaction_id=None)])
    fact = _fact(spark, [deal(transaction_id="1")])
    ret = quality.retention(raw, fact).collect()[0]
    assert (ret.rows_dropped, ret.retention_pct, ret.drop_pct) == (3, 25.0, 75.0)
    dr = quality.drop_reasons(dropped_rows(raw, fact)).collect()[0]
    assert (dr.unmatched_rows, dr.null_price_rows) == (2, 1)


def test_duplicate_keys_count_keys_not_surplus_rows(spark):
    raw = deals(spark, [deal(transaction_id="1")] * 3 + [deal(transaction_id=None)] * 2 + [deal(transaction_id="2")])
    got = {r.transaction_id: r.occurrences for r in quality.duplicate_keys(raw, "transaction_id").collect()}
    assert got == {"1": 3, None: 2}


def test_table_shape_and_reconcile(spark):
    fact = _fact(spark, [deal()])
    shape = quality.table_shape(fact).collect()
    assert len(shape) == 28 and shape[0].column_name == "property_id" and shape[5].data_type == "date"
    assert {r.row_count for r in shape} == {1} and {r.column_count for r in shape} == {28}
    rc = quality.reconcile_counts(deals(spark, [deal()]), deals(spark, [])).collect()[0]
    assert (rc.source_count, rc.stored_count, rc.status) == (1, 0, "MISMATCH")


def test_validation_report_and_opt_in_gate(spark):
    raw = deals(spark, [deal(), deal(transaction_id="X", deal_price=None)])
    fact = _fact(spark, [deal()])
    rep = quality.silver_validation_report(raw, fact, dropped_rows(raw, fact), as_of())
    r = rep.collect()[0]
    assert (r.total_rows, r.bronze_rows, r.unmatched_rows, r.null_price_rows, r.city_mismatches) == (1, 2, 1, 1, 1)
    assert r.verdict == "PRODUCTION READY"
    quality.assert_ready(rep)


def test_report_job_can_stop_a_run_that_is_not_ready(spark):
    import pytest

    from estatelake.plans import reports
    from tests.conftest import data_dir

    with pytest.raises(ValueError, match="not production ready"):
        reports.silver_validation_report(spark, data_dir("sf0.001"), as_of="2001-01-01", fail_when_not_ready=True)
