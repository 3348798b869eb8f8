"""Hand-worked cases of the fact join, the KPIs and their edge behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelake.operators import cleaners, kpis
from estatelake.operators.fact import build_fact, dropped_rows, quarantine_rejected_deals
from estatelake.schemas import FACT_COLUMNS
from tests.builders import D, agents, customers, deal, deals, listings, properties


def _fact(spark, deal_rows, cust=(), prop=(), agent=(), lst=()):
    return build_fact(
        cleaners.clean_deals(deals(spark, deal_rows)),
        cleaners.clean_customers(customers(spark, list(cust))),
        cleaners.clean_property_units(properties(spark, list(prop)), F.lit(dt.date(2001, 6, 30))),
        cleaners.clean_agents(agents(spark, list(agent))),
        cleaners.clean_listings(listings(spark, list(lst))),
    )


def test_unmatched_deal_is_kept_with_defaults(spark):
    fact = _fact(spark, [deal(customer_id=None, property_id="PX", agent_id="AX", city=None)])
    assert fact.columns == list(FACT_COLUMNS)
    r = fact.collect()[0]
    assert r.income_band == "unknown" and r.agent_city == "unknown"
    assert r.home_city is None and r.property_type is None and r.listing_channel is None
    assert r.city_variation_flag == 1


def test_matched_deal_carries_dimension_columns(spark):
    fact = _fact(spark, [deal(city=" alpha ")],
                 cust=[{"customer_id": "C1", "age": 30, "income_band": "Upper"}],
                 prop=[{"property_id": "P1", "size_sqm": 10.0, "list_price": 20_000_000.0, "city": "ALPHA"}],
                 agent=[{"agent_id": "A1", "agent_rating": 4.0, "experience_years": 5.0}],
                 lst=[{"listing_id": "L1", "property_id": "P1", "listed_price": 1.0, "days_on_market": 3, "sold_flag": 1}])
    r = fact.collect()[0]
    assert (r.income_band, r.property_category, r.experience_level, r.sold_flag) == ("high", "high", "mid", 1)
    assert r.city_variation_flag == 0 and r.property_city == "alpha"


def test_null_foreign_key_never_matches_even_if_its_spread_value_does(spark):
    # A NULL customer id is spread by the transaction id; a customer with that id must not match.
    fact = _fact(spark, [deal(transaction_id="C9", customer_id=None)],
                 cust=[{"customer_id": "C9", "age": 30, "home_city": "x"}])
    assert fact.collect()[0].home_city is None


def test_dropped_rows_and_quarantine(spark):
    raw = deals(spark, [deal(transaction_id="1"), deal(transaction_id="1", deal_price=None),
                        deal(transaction_id="2", deal_price=None), deal(transaction_id=None)])
    fact = _fact(spark, [deal(transaction_id="1")])
    got = sorted((r.transaction_id or "") for r in dropped_rows(raw, fact).collect())
    assert got == ["", "2"]
    reasons = {(r.transaction_id, r.reason) for r in quarantine_rejected_deals(raw).collect()}
    assert reasons == {("1", "bad_deal_price"), ("2", "bad_deal_price"), (None, "missing_transaction_id")}


def test_quarantine_reason_order(spark):
    raw = deals(spark, [deal(transaction_id="a", deal_date=None, deal_price=None),
                        deal(transaction_id="b", commission_amount=100.0),
                        deal(transaction_id="c", commission_amount=None),
                        deal(transaction_id="d")])
    got = {r.transaction_id: r.reason for r in quarantine_rejected_deals(raw).collect()}
    assert got == {"a": "missing_deal_date", "b": "bad_commission", "c": "bad_commission"}


@pytest.fixture()
def small_fact(spark):
    rows = [deal(transaction_id="T1", agent_id="A", deal_date=D(2020, 1, 1), deal_price=10.0, commission_amount=9.0 / 10),
            deal(transaction_id="T2", agent_id="B", deal_date=D(2020, 1, 1), deal_price=20.0, commission_amount=9.0),
            deal(transaction_id="T3", agent_id="C", deal_date=D(2020, 1, 2), deal_price=5.0, commission_amount=5.0 - 0.5)]
    return _fact(spark, rows)


def test_running_revenue_shares_value_within_a_date(spark, small_fact):
    got = {r.transaction_id: r.running_revenue for r in kpis.running_revenue(small_fact).collect()}
    assert got == {"T1": 30.0, "T2": 30.0, "T3": 35.0}


def test_top_agents_ties_share_rank_and_leave_gap(spark):
    fact = _fact(spark, [deal(transaction_id="1", agent_id="x", deal_price=100.0, commission_amount=9.0),
                         deal(transaction_id="2", agent_id="y", deal_price=100.0, commission_amount=9.0),
                         deal(transaction_id="3", agent_id="z", deal_price=100.0, commission_amount=5.0)])
    got = sorted((r.agent_id, r.rank) for r in kpis.top_agents(fact).collect())
    assert got == [("x", 1), ("y", 1), ("z", 3)]


def test_top_expensive_breaks_ties_by_smallest_transaction_id(spark):
    fact = _fact(spark, [deal(transaction_id=f"T{i:02d}", deal_price=50.0, commission_amount=1.0) for i in range(11)])
    got = [r.transaction_id for r in kpis.top_expensive_properties(fact).collect()]
    assert got == [f"T{i:02d}" for i in range(10)]


def test_commission_efficiency_means_rounded_ratios(spark):
    fact = _fact(spark, [deal(transaction_id="1", agent_id="A", deal_price=3.0, commission_amount=1.0),
                         deal(transaction_id="2", agent_id="A", deal_price=100.0, commission_amount=10.0)])
    got = kpis.commission_efficiency(fact).collect()
    assert [(r.agent_id, r.avg_commission_ratio) for r in got] == [("A", pytest.approx(0.21665, abs=1e-12))]


def test_half_way_ratio_rounds_up(spark):
    fact = _fact(spark, [deal(transaction_id="1", agent_id="A", deal_price=100000.0, commission_amount=15.0)])
    assert kpis.commission_efficiency(fact).collect()[0].avg_commission_ratio == pytest.approx(0.0002)


def test_listing_conversion_counts_deals_and_null_channel(spark):
    lst = [{"listing_id": "L1", "property_id": "P1", "listed_price": 1.0, "days_on_market": 1,
            "listing_channel": "Web", "sold_flag": f} for f in [1]]
    rows = [deal(transaction_id="1", property_id="P1"), deal(transaction_id="2", property_id="P1"),
            deal(transaction_id="3", property_id="P1"), deal(transaction_id="4", property_id="P9")]
    fact = _fact(spark, rows, lst=lst)
    got = {r.listing_channel: (r.total_listings, r.sold_count, r.conversion_rate)
           for r in kpis.listing_conversion_rate(fact).collect()}
    assert got == {"web": (3, 3, 1.0), None: (1, None, None)}


def test_listing_conversion_with_null_and_zero_flags(spark):
    lst = [{"listing_id": f"L{p}", "property_id": p, "listed_price": 1.0, "days_on_market": 1,
            "listing_channel": "web", "sold_flag": f} for p, f in [("P1", 1), ("P2", 0), ("P3", None)]]
    rows = [deal(transaction_id=p, property_id=p) for p in ["P1", "P2", "P3"]]
    got = kpis.listing_conversion_rate(_fact(spark, rows, lst=lst)).collect()
    assert [(r.total_listings, r.sold_count, r.conversion_rate) for r in got] == [(3, 1, 0.3333)]


def test_premium_buyers_exclude_luxury_and_unknown(spark):
    cust = [{"customer_id": "C1", "age": 30, "income_band": "High"}, {"customer_id": "C2", "age": 30}]
    prop = [{"property_id": "PH", "size_sqm": 1.0, "list_price": 20_000_000.0},
            {"property_id": "PL", "size_sqm": 1.0, "list_price": 40_000_000.0}]
    rows = [deal(transaction_id="1", property_id="PH"), deal(transaction_id="2", property_id="PL"),
            deal(transaction_id="3", property_id="PH", customer_id="C2")]
    got = kpis.premium_buyers(_fact(spark, rows, cust=cust, prop=prop)).collect()
    assert [(r.income_band, r.premium_purchases) for r in got] == [("high", 1)]


def test_buyer_type_groups_null_buyers_as_one(spark):
    rows = [deal(transaction_id="1", customer_id=None), deal(transaction_id="2", customer_id=None),
            deal(transaction_id="3", customer_id="C")]
    got = {r.customer_id: (r.purchase_count, r.buyer_type) for r in kpis.buyer_type(_fact(spark, rows)).collect()}
    assert got == {None: (2, "Repeat"), "C": (1, "New")}


def test_agent_ranking_is_within_agent_city(spark):
    ag = [{"agent_id": "A", "agent_city": "X", "agent_rating": 1.0},
          {"agent_id": "B", "agent_city": "X", "agent_rating": 1.0},
          {"agent_id": "C", "agent_city": "Y", "agent_rating": 1.0}]
    rows = [deal(transaction_id="1", agent_id="A", deal_price=10.0, commission_amount=1.0),
            deal(transaction_id="2", agent_id="B", deal_price=20.0, commission_amount=1.0),
            deal(transaction_id="3", agent_id="C", deal_price=5.0, commission_amount=1.0),
            deal(transaction_id="4", agent_id="Z", deal_price=5.0, commission_amount=1.0)]
    got = {(r.agent_id, r.agent_city): r.rank for r in kpis.agent_ranking(_fact(spark, rows, agent=ag)).collect()}
    assert got == {("A", "x"): 2, ("B", "x"): 1, ("C", "y"): 1, ("Z", "unknown"): 1}


def test_running_revenue_by_city_and_monthly_city(spark, small_fact):
    got = [(r.deal_date, r.daily_revenue, r.running_revenue)
           for r in kpis.running_revenue_by_city(small_fact).orderBy("deal_date").collect()]
    assert got == [(D(2020, 1, 1), 30.0, 30.0), (D(2020, 1, 2), 5.0, 35.0)]
    m = kpis.monthly_revenue_by_city(small_fact).collect()
    assert [(r.year_month, r.city, r.deals, r.revenue) for r in m] == [("2020-01", "alpha", 3, 35.0)]


def test_kpis_on_empty_fact(spark):
    fact = _fact(spark, [])
    row = kpis.kpi_consistency_checks(fact).collect()[0]
    assert row.fact_rows == 0 and row.consistent is True
    assert kpis.revenue_by_city(fact).count() == 0 and kpis.running_revenue(fact).count() == 0


def test_fact_joins_carry_no_columns_that_follow_from_others(spark):
    fact = build_fact(
        cleaners.clean_deals(deals(spark, [deal()])),
        cleaners.clean_customers(customers(spark, [{"customer_id": "C1", "age": 40}])),
        cleaners.clean_property_units(properties(spark, [{"property_id": "P1", "size_sqm": 1.0, "list_price": 1.0}])),
        cleaners.clean_agents(agents(spark, [{"agent_id": "A1", "agent_rating": 1.0}])),
        cleaners.clean_listings(listings(spark, [{"listing_id": "L1", "property_id": "P1", "listed_price": 1.0, "days_on_market": 1}])))
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "AS price_category" in plan and "AS price_category" not in plan[plan.index("Join "):]
