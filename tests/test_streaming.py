"""Streaming jobs with restarts: results equal their batch counterparts, nothing lost or doubled."""

import datetime as dt
import os
import uuid

import pytest

from estatelake.operators import cleaners, kpis
from estatelake.schemas import INTERACTIONS
from estatelake.sources.catalog import Lakehouse
from estatelake.sources.inputs import read_input
from estatelake.streaming import deals as deal_streams
from estatelake.streaming import interactions as interaction_streams
from estatelake.streaming import phases as phase_streams
from estatelake.streaming.common import run_to_completion
from tests.builders import D, deal, deals
from tests.compare import normalise
from tests.conftest import data_dir


@pytest.fixture()
def lake(spark, scratch_dir):
    tag = uuid.uuid4().hex[:6]
    return Lakehouse(spark, root=os.path.join(scratch_dir, "lake"),
                     bronze=f"b_{tag}", silver=f"s_{tag}", gold=f"g_{tag}")


def _paths(scratch_dir):
    return os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")


def test_deal_kpis_follow_the_kept_row_across_restarts(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    arrivals = [
        [deal(transaction_id="T1", customer_id="C5", city="Alpha", deal_price=100.0),
         deal(transaction_id="T2", city="Beta", deal_date=D(2020, 2, 1), deal_price=50.0)],
        # A later copy of T1 that sorts first replaces it: its city and month move.
        [deal(transaction_id="T1", customer_id="C1", city="Gamma", deal_date=D(2020, 3, 1), deal_price=70.0),
         deal(transaction_id="T3", deal_price=None)],
        # A copy that sorts after the kept row, and an exact redelivery, change nothing.
        [deal(transaction_id="T1", customer_id="C9", city="Delta", deal_price=999.0),
         deal(transaction_id="T2", city="Beta", deal_date=D(2020, 2, 1), deal_price=50.0)],
    ]
    for rows in arrivals:
        deals(spark, rows).write.mode("append").parquet(landing)
        run_to_completion(deal_streams.maintain_deal_kpis(spark, landing, lake, checkpoint))
    run_to_completion(deal_streams.maintain_deal_kpis(spark, landing, lake, checkpoint))
    batch = cleaners.clean_deals(deals(spark, [r for rows in arrivals for r in rows]))
    monthly = lake.table(lake.gold, deal_streams.MONTHLY_TABLE)
    city = lake.table(lake.gold, deal_streams.CITY_TABLE)
    assert normalise(monthly.collect()) == normalise(kpis.monthly_sales(batch).collect())
    assert normalise(city.collect()) == normalise(kpis.revenue_by_city(batch).collect())
    assert {r.city: r.total_revenue for r in city.collect()} == {"gamma": 70.0, "beta": 50.0}


def test_deal_kpis_need_no_state_or_python_per_deal(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    deals(spark, [deal(transaction_id=f"T{i}") for i in range(50)]).write.parquet(landing)
    query = deal_streams.maintain_deal_kpis(spark, landing, lake, checkpoint)
    run_to_completion(query)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [50]
    assert not any(p["stateOperators"] for p in query.recentProgress)


def test_copies_in_one_batch_count_once(spark):
    rows = [deal(transaction_id="T1", customer_id=c, city=c, deal_price=100.0) for c in ("C2", "C1", "C1", "C3")]
    deltas = deal_streams.kept_row_deltas(deals(spark, rows), deals(spark, []))
    assert [(r.sign, r.city) for r in deltas.collect()] == [(1, "C1")]


def test_deal_kpis_of_a_new_stream_start_afresh(spark, lake, scratch_dir):
    landing, _ = _paths(scratch_dir)
    deals(spark, [deal(transaction_id="T1"), deal(transaction_id="T2")]).write.parquet(landing)
    for name in ("first", "second"):
        run_to_completion(deal_streams.maintain_deal_kpis(spark, landing, lake, os.path.join(scratch_dir, name)))
        assert [tuple(r) for r in lake.table(lake.gold, deal_streams.MONTHLY_TABLE).collect()] == [("2020-01", 2)]


def _events(spark, rows):
    names = INTERACTIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INTERACTIONS)


def test_interaction_ingest_drops_redeliveries_across_restarts(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    t0 = dt.datetime(2024, 5, 1, 10, 0, 0)
    ev = lambda i, minutes: {"interaction_id": f"I{i}", "customer_id": "C1", "interaction_type": "View",
                             "interaction_time": t0, "received_at": t0 + dt.timedelta(minutes=minutes),
                             "notes": "x" * (5000 if i == 1 else 1)}
    arrivals = [[ev(1, 1), ev(2, 2), ev(1, 1)], [ev(2, 2), ev(3, 30)], [ev(3, 30), ev(4, 40)]]
    for rows in arrivals:
        _events(spark, rows).write.mode("append").parquet(landing)
        run_to_completion(interaction_streams.ingest_interactions(spark, landing, lake, checkpoint))
    stored = interaction_streams.bronze_interactions(lake)
    assert sorted(r.interaction_id for r in stored.collect()) == ["I1", "I2", "I3", "I4"]
    assert {len(r.notes) for r in stored.collect()} == {5000, 1}


def test_interaction_ingest_keeps_events_that_land_out_of_order(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)

    def event(day):
        at = dt.datetime(2024, 5, day, 10)
        return {"interaction_id": f"I{day}", "interaction_time": at, "received_at": at}

    for days in ([10], [5], [11], [5, 10, 1]):
        _events(spark, [event(d) for d in days]).write.mode("append").parquet(landing)
        run_to_completion(interaction_streams.ingest_interactions(spark, landing, lake, checkpoint))
    stored = interaction_streams.bronze_interactions(lake)
    assert stored.columns == INTERACTIONS.fieldNames()
    assert sorted(r.interaction_id for r in stored.collect()) == ["I1", "I10", "I11", "I5"]


def test_daily_counts_exclude_late_events_and_count_ids_once(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    day = dt.datetime(2024, 5, 1, 23, 0, 0)

    def ev(i, typ, hours_late, when=day):
        return {"interaction_id": f"I{i}", "interaction_type": typ, "interaction_time": when,
                "received_at": when + dt.timedelta(hours=hours_late)}

    arrivals = [
        [ev(1, " View", 0), ev(2, "view", 1), ev(2, "view", 1)],
        [ev(3, "VISIT", 47), ev(4, "visit", 49), ev(5, None, 2)],
        [ev(6, "view", 0, day + dt.timedelta(days=5))],
    ]
    for rows in arrivals:
        _events(spark, rows).write.mode("append").parquet(landing)
        run_to_completion(interaction_streams.count_interactions_by_day(spark, landing, lake, checkpoint))
    got = {(r.activity_date, r.interaction_type): r.interactions
           for r in interaction_streams.daily_interaction_counts(spark, lake).collect()}
    assert got == {(D(2024, 5, 1), "view"): 2, (D(2024, 5, 1), "visit"): 1,
                   (D(2024, 5, 1), None): 1, (D(2024, 5, 6), "view"): 1}


def test_an_event_dated_in_the_future_silences_no_other(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    start = dt.datetime(2024, 5, 1, 12, 0, 0)
    for n in range(3):
        now = start + dt.timedelta(days=n)
        rows = [{"interaction_id": f"I{n}-{i}", "interaction_type": "view", "interaction_time": now, "received_at": now}
                for i in range(4)]
        rows[0]["interaction_time"] = now + dt.timedelta(days=300)  # made-up clock error
        _events(spark, rows).write.mode("append").parquet(landing)
        run_to_completion(interaction_streams.count_interactions_by_day(spark, landing, lake, checkpoint))
    counts = interaction_streams.daily_interaction_counts(spark, lake).collect()
    assert sorted(r.interactions for r in counts) == [1, 1, 1, 3, 3, 3]


def test_incremental_file_ingest_reads_each_file_once(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    raw = read_input(spark, data_dir("sf0.001"), "deals")
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    for part in halves:
        part.write.mode("append").parquet(landing)
        run_to_completion(deal_streams.ingest_deal_files(spark, landing, lake, checkpoint))
        run_to_completion(deal_streams.ingest_deal_files(spark, landing, lake, checkpoint))
    stored = lake.table(lake.bronze, "bronze_deals")
    assert normalise(stored.select(*raw.columns).collect()) == normalise(raw.collect())
    assert stored.filter("layer <> 'bronze' OR source_file IS NULL").count() == 0


def test_redelivery_with_a_later_receipt_time_is_dropped(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    t0 = dt.datetime(2024, 5, 1, 10, 0, 0)
    first = {"interaction_id": "I1", "interaction_type": "view", "interaction_time": t0,
             "received_at": t0 + dt.timedelta(minutes=1)}
    again = dict(first, received_at=t0 + dt.timedelta(minutes=20))
    for rows in ([first], [again, {**first, "interaction_id": "I2"}]):
        _events(spark, rows).write.mode("append").parquet(landing)
        run_to_completion(interaction_streams.ingest_interactions(spark, landing, lake, checkpoint))
    stored = interaction_streams.bronze_interactions(lake).collect()
    assert sorted((r.interaction_id, r.received_at) for r in stored) == [
        ("I1", t0 + dt.timedelta(minutes=1)), ("I2", t0 + dt.timedelta(minutes=1))]


def test_search_phases_follow_arrivals_and_restarts(spark, lake, scratch_dir):
    landing, checkpoint = _paths(scratch_dir)
    day = dt.datetime(2024, 1, 1)

    def ev(i, days, late_hours=0, customer="C1", prop="P1"):
        when = day + dt.timedelta(days=days)
        return {"interaction_id": f"I{i}", "customer_id": customer, "property_id": prop, "interaction_time": when,
                "received_at": when + dt.timedelta(hours=late_hours)}

    future = {**ev(4, 400), "received_at": day + dt.timedelta(days=20)}  # made-up clock error
    arrivals = [[ev(1, 0), ev(2, 9.9, prop="P2"), ev(2, 9.9, prop="P2"), ev(3, 19.85, prop=None)],
                [future, ev(5, 20, customer=None), ev(6, 18.5, 49), ev(7, 25, customer="C2")],
                [ev(8, 29.8, 47), ev(9, 39.8)], [ev(10, 60)]]
    for rows in arrivals:
        _events(spark, rows).write.mode("append").parquet(landing)
        run_to_completion(phase_streams.maintain_search_phases(spark, landing, lake, checkpoint, gap_days=10))
    found = sorted(tuple(r) for r in phase_streams.buyer_search_phases(lake, gap_days=10).collect())
    at = {i: day + dt.timedelta(days=days) for i, days in ((1, 0), (4, 400), (7, 25), (8, 29.8), (9, 39.8), (10, 60))}
    assert found == [("C1", at[1], at[8], 4, 2), ("C1", at[9], at[9], 1, 1), ("C1", at[10], at[10], 1, 1),
                     ("C1", at[4], at[4], 1, 1), ("C2", at[7], at[7], 1, 1)]
    still_open = lake.table(lake.gold, phase_streams.OPEN_EVENTS).where("batch_id = 3").collect()
    assert sorted(r.interaction_id for r in still_open) == ["I10", "I4"]
