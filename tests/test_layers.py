"""Bronze, silver and gold refreshes, catalog reports, merges and CSV reads on a fresh lakehouse."""

import os
import uuid

import pytest

from estatelake.plans import layers
from estatelake.schemas import DEALS
from estatelake.sources.catalog import Lakehouse, layer_inventory, lineage_query
from estatelake.sources.csv import csv_scan, read_csv_by_header
from estatelake.sources.inputs import read_input
from tests.builders import deals
from tests.compare import normalise
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture()
def lake(spark, scratch_dir):
    tag = uuid.uuid4().hex[:6]
    return Lakehouse(spark, root=os.path.join(scratch_dir, "lake"),
                     bronze=f"b_{tag}", silver=f"s_{tag}", gold=f"g_{tag}")


def test_ingest_keeps_every_row_and_adds_audit_columns(spark, lake):
    stored = layers.ingest_bronze_deals(spark, data_dir(SMALL), lake)
    raw = read_input(spark, data_dir(SMALL), "deals")
    assert stored.columns == raw.columns + ["ingestion_time", "source_file", "layer"]
    assert normalise(stored.select(*raw.columns).collect()) == normalise(raw.collect())
    audit = stored.select("source_file", "layer", "ingestion_time").distinct().collect()
    assert len(audit) == 1 and audit[0].source_file == "deals.csv" and audit[0].layer == "bronze"
    again = layers.ingest_bronze_deals(spark, data_dir(SMALL), lake)
    assert again.count() == raw.count()
    lineage = lineage_query(spark, f"{lake.bronze}.bronze_deals").collect()
    assert len(lineage) == 1 and lineage[0].row_count == raw.count()


def test_refresh_twice_gives_identical_tables_and_report(spark, lake):
    first = sorted(tuple(r) for r in layers.refresh_all_layers(spark, data_dir(SMALL), lake, as_of="2024-06-30").collect())
    fact1 = normalise(lake.table(lake.silver, layers.FACT_TABLE).collect())
    second = sorted(tuple(r) for r in layers.refresh_all_layers(spark, data_dir(SMALL), lake, as_of="2024-06-30").collect())
    assert first == second and len(first) == 22
    assert normalise(lake.table(lake.silver, layers.FACT_TABLE).collect()) == fact1
    inv = {r.table_name: r.row_count for r in layer_inventory(spark, lake.bronze).collect()}
    assert inv["bronze_deals"] == read_input(spark, data_dir(SMALL), "deals").count() and len(inv) == 7
    assert layer_inventory(spark, lake.gold).count() == 10


def test_csv_read_binds_columns_by_header_and_keeps_bad_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "deals_csv")
    os.makedirs(path)
    # Made-up rows for the test, including a price that cannot be parsed.
    with open(os.path.join(path, "part-1.csv"), "w") as f:
        f.write("deal_price,transaction_id,deal_date,city,payment_mode\n")
        f.write("100.5,T1,2020-01-02, Alpha ,\n")
        f.write("oops,T2,not-a-date,Beta,Cash\n")
        f.write("100.5,T1,2020-01-02, Alpha ,\n")
    df = read_csv_by_header(spark, path, DEALS)
    assert df.columns == DEALS.fieldNames()
    rows = sorted(df.collect(), key=lambda r: r.transaction_id)
    assert len(rows) == 3
    assert rows[0].deal_price == 100.5 and rows[0].city == " Alpha " and rows[0].payment_mode is None
    assert rows[2].deal_price is None and rows[2].deal_date is None and rows[2].customer_id is None


def test_csv_landing_to_gold_equals_parquet_landing(spark, scratch_dir):
    source = data_dir(SMALL)
    csv_dir = os.path.join(scratch_dir, "csv_landing")
    for name in ("deals", "customers", "property_units", "agents", "listings",
                 "interactions", "customer_monthly_metrics"):
        (read_input(spark, source, name).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("emptyValue", "").csv(os.path.join(csv_dir, f"{name}.csv")))
    tag = uuid.uuid4().hex[:6]
    lakes = [Lakehouse(spark, root=os.path.join(scratch_dir, f"lake_{fmt}"), bronze=f"b{fmt}_{tag}",
                       silver=f"s{fmt}_{tag}", gold=f"g{fmt}_{tag}") for fmt in ("csv", "parquet")]
    via_csv = layers.refresh_all_layers(spark, csv_dir, lakes[0], as_of="2024-06-30", fmt="csv")
    via_parquet = layers.refresh_all_layers(spark, source, lakes[1], as_of="2024-06-30")
    assert sorted(map(tuple, via_csv.collect())) == sorted(map(tuple, via_parquet.collect()))
    for lake_a, lake_b in [lakes]:
        for table in layers.GOLD_TABLES:
            assert normalise(lake_a.table(lake_a.gold, table).collect()) == normalise(
                lake_b.table(lake_b.gold, table).collect()), table


def test_a_run_keeps_reading_what_it_wrote(spark, lake, scratch_dir):
    other = Lakehouse(spark, root=lake.root, bronze=lake.bronze, silver=lake.silver, gold=lake.gold)
    one = lake.overwrite(spark.range(5), lake.bronze, "t")
    two = other.overwrite(spark.range(7), lake.bronze, "t")
    assert (one.count(), two.count()) == (5, 7)
    assert lake.table(lake.bronze, "t").count() == 5
    assert spark.table(f"{lake.bronze}.t").count() == 7


def test_two_refreshes_at_once_do_not_disturb_each_other(spark, lake):
    other = Lakehouse(spark, root=lake.root, bronze=lake.bronze, silver=lake.silver, gold=lake.gold)
    runs = layers.concurrently(lambda own: sorted(map(tuple, layers.refresh_all_layers(
        spark, data_dir(SMALL), own, as_of="2024-06-30").collect())), [lake, other])
    assert runs[0] == runs[1] and len(runs[0]) == 22


@pytest.mark.parametrize("schema", ["id long", "id long, more string"])
def test_a_run_that_stops_while_changing_the_catalog_leaves_a_table(spark, lake, monkeypatch, schema):
    lake.overwrite(spark.createDataFrame([(1,)], "id long"), lake.silver, "t")

    def stop(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(Lakehouse, "_take_next", stop)
        lake.overwrite(spark.createDataFrame([], schema), lake.silver, "t")
        stop()
    later = Lakehouse(spark, root=lake.root, bronze=lake.bronze, silver=lake.silver, gold=lake.gold)
    assert later.exists(lake.silver, "t") and later.table(lake.silver, "t").count() == 0


def test_csv_files_with_different_column_orders_and_bad_fields(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv files")
    os.makedirs(folder)
    for name, text in {"a.csv": "transaction_id,city,deal_date,deal_price\nT1, Rome,2020-01-02,12.5\nT2,,2020,12d\n",
                       "b.csv": "city,deal_price,transaction_id\nOslo,1e3,TX3\n"}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    rows = read_csv_by_header(spark, folder, DEALS).orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.city, str(r.deal_date), r.deal_price) for r in rows] == [
        ("T1", " Rome", "2020-01-02", 12.5), ("T2", None, "None", None), ("TX3", "Oslo", "None", 1000.0)]
    inferred = csv_scan(spark, os.path.join(folder, "b.csv"))
    assert inferred.dtypes == [("city", "string"), ("deal_price", "double"), ("transaction_id", "string")]
