"""Erase buyers from every stored layer, keeping their deals without them.

The bronze copies lose these buyers' profiles, events and monthly metrics, and their deals lose the
buyer's id.  Silver and gold are then published anew from bronze.  Any other stored table that names a buyer,
such as quarantined deals or kept KPI versions, keeps its rows without the id.  At the end all
tables are searched for the buyers, and the run fails if one is left.

Replaced files still hold the erased rows.  Those that the same ``Lakehouse`` object wrote are deleted.  The
library never deletes files of earlier runs: leave those to the storage's retention rules, which
remove the folders that the catalog no longer names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelake.operators.sizing import broadcast_if_bounded
from estatelake.plans.common import AsOf
from estatelake.plans.layers import (
    FACT_TABLE,
    GOLD_TABLES,
    SILVER_TABLES,
    bronze_table_name,
    concurrently,
    publish_gold,
    publish_silver,
)
from estatelake.schemas import INPUTS
from estatelake.sources.catalog import Lakehouse

BUYER = "customer_id"
# Inputs whose rows are about the buyer alone.
PERSONAL_INPUTS = ("customers", "interactions", "customer_monthly_metrics")
# Up to this many buyers (some 100 megabytes) are sent to every task, so that no stored row is moved to find them.
FEW_BUYERS = 1_000_000


def _distinct_ids(buyers: DataFrame) -> DataFrame:
    """The buyers' ids, stored; they are sent to the stored rows if they are few."""
    return broadcast_if_bounded(buyers.select(BUYER).where(F.col(BUYER).isNotNull()).distinct(), FEW_BUYERS)


def _references(schema: StructType) -> list[str]:
    """Where rows name a buyer: a column, or a field of a struct."""
    nested = [f"{f.name}.{BUYER}" for f in schema if isinstance(f.dataType, StructType) and BUYER in f.dataType.names]
    return [BUYER] * (BUYER in schema.names) + nested


def _rows_naming(df: DataFrame, buyers: DataFrame) -> int:
    """Rows that name at least one of the buyers."""
    references = _references(df.schema)
    if not references:
        return 0
    named = df.select(F.monotonically_increasing_id().alias("row"), F.explode(F.array(*references)).alias(BUYER))
    return named.join(buyers, BUYER, "left_semi").select("row").distinct().count() if len(references) > 1 \
        else named.join(buyers, BUYER, "left_semi").count()


def _without_ids(df: DataFrame, buyers: DataFrame) -> DataFrame:
    """All rows, with NULL in place of the buyers' ids."""
    columns = df.columns
    for reference in _references(df.schema):
        df = df.join(buyers.select(F.col(BUYER).alias("__erased")), F.col(reference) == F.col("__erased"), "left")
        kept = F.when(F.col("__erased").isNull(), F.col(reference))
        outer = reference.split(".")[0]
        value = kept if outer == reference else F.col(outer).withField(BUYER, kept)
        df = df.withColumn(outer, value).select(*columns)
    return df


def erase_buyers(spark: SparkSession, buyers: DataFrame, lake: Lakehouse | None = None, as_of: AsOf = None) -> DataFrame:
    """Erase the buyers whose ids ``buyers`` holds in ``customer_id``; one row per table of a full refresh.

    ``rows_affected`` counts a table's rows that named one of them before.  Ids compare exactly, and NULL
    stands for no buyer.  Erasing the same buyers again changes nothing, and completes a run that stopped halfway.
    """
    lake = lake or Lakehouse(spark)
    buyers = _distinct_ids(buyers)
    bronze = {bronze_table_name(name): name for name in INPUTS}
    refreshed = [*((lake.bronze, table) for table in bronze),
                 *((lake.silver, table) for table in (*SILVER_TABLES.values(), FACT_TABLE)),
                 *((lake.gold, table) for table in GOLD_TABLES)]

    def measure(place: tuple[str, str]) -> tuple[int, int]:
        rows = lake.table(*place)
        return rows.count(), _rows_naming(rows, buyers)

    before = concurrently(measure, refreshed)
    others = [place for place in lake.tables() if place not in refreshed]

    def rewrite(place: tuple[str, str]) -> None:
        rows = lake.table(*place)
        if bronze.get(place[1]) in PERSONAL_INPUTS:
            rows = rows.join(buyers, BUYER, "left_anti").select(*rows.columns)
        else:
            rows = _without_ids(rows, buyers)
        lake.overwrite(rows, *place, partition_by=lake.partitions(*place))

    named = [place for place, (_, affected) in zip(refreshed, before, strict=True) if affected and place[0] == lake.bronze]
    concurrently(rewrite, named + [place for place in others if _rows_naming(lake.table(*place), buyers)])
    publish_silver(spark, lake, as_of)
    publish_gold(spark, lake)
    lake.delete_replaced_files()
    after = concurrently(measure, refreshed)
    left = [f"{database}.{table}" for (database, table), (_, n) in zip(refreshed, after, strict=True) if n]
    left += [f"{database}.{table}" for database, table in others if _rows_naming(lake.table(database, table), buyers)]
    if left:
        raise RuntimeError(f"erased buyers are still named in {', '.join(left)}")
    layer = {lake.bronze: "bronze", lake.silver: "silver", lake.gold: "gold"}
    rows = [(layer[database], table, n, m, affected)
            for (database, table), (n, affected), (m, _) in zip(refreshed, before, after, strict=True)]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows_after bigint, rows_affected bigint")
