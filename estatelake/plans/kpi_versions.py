"""Keep the KPI tables of each refresh as a version, and compare versions row by row.

``<kpi>_versions`` holds every kept version of a KPI table as a partition of its own, and
``<kpi>_changes`` the rows that two compared versions do not share, with old and new values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from estatelake.operators.texts import TEXTS_PER_NUMBER, few_values, shorten, texts_of
from estatelake.plans.layers import GOLD_TABLES, concurrently
from estatelake.sources.catalog import DELIVERY, Lakehouse

# The columns that tell the rows of each KPI table apart.
KPI_KEYS = {
    "total_revenue_by_city": ("city",),
    "monthly_property_sales_trend": ("year_month",),
    "top_performing_agents": ("agent_id",),
    "most_expensive_properties_sold": ("transaction_id",),
    "average_price_by_property_type": ("property_type",),
    "customer_purchase_frequency": ("customer_id",),
    "property_demand_by_location": ("city",),
    "repeat_vs_new_customers": ("customer_id",),
    "running_total_revenue": ("transaction_id",),
    "agent_sales_ranking_by_city": ("agent_id", "agent_city"),
}
#: Sums of floating-point values may differ by this share from one run to the next.
TOLERANCE = 1e-9


def keep_kpi_version(lake: Lakehouse, version: str) -> None:
    """Keep the current KPI tables as ``version``; one that was kept before stays as it is."""
    concurrently(lambda name: lake.append(lake.table(lake.gold, name), lake.gold, f"{name}_versions", version), list(GOLD_TABLES))


def read_kpi_version(lake: Lakehouse, name: str, version: str) -> DataFrame:
    """A KPI table as it was when ``version`` was kept."""
    table = f"{name}_versions"
    if version not in lake.deliveries(lake.gold, table):
        raise ValueError(f"no version {version!r} of {name} was kept")
    return lake.table(lake.gold, table).where(F.col(DELIVERY) == version).drop(DELIVERY)


def row_changes(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows ``added``, ``removed`` or ``changed`` between two tables, as structs ``old`` and ``new``.

    Rows match by their keys, NULL being equal to NULL.  NaN equals itself.  Texts of few values are moved and compared as numbers.
    """
    columns = new.columns
    texts = [f.name for f in new.schema if isinstance(f.dataType, StringType) and f.name not in keys]
    values = few_values(old.select(*texts).unionByName(new.select(*texts)), texts) if texts else {}
    short = [c for c in texts if c in values]
    numbers = {f"__texts_{i}": short[i:i + TEXTS_PER_NUMBER] for i in range(0, len(short), TEXTS_PER_NUMBER)}
    for name, group in numbers.items():
        old, new = (shorten(df.select(*[c for c in df.columns if c not in group], *group), {c: values[c] for c in group}, name)
                    for df in (old, new))

    def same(column: str) -> Column:
        a, b = F.col(f"old.`{column}`"), F.col(f"new.`{column}`")
        if not isinstance(new.schema[column].dataType, (DoubleType, FloatType)):
            return a.eqNullSafe(b)
        close = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce(close & ~F.isnan(a) & ~F.isnan(b), F.lit(False))

    matching = reduce(Column.__and__, [F.col(f"old.`{key}`").eqNullSafe(F.col(f"new.`{key}`")) for key in keys])
    agree = reduce(Column.__and__, [same(c) for c in new.columns if c not in keys], F.lit(True))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~agree, "changed"))

    def row(side: str) -> Column:
        restored = {c: text for name, group in numbers.items() for c, text in texts_of(f"{side}.`{name}`", values, group).items()}
        return F.when(F.col(side).isNotNull(), F.struct(*[restored.get(c, F.col(f"{side}.`{c}`")).alias(c) for c in columns])).alias(side)

    return (old.select(F.struct(*old.columns).alias("old")).join(new.select(F.struct(*new.columns).alias("new")), matching, "full")
            .select(change.alias("change"), "old", "new").where("change IS NOT NULL").select("change", row("old"), row("new")))


def compare_kpi_versions(spark: SparkSession, lake: Lakehouse, before: str, after: str) -> DataFrame:
    """Per KPI table, how many rows of version ``after`` are as in ``before``, changed, added or removed."""
    comparison = f"{before}..{after}"

    def compare(name: str) -> tuple:
        old, new = (read_kpi_version(lake, name, version) for version in (before, after))
        table = f"{name}_changes"
        lake.append(row_changes(old, new, KPI_KEYS[name]), lake.gold, table, comparison)
        stored = lake.table(lake.gold, table).where(F.col(DELIVERY) == comparison)
        found = dict(stored.groupBy("change").count().collect())
        changed, added, removed = (found.get(kind, 0) for kind in ("changed", "added", "removed"))
        return name, new.count() - changed - added, changed, added, removed

    return spark.createDataFrame(concurrently(compare, list(GOLD_TABLES)),
                                 "table_name string, unchanged_rows bigint, changed_rows bigint, added_rows bigint, removed_rows bigint")
