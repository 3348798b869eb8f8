"""Data-quality checks that return small DataFrames instead of printing.

Checks of one family share a single aggregate pass over the table
(``count_if`` per measure), so a report of many measures costs one scan,
not one job per number.  Percentages are rounded half-up to 2 places and
are NULL, not an error, on an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READY, ATTENTION = "PRODUCTION READY", "NEEDS ATTENTION"

# Fact columns read by the silver validation suite.
VALIDATION_COLUMNS = (
    "transaction_id", "customer_id", "property_id", "agent_id", "deal_date", "deal_price",
    "commission_amount", "home_city", "property_type", "experience_level", "agent_city",
    "listing_channel", "city_variation_flag",
)


def _pct(part: Column, whole: Column) -> Column:
    return F.round(F.try_divide(F.lit(100.0) * part, whole.cast("double")), 2)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def _null_counts(df: DataFrame) -> DataFrame:
    """One row: the row count and every column's NULL count, from a single aggregate pass."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                  *[_count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])


def _unpivot_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', {i + 1}, n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(
        "row_count", f"stack({len(columns)}, {stack}) AS (column_name, position, null_count)"
    ).select("column_name", F.col("position").cast("int"), F.col("null_count").cast("long"), "row_count")


def null_profile(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """One row per column: column_name, 1-based position, and its NULL count (one scan).

    ``only_nonzero`` keeps just the columns holding at least one NULL.
    """
    out = _unpivot_counts(_null_counts(df), df.columns).drop("row_count")
    return out.filter(F.col("null_count") > 0) if only_nonzero else out


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring in more than one row, with their counts; NULL keys group as one."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of repeated key values (not of surplus rows)."""
    return duplicate_keys(df, key).agg(F.count(F.lit(1)).cast("long").alias("duplicate_keys"))


def reconcile_counts(source: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: both row counts and 'OK' when they are equal, else 'MISMATCH'."""
    s = source.agg(F.count(F.lit(1)).alias("source_count"))
    t = stored.agg(F.count(F.lit(1)).alias("stored_count"))
    return s.crossJoin(t).withColumn(
        "status", F.when(F.col("source_count") == F.col("stored_count"), "OK").otherwise("MISMATCH"))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type name, plus the row and column counts."""
    fields = df.schema.fields
    described = df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(fields)
        ])).alias("c"), "row_count")
    return described.select(
        F.col("c.position").cast("int").alias("position"), "c.column_name", "c.data_type",
        F.col("row_count").cast("long"), F.lit(len(fields)).cast("int").alias("column_count"))


def _as_of(as_of: Column | None) -> Column:
    return as_of if as_of is not None else F.current_date()


def future_date_check(fact: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Row counts by ``future_date = deal_date > as_of``."""
    flag = (F.col("deal_date") > _as_of(as_of)).alias("future_date")
    return fact.groupBy(flag).agg(F.count(F.lit(1)).alias("row_count"))


def value_counts(df: DataFrame, column: str | Column, name: str | None = None) -> DataFrame:
    """Row counts per value of one column (NULL included as a value)."""
    col = F.col(column) if isinstance(column, str) else column
    if name:
        col = col.alias(name)
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def city_consistency(fact: DataFrame) -> DataFrame:
    """Row counts by city_variation_flag."""
    return value_counts(fact, "city_variation_flag")


def commission_rule_check(fact: DataFrame) -> DataFrame:
    """Row counts by ``invalid_commission = commission_amount > deal_price`` (equality is valid)."""
    return value_counts(fact, F.col("commission_amount") > F.col("deal_price"), "invalid_commission")


def value_distribution(fact: DataFrame, column: str = "income_band") -> DataFrame:
    """Row counts per value of ``column`` (default the income band)."""
    return value_counts(fact, column)


def _row_checks(fact: DataFrame, as_of: Column | None) -> list[Column]:
    """Every row-level measure of the silver suite, as aggregate expressions."""
    ids = ("transaction_id", "customer_id", "property_id", "agent_id")
    any_null = F.lit(False)
    for c in ids:
        any_null = any_null | F.col(c).isNull()
    return [
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        _count_if(F.col("home_city").isNull()).alias("missing_customers"),
        _count_if(F.col("property_type").isNull()).alias("missing_properties"),
        _count_if(F.col("experience_level").isNull()).alias("missing_agents"),
        _count_if(F.col("agent_city").isNull()).alias("missing_agents_legacy"),
        _count_if(F.col("listing_channel").isNull()).alias("missing_listings"),
        _count_if(any_null).alias("critical_nulls"),
        _count_if(F.col("deal_date").isNull()).alias("null_dates"),
        _count_if(F.col("commission_amount") > F.col("deal_price")).alias("invalid_commissions"),
        _count_if(F.col("deal_date") > _as_of(as_of)).alias("future_dates"),
        _count_if(F.col("city_variation_flag") == 1).alias("city_mismatches"),
    ]


def _join_rates(df: DataFrame) -> DataFrame:
    total = F.col("total_rows")
    missing = F.col("missing_customers") + F.col("missing_properties") + F.col("missing_agents")
    legacy = F.col("missing_customers") + F.col("missing_properties") + F.col("missing_agents_legacy")
    return df.withColumns({
        "pct_missing_customers": _pct(F.col("missing_customers"), total),
        "pct_missing_properties": _pct(F.col("missing_properties"), total),
        "pct_missing_agents": _pct(F.col("missing_agents"), total),
        "join_success": F.round(F.lit(100.0) - F.try_divide(F.lit(100.0) * missing, F.lit(3.0) * total), 2),
        "join_success_legacy": F.round(F.lit(100.0) - F.try_divide(F.lit(100.0) * legacy, F.lit(3.0) * total), 2),
        "pct_missing_listings": _pct(F.col("missing_listings"), total),
    })


def join_integrity(fact: DataFrame) -> DataFrame:
    """Rows that failed to match a buyer, property or agent, with percentages and success rates.

    A missing agent is judged by a NULL experience_level (agent_city is
    filled with 'unknown' and never NULL); ``join_success_legacy`` keeps the
    agent_city judgement, which therefore never counts a missing agent.
    """
    return _join_rates(fact.agg(*_row_checks(fact, None))).select(
        "total_rows", "missing_customers", "missing_properties", "missing_agents",
        "pct_missing_customers", "pct_missing_properties", "pct_missing_agents",
        "join_success", "join_success_legacy")


def listing_coverage(fact: DataFrame) -> DataFrame:
    """One row: total rows, rows with no matched listing, and their percentage."""
    return _join_rates(fact.agg(*_row_checks(fact, None))).select(
        "total_rows", "missing_listings", "pct_missing_listings")


def critical_key_nulls(fact: DataFrame) -> DataFrame:
    """One row: rows where any of the four identifiers is NULL (counted once)."""
    return fact.agg(*_row_checks(fact, None)).select("critical_nulls")


def null_date_check(fact: DataFrame) -> DataFrame:
    """One row: rows with a NULL deal_date."""
    return fact.agg(*_row_checks(fact, None)).select("null_dates")


def retention(raw_deals: DataFrame, fact: DataFrame) -> DataFrame:
    """Share of raw deal rows that survive into the fact; rows_dropped counts surplus copies too."""
    b = raw_deals.agg(F.count(F.lit(1)).alias("bronze_rows"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    bronze, kept = F.col("bronze_rows"), F.col("fact_rows")
    return b.crossJoin(f).select(
        bronze, kept, _pct(kept, bronze).alias("retention_pct"),
        (bronze - kept).alias("rows_dropped"), _pct(bronze - kept, bronze).alias("drop_pct"))


def drop_reasons(dropped: DataFrame) -> DataFrame:
    """One row: the number of dropped raw rows and how many of them lack a price."""
    return dropped.agg(F.count(F.lit(1)).alias("unmatched_rows"),
                       _count_if(F.col("deal_price").isNull()).alias("null_price_rows"))


def readiness_gate(fact: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Verdict from duplicate keys, critical NULLs, invalid commissions and future dates."""
    checks = fact.agg(*_row_checks(fact, as_of)).select("critical_nulls", "invalid_commissions", "future_dates")
    dups = duplicate_key_count(fact, "transaction_id")
    return _with_verdict(dups.crossJoin(checks)).select(
        "duplicate_keys", "critical_nulls", "invalid_commissions", "future_dates", "verdict")


def _with_verdict(df: DataFrame) -> DataFrame:
    ok = ((F.col("duplicate_keys") == 0) & (F.col("critical_nulls") == 0)
          & (F.col("invalid_commissions") == 0) & (F.col("future_dates") == 0))
    return df.withColumn("verdict", F.when(ok, F.lit(READY)).otherwise(F.lit(ATTENTION)))


def silver_validation_report(raw_deals: DataFrame, fact: DataFrame, dropped: DataFrame,
                             as_of: Column | None = None) -> DataFrame:
    """Every silver measure and the verdict in one row.

    One aggregate pass over the fact for all row-level measures, one keyed
    aggregate for duplicate keys, one count of the raw rows and one of the
    dropped rows: four scans in total, however many measures there are.
    """
    rows = _join_rates(fact.agg(*_row_checks(fact, as_of)))
    raw = raw_deals.agg(F.count(F.lit(1)).alias("bronze_rows"))
    drop = drop_reasons(dropped)
    dups = duplicate_key_count(fact, "transaction_id")
    report = _with_verdict(rows.crossJoin(raw).crossJoin(drop).crossJoin(dups))
    return report.select(
        "total_rows", "missing_customers", "missing_properties", "missing_agents",
        "join_success", "join_success_legacy", "missing_listings", "bronze_rows",
        _pct(F.col("total_rows"), F.col("bronze_rows")).alias("retention_pct"),
        (F.col("bronze_rows") - F.col("total_rows")).alias("rows_dropped"),
        "unmatched_rows", "null_price_rows", "critical_nulls", "null_dates", "duplicate_keys",
        "invalid_commissions", "future_dates", "city_mismatches", "verdict")


def assert_ready(report: DataFrame) -> None:
    """Raise when a validation report's verdict is not 'PRODUCTION READY' (opt-in gate)."""
    verdicts = [r["verdict"] for r in report.select("verdict").take(2)]
    if verdicts != [READY]:
        raise ValueError(f"silver fact is not production ready: {verdicts}")


def keyed_profile(df: DataFrame, table_name: str, key: str | None) -> DataFrame:
    """NULL counts of every column of one table, with its row count and repeated-key count.

    One aggregate pass for the counts, one keyed aggregate for repeats.
    """
    base = _unpivot_counts(_null_counts(df), df.columns)
    if key is None:
        dups = df.sparkSession.range(1).select(F.lit(None).cast("long").alias("duplicate_keys"))
    else:
        dups = duplicate_key_count(df, key)
    return base.crossJoin(dups).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count", "row_count", "duplicate_keys")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reference_integrity(children: dict[str, tuple[DataFrame, list[str]]],
                        parents: dict[str, tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per reference between raw tables: rows with a NULL, an unknown, a rejected and a matched id.

    ``children`` maps a table's name to its rows and its reference columns;
    ``parents`` maps such a column to the parent's name, raw rows and cleaned
    rows.  A rejected id occurs among the raw parent rows only.  Child rows are
    counted per id before the join, so a hot id costs one row.
    """
    known = {column: raw.select(column).where(F.col(column).isNotNull()).distinct()
             .join(clean.select(column, F.lit(True).alias("kept")), column, "left")
             .select(column, F.coalesce("kept", F.lit(False)).alias("kept"))
             for column, (_, raw, clean) in parents.items()}
    frames = []
    for child, (rows, columns) in children.items():
        for column in columns:
            ids = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).join(known[column], column, "left")
            kinds = {"total_rows": F.lit(True), "null_ids": F.col(column).isNull(),
                     "unknown_ids": F.col(column).isNotNull() & F.col("kept").isNull(),
                     "rejected_ids": ~F.col("kept"), "matched_rows": F.col("kept")}
            frames.append(ids.agg(*[F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("long").alias(name)
                                    for name, c in kinds.items()])
                          .select(F.lit(child).alias("child_table"), F.lit(column).alias("column_name"),
                                  F.lit(parents[column][0]).alias("parent_table"), *kinds))
    return union_all(frames)
