"""Entity-independent row operators used by every cleaner.

Deduplication is written as a keyed aggregate (``min`` over a struct of
the non-key columns) rather than ``dropDuplicates`` or a window:

* the surviving row is deterministic (smallest non-key values, NULL first,
  strings by code point) whatever the input order or partitioning;
* ``min`` merges partially on the map side, so a key that holds a third
  of all rows still sends one partial row per map task to the shuffle;
* a fact KPI that reads no dimension column lets Catalyst drop the
  dimension join entirely, which it cannot do after a ``row_number``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__kept_row"
# Up to this many repeated keys (some 100 megabytes) are sent to every task instead of moving all rows.
FEW_REPEATED = 5_000_000


def keep_valid(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Keep rows for which every rule is true; a NULL outcome drops the row."""
    cond = None
    for rule in rules:
        cond = rule if cond is None else cond & rule
    # A filter keeps only rows whose condition is true, so NULL outcomes drop the
    # row; keeping the rules as plain predicates lets them reach the Parquet scan.
    return df if cond is None else df.filter(cond)


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule that is not true (NULL counts as failed), else NULL."""
    expr = None
    for name, rule in rules:
        failed = ~F.coalesce(rule, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row whose other columns, in table order, sort first (NULL first)."""
    return best_row_per_key(df, keys, order=())


def dedupe_few_copies(df: DataFrame, key: str, most: int = FEW_REPEATED) -> DataFrame:
    """The same rows as :func:`dedupe_by_key` gives, for a large table in which few keys occur more than once.

    A count per hash of the key finds those keys.  Up to ``most`` of them are sent to every task, and only their
    rows are moved; where there are more, all rows are.
    """
    marked = df.withColumn("__key", F.xxhash64(key))
    repeated = marked.groupBy("__key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__key").checkpoint()
    if repeated.count() > most:
        return dedupe_by_key(df, [key])
    once, copies = (marked.join(F.broadcast(repeated), "__key", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return once.unionByName(dedupe_by_key(copies, [key]))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """One row per key: the first row under ``order``, then the remaining columns in table order.

    ``order`` is a list of ``(column, ascending)``; ascending puts NULL
    first, descending puts it last.  A descending column must be numeric
    (it is negated inside the comparison struct).  Columns keep their
    original order and types in the output.

    The comparison struct and the unpacking are written as single SQL
    expressions, which keeps the plan the same and its construction cheap.
    """
    columns = df.columns
    ordered = [name for name, _ in order]
    rest = [c for c in columns if c not in keys and c not in ordered]
    fields = []
    for i, (name, ascending) in enumerate(order):
        if ascending:
            fields.append(f"{_quote(name)} AS __o{i}")
        else:
            # Highest first, NULL last: the NULL flag sorts false before true.
            fields.append(f"{_quote(name)} IS NULL AS __n{i}")
            fields.append(f"-{_quote(name)} AS __o{i}")
    fields += [f"{_quote(c)} AS {_quote(c)}" for c in rest]
    fields += [f"{_quote(c)} AS {_quote('__v_' + c)}" for c in ordered]
    packed = F.expr(f"min(struct({', '.join(fields)}))").alias(_ROW)
    picked = df.groupBy(*keys).agg(packed)
    out = []
    for c in columns:
        if c in keys:
            out.append(_quote(c))
        elif c in ordered:
            out.append(f"{_ROW}.{_quote('__v_' + c)} AS {_quote(c)}")
        else:
            out.append(f"{_ROW}.{_quote(c)} AS {_quote(c)}")
    return picked.selectExpr(*out)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the named columns by a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
