"""Column expressions shared by the cleaners, the fact builder and the KPIs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces (only those) and lower-case.

    Tabs and non-breaking spaces are kept, so ``'city\\u00a0'`` stays a
    distinct value.  NULL stays NULL.
    """
    return F.lower(F.trim(_col(c)))


def replace_sentinels(c: ColumnOrName, tokens: Iterable[str], default: str) -> Column:
    """NULL and any of ``tokens`` (compared exactly) become ``default``."""
    col = _col(c)
    return F.when(col.isNull() | col.isin(list(tokens)), F.lit(default)).otherwise(col)


def _case(col: Column, synonyms: Mapping[str, Sequence[str]], otherwise: Column) -> Column:
    expr = None
    for label, spellings in synonyms.items():
        cond = col.isin(list(spellings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return otherwise if expr is None else expr.otherwise(otherwise)


def map_closed(c: ColumnOrName, synonyms: Mapping[str, Sequence[str]], default: str) -> Column:
    """Map each listed spelling to its label; every other value, NULL included, becomes ``default``."""
    return _case(_col(c), synonyms, F.lit(default))


def map_open(c: ColumnOrName, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Map each listed spelling to its label; any other value is kept as it is."""
    col = _col(c)
    return _case(col, synonyms, col)


def bucketize(c: ColumnOrName, bounds: Sequence[float], labels: Sequence[str],
              null_label: str | None = None) -> Column:
    """Label by exclusive upper bound: ``c < bounds[i]`` gives ``labels[i]``.

    ``labels`` has one more entry than ``bounds``; the last label takes every
    value at or above the last bound.  NULL gets ``null_label`` when given,
    else the last label (no comparison holds for it).
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("bucketize needs exactly one more label than bounds")
    col = _col(c)
    expr = None
    if null_label is not None:
        expr = F.when(col.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        cond = col < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])


def calendar_parts(c: ColumnOrName) -> tuple[Column, Column]:
    """The ``yyyy-MM`` label and the calendar year of a date column."""
    col = _col(c)
    return F.date_format(col, "yyyy-MM"), F.year(col)


def age_in_years(year_col: ColumnOrName, as_of: Column | None = None) -> Column:
    """Year of ``as_of`` (default: the run date) minus a year column; may be negative."""
    ref = as_of if as_of is not None else F.current_date()
    return (F.year(ref) - _col(year_col)).cast("int")


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Half-up rounding of a double's shortest decimal form (0.00015 -> 0.0002 at 4 places)."""
    return F.round(_col(c), scale)


def ratio(num: ColumnOrName, den: ColumnOrName, scale: int | None = None) -> Column:
    """Floating-point division that gives NULL instead of failing on a zero denominator."""
    out = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return round_half_up(out, scale) if scale is not None else out


def mismatch_flag(a: ColumnOrName, b: ColumnOrName) -> Column:
    """0 when both values are non-NULL and equal, else 1 (two NULLs give 1)."""
    return F.when(_col(a) == _col(b), F.lit(0)).otherwise(F.lit(1)).cast("int")
