"""Text columns of few distinct values as one small number, while their rows are moved between tasks.

A city or a status takes several times the room of a number in every row that is moved.  So the texts
of a row are replaced by their positions in sorted lists of values, and those by a single number.  A column
with more than ``FEW_VALUES`` values stays text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW_VALUES = 256
# So many columns of so many values fit a 64-bit number.
TEXTS_PER_NUMBER = 7


def few_values(df: DataFrame, columns: Sequence[str], most: int = FEW_VALUES) -> dict[str, list[str]]:
    """The sorted values of those columns that hold ``most`` at most."""
    counts = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    few = [c for c in columns if 0 < counts[c] <= 2 * most]
    if not few:
        return {}
    found = df.agg(*[F.collect_set(c).alias(c) for c in few]).first()
    # Text that is not valid UTF-8 arrives with replacement characters, so it could not be found again.
    return {c: sorted(found[c]) for c in few if len(found[c]) <= most and not any("\ufffd" in value for value in found[c])}


def shorten(df: DataFrame, values: Mapping[str, list[str]], name: str) -> DataFrame:
    """The columns that ``values`` lists as the one number ``name``; it must list each of their values."""
    number, step = F.lit(0).cast("long"), 1
    columns = [c for c in df.columns if c in values]
    for c in columns:
        number += F.coalesce(F.array_position(F.lit(values[c]), F.col(c)), F.lit(0)) * F.lit(step)
        step *= len(values[c]) + 1
    return df.withColumn(name, number).drop(*columns) if columns else df


def texts_of(number: str, values: Mapping[str, list[str]], columns: Sequence[str]) -> dict[str, Column]:
    """Each text of a number, given as a quoted name; ``columns`` are those of the shortened table in its order.

    The texts are NULL where the number is.
    """
    step, texts = 1, {}
    for c in columns:
        if c in values:
            position = F.expr(f"{number} div {step}L % {len(values[c]) + 1}")
            texts[c] = F.when(position > 0, F.element_at(F.lit(values[c]), position.cast("int")))
            step *= len(values[c]) + 1
    return texts


def restore(df: DataFrame, values: Mapping[str, list[str]], name: str, columns: Sequence[str]) -> DataFrame:
    """The table with its texts again."""
    texts = texts_of(f"`{name}`", values, columns)
    return df.withColumns(texts).drop(name) if texts else df
