"""Grouped aggregates used across the pipeline.

Every aggregate here is algebraic (sum, count, max, min_by), so Spark runs a
partial aggregate before the shuffle: a key that holds a third of the rows
still sends one partial row per map task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_means(df: DataFrame, keys: list[str], means: dict[str, str]) -> DataFrame:
    """One row per key with ``out = avg(source)`` for each ``out: source`` pair.

    Each mean skips its own nulls and is null when all its inputs are.
    """
    return df.groupBy(*keys).agg(*[F.avg(src).alias(out) for out, src in means.items()])


def category_counts(category: str | Column, categories: dict[str, str]) -> list[Column]:
    """One ``count_if(category = value)`` column per ``value: out`` pair; 0 when none."""
    cat = F.col(category) if isinstance(category, str) else category
    return [F.count_if(cat == F.lit(value)).alias(out) for value, out in categories.items()]


def ceil_fraction_of(count: Column, q: float) -> Column:
    """``ceil(q * count)`` computed from the exact decimal ``q``.

    Avoids binary rounding, where ``0.9 * 10`` would round up to 10.
    """
    from fractions import Fraction

    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    return F.floor((count * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")
