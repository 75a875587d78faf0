"""Keep one row per key under an explicit, repeatable order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def order_struct(df: DataFrame, order: list[tuple[str, bool]]) -> Column:
    """A struct whose natural ascending order is ``order``.

    ``order`` lists ``(column, descending)``; nulls sort last either way.
    Descending order is expressed by negation, so it needs a numeric column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name, descending in order:
        value = F.col(name)
        if descending:
            if not isinstance(types[name], NumericType):
                raise TypeError(f"descending order on {name} needs a numeric column")
            value = -value
        parts += [F.col(name).isNull(), value]
    return F.struct(*parts)


def one_per_key(df: DataFrame, keys: list[str], order: list[tuple[str, bool]]) -> DataFrame:
    """The first row of each key under ``order``, other columns unchanged.

    ``min_by`` over a row struct is an ordinary aggregate with a partial
    (map-side) phase, so a hot key is reduced before the shuffle rather than
    sorted in one task as a ``row_number`` window would.
    """
    others = [c for c in df.columns if c not in keys]
    chosen = F.min_by(F.struct(*others), order_struct(df, order)).alias("__row")
    out = df.groupBy(*keys).agg(chosen)
    return out.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c)
                        for c in df.columns])


def key_counts_with_choice(df: DataFrame, keys: list[str], order: list[tuple[str, bool]],
                           chosen_column: str, count_name: str,
                           chosen_name: str) -> DataFrame:
    """Per key, its number of rows and ``chosen_column`` of the row ``one_per_key`` keeps."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.min_by(F.col(chosen_column), order_struct(df, order)).alias(chosen_name))
