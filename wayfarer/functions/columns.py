"""Column expressions shared by the plans. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_ratio(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """Mean of per-row ratios times ``scale`` (not a ratio of sums).

    ``try_divide`` turns a zero denominator into null instead of an error;
    callers filter zero denominators out first anyway.
    """
    return F.avg(F.try_divide(col(numerator), col(denominator))) * F.lit(scale)


def share_pct(condition: Column) -> Column:
    """Percentage of the group's rows where ``condition`` holds.

    Divides the two counts before multiplying by 100, in double precision.
    """
    return F.count_if(condition) / F.count(F.lit(1)) * F.lit(100)


def truncated_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, both truncated to the second first,
    so 00:00:00.9 to 00:00:01.1 counts one second boundary. The times have no zone, so
    a clock change in the session's zone doesn't matter."""
    def seconds(time: Column) -> Column:
        since = time.cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.floor(since.cast("interval second").cast("decimal(24,6)"))

    return (seconds(col(end)) - seconds(col(start))).cast("bigint")


def json_object(columns: list[str]) -> Column:
    """A JSON object text of ``columns`` with lower-case keys; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(c).alias(c.lower()) for c in columns]),
                     {"ignoreNullFields": "true"})


def json_array_text(objects: Column) -> Column:
    """Join an array of JSON object texts into one JSON array text (``[]`` when empty)."""
    return F.concat(F.lit("["), F.array_join(objects, ","), F.lit("]"))
