"""Code-to-value lookups and ordered caps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.session import shared_folder


def latest_per_code(entries: DataFrame, code: str, value: str, position: str) -> DataFrame:
    """One row per non-null ``code`` with the ``value`` of its highest ``position``:
    a later entry of a list replaces an earlier one."""
    return (entries.where(F.col(code).isNotNull())
            .groupBy(code).agg(F.max_by(F.col(value), F.col(position)).alias(value)))


# Largest lookup, in bytes, that is hinted for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def broadcast_within(df: DataFrame, size_bound_bytes: int | None,
                     limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` hinted for broadcast when a proven bound on its size fits ``limit_bytes``.

    Without a bound, or above the limit, ``df`` is returned unhinted: the
    optimizer then broadcasts it only if its estimated or measured (AQE) size
    is under the session threshold, and otherwise shuffles both sides.
    """
    if size_bound_bytes is not None and size_bound_bytes <= limit_bytes:
        return F.broadcast(df)
    return df


def measured_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` materialized once, and hinted for broadcast if it is proven small.

    The rows are checkpointed to the shared checkpoint folder, then one
    aggregate over the checkpoint adds up all rows' sizes (as JSON text, an
    upper bound of the in-memory size plus a fixed overhead per row). The sum
    bounds the broadcast; above ``limit_bytes`` the checkpoint is returned
    unhinted and joins shuffle.
    """
    shared_folder(df.sparkSession)
    stored = df.checkpoint()
    width = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in stored.columns])))
    bound = stored.agg(F.sum(width + 64)).first()[0] or 0
    return broadcast_within(stored, bound, limit_bytes)


def attach(df: DataFrame, probe: Column, lookup: DataFrame, key: str, value: str,
           out: str) -> DataFrame:
    """Add ``out``: the lookup ``value`` whose ``key`` equals ``probe``, else null.

    ``lookup`` has one row per key, so the left join never multiplies rows. A
    broadcast hint on ``lookup`` (see ``broadcast_within``) is kept.
    """
    side = lookup.select(F.col(key).alias("__lookup_key"), F.col(value).alias(out))
    return df.join(side, probe == F.col("__lookup_key"), "left").drop("__lookup_key")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a per-partition top-k and one merge."""
    return df.orderBy(*order).limit(k)
