"""Approximate per-group quantiles.

Quantiles use logarithmic buckets (the DDSketch idea, Masson et al., VLDB
2019): a value ``v != 0`` falls in bucket ``k = ceil(log_gamma |v|)`` with
``gamma = (1 + a) / (1 - a)``, and the bucket's representative
``2 gamma^k / (gamma + 1)`` is within relative error ``a`` of every value in
it. Counting rows per ``(group, sign, bucket)`` is an ordinary aggregate with
a map-side phase, so the shuffle carries at most a few thousand bucket rows
per group however many raw rows it has; a cumulative window over those
buckets then finds the bucket holding each requested rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.aggregates import ceil_fraction_of


def log_bucket_quantiles(df: DataFrame, keys: list[str], value: Column,
                         quantiles: dict[str, float], relative_accuracy: float = 0.01,
                         count_name: str = "kept_rows",
                         sums: dict[str, Column] | None = None) -> DataFrame:
    """Per group: the exact row count and, for each ``name: q``, a value within
    ``relative_accuracy`` of the exact q-quantile (the smallest value ``v`` with
    at least ``ceil(q * n)`` values ``<= v``). Null and NaN values are skipped.

    ``sums`` adds exact per-group sums of row expressions over the input's
    columns, carried through the bucket pass so the input is scanned once.
    """
    gamma = (1 + relative_accuracy) / (1 - relative_accuracy)
    log_gamma = math.log(gamma)
    sums = sums or {}
    values = df.select("*", value.alias("__v")).where(
        F.col("__v").isNotNull() & ~F.isnan(F.col("__v")))
    sign = F.signum(F.col("__v")).cast("int")
    bucket = F.when(F.col("__v") != 0,
                    F.ceil(F.log(F.abs(F.col("__v"))) / F.lit(log_gamma))).otherwise(F.lit(0))
    counts = (values.groupBy(*keys, sign.alias("sign"), bucket.cast("bigint").alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.sum(expr).alias(f"__sum_{name}") for name, expr in sums.items()]))
    ordered = Window.partitionBy(*keys).orderBy("sign", F.col("sign") * F.col("bucket"))
    running = counts.select(
        *keys, "sign", "bucket", *[f"__sum_{name}" for name in sums],
        F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .alias("cum"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("total"))
    representative = (F.col("sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("bucket"))
                      / F.lit(gamma + 1))
    aggs = [F.max("total").cast("bigint").alias(count_name),
            *[F.sum(f"__sum_{name}").alias(name) for name in sums]]
    for name, q in quantiles.items():
        reaches = F.col("cum") >= ceil_fraction_of(F.col("total"), q)
        aggs.append(F.min_by(representative, F.when(reaches, F.col("cum"))).alias(name))
    return running.groupBy(*keys).agg(*aggs)
