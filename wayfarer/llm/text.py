"""Character classes and reading helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.lookup import measured_broadcast
from wayfarer.session import job_folder

# Unicode White_Space, as a regular-expression class body. Python's own \s adds
# the separators U+001C to U+001F, which tokenizers treat as symbols.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The six ASCII characters that separate words or are ignored when texts are compared.
ASCII_SPACE = " \t\n\x0b\x0c\r"
ROW_KEY = "wayfarer_row_key"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``source_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number in ROW_KEY that no two rows share.

    The rows are written once with their keys, since numbers given while reading can
    change from one reading to the next. A table that has keys already stays as it is.
    """
    if ROW_KEY in docs.columns:
        return docs
    path = job_folder(docs.sparkSession, "keyed-rows")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each.

    A row is never split, so one longer text forms a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        first, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + (size or 0) > max_bytes:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size or 0
        if first < batch.num_rows:
            yield batch.slice(first)


def keyed_id(id_col: str) -> Column:
    """An id that no two rows share: ``id`` and, after it in order, the row's ``key``."""
    return F.struct(F.col(id_col).alias("id"), F.col(ROW_KEY).alias("key"))


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is in the first column of ``ids``; null matches null."""
    wanted = ids.toDF("wanted_id")
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["wanted_id"]), "left_semi")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ROW_KEY is not in the first column of ``dropped``.

    The dropped keys are broadcast if measured small, so that whole texts aren't shuffled.
    """
    return docs.join(measured_broadcast(dropped.toDF(ROW_KEY)), ROW_KEY, "left_anti")
