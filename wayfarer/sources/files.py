"""Repository files read straight from storage, for deployments that keep
them as files rather than as a staged table.

Each file is read whole as one row (``wholetext``), so a JSON document that
spans many lines stays one record, and parsing it is the same per-row
expression as for staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources import staged


def _as_stage(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as staged rows ``(path, size, last_modified, content)``."""
    text = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("content"))
    return text.select("path", F.octet_length("content").cast("bigint").alias("size"),
                       F.lit(None).cast("timestamp_ntz").alias("last_modified"), "content")


def read_json_object(spark: SparkSession, path: str,
                     ddl: str = staged.HOME_DDL) -> DataFrame:
    """A pretty-printed JSON object file as one row under the declared schema ``ddl``.

    Names match case-sensitively, missing fields are null, extra fields are
    ignored, and content that is not one JSON object fails the job.
    """
    rows = _as_stage(spark, path)
    parsed = staged.failing_parse(ddl, "one JSON object", "{", "}")
    return rows.select(F.expr(parsed).alias("doc")).select("doc.*")


def read_positional_json(spark: SparkSession, path: str,
                         fields: dict[str, int] | None = None) -> DataFrame:
    """A JSON array-of-arrays file as one row per inner array: ``pos`` and the named elements."""
    rows = _as_stage(spark, path)
    exploded = rows.select(F.posexplode(F.expr(staged.ENTRIES_JSON)).alias("pos", "entry"))
    fields = fields or staged.AIRPORT_FIELDS
    return exploded.select(F.col("pos").cast("bigint").alias("pos"),
                           *[F.get(F.col("entry"), i).alias(n) for n, i in fields.items()])


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as raw-layer rows ``(file_name, length, content)``.

    ``length`` is the stored byte length; ``content`` is the file decoded as
    UTF-8 text, every character kept.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").cast("bigint").alias("length"),
        F.decode(F.col("content"), "UTF-8").alias("content"))
