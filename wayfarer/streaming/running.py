"""Per-key aggregates kept current while source rows keep arriving.

The batch aggregate of a dataset is applied unchanged to a streaming read of
the folder where the source's files land. Spark keeps the running partial
aggregates (sums and counts) in its state store, checkpointed with the
stream's progress, and emits in ``update`` mode the new totals of the keys a
micro-batch touched. ``foreachBatch`` appends those totals to a ``RunningResult``,
so a batch writes as much as it changed, however large the result is.

Restarts: the checkpoint records which files were consumed and the state as
of the last committed batch, so a restarted query resumes without losing or
double counting rows. Emitted rows are totals, not increments, so replaying
a batch that had already been written adds the same values again.
No watermark is set: rows that arrive weeks late still count, and state stays
one small row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from wayfarer.plans import flights, places, runs
from wayfarer.schemas import SOURCE_DDL
from wayfarer.sources.table_store import VersionedTable


class RunningResult:
    """The newest totals of every key, below ``location``.

    ``changes`` holds the rows of each batch in a folder of its own. Every
    ``compact_every`` batches, the newest row of each key is written to ``base``, and
    readers leave older changes out. ``schema`` is that of the totals.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType, keys: list[str],
                 compact_every: int = 50):
        self.spark = spark
        self.changes_path = f"{location}/changes"
        self.base = VersionedTable(spark, f"{location}/base")
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields, StructField("batch_id", LongType())])
        self.keys = keys
        self.compact_every = compact_every

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add the totals that a batch changed; the ``foreachBatch`` function of a stream."""
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(self.changes_path))
        if (batch_id + 1) % self.compact_every == 0:
            self.base.commit(self._newest(), f"compact to batch {batch_id}")

    def _newest(self) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self.changes_path)
        if self.base.exists():
            base = self.base.read()
            held = base.agg(F.max("batch_id")).first()[0]
            if held is not None:
                rows = base.unionByName(rows.where(F.col("batch_id") > held))
        totals = [c for c in self.schema.fieldNames() if c not in self.keys]
        return (rows.groupBy(*self.keys)
                .agg(F.max_by(F.struct(*totals), "batch_id").alias("newest"))
                .select(*self.keys, "newest.*"))

    def read(self) -> DataFrame:
        """One row per key; none before the first batch."""
        try:
            return self._newest().select(*self.columns)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], self.schema).select(*self.columns)


def keep_current(aggregated: DataFrame, result: RunningResult, checkpoint_location: str,
                 available_now: bool = True, processing_time: str | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Start a query that keeps ``aggregated`` (a streaming per-key aggregate) in ``result``.

    ``state_partitions`` sets the number of state-store partitions of a new
    stream (the session's shuffle partitions otherwise). A restarted stream
    keeps the number recorded in its checkpoint.
    """
    spark = aggregated.sparkSession
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_location)
              .foreachBatch(result.append))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def arriving(spark: SparkSession, table: str, landing_dir: str,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of source ``table`` as Parquet files land in ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(SOURCE_DDL[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


# Per stream: source table, keys, and the batch aggregate applied to it.
STREAMS: dict[str, tuple[str, list[str], Callable[[DataFrame], DataFrame]]] = {
    "punctuality": ("flight_status", flights.STATUS_ROUTE, flights.flight_punctuality),
    "emissions": ("flight_schedules", flights.ROUTE, flights.flight_emissions),
    "forecast": ("forecast_day", ["postal_code"], places.weather_forecast),
    "run_status": ("run_log", ["database_name", "name", "state"], runs.run_outcomes),
}


def run_stream(spark: SparkSession, stream: str, landing_dir: str, workspace: str,
               max_files_per_trigger: int | None = None,
               state_partitions: int | None = None, compact_every: int = 50) -> DataFrame:
    """Process every file now in ``landing_dir`` for ``stream`` and return its result table.

    ``workspace`` keeps the stream's checkpoint and result table; calling
    again with the same workspace resumes from the kept progress.
    """
    table, keys, aggregate = STREAMS[stream]
    totals = aggregate(arriving(spark, table, landing_dir, max_files_per_trigger))
    result = RunningResult(spark, f"{workspace}/result", totals.schema, keys, compact_every)
    query = keep_current(totals, result, f"{workspace}/checkpoint",
                         state_partitions=state_partitions)
    query.awaitTermination()
    return result.read()
