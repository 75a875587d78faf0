"""Exact deduplication with keyed streaming state.

A text's digest is its key. A stream over the arriving rows keeps, per digest and
without expiry, the row that stays (identifier and the file that holds its text)
and the number of rows. The state lies in RocksDB on the executors' disks and in
the stream's checkpoint, so it may outgrow memory and outlive an executor.

A digest only suggests equality. Each hit is therefore compared with the text of
the row that stays, byte by byte; if any differ, the rows of that digest are
grouped again by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import ASCII_SPACE, ROW_KEY, keyed_id, with_row_keys, without_rows
from wayfarer.operators.lookup import measured_broadcast
from wayfarer.session import job_folder

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Files grow as they fill; the default claims several MB ahead for each partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def compared(text: Column) -> Column:
    """What two equal texts share: the text without ASCII white space; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for space in ASCII_SPACE:  # each pass works on bytes; translate() would on characters
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def keep_state(spark: SparkSession, arrivals: str, schema, folder: str) -> DataFrame:
    """Run the stream over the files in ``arrivals``; one row per digest with its state.

    Called again with the same ``folder``, it goes on from the state kept there.
    """
    def store(changed: DataFrame, batch: int) -> None:
        # A repeated batch replaces its own files, so a restart leaves each once.
        changed.write.mode("overwrite").parquet(f"{folder}/index/batch={batch}")

    state = (spark.readStream.schema(schema).parquet(arrivals).groupBy("digest")
             .agg(F.min(F.struct((-F.col("n_chars")).alias("order"), "id", "row", "location"))
                  .alias("keep"), F.count(F.lit(1)).alias("group_size")))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (state.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True)
         .start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    index = spark.read.parquet(f"{folder}/index")
    return index.groupBy("digest").agg(
        F.max_by(F.struct("keep", "group_size"), "batch").alias("last")).select("digest", "last.*").checkpoint()


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when identical without their ASCII white space; a null text is
    empty, and all empty texts are equal. The row with the most characters stays,
    then the smallest id (null first). Returns one row per input row: ``id_col``,
    ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``keep_location``, the file
    with the text that stays. Of fully repeated rows one is kept. Other columns are
    left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "exact-dedup")
    text = compared(F.col(text_col))
    arrivals = docs.select(
        F.col(id_col).alias("id"), digest(text).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
        F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("location"))
    arrivals.write.parquet(f"{folder}/arrivals")
    index = keep_state(spark, f"{folder}/arrivals", arrivals.schema, folder)

    # Only texts whose digest repeats are read on, together with the id that stays.
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                        digest(text).alias("digest"))
    groups = measured_broadcast(index.where("group_size > 1").select("digest", "keep.id")
                                .toDF("digest", "keep_id"))
    texts.join(groups, "digest").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    staying = hits.where("id <=> keep_id").select("digest", F.col("text").alias("keep_text"))
    clashes = (hits.where("not id <=> keep_id").join(staying, "digest")
               .where("text != keep_text").select("digest").checkpoint())

    rows = spark.read.schema(arrivals.schema).parquet(f"{folder}/arrivals")
    keys = ["digest"]
    if not clashes.isEmpty():
        # Different texts with one digest: their rows take the text as a second key.
        clashes = clashes.distinct()
        again = hits.select("digest", "id", "text").join(clashes, "digest").distinct().toDF("clash_digest", "clash_id", "clash")
        rows = rows.join(again, (F.col("digest") == F.col("clash_digest"))
                         & F.col("id").eqNullSafe(F.col("clash_id")), "left").withColumn(
            "clash", F.coalesce("clash", F.lit("")))
        keys = ["digest", "clash"]
        index = rows.groupBy(*keys).agg(
            F.min(F.struct((-F.col("n_chars")).alias("order"), "id", "row", "location"))
            .alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(index, keys).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest",
        F.col("keep.location").alias("keep_location"))


def deduplicated(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each set of equal texts."""
    columns = docs.columns
    docs = with_row_keys(docs)
    rows = deduplicate(docs.withColumn(id_col, keyed_id(id_col)), id_col=id_col, **options)
    return without_rows(docs, rows.where("not kept").select(F.col(id_col)["key"])).select(*columns)
