"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``rate`` times: the source's
target size over its own size. Laid end to end, these expectations form a line
per source. After one random offset, a document is emitted once for each whole
number that its stretch of the line crosses. So a rate of 2.4 gives two or three
copies of each document, never none and never four.

The line runs from short to long documents, which makes the sample even in size:
a source's taken words miss its target by about one document. Its order is a
global sort, so a source that holds most rows spreads over as many tasks as its
rows need; only one row per sorted partition and source goes through a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import ROW_KEY, keyed_id, with_row_keys
from wayfarer.session import shared_folder

WORD = r"[^\x20\x09-\x0D]+"
# Random offsets are multiples of 1/OFFSETS, exact in a double.
OFFSETS = 1 << 20


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn. Together the
    targets make ``share`` of all sizes. None exceeds ``most`` times its source's
    size: what is above goes to the others by weight. So there is one level such
    that each target is its weight times the level, or its ceiling if that is less.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    by_ceiling = Window.orderBy("fills_at", "turn")
    everything = Window.partitionBy()
    return (
        sources.withColumn("turn", turn).withColumn("weight", weight)
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("ceiling") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        # The level if all sources that fill up earlier are full and the rest are not.
        .withColumn("left", F.col("total") - F.sum("ceiling").over(
            by_ceiling.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("left", F.coalesce("left", "total"))
        .withColumn("level", F.col("left") / F.sum("weight").over(
            by_ceiling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("open", F.col("level") < F.col("fills_at"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct("fills_at", "turn", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.when(F.col("open"), F.col("weight") * F.col("level"))
                    .otherwise(F.col("ceiling")))
        .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
        most: float = 3.0, seed: int = 0, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id_col``, ``size`` in words, ``source_size``,
    ``target`` (its source's), ``taken`` (words that the mix takes) and ``copies``.
    The same rows and ``seed`` give the same mix. Null is a source like any other,
    and the last in order. A null or empty text has size 0 and may be taken at no
    cost. A source without words has target 0 and isn't taken. Rows that share an
    id are separate documents. Other columns are left out.
    """
    shared_folder(docs.sparkSession)  # the folder that checkpoint() writes to
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    order = ["source", "size", "id"]
    # The id of a row counts up within its partition; the checkpoint fixes both.
    line = (sizes.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("slot", F.monotonically_increasing_id()).checkpoint()
            .withColumn("part", F.shiftright("slot", 33)))

    runs = line.groupBy("source", "part").agg(
        F.min("slot").alias("first"), F.count(F.lit(1)).alias("rows"),
        F.sum("size").alias("words"))
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most).withColumnRenamed("source", "target_source")
    earlier = (Window.partitionBy("source").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    runs = (runs.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
            .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .select(F.col("source").alias("run_source"), F.col("part").alias("run_part"),
                    "first", "before", "source_size", "target"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSETS)) / F.lit(float(OFFSETS))
    before = F.col("slot") - F.col("first") + F.col("before")
    copies = F.floor((before + 1) * rate + offset) - F.floor(before * rate + offset)
    return (line.join(runs, F.col("source").eqNullSafe(F.col("run_source"))
                      & (F.col("part") == F.col("run_part")))
            .withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as ``mix`` takes it.

    All columns stay, except row keys, which no longer tell rows apart. Rows that share
    an id, or have none, each follow their own count.
    """
    columns = [c for c in docs.columns if c != ROW_KEY]
    docs = with_row_keys(docs)
    taken = mix(docs.withColumn(id_col, keyed_id(id_col)), id_col=id_col, **options).where("copies > 0").select(
        F.col(id_col)["key"].alias("taken_key"), F.col("copies").alias("taken_copies"))
    return (docs.join(taken, docs[ROW_KEY] == taken["taken_key"])
            .select(*[docs[c] for c in columns],
                    F.explode(F.sequence(F.lit(1), F.col("taken_copies").cast("int")))
                    .alias("taken_copy"))
            .drop("taken_copy"))
