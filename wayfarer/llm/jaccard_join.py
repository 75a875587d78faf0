"""Near-duplicate groups by a grouped prefix join on word shingles.

Two sets that are alike enough share a shingle among the first tenth or so of each,
in any order that all documents agree on. So only documents with a common prefix
shingle are compared. The order puts frequent shingles last, which keeps passages
that many documents quote out of the prefixes.

Documents with the same prefix and size form one group, which stands in the join
once. Groups of near copies can still be large, and comparing all their pairs would
grow with the square. Components need fewer comparisons:

1. Each document is compared with the first of its group, and with one document for
   each prefix shingle it has: the one with the fewest rare shingles, which is the
   closest to what a group has in common. Most near copies are joined by these.
2. Documents that share a prefix shingle but are still in different components are
   compared, all of them. So no link that matters is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.shingles import shingle_set
from wayfarer.llm.text import ROW_KEY, keyed_id, slices, with_row_keys, without_rows
from wayfarer.operators.lookup import measured_broadcast
from wayfarer.session import in_few_files, job_folder, stored

# All shingles hashed into this share of all hashes are counted. Prefixes are the first
# tenth or so of each set in hash order, so they lie in it almost wholly. Of other
# shingles, only those that repeat within a slice of the texts are counted: the marks
# of large groups, whose own shingles then all go last.
COUNTED = 3 / 16
FREQUENT = 50
# How many frequent shingles go last, at most: the list is sent to every task.
SENT = 500_000
# Shingles are counted by the upper bits of their hashes, which take less room. Where two
# share these, both count as frequent, or as common to several texts, and are looked at.
SHORT = 24
# Parts of the hash space in which each text's shingles are counted.
PARTS = 256


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """The most frequent of the counted shingles, as sorted short hashes."""
    limit = np.uint64(COUNTED * 2.0 ** 64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 8 << 20):
            found, times = np.unique(np.concatenate([
                shingle_set(t or "", width) for t in part.column("text").to_pylist()]),
                return_counts=True)
            counted = (found < limit) | (times > 1)
            yield pa.RecordBatch.from_pydict({
                "shingle": (found[counted] >> np.uint64(SHORT)).view(np.int64),
                "rows": times[counted]})

    counts = (texts.select("text").mapInArrow(count, "shingle long, rows long")
              .groupBy("shingle").agg(F.sum("rows").alias("rows")).where(F.col("rows") >= FREQUENT)
              .orderBy(F.desc("rows"), "shingle").limit(SENT).toPandas())
    return np.sort(counts["shingle"].to_numpy(np.int64).view(np.uint64))


def prefixes(texts: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: ``id``, ``size`` and ``digest`` of its set, its ``prefix``, how many
    shingles of that are ``rare``, and how many of the set lie in each part of the hash
    space (``spread``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(7)
        keys = weights.integers(1, 1 << 62, 2, np.uint64) * np.uint64(2) + np.uint64(1)
        for part in slices(batches, "text"):
            sizes, digests, firsts, rare, spread = [], [], [], [], []
            for text in part.column("text").to_pylist():
                found = shingle_set(text or "", width)
                n = len(found)
                sizes.append(n)
                digests.append(b"".join((found * k ^ (found * k >> np.uint64(31))).sum().tobytes()
                                        for k in keys))
                short = found >> np.uint64(SHORT)
                at = np.searchsorted(frequent, short)
                last = frequent[np.minimum(at, len(frequent) - 1)] == short if len(frequent) \
                    else np.zeros(n, bool)
                parts = (found // np.uint64(2 ** 64 // PARTS)).astype(np.int64)
                spread.append(np.bincount(parts, minlength=PARTS).astype(np.uint32).tobytes())
                ordered = np.concatenate([found[~last], found[last]])
                length = n - -(-percent * n // 100) + 1 if n else 0
                firsts.append(ordered[:length].view(np.int64))
                rare.append(min(length, n - int(last.sum())))
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "size": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(firsts, pa.list_(pa.int64())),
                "rare": pa.array(rare, pa.int64()), "spread": pa.array(spread, pa.binary())})

    return texts.mapInArrow(
        run, "id long, size long, digest binary, prefix array<long>, rare long, spread binary")


def common_places(rows: DataFrame, copies: DataFrame, folder: str) -> DataFrame:
    """``id``, ``shingle`` and its place (``at``) in the prefix, if several prefixes have it.

    Rows whose id is in ``copies`` are left out. Most shingles are in one prefix only.
    To find that out all of them are shuffled, so they take nothing else along.
    """
    places = (rows.where("id is not null").select("id", "prefix").join(copies, "id", "left_anti")
              .select("id", F.posexplode("prefix").alias("at", "shingle")))
    short = F.shiftright("shingle", SHORT)
    in_few_files(places.groupBy(short.alias("short")).agg(F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("short")).write.parquet(f"{folder}/common")
    common = rows.sparkSession.read.parquet(f"{folder}/common")
    return places.join(common, short == common["short"], "left_semi")


def least_overlap(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many shingles two alike sets of these sizes share at least."""
    return F.ceil(percent * (size_a + size_b) / F.lit(100.0 + percent) - 1e-9)


def enough_in_common(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether two sets that share so many prefix shingles can still be alike.

    In an order common to both, shared shingles outside either prefix are the last
    ones, and no more than the longer set has outside its prefix. The rest of
    ``least_overlap`` must be in both prefixes.
    """
    longer = F.greatest(size_a, size_b)
    outside = F.ceil(percent * longer / F.lit(100.0) - 1e-9) - 1
    return ((100 * F.least(size_a, size_b) >= percent * longer)
            & (shared >= F.greatest(least_overlap(size_a, size_b, percent) - outside, F.lit(1))))


def close_enough(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets may have enough in common.

    In each part of the hash space, two sets share no more shingles than the one with
    fewer there has. The sum over all parts bounds what they share, and is far too low
    for almost all unlike texts. So few whole sets need to be fetched.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, PARTS)
                    for c in ("spread_a", "spread_b"))
            shared, both = np.minimum(a, b).sum(axis=1), a.sum(axis=1) + b.sum(axis=1)
            alike = pa.array(100 * shared >= percent * (both - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(alike), batch.column("b").filter(alike)], ["a", "b"])

    wanted = in_few_files(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    spread = rows.join(measured_broadcast(wanted), "id").select("id", "spread").checkpoint()
    return (pairs.join(spread.toDF("a", "spread_a"), "a").join(spread.toDF("b", "spread_b"), "b")
            .mapInArrow(run, "a long, b long").checkpoint())


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole shingle sets are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [shingle_set(t or "", width).view(np.int64)
                    for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": part.column("id"),
                                              "set": pa.array(sets, pa.list_(pa.int64()))})

    wanted = in_few_files(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = (texts.join(measured_broadcast(wanted), "id").select("id", "text")
            .mapInArrow(run, "id long, set array<long>").checkpoint())
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both))
            .select("a", "b").checkpoint())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents by links between sets of ``width``-word shingles.

    Two documents link when their sets' intersection makes at least ``percent``
    percent of their union. Words are parted by ASCII white space, and ASCII letters
    compare without case. A shorter text has its whole sequence as one shingle. A
    null text or one without words has no shingle and links with nothing.

    Returns ``id_col`` (an integer), ``n_shingles`` and ``component_id``, the smallest
    id reachable by links, itself included. Ids are expected to be unique and not
    null; rows with a null id are grouped with nothing, and rows that repeat an id
    share its component. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "near-duplicates")
    texts = _texts(docs, id_col, text_col)
    (prefixes(texts, width, percent, frequent_shingles(texts, width))
     .write.option("compression", "zstd").parquet(f"{folder}/prefixes"))
    rows = spark.read.parquet(f"{folder}/prefixes")

    # Equal sets count once; the smallest id stands for them.
    slim = rows.where("size > 0 and id is not null").select(
        "id", "size", "digest", "rare", F.xxhash64("prefix").alias("prefix_key"))
    equal = stored(slim.groupBy("digest", "size").agg(
        F.min(F.struct("id", "prefix_key", "rare")).alias("first")))
    stand_in = slim.join(equal, ["digest", "size"]).select("id", F.col("first.id").alias("first"))
    sets = equal.select("first.*", "size").dropDuplicates(["id"])
    groups = stored(sets.groupBy("prefix_key", "size").agg(F.min("id").alias("first_of_group")))
    members = measured_broadcast(sets.join(groups, ["prefix_key", "size"])
                                 .select("id", "size", "rare", "first_of_group"))

    copies = (stand_in.groupBy("id").agg(F.max(F.col("id") == F.col("first")).alias("stands"))
              .where("not stands").select("id"))
    (common_places(rows, measured_broadcast(in_few_files(copies)), folder).join(members, "id")
     .write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")

    within = members.where("id != first_of_group").select(
        F.col("first_of_group").alias("a"), F.col("id").alias("b"))
    entries = places.where("id = first_of_group").select("shingle", "id", "size", "rare")
    shared = stored(entries.groupBy("shingle").agg(
        F.min(F.struct("rare", "id", "size")).alias("head"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("shingle", "head"))
    heads = (entries.join(shared, "shingle").where("id != head.id")
             .groupBy(F.col("head").alias("head"), "id", "size").agg(F.count(F.lit(1)).alias("n"))
             .where(enough_in_common(F.col("n"), F.col("size"), F.col("head.size"), percent))
             .select(F.col("head.id").alias("a"), F.col("id").alias("b")))
    links = verified(close_enough(stored(within.union(heads)), rows, percent), texts, width,
                     percent)
    joined = connected_components(links)

    # Whoever shares a prefix shingle across components is still to be compared.
    places = places.join(joined, "id", "left").select(
        "shingle", "at", "id", "size", F.coalesce("component", "id").alias("component"))
    parts = places.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = stored(parts.groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.count(F.lit(1)).alias("components"))
        .where("components > 1").select("shingle", "main"))
    # Parquet takes a fraction of the room of a checkpoint, which isn't compressed.
    places.join(mixed, "shingle").select(
        "shingle", "main", "id", "size", "component",
        (F.col("size") - F.col("at")).alias("left")).write.parquet(f"{folder}/open")
    open_places = spark.read.parquet(f"{folder}/open")
    a = open_places.where("component != main").toDF(
        "shingle", "main_a", "a", "size_a", "component_a", "left_a").drop("main_a")
    b = open_places.toDF("shingle", "main", "b", "size_b", "component_b", "left_b")
    # The first shingle that two alike sets share has the rest of their overlap after it.
    # Both outside the main component: such a pair would come twice, so take one order.
    across = stored(a.join(b, "shingle").where(
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("component_b") == F.col("main")) | (F.col("a") < F.col("b")))
        & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        & (F.least("left_a", "left_b")
           >= least_overlap(F.col("size_a"), F.col("size_b"), percent)))
        .select("a", "b").distinct())
    more = verified(close_enough(across, rows, percent), texts, width, percent)
    if not more.isEmpty():
        joined = connected_components(links.union(more))

    found = stand_in.join(joined.toDF("first", "component"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component")).dropDuplicates(["id"])
    return rows.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row of each near-duplicate group, with all columns: that of the smallest id.

    Null is the smallest. Rows that share an id, or have none, are separate documents.
    """
    columns = docs.columns
    docs = with_row_keys(docs)
    groups = near_duplicates(docs, id_col=ROW_KEY, **options).select(ROW_KEY, "component_id")
    rows = stored(docs.select(ROW_KEY, keyed_id(id_col).alias("row")).join(groups, ROW_KEY)
                  .select("component_id", "row"))
    several = in_few_files(rows.groupBy("component_id").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    others = rows.join(measured_broadcast(several), "component_id").where("row.key != first.key")
    return without_rows(docs, others.select("row.key")).select(*columns)
