"""Remove long passages that occur more than once, by suffix arrays in levels.

A suffix array of every byte would be many times the corpus. Here each window of
``length`` bytes is represented by one of its positions, the one whose next few bytes
hash lowest, so equal windows pick the same place in themselves. About one suffix in
90 bytes is indexed, and no repeated window is missed.

An index is a family of such arrays. Each batch of texts gets its own, sorted by a hash
of the first bytes of the suffix. Whenever two levels have the same rank they are merged into one of
the next, so there are logarithmically many. One scan over all levels in order then
finds the suffixes that begin alike:

- If all the text around two suffixes that their windows cover is equal, all those
  windows repeat.
- If only their first bytes are equal, a match begins or ends nearby. Of their windows,
  those that agree in what neighbouring windows share are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.shingles import BASE, INVERSE, WORD, mix, powers
from wayfarer.llm.text import slices
from wayfarer.operators.lookup import measured_broadcast
from wayfarer.session import job_folder

GRAM = 24
# Windows that begin in the same STEP bytes are first compared by what they share.
STEP = 16
# Texts are read in pieces of this many windows; positions in a piece take 20 bits.
PIECE = 1 << 19
UP, DOWN = powers(BASE, PIECE + 4096), powers(INVERSE, PIECE + 4096)
BYTES = mix(np.arange(1000, 1256, dtype=WORD))


def running(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hashes`` takes the hash of any part of ``data``."""
    sums = np.zeros(len(data) + 1, WORD)
    np.cumsum(BYTES[data] * UP[:len(data)], out=sums[1:])
    return sums


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to each end, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * DOWN[starts] + (ends - starts).astype(WORD))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(WORD).max, WORD)])
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def suffixes(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The indexed suffixes of one text.

    Gives for each the first and last window that it represents, where it begins, a hash
    of its next bytes, and a hash of all bytes that those windows cover.
    """
    out = []
    for begin in range(0, len(data) - length + 1, PIECE):
        part = data[begin:begin + PIECE + length - 1]
        sums, at = running(part), np.arange(len(part) - GRAM + 1)
        grams = hashes(sums, at, at + GRAM)
        low = WORD((1 << 20) - 1)
        lowest = window_minima((grams & ~low) | at.astype(WORD), length - GRAM + 1) & low
        lowest = lowest.astype(np.int64)
        first = np.flatnonzero(np.diff(lowest, prepend=-1))
        last = np.append(first[1:], len(lowest)) - 1
        out.append((first + begin, last + begin, lowest[first] + begin, grams[lowest[first]],
                    hashes(sums, first, last + length)))
    if not out:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, WORD),) * 2
    return tuple(np.concatenate(c) for c in zip(*out))


def entries(texts: DataFrame, length: int) -> DataFrame:
    """One row per indexed suffix of ``texts`` (``id``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = []
            for i, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                first, last, _, *rest = suffixes(np.frombuffer((text or "").encode(), np.uint8), length)
                found.append((np.full(len(first), i), first, last, *rest))
            ids, first, last, gram, reach = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_pydict({
                "id": ids, "first": first, "last": last, "gram": gram.view(np.int64),
                "reach": reach.view(np.int64)})

    return texts.mapInArrow(run, "id long, first long, last long, gram long, reach long")


def surroundings(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The ``context`` that the windows of the ``wanted`` suffixes (``id``, ``first``) cover,
    and where in it the suffix begins (``at``).

    The suffixes are gathered by text, and only their surroundings are cut out of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, contexts = [], []
            for i, text, firsts in zip(*(part.column(c) for c in ("id", "text", "firsts"))):
                data = text.as_py().encode()
                first, last, at, *_ = suffixes(np.frombuffer(data, np.uint8), length)
                asked = np.isin(first, firsts.values.to_numpy())
                first, last, at = first[asked], last[asked], at[asked]
                found.append((np.full(len(first), i.as_py()), first, at - first))
                contexts += [data[a:b + length] for a, b in zip(first.tolist(), last.tolist())]
            ids, first, at = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_pydict({"id": ids, "first": first, "at": at,
                                              "context": pa.array(contexts, pa.binary())})

    by_text = wanted.groupBy("id").agg(F.collect_list("first").alias("firsts"))
    return (texts.join(measured_broadcast(by_text), "id").select("id", "text", "firsts")
            .mapInArrow(run, "id long, first long, at long, context binary"))


def build_levels(spark: SparkSession, batches: list[DataFrame], length: int,
                 folder: str) -> list[str]:
    """Index the batches one after the other; the paths of the levels that remain.

    A level has one row per distinct suffix: how many there are and the first of them.
    """
    def write(rows: DataFrame, path: str) -> str:
        (rows.groupBy("gram", "reach").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
         .sortWithinPartitions("gram", "reach").write.parquet(path))
        return path

    levels: list[tuple[int, str]] = []
    for number, batch in enumerate(batches):
        rank, path = 0, write(entries(batch, length).select(
            "gram", "reach", F.lit(1).cast("long").alias("n"), F.struct("id", "first").alias(
                "place")), f"{folder}/level-{number}-0")
        while levels and levels[-1][0] == rank:
            rank += 1
            path = write(spark.read.parquet(levels.pop()[1], path),
                         f"{folder}/level-{number}-{rank}")
        levels.append((rank, path))
    return [path for _, path in levels]


def repeated_windows(texts: DataFrame, levels: list[str], length: int, folder: str) -> DataFrame:
    """Runs of windows (``id``, ``first``, ``last``) that occur more than once."""
    spark = texts.sparkSession
    # One scan over all levels. Only suffixes that begin like another one are kept.
    (spark.read.parquet(*levels).repartition("gram").groupBy("gram", "reach")
     .agg(F.sum("n").alias("n"), F.min("place").alias("place"))
     .withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("gram")))
     .where("n > 1 or kinds > 1").write.parquet(f"{folder}/alike"))
    found = spark.read.parquet(f"{folder}/alike")
    runs = entries(texts, length).join(found.where("n > 1").select("gram", "reach"),
                                       ["gram", "reach"], "left_semi")

    # Suffixes that begin alike but go on differently: one of each kind is looked at closely.
    edges = found.where("kinds > 1").select("place.id", "place.first")
    surroundings(texts, edges, length).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    shared = edges.mapInArrow(shared_parts(length), "id long, first long, step long, part long")
    alike = measured_broadcast(shared.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
                               .where("n > 1").select("part"))
    steps = shared.join(alike, "part", "left_semi").groupBy("id", "first").agg(
        F.collect_list("step").alias("steps"))
    windows = (edges.join(steps, ["id", "first"]).select("id", "first", "at", "context", "steps")
               .mapInArrow(single_windows(length), "id long, start long, window long"))
    single = windows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("window"))).where(
        "n > 1").select("id", F.col("start").alias("first"), F.col("start").alias("last"))
    return runs.select("id", "first", "last").union(single)


def shared_parts(length: int):
    """Per suffix and step: a hash of the bytes that all windows of that step share.

    Steps are counted back from where the suffix begins. So equal windows of two
    suffixes are in the same step, and their shared parts are equal too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, steps, parts = [], [], []
            for row, (at, context) in enumerate(zip(batch.column("at").to_pylist(),
                                                    batch.column("context").to_pylist())):
                sums = running(np.frombuffer(context, np.uint8))
                step = np.arange((at - len(context) + length) // STEP, at // STEP + 1)
                start = at - step * STEP
                parts.append(mix(hashes(sums, start, start + length - STEP + 1)
                                 + step.astype(WORD)))
                steps.append(step)
                rows.append(np.full(len(step), row))
            if rows:
                taken = np.concatenate(rows)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(taken), "first": batch.column("first").take(taken),
                    "step": np.concatenate(steps), "part": np.concatenate(parts).view(np.int64)})

    return run


def single_windows(length: int):
    """A hash of every window in the listed steps of each suffix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, windows = [], [], []
            for row, (first, at, context, steps) in enumerate(zip(
                    *(c.to_pylist() for c in batch.columns[1:]))):
                start = np.arange(len(context) - length + 1)
                start = start[np.isin((at - start) // STEP, steps)]
                windows.append(hashes(running(np.frombuffer(context, np.uint8)), start,
                                      start + length))
                starts.append(start + first)
                rows.append(np.full(len(start), row))
            if rows:
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(np.concatenate(rows)),
                    "start": np.concatenate(starts),
                    "window": np.concatenate(windows).view(np.int64)})

    return run


def spans(runs: DataFrame, length: int) -> DataFrame:
    """Per ``id``, where its repeated bytes begin (``starts``) and end (``ends``), in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for packed in batch.column("runs"):
                runs = np.sort(packed.values.to_numpy())
                first, end = runs >> 32, np.maximum.accumulate((runs & 0xFFFFFFFF) + length)
                apart = np.flatnonzero(first[1:] > end[:-1]) + 1
                starts.append(first[np.append(0, apart)])
                ends.append(end[np.append(apart - 1, len(end) - 1)])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "starts": pa.array(starts, pa.list_(pa.int64())),
                "ends": pa.array(ends, pa.list_(pa.int64()))})

    # First and last window as one number, which takes a quarter of the room in the shuffle.
    packed = F.collect_list(F.shiftleft("first", 32).bitwiseOR(F.col("last"))).alias("runs")
    return runs.groupBy("id").agg(packed).mapInArrow(
        run, "id long, starts array<long>, ends array<long>")


def remove_repeats(docs: DataFrame, length: int = 200, batches: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are compared as UTF-8 bytes, whole, and as given: what is removed still
    counts as an occurrence. The other start may be in the same text, and the two may
    overlap; no string crosses texts. Returns ``id_col`` (an integer), ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that are left,
    which may begin or end inside a character. A null text counts as empty. Ids must be
    unique; a row without one keeps all its text. Other columns are left out.
    ``batches`` is how many parts are indexed in turn; it doesn't change the result. With
    three, two levels are merged and the third is scanned together with them.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id is not null")
    turn = F.pmod(F.xxhash64("id"), F.lit(batches))
    levels = build_levels(spark, [known.where(turn == i) for i in range(batches)], length, folder)
    gone = measured_broadcast(spans(repeated_windows(known, levels, length, folder), length))

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(frames, "text"):
            kept, removed, runs = [], [], []
            for text, *edges in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                data = (text or "").encode()
                starts, ends = (e or [] for e in edges)
                kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])))
                removed.append(len(data) - len(kept[-1]))
                runs.append(len(starts))
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return (texts.join(gone, "id", "left").select("id", "text", "starts", "ends")
            .mapInArrow(cut, "id long, n_removed long, n_spans long, kept binary")
            .select(F.col("id").alias(id_col), (F.octet_length("kept") + F.col("n_removed"))
                    .cast("long").alias("n_bytes"), "n_removed", "n_spans", "kept"))
