"""Mine hard negatives: rows of other labels that score almost like an anchor's positives.

Every vector is stored with a summary: the mean and the deviation of each short segment
of its components. For two vectors, the products of the means, plus or minus those of the
deviations, bound their inner product. Segments are first taken together, four by four,
up to one for the whole vector. The search begins with that coarse summary and drops the
anchors and rows that no bound brings within reach, then looks at the parts of what is
left, and computes inner products last.

What is within reach is known early: each anchor needs a few rows in a range of scores,
and keeps the worst of those found so far as the limit for the next.

The stored rows stay where they are. Anchors are sent to them in blocks of bounded size,
and each task returns its best rows per anchor, which are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import job_folder

SEGMENT = 4  # components summed up by one stored mean and deviation
JOINED = 4  # segments that one of the next coarser level takes together
ANCHORS = 1 << 15  # sent to every task at once
ROWS, COLUMNS = 1024, 2048  # anchors and rows compared at once
MERGED = 1 << 18  # pairs found before the best of them are picked


class Level(NamedTuple):
    """Means and deviations of all segments, times the root of a segment's length."""

    means: np.ndarray
    deviations: np.ndarray


class Vectors(NamedTuple):
    """Vectors and their summaries, from one segment each to the stored ones."""

    x: np.ndarray
    levels: list[Level]


def segment_summary(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment of every row of ``x``."""
    parts = x.reshape(len(x), -1, SEGMENT)
    return parts.mean(axis=2), parts.std(axis=2)


def summed_up(x: np.ndarray, means: np.ndarray, deviations: np.ndarray) -> Vectors:
    """All levels of the stored summary."""
    length, levels = SEGMENT, []
    while True:
        levels.append(Level(means * length ** 0.5, deviations * length ** 0.5))
        if means.shape[1] == 1:
            return Vectors(x, levels[::-1])
        fill = ((0, 0), (0, -means.shape[1] % JOINED))
        parts = np.pad(means, fill).reshape(len(x), -1, JOINED)
        squares = np.pad(deviations, fill).reshape(parts.shape) ** 2 + parts ** 2
        means = parts.mean(axis=2)
        deviations = np.sqrt(np.maximum(squares.mean(axis=2) - means ** 2, 0))
        length *= JOINED


def within_reach(anchors: Vectors, held: Vectors, rows: np.ndarray, columns: np.ndarray,
                 low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` of anchors and ``columns`` of held vectors that may have a score in range.

    ``low`` and ``high`` are the ends of each anchor's range.
    """
    for level, other in zip(anchors.levels, held.levels):
        if not len(rows) or not len(columns):
            break
        middle = level.means[rows] @ other.means[columns].T
        spread = level.deviations[rows] @ other.deviations[columns].T
        # Room for rounding, in proportion to the largest product there can be.
        spread += 1e-6 * (np.abs(middle).max() + spread.max()) + 1e-2
        may = (middle + spread >= low[rows, None]) & (middle - spread <= high[rows, None])
        rows, columns = rows[may.any(axis=1)], columns[may.any(axis=0)]
    return rows, columns


def best_of_each(goal: np.ndarray, row: np.ndarray, vec_id: np.ndarray, score: np.ndarray,
                 k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each goal, equal ones by smaller id."""
    order = np.lexsort((row, vec_id, -score, goal))
    goal = goal[order]
    first = np.arange(len(goal)) - np.searchsorted(goal, goal) < k
    return goal[first], row[order][first], vec_id[order][first], score[order][first]


class Search:
    """The best ``k`` rows in each range of scores of each anchor, over all rows seen.

    ``low`` and ``high`` have a row per anchor and a column per range. Only rows whose
    label equals the anchor's count, or only others, as ``same`` says.
    """

    def __init__(self, anchors: Vectors, anchor_rows: np.ndarray, anchor_labels: np.ndarray,
                 low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.anchors, self.anchor_rows, self.anchor_labels = anchors, anchor_rows, anchor_labels
        self.low, self.high, self.same, self.k = low.copy(), high, same, k
        self.best = [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        self.found: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def merge(self) -> None:
        """Pick the best of all found so far, and raise the limits to the worst of those."""
        if self.found:
            parts = zip(self.best, *self.found)
            self.best = list(best_of_each(*(np.concatenate(p) for p in parts), self.k))
            self.found, self.waiting = [], 0
            full = np.flatnonzero(np.bincount(self.best[0], minlength=self.low.size) == self.k)
            last = np.searchsorted(self.best[0], full, side="right") - 1
            self.low.ravel()[full] = self.best[3][last]

    def add(self, held: Vectors, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Look through some more vectors, one label at a time."""
        for label in pd.unique(labels):
            of_label = np.flatnonzero(labels == label)
            asking = np.flatnonzero((self.anchor_labels == label) == self.same)
            for at in range(0, len(of_label), COLUMNS):
                for first in range(0, len(asking), ROWS):
                    self._compare(held, rows, ids, asking[first:first + ROWS],
                                  of_label[at:at + COLUMNS])
                    if self.waiting > max(MERGED, len(self.best[0])):
                        self.merge()

    def _compare(self, held: Vectors, rows: np.ndarray, ids: np.ndarray, asking: np.ndarray,
                 columns: np.ndarray) -> None:
        asking, columns = within_reach(self.anchors, held, asking, columns,
                                       self.low.min(axis=1), self.high.max(axis=1))
        if not len(asking) or not len(columns):
            return
        scores = self.anchors.x[asking] @ held.x[columns].T
        scores[self.anchor_rows[asking, None] == rows[columns]] = np.nan  # the anchor itself
        for nth in range(self.low.shape[1]):
            fits = (scores >= self.low[asking, nth, None]) & (scores <= self.high[asking, nth, None])
            if fits.sum() > len(asking) * self.k:
                # No more than these can be among the best, but for equal scores.
                fitting = np.where(fits, scores, -np.inf)
                fits &= fitting >= np.partition(fitting, -self.k, axis=1)[:, -self.k, None]
            row, column = np.nonzero(fits)
            self.found.append((asking[row] * self.low.shape[1] + nth, rows[columns[column]],
                               ids[columns[column]], scores[row, column]))
            self.waiting += len(row)


def _vectors(batch: pa.RecordBatch | pa.Table) -> Vectors:
    def matrix(name: str) -> np.ndarray:
        column = batch.column(name)
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    return summed_up(matrix("x"), matrix("means"), matrix("deviations"))


def write_summaries(vectors: DataFrame, path: str, is_anchor: Column, scale: int, id_col: str,
                    label_col: str, vector_col: str) -> DataFrame:
    """Write every usable vector with its number, its segments' means and deviations."""
    x = F.col(vector_col)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
                         & x.isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"), x.cast("array<double>").alias("x"))
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 1
    width = -(-longest // SEGMENT) * SEGMENT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("x")
            filled = np.zeros((len(given), width))
            filled[np.arange(width) < given.value_lengths().to_numpy()[:, None]] = np.floor(
                given.flatten().to_numpy() * scale)
            means, deviations = segment_summary(filled)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "label": batch.column("label"),
                "asks": batch.column("asks"),
                **{name: pa.FixedSizeListArray.from_arrays(m.ravel(), m.shape[1]).cast(
                    pa.list_(pa.float64()))
                   for name, m in (("x", filled), ("means", means), ("deviations", deviations))}})

    (rows.mapInArrow(run, "id long, label string, asks boolean, x array<double>, "
                          "means array<double>, deviations array<double>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    return vectors.sparkSession.read.parquet(path)


def best_rows(stored: DataFrame, anchors: DataFrame, same: bool, k: int, path: str,
              block: int) -> DataFrame:
    """Per anchor and range of scores, the ``k`` best stored rows in it.

    ``anchors`` are stored rows with ``ranges``, an array of ``low`` and ``high``. Gives
    ``anchor`` (its row), ``nth`` (the range), ``rank``, ``row``, ``vec_id`` and ``score``.
    """
    spark = stored.sparkSession
    blocks = anchors.count() // block + 1
    for number in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).toArrow()
        ranges = asked.column("ranges").to_pylist()
        low = np.full((len(ranges), max(map(len, ranges), default=0)), np.inf)
        high = np.full(low.shape, -np.inf)
        for row, known in enumerate(ranges):
            low[row, :len(known)] = [r["low"] for r in known]
            high[row, :len(known)] = [r["high"] for r in known]
        asked = asked.drop_columns(["ranges"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchor_rows = asked.column("row").to_numpy()
            search = Search(_vectors(asked), anchor_rows, asked.column("label").to_numpy(), low,
                            high, same, k)
            for batch in batches:
                search.add(_vectors(batch), batch.column("row").to_numpy(),
                           batch.column("id").to_numpy(),
                           batch.column("label").to_numpy(zero_copy_only=False))
            search.merge()
            goal, row, vec_id, score = search.best
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor_rows[goal // low.shape[1]], "nth": goal % low.shape[1],
                "row": row, "vec_id": vec_id, "score": score.astype(np.int64)})

        rows = "anchor long, nth long, row long, vec_id long, score long"
        if low.size:
            found = stored.select("id", "label", "row", "x", "means", "deviations").mapInArrow(run, rows)
        else:
            found = spark.createDataFrame([], rows)
        found.write.parquet(f"{path}/{number}")
    rank = F.row_number().over(Window.partitionBy("anchor", "nth").orderBy(
        F.desc("score"), "vec_id", "row"))
    return (spark.read.parquet(*[f"{path}/{n}" for n in range(blocks)])
            .withColumn("rank", rank).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding",
                   block: int = ANCHORS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels.

    A score is the inner product of two vectors whose components x count as
    floor(``scale`` * x). It is exact as long as it stays below 2**53. An anchor's
    positives are its ``positives`` highest-scored other rows of the same label. The
    negatives of a positive are the ``negatives`` highest-scored rows of other labels
    from ``least`` to ``most`` percent of the positive's score. That leaves out rows that
    are probably mislabelled, and easy ones. Equal scores go to the smaller id. Where
    there are fewer rows, all are returned; a positive without a negative gives no row.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or vector take
    no part, nor do vectors that hold null, NaN or infinity. A shorter vector is filled
    up with zeros. Rows that repeat an id are rows of their own. ``block`` is how many
    anchors are compared in one reading of all rows; it doesn't change the result.
    """
    folder = job_folder(vectors.sparkSession, "hard-negatives")
    stored = write_summaries(vectors, f"{folder}/vectors", is_anchor, scale, id_col, label_col,
                             vector_col)
    anchors = stored.where("asks").drop("asks")
    anywhere = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    found = best_rows(stored, anchors.withColumn("ranges", anywhere), True, positives,
                      f"{folder}/positives", block)
    # The range of whole scores from ``least`` to ``most`` percent of each positive's.
    given = F.array_sort(F.collect_list(F.struct(
        "rank", F.ceil(F.col("score") * least / F.lit(100)).cast("double").alias("low"),
        F.floor(F.col("score") * most / F.lit(100)).cast("double").alias("high"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))))
    known = found.groupBy("anchor").agg(given.alias("known")).checkpoint()
    asked = anchors.join(known, anchors["row"] == known["anchor"]).drop("anchor").withColumn(
        "ranges", F.transform("known", lambda r: F.struct(r["low"].alias("low"), r["high"].alias("high")))
    ).drop("known")
    others = best_rows(stored, asked, False, negatives, f"{folder}/negatives", block)
    ids = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    chosen = F.get("known", F.col("nth").cast("int"))
    return others.join(known, "anchor").join(ids, "anchor").select(
        "anchor_id", chosen["positive_id"].alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), chosen["positive_score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
