"""A quality classifier: regularised quadratic discriminant analysis.

Each text becomes a dozen statistics of its characters and words, on log scales
so that they are roughly normal within a class. Per class, their mean and
covariance are estimated from labelled texts; the covariance is shrunk towards the
one that both classes share, which keeps it invertible however few or alike the
texts are. A text's score is the probability of the good class, from the
difference of the two Mahalanobis log densities. The Cholesky factors behind them
are computed once, when the model is fitted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import ROW_KEY, slices, with_row_keys, without_rows
from wayfarer.session import shared_folder

# What a byte can be; anything from 0x80 on is part of a longer character.
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\x0b\x0c\r",
         "line": b"\n", "stop": b".,;:'\"()-?"}
LOWER = b"abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "upper", "digit", "space", "line", "stop", "symbol", "word_length",
            "variety", "repeats", "line_variety")


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, len(KINDS), np.uint8)  # symbols
    for i, members in enumerate(KINDS.values()):
        kinds[list(members)] = i
    kinds[[*LOWER, *range(128, 256)]] = len(KINDS) + 1
    return kinds


KIND_OF_BYTE = byte_kinds()


def statistics(text: str) -> list[float]:
    """The features of one text, in the order of FEATURES; all are finite."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(KIND_OF_BYTE[data], minlength=len(KINDS) + 2)[:len(KINDS) + 1]
    words, lines = text.split(), text.split("\n")
    share = np.log((counts + 1.0) / (len(data) + 20.0))
    repeats = sum(map(eq, words, itertools.islice(words, 1, None)))
    return [np.log1p(len(data)), *share, np.log((len(data) + 5.0) / (len(words) + 1.0)),
            np.log((len(set(words)) + 1.0) / (len(words) + 1.0)),
            np.log((repeats + 1.0) / (len(words) + 20.0)),
            np.log((len(set(lines)) + 1.0) / (len(lines) + 1.0))]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            key_col: str | None = None) -> DataFrame:
    """``id``, ``key`` and ``features`` of every whole text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "key": part.column("key"),
                "features": pa.array([statistics(t or "") for t in
                                      part.column("text").to_pylist()], pa.list_(pa.float64()))})

    key = F.col(key_col) if key_col else F.lit(0)
    rows = docs.select(F.col(id_col).alias("id"), key.cast("long").alias("key"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, key long, features array<double>")


class Normal(NamedTuple):
    """One class: its share of the labelled texts, mean, and inverse Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whiten.T
        return self.log_prior + np.log(np.diag(self.whiten)).sum() - 0.5 * (z * z).sum(axis=1)


class Discriminant(NamedTuple):
    """A fitted model; a class without labelled texts is None."""

    bad: Normal | None
    good: Normal | None

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the good class, 0.5 if nothing was labelled."""
        if self.bad is None or self.good is None:
            return np.full(len(x), 0.5 + 0.5 * (self.good is not None) - 0.5 * (self.bad is not None))
        margin = self.good.log_density(x) - self.bad.log_density(x)
        return 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.2) -> Discriminant:
    """Fit to rows of ``features`` and ``good`` (0 or 1; others are ignored).

    Sums, products and counts are aggregated where the rows are; two rows reach
    the driver, whatever the number of labels.
    """
    n = len(FEATURES)
    x = [F.get("features", F.lit(i)) for i in range(n)]
    pairs = list(itertools.combinations_with_replacement(range(n), 2))
    sums = labelled.where("good in (0, 1)").groupBy("good").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.sum(c) for c in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    if not sums:
        return Discriminant(None, None)

    total = sum(r["rows"] for r in sums)
    means, scatters = {}, {}
    for r in sums:
        means[r["good"]] = mean = np.array(r["sums"]) / r["rows"]
        products = np.zeros((n, n))
        for (i, j), value in zip(pairs, r["products"]):
            products[i, j] = products[j, i] = value
        scatters[r["good"]] = products - r["rows"] * np.outer(mean, mean)
    shared = sum(scatters.values()) / total
    shared += np.eye(n) * (1e-3 + 1e-3 * np.trace(shared) / n)
    classes = {}
    for r in sums:
        own = (1 - shrinkage) * scatters[r["good"]] / r["rows"] + shrinkage * shared
        classes[r["good"]] = Normal(float(np.log(r["rows"] / total)), means[r["good"]],
                                    np.linalg.inv(np.linalg.cholesky(own)))
    return Discriminant(classes.get(0), classes.get(1))


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 4,
          held_out_fold: int = 2, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", key_col: str | None = None) -> DataFrame:
    """Score every whole text by a model that learns from ``labels``.

    Returns ``id_col``, ``held_out``, ``score`` (0 to 1, the probability of label 1)
    and ``predicted`` (1 from ``threshold`` on). An id's fold is the CRC-32 of its
    decimal text modulo ``folds``; labels of ``held_out_fold`` are not learned from.
    Only the text enters a score. Null and empty texts are scored like others. Rows
    without an id aren't learned from. With labels of one class, every score is that
    class; without labels, 0.5. Repeated rows stay; other columns are left out, except
    ``key_col``, an integer that tells rows apart, if it is given.
    """
    shared_folder(docs.sparkSession)  # the folder that checkpoint() writes to
    fold = F.crc32(F.col("id").cast("string").cast("binary")) % folds
    rows = (measure(docs, id_col, text_col, key_col)
            .withColumn("held_out", F.coalesce(fold == held_out_fold, F.lit(False))).checkpoint())
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
    model = fit(rows.where("not held_out").join(known, "id"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                frame["score"] = model.score(np.stack(frame["features"]))
                yield frame[["id", "key", "held_out", "score"]]

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInPandas(run, f"id {kind}, key long, held_out boolean, score double")
    keys = [F.col("key").alias(key_col)] if key_col else []
    return scored.select(F.col("id").alias(id_col), *keys, "held_out", "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose texts are predicted to be good, with all their columns."""
    columns = docs.columns
    docs = with_row_keys(docs)
    rows = score(docs, labels, id_col=id_col, key_col=ROW_KEY, **options)
    return without_rows(docs, rows.where("predicted = 0").select(ROW_KEY)).select(*columns)
