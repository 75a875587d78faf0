"""Exact top-k search by inner product with two cover trees.

Queries and candidates each form a tree: a node is a ball around one of its vectors
that covers all below it, and its children have half the radius. Vectors that lie too far
apart for such balls stay with the node itself. Both trees are descended together. For a pair of nodes, the inner product of the centres and the two
radii bound every product between them; if that is below the worst k-th score found so
far among the node's queries, the pair is skipped with all that lies below it.

The tops of both trees are the same few centres, taken from the table. Vectors around a
centre form a block, or several if they are many, and each pair of blocks is one task's
work. Queries are first searched among the most promising vectors. Pairs of centres whose
bound is below what that found are then skipped, and their vectors aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import shared_folder

LEAF = 512  # vectors scored at once, at most
CENTRES = 32  # tried per node
FEWEST = 32  # vectors that a ball of its own is worth


class Node(NamedTuple):
    """The vectors ``first`` to ``last`` - 1 of a tree's order, all within ``radius``.

    Those from ``own`` on are in none of the children.
    """

    first: int
    own: int
    last: int
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node]

    def parts(self) -> list[Node]:
        """The children, and the node's own vectors in leaves."""
        return self.children + [
            self._replace(first=at, own=at, last=min(at + LEAF, self.last), children=[])
            for at in range(self.own, self.last, LEAF)]


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the rows of ``points``, and the root of a tree over that order."""
    order: list[np.ndarray] = []

    def grow(rows: np.ndarray, distances: np.ndarray, first: int) -> Node:
        """The node around ``rows[0]``; ``distances`` are the rows' from it."""
        centre, radius = points[rows[0]], float(distances.max())
        children: list[Node] = []
        own = first
        if len(rows) > LEAF and radius:
            for row in rows[::-(-len(rows) // CENTRES)]:
                # Each child covers what is left within half the radius.
                distances = np.linalg.norm(points[rows] - points[row], axis=1)
                near = distances <= radius / 2
                if near.sum() >= FEWEST and distances.min() == 0:  # else it is covered already
                    inside = np.argsort(distances[near], kind="stable")  # the centre comes first
                    children.append(grow(rows[near][inside], distances[near][inside], own))
                    rows, own = rows[~near], children[-1].last
        order.append(rows)
        return Node(first, own, own + len(rows), centre, float(np.linalg.norm(centre)), radius,
                    children)

    root = grow(np.arange(len(points)), np.linalg.norm(points - points[0], axis=1), 0)
    return np.concatenate(order), root


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of each query's ``k`` best other vectors.

    Components are whole numbers, so scores are exact. Score and id are kept as one
    number, which puts the smaller id first among equal scores.
    """
    query_order, query_root = cover_tree(queries)
    order, root = cover_tree(vectors)
    query_ids, queries, ids, vectors = (query_ids[query_order], queries[query_order], ids[order],
                                        vectors[order])
    rank = np.argsort(np.argsort(-ids, kind="stable"), kind="stable")
    span = len(ids)
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)  # ascending, so column 0 is the k-th

    stack = [(query_root, root)]
    while stack:
        q, c = stack.pop()
        bound = (float(q.centre @ c.centre) + q.radius * c.length + c.radius * q.length
                 + q.radius * c.radius)
        worst = best[q.first:q.last, 0].min()
        if worst != none and bound + 1e-3 < worst // span:
            continue
        q_size, c_size = q.last - q.first, c.last - c.first
        if max(q_size, c_size) <= LEAF:
            scores = (queries[q.first:q.last] @ vectors[c.first:c.last].T).astype(np.int64)
            keys = scores * span + rank[c.first:c.last]
            keys[query_ids[q.first:q.last, None] == ids[None, c.first:c.last]] = none
            both = np.concatenate([best[q.first:q.last], keys], axis=1)
            best[q.first:q.last] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)
        elif c_size > LEAF and (q_size <= LEAF or c.radius >= q.radius):
            # The most promising part is searched first: it is pushed last.
            parts = sorted(c.parts(), key=lambda n: float(q.centre @ n.centre)
                           + n.radius * q.length)
            stack += [(q, part) for part in parts]
        else:
            stack += [(part, c) for part in q.parts()]
    row, column = np.nonzero(best != none)
    keys = best[row, column]
    by_rank = np.empty(span, ids.dtype)
    by_rank[rank] = ids
    return query_ids[row], by_rank[keys % span], keys // span


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def around_centres(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """``rows`` with the nearest of ``centres`` (``near``) and its distance (``away``)."""
    lengths = (centres ** 2).sum(axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["x"], centres.shape[1])
            near = (lengths - 2 * x @ centres.T).argmin(axis=1)
            yield batch.assign(near=near, away=np.linalg.norm(x - centres[near], axis=1))

    return rows.mapInPandas(run, "id long, asks boolean, x array<double>, near long, away double")


def best_in_pairs(rows: DataFrame, pairs: pd.DataFrame, k: int, width: int) -> DataFrame:
    """Search the queries around one centre among the vectors around another, for all ``pairs``.

    ``pairs`` has the centres ``q`` and ``c``, and into how many blocks each one's queries
    (``q_parts``) and vectors (``c_parts``) are cut.
    """
    listed = F.broadcast(rows.sparkSession.createDataFrame(
        pairs, "q long, c long, q_parts long, c_parts long"))

    def part(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(parts))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    candidates = rows.join(listed, F.col("near") == F.col("c")).select(
        "id", "x", "q", "c", part("c_parts").alias("c_part"), every("q_parts").alias("q_part"))
    queries = rows.where("asks").join(listed, F.col("near") == F.col("q")).select(
        *[F.col(c).alias(c) for c in ("id", "x", "q", "c")],  # columns apart from the candidates'
        every("c_parts").alias("c_part"), part("q_parts").alias("q_part"))

    def best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"q": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = search(asked["id"].to_numpy(), matrix(asked["x"], width),
                       held["id"].to_numpy(), matrix(held["x"], width), k)
        return pd.DataFrame({"q": asked["q"].iloc[0]} | dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["q", "c", "q_part", "c_part"]
    return (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInPandas(best, "q long, query_id long, vec_id long, score long"))


def first_k(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
            id_col: str = "vec_id", vector_col: str = "embedding", block: int = 8192,
            query_block: int = 4096, most_centres: int = 512) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    A component x counts as floor(``scale`` * x). Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; equal scores go to the smaller id. A query with fewer
    than ``k`` other rows gets them all. Vectors that are null or hold null, NaN or
    infinity take no part, nor do rows without an id; rows that share a query's id
    aren't its candidates. A shorter vector is filled up with zeros. ``block`` and
    ``query_block`` are rows per task; at most ``most_centres`` rows serve as centres. None
    of these changes the result.
    """
    spark = vectors.sparkSession
    shared_folder(spark)  # the folder that checkpoint() writes to
    x = F.col(vector_col)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("x"))
    total, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not width:  # without components all scores are 0; one is enough to hold them
        width = 1
    wanted = min(most_centres, -(-total // block) or 1)
    sample = rows.select("x").orderBy(F.xxhash64("id")).limit(wanted).toPandas()
    centres = np.unique(matrix(sample["x"], width), axis=0) if total else np.zeros((1, width))
    rows = around_centres(rows, centres).checkpoint()

    # How far vectors and queries lie from each centre bounds every score between two centres.
    groups = (rows.groupBy("near").agg(
        F.count(F.lit(1)).alias("n"), F.max("away").alias("reach"), F.count_if("asks").alias("asking"),
        F.max(F.when(F.col("asks"), F.col("away"))).alias("q_reach")).toPandas()
        .set_index("near").reindex(range(len(centres))).fillna(0))
    reach, q_reach = groups["reach"].to_numpy(), groups["q_reach"].to_numpy()
    length, products = np.linalg.norm(centres, axis=1), centres @ centres.T
    bound = (products + np.outer(q_reach, length) + np.outer(length, reach) + np.outer(q_reach, reach))
    possible = np.outer(groups["asking"] > 0, groups["n"] > 0)

    def pairs(chosen: np.ndarray) -> pd.DataFrame:
        q, c = np.nonzero(chosen & possible)
        return pd.DataFrame({"q": q, "c": c,
                             "q_parts": -(-groups["asking"].to_numpy()[q] // query_block),
                             "c_parts": -(-groups["n"].to_numpy()[c] // block)}).astype("int64")

    # The most promising vectors come first. They tell what others must reach to matter.
    promising = np.where(possible, products, -np.inf).argmax(axis=1)
    first = np.arange(len(centres)) == promising[:, None]
    found = first_k(best_in_pairs(rows, pairs(first), k, width), k).checkpoint()
    kth = found.where(F.col("rank") == k).groupBy("q").agg(
        F.min("score").alias("worst"), F.count(F.lit(1)).alias("full")).toPandas().set_index("q")
    kth = kth.reindex(range(len(centres)))
    worst = np.where(kth["full"] == groups["asking"], kth["worst"], -np.inf)
    rest = pairs(~first & (bound + 1e-3 >= worst[:, None]))
    if len(rest):
        found = first_k(found.drop("rank").union(best_in_pairs(rows, rest, k, width)), k)
    return found.select("query_id", "rank", "vec_id", "score")
