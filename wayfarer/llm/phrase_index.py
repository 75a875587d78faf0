"""Find passages of benchmark items in a corpus with a positional inverted index.

The index is a table of segments, each made by one task from a few megabytes of text.
For every word of its texts, a segment lists the positions where the word stands. The
index is written once and can be searched for any number of benchmarks.

An item's phrases are all its runs of ``width`` words. A segment that lacks one of a
phrase's words is done with it at once. Otherwise the search begins with the shortest
of the phrase's lists. Each position there, less the word's place in the phrase, is a
place where the phrase may begin; the other lists, from short to long, then keep only
the places that they confirm.

Items are sent to the segments in blocks of bounded size. So neither the postings nor
the items are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import WORD, hashed_words
from wayfarer.llm.text import slices
from wayfarer.session import job_folder

# Words are runs of ASCII letters, digits and characters beyond ASCII.
SEPARATES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SEGMENT_BYTES = 2 << 20
BLOCK_BYTES = 2 << 20  # of items' texts sent to every task at once
# Positions left free between two texts, so that no phrase reaches from one to the next.
APART = 1024
# Phrases looked up at once, and places checked at once.
PHRASES, PLACES = 1 << 15, 1 << 20


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all ``texts`` in order, and how many words each text has."""
    sizes = np.array(pc.binary_length(texts).fill_null(0), np.int64)
    joined = b"\n".join((t or "").encode() for t in texts.to_pylist())
    starts, found = hashed_words(np.frombuffer(joined, np.uint8), SEPARATES)
    ends = np.searchsorted(starts, np.cumsum(sizes + 1))
    return found, np.diff(ends, prepend=0)


def text_starts(n_words: np.ndarray) -> np.ndarray:
    """The position of each text's first word in a segment."""
    return np.cumsum(n_words) - n_words + APART * np.arange(1, len(n_words) + 1)


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write the positional index of ``docs`` to ``path`` and return it.

    A row is a segment: ``ids`` and ``n_words`` of its texts, its distinct ``terms`` as
    hashes, how often each stands in it (``counts``), and all their ``positions``, term
    by term. A text is never split, so a longer one forms a segment of its own. A null
    text has no words. Other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", segment_bytes):
            found, n_words = words(part.column("text"))
            positions = np.arange(len(found)) + np.repeat(
                APART * np.arange(1, len(n_words) + 1), n_words)
            order = np.argsort(found, kind="stable")
            terms, counts = np.unique(found, return_counts=True)
            ids = part.column("id")
            yield pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "n_words": pa.array([n_words], pa.list_(pa.int64())),
                "terms": pa.array([terms.view(np.int64)], pa.list_(pa.int64())),
                "counts": pa.array([counts], pa.list_(pa.int32())),
                "positions": pa.array([positions[order]], pa.list_(pa.int32()))})

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(run, f"ids array<{id_type}>, n_words array<long>, terms array<long>, "
                      "counts array<int>, positions array<int>")
     .withColumn("segment", F.monotonically_increasing_id())
     # A row group each, so that a task holds one segment at a time when it writes or reads.
     .write.option("parquet.block.row.count.limit", 1).parquet(path))
    return docs.sparkSession.read.parquet(path)


class Phrases(NamedTuple):
    """Runs of words as places in ``terms``; one place beyond stands for no word."""

    terms: np.ndarray
    runs: np.ndarray
    items: np.ndarray


def phrases(found: np.ndarray, n_words: np.ndarray, width: int) -> Phrases:
    """All runs of ``width`` words of each item; a shorter item is one run."""
    terms, places = np.unique(found, return_inverse=True)
    short = (n_words > 0) & (n_words < width)
    # Behind every item as many empty places follow as a short one needs.
    filled = np.full(len(found) + width, len(terms))
    filled[:len(found)] = places
    ends = np.cumsum(n_words)
    items = np.repeat(np.arange(len(n_words)), np.where(short, 1, np.maximum(n_words - width + 1, 0)))
    first = np.arange(len(items)) - np.searchsorted(items, items) + (ends - n_words)[items]
    at = first[:, None] + np.arange(width)
    return Phrases(terms, np.where(at < ends[items, None], filled[at], len(terms)), items)


def matches(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, asked: Phrases,
            slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first and last position of each run of matched words in one segment."""
    nothing = (np.zeros(0, np.int64),) * 3
    if not len(terms) or not len(asked.runs):
        return nothing
    place = np.minimum(np.searchsorted(terms, asked.terms), len(terms) - 1)
    # A missing word matches nowhere; the empty place after a short phrase, everywhere.
    often = np.append(np.where(terms[place] == asked.terms, counts[place], 0), len(positions) + 1)
    place, empty = np.append(place, 0), len(asked.terms)
    ends = np.cumsum(counts, dtype=np.int64)
    # One sorted array of all lists; its last entry is beyond any position looked up.
    lists = np.append(np.repeat(np.arange(len(terms)), counts) << 32 | positions,
                      np.iinfo(np.int64).max)

    def look_up(word: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word's next position from ``position`` on, and whether it is near enough."""
        from_here = (place[word] << 32) + position
        after = lists[np.searchsorted(lists, from_here)]
        return after & 0xFFFFFFFF, after <= from_here + slack

    found = []
    for part in range(0, len(asked.runs), PHRASES):
        runs, items = asked.runs[part:part + PHRASES], asked.items[part:part + PHRASES]
        whole = often[runs].min(axis=1) > 0
        runs, items = runs[whole], items[whole]
        if not len(runs):
            continue
        rarest = np.argsort(often[runs], axis=1, kind="stable")
        anchor = runs[np.arange(len(runs)), rarest[:, 0]]
        sizes = often[anchor]
        steps = np.flatnonzero(np.diff((np.cumsum(sizes) - 1) // PLACES)) + 1
        for some in np.split(np.arange(len(runs)), steps):
            run = np.repeat(some, sizes[some])
            listed = np.arange(len(run)) + np.repeat(
                ends[place[anchor[some]]] - np.cumsum(sizes[some]), sizes[some])
            start = positions[listed].astype(np.int64) - rarest[run, 0]
            run = np.repeat(run, slack + 1)
            start = (start[:, None] - np.arange(slack + 1)).ravel()
            for nth in range(1, runs.shape[1]):
                at = rarest[run, nth]
                word = runs[run, at]
                stays = (word == empty) | look_up(word, start + at)[1]
                run, start = run[stays], start[stays]
            for at in range(runs.shape[1]):
                word = runs[run, at]
                real = word != empty
                hit = look_up(word[real], start[real] + at)[0]
                found.append(np.unique(items[run[real]] << 32 | hit))
    if not found:
        return nothing
    hits = np.unique(np.concatenate(found))
    first = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
    last = np.append(first[1:], len(hits)) - 1 if len(hits) else first
    return hits[first] >> 32, hits[first] & 0xFFFFFFFF, hits[last] & 0xFFFFFFFF


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0,
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 id_col: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where runs of ``width`` words of ``items`` stand in the indexed texts.

    Returns one row per indexed text: ``id_col``, ``n_words`` and ``matches``, an array
    of ``item_id`` with the ``first`` and ``last`` word (from 0) of each run of words
    that match. ASCII letters compare without case. An item with fewer words is looked
    for as a whole; one without words is found nowhere.

    With ``slack`` 0, words must follow each other as in the item. Otherwise each may
    stand up to ``slack`` words later than where its phrase begins would have it, and
    only the words that take part are matched. Items of about ``block_bytes`` are looked
    up in one reading of the index; that doesn't change the result.
    """
    if not 0 <= slack < APART - width:
        raise ValueError(f"width and slack together must be less than {APART}")
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    item_type = items.schema[item_id_col].dataType.simpleString()
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found_type = f"array<struct<item_id: {item_type}, first: long, last: long>>"

    def search(block: DataFrame) -> DataFrame:
        sent = block.toArrow().combine_chunks()
        texts = sent.column("text")
        hashed, n_words = words(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()))
        item_ids = sent.column("item_id")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = phrases(hashed, n_words, width)
            names = item_ids.combine_chunks()
            for batch in batches:
                for row in range(batch.num_rows):
                    ids, sizes, terms, counts, positions, segment = (
                        c[row] for c in batch.columns)
                    sizes = sizes.values.to_numpy()
                    item, first, last = matches(
                        terms.values.to_numpy().view(WORD), counts.values.to_numpy(),
                        positions.values.to_numpy(), asked, slack)
                    starts = text_starts(sizes)
                    text = np.searchsorted(starts, first, side="right") - 1
                    order = np.argsort(text, kind="stable")
                    text, item = text[order], item[order]
                    runs = pa.StructArray.from_arrays(
                        [names.take(pa.array(item)), pa.array(first[order] - starts[text]),
                         pa.array(last[order] - starts[text])], ["item_id", "first", "last"])
                    bounds = np.searchsorted(text, np.arange(len(sizes) + 1))
                    yield pa.RecordBatch.from_pydict({
                        "segment": pa.array([segment.as_py()] * len(sizes), pa.int64()),
                        "place": np.arange(len(sizes)), "id": ids.values, "n_words": sizes,
                        "matches": pa.ListArray.from_arrays(
                            pa.array(bounds, pa.int32()), runs)})

        return index.select("ids", "n_words", "terms", "counts", "positions", "segment").mapInArrow(
            run, f"segment long, place long, id {id_type}, n_words long, matches {found_type}")

    if blocks == 1:
        found = search(items)
    else:
        folder = job_folder(index.sparkSession, "phrases")
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
        for number in range(blocks):
            search(items.where(block == number)).write.parquet(f"{folder}/{number}")
        found = (index.sparkSession.read.parquet(*[f"{folder}/{n}" for n in range(blocks)])
                 .groupBy("segment", "place").agg(
                     F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                     F.flatten(F.collect_list("matches")).alias("matches")))
    return found.select(F.col("id").alias(id_col), "n_words", "matches")


def words_covered(runs: Column) -> Column:
    """How many words the ``first`` to ``last`` of all ``runs`` cover; overlaps count once."""
    def add(done: Column, run: Column) -> Column:
        fresh = run["last"] - F.greatest(run["first"] - 1, done["reach"])
        return F.struct((done["n"] + F.greatest(fresh, F.lit(0))).alias("n"),
                        F.greatest(done["reach"], run["last"]).alias("reach"))

    in_order = F.array_sort(F.transform(runs, lambda r: F.struct(r["first"], r["last"])))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("reach"))
    return F.aggregate(in_order, nothing, add, lambda done: done["n"])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", **options) -> DataFrame:
    """How much of each text is phrases of ``items``.

    One row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words inside any
    match), ``items`` (the distinct ids with a match) and ``matches``, as
    ``find_phrases`` gives them, which also takes the ``options``. An item without an
    id marks words but isn't listed. Without items nothing is hit.
    """
    path = f"{job_folder(docs.sparkSession, 'word-index')}/segments"
    index = write_index(docs, path, id_col, text_col)
    return find_phrases(index, items, id_col=id_col, **options).select(
        id_col, "n_words", words_covered(F.col("matches")).alias("n_hit"),
        F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())).alias("items"),
        "matches")
