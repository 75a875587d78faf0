"""Mixing, exact deduplication and the quality classifier on small rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import exact_dedup, mixing, quality

WORDS = re.compile("[^ \t\n\x0b\x0c\r]+")


def corpus(spark, rows):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame(
        [(*r, "x", 1) for r in rows],
        "doc_id long, text string, source string, size string, copies int")


def made_documents(n=600):
    draw = random.Random(1)
    rows = [(i, " ".join(["word"] * draw.randint(0, 60)), draw.choice("aaaaaabbc")) for i in
            range(n)]
    return rows + [(n, None, "a"), (n + 1, "", None), (n + 2, "one two", None), (n + 3, "", "d")]


def test_mix_meets_targets_and_repeats_each_document_evenly(spark):
    rows = made_documents()
    docs = corpus(spark, rows)
    found = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _, _ in rows]
    texts = {i: (t or "", s) for i, t, s in rows}
    sizes = defaultdict(int)
    for text, source in texts.values():
        sizes[source] += len(WORDS.findall(text))

    # Reshare step by step: whoever is above the ceiling stops there.
    order = sorted([s for s in sizes if s], key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / total for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s] + 1e-9}
        if not above:
            break
        full |= above

    taken = defaultdict(int)
    for r in found:
        text, source = texts[r.doc_id]
        assert r.size == len(WORDS.findall(text)) and r.source_size == sizes[source]
        assert math.isclose(r.target, target[source], abs_tol=1e-6)
        assert r.taken == r.copies * r.size
        if sizes[source]:
            rate = target[source] / sizes[source]
            assert math.floor(rate) <= r.copies <= math.ceil(rate)
        taken[source] += r.taken
    for source in order:
        assert abs(taken[source] - target[source]) <= 3 * 60
    again = {tuple(r) for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {tuple(r) for r in found}


def test_the_mix_repeats_whole_rows(spark):
    docs = corpus(spark, made_documents(80))
    copies = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_each_mixed_by_their_own_count(spark):
    # Each text has its own length, so it tells which row was taken how often.
    rows = [(None if i % 2 else 7, " ".join(["word"] * (i + 1)), "aab"[i % 3]) for i in range(60)]
    docs = corpus(spark, rows)
    expected = {r["size"]: r.copies for r in mixing.mix(docs).collect() if r.copies}
    found = mixing.mixed(docs).groupBy(F.size(F.split("text", " ")).alias("words")).count()
    assert {r.words: r["count"] for r in found.collect()} == expected
    assert 0 < len(expected) < 60


TEXTS = ["a b", "ab", " a\tb ", "ba", None, "", "\n", "A b", "a b", "\xa0ab", "x" * 50_000,
         "x" * 50_000 + " "]


def weak(text):
    """A digest under which different texts meet."""
    return F.lit(b"same")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak])
def test_dedup_keeps_the_longest_then_the_first(spark, digest):
    docs = corpus(spark, [(i, t, "a") for i, t in enumerate(TEXTS)])
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    found = exact_dedup.deduplicate(docs, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(TEXTS)


def test_dedup_with_null_ids_and_no_rows(spark):
    docs = corpus(spark, [(None, "a", "s"), (3, "a", "s"), (4, "b", None)])
    kept = exact_dedup.deduplicated(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 4}
    assert exact_dedup.deduplicate(docs.limit(0)).count() == 0


def test_of_fully_repeated_rows_one_stays(spark):
    docs = corpus(spark, [(1, "a", "s"), (None, "a", "s"), (None, "b", "s"), (2, "c", "s")] * 2)
    assert sorted(r.text for r in exact_dedup.deduplicated(docs).collect()) == ["a", "b", "c"]


def labelled(spark):
    """Made-up good prose and shouted junk, with a label for each."""
    draw = random.Random(2)
    words = ["river", "stone", "walks", "under", "the", "old", "bridge", "and", "sings"]
    good = [(i, " ".join(draw.choices(words, k=draw.randint(5, 90))) + ".", "s")
            for i in range(0, 400, 2)]
    bad = [(i, " ".join(w.upper() + "!!#" for w in draw.choices(words, k=draw.randint(5, 90))),
            "s") for i in range(1, 400, 2)]
    docs = corpus(spark, good + bad)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)],
                                   "doc_id long, quality int, size int")
    return docs, labels


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    odd = corpus(spark, [(None, "the old bridge", "s"), (900, None, "s"), (901, "", None),
                         (902, "a" * 100_000, "s")])
    rows = quality.score(docs.union(odd), labels).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows
               if r.doc_id is not None)
    right = sum(r.predicted == 1 - r.doc_id % 2 for r in held)
    assert len(held) > 50 and right >= 0.98 * len(held)


def test_an_accepted_row_brings_back_no_other_row_of_its_id(spark):
    docs, labels = labelled(spark)
    texts = [docs.where(f"doc_id = {i}").first().text for i in (0, 1)]
    odd = corpus(spark, [(i, text, "odd") for i in (None, 900) for text in texts])
    kept = quality.accepted(docs.union(odd), labels).where("source = 'odd'").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("900", texts[0]), ("None", texts[0])]


def test_quality_ignores_labels_of_the_held_out_fold(spark):
    docs, labels = labelled(spark)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    turned = labels.withColumn("quality", F.when(held, 1 - F.col("quality"))
                               .otherwise(F.col("quality")))
    a, b = (dict(quality.score(docs, x).select("doc_id", "score").collect())
            for x in (labels, turned))
    assert a.keys() == b.keys() and all(math.isclose(a[i], b[i], abs_tol=1e-9) for i in a)


@pytest.mark.parametrize("kept,expected", [("quality = 1", 1.0), ("quality = 0", 0.0),
                                           ("false", 0.5)])
def test_quality_with_labels_missing(spark, kept, expected):
    docs, labels = labelled(spark)
    scores = quality.score(docs, labels.where(kept)).select("score").distinct().collect()
    assert [r.score for r in scores] == [expected]
    assert quality.accepted(docs.limit(0), labels).count() == 0
