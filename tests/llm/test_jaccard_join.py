"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wayfarer.llm import jaccard_join
from wayfarer.llm.components import connected_components
from wayfarer.llm.shingles import shingle_set, word_hashes


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^ \t\n\x0b\x0c\r]+", lowered)
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def components(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice(["Alpha", "beta", "gamma", "delta"])
    return " ".join(words)


def made_texts():
    """Groups of near copies, a passage shared by unlike texts, and odd rows."""
    draw = random.Random(3)
    word = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(word, k=40))
    out = [None, "", " \n", "one", "ONE", "one two", "one  two", "\xc9t\xe9 \xe9t\xe9", "x " * 20_000]
    for _ in range(12):
        base = draw.choices(word, k=draw.randint(20, 150))
        out += [edited(draw, base, draw.randint(0, 4)) for _ in range(draw.randint(1, 25))]
    out += [passage + " " + " ".join(draw.choices(word, k=100)) for _ in range(60)]
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("width,percent,frequent", [(3, 90, 50), (5, 80, 3), (1, 60, 50)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, width, percent, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    texts = dict(enumerate(made_texts()))
    sets = {i: shingles(t, width) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(t, i, i, "x") for i, t in texts.items()],
                                 "text string, doc_id int, size int, shingle string")
    found = jaccard_join.near_duplicates(docs, width, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts, links)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert len(found) == len(texts) and len(links) > 100


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (1, "a b c", "s"), (1, "a b c", "s"),
                                  (2, "a b C", None)], "doc_id long, text string, source string")
    rows = jaccard_join.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [
        ("1", "1"), ("1", "1"), ("2", "1"), ("None", "None")]
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [None]
    repeated = jaccard_join.one_of_each(docs.where("doc_id is not null"))
    assert [r.doc_id for r in repeated.collect()] == [1]
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_long_texts_hash_like_short_ones():
    words = [f"w{i}" for i in range(30_000)]
    long = word_hashes(" ".join(words))
    assert len(np.unique(long)) == 30_000
    assert (long[-5:] == word_hashes(" ".join(words[-5:]))).all()
    assert len(shingle_set("a b " * 10, 2)) == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (7, 7)],
                                  "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_only_places_of_common_shingles_are_kept(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, [5 << 24, 7 << 24], 9), (2, [8 << 24, 7 << 24], 9), (3, [8 << 24], 9), (None, [5 << 24], 9)],
        "id long, prefix array<long>, size long")
    copies = spark.createDataFrame([(3,)], "id long")
    found = jaccard_join.common_places(rows, copies, str(tmp_path))
    assert found.columns == ["id", "at", "shingle"]  # nothing else is shuffled
    assert sorted(map(tuple, found.collect())) == [(1, 1, 7 << 24), (2, 1, 7 << 24)]


def test_components_are_stored_in_few_files(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(name) for name in names]
    few = max(32, 2 * spark.sparkContext.defaultParallelism)
    try:
        for name, value in zip(names, [str(few + 8), "false"]):
            spark.conf.set(name, value)
        found = connected_components(spark.createDataFrame([(2, 1), (3, 2)], "a long, b long"))
        assert found.rdd.getNumPartitions() <= few
        assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1)}
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
