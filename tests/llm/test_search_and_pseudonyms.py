"""Top-k search against all products, and pseudonyms for made-up personal data."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import inner_products, jobs, pseudonyms
from wayfarer.llm.inner_products import cover_tree, nearest, search

KEY = b"made-up key"


@pytest.mark.parametrize("block,query_block", [(8192, 4096), (60, 7)])
def test_search_equals_all_products(spark, block, query_block):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    x = (centres[draw.integers(0, 6, 500)] + draw.normal(size=(500, 12)) * 0.2) / 4
    x[40:70] = x[40]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1010, [None] * 12, 1), (1020, [float("nan")] * 12, 1),
           (1030, [float("inf")] * 12, 1), (None, [1.0] * 12, 1), (1040, [], 1), (1050, [3.0], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = nearest(vectors, F.col("vec_id") % 10 == 0, block=block,
                    query_block=query_block).collect()
    whole = {i: np.floor(256 * v) for i, v in enumerate(x)}
    whole |= {1040: np.zeros(12), 1050: np.array([768.0] + [0.0] * 11)}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_far_vectors_are_not_searched(spark, monkeypatch):
    draw = np.random.default_rng(5)
    x = np.repeat(np.eye(8), 40, axis=0) * 4 + draw.normal(size=(320, 8)) * 0.05
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                    "vec_id long, embedding array<double>")
    searched = []

    def best_in_pairs(rows, pairs, k, width):
        searched.append(len(pairs))
        return found_in_pairs(rows, pairs, k, width)

    found_in_pairs = inner_products.best_in_pairs
    monkeypatch.setattr(inner_products, "best_in_pairs", best_in_pairs)
    found = nearest(vectors, F.col("vec_id") % 10 == 0, block=10).collect()
    whole = np.floor(256 * x)
    for q in range(0, 320, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [
            (i, -s) for s, i in best]
    assert sum(searched) < 32 * 32 / 2


def test_search_with_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(vectors, F.col("vec_id") == 0).collect()] == [
        (0, 1, 1, 256 * 128)]
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_every_node_covers_its_vectors():
    points = np.random.default_rng(1).normal(size=(700, 3))
    order, root = cover_tree(points)
    assert sorted(order) == list(range(700))
    todo = [root]
    while todo:
        node = todo.pop()
        held = points[order[node.first:node.last]]
        assert (np.linalg.norm(held - node.centre, axis=1) <= node.radius + 1e-9).all()
        assert all(child.radius <= node.radius / 2 for child in node.children)
        todo += node.children


def test_search_beyond_one_leaf_is_exact():
    draw = np.random.default_rng(2)
    near = draw.integers(-900, 900, (6, 8))[draw.integers(0, 6, 2500)] + draw.integers(-9, 9, (2500, 8))
    x = np.concatenate([near, draw.integers(-900, 900, (1500, 8)), np.full((900, 8), 300)])
    x = x.astype(float)
    ids = draw.permutation(len(x))
    asks = ids % 5 == 0
    query, found, score = search(ids[asks], x[asks], ids, x, 5)
    got = set(zip(query.tolist(), found.tolist(), score.tolist()))
    assert len(got) == 5 * asks.sum()
    for i in np.flatnonzero(asks):
        scores = (x @ x[i]).astype(int)
        scores[i] = -2**62
        best = np.lexsort((ids, -scores))[:5]
        assert {(ids[i], ids[j], scores[j]) for j in best} <= got


# Invented values in their usual formats.
PRIVATE = {"card": ["4111111111111111", "5500-0000-0000-0004"], "phone": ["+1 (017) 555-7713"],
           "network": ["97.51.17.173"], "date": ["1987-02-28", "28.02.1987"],
           "email": ["jo.55@mail9.example.com"],
           "secret": ['token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"']}
PLAIN = ["4111111111111112", "1.2.3", "999.1.1.1", "1987-02-30", "version 3.", "CC BY-NC 4.0.",
         "2 + 2", "a@b", "token ring", "", "12:30", "9999999999999999"]


def test_private_values_are_replaced_in_their_format_and_restored(spark):
    texts = [f"Ask {v}, or {v}!!" for values in PRIVATE.values() for v in values] + PLAIN + [None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kinds string")
    hidden = pseudonyms.pseudonymise(docs, KEY)
    rows = {r.doc_id: r for r in hidden.collect()}
    at = 0
    for kind, values in PRIVATE.items():
        for value in values:
            assert rows[at].kinds == [kind, kind], value
            new = re.fullmatch(r"Ask (.*), or (.*)!!", rows[at].text).groups()
            assert new[0] == new[1] != value
            if kind != "network":
                assert re.sub(r"\d", "9", new[0].lower())[:1] == re.sub(r"\d", "9", value)[:1] \
                    or kind == "email"
                assert len(new[0]) == len(value)
            at += 1
    assert [rows[i].text for i in range(at, len(texts))] == [*PLAIN, None]
    restored = pseudonyms.pseudonymise(hidden.select("doc_id", "text"), KEY, back=True)
    assert {r.doc_id: r.text for r in restored.collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("size", [2, 10, 97, 1000])
def test_permutation(size):
    images = [pseudonyms.permute(i, size, KEY, "n") for i in range(size)]
    assert sorted(images) == list(range(size))
    assert [pseudonyms.permute(i, size, KEY, "n", back=True) for i in images] == list(range(size))


def test_a_card_pseudonym_is_valid_and_a_key_is_needed(spark):
    for number in ("4111111111111111", "378282246310005"):
        new, kinds = pseudonyms.replace_all(number, KEY)
        assert kinds == ["card"] and pseudonyms.check_digit(new[:-1]) == new[-1]
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(spark.range(1), b"")


def test_very_long_values_are_replaced_and_come_back():
    # Made up for the test: a secret of 4,000 characters and one digit more than fits a text.
    for value in ("aB3" * 1400, "7" * 4400):
        hidden = pseudonyms.respell(value, KEY, "secret")
        assert hidden != value and len(hidden) == len(value)
        assert pseudonyms.respell(hidden, KEY, "secret", back=True) == value


def test_pseudonyms_need_a_key(spark, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(ValueError):
        jobs.document_pseudonyms(spark, "/nowhere")


# Invented values; the account numbers are the usual specimens.
FURTHER = {"phone": ["(555) 123-4567", "555-123-4567", "+49 170 1234567", "+491701234567",
                     "+35 1234 5678"],
           "date": ["12/31/1999", "31/12/1999"], "social": ["123-45-6789", "899-99-9999"],
           "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
           "email": ["jos\u00e9.90@mail.com"], "network": ["2001:db8::8a2e:370:7334", "fe80::1"]}


@pytest.mark.parametrize("kind, value", [(k, v) for k, values in FURTHER.items() for v in values])
def test_further_formats_are_replaced_and_restored(kind, value):
    hidden, kinds = pseudonyms.replace_all(f"Ask {value}, or not.", KEY)
    assert kinds == [kind] and value not in hidden
    assert pseudonyms.replace_all(hidden, KEY, back=True) == (f"Ask {value}, or not.", [kind])


def test_one_phone_number_has_one_pseudonym_however_it_is_written():
    for ways in (["+49 170 1234567", "+491701234567", "+49-170-1234567"],
                 ["+1 555 123 4567", "(555) 123-4567", "555-123-4567"]):
        found = [re.sub(r"\D", "", pseudonyms.replace_all(way, KEY)[0])[-10:] for way in ways]
        assert len(set(found)) == 1


def test_other_numbers_stay():
    # Made-up values that are nearly of a covered format.
    for text in ("000-12-3456", "666-12-3456", "DE88 3704 0044 0532 0130 00", "13/32/1999",
                 "12:30:45", "a::b", "::1", "std::vector", "1-555-123-45678", "10/12"):
        assert pseudonyms.replace_all(text, KEY) == (text, []), text


def test_pseudonyms_of_no_rows_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "On 12/31/1999")] * 2, "doc_id long, text string")
    assert pseudonyms.pseudonymise(docs, KEY).distinct().count() == 1
    assert pseudonyms.pseudonymise(docs, KEY).count() == 2
    assert pseudonyms.pseudonymise(docs.limit(0), KEY).count() == 0
