"""Token counts and byte-level BPE against the libraries run on whole texts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from wayfarer.llm import byte_bpe, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up snippets with odd white space, split characters, separators and special strings.
SNIPPETS = ["the", "The", "ing", " ", "  ", "\n", "\t ", "\x1c", "\x85", "\u2003", "\xe9",
            "e\u0301", "\u4e2d\u6587", "\U0001f600", "\U0001f469\u200d\U0001f467", "'s", "'LL",
            "12", "3", "--", "==", "<|endoftext|>", "<|", "\u0130", "\xdf", "aaaa", "\u0301",
            "\x00", "."]


def texts(n: int = 300) -> list[str | None]:
    draw = random.Random(5)
    made = ["".join(draw.choices(SNIPPETS, k=draw.randint(1, 40))) for _ in range(n)]
    return [None, "", " ", *made, "word and more. " * 4000, "x" * 3000, made[0]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "other") for i, t in enumerate(texts())] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_encoding_equals_the_rank_library_and_decodes_to_the_text(documents):
    ranks = byte_bpe.read_ranks(Path(RANKS).read_bytes())
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    encoded = byte_bpe.encode(documents, RANKS, offsets=True)
    rows = {r.doc_id: r for r in byte_bpe.decode(encoded, RANKS).collect()}
    assert len(rows) == documents.count()
    for i, text in enumerate(texts()):
        ids = np.frombuffer(rows[i].ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text or ""), repr(text)
        assert bytes(rows[i].decoded).decode() == (text or "")
        assert rows[i].n_tokens == len(ids) == len(rows[i].ends)
        if ids:
            assert rows[i].ends[-1] == len(text) and rows[i].ends == sorted(rows[i].ends)


def test_offsets_count_a_character_once_its_last_byte_is_reached():
    bpe = byte_bpe.ByteBpe(Path(RANKS).read_bytes())
    text = "a \U0001f469\u200d\U0001f467\xe9"
    packed, = bpe.encode([text])
    data, done = text.encode(), b""
    for i, end in zip(np.frombuffer(packed, "<u4").tolist(), bpe.character_ends(packed)):
        done += bpe.token_bytes[i]
        assert end == len(done.decode(errors="ignore"))
    assert done == data


@pytest.mark.parametrize("chunk,overlap", [(32_768, 512), (40, 4), (7, 1)])
def test_counts_equal_one_encoding_of_the_whole_text(documents, chunk, overlap):
    library = Tokenizer.from_file(WORDS)
    rows = token_counts.count_tokens(documents, WORDS, limit=100, chunk=chunk,
                                     overlap=overlap).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == documents.count()
    for i, text in enumerate(texts()):
        expected = len(library.encode(text or "", add_special_tokens=False))
        assert found[i].n_tokens == expected, repr(text[:200])
        assert found[i].over_limit == (expected > 100)
        assert found[i].n_bytes == len((text or "").encode())


def test_empty_table(documents):
    none = documents.limit(0)
    assert token_counts.count_tokens(none, WORDS).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(none, RANKS), RANKS).count() == 0
