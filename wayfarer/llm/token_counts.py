"""Token counts of whole texts, huge ones included, in bounded memory.

The library's record of a text takes many times the text's size. A huge text is
therefore encoded in overlapping chunks with offsets. Two neighbouring chunks are
spliced at a white-space boundary inside their overlap, once both give the same
tokens between two such boundaries. If they don't, the overlap is widened.

Up to one chunk's length, white space bounds the tokens just as well, so each
distinct word is encoded once and its count is kept.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import WHITE_SPACE, slices

SEAM = re.compile(f"(?<=[{WHITE_SPACE}])[^{WHITE_SPACE}]")
# str.split() also splits at these, which tokenizers see as symbols.
SEPARATORS = re.compile("[\x1c-\x1f]")
KEPT_WORDS = 250_000
LONGEST_KEPT = 64


class Tokens(NamedTuple):
    """Ids of a chunk and where each token begins in the whole text."""

    ids: np.ndarray
    starts: np.ndarray

    def between(self, first: int, last: int) -> Tokens:
        a, b = np.searchsorted(self.starts, [first, last])
        return Tokens(self.ids[a:b], self.starts[a:b])


def common_boundary(text: str, left: Tokens, right: Tokens, first: int, last: int) -> int | None:
    """The last word start in ``text[first:last]`` up to which both chunks agree.

    Both must give the same tokens from the first to the last word start there.
    """
    seams = [m.start() for m in SEAM.finditer(text, first + 1, last)]
    if len(seams) < 2:
        return None
    a, b = left.between(seams[0], seams[-1]), right.between(seams[0], seams[-1])
    same = np.array_equal(a.ids, b.ids) and np.array_equal(a.starts, b.starts)
    return seams[-1] if same else None


def spliced_count(encode: Callable[[str, int], Tokens], text: str, chunk: int,
                  overlap: int) -> int:
    """Tokens of ``text``, encoded ``chunk`` characters at a time.

    ``encode(part, offset)`` gives the tokens of a part that begins at ``offset``.
    If a chunk holds no boundary at all, as in one endless word, it is doubled.
    """
    total, counted, end = 0, 0, min(chunk, len(text))
    here = encode(text[:end], 0)
    while end < len(text):
        width = overlap
        while True:
            start = max(counted, end - width)
            stop = min(len(text), end + chunk)
            after = encode(text[start:stop], start)
            cut = common_boundary(text, here, after, start, end)
            if cut is not None:
                total += len(here.between(counted, cut).ids)
                counted = cut
                break
            if start == counted:  # no boundary yet: this chunk holds all that is not counted
                break
            width *= 2
        here, end = after, stop
        if cut is None:
            chunk *= 2
    return total + len(here.between(counted, len(text) + 1).ids)


class TokenCounter:
    """Counts with one tokenizer file, kept for the life of a Python worker."""

    def __init__(self, tokenizer_file: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
        self.library = Tokenizer.from_str(tokenizer_file.decode("utf-8"))
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[str, int] = {}

    def encode(self, part: str, offset: int) -> Tokens:
        encoding = self.library.encode(part, add_special_tokens=False)
        starts = np.array([start for start, _ in encoding.offsets], np.int64) + offset
        return Tokens(np.asarray(encoding.ids, np.int64), starts)

    def count(self, texts: list[str], chunk: int, overlap: int) -> list[int]:
        """Tokens of each text."""
        words = [text.split() if len(text) <= chunk and not SEPARATORS.search(text) else None
                 for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list({w for text in words if text for w in text}.difference(self.known))
        self.known.update(zip(new, map(len, self.library.encode_batch_fast(
            new, add_special_tokens=False))))
        counts = [spliced_count(self.encode, text, chunk, overlap) if found is None
                  else sum(map(self.known.__getitem__, found))
                  for text, found in zip(texts, words)]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]
        return counts


@functools.lru_cache(maxsize=2)
def counter(tokenizer_file: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text", chunk: int = 32_768,
                 overlap: int = 512) -> DataFrame:
    """Count the tokens of every whole text with the tokenizer in ``tokenizer_path``.

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (``n_tokens > limit``). No begin or end tokens are added; the strings of
    special tokens inside a text count as those tokens. The tokenizer must be one
    whose tokens never cross white space. ``chunk`` and ``overlap`` are in
    characters and change memory use, never the counts. A null text counts as
    empty. Repeated rows and null ids stay; other columns are left out.
    """
    with open(tokenizer_path, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(data)
        for part in slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens.count(texts, chunk, overlap), pa.int64())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
