"""Byte-level BPE encoding and decoding from a file of merge ranks.

The ``tokenizers`` library does the merging. It works on characters, so every
byte stands as one printable character: the vocabulary and the texts go through
the same byte table, and decoding looks the bytes up by id again. A token may end inside a
character; decoding therefore joins bytes first, and ``character_ends`` counts a
character as reached once its last byte is.

Texts are encoded in Arrow batches. A piece between two white-space boundaries
splits and merges the same way wherever it stands, so each distinct piece is
encoded once and its ids are kept.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wayfarer.llm.text import WHITE_SPACE, slices

# The pattern that the rank files were made with: contractions, then words,
# numbers and symbols with one leading space, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Unions of neighbouring matches of SPLIT_PATTERN: its matches never cross these.
PIECE = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
KEPT_PIECES = 150_000
LONGEST_KEPT = 64


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line.strip())}


class ByteBpe:
    """Encoder and decoder for one vocabulary, kept for the life of a Python worker."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[str, bytes] = {}

    @functools.cached_property
    def library(self):
        """The tokenizer, built on first use: a worker that only decodes needs none."""
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
        table = byte_characters()
        spelled = {token: "".join(table[b] for b in token) for token in self.ranks}
        # Any two tokens whose bytes join to a third may merge, at the rank of the third.
        merges = [(spelled[token[:cut]], spelled[token[cut:]])
                  for token in sorted(self.ranks, key=self.ranks.get)
                  for cut in range(1, len(token))
                  if token[:cut] in self.ranks and token[cut:] in self.ranks]
        library = Tokenizer(models.BPE(
            vocab={spelled[token]: rank for token, rank in self.ranks.items()}, merges=merges,
            ignore_merges=True))
        library.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return library

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        pieces = [PIECE.findall(text) for text in texts]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = list({p for text in pieces for p in text}.difference(self.known))
        self.known.update(zip(new, (
            np.asarray(e.ids, "<u4").tobytes()
            for e in self.library.encode_batch_fast(new, add_special_tokens=False))))
        packed = [b"".join(map(self.known.__getitem__, text)) for text in pieces]
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]
        return packed

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def character_ends(self, packed: bytes) -> np.ndarray:
        """For each token, how many characters of the text are complete where it ends."""
        ids = np.frombuffer(packed, "<u4").tolist()
        data = np.frombuffer(self.decode(packed), np.uint8)
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids], dtype=np.int64)
        # A byte completes a character if the next one starts another or the text ends.
        completes = np.append((data[1:] & 0xC0) != 0x80, True) if len(data) else data
        return np.cumsum(completes)[ends - 1] if ids else ends


@functools.lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id",
           text_col: str = "text", offsets: bool = False) -> DataFrame:
    """Encode every whole text with the vocabulary in ``rank_path``.

    Returns ``id_col``, ``n_tokens`` and ``ids``, packed as little-endian unsigned
    32-bit integers; with ``offsets`` also ``ends``, per token the number of
    characters complete where it ends. Special-token strings are ordinary text.
    A null text counts as empty and gives no tokens. Repeated rows and null ids
    stay as they are; other columns are left out.
    """
    with open(rank_path, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(data)
        for part in slices(batches, "text"):
            packed = bpe.encode(t or "" for t in part.column("text").to_pylist())
            columns = {"id": part.column("id"),
                       "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                       "ids": pa.array(packed, pa.binary())}
            if offsets:
                columns["ends"] = pa.array([bpe.character_ends(p).tolist() for p in packed],
                                           pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids binary" + ", ends array<long>" * offsets
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids in ``ids_col`` stand for.

    Bytes, not text: ids cut from a longer sequence may end inside a character.
    Null ids decode to null. An id outside the vocabulary fails the job.
    """
    with open(rank_path, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(data)
        for part in slices(batches, ids_col):
            decoded = [None if p is None else bpe.decode(p)
                       for p in part.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                             names=[*part.schema.names, "decoded"])

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(run, schema)
