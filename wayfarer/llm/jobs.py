"""The operators of this package applied to the whole tables of a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (
    byte_bpe,
    exact_dedup,
    inner_products,
    jaccard_join,
    licences,
    mixing,
    phrase_index,
    pseudonyms,
    quality,
    repeated_passages,
    token_counts,
    turn_trie,
)
from wayfarer.llm.text import table


def tokenizer_file(name: str) -> str:
    """The path of tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2,048 tokens."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"),
                                     tokenizer_file("word_bpe_49k.json"))


def document_byte_bpe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and its bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, source_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 5, 2 and 1 takes."""
    return mixing.mix(table(spark, source_dir, "documents"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    rows = exact_dedup.deduplicate(table(spark, source_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept",
                       F.lower(F.hex("digest")).alias("text_sha256"), "keep_location")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90 percent alike, as groups."""
    return jaccard_join.near_duplicates(table(spark, source_dir, "documents"), width=3,
                                        percent=90)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by inner product."""
    return inner_products.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_pseudonyms(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal values replaced by pseudonyms under a secret key.

    Without ``key``, the one in PSEUDONYM_KEY is used. There must be one: whoever knows
    the key can undo the pseudonyms.
    """
    key = key or os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise ValueError("give a secret key, or set PSEUDONYM_KEY")
    return pseudonyms.pseudonymise(table(spark, source_dir, "documents"), key.encode())


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every paragraph of the documents that names the licence of its text."""
    return licences.find_licences(table(spark, source_dir, "documents"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is passages of 200 bytes or more that occur elsewhere."""
    rows = repeated_passages.remove_repeats(table(spark, source_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document are in ten-word phrases of benchmark items."""
    found = phrase_index.contamination(table(spark, source_dir, "documents"),
                                       table(spark, source_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def conversation_prefixes(turns: DataFrame, convs: DataFrame | None = None) -> DataFrame:
    """What conversations share from their start: one row per distinct sequence of turns.

    See ``turn_trie.prefix_trie``; ``ends_sha256`` is a digest of the conversations that
    are that sequence and no more.
    """
    trie, ends = turn_trie.prefix_trie(turns, convs)
    digests = turn_trie.member_digests(ends)
    return trie.join(digests, "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
