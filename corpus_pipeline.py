"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame. Its result is
written before the next stage reads it, so a stage that fails is repeated alone. The
first stage numbers the rows; up to the mix, which repeats rows, the numbers tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm import byte_bpe, exact_dedup, jaccard_join, mixing, quality
from wayfarer.llm.jobs import tokenizer_file
from wayfarer.llm.text import table, with_row_keys
from wayfarer.session import job_folder


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier, taught by ``labels``, predicts to be good."""
    return quality.accepted(with_row_keys(docs), table(spark, source_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.deduplicated(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The sources at their weights; a document may come up to three times."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", unlike_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = job_folder(spark, "corpus")
    docs = table(spark, source_dir, "documents")
    for position, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{position}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
