"""Turn a text corpus into training data. Every input and output is a Parquet path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.llm import (
    chats,
    decontamination,
    lines,
    near_duplicates,
    neighbours,
    repeats,
)
from chatterlens.llm.byte_pairs import bpe_encode
from chatterlens.llm.language import train_language_model
from chatterlens.llm.token_files import write_token_files
from chatterlens.llm.tokenizing import DocumentTokenizer
from chatterlens.llm.toxicity import train_toxicity_model
from chatterlens.sources.tables import spread


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path))


def identify_languages(
    spark: SparkSession, documents: str, ranks: str, output: str, examples: str = ""
) -> None:
    """Add each document's language, training on the lang column of --examples or the documents."""
    model = train_language_model(_read(spark, examples or documents), ranks)
    _read(spark, documents).withColumn(
        "language", model.identify("text")
    ).write.parquet(output)


def dedup_lines(
    spark: SparkSession, documents: str, output: str, similarity: float = 0.85
) -> None:
    """Deduplicate similar lines, keeping the first in each group."""
    lines.deduplicate_lines(_read(spark, documents), similarity).write.parquet(output)


def dedup(
    spark: SparkSession, documents: str, output: str, similarity: float = 0.8
) -> None:
    """Drop near-duplicate documents, keeping one per group."""
    near_duplicates.drop_near_duplicates(
        _read(spark, documents), similarity
    ).write.parquet(output)


def remove_repeats(
    spark: SparkSession, documents: str, output: str, length: int = 400
) -> None:
    """Remove every substring of --length bytes that occurs more than once."""
    repeats.remove_repeats(_read(spark, documents), length).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    min_words: int = 10,
) -> None:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    items = spark.read.parquet(benchmark)
    decontamination.decontaminate(
        _read(spark, documents), items, min_words
    ).write.parquet(output)


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Add each document's probability of being toxic."""
    corpus = _read(spark, documents)
    model = train_toxicity_model(corpus, spark.read.parquet(labels))
    corpus.withColumn("toxicity", model.score("text")).write.parquet(output)


def search(
    spark: SparkSession, queries: str, vectors: str, output: str, k: int = 10
) -> None:
    """Find the exact top-k embeddings for each query by inner product."""
    inputs = spark.read.parquet(queries), spark.read.parquet(vectors)
    neighbours.top_inner_products(*inputs, k).write.parquet(output)


def format_chats(spark: SparkSession, events: str, output: str) -> None:
    """Reconstruct conversations from an event log and format them with loss masks."""
    chats.format_conversations(spark.read.parquet(events)).write.parquet(output)


def encode(spark: SparkSession, documents: str, ranks: str, output: str) -> None:
    """Encode each document using the byte-level BPE ranks in a .tiktoken file."""
    token_ids = bpe_encode("text", ranks).alias("token_ids")
    _read(spark, documents).select("doc_id", token_ids).write.parquet(output)


def pack_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Tokenize documents with a tokenizers JSON file and write a directory of bit-packed shards."""
    tokenize = DocumentTokenizer(tokenizer, end_id)
    write_token_files(
        _read(spark, documents), tokenize("text"), tokenize.vocabulary_size, output
    )
