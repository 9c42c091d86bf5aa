"""Queries that run each operator over a full corpus table and return an auditable result.

``data_dir`` holds the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chatterlens.llm.arrays import (
    make_arrow_udf,
    flatten_bytes,
    flatten_lists,
    struct_column,
)
from chatterlens.llm.byte_pairs import round_trip_kernel
from chatterlens.llm.corpus import is_held_out, read_corpus_table, read_documents
from chatterlens.llm.decontamination import find_contamination
from chatterlens.llm.language import train_language_model
from chatterlens.llm.lines import deduplicate_lines
from chatterlens.llm.near_duplicates import near_duplicate_components
from chatterlens.llm.neighbours import top_inner_products
from chatterlens.llm.repeats import remove_repeats
from chatterlens.llm.token_files import read_token_files, write_token_files
from chatterlens.llm.tokenizing import DocumentTokenizer
from chatterlens.llm.toxicity import train_toxicity_model
from chatterlens.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    WORD_TOKENIZER,
    tokenizer_file,
)
from chatterlens.sources.scratch import scratch_path


def _sha256_of_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [hashlib.sha256(values[a:b]).hexdigest() for a, b in pairwise(offsets)]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_documents(spark, data_dir)
    ranks_file = tokenizer_file(MULTILINGUAL_RANKS)
    model = train_language_model(documents.filter(~is_held_out()), ranks_file)
    scored = documents.select("doc_id", model.identify("text").alias("found"))
    prediction = col("found.lang").alias("lang_pred")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), prediction, "found.score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram or an entire shorter item."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    contamination = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find the top 5 matches for every 50th id."""
    quantize = "x -> if(abs(x) < double('infinity'), floor(256 * double(x)), NULL)"
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr(
        "vec_id", f"transform(embedding, {quantize}) AS embedding"
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return deduplicate_lines(documents).select("doc_id", "lines.*", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on five-word shingles."""
    return near_duplicate_components(read_documents(spark, data_dir), threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes; return per-document counts and digests."""
    return remove_repeats(read_documents(spark, data_dir), length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its BPE ids and their decoded bytes."""
    round_trip = round_trip_kernel(tokenizer_file(MULTILINGUAL_RANKS))

    def compute_digests(texts: pa.Array) -> pa.Array:
        id_lists, decoded = round_trip(texts).flatten()
        ids, offsets = flatten_lists(id_lists)
        return struct_column(
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256_of_rows(ids.astype("<u4"), offsets),
            decoded_sha256=_sha256_of_rows(*flatten_bytes(decoded)),
        )

    schema = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    digests = make_arrow_udf(compute_digests, schema)("text").alias("digests")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    documents = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(
        documents.filter(~is_held_out()), labels.filter(~is_held_out())
    )
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    tokenizer = DocumentTokenizer(tokenizer_file(WORD_TOKENIZER), end_id=1)
    documents = read_documents(spark, data_dir)
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        documents, tokenizer("text"), tokenizer.vocabulary_size, output_dir
    )
    return read_token_files(spark, output_dir, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
