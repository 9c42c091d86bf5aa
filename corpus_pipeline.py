"""Convert raw documents to token ids: identify language, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output
is written to the cluster's shared directory before the next stage reads it.

The first stage drops texts that are null, empty or have no letters. The second drops rows without
an id and deduplicates by id. Texts may have any length. Ties resolve to the smaller id. Extra
columns pass unchanged through all but the last stage, regardless of their names, and empty input
produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from chatterlens.llm.byte_pairs import bpe_round_trip
from chatterlens.llm.corpus import read_corpus_table, unique_column_name
from chatterlens.llm.decontamination import decontaminate
from chatterlens.llm.language import train_language_model
from chatterlens.llm.lines import deduplicate_lines
from chatterlens.llm.near_duplicates import drop_near_duplicates
from chatterlens.llm.vocabularies import MULTILINGUAL_RANKS, tokenizer_file
from chatterlens.session import build_session
from chatterlens.sources.scratch import scratch_folder, scratch_scope
from chatterlens.sources.tables import spread

MIN_LANGUAGE_SCORE = 0.5
MIN_LANGUAGE_FIT = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognized by a model trained on the corpus's own labels.

    The score only ranks the known languages against each other, so a text must also meet the fit
    threshold. Noise and other languages are dropped, unless they are too short to classify, very
    similar to a known language, or present in the labelled training data.

    A missing ``lang`` is filled with the prediction. If no document is labelled, only those
    without letters are dropped.
    """
    docs, temp_column = spread(docs), unique_column_name(docs, "found")
    model = train_language_model(docs, tokenizer_file(MULTILINGUAL_RANKS))
    scored = docs.withColumn(temp_column, model.assess("text"))
    prediction = col(temp_column)
    if not model.languages:
        return scored.filter(prediction.n_words > 0).drop(temp_column)
    accepted = scored.filter(
        (prediction.score >= MIN_LANGUAGE_SCORE) & (prediction.fit >= MIN_LANGUAGE_FIT)
    )
    return accepted.withColumn("lang", coalesce("lang", prediction.lang)).drop(
        temp_column
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents that lose all their lines."""
    temp_column = unique_column_name(docs, "lines")
    deduplicated = deduplicate_lines(spread(docs), output=temp_column)
    line_stats = col(temp_column)
    remaining_docs = deduplicated.filter(
        (line_stats.n_removed == 0) | (line_stats.n_removed < line_stats.n_lines)
    )
    return remaining_docs.withColumn("n_chars", length("text").cast("bigint")).drop(
        temp_column
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id."""
    return drop_near_duplicates(spread(docs), threshold=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a benchmark passage, since the surrounding text may leak the answer."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(spread(docs), benchmark, max_hit_share=0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether the ids decode to its text."""
    bpe_result = bpe_round_trip("text", tokenizer_file(MULTILINGUAL_RANKS)).alias(
        "coded"
    )
    encoded = spread(docs).select("doc_id", "text", bpe_result)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "coded.token_ids",
        "coded.decoded = binary(nvl(text, '')) AS round_trip",
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, cleaning up intermediate data."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output is not None:
            previous_output.remove()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


if __name__ == "__main__":
    corpus_folder, output_folder = sys.argv[1:]
    run(build_session("corpus pipeline"), corpus_folder).write.parquet(output_folder)
