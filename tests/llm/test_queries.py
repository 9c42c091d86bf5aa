"""Tests for full-table queries on the sample corpus against SQL, other libraries or held-out labels."""

from __future__ import annotations

import hashlib
import struct
import zlib
from itertools import accumulate

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from chatterlens.llm import queries, queries_sql
from chatterlens.llm.vocabularies import WORD_TOKENIZER, read_ranks, tokenizer_file
from chatterlens.sources.tables import table_path
from tests.llm.brute_force import build_tiktoken_encoder, remove_duplicate_spans


@pytest.fixture(scope="module")
def corpus(sample_dir):
    return pd.read_parquet(table_path(sample_dir, "documents")).sort_values("doc_id")


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "nearest_embeddings", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    sort_keys = [(column, "ascending") for column in expected.column_names]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir, corpus):
    result_pdf = queries.document_languages(spark, sample_dir).toPandas().merge(corpus)
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert len(result_pdf) == len(corpus) and result_pdf.score.between(0, 1).all()
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.97


def test_detects_held_out_toxic_documents(spark, sample_dir, corpus):
    result_pdf = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert (
        len(result_pdf) == len(corpus)
        and (result_pdf.predicted == (result_pdf.score >= 0.5)).all()
    )
    labelled_pdf = result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(table_path(sample_dir, "labels"))
    )
    positive_rates = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_bpe_token_ids_match_tiktoken(spark, sample_dir, corpus, ranks_path):
    encoded_docs = map(build_tiktoken_encoder(read_ranks(ranks_path)), corpus.text)
    assert sorted(queries.byte_pair_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256(pack_token_ids(token_ids)),
            sha256(text.encode()),
        )
        for doc_id, text, token_ids in zip(corpus.doc_id, corpus.text, encoded_docs)
    ]


def test_token_files_match_huggingface_tokenizer(spark, sample_dir, corpus):
    encode = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)).encode
    encoded_docs = [
        encode(text, add_special_tokens=False).ids + [1] for text in corpus.text
    ]
    assert sorted(queries.packed_token_files(spark, sample_dir).collect()) == [
        (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for doc_id, offset, token_ids in zip(
            corpus.doc_id, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


def test_repeated_passages_match_brute_force(spark, sample_dir, corpus):
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, (_, size, spans, retained) in zip(
            corpus.doc_id, remove_duplicate_spans(corpus.text, 400)
        )
    ]


def test_repeated_passages_are_matched_by_bytes_not_words(spark, tmp_path):
    # Both synthetic passages have 60 words.
    long_text, short_text = (
        " ".join(f"{prefix}{n}" for n in range(60)) for prefix in ("passage", "p")
    )
    texts = [
        f"({long_text})",
        f"[{long_text}]",
        f"({short_text})",
        f"[{short_text}]",
        long_text.upper(),
    ]
    corpus_pdf = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    corpus_pdf.to_parquet(table_path(tmp_path, "documents"))
    result = sorted(queries.repeated_passages(spark, tmp_path).collect())
    assert [row.n_bytes for row in result] == list(map(len, texts))
    assert [row.n_removed for row in result] == [
        len(long_text),
        len(long_text),
        0,
        0,
        0,
    ]


def test_removes_duplicate_lines_and_keeps_most_distinct_lines(
    spark, sample_dir, corpus
):
    result_pdf = queries.deduplicated_lines(spark, sample_dir).toPandas()
    input_lines, output_lines = (
        texts.str.split("\n").explode() for texts in (corpus.text, result_pdf.text)
    )
    assert len(result_pdf) == len(corpus) and result_pdf.n_removed.sum() > 0
    assert output_lines[output_lines.str.contains(r"\w")].is_unique
    assert (
        set(output_lines) <= {"", *input_lines}
        and output_lines.nunique() > 0.95 * input_lines.nunique()
    )
