"""Tests for the disk and memory footprint of the early corpus pipeline stages."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from chatterlens.llm import lines
from chatterlens.session import shuffle_partitions
from chatterlens.sources.scratch import scratch_path, scratch_scope
from tests.llm.samples import documents, random_words
from tests.support import physical_plan


def test_block_members_emits_only_shared_blocks(spark, monkeypatch):
    monkeypatch.setattr(lines, "_LINES_PER_PART", 20)
    rng = random.Random(19)
    words = random_words(rng, 40)
    # Permutations of the same words have the same fingerprint.
    texts = [" ".join(rng.sample(words, 40)) for _ in range(9)]
    texts += [" ".join(f"w{n}x{pos}" for pos in range(40)) for n in range(200)]
    members_df = lines._block_members(
        lines._first_occurrences(documents(spark, texts), 16), 16
    )
    assert [row["count"] for row in members_df.groupBy("bucket").count().collect()] == [
        9
    ] * 16


def test_line_deduplication_materializes_only_duplicate_ids_and_retained_lines(spark):
    with scratch_scope(spark):
        result_df = lines.deduplicate_lines(
            documents(spark, ["one two three", "one two threes"])
        )
        assert (
            len(list(Path(urlparse(scratch_path(spark, "any")).path).parent.iterdir()))
            == 2
        )
        assert [row.text for row in sorted(result_df.collect())] == [
            "one two three",
            "",
        ]


def spy_on_comparisons(monkeypatch, capture):
    captured, original_connect = [], lines.connect

    def connect_spy(candidates_df, contents_df, similarity_spec):
        captured.extend(capture(contents_df))
        return original_connect(candidates_df, contents_df, similarity_spec)

    monkeypatch.setattr(lines, "connect", connect_spy)
    return captured


def test_fingerprints_are_deleted_from_disk_before_line_comparison(spark, monkeypatch):
    def list_scratch_columns(_):
        files = Path(urlparse(scratch_path(spark, "any")).path).parent.rglob(
            "*.parquet"
        )
        return [name for file in files for name in pq.read_schema(file).names]

    scratch_columns = spy_on_comparisons(monkeypatch, list_scratch_columns)
    lines.deduplicate_lines(documents(spark, ["one two three", "one two threes"]))
    assert "content" in scratch_columns and "spelling" not in scratch_columns


def test_length_filter_prunes_lines_before_fetching_content(spark, monkeypatch):
    fetched_rows = spy_on_comparisons(
        monkeypatch, lambda contents_df: contents_df.collect()
    )
    base_lines = [" ".join(f"w{n}x{pos}" for pos in range(30)) for n in range(200)]
    # A line concatenated with itself has the same words, and therefore the same fingerprint.
    texts = [f"{line}\n{line} {line}" for line in base_lines]
    result_df = lines.deduplicate_lines(documents(spark, texts))
    assert [row.text for row in sorted(result_df.collect())] == texts
    # Only each partition's first and last buckets, with two lines each, bypass the filter.
    assert len(fetched_rows) <= 4 * shuffle_partitions(spark)


def test_character_count_filter_prunes_lines_before_fetching_content(
    spark, monkeypatch
):
    fetched_rows = spy_on_comparisons(
        monkeypatch, lambda contents_df: contents_df.collect()
    )
    rng, texts = random.Random(21), []
    for _ in range(200):
        # Use each letter once per word so that character count differences do not wrap around.
        word_a, word_b = (
            "".join(rng.sample(letters, 8)) for letters in ("abcdefgh", "stuvwxyz")
        )
        suffix = " ".join("".join(rng.choices("ijklmnopqr", k=6)) for _ in range(12))
        # The two synthetic lines have the same set of words and the same length.
        texts.append(
            f"{f'{word_a} ' * 5}{word_b} {suffix}\n{f'{word_b} ' * 5}{word_a} {suffix}"
        )
    result_df = lines.deduplicate_lines(documents(spark, texts))
    assert [row.text for row in sorted(result_df.collect())] == texts
    assert len(fetched_rows) <= 4 * shuffle_partitions(spark)


def test_near_duplicates_sharing_many_blocks_use_one_bucket(spark, monkeypatch):
    bucket_sizes, original_connect = [], lines.connect

    def connect_spy(candidates_df, contents_df, similarity_spec):
        bucket_sizes.extend(
            row["count"] for row in candidates_df.groupBy("bucket").count().collect()
        )
        return original_connect(candidates_df, contents_df, similarity_spec)

    monkeypatch.setattr(lines, "connect", connect_spy)
    base_lines = [" ".join(f"w{n}x{pos}" for pos in range(30)) for n in range(100)]
    # Repeating a word does not change any fingerprint block.
    texts = [f"{line}\n{line} {line.split()[0]}" for line in base_lines]
    result_df = lines.deduplicate_lines(documents(spark, texts))
    assert [row.text for row in sorted(result_df.collect())] == base_lines
    assert bucket_sizes == [2] * 100


def test_language_stage_uses_one_python_worker_per_task(spark):
    labelled_df = documents(spark, ["the cat sat on the mat"] * 3).withColumn(
        "lang", lit("en")
    )
    identified_df = corpus_pipeline.keep_identified(spark, labelled_df, "")
    assert physical_plan(identified_df).count("ArrowEvalPython") == 1
    assert identified_df.count() == 3
