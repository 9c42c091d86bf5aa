"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlens.llm.corpus import bounded_sample
from chatterlens.llm.memo import MemoizedKernel
from chatterlens.llm.words import WHITE_SPACE, find_words


def test_bounded_sample_caps_large_groups_and_keeps_small_groups(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 500, 'rare', 'common') AS lang"
    )
    counts = dict(bounded_sample(df, 500, "lang").groupBy("lang").count().collect())
    assert counts["rare"] == 500 and 480 < counts["common"] <= 500


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.binary(max_size=2), max_size=9)),
    st.sampled_from([0, 60, 10**6]),
)
def test_memoized_kernel_matches_kernel_for_any_cache_size(batches, max_bytes):
    cached_kernel = MemoizedKernel(pc.binary_reverse, max_bytes)
    for batch in batches:
        assert cached_kernel(pa.array(batch, pa.binary())).to_pylist() == [
            value[::-1] for value in batch
        ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "\0", " ", "b" * 8, "b" * 31])).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = find_words(pa.array(texts, pa.string()), WHITE_SPACE)
    expected = [word for text in texts for word in text.encode().lower().split()]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))
