"""Test that each query returns the same rows as its reference SQL.

Queries without reference SQL are tested elsewhere; here they only need to return no rows
for empty tables.
"""

from __future__ import annotations

import importlib
import importlib.util
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from chatterlens.plans.catalog import all_queries
from tests.support import assert_matches_sql, physical_plan

QUERIES = all_queries()


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


class Scenario(NamedTuple):
    """Queries to run on a fixture's data directory, with optional size limit overrides."""

    tables: str
    names: Sequence[str]
    limits: Mapping[str, int] = {}


SCENARIOS = {
    "sample": Scenario("sample_dir", list(SQL)),
    "odd": Scenario("odd_dir", list(SQL)),
    "empty": Scenario("empty_dir", list(QUERIES)),
    "salted_joins": Scenario(
        "odd_dir",
        [
            "archive_pending_deletions",
            "feed_outages",
            "geo_hotspots",
            "keyword_expansion",
            "pair_association_scores",
            "phrase_families",
            "reply_response_times",
            "spike_phrases",
            "stream_first_replies",
            "stream_rule_sliding_counts",
            "tag_posts_all_phrases",
        ],
        {"sources.sizes.BROADCAST_BYTES": 0, "operators.joins.ROWS_PER_SALT": 3},
    ),
    "long_word_lists": Scenario(
        "odd_dir",
        [
            "tokenize_posts",
            "keyword_collocates",
            "collocations_by_rule",
            "stream_top_collocations",
        ],
        {
            "sources.stopwords.MAX_INLINE_WORDS": 2,
            "operators.rules.MAX_INLINE_WORDS": 2,
        },
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def check_query(name: str, data_dir: str) -> None:
        result = QUERIES[name](spark.newSession(), data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result)
        )
        if name in SQL:
            assert_matches_sql(result, SQL[name], data_dir)
        else:
            assert result.collect() == []

    selected = {
        (item.callspec.params["scenario"], item.callspec.params["name"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_sql
    }
    futures = {}
    for label, scenario in SCENARIOS.items():
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
            max_workers=6
        ) as pool:
            for limit, value in scenario.limits.items():
                patch.setattr(f"chatterlens.{limit}", value)
            for name in (name for name in scenario.names if (label, name) in selected):
                data_dir = request.getfixturevalue(scenario.tables)
                futures[label, name] = pool.submit(check_query, name, data_dir)
    return futures


@pytest.mark.parametrize(
    ("scenario", "name"),
    [(label, name) for label in SCENARIOS for name in SCENARIOS[label].names],
)
def test_query_matches_its_sql(outcomes, scenario, name):
    outcomes[scenario, name].result()


def test_assert_matches_sql_detects_mismatches(spark, odd_dir):
    result = QUERIES["pair_stats"](spark, odd_dir)
    for mismatched_df in (
        result.filter("count > 1"),
        result.union(result.limit(1)),
        result.withColumn("sd", result["sd"] * 1.000001),
        result.withColumn("count", result["count"].cast("int")),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(mismatched_df, SQL["pair_stats"], odd_dir)
