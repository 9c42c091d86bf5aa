"""Test query scalability: physical plan structure and handling of skewed keys."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from chatterlens.operators.graphs import hop_distances
from chatterlens.operators.hashtags import cooccurring_tags
from chatterlens.operators.joins import KeyedRows, lookup
from chatterlens.operators.ordering import (
    BLOCK_MS,
    RunningAggregate,
    exact_percentiles,
    running_by_key,
    running_overall,
)
from chatterlens.plans import audience, mentions, phrases, quality, tagging
from chatterlens.plans.mentions_sql import HASHTAG_COOCCURRENCE
from chatterlens.session import temporary_settings
from chatterlens.sources.scratch import materialize
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, physical_plan, collect_sorted, texts


@pytest.fixture
def all_partitions(spark):
    """Disable AQE shuffle partition coalescing, which would not apply to large partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_top_collocations_uses_one_pruned_scan_and_one_shuffle(spark, odd_dir):
    plan = physical_plan(phrases.top_collocations(spark, odd_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert "Python" not in plan


def test_tagging_normalizes_text_once_without_joins_or_shuffles(spark, odd_dir):
    plan = physical_plan(tagging.tag_posts(spark, odd_dir))
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("regexp_replace") == 1
    assert "PushedFilters: [IsNotNull(text)]" in plan


def test_rule_matching_uses_broadcast_join_without_shuffle(spark, odd_dir):
    plan = physical_plan(mentions.track_rule_matches(spark, odd_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query", [quality.parse_post_messages, quality.approx_arrival_delays]
)
def test_message_json_is_parsed_once(spark, odd_dir, query):
    assert physical_plan(query(spark, odd_dir)).count("from_json") == 1


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, odd_dir):
    plan = physical_plan(audience.most_mentioned_accounts(spark, odd_dir))
    assert "row_number(), 10, Partial" in plan
    assert "user:struct<id_str:string>" in plan


def test_hashtag_pairs_are_exact_for_posts_with_many_tags(spark, tmp_path):
    rng = random.Random(1)
    tag_lists = [
        rng.sample(range(150), rng.choice([2, 3, 5, 30, 30, 60])) for _ in range(40)
    ]
    posts = [
        {"text": " ".join(f"#t{tag}" for tag in tags)}
        for tags in tag_lists + tag_lists[:6]
    ]
    data_dir = write_tables(tmp_path, posts=posts)
    assert_matches_sql(
        mentions.hashtag_cooccurrence(spark, data_dir), HASHTAG_COOCCURRENCE, data_dir
    )


def test_cooccurring_tags_avoids_quadratic_pair_explosion(spark):
    tags = [f"#t{tag}" for tag in range(45_000)]
    posts = texts(spark, " ".join(tags), "#t1 #t2", *tags)
    assert collect_sorted(cooccurring_tags(posts)) == [("t1", "t2", 2, 0.5)]


def make_skewed_df(spark):
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, large_table_joins, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = materialize(
        spark.range(0, 6000, 2).selectExpr("id AS key", "string(id) AS name")
    )
    salted = lookup(skewed_df, lookup_df, "key", how)
    # Both sides are shuffled for the join. Only the bounded list of hot keys is broadcast.
    assert set(re.findall(r"(\w+Join) \[(\w+)#", physical_plan(salted))) == {
        ("SortMergeJoin", "key"),
        ("BroadcastHashJoin", "_hash"),
    }
    assert collect_sorted(salted) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(
    spark, large_table_joins, all_partitions
):
    lookup_df = materialize(spark.range(9000).toDF("key"))
    joined = lookup(make_skewed_df(spark), lookup_df, "key", "left")
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.2 * 9000 / 8


def test_salted_lookup_distributes_duplicate_rows(
    spark, large_table_joins, all_partitions
):
    duplicates = spark.range(9000, numPartitions=200).selectExpr("id div 9000 AS key")
    joined = lookup(duplicates, materialize(spark.range(1).toDF("key")), "key")
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 9000 and max(sizes) < 2 * 9000 / 8


def test_cached_keyed_rows_are_not_reshuffled(spark, large_table_joins):
    lookup_df = materialize(spark.range(10).toDF("key"))
    with KeyedRows(materialize(make_skewed_df(spark)), "key") as keyed_rows:
        assert keyed_rows.join(lookup_df).count() == 3003
        second_join = keyed_rows.join(lookup_df)
        second_join.collect()
        plan_above_cache = physical_plan(second_join).partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_running_totals_carry_across_range_partitions(spark, all_partitions):
    values = random.Random(1).choices(range(1000), k=500)
    df = spark.createDataFrame(
        list(enumerate(values)), "place int, value int"
    ).repartition(3)
    result = running_overall(
        df,
        ["place"],
        total=RunningAggregate("sum", "value"),
        peak=RunningAggregate("max", "value"),
    )
    totals = [0, *accumulate(values)]
    peaks = [None, *accumulate(values, max)]
    assert collect_sorted(result) == list(zip(range(500), values, totals, peaks))


def test_running_aggregates_carry_across_blocks(spark):
    times = {
        "busy": sorted(random.Random(1).sample(range(9 * BLOCK_MS), 200)),
        "lone": [5],
    }
    df = spark.createDataFrame(
        [(k, t) for k in times for t in times[k]], "key string, at bigint"
    )
    result = running_by_key(
        df,
        "key",
        "at",
        earlier=RunningAggregate("sum", "1"),
        upcoming=RunningAggregate("min", "at", after=True),
    )
    assert collect_sorted(result) == [
        (key, ts, preceding_count, next_ts)
        for key, timestamps in times.items()
        for preceding_count, (ts, next_ts) in enumerate(
            zip(timestamps, [*timestamps[1:], None])
        )
    ]


def test_exact_percentiles(spark):
    rng = random.Random(1)
    population = rng.sample(range(5 * BLOCK_MS), 20)
    groups = {
        size: sorted(rng.choices(population, k=size)) for size in (1, 2, 10, 11, 70)
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key int, at bigint"
    )
    assert collect_sorted(exact_percentiles(df, "key", "at", (0, 50, 90))) == [
        (
            n,
            n,
            sum(values) / n,
            values[0],
            values[(n - 1) // 2],
            values[(9 * n - 1) // 10],
        )
        for n, values in groups.items()
    ]


def test_chained_lookups_compute_their_input_once(spark, large_table_joins):
    row_count = spark.sparkContext.accumulator(0)
    lookup_df = materialize(spark.range(50).toDF("key"))

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    df = spark.range(100).toDF("key").mapInArrow(count_rows, "key bigint")
    for _ in range(5):
        df = lookup(df, lookup_df, "key")
    assert (df.count(), row_count.value) == (50, 100)


def test_hop_distances_batches_multiple_hops_per_job(spark):
    chain = spark.range(30).selectExpr("id AS node", "id + 1 AS other")
    spark.sparkContext.setJobGroup("search", "30 hops")
    result = hop_distances(spark.sql("SELECT 1 AS search, 0L AS node"), chain)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted(result) == [(1, node, node) for node in range(31)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("search")) < 35
