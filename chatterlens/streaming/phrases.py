"""Incremental phrase and hashtag statistics, updated without reprocessing old posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.clock import HOUR_MS, period_number
from chatterlens.functions.text import hashtags
from chatterlens.jobs.phrases import RANKS_TABLE
from chatterlens.operators.collocations import (
    SUM_COLUMNS,
    TOP_PHRASES,
    drop_fixed_distance,
    merge_sums,
    pair_sums,
    prepare_for_ranking,
    variance_sort_order,
    lowest_variance_pairs,
)
from chatterlens.operators.ordering import top_rows
from chatterlens.operators.posts import message_posts, with_valid_millis, with_post
from chatterlens.operators.tagging import PhraseList, tag_with_phrases
from chatterlens.schemas import POST_FIELDS, select_fields
from chatterlens.sources.archive import stream_archive_lines
from chatterlens.sources.scratch import materialize
from chatterlens.sources.stopwords import StopWords
from chatterlens.sources.stores import Store
from chatterlens.sources.upserts import (
    BatchStateTable,
    PeriodPartitionedTable,
    UpsertTable,
)
from chatterlens.streaming.runner import LARGE_STATE_SETTINGS, StreamRun

_TAGGED_SCHEMA = (
    "msg_offset bigint, id_str string, rank int, phrases string, text string"
)
_HASHTAG_COUNT_SCHEMA = "hour bigint, tag string, n_posts bigint"
_SUM_POSTS_EXPR = "sum(n_posts) AS n_posts"
_LATEST_RANK_EXPRS = (
    "max_by(tag, batch_id) AS tag",
    "max_by(n_posts, batch_id) AS n_posts",
    "max(batch_id) AS batch_id",
)


def pair_sum_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that accumulates distance sums across batches, one row per word pair."""
    return UpsertTable(spark, path, ["phrases"], merge_sums)


def stream_archive_pair_sums(
    spark: SparkSession,
    archive_path: str,
    stopwords: StopWords,
    sums_table: UpsertTable,
    runner: StreamRun,
) -> StreamingQuery:
    """Add each finalized archive file to the stored sums once, counting it in ``n_files``.

    The checkpoint tracks which files have been processed.
    """

    def upsert_file_sums(batch_df: DataFrame, batch_id: int) -> None:
        sums_by_file = pair_sums(batch_df, stopwords, per=["file_name"])
        sums_table.add(
            sums_by_file.selectExpr("* EXCEPT (file_name)", "1L AS n_files"), batch_id
        )

    lines = stream_archive_lines(spark, archive_path)
    posts = with_post(lines, select_fields(POST_FIELDS, ["text"]), "line")
    return runner.for_each_batch(
        posts.select("file_name", "post.text"), upsert_file_sums
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals for each pair. Sums never decrease, so the maximum is the latest."""
    return totals.groupBy("phrases").agg(
        *(F.max(name).alias(name) for name in SUM_COLUMNS)
    )


class LiveCollocations:
    """Maintains the stored top-``k`` phrase ranking at a cost that depends only on batch size.

    The running sums live in streaming state, which emits new totals only for the pairs in a batch.
    These are ranked against a stored shortlist: the best pairs so far, then a cutoff row
    (``is_bar``) with the sums of the best excluded pair. Unchanged pairs outside the shortlist
    cannot outrank the cutoff, so the ranking above it is exact. The shortlist is rebuilt from all
    totals only when fewer than ``k`` pairs rank above the cutoff.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store: Store,
        k: int = TOP_PHRASES,
        spare: int = 2_000,
    ) -> None:
        self._store = store
        self._k = k
        self._length = k + spare
        self._totals = UpsertTable(
            spark, f"{path}/totals", ["phrases"], _get_latest_totals
        )
        self._shortlist = BatchStateTable(spark, f"{path}/shortlist")

    def _shortlisted(
        self, totals: DataFrame, previous_shortlist: DataFrame | None = None
    ) -> DataFrame:
        """Return the top pairs, at most down to the old cutoff. The last may be a new cutoff."""
        candidates = totals.withColumn("is_bar", lit(False))
        if previous_shortlist is not None:
            latest_totals = _get_latest_totals(
                candidates.unionByName(previous_shortlist.filter("NOT is_bar"))
            )
            candidates = latest_totals.withColumn("is_bar", lit(False)).unionByName(
                previous_shortlist.filter("is_bar")
            )
        ranked = top_rows(
            prepare_for_ranking(candidates),
            [*variance_sort_order(), "is_bar"],
            self._length + 1,
        )
        cutoff_rank = expr(f"min(IF(is_bar, rank, {self._length + 1})) OVER ()")
        shortlist = ranked.withColumn("bar", cutoff_rank).filter("rank <= bar")
        return materialize(
            shortlist.selectExpr("phrases", *SUM_COLUMNS, "rank = bar AS is_bar")
        )

    def _add_batch(self, updated_totals: DataFrame, batch_id: int) -> None:
        updated_totals = materialize(updated_totals)
        self._totals.add(updated_totals, batch_id)
        shortlist = self._shortlisted(updated_totals, self._shortlist.before(batch_id))
        if shortlist.selectExpr(f"any(is_bar) AND count(*) <= {self._k}").first()[0]:
            shortlist = self._shortlisted(self._totals.read())
        self._shortlist.hand_on(shortlist, batch_id)
        self._store.replace(
            RANKS_TABLE, lowest_variance_pairs(shortlist.filter("NOT is_bar"), self._k)
        )

    def follow(
        self, messages: DataFrame, stopwords: StopWords, runner: StreamRun
    ) -> StreamingQuery:
        """Start a query that updates the ranking from the post topic."""
        sums = pair_sums(message_posts(messages, "text").select("text"), stopwords)
        stateful_runner = runner.with_settings(LARGE_STATE_SETTINGS)
        # Pairs whose distance has not varied yet cannot be ranked, so they need not be emitted.
        return stateful_runner.for_each_batch(
            drop_fixed_distance(sums), self._add_batch, "update"
        )


def tag_live_posts(
    messages: DataFrame, phrases: PhraseList, path: str, runner: StreamRun
) -> StreamingQuery:
    """Append each message that matches one of the phrases to a table, with its best match."""
    tagged = tag_with_phrases(message_posts(messages, "id_str", "text"), phrases)
    return runner.to_files(
        tagged.select("msg_offset", "id_str", "rank", "phrases", "text"), path
    )


def read_live_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read the tagged posts written by ``tag_live_posts``."""
    return spark.read.schema(_TAGGED_SCHEMA).parquet(path)


class HashtagLeaderboard:
    """Maintains the ``k`` most used hashtags per hour. Late posts update their hour's ranking.

    Each batch reads and re-ranks only the hours that it affects.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 5) -> None:
        self._k = k
        self._counts = PeriodPartitionedTable(
            spark, f"{path}/counts", _HASHTAG_COUNT_SCHEMA, "hour"
        )
        self._places = UpsertTable(
            spark, f"{path}/board", ["hour", "rank"], _LATEST_RANK_EXPRS
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(
            batch_df.groupBy("hour", "tag").agg(expr(_SUM_POSTS_EXPR)), batch_id
        )
        affected_counts = self._counts.around(self._counts.last_changes())
        totals = affected_counts.groupBy("hour", "tag").agg(expr(_SUM_POSTS_EXPR))
        top_tags = top_rows(totals, [desc("n_posts"), "tag"], self._k, per=["hour"])
        self._places.add(top_tags.withColumn("batch_id", lit(batch_id)), batch_id)

    def follow(self, messages: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Start a query that updates the leaderboard from the post topic."""
        tag_occurrences = with_valid_millis(
            message_posts(messages, "text", "timestamp_ms")
        ).select(
            period_number("millis", HOUR_MS).alias("hour"),
            explode(hashtags("text")).alias("tag"),
            expr("1L AS n_posts"),
        )
        return runner.for_each_batch(tag_occurrences, self._add_batch)

    def read(self) -> DataFrame:
        """Return the leaderboard as ``hour_start``, ``rank``, ``tag`` and ``n_posts``."""
        hour_start_expr = f"timestamp_millis(hour * {HOUR_MS}) AS hour_start"
        return self._places.read().selectExpr(hour_start_expr, "rank", "tag", "n_posts")
