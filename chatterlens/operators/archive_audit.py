"""Data quality checks on the raw archive. ``lines`` has ``file_name``, ``line_no`` and ``line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    schema_of_variant,
    timestamp_millis,
    try_parse_json,
    when,
)

from chatterlens.functions.clock import epoch_millis
from chatterlens.functions.columns import exprs
from chatterlens.functions.payloads import parse_post
from chatterlens.operators.joins import lookup, shuffle_join, union_all
from chatterlens.operators.posts import POSTED_AND_DELETED_IDS, with_computed, with_post
from chatterlens.schemas import DELETION_FIELDS, POST_FIELDS, select_fields
from chatterlens.sources.archive import is_finalized
from chatterlens.sources.scratch import materialize

_JSON_TYPE = """CASE regexp_extract(schema_of_variant(value), '^[A-Z]+', 0)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number'
END AS json_type"""


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's line, malformed line, post and duplicate counts, and post time range."""
    parsed = materialize(
        with_post(
            lines, select_fields(POST_FIELDS, ["id_str", "timestamp_ms"]), "line"
        ).select(
            "file_name",
            "post.id_str",
            expr("post IS NULL AS malformed"),
            timestamp_millis(epoch_millis("post.timestamp_ms")).alias("time"),
        )
    )
    file_stats = parsed.groupBy("file_name").agg(
        *exprs(
            "count(*) AS n_lines",
            "count_if(malformed) AS n_malformed",
            "count(id_str) AS n_posts",
            "min(time) FILTER (WHERE id_str IS NOT NULL) AS first_time",
            "max(time) FILTER (WHERE id_str IS NOT NULL) AS last_time",
        )
    )
    # A post counts as new once, in its earliest file. All other occurrences are duplicates.
    new_post_counts = (
        parsed.filter("id_str IS NOT NULL")
        .groupBy("id_str")
        .agg(expr("min(file_name) AS file_name"))
        .groupBy("file_name")
        .agg(expr("count(*) AS n_new"))
    )
    return shuffle_join(file_stats, new_post_counts, "file_name", "left").select(
        "file_name",
        is_finalized("file_name").alias("finished"),
        "n_lines",
        "n_malformed",
        "n_posts",
        expr("n_posts - nvl(n_new, 0) AS n_repeats"),
        "first_time",
        "last_time",
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """List every field path and JSON type in the lines, at any depth. Arrays are not traversed.

    Lines are grouped by schema (``shape``), and only one representative line per schema is
    flattened, one nesting level at a time.
    """
    is_object = parse_post("line", {"id_str": "string"}).isNotNull()
    documents = with_computed(lines, "value", when(is_object, try_parse_json("line")))
    schemas = (
        with_computed(documents, "shape", schema_of_variant("value"))
        .filter("startswith(shape, 'OBJECT')")
        .groupBy(expr("unhex(sha2(shape, 256)) AS shape"))
        .agg(*exprs("count(*) AS n_lines", "min(struct(file_name, line)) AS example"))
    )
    objects = schemas.selectExpr(
        "shape",
        "n_lines",
        "example.file_name",
        "'' AS prefix",
        "parse_json(example.line) AS value",
    )
    levels = []
    while not levels or not objects.isEmpty():
        explode_expr = "explode(CAST(value AS map<string, variant>))"
        fields = objects.selectExpr("* EXCEPT (value)", explode_expr)
        levels.append(
            materialize(fields.selectExpr("*", "prefix || key AS path", _JSON_TYPE))
        )
        objects = (
            levels[-1]
            .filter("json_type = 'object'")
            .selectExpr(
                "shape", "n_lines", "file_name", "path || '.' AS prefix", "value"
            )
        )
    # Deduplicate because keys containing dots can produce the same path twice in one line.
    all_fields = union_all(levels).select(
        "path", "json_type", "shape", "n_lines", "file_name"
    )
    distinct_fields = all_fields.distinct()
    return distinct_fields.groupBy("path", "json_type").agg(
        *exprs("sum(n_lines) AS n_lines", "min(file_name) AS first_file")
    )


def reconcile(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Find posts whose topic and finalized-file counts differ, or that are in unfinalized files."""
    topic_lines = messages.selectExpr(
        "string(msg_value) AS line", "boolean(NULL) AS finished"
    )
    archive_lines = lines.select("line", is_finalized("file_name").alias("finished"))
    post_counts = (
        with_post(
            topic_lines.unionByName(archive_lines),
            select_fields(POST_FIELDS, ["id_str"]),
            "line",
        )
        .filter("post.id_str IS NOT NULL")
        .groupBy("post.id_str")
        .agg(
            *exprs(
                "count_if(finished IS NULL) AS n_topic",
                "count_if(finished) AS n_finished",
                "count_if(NOT finished) AS n_unfinished",
            )
        )
    )
    status = """CASE
        WHEN n_topic = 0 THEN 'archive_only'
        WHEN n_finished + n_unfinished = 0 THEN 'topic_only'
        WHEN n_finished = 0 THEN 'unfinished_only'
        ELSE 'copies_differ'
    END AS status"""
    return post_counts.filter("n_topic <> n_finished OR n_unfinished > 0").selectExpr(
        "*", status
    )


def find_pending_deletions(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files that still contain posts with a deletion notice on the topic or in the archive.

    ``n_posts`` counts those posts and ``n_lines`` the lines that they take up in the file.
    """
    fields = {"id_str": "string", **DELETION_FIELDS}
    topic_lines = messages.selectExpr("NULL AS file_name", "string(msg_value) AS line")
    parsed = with_post(
        lines.select("file_name", "line").union(topic_lines), fields, "line"
    )
    id_counts = materialize(
        parsed.selectExpr("file_name", POSTED_AND_DELETED_IDS)
        .filter("id_str IS NOT NULL AND (deleted OR file_name IS NOT NULL)")
        .groupBy("id_str", "deleted", "file_name")
        .count()
    )
    deleted_ids = materialize(id_counts.filter("deleted").select("id_str").distinct())
    pending = lookup(
        id_counts.filter("NOT deleted"), deleted_ids, "id_str", "left_semi"
    )
    return pending.groupBy("file_name").agg(
        *exprs("count(*) AS n_posts", "sum(count) AS n_lines")
    )
