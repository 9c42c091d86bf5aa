"""Helpers for building small inputs and comparing results with each other or with DuckDB SQL."""

from __future__ import annotations

import json
import math
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chatterlens.schemas import TABLE_SCHEMAS
from chatterlens.sources.stopwords import StopWords
from chatterlens.sources.tables import table_path
from chatterlens.sources.topics import FolderTopic
from chatterlens.streaming.runner import StreamRun
from tests.odd_tables import arrow_table, make_message


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as epoch milliseconds to avoid time zone effects."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = []
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            micros = column.cast(pa.int64()).to_pylist()
            columns.append(
                [None if ts is None else Fraction(ts, 1000) for ts in micros]
            )
        elif name == "payload":
            columns.append(
                [json.dumps(json.loads(text)) for text in column.to_pylist()]
            )
        else:
            columns.append(column.to_pylist())
    return list(zip(*columns))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the query's schema and rows, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    tolerances = [
        1e-6 if field.type == pa.float32() else 1e-9 for field in actual.schema
    ]
    actual_rows, expected_rows = (
        sorted(collect_tuples(t), key=_sort_key) for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} != {len(expected)} rows"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Return the rows from ``collect_tuples`` in ascending order, nulls first."""
    return sorted(collect_tuples(df), key=lambda row: [(v is not None, v) for v in row])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the named table's schema."""
    return spark.createDataFrame(arrow_table(name, rows))


def texts(spark: SparkSession, *values: str | None) -> DataFrame:
    """Create a posts DataFrame with the given texts and sequential IDs starting at 1."""
    return table(
        spark, "posts", [{"id_str": str(i), "text": v} for i, v in enumerate(values, 1)]
    )


def stopwords(spark: SparkSession, line: str = "") -> StopWords:
    """Build ``StopWords`` from a single comma-separated line."""
    return StopWords.from_lines(table(spark, "stopword_lines", [{"line": line}]))


def publish_messages(
    spark: SparkSession, topic: FolderTopic, *values: str | dict | None
) -> None:
    """Publish messages to a topic in the given order."""
    topic.publish(
        table(spark, "post_messages", [make_message(0, value) for value in values])
    )


def delete_last_commit(runner: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(runner.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().executedPlan().toString()
