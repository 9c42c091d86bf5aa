"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for use as ``grouped.agg(*exprs(...))``."""
    return [expr(expression) for expression in expressions]


def sql_string(value: str) -> str:
    """Build a SQL literal for any string, hex-encoded to avoid escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def is_one_of(expression: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate over string literals, which Spark runs as a hash set lookup."""
    literals = ", ".join(sql_string(value) for value in sorted(values))
    return f"({expression} IN ({literals}))" if values else "false"


def constant(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a column that the optimizer folds into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)
