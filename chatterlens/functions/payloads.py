"""JSON parsing and serialization for topic messages and archive records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

from chatterlens.functions.columns import ColumnOrName, as_column
from chatterlens.schemas import STREAM_FIELDS, Fields, struct_type

# Timestamps in count messages are formatted like 2023-12-31T17:00:00.000Z.
JSON_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def json_object_sql(value: str, fields: Fields) -> str:
    """Build SQL that parses a string or binary value into a struct of ``fields``.

    The result is null unless the input is exactly one JSON object. On its own, ``from_json``
    ignores trailing content and returns a struct of nulls for malformed input. To detect both,
    the value is wrapped in a two-element array ending in a sentinel (``_seal``) that the parser
    must reach. The sentinel is a hash of the value, so input that closes the array early cannot
    forge it.
    """
    text = f"CAST({value} AS STRING)"
    wrapped = f"""concat('[', {text}, ',{{"_seal":', xxhash64({text}), '}}]')"""
    element_type = struct_type({**fields, "_seal": "bigint"})
    options = ", ".join(
        f"'{name}', '{setting}'" for name, setting in STANDARD_JSON.items()
    )
    parsed = f"from_json({wrapped}, 'array<{element_type}>', map({options}))"
    is_valid = f"size(two) = 2 AND get(two, 1)._seal = xxhash64({text}) AND get(two, 0) IS NOT NULL"
    field_args = ", ".join(f"'{name}', two[0].`{name}`" for name in fields)
    return f"transform(array({parsed}), two -> IF({is_valid}, named_struct({field_args}), NULL))[0]"


def parse_post(value: str, fields: Fields = STREAM_FIELDS) -> Column:
    """Parse a message or archive line into a struct, or null if it is not a JSON object.

    Missing fields are null, fields outside the schema are ignored, and a type mismatch nulls
    only the affected field.
    """
    return expr(json_object_sql(value, fields))


def integer_digits(value: ColumnOrName) -> Column:
    """Extract an unquoted JSON integer of up to 38 digits from a variant as a string, else null."""
    value = as_column(value)
    variant_type = schema_of_variant(value)
    digits = value.cast("string")
    # A decimal that fits in a bigint must have been written with a fractional part, such as 1.0.
    exceeds_bigint = (
        variant_type.like("DECIMAL(%,0)") & digits.try_cast("bigint").isNull()
    )
    return when((variant_type == "BIGINT") | exceeds_bigint, digits)


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null for any other input."""
    text = as_column(text)
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def encode_count(
    start: ColumnOrName = "window_start",
    end: ColumnOrName = "window_end",
    count: ColumnOrName = "count",
) -> Column:
    """Serialize a window count as a JSON message for the count topic."""
    message = struct(
        as_column(start).alias("start"),
        as_column(end).alias("end"),
        as_column(count).alias("count"),
    )
    return to_json(message, JSON_TIME_OPTIONS)


def decode_count(value: str) -> Column:
    """Parse a count message into ``window_start``, ``window_end`` and ``count``.

    Invalid fields are null.
    """
    message = parse_post(value, {"start": "string", "end": "string", "count": "bigint"})

    def cast_fields(fields: Column) -> Column:
        return struct(
            iso_instant(fields["start"]).alias("window_start"),
            iso_instant(fields["end"]).alias("window_end"),
            fields["count"].alias("count"),
        )

    return transform(array(message), cast_fields)[0]
