"""Timestamp helpers. All use epoch arithmetic and are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

from chatterlens.functions.columns import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The dashboard uses a fixed UTC-7 offset, with no daylight saving time.
DASHBOARD_OFFSET_MS = -7 * HOUR_MS


def is_epoch_millis(timestamp_ms: ColumnOrName) -> Column:
    """Check whether a post timestamp is valid, meaning a string of 1 to 13 digits.

    Thirteen digits reach the year 2286, so valid timestamps span fewer than 116,000 days.
    """
    return as_column(timestamp_ms).rlike(r"^[0-9]{1,13}\z")


def epoch_millis(timestamp_ms: ColumnOrName) -> Column:
    """Parse a post timestamp as epoch milliseconds, returning null if it is invalid."""
    return when(
        is_epoch_millis(timestamp_ms), as_column(timestamp_ms).try_cast("bigint")
    )


def period_number(millis: ColumnOrName, period_ms: int) -> Column:
    """Return the number of whole periods of ``period_ms`` between the epoch and ``millis``."""
    return call_function("div", as_column(millis), lit(period_ms))


def period_start(millis: ColumnOrName, period_ms: int) -> Column:
    """Truncate ``millis`` to the start timestamp of its UTC period, such as a minute or hour."""
    return timestamp_millis(period_number(millis, period_ms) * period_ms)


def event_time(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to whole seconds."""
    return period_start(millis, SECOND_MS)


def utc_day(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_number(millis, DAY_MS).cast("int"))


def shift_zone(timestamp: ColumnOrName, offset_ms: int = DASHBOARD_OFFSET_MS) -> Column:
    """Shift a timestamp so that its UTC value shows the local time at a fixed offset."""
    return timestamp_millis(unix_millis(timestamp) + offset_ms)


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the minutes since UTC midnight, from 0 to 1439."""
    ms_since_midnight = pmod(unix_millis(timestamp), lit(DAY_MS))
    return period_number(ms_since_midnight, MINUTE_MS).cast("int")
