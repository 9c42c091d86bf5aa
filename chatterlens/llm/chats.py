"""Reconstruct conversations from event logs and format them for training.

An event has ``conv_id``, the ``turn`` and ``message_id`` of its target message, ``seq``, ``kind``,
``role`` and ``text``. Events are applied in ``seq`` order, according to their kind:

    create, edit, regenerate   replace the message text
    delta                      append to the text, as in a streamed response
    delete                     remove the message, unless a later event replaces it

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In role and text, backslashes are
doubled and ``<|`` becomes ``<\\|``, so input cannot inject a turn marker. A newline in a role is
escaped as a backslash followed by ``n``.

Conversations are split into *parts* of consecutive turns, so a very long one is distributed across
tasks and rows. Concatenating its parts in order gives the full formatted text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    lag,
    last,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_EVENT_TYPES = ("create", "edit", "regenerate", "delta", "delete")
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def _escape(column_name: str) -> Column:
    backslashes_escaped = replace(col(column_name), lit("\\"), lit("\\\\"))
    return replace(backslashes_escaped, lit("<|"), lit("<\\|"))


def unescape(text: str) -> str:
    """Unescape a role or text taken from a formatted conversation."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def reconstruct_messages(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, with its ids, ``turn`` and ``part``.

    Events may arrive in any order. Duplicate events are applied once, and events with a null or
    unknown kind are ignored. Ties on ``seq`` are broken by kind (create, edit, regenerate, delta,
    delete) and then by text; a null ``seq`` sorts first. The first non-null role is used. A null
    role or text becomes an empty string, and texts may have any length. A null id or turn is
    treated as a distinct key value. Other columns are ignored, and an empty log yields no messages.
    """
    precedence = array_position(array(*map(lit, _EVENT_TYPES)), col("kind"))
    part = expr(f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}")
    event = struct("seq", precedence.alias("precedence"), "text", "role", "kind")
    valid_events = events.filter(precedence > 0).select(
        "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
    )

    newest_first = Window.partitionBy(*_MESSAGE_KEY).orderBy(desc("event"))
    later_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_events_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # This is the only shuffle: every later window and aggregation is keyed within a part.
    flagged_events = valid_events.repartition(*_PART_KEY).withColumns(
        {
            "redelivered": lag("event").over(newest_first).eqNullSafe(col("event")),
            "superseded": count_if(col("event.kind") != "delta").over(
                later_events_window
            )
            > 0,
            "role": last("event.role", ignorenulls=True).over(all_events_window),
        }
    )
    active_events = flagged_events.filter("NOT redelivered AND NOT superseded").groupBy(
        *_MESSAGE_KEY, "role"
    )
    messages = active_events.agg(sort_array(collect_list("event")).alias("events"))
    return messages.filter("events[0].kind <> 'delete'").selectExpr(
        *_MESSAGE_KEY, "nvl(role, '') AS role", "array_join(events.text, '') AS text"
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render the output of ``reconstruct_messages`` as ``formatted`` text and ``loss_spans``.

    Returns one row per ``conv_id`` and ``part``. Messages are ordered by ``turn`` and then
    ``message_id``; the part with a null turn comes last. Each span is a zero-based ``[start, end)``
    range of code points covering exactly the escaped text of one ``trained_role`` turn.
    """
    role = replace(_escape("role"), lit("\n"), lit("\\n"))
    escaped_messages = messages.select(
        *_MESSAGE_KEY,
        (col("role") == trained_role).alias("trained"),
        concat(lit(TURN_START), role, lit("\n")).alias("head"),
        _escape("text").alias("body"),
    )
    cumulative_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "message_id")
    end = F.sum(length("head") + length("body") + len(TURN_END)).over(
        cumulative_window
    ) - len(TURN_END)
    span = struct((col("end") - length("body")).alias("start"), "end")
    turn = struct(
        "turn", "message_id", concat("head", "body", lit(TURN_END)).alias("text")
    )
    parts = escaped_messages.withColumn("end", end).groupBy(*_PART_KEY)
    return parts.agg(
        array_join(sort_array(collect_list(turn)).text, "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )


def format_conversations(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Reconstruct and render messages from an event log, with loss spans over assistant text."""
    return render_messages(reconstruct_messages(events, turns_per_part))
