"""Parse formatted conversations to verify that turns and loss-masked text are unchanged."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterlens.llm.chats import parse_turns, unescape

_FIELDS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
_ROWS_PER_BATCH = 5_000


def _audit_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests using only ``format_conversations`` output.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers all unescaped text under the loss mask. SHA-256 is order-dependent, so a conversation's
    parts stream through a single task, which keeps only one batch in memory at a time.
    """
    schema = StructType([formatted.schema["conv_id"], *StructType.fromDDL(_FIELDS)])
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows = (
            _audit_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sort_keys = ["conv_id", asc_nulls_last("part")]
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(audit_partition, schema)
    )
