"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import tiktoken

from chatterlens.llm.byte_pairs import SPLIT_PATTERN


def connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component, checking all pairs."""
    labels = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    return labels


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance by evaluating the full dynamic programming table."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def remove_duplicate_spans(texts: Sequence[str | None], length: int) -> list[tuple]:
    """Return each text's index, size, duplicate spans and remaining bytes, counting all windows."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows = []
    for doc_id, (data, doc_windows) in enumerate(zip(encoded, windows)):
        duplicate_mask = bytearray(len(data))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append((doc_id, len(data), spans, remaining_bytes))
    return rows


def build_tiktoken_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Build a tiktoken encoder from the given merge ranks."""
    settings = dict(pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return tiktoken.Encoding("test", **settings).encode_ordinary
