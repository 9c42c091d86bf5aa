"""Per-task memoization of an expensive kernel's result for each word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatterlens.llm.arrays import flatten_bytes
from chatterlens.llm.words import hash_ranges


class MemoizedKernel:
    """Wraps a kernel over binary strings so that it runs once per distinct string.

    The first strings seen, which include the frequent ones, are cached up to ``max_bytes``.
    Uncached strings are computed once per batch that contains them.
    """

    def __init__(
        self, kernel: Callable[[pa.Array], pa.Array], max_bytes: int = 48_000_000
    ) -> None:
        self._kernel = kernel
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.binary())
        self._results: list[pa.Array] = []
        # Sorted hashes of the cached strings, and each one's index into the strings and results.
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        hashes = hash_ranges(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets))
        hash_order = np.argsort(hashes)
        distinct = encoded.dictionary.take(hash_order)
        hashes = hashes[hash_order]
        positions = np.searchsorted(self._hashes, hashes)

        entries = np.zeros(len(distinct), np.int32)
        misses = np.arange(len(distinct))
        if len(self._entries):
            entries = self._entries.take(positions, mode="clip")
            misses = np.flatnonzero(pc.not_equal(self._strings.take(entries), distinct))
        entries[misses] = len(self._strings) + np.arange(len(misses))
        results = pa.concat_arrays(
            [*self._results, self._kernel(distinct.take(misses))]
        )
        if self._strings.nbytes + results.nbytes <= self._max_bytes:
            self._strings = pa.concat_arrays([self._strings, distinct.take(misses)])
            self._results = [results]
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entries = np.insert(self._entries, positions[misses], entries[misses])

        entries_by_code = np.empty_like(entries)
        entries_by_code[hash_order] = entries
        return results.take(entries_by_code).take(encoded.indices)
