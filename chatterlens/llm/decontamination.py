"""Find and remove benchmark passages using a generalised suffix automaton of the test items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The
automaton (Blumer et al., 1985) accepts every word n-gram of every item. Each document is scanned
in a single pass, which yields the longest match ending at each word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, sha2, when, xxhash64

from chatterlens.llm.arrays import make_arrow_udf, row_sums, struct_column, true_runs
from chatterlens.llm.corpus import join_lookup, unique_column_name
from chatterlens.llm.spans import (
    SPANS_SCHEMA,
    coverage_mask,
    cut_out,
    build_span_column,
    flatten_spans,
)
from chatterlens.llm.words import NON_ALPHANUMERIC, Words, find_words
from chatterlens.sources.scratch import materialize

_CONTAMINATION_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
_ROOT = 0


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a set of symbol sequences."""

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = _ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        state = length = 0
        for symbol in symbols:
            while state != _ROOT and symbol not in edges[state]:
                state = links[state]
                length = lengths[state]
            if symbol in edges[state]:
                state, length = edges[state][symbol], length + 1
            yield state, length

    def _add_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.edges[state]:
            return self._exact_target(state, symbol)
        new_state = self._add_state(self.lengths[state] + 1, _ROOT, {})
        while state >= 0 and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the transition target, cloned if needed so its length is ``state``'s plus one."""
        target = self.edges[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], {**self.edges[target]}
        )
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.links[state]
        return clone


class _ContaminationScanner:
    """Scans batches of texts for word windows (n-grams) from a set of benchmark items."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        words = find_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        symbols = encoded.indices.to_numpy().astype(np.int64)
        sequences = [part.tolist() for part in np.split(symbols, words.offsets[1:-1])]
        self._vocabulary = encoded.dictionary
        self._neighbours = pd.Index(np.unique(symbols[:-1] << 32 | symbols[1:]))
        self._automaton = SuffixAutomaton(sequences)

        # Maps state -> window length -> ids of the items that contain the window.
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        self._shortest = min_words
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            if sequence:
                coverage_words = max(
                    1, math.ceil(round(min_coverage * len(sequence), 9))
                )
                self._mark_windows(item_id, sequence, min(min_words, coverage_words))
        self._marked_suffix = self._nearest_marked_suffixes()

    def _mark_windows(
        self, item_id: str | None, sequence: list[int], size: int
    ) -> None:
        links = self._automaton.links
        lengths = self._automaton.lengths
        self._shortest = min(self._shortest, size)
        state = _ROOT
        for count, symbol in enumerate(sequence, start=1):
            state = self._automaton.edges[state][symbol]
            while lengths[links[state]] >= size:
                state = links[state]
            if count >= size:
                self._windows.setdefault(state, {}).setdefault(size, set()).add(item_id)

    def _nearest_marked_suffixes(self) -> list[int]:
        """Map each state to its nearest suffix state with windows (itself included) or the root."""
        nearest = [_ROOT] * len(self._automaton.links)
        for state in np.argsort(self._automaton.lengths)[1:].tolist():
            inherited = nearest[self._automaton.links[state]]
            nearest[state] = state if state in self._windows else inherited
        return nearest

    def _stretches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate ranges that can fit a window. No match can span an unknown bigram."""
        is_known_bigram = np.zeros(len(symbols) + 1, bool)
        is_known_bigram[1:-1] = (
            self._neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) >= 0
        )
        is_known_bigram[offsets] = False
        boundaries = np.flatnonzero(~is_known_bigram)
        candidates = np.flatnonzero(np.diff(boundaries) >= self._shortest)
        candidates = candidates[symbols[boundaries[candidates]] >= 0]
        return zip(boundaries[candidates].tolist(), boundaries[candidates + 1].tolist())

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the first word index, last word index and item ids of each window match."""
        vocab_ids = pc.fill_null(pc.index_in(words.strings(), self._vocabulary), -1)
        symbols = vocab_ids.to_numpy().astype(np.int64)
        for start, end in self._stretches(symbols, words.offsets):
            matches = self._automaton.matches(symbols[start:end].tolist())
            for last, (state, match_length) in enumerate(matches, start):
                marked_state = self._marked_suffix[state]
                while marked_state != _ROOT:
                    for size, item_ids in self._windows[marked_state].items():
                        if size <= match_length:
                            yield last - size + 1, last, item_ids
                    marked_state = self._marked_suffix[
                        self._automaton.links[marked_state]
                    ]

    def scan(self, texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        """Scan each text and merge its matches with the ``prior_results`` from other shards."""
        words = find_words(texts, NON_ALPHANUMERIC)
        rows, starts, ends = flatten_spans(pc.struct_field(prior_results, "spans"))
        prior_ranges = np.searchsorted(
            words.starts, words.text_starts[rows] + [starts, ends]
        )
        hit_mask = coverage_mask(*prior_ranges, len(words.starts))
        item_ids = [
            set(ids or ())
            for ids in pc.struct_field(prior_results, "item_ids").to_pylist()
        ]

        row, text_ends = 0, words.offsets[1:].tolist()
        for first, last, matched_ids in self._occurrences(words):
            while text_ends[row] <= last:
                row += 1
            hit_mask[first : last + 1] = True
            item_ids[row] |= matched_ids
        return struct_column(
            n_words=np.diff(words.offsets),
            n_hit=row_sums(hit_mask.astype(np.int64), words.offsets),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            spans=_hit_spans(words, hit_mask),
        )


def _hit_spans(words: Words, hit_mask: np.ndarray) -> pa.Array:
    """Return the byte spans of the maximal runs of matched words in each text."""
    # Insert a False sentinel after each text so that runs cannot cross text boundaries.
    run_starts, run_ends = true_runs(np.insert(hit_mask, words.offsets[1:], False))
    rows = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), run_starts, "right"
        )
        - 1
    )
    starts = words.starts[run_starts - rows] - words.text_starts[rows]
    ends = words.ends[run_ends - rows - 1] - words.text_starts[rows]
    return build_span_column(rows, starts, ends, len(words.text_starts))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 1_500_000,
    output: str = "contamination",
) -> DataFrame:
    """Add a struct column ``output`` describing where each ``text`` matches a benchmark ``text``.

    A match must be at least ``min_words`` long or cover ``min_coverage`` of its item's words. The
    fields are ``n_words``, ``n_hit`` (number of matched words), ``item_ids`` (distinct matched
    ``item_id`` values, sorted as strings) and ``spans`` (byte ranges of the runs of matched words).

    Documents are not shuffled, and only about ``shard_bytes`` of items are in memory at once. A
    larger benchmark is split into shards of that size, each taking one pass over the documents.

    Results depend only on the text, so duplicate rows and null ids are kept. Null and empty texts
    have no words and never match, in either input. Items with a null id are matched but not listed,
    and items that share an id are listed once. Texts may have any length. Other columns pass
    through, but an existing ``output`` column is replaced. An empty benchmark yields no matches.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items = benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", "text")
    total_bytes = items.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    num_shards = total_bytes // shard_bytes + 1

    def scan_shard(shard: int, prior_results: Column) -> Column:
        shard_items = items.where(
            pmod(xxhash64("text"), num_shards) == shard
        ).distinct()
        scanner = _ContaminationScanner(shard_items.toArrow(), min_words, min_coverage)
        return make_arrow_udf(scanner.scan, _CONTAMINATION_SCHEMA).asNondeterministic()(
            "text", prior_results
        )

    df = documents.withColumn(output, lit(None).cast(_CONTAMINATION_SCHEMA))
    join_key = unique_column_name(df, "digest")
    digest = sha2(col("text"), 256)
    for shard in range(1, num_shards):
        scanned = df.select(
            digest.alias(join_key), scan_shard(shard, col(output)).alias(output)
        )
        hits = materialize(
            scanned.where(col(output).n_hit > 0).dropDuplicates([join_key])
        )
        df = join_lookup(documents.withColumn(join_key, digest), hits, join_key).drop(
            join_key
        )
    return df.withColumn(output, scan_shard(0, col(output)))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``, preserving other columns.

    A document is dropped if more than ``max_hit_share`` of its words are matched. Clean texts,
    including null and empty ones, are returned unchanged.
    """
    temp_column = unique_column_name(documents, "found")
    scanned = find_contamination(
        documents, benchmark, min_words, min_coverage, output=temp_column
    )
    contamination = col(temp_column)
    filtered = scanned.where(
        contamination.n_hit <= contamination.n_words * max_hit_share
    )
    if max_hit_share > 0:
        remaining_text = make_arrow_udf(cut_out, "binary")(
            "text", contamination.spans
        ).cast("string")
        cleaned_text = when(contamination.n_hit > 0, remaining_text).otherwise(
            col("text")
        )
        filtered = filtered.withColumn("text", cleaned_text)
    return filtered.drop(temp_column)
