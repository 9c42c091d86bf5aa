"""Exact and near-duplicate line removal across a corpus.

Lines are normalised by lower-casing A-Z and collapsing each run of ASCII punctuation and whitespace
to one space. A line's SimHash (Charikar, 2002) is computed over its distinct words, weighted by
length. The fingerprint is split into blocks, and lines that match on a whole block are candidates.
By the pigeonhole principle, fingerprints that differ in fewer bits than there are blocks always
share a block (Manku et al., 2007). Candidates are then verified by edit similarity.

The projections are sparse: each block samples about three words. The probability that a
near-duplicate shares a block therefore depends on the fraction of words changed rather than their
number, and blocks can be wide enough that unrelated lines rarely collide.

A few edits can change every word of a short line, so lines with few words get extra fingerprints
over their character trigrams. The shortest lines also use symmetric deletion: two lines are
candidates if deleting characters from both produces the same string.

Most candidates are false positives. Lengths and character histograms are often enough to prune
them without fetching or comparing their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from chatterlens.functions.columns import exprs
from chatterlens.llm.arrays import (
    binary_column,
    fixed_width_column,
    flatten_bytes,
    coalesce_batches,
    mix64,
    offsets_from_lengths,
    concatenate_ranges,
    row_numbers,
    row_sums,
    run_offsets,
    iter_slices,
)
from chatterlens.llm.corpus import join_lookup, deduplicate_by_key, unique_column_name
from chatterlens.llm.edit_distance import within_distances
from chatterlens.llm.linking import (
    PACKED_MEMBERS,
    PruningBound,
    SimilaritySpec,
    connect,
    find_packed_candidates,
    find_candidates,
    pack_members,
)
from chatterlens.llm.words import NON_ALPHANUMERIC, Words, find_words, folding_table
from chatterlens.operators.joins import even_lookup
from chatterlens.operators.posts import with_computed
from chatterlens.session import shuffle_partitions, temporary_settings
from chatterlens.sources.scratch import (
    materialize,
    materialize_all_with_cleanup,
    materialize_with_row_id,
    materialize_with_cleanup,
)

BLOCK_BITS = 32
# Skip candidates whose blocks' first bytes have a mean Hamming distance above this threshold.
# Unrelated lines average four bits.
MAX_DIFFERING_BITS_PER_BYTE = 3

_MAX_WEIGHT = 8
_WEIGHT_MASK = 2**4 - 1
# Below this weight one common word could determine a block and fill a bucket with unrelated lines.
_MIN_BLOCK_WEIGHT = 2 * _MAX_WEIGHT + 1
# Eight 8-bit counters are packed into a uint64. Each can hold eight times a block's total weight.
_COUNTER_ONES = 0x0101_0101_0101_0101
_TABLE_WORDS = 24_000
_CHARACTER_CLASSES = 32
_MAX_SPELLED_WORDS = 16
# A block samples up to six trigrams and one edit changes three, so trigram fingerprints need more
# blocks than word fingerprints.
_SPELLINGS = 3
_MAX_BRIEF_CHARACTERS = 19
_MAX_DELETIONS = 2
_LARGEST_SCREENED_BUCKET = 20_000
_PACKED_LINES = 50_000
# Node ids packed together share these high bits (their base), so each needs only two bytes.
_BASE_MASK = -(2**16)
_LINES_PER_PART = 500_000
_MEMBERS_PER_PART = 200_000
# Scratch tables hold hashes and ids, which do not benefit from Parquet dictionary encoding.
_PLAIN_COLUMNS = {"parquet.enable.dictionary": "false"}
_FOLDING = folding_table(NON_ALPHANUMERIC)
_WORD_CHARACTER = r"[0-9A-Za-z]|[^\x00-\x7F]"


def normalise(line: bytes) -> str:
    """Return a line's words with A-Z lower-cased, separated by single spaces."""
    return b" ".join(line.translate(_FOLDING).split()).decode(errors="replace")


def _normalise_all(lines: pa.Array) -> list[str]:
    """Apply a vectorised ``normalise`` to a column of lines."""
    data, offsets = flatten_bytes(lines)
    folded = np.frombuffer(data.tobytes().translate(_FOLDING), np.uint8)
    joined = np.insert(folded, offsets[1:], ord("\n"))
    extra = joined == ord(" ")
    extra[1:] &= joined[:-1] <= ord(" ")
    return (
        joined[~extra]
        .tobytes()
        .replace(b" \n", b"\n")
        .decode(errors="replace")
        .split("\n")[:-1]
    )


def _distinct_words(lines: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct words (32-bit hash, then 4-bit weight) and the line offsets."""
    # Pack line, word and weight into one integer so a single sort makes duplicates adjacent.
    weights = np.minimum(lines.ends - lines.starts, _MAX_WEIGHT).view(np.uint64)
    keys = np.sort(
        row_numbers(lines.offsets).view(np.uint64) << 36 | hashes >> 32 << 4 | weights
    )
    keys = keys[run_offsets(keys)[:-1]]
    offsets = np.searchsorted(
        keys, np.arange(len(lines.offsets), dtype=np.uint64) << 36
    )
    return keys & (2**36 - 1), offsets


def _word_tables(
    words: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch lines by similar word count, yielding line indices and a zero-padded word matrix."""
    sizes = np.diff(offsets)
    padded = np.append(words, np.uint64(0))
    steps = np.maximum(2 ** np.frexp(sizes)[1] // 4, 16)
    widths = -(-sizes // steps) * steps
    for width in np.unique(widths[sizes > 0]).tolist():
        group = np.flatnonzero(widths == width)
        positions = np.arange(width)
        for lines in np.array_split(
            group, min(-(-len(group) * width // _TABLE_WORDS), len(group))
        ):
            has_word = positions < sizes[lines, None]
            yield lines, padded[
                np.where(has_word, offsets[lines, None] + positions, len(words))
            ]


def _sample_block_words(table: np.ndarray, blocks: int) -> np.ndarray:
    """Return flat ``table`` indices of the lowest-scoring words, with one row per block and line.

    A word's score is its hash for that block divided by its weight, so it is the same in every
    line. Zero padding has no weight and sorts last.
    """
    words = table.ravel()
    hashes = np.where(words, mix64(words), 1).astype(np.uint32)
    with np.errstate(divide="ignore"):
        inverse_weights = 1 / (words & _WEIGHT_MASK).astype(np.float32)
    # Sorting score and index packed into one integer is several times faster than argsort.
    keys = np.arange(len(words), dtype="<i8")
    samples = np.empty(
        (blocks, len(table), min(table.shape[1], _MIN_BLOCK_WEIGHT)), np.int32
    )
    for sample in samples:
        hashes ^= hashes >> 15
        hashes *= 0x2C1B3C6D
        np.multiply(
            hashes.astype(np.float32), inverse_weights, out=keys.view("<f4")[1::2]
        )
        sample[:] = np.sort(keys.reshape(table.shape))[:, :_MIN_BLOCK_WEIGHT]
    return samples.reshape(blocks * len(table), -1)


def _majority_bits(table: np.ndarray, blocks: int) -> np.ndarray:
    """Compute each line's blocks as the weighted bitwise majority of its sampled word hashes.

    Words are added in sample order until their total weight reaches ``_MIN_BLOCK_WEIGHT``.
    """
    words = table.ravel()
    samples = _sample_block_words(table, blocks)
    seeds = np.repeat(np.arange(1, blocks + 1, dtype=np.uint64) << 36, len(table))
    shifts = np.arange(BLOCK_BITS // 8, dtype=np.uint64)[:, None]
    votes = np.zeros((len(shifts), len(samples)), np.uint64)
    totals = np.zeros_like(seeds)
    active = slice(None)
    for indices in samples.T:
        sampled_words = words[indices[active].astype(np.intp)]
        weights = (sampled_words & _WEIGHT_MASK) * (totals[active] < _MIN_BLOCK_WEIGHT)
        bits = mix64(sampled_words | seeds[active])
        for shift, counters in enumerate(votes):
            counters[active] += (bits & _COUNTER_ONES << shift) * weights
        totals[active] += weights
        if not (incomplete := totals < _MIN_BLOCK_WEIGHT).any():
            break
        if 3 * np.count_nonzero(incomplete) < len(incomplete):
            active = np.flatnonzero(incomplete)
    # The addition sets a counter's top bit if and only if it holds more than half the total weight.
    majority = (votes >> shifts) + (
        127 - (totals >> 1)
    ) * _COUNTER_ONES & _COUNTER_ONES << 7
    packed = np.packbits(majority.view(np.uint8)).reshape(
        len(shifts), blocks, len(table)
    )
    return packed.T.reshape(len(table), -1)


def simhash(lines: Words, hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Compute each line's fingerprint as a row of bytes from its word ``hashes``.

    If a line has too few words to reach a block's minimum weight, all its words are used.
    """
    fingerprints = np.zeros(
        (len(lines.offsets) - 1, blocks * BLOCK_BITS // 8), np.uint8
    )
    for rows, table in _word_tables(*_distinct_words(lines, hashes)):
        fingerprints[rows] = _majority_bits(table, blocks)
    return fingerprints


def _fingerprint_column(lines: Words, hashes: np.ndarray, blocks: int) -> pa.Array:
    """Return ``simhash`` in byte-plane order: all blocks' first bytes, then second bytes, etc."""
    planes = (
        simhash(lines, hashes, blocks)
        .reshape(-1, blocks, BLOCK_BITS // 8)
        .swapaxes(1, 2)
    )
    return fixed_width_column(planes.reshape(-1, blocks * BLOCK_BITS // 8))


def _trigrams(lines: Words, mask: np.ndarray) -> Words:
    """Normalise the lines selected by ``mask`` and return their character trigrams as words."""
    counts = np.diff(lines.offsets)[mask]
    words = concatenate_ranges(lines.offsets[:-1][mask], counts)
    sizes = lines.ends[words] - lines.starts[words] + 1
    data = np.pad(
        lines.data[concatenate_ranges(lines.starts[words], sizes)],
        (1, 8),
        constant_values=ord(" "),
    )
    text_starts = offsets_from_lengths(sizes)[offsets_from_lengths(counts)] + 1
    is_char_start = data & 0xC0 != 0x80
    is_char_start[text_starts] = True
    char_offsets = np.flatnonzero(is_char_start)
    spaces = np.searchsorted(char_offsets, text_starts) - 1
    lengths = np.diff(spaces) - 1
    first_chars = concatenate_ranges(spaces[:-1], lengths)
    starts = char_offsets[first_chars]
    ends = char_offsets[first_chars + 3]
    return Words(data, starts, ends, offsets_from_lengths(lengths), text_starts[:-1])


def _short_line_features(
    lines: Words, mask: np.ndarray, blocks: int
) -> dict[str, pa.Array]:
    """Return trigram fingerprints (``spelling``) and normalised text (``brief``) for short lines.

    Each feature is null for lines that exceed its size limit or are not selected by ``mask``.
    """
    is_short = mask & (np.diff(lines.offsets) <= _MAX_SPELLED_WORDS)
    trigrams = _trigrams(lines, is_short)
    starts = trigrams.text_starts
    ends = trigrams.ends[trigrams.offsets[1:] - 1] - 1
    texts = [None] * len(starts)
    for line in np.flatnonzero(np.diff(trigrams.offsets) <= _MAX_BRIEF_CHARACTERS):
        texts[line] = (
            trigrams.data[starts[line] : ends[line]].tobytes().decode(errors="replace")
        )
    fingerprints = _fingerprint_column(trigrams, trigrams.hashes(), _SPELLINGS * blocks)
    rows = pa.array(np.cumsum(is_short) - 1, mask=~is_short)
    return {
        "spelling": fingerprints.take(rows),
        "brief": pa.array(texts, pa.string()).take(rows),
    }


def _raw_lengths(lines: Words) -> np.ndarray:
    """Count the characters from the start of each line to the start of the next."""
    texts = binary_column(lines.data, np.append(lines.text_starts, len(lines.data)))
    try:
        return pc.utf8_length(texts.cast(pa.string())).to_numpy()
    except pa.ArrowInvalid:
        return np.array(
            [len(text.decode(errors="replace")) for text in texts.to_pylist()]
        )


def _count_extra_spaces(lines: Words) -> np.ndarray:
    """Count the spaces that ``normalise`` drops between the start of each line and the next."""
    retained = (
        row_sums(lines.ends - lines.starts, lines.offsets) + np.diff(lines.offsets) - 1
    )
    return np.diff(lines.text_starts, append=len(lines.data)) - retained


def _character_counts(lines: Words) -> np.ndarray:
    """Return a histogram of each normalised line's characters, binned by code point class."""
    raw_lengths = _raw_lengths(lines)
    text = lines.data[lines.text_starts.min(initial=len(lines.data)) :].tobytes()
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<i4"
    )
    bins = np.repeat(np.arange(len(raw_lengths)) * _CHARACTER_CLASSES, raw_lengths)
    bins |= code_points.astype(np.uint8) & _CHARACTER_CLASSES - 1
    counts = np.bincount(bins, minlength=len(raw_lengths) * _CHARACTER_CLASSES)
    counts = counts.reshape(-1, _CHARACTER_CLASSES)
    counts[:, ord(" ") % _CHARACTER_CLASSES] -= _count_extra_spaces(lines)
    return counts


def _normalised_lengths(lines: Words) -> np.ndarray:
    """Return each line's length in characters after ``normalise``."""
    return (_raw_lengths(lines) - _count_extra_spaces(lines)).astype(np.int32)


def _packed_character_counts(lines: Words) -> np.ndarray:
    """Pack the low four bits of each ``_character_counts`` bin into a uint64 row per line."""
    counts = _character_counts(lines).astype(np.uint8)
    return (counts[:, ::2] << 4 | counts[:, 1::2] & 15).view(np.uint64)


def _edit_distance_lower_bound(
    lengths: np.ndarray, histograms: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's edit distance. Both inputs have one row per side.

    An edit changes two counts by one, or one count and the length. Counts wrap modulo 16, so the
    smallest possible difference is used.
    """
    left, right = histograms.view(np.uint8)
    diffs = ((left >> 4) - (right >> 4) & 15, left - right & 15)
    delta = np.add(*(np.minimum(diff, 16 - diff) for diff in diffs)).view(np.uint64)
    return (
        sum((delta * _COUNTER_ONES >> 56).view(np.int64).T)
        + abs(lengths[0] - lengths[1])
    ) // 2


def _extract_line_features(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield the location, digest, length, histogram and fingerprints of each line with words.

    The digest hashes the words in order. Within a slice of texts, only the first occurrence of
    each digest is emitted.
    """
    for batch in batches:
        for rows in (batch[chunk] for chunk in iter_slices(batch["text"])):
            split = pc.split_pattern(
                pc.fill_null(rows["text"].cast(pa.binary()), b""), "\n"
            )
            lines = find_words(split.values, NON_ALPHANUMERIC)
            nonempty = np.flatnonzero(np.diff(lines.offsets))
            lines = lines.without_empty_texts()
            hashes = lines.hashes()
            line_offsets = split.offsets.to_numpy()
            indices = np.arange(len(hashes)) - np.repeat(
                lines.offsets[:-1], np.diff(lines.offsets)
            )
            doc_rows = row_numbers(line_offsets)[nonempty]
            digests = row_sums(mix64(hashes + indices.view(np.uint64)), lines.offsets)
            doc_ids = rows["doc_id"].take(doc_rows)
            order = np.lexsort([doc_ids.to_numpy(zero_copy_only=False), digests])
            is_first = np.zeros(len(digests), bool)
            is_first[order[run_offsets(digests[order])[:-1]]] = True
            columns = {
                "doc_id": doc_ids,
                "line": (nonempty - line_offsets[doc_rows]).astype(np.int32),
                "digest": digests.view(np.int64),
                "length": _normalised_lengths(lines),
                "tally": fixed_width_column(_packed_character_counts(lines)),
                "sketch": _fingerprint_column(lines, hashes, blocks),
            }
            columns |= _short_line_features(lines, is_first, blocks)
            yield pa.record_batch(columns).filter(is_first)


def _first_occurrences(texts: DataFrame, blocks: int) -> DataFrame:
    """Materialize the first occurrence of each distinct normalised line, with a ``node`` id."""
    schema = "doc_id bigint, line int, digest bigint, length int"
    schema += ", tally binary, sketch binary, spelling binary, brief string"
    lines = texts.mapInArrow(partial(_extract_line_features, blocks=blocks), schema)
    features = ["length", "tally", "sketch", "spelling", "brief"]
    # A group has at most one row per document, so numeric aggregates find the first without a sort.
    aggs = exprs("min(doc_id) AS doc_id", "min_by(line, doc_id) AS line")
    return materialize_with_row_id(
        lines.groupBy("digest", *features).agg(*aggs).drop("digest"), "node"
    )


def _sketch_bytes(blocks: int) -> int:
    return 8 * math.ceil(blocks / 8)


def _block_values(lines: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's values and node ids: word blocks first, then trigram blocks."""
    for name in ("sketch", "spelling"):
        if len(non_null := lines.select(["node", name]).drop_null()):
            planes = flatten_bytes(non_null[name])[0].reshape(
                len(non_null), BLOCK_BITS // 8, -1
            )
            values = np.dstack(list(planes.swapaxes(0, 1))).view(np.uint32)[:, :, 0]
            yield from (
                (column.copy(), non_null["node"].to_numpy()) for column in values.T
            )


def _split_by_node_base(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(base, lines)`` for each run of consecutive lines whose node ids share a base."""
    for lines in coalesce_batches(batches, _PACKED_LINES):
        bases = lines["node"].to_numpy() & _BASE_MASK
        yield from (
            (bases[start], lines[start:end])
            for start, end in pairwise(run_offsets(bases))
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Split each block's values into ``parts`` partitions, packing many values into each row."""
    for base, lines in _split_by_node_base(batches):
        for slot, (values, nodes) in enumerate(_block_values(lines)):
            keys = np.sort(
                values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
            )
            runs = run_offsets(keys >> 32)
            hot = np.flatnonzero(np.diff(runs) >= 4)
            # Salt hot values: two lines represent the value in its original partition, and the rest
            # still match each other in the salted partition.
            salted = keys[
                concatenate_ranges(runs[hot] + 2, np.diff(runs)[hot] - 2)
            ].astype(np.uint32)
            part = (values % parts).astype(np.min_scalar_type(parts))
            part[salted] = (
                mix64(values[salted] + mix64(nodes[:1].view(np.uint64))) % parts
            )
            order = np.argsort(part, kind="stable")
            offsets = run_offsets(part[order])
            local_ids = nodes.astype(np.uint16)[order]
            yield pa.record_batch(
                {
                    "part": part[order[offsets[:-1]]].astype(np.int32),
                    "slot": np.full(len(offsets) - 1, slot, np.int32),
                    "base": np.full(len(offsets) - 1, base),
                    "bits": binary_column(values[order].view(np.uint8), 4 * offsets),
                    "nodes": binary_column(local_ids.view(np.uint8), 2 * offsets),
                }
            )


def _drop_singleton_values(packed: pa.Table) -> pa.Table:
    """Drop the values that occur only once in a partition's packed rows."""
    bits, offsets = flatten_bytes(packed["bits"].combine_chunks())
    values = bits.view(np.uint32)
    nodes = flatten_bytes(packed["nodes"].combine_chunks())[0]
    keys = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    is_duplicate = np.pad(keys[1:] ^ keys[:-1] < 2**32, 1)
    shared = np.sort(keys[is_duplicate[1:] | is_duplicate[:-1]].astype(np.uint32))
    offsets = np.searchsorted(shared, offsets // 4)
    columns = {
        "slot": packed["slot"],
        "base": packed["base"],
        "bits": binary_column(values[shared].view(np.uint8), 4 * offsets),
        "nodes": binary_column(
            nodes.view(np.uint16)[shared].view(np.uint8), 2 * offsets
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _shared_blocks(lines: DataFrame, count: int) -> DataFrame:
    """Materialize the block values shared by multiple lines, packed by ``slot`` and ``base``.

    Most values are unique to one line. Filtering them in packed form takes a fraction of the space
    that one row per value would.
    """
    pack = partial(_pack_blocks, parts=count // _LINES_PER_PART + 1)
    schema = "slot int, base bigint, bits binary, nodes binary"
    packed = lines.select("node", "sketch", "spelling").mapInArrow(
        pack, f"part int, {schema}"
    )
    return materialize(
        packed.groupBy("slot", "part").applyInArrow(_drop_singleton_values, schema)
    )


def _unpack_members(lines: pa.Table, shared: pa.Table, blocks: int) -> pa.Table:
    """Unpack the ``shared`` blocks for one node base into a row per line and block."""
    bits, offsets = flatten_bytes(shared["bits"].combine_chunks())
    slots = np.repeat(shared["slot"].to_numpy().astype(np.int64), np.diff(offsets) // 4)
    nodes = lines["node"].to_numpy()
    row_by_node = np.zeros(-_BASE_MASK, np.int64)
    row_by_node[nodes & ~_BASE_MASK] = np.arange(len(nodes))
    rows = row_by_node[
        flatten_bytes(shared["nodes"].combine_chunks())[0].view(np.uint16)
    ]
    first_bytes, starts = flatten_bytes(lines["first_bytes"].combine_chunks())
    sketches = first_bytes.reshape(-1, blocks).take(
        (starts[rows] + slots) // blocks, axis=0
    )
    padding = np.zeros((len(rows), _sketch_bytes(blocks) - blocks), np.uint8)
    counts = flatten_bytes(lines["tally"].combine_chunks())[0].reshape(
        -1, _CHARACTER_CLASSES // 2
    )
    bucket_hashes = mix64((slots << 32 | bits.view(np.uint32)).view(np.uint64)) >> 8
    columns = {
        "bucket": (slots // blocks - 1) % (_SPELLINGS + 1) << 56
        | bucket_hashes.view(np.int64),
        "path": lines["length"].to_numpy()[rows].astype(np.int64),
        "sketch": fixed_width_column(
            np.hstack([sketches, padding, counts.take(rows, axis=0)])
        ),
        "node": nodes[rows],
    }
    return pa.table(columns)


def _block_members(lines: DataFrame, blocks: int, packed: bool = False) -> DataFrame:
    """Assign each line to a ``bucket`` for every block value it shares with another line.

    Bucket ids are non-negative, and trigram buckets sort before word buckets. ``path`` is the line
    length. ``sketch`` is the first byte of each block of the matching fingerprint, followed by the
    character histogram. If ``packed``, tasks use ``pack_members`` to emit far fewer rows.
    """
    features = lines.selectExpr(
        f"node & {_BASE_MASK} AS base",
        "node",
        "length",
        "tally",
        f"substr(sketch, 1, {blocks}) || nvl(substr(spelling, 1, {_SPELLINGS * blocks}), X'')"
        " AS first_bytes",
    )
    n_lines = lines.count()
    shared = _shared_blocks(lines, n_lines)
    groups = features.groupBy("base").cogroup(shared.groupBy("base"))
    if not packed:
        schema = "bucket bigint, path bigint, sketch binary, node bigint"
        return groups.applyInArrow(
            lambda rows, values: _unpack_members(rows, values, blocks), schema
        )
    n_members = shared.selectExpr("nvl(sum(length(nodes)) div 2, 0)").first()[0]
    parts = max(n_members // _MEMBERS_PER_PART, shuffle_partitions(lines.sparkSession))

    def pack_group(rows: pa.Table, values: pa.Table) -> pa.Table:
        hot_bucket_threshold = _LARGEST_SCREENED_BUCKET * len(rows) / n_lines
        return pack_members(
            _unpack_members(rows, values, blocks), parts, hot_bucket_threshold
        )

    return groups.applyInArrow(pack_group, PACKED_MEMBERS)


def _deletion_members(lines: DataFrame, tolerance: Fraction, blocks: int) -> DataFrame:
    """Assign each very short line to a ``bucket`` for every deletion variant within ``tolerance``.

    Sketches are zero except for the character histogram, so all members pass the Hamming distance
    filter. Bucket ids are negative because ``connect`` resolves the smallest id when several
    buckets have the same members.
    """
    short_lines = lines.filter(length("brief") <= _MAX_BRIEF_CHARACTERS)
    variants = short_lines.selectExpr(
        "node", "length", "tally", "array(brief) AS rests"
    )
    # Deleting at the position after the last character preserves the original string.
    delete_one = "rest -> transform(sequence(1, length(rest) + 1), at -> overlay(rest, '', at, 1))"
    expanded = F.expr(f"array_distinct(flatten(transform(rests, {delete_one})))")
    for n_edits in range(
        1, min(math.floor(tolerance * _MAX_BRIEF_CHARACTERS), _MAX_DELETIONS) + 1
    ):
        allowed = col("length") >= math.ceil(n_edits / tolerance)
        variants = variants.withColumn(
            "rests", when(allowed, expanded).otherwise(col("rests"))
        )
    return variants.select(
        explode("rests").alias("rest"), "node", "length", "tally"
    ).select(
        F.expr("~(xxhash64(rest) >>> 1) AS bucket"),
        F.expr("bigint(length) AS path"),
        concat(lit(bytes(_sketch_bytes(blocks))), "tally").alias("sketch"),
        "node",
    )


def _line_texts(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the ``content`` of each ``node`` in ``lines``."""
    by_doc = lines.groupBy("doc_id").agg(
        collect_list(struct("node", "line")).alias("wanted")
    )
    joined = even_lookup(texts, materialize(by_doc), "doc_id")
    extract = "all -> transform(wanted, one -> struct(one.node, binary(all[one.line]) AS content))"
    return materialize(
        joined.selectExpr(f"inline(transform(array(split(text, '\\n')), {extract})[0])")
    )


def _edit_similarity_spec(tolerance: Fraction, blocks: int) -> SimilaritySpec:
    def verify(texts: list[str], pairs: np.ndarray) -> np.ndarray:
        limits = np.array(
            [len(t) * tolerance.numerator // tolerance.denominator for t in texts]
        )
        return within_distances(texts, pairs, limits[pairs].max(axis=0))

    def length_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Edit distance is at least the length difference. The 0.5 absorbs rounding error.
        return abs(left - right) < np.maximum(left, right) * float(tolerance) + 0.5

    def histogram_filter(lengths: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        return (
            _edit_distance_lower_bound(lengths, histograms)
            < lengths.max(axis=0) * float(tolerance) + 0.001
        )

    max_distance = MAX_DIFFERING_BITS_PER_BYTE * blocks
    bound = PruningBound(_CHARACTER_CLASSES // 16, histogram_filter)
    return SimilaritySpec(
        max_distance,
        _normalise_all,
        verify,
        batched=True,
        admits=length_filter,
        bound=bound,
    )


def _representative_lines(
    texts: DataFrame, min_similarity: float, blocks: int
) -> DataFrame:
    """Return the ``doc_id`` and ``line`` of the first occurrence in each connected component."""
    tolerance = 1 - Fraction(str(min_similarity))
    spec = _edit_similarity_spec(tolerance, blocks)

    def generate_candidates() -> list[DataFrame]:
        lines = _first_occurrences(texts, blocks)
        packed = _block_members(lines, blocks, packed=True)
        # Range partitioning scans its input twice, and variants cost more to compute than to store.
        variants = materialize(_deletion_members(lines, tolerance, blocks))
        candidates = find_packed_candidates(packed, spec, _LARGEST_SCREENED_BUCKET)
        candidates = candidates.unionByName(
            find_candidates(variants, spec, _LARGEST_SCREENED_BUCKET)
        )
        return [lines.select("node", "doc_id", "line"), candidates.drop("other_path")]

    # The fingerprint table uses the most disk space, so delete it before shuffling the texts.
    nodes, candidates = materialize_all_with_cleanup(
        texts.sparkSession, generate_candidates
    )
    candidate_nodes = even_lookup(
        nodes, materialize(candidates.select("node").distinct()), "node"
    )
    # Distant neighbours rarely match, so defer them until their buckets are resolved.
    likely_match = when(col("distance") <= spec.max_distance // 2, col("other"))
    scored = candidates.withColumns(
        {"closeness": -col("distance"), "other": likely_match}
    )
    components = connect(scored, _line_texts(texts, candidate_nodes), spec)
    groups = even_lookup(nodes, components, "node").groupBy("component")
    representatives = groups.agg(F.min(struct("doc_id", "line")).alias("first")).select(
        "first.*"
    )
    return (
        even_lookup(nodes, components, "node", "anti")
        .drop("node")
        .unionByName(representatives)
    )


def deduplicate_lines(
    documents: DataFrame,
    min_similarity: float = 0.85,
    blocks: int = 16,
    output: str = "lines",
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text``, keeping one line per cluster.

    Texts are split on line feeds. Two candidates are linked if their similarity after normalising,
    ``1 - edit_distance / max_length``, is at least ``min_similarity``. In each connected component,
    the first line by ``doc_id`` and line number is kept verbatim. More ``blocks`` improve recall
    but increase shuffle size. Duplicates with small edits in most words can be missed. The added
    struct column ``output`` holds each document's ``n_lines`` and ``n_removed``.

    Lines without words are always kept and are not counted, so null, empty and blank texts are
    returned unchanged. Texts and lines may have any length. Rows with a null id are dropped, and
    for duplicate ids the row with the greatest text is used. Other columns pass through, except
    that an existing ``output`` column is replaced. Empty input produces an empty result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    if blocks < 2 or blocks % 2:
        raise ValueError("blocks must be a positive, even number")
    documents = deduplicate_by_key(documents)
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    kept_col, lines_col, removed_col = (
        unique_column_name(documents, f"{output}_{name}")
        for name in ("kept", "all", "removed")
    )

    def find_kept_lines() -> DataFrame:
        with temporary_settings(documents.sparkSession, _PLAIN_COLUMNS):
            representatives = _representative_lines(
                texts, min_similarity, blocks
            ).groupBy("doc_id")
        return representatives.agg(sort_array(collect_list("line")).alias(kept_col))

    kept_by_doc = materialize_with_cleanup(documents.sparkSession, find_kept_lines)

    indices = sequence(lit(0), size(lines_col) - 1)
    kept_indices = coalesce(kept_col, array().cast("array<int>"))
    other_indices = array_except(indices, kept_indices)
    temp_columns = {
        lines_col: F.split(coalesce("text", lit("")), "\n"),
        removed_col: F.filter(
            other_indices, lambda i: col(lines_col)[i].rlike(_WORD_CHARACTER)
        ),
    }
    joined = join_lookup(documents, kept_by_doc, "doc_id", "left", even_lookup)
    for name, expr in temp_columns.items():
        joined = with_computed(joined, name, expr)
    remaining = transform(
        array_except(indices, removed_col), lambda i: col(lines_col)[i]
    )
    text = when(size(removed_col) > 0, array_join(remaining, "\n")).otherwise(
        col("text")
    )
    n_lines = size(kept_indices) + size(removed_col)
    counts = struct(n_lines.alias("n_lines"), size(removed_col).alias("n_removed"))
    return joined.withColumns({"text": text, output: counts}).drop(
        kept_col, *temp_columns
    )
