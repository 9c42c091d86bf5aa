"""Levenshtein distance for a single pair of strings or a batch of pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chatterlens.llm.arrays import offsets_from_lengths

_ANCHOR_LENGTH = 24
_SHORT_TEXT_LENGTH = 400
_STRIP = 64
# Pairs longer than this are faster to process individually.
_MAX_BATCHED_LENGTH = 4096
_PAIRS_PER_BATCH = 8192
_CELLS_PER_BATCH = 2_000_000
_BITS_PER_BATCH = 80_000
_COLUMNS_PER_BATCH = 32


def _places(text: str, characters: set[str]) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    masks = (
        np.packbits(codes == ord(character), bitorder="little")
        for character in characters
    )
    return {
        character: int.from_bytes(mask, "little")
        for character, mask in zip(characters, masks)
    }


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    low = 0
    high = min(len(left), len(right)) if left[:1] == right[:1] else 0
    while low < high:
        middle = (low + high + 1) // 2
        if left.startswith(right[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which leaves the edit distance unchanged."""
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _banded_distance(left: str, right: str, limit: int) -> int:
    """Return the edit distance if it is at most ``limit``, otherwise a value above ``limit``.

    Uses Myers' (1999) bit-vector algorithm, restricted in each block of columns to the rows that
    a path within the limit can reach. The diagonal ending in the final cell is non-decreasing.
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = length_diff = len(longer) - len(shorter)
    char_masks = _places(longer, set(shorter))
    width = max(_STRIP, limit // 4)
    # One column of the distance matrix: its top-row score, and bit vectors marking the cells with
    # a vertical delta of +1 (v_pos) or -1 (v_neg).
    top_score = top = v_pos = v_neg = band_mask = 0
    for start in range(0, len(shorter), width):
        if distance > limit:
            break
        block, shift = shorter[start : start + width], max(
            start - (limit - length_diff) // 2 - top, 0
        )
        top_score, top = top_score + _column_delta(v_pos, v_neg, shift), top + shift
        bottom = min(start + len(block) + (limit + length_diff) // 2, len(longer))
        overlap_mask, band_mask = band_mask >> shift, (1 << bottom - top) - 1
        v_pos = v_pos >> shift | band_mask ^ overlap_mask
        v_neg = v_neg >> shift
        block_masks = {
            character: char_masks[character] >> top & band_mask
            for character in set(block)
        }
        for character in block:
            equal = block_masks[character] | v_neg
            diag_zero = ((((equal & v_pos) + v_pos) ^ v_pos) | equal) & band_mask
            h_pos = (v_neg | (diag_zero | v_pos) ^ band_mask) << 1 | 1
            v_pos = (
                (v_pos & diag_zero) << 1 | (diag_zero | h_pos) ^ band_mask
            ) & band_mask
            v_neg = h_pos & diag_zero
        top_score += len(block)
        distance = top_score + _column_delta(
            v_pos, v_neg, start + len(block) + length_diff - top
        )
    return distance


def _column_delta(v_pos: int, v_neg: int, num_rows: int) -> int:
    """Sum the vertical deltas over the first ``num_rows`` rows of a column."""
    mask = (1 << num_rows) - 1
    return (v_pos & mask).bit_count() - (v_neg & mask).bit_count()


def edit_distance(left: str, right: str) -> int:
    """Return the minimum number of insertions, deletions and substitutions between two strings."""
    return _banded_distance(
        left, right, max(len(left), len(right), 4 * _SHORT_TEXT_LENGTH)
    )


def _word_level_upper_bound(left: str, right: str) -> int:
    """Return an upper bound: insert extra words at the first mismatch, then replace whole words."""
    shorter, longer = sorted([left.split(" "), right.split(" ")], key=len)
    start = next(
        (i for i, word in enumerate(shorter) if word != longer[i]), len(shorter)
    )
    end = start + len(longer) - len(shorter)
    insertion_cost = sum(len(word) + 1 for word in longer[start:end])
    aligned = zip(shorter[start:], longer[end:])
    return insertion_cost + sum(max(len(a), len(b)) for a, b in aligned if a != b)


def _upper_bound(left: str, right: str) -> int:
    """Return an upper bound by splitting long strings at shared anchors near their midpoints."""
    if min(len(left), len(right)) <= _SHORT_TEXT_LENGTH or left == right:
        return edit_distance(left, right)
    for left_pos in range(
        len(left) // 2, len(left) // 2 + 8 * _ANCHOR_LENGTH, _ANCHOR_LENGTH
    ):
        right_pos = right.find(
            left[left_pos : left_pos + _ANCHOR_LENGTH],
            max(0, len(right) // 2 - _SHORT_TEXT_LENGTH),
        )
        if right_pos >= 0:
            return _upper_bound(left[:left_pos], right[:right_pos]) + _upper_bound(
                left[left_pos:], right[right_pos:]
            )
    return max(len(left), len(right))


def within_distance(left: str, right: str, limit: int) -> bool:
    """Return whether ``edit_distance`` is at most ``limit``.

    Runs in roughly linear time for long near-duplicates and exits early for unrelated strings.
    """
    if abs(len(left) - len(right)) > limit:
        return False
    if _word_level_upper_bound(left, right) <= limit:
        return True
    if (
        min(len(left), len(right)) > _MAX_BATCHED_LENGTH
        and _upper_bound(left, right) <= limit
    ):
        return True
    return _banded_distance(left, right, limit) <= limit


def _encode_characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return dense 1-based character codes, with a 0 terminating each text, and text offsets."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4") + 1
    offsets = offsets_from_lengths([len(text) + 1 for text in texts])
    code_points[offsets[1:] - 1] = 0
    is_used = np.zeros(code_points.max() + 1, bool)
    is_used[code_points] = True
    return (np.cumsum(is_used) - 1).astype(np.min_scalar_type(is_used.sum()))[
        code_points
    ], offsets


def _character_windows(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one window of character codes per text, zero-padded past the end of the text."""
    rows = windows[np.minimum(starts, ends)]
    rows *= (
        np.arange(rows.shape[1], dtype=np.int32)
        < (ends - starts).astype(np.int32)[:, None]
    )
    return rows


def _slide_bands(
    matches: np.ndarray, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance bands along their diagonals (Hyyrö, 2003), one column per row of ``matches``.

    ``bands`` holds each pair's packed positive vertical deltas, then its negative ones. All pairs
    are packed into one integer, with the last bit of each acting as a separator. Returns the
    updated bands and the increase in each band's top score.
    """
    _, num_pairs, band_bytes = bands.shape
    v_pos, v_neg = (int.from_bytes(bits.tobytes(), "little") for bits in bands)
    top_bits = int.from_bytes((1).to_bytes(band_bytes, "little") * num_pairs, "little")
    band_mask, zero_counts = (top_bits << 8 * band_bytes - 1) - top_bits, 0
    for column in matches:
        equal = int.from_bytes(column.tobytes(), "little") | v_neg
        diag_zero = ((((equal & v_pos) + v_pos) ^ v_pos) | equal) & band_mask
        h_pos = v_neg | (diag_zero | v_pos) ^ band_mask
        diag_shifted = diag_zero >> 1 & band_mask
        v_pos, v_neg = (
            v_pos & diag_zero | (diag_shifted | h_pos) ^ band_mask,
            diag_shifted & h_pos,
        )
        zero_counts += diag_zero & top_bits
    packed = b"".join(
        bits.to_bytes(num_pairs * band_bytes, "little")
        for bits in (v_pos, v_neg, zero_counts)
    )
    updated = np.frombuffer(packed, np.uint8).reshape(3, num_pairs, band_bytes)
    return updated[:2], len(matches) - updated[2, :, 0]


def _within_band(
    codes: np.ndarray, offsets: np.ndarray, pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check (longer, shorter) text pairs against their limits with a vectorized Myers' algorithm.

    Only the band that a path within the limit can reach is computed (Ukkonen, 1985). The diagonal
    ending in the final cell is non-decreasing, so a pair is pruned once it exceeds the limit. Both
    texts are zero-padded past their ends, which does not affect that diagonal. ``codes`` must be
    padded at both ends by the band width plus one block of columns.
    """
    starts = offsets[pairs]
    ends = offsets[pairs + 1] - 1
    length_diff = np.subtract(*(ends - starts))
    # Each band starts this many rows above the matrix, where the first column decreases to zero.
    top_score = (limits - length_diff) // 2
    starts[0] -= top_score
    rows = np.arange((int(limits.max()) + 9) // 8 * 8, dtype=np.int32)
    above_matrix = rows < top_score[:, None]
    target_mask = rows < (top_score + length_diff)[:, None]
    bits = np.packbits(
        [~above_matrix & (rows < rows[-1]), above_matrix, target_mask],
        axis=2,
        bitorder="little",
    )
    bands, target_mask = bits[:2], bits[2]
    windows = sliding_window_view(codes, _COLUMNS_PER_BATCH + len(rows) - 1)
    within_limit = np.zeros(len(limits), bool)
    active = np.arange(len(limits))
    while len(active):
        longer = _character_windows(windows, starts[0, active], ends[0, active])
        shorter = _character_windows(
            windows[:, :_COLUMNS_PER_BATCH], starts[1, active], ends[1, active]
        )
        equal = sliding_window_view(longer, len(rows), axis=1) == shorter[:, :, None]
        matches = np.packbits(equal, bitorder="little").view(f"V{len(rows) // 8}")
        bands, score_delta = _slide_bands(
            matches.reshape(len(active), -1).T.copy(), bands
        )
        top_score[active] += score_delta
        starts += _COLUMNS_PER_BATCH
        pos_count, neg_count = np.bitwise_count(bands & target_mask[active]).sum(
            axis=2, dtype=np.int64
        )
        is_candidate = top_score[active] + pos_count - neg_count <= limits[active]
        is_finished = starts[1, active] >= ends[1, active]
        within_limit[active[is_candidate & is_finished]] = True
        active = active[is_candidate & ~is_finished]
        bands = bands.compress(is_candidate & ~is_finished, axis=1)
    return within_limit


def _strip_pair_affixes(
    texts: Sequence[str], pairs: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Remap pairs with a long common prefix or suffix to appended copies with it stripped."""
    affix_hashes = np.array(
        [(hash(text[:_ANCHOR_LENGTH]), hash(text[-_ANCHOR_LENGTH:])) for text in texts],
        np.int64,
    )
    left, right = affix_hashes.reshape(-1, 2)[pairs]
    to_strip, pairs = np.flatnonzero((left == right).any(axis=1)), pairs.copy()
    stripped = [
        text
        for a, b in pairs[:, to_strip].T.tolist()
        for text in _strip_common_affixes(texts[a], texts[b])
    ]
    pairs[:, to_strip] = len(texts) + np.arange(len(stripped)).reshape(-1, 2).T
    return [*texts, *stripped], pairs


def within_distances(
    texts: Sequence[str], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_distance`` per column of ``pairs``, a 2 x N array of ``texts`` indices."""
    texts, pairs = _strip_pair_affixes(texts, pairs)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))[pairs]
    pairs = np.where(lengths[0] < lengths[1], pairs[::-1], pairs)
    max_lengths = lengths.max(axis=0)
    within_limit = max_lengths <= limits
    is_candidate = ~within_limit & (abs(lengths[0] - lengths[1]) <= limits)
    # Bucket pairs by limit: it sets the band width, and the widest band determines a batch's cost.
    buckets = np.ceil(np.log2(np.maximum(limits, 8)))
    unbatched = np.flatnonzero(
        is_candidate & (max_lengths > _MAX_BATCHED_LENGTH)
    ).tolist()
    is_candidate[unbatched] = False
    for bucket in np.unique(buckets[is_candidate]).tolist():
        pair_indices = np.flatnonzero(is_candidate & (buckets == bucket))
        pair_indices = pair_indices[np.argsort(limits[pair_indices])]
        batch_size = min(
            _PAIRS_PER_BATCH,
            _CELLS_PER_BATCH // max(max_lengths[pair_indices].max(), 1),
        )
        for batch in np.array_split(pair_indices, -(-len(pair_indices) // batch_size)):
            text_indices, local_indices = np.unique(
                pairs[:, batch].ravel(), return_inverse=True
            )
            codes, offsets = _encode_characters(
                [texts[index] for index in text_indices.tolist()]
            )
            width = int(limits[batch].max()) + 9
            padding, step = width + _COLUMNS_PER_BATCH, _BITS_PER_BATCH // width
            codes = np.pad(codes, padding)
            offsets = offsets + padding
            for chunk in (
                slice(start, start + step) for start in range(0, len(batch), step)
            ):
                chunk_pairs = local_indices.reshape(2, -1)[:, chunk]
                chunk_limits = limits[batch[chunk]]
                within_limit[batch[chunk]] = _within_band(
                    codes, offsets, chunk_pairs, chunk_limits
                )
    long_pairs = zip(*pairs[:, unbatched].tolist(), limits[unbatched].tolist())
    within_limit[unbatched] = [
        within_distance(texts[a], texts[b], limit) for a, b, limit in long_pairs
    ]
    return within_limit
