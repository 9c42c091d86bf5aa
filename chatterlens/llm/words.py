"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from chatterlens.llm.arrays import binary_column, flatten_bytes, mix64, true_runs

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_LONGEST_VECTORISED_WORD = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets`` groups the words by text, and ``text_starts`` is each text's offset in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_column(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def without_empty_texts(self) -> Words:
        """Return the same words, dropping texts that contain none."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        offsets = np.append(self.offsets[non_empty], len(self.starts))
        return Words(
            self.data, self.starts, self.ends, offsets, self.text_starts[non_empty]
        )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Eight padding bytes must follow the last range."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        mix64(blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view("u8")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONGEST_VECTORISED_WORD, 8):
        remaining = lengths[pending] - offset
        next_block = (
            blocks[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def folding_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def find_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on ``separators`` and lowercase A-Z. Null texts have no words."""
    data, offsets = flatten_bytes(texts)
    # Append a space to each text so words never span texts, and pad to allow 8-byte reads.
    padded = np.insert(data, offsets[1:], _SPACE).tobytes() + b" " * 8
    normalized = np.frombuffer(padded.translate(folding_table(separators)), np.uint8)
    starts, ends = map(np.ascontiguousarray, true_runs(normalized != _SPACE))
    text_starts = offsets + np.arange(len(offsets))
    return Words(
        normalized, starts, ends, np.searchsorted(starts, text_starts), text_starts[:-1]
    )
