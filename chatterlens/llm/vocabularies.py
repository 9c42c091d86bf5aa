"""Load public tokenizer files and split texts into chunks that can be tokenized independently."""

from __future__ import annotations

import base64
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from chatterlens.llm.arrays import binary_column, concatenate_lists, flatten_bytes
from chatterlens.llm.memo import MemoizedKernel
from chatterlens.llm.words import WHITE_SPACE

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level vocabulary from a file with a base64 token and its rank on each line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def _is_one_of(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks; return the chunks and each text's chunk offsets.

    Texts are split before the last whitespace character preceding a word, and between a letter or
    digit and a full stop or comma. No token of a word-splitting tokenizer spans such a boundary.
    """
    data, offsets = flatten_bytes(texts)
    left = data[:-1].tobytes()
    right = data[1:].tobytes()
    split = np.zeros(len(data) + 1, bool)
    split[:-2] = _is_one_of(left, WHITE_SPACE) & ~_is_one_of(
        right, WHITE_SPACE + _WIDE_SPACE_LEADS
    )
    # Don't treat a text's trailing whitespace as preceding the next text's first word.
    split[offsets - 1] = False
    split[1:-1] |= _is_one_of(left, _ALPHANUMERIC) & _is_one_of(right, b".,")
    split[offsets] = True
    boundaries = np.flatnonzero(split)
    return binary_column(data, boundaries), np.searchsorted(boundaries, offsets)


def memoize_by_chunk(
    encode: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Memoize a kernel that maps texts to token ids, so it encodes each distinct chunk once."""
    cached_encode = MemoizedKernel(encode)

    def encode_texts(texts: pa.Array) -> pa.Array:
        chunks, offsets = split_into_chunks(texts)
        return concatenate_lists(cached_encode(chunks), offsets)

    return encode_texts
