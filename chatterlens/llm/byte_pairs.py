"""Byte-level BPE encoding and decoding, with a segment tree to choose each merge.

A piece starts as one token per byte. Leaf ``i`` of its tree holds ``rank * width + i`` for the
pair that starts at byte ``i``, and each internal node holds the minimum of its children, so the
root identifies the leftmost pair with the lowest rank. A merge updates three leaves: those of the
two merged tokens and that of the preceding token. A piece of n bytes takes O(n log n) steps.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from chatterlens.functions.columns import ColumnOrName
from chatterlens.llm.arrays import (
    binary_column,
    make_arrow_udf,
    concatenate_lists,
    flatten_bytes,
    flatten_lists,
    list_column,
    offsets_from_lengths,
    concatenate_ranges,
    make_arrow_iterator_udf,
    struct_column,
)
from chatterlens.llm.vocabularies import memoize_by_chunk, read_ranks

# Pre-tokenization pattern that the public byte-level vocabularies use to split text into pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 2**31 - 1
_MERGED = -1
# Pieces that fit a tree of one of these widths are merged in batches, longer ones individually.
_BATCH_WIDTHS = (4, 8, 16, 32, 64, 128, 256)


class BytePairCodec:
    """Encodes and decodes batches of texts using a vocabulary whose ranks are the token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. ``texts`` must be a binary array without nulls."""
        find_pieces = regex.compile(SPLIT_PATTERN).findall
        pieces, counts = [], []
        for text in texts.to_numpy(zero_copy_only=False):
            text_pieces = find_pieces(text.decode(errors="surrogateescape"))
            counts.append(len(text_pieces))
            pieces += [piece.encode(errors="surrogateescape") for piece in text_pieces]
        ids = self._encode_pieces(pa.array(pieces, pa.binary()))
        return concatenate_lists(ids, offsets_from_lengths(counts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        ids, offsets = flatten_lists(id_lists)
        is_known = (ids >= 0) & (ids < len(self._tokens))
        data, token_offsets = flatten_bytes(
            self._tokens.take(pa.array(ids, pa.int32(), mask=~is_known))
        )
        return binary_column(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = self._byte_ids[data]

        # A piece in the vocabulary maps directly to its id, even if merging would give other ids.
        vocab_ids = pc.fill_null(pc.index_in(pieces, self._tokens), -1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[np.repeat(in_vocab, lengths)] = _MERGED
        ids[starts[in_vocab]] = vocab_ids[in_vocab]

        pending = ~in_vocab
        for width in _BATCH_WIDTHS:
            in_batch = pending & (lengths <= width)
            positions = concatenate_ranges(starts[in_batch], lengths[in_batch])
            ids[positions] = self._merge_side_by_side(
                ids[positions], lengths[in_batch], width
            )
            pending &= ~in_batch
        for start, end in zip(starts[pending], offsets[1:][pending]):
            ids[start:end] = self._merge_one(ids[start:end].tolist())

        token_positions = np.flatnonzero(ids != _MERGED)
        return list_column(
            ids[token_positions].astype(np.int32),
            np.searchsorted(token_positions, offsets),
        )

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to one piece, storing each token at the position of its first byte."""
        size = len(ids)
        width = 1 << size.bit_length()
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ids = [*ids, _MERGED]
        tree = [_NO_RANK * width] * (2 * width)

        def update_leaf(pos: int) -> None:
            rank = self._pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_RANK)
            node, min_key = width + pos, rank * width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1

        for pos in range(size):
            update_leaf(pos)
        while tree[1] < _NO_RANK * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = rank, _MERGED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_leaf(pos)
        return ids[:size]

    def _merge_side_by_side(
        self, flat_ids: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Vectorize ``_merge_one`` over short pieces: one tree per row, one merge each per step."""
        rows, columns = np.arange(len(lengths)), np.arange(width + 1)
        valid_mask = columns < lengths[:, None]
        ids = np.full(valid_mask.shape, _MERGED)
        ids[valid_mask] = flat_ids
        prev_pos = np.tile(np.maximum(columns - 1, 0).astype(np.int16), (len(rows), 1))
        next_pos = np.tile((columns + 1).astype(np.int16), (len(rows), 1))

        trees = np.empty((len(rows), 2 * width), np.int64)
        trees[:, width:] = (
            self._ranks_of(ids[:, :-1], ids[:, 1:]) * width + columns[:-1]
        )
        for level in (width >> depth for depth in range(1, width.bit_length())):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.reshape(-1)

        def update_leaves(rows: np.ndarray, pos: np.ndarray) -> None:
            rank = self._ranks_of(ids[rows, pos], ids[rows, next_pos[rows, pos]])
            tree_offset = rows * (2 * width)
            node = width + pos
            min_key = rank * width + pos
            for _ in range(width.bit_length() - 1):
                nodes[tree_offset + node] = min_key
                min_key = np.minimum(min_key, nodes[tree_offset + (node ^ 1)])
                node = node >> 1
            nodes[tree_offset + 1] = min_key

        while len(rows := rows[trees[rows, 1] < _NO_RANK * width]):
            rank, left = np.divmod(trees[rows, 1], width)
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = rank, _MERGED
            next_pos[rows, left], prev_pos[rows, successor] = successor, left
            for pos in (right, left, prev_pos[rows, left]):
                update_leaves(rows, pos)
        return ids[valid_mask]

    @cached_property
    def _pair_index(self) -> tuple[pd.Index, np.ndarray]:
        pairs = pd.Index(np.fromiter(self._pair_ranks, np.int64))
        return pairs, np.array([*self._pair_ranks.values(), _NO_RANK])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pair_index
        return ranks[pairs.get_indexer((left << 32 | right).ravel())].reshape(
            left.shape
        )


def bpe_encode(text: ColumnOrName, ranks_path: str) -> Column:
    """Encode a text column as token ids, using the ranks in a ``.tiktoken`` file.

    Null and empty texts return an empty array. Special token strings are treated as ordinary text.
    Rank ties are broken by merging the leftmost pair first. Texts and pieces may have any length.
    Rows are independent and no other column is read, so duplicate rows get identical ids.
    """
    codec = BytePairCodec(read_ranks(ranks_path))
    return make_arrow_iterator_udf(memoize_by_chunk(codec.encode), "array<int>")(text)


def bpe_decode(token_ids: ColumnOrName, ranks_path: str) -> Column:
    """Decode token ids to bytes. Null arrays, null ids and unknown ids decode to empty bytes."""
    return make_arrow_udf(BytePairCodec(read_ranks(ranks_path)).decode, "binary")(
        token_ids
    )


def round_trip_kernel(ranks_path: str) -> Callable[[pa.Array], pa.Array]:
    """Build a kernel that maps texts to structs of ``token_ids`` and their ``decoded`` bytes."""
    codec = BytePairCodec(read_ranks(ranks_path))
    encode = memoize_by_chunk(codec.encode)

    def kernel(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return struct_column(token_ids=ids, decoded=codec.decode(ids))

    return kernel


def bpe_round_trip(text: ColumnOrName, ranks_path: str) -> Column:
    """Encode and then decode in one worker, returning a struct of ``token_ids`` and ``decoded``."""
    return_type = "struct<token_ids: array<int>, decoded: binary>"
    return make_arrow_iterator_udf(round_trip_kernel(ranks_path), return_type)(text)
