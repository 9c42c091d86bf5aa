"""Apply a Hugging Face ``tokenizers`` tokenizer to a column of documents."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from chatterlens.functions.columns import ColumnOrName
from chatterlens.llm.arrays import (
    binary_column,
    flatten_bytes,
    flatten_lists,
    list_column,
    make_arrow_iterator_udf,
)
from chatterlens.llm.vocabularies import memoize_by_chunk

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))


def _pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text, returning the pieces passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer
        else [text]
    )


def _word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a function that encodes one short string as token ids.

    Normalization and pre-tokenization cost several times as much as the model itself. When they
    reduce to a per-character mapping, words take a fast path: apply a translation table and call
    the model directly.
    """
    letters = "".join(
        x for x in _LATIN_LETTERS if len(_pre_tokens(tokenizer, f"a{x}a")) == 1
    )
    char_map = {ord(x): "".join(_pre_tokens(tokenizer, x)) for x in f" \n{letters}"}
    probes = [
        prefix + word for prefix in ("", " ", "\n") for word in (letters, letters[::-1])
    ]
    added = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_per_char = all(
        _pre_tokens(tokenizer, word) == [word.translate(char_map)] for word in probes
    )
    use_fast_path = is_per_char and not any(map(str.isalpha, added))
    is_word = re.compile(f"[ \n]?[{letters}]+" if use_fast_path else "(?!)").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if is_word(text):
            return [token.id for token in tokenize(text.translate(char_map))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


class DocumentTokenizer:
    """Wraps a ``tokenizers`` JSON file as a Spark UDF that appends ``end_id`` to each document.

    With ``splits_words``, each distinct word is tokenized only once per task. This is exact for
    tokenizers that pre-tokenize on whitespace and between words and punctuation, as common
    BPE tokenizers do. Disable it for any other tokenizer.
    """

    def __init__(self, path: str, end_id: int, splits_words: bool = True) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._splits_words = splits_words
        ids = Tokenizer.from_str(self._definition).get_vocab().values()
        self.vocabulary_size = max(end_id, *ids) + 1

    def __call__(self, text: ColumnOrName) -> Column:
        """Encode the full text, adding no special token but ``end_id``. Null counts as empty."""
        encode = memoize_by_chunk(self._encode) if self._splits_words else self._encode

        def tokenize_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = flatten_lists(encode(binary_column(*flatten_bytes(texts))))
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            return list_column(terminated_ids, offsets + np.arange(len(offsets)))

        return make_arrow_iterator_udf(tokenize_batch, "array<int>")(text)

    @cached_property
    def _encode_one(self) -> Callable[[str], list[int]]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _word_encoder(tokenizer)

    def _encode(self, texts: pa.Array) -> pa.Array:
        encode, ids, offsets = self._encode_one, [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            ids += encode(text.decode(errors="replace"))
            offsets.append(len(ids))
        return list_column(np.array(ids, np.int32), np.array(offsets))
