"""Packed token IDs round-trip exactly and in order, for both full and sliced reads."""

from __future__ import annotations

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chatterlens.llm.token_files import (
    TokenShard,
    bits_per_id,
    pack_blocks,
    read_manifest,
    read_token_files,
    unpack_groups,
    write_token_files,
)
from chatterlens.llm.tokenizing import DocumentTokenizer
from chatterlens.llm.vocabularies import WORD_TOKENIZER, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    with_conflicting_columns,
)

TOKEN_IDS_SCHEMA = "doc_id bigint, ids array<int>"


def test_bits_per_id_is_minimum_width_for_vocab_size():
    vocab_sizes = [1, 2, 3, 32_000, 65_536, 65_537]
    assert [bits_per_id(size) for size in vocab_sizes] == [1, 1, 2, 15, 16, 17]


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 15, 16, 17, 24, 31])
def test_pack_blocks_encodes_ids_as_little_endian_integer(bits):
    rng = random.Random(bits)
    id_lists = [
        [rng.getrandbits(bits) for _ in range(count)] for count in (0, 1, 7, 8, 9, 100)
    ]
    for ids, block in zip(id_lists, pack_blocks(pa.array(id_lists), bits).to_pylist()):
        packed = sum(value << index * bits for index, value in enumerate(ids))
        assert block == packed.to_bytes(-(-len(ids) // 8) * bits, "little")
        assert unpack_groups(block, bits)[: len(ids)].tolist() == ids


@pytest.mark.parametrize("ids", [[8], [-1], [1, None]])
def test_pack_blocks_rejects_out_of_range_or_null_ids(ids):
    with pytest.raises(ValueError, match="3 bits"):
        pack_blocks(pa.array([ids]), 3)


@pytest.mark.parametrize(
    "name, splits_words",
    [(WORD_TOKENIZER, True), (WORD_TOKENIZER, False), ("byte_bpe_50k.json", True)],
)
def test_document_tokenizer_matches_tokenizers_library(spark, name, splits_words):
    rng = random.Random(9)
    noise = ["".join(rng.choices("aB's1 .,\n ́é<|>", k=30)) for _ in range(300)]
    latin_chars = "".join(map(chr, range(0x41, 0x250)))
    texts = [*EDGE_CASE_TEXTS, *noise, random_text(rng, 30_000, latin_chars)]
    tokenizer = DocumentTokenizer(tokenizer_file(name), 1, splits_words)
    actual = [
        row[0] for row in documents(spark, texts).select(tokenizer("text")).collect()
    ]
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    assert actual == [
        encode(text or "", add_special_tokens=False).ids + [1] for text in texts
    ]


def test_dataset_round_trips_in_doc_id_order_and_supports_slicing(spark, tmp_path):
    rng = random.Random(10)
    doc_ids = rng.sample(range(-(2**62), 2**62, 3), 60)
    rows = [
        (doc_id, rng.choices(range(2_000), k=rng.randint(0, 40))) for doc_id in doc_ids
    ]
    long_doc = rng.choices(range(2_000), k=300_000)
    rows += [(5, long_doc), (7, [3, 4]), (7, [3, 4]), (7, [9]), (8, None), (None, [1])]
    df = with_conflicting_columns(
        make_df(spark, rows, TOKEN_IDS_SCHEMA), "block", "shard", "packed"
    )
    write_token_files(df, "ids", 2_000, str(tmp_path), shards=4)
    # Simulate a partial shard left by a failed task. It is not listed in the manifest.
    (tmp_path / "shards" / "0-torn.bin").write_bytes(b"torn")

    docs = [(doc_id, tokens or []) for doc_id, tokens in rows[:-1]]
    docs.sort(key=lambda row: (row[0], len(row[1])))
    offsets = accumulate((len(tokens) for _, tokens in docs), initial=0)
    expected = [
        (doc_id, offset, tokens) for (doc_id, tokens), offset in zip(docs, offsets)
    ]
    assert (
        sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == expected
    )

    manifest = read_manifest(spark, str(tmp_path)).collect()
    assert len(manifest) == 4
    (entry,) = (row for row in manifest if row.first_doc_id <= 5 <= row.last_doc_id)
    with TokenShard(str(tmp_path / "shards" / entry.file)) as shard:
        assert shard.bits == 11
        for start, stop in [
            (0, 1),
            (7, 9),
            (123_457, 123_500),
            (299_990, None),
            (9, 9),
        ]:
            assert shard.tokens(5, start, stop).tolist() == long_doc[start:stop]
        with pytest.raises(KeyError):
            shard.tokens(6)
    with pytest.raises(ValueError, match="not a complete token shard"):
        TokenShard(str(tmp_path / "shards" / "0-torn.bin"))


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(make_df(spark, [], TOKEN_IDS_SCHEMA), "ids", 10, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
