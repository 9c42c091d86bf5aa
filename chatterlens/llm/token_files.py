"""Read and write shards of token ids, bit-packed at the minimum width for the vocabulary.

A dataset is a directory with ``shards/*.bin`` and a Parquet ``manifest`` that lists them in order.
Each shard has the following layout, with all numbers little-endian:

    blocks   one per document: its ids at ``bits`` bits each, least significant bit first,
             zero-padded to a multiple of eight ids
    index    three 64-bit integers per block: doc_id, byte offset, number of ids
    footer   the 8 bytes ``TOKPACK1``, then ``bits`` and the number of blocks as 64-bit integers

Every task attempt writes to a unique file name, and only the attempt that Spark commits is recorded
in the manifest. Orphaned files from lost executors are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatterlens.functions.columns import ColumnOrName
from chatterlens.llm.arrays import (
    SLICE_SIZE,
    binary_column,
    flatten_bytes,
    flatten_lists,
    list_column,
    offsets_from_lengths,
    run_offsets,
    make_arrow_iterator_udf,
    struct_column,
)
from chatterlens.llm.spans import coverage_mask
from chatterlens.operators.ordering import RunningAggregate, running_overall
from chatterlens.session import shuffle_partitions
from chatterlens.sources.files import qualify_path, make_folder

_MAGIC = b"TOKPACK1"
_FOOTER = "<8sqq"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
_SHARD_FIELDS = "file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"
# A group of eight ids is byte-aligned at any bit width, so ids are packed and unpacked in groups.
_IDS_PER_GROUP = 8


def bits_per_id(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def _overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield each id slot in a group, each byte it overlaps, and that byte's relative bit offset."""
    for slot in range(_IDS_PER_GROUP):
        for byte in range(slot * bits // 8, (slot * bits + bits + 7) // 8):
            yield slot, byte, 8 * byte - slot * bits


def pack_blocks(id_lists: pa.Array, bits: int) -> pa.Array:
    """Bit-pack each list of ids into a block, zero-padded to a multiple of eight ids."""
    ids, offsets = flatten_lists(id_lists)
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"a token id is null or does not fit in {bits} bits")
    counts = np.diff(offsets)
    group_offsets = offsets_from_lengths(-(-counts // _IDS_PER_GROUP))
    starts = _IDS_PER_GROUP * group_offsets[:-1]
    groups = np.zeros((group_offsets[-1], _IDS_PER_GROUP), np.uint32)
    groups.reshape(-1)[coverage_mask(starts, starts + counts, groups.size)] = ids
    ids_by_slot = np.ascontiguousarray(groups.T)
    packed = np.zeros((bits, len(groups)), np.uint8)
    for slot, byte, shift in _overlaps(bits):
        shifted = (
            ids_by_slot[slot] >> shift if shift >= 0 else ids_by_slot[slot] << -shift
        )
        packed[byte] |= shifted.astype(np.uint8)
    return binary_column(packed.T.ravel(), bits * group_offsets)


def unpack_groups(data: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of bit-packed ids, including any zero padding."""
    packed = (
        np.frombuffer(data, np.uint8).reshape(-1, bits).T.astype(np.uint32, order="C")
    )
    ids_by_slot = np.zeros((_IDS_PER_GROUP, packed.shape[1]), np.uint32)
    for slot, byte, shift in _overlaps(bits):
        ids_by_slot[slot] |= (
            packed[byte] << shift if shift >= 0 else packed[byte] >> -shift
        )
    ids_by_slot &= (1 << bits) - 1
    return ids_by_slot.T.ravel().view(np.int32)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(path.removeprefix("file:").replace("s3a://", "s3://", 1))


class TokenShard:
    """Random-access reader for a shard at an absolute path or URI. Needs no Spark session."""

    def __init__(self, path: str) -> None:
        fs, fs_path = _resolve_filesystem(path)
        self._file = fs.open_input_file(fs_path)
        footer_offset = max(0, self._file.size() - _FOOTER_SIZE)
        footer = self._file.read_at(_FOOTER_SIZE, footer_offset)
        if not footer.startswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{path} is not a complete token shard")
        _, self.bits, n_blocks = struct.unpack(_FOOTER, footer)
        size = n_blocks * _INDEX_ENTRY.itemsize
        self.index = np.frombuffer(
            self._file.read_at(size, footer_offset - size), _INDEX_ENTRY
        )

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def tokens(
        self, doc_id: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a slice of a document's ids, reading only the packed groups that contain it."""
        block_index = np.searchsorted(self.index["doc_id"], doc_id)
        if (
            block_index == len(self.index)
            or self.index["doc_id"][block_index] != doc_id
        ):
            raise KeyError(doc_id)
        _, offset, n_tokens = self.index[block_index].tolist()
        token_range = range(n_tokens)[start:stop]
        first_group, n_skipped = divmod(token_range.start, _IDS_PER_GROUP)
        n_groups = -(-(n_skipped + len(token_range)) // _IDS_PER_GROUP)
        data = self._file.read_at(
            n_groups * self.bits, offset + first_group * self.bits
        )
        return unpack_groups(data, self.bits)[n_skipped : n_skipped + len(token_range)]

    def blocks(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and list offsets of blocks ``[start, stop)`` using a single read."""
        counts = self.index["n_tokens"][start:stop]
        group_offsets = offsets_from_lengths(-(-counts // _IDS_PER_GROUP))
        data = self._file.read_at(
            group_offsets[-1] * self.bits, self.index["offset"][start]
        )
        ids = unpack_groups(data, self.bits)
        starts = _IDS_PER_GROUP * group_offsets[:-1]
        return ids[
            coverage_mask(starts, starts + counts, len(ids))
        ], offsets_from_lengths(counts)


def _range_partition_by_id(
    blocks: DataFrame, doc_ids: DataFrame, shards: int
) -> DataFrame:
    """Range-partition blocks by ``doc_id`` and sort within each partition.

    Bounds are computed from the ids alone, because Spark's built-in range partitioning would
    tokenize every document twice.
    """
    quantiles = [shard / shards for shard in range(1, shards)] or [0.0]
    bounds = sorted(set(doc_ids.approxQuantile("doc_id", quantiles, 0.1 / shards))) or [
        0.0
    ]
    bucketizer = Bucketizer(
        splits=[-np.inf, *bounds, np.inf], inputCol="doc_id", outputCol="shard"
    )
    partitioned = bucketizer.transform(blocks).repartitionById(
        shards, col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions("doc_id", "n_tokens", "block").drop("shard")


def _write_shard(batches: Iterator[pa.RecordBatch], path: str, bits: int) -> np.ndarray:
    """Stream blocks into a new file and return its index."""
    fs, fs_path = _resolve_filesystem(path)
    entries = []
    with fs.open_output_stream(fs_path) as shard:
        for batch in batches:
            data, offsets = flatten_bytes(batch["block"])
            fields = [batch["doc_id"], shard.tell() + offsets[:-1], batch["n_tokens"]]
            entries.append(np.rec.fromarrays(fields, dtype=_INDEX_ENTRY))
            shard.write(data)
        index = np.concatenate(entries)
        shard.write(index.tobytes() + struct.pack(_FOOTER, _MAGIC, bits, len(index)))
    return index


def write_token_files(
    documents: DataFrame,
    token_ids: ColumnOrName,
    vocabulary_size: int,
    dataset_dir: str,
    shards: int | None = None,
) -> None:
    """Write each row's ``token_ids`` to a new dataset, in ascending order of ``doc_id``.

    Ids are packed before the only shuffle. At most ``shards`` files are written, by default one per
    shuffle partition. ``dataset_dir`` must be on a shared filesystem accessible to Spark and Arrow.

    Rows with a null ``doc_id`` are dropped. Rows with duplicate ids are all written, ordered by
    token count and then by packed bytes. A null array is written as an empty document, and an empty
    input gives an empty dataset. Documents may have any length. Other columns are ignored.
    """
    spark = documents.sparkSession
    bits = bits_per_id(vocabulary_size)
    shard_dir = qualify_path(spark, f"{dataset_dir}/shards")

    def pack_ids(id_lists: pa.Array) -> pa.Array:
        counts = np.diff(flatten_lists(id_lists)[1])
        return struct_column(n_tokens=counts, block=pack_blocks(id_lists, bits))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"{first_batch['doc_id'][0].as_py():020}-{uuid.uuid4().hex}.bin"
        index = _write_shard(
            chain([first_batch], batches), f"{shard_dir}/{file_name}", bits
        )
        ids = index["doc_id"]
        n_tokens = index["n_tokens"].sum()
        entry = dict(
            file=file_name, first_doc_id=ids[0], last_doc_id=ids[-1], n_tokens=n_tokens
        )
        yield pa.RecordBatch.from_pylist([entry])

    valid_docs = documents.filter("doc_id IS NOT NULL")
    packed = make_arrow_iterator_udf(
        pack_ids, "struct<n_tokens: bigint, block: binary>"
    )(token_ids)
    blocks = valid_docs.select(col("doc_id").cast("bigint"), packed.alias("packed"))
    ordered = _range_partition_by_id(
        blocks.select("doc_id", "packed.*"),
        valid_docs.select("doc_id"),
        shards or shuffle_partitions(spark),
    )
    make_folder(spark, shard_dir)
    ordered.mapInArrow(write_partition, _SHARD_FIELDS).write.parquet(
        f"{dataset_dir}/manifest"
    )


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each shard's ``file``, doc id range, ``n_tokens`` and global token offset ``start``."""
    shards = spark.read.schema(_SHARD_FIELDS).parquet(f"{dataset_dir}/manifest")
    return running_overall(
        shards, ["first_doc_id"], start=RunningAggregate("sum", "n_tokens")
    )


def read_token_files(
    spark: SparkSession, dataset_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` is an array, or a buffer of little-endian uint32 values if ``as_bytes`` is set.
    """
    shard_dir = qualify_path(spark, f"{dataset_dir}/shards")

    def build_id_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if as_bytes:
            return binary_column(ids.astype("<u4").view(np.uint8), 4 * offsets)
        return list_column(ids, offsets)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{shard_dir}/{entry['file']}") as shard:
                token_offsets = offsets_from_lengths(shard.index["n_tokens"])[:-1]
                for start, stop in pairwise(run_offsets(token_offsets // SLICE_SIZE)):
                    ids, offsets = shard.blocks(start, stop)
                    columns = {
                        "doc_id": shard.index["doc_id"][start:stop],
                        "start": entry["start"] + token_offsets[start:stop],
                        "token_ids": build_id_column(ids, offsets),
                    }
                    yield pa.record_batch(columns)

    shards = read_manifest(spark, dataset_dir).select("file", "start")
    id_type = "binary" if as_bytes else "array<int>"
    return shards.mapInArrow(
        read_shards, f"doc_id bigint, start bigint, token_ids {id_type}"
    )
