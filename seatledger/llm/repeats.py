"""Group identical pieces of text across a corpus and report the resulting spans.

A corpus produces a piece every few bytes, so one Spark row per piece would be many times the input
size. Instead, each task packs its pieces into one compressed block per bucket, and Spark shuffles
the blocks. Before packing, a map-side combine resolves duplicates within the task and forwards one
copy of each, so even a passage shared by a third of all documents does not skew its bucket.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.arrays import mix64, run_start_mask
from seatledger.llm.frames import Batches, map_batches, shuffle_partitions
from seatledger.llm.spans import SPAN_ROWS_DDL, Spans

# Uncompressed bytes of pieces that a task buffers before flushing. Also the target bucket size.
BUFFER_BYTES = 32 << 20
BUCKETS_PER_TASK = 16
# Maximum number of blocks per buffer. Higher bucket counts use additional shuffle passes, so that
# blocks stay large enough to compress well regardless of corpus size.
MAX_FAN_OUT = 4096

_PARCEL_DDL = "bucket int, places binary, contents binary"


class Pieces(NamedTuple):
    """Pieces of text, each with a document id, start offset and content encoded as 64-bit values."""

    doc_id: np.ndarray
    start: np.ndarray
    content: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Pieces]) -> Pieces:
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def nbytes(self) -> int:
        return sum(column.nbytes for column in self)

    def take(self, indices: np.ndarray) -> Pieces:
        return Pieces(*(column.take(indices, axis=0) for column in self))

    def spans(self, indices: np.ndarray, length) -> Spans:
        """Return spans of the given length that start at the selected pieces."""
        return Spans(
            self.doc_id[indices], self.start[indices], self.start[indices] + length
        )


class RepeatSearch(ABC):
    """Strategy for splitting documents into pieces and reporting spans for pieces that match."""

    @abstractmethod
    def pieces(self, batches: Batches) -> Iterator[Pieces]:
        """Yield the pieces of a task's documents in chunks of bounded size."""

    @abstractmethod
    def keys(self, pieces: Pieces) -> np.ndarray:
        """Hash each piece to a 64-bit partition key, equal for pieces that must be compared."""

    @abstractmethod
    def combine(self, pieces: Pieces) -> tuple[Pieces, Spans]:
        """Reduce any subset of pieces to those still needed and the spans confirmed so far."""

    def finish(self, pieces: Pieces) -> Spans:
        """Return any remaining spans once all of a bucket's pieces have been combined."""
        return Spans.joined([])


def find_repeats(
    docs: DataFrame, search: RepeatSearch, estimated_bytes: float
) -> DataFrame:
    """Run ``search`` on documents with unique ids and return ``doc_id``, ``start``, ``end`` rows.

    ``estimated_bytes`` is the approximate size of all pieces and only sets the number of buckets.
    Each task reads its input in a deterministic order, so a retried task emits identical blocks.
    """
    n_buckets = max(1, math.ceil(estimated_bytes / BUFFER_BYTES))
    n_tasks = max(
        shuffle_partitions(docs.sparkSession), math.ceil(n_buckets / BUCKETS_PER_TASK)
    )
    buckets_per_task = math.ceil(n_buckets / n_tasks)
    n_buckets = n_tasks * buckets_per_task

    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        partition_id = F.floor(F.col("bucket") / buckets_per_task).cast("int")
        return blocks.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            *blocks.columns
        )

    first_stride, *remaining_strides = _pass_strides(n_buckets)
    sorted_docs = docs.filter(F.col("doc_id").isNotNull()).sortWithinPartitions(
        "doc_id"
    )
    blocks = map_batches(
        sorted_docs,
        partial(_partition_documents, search, n_buckets, first_stride),
        _PARCEL_DDL,
    )
    for stride in remaining_strides:
        repartition = partial(_repartition_blocks, search, n_buckets, stride)
        blocks = map_batches(shuffle_by_bucket(blocks), repartition, _PARCEL_DDL)
    return map_batches(
        shuffle_by_bucket(blocks), partial(_reduce_buckets, search), SPAN_ROWS_DDL
    )


def _pass_strides(n_buckets: int) -> list[int]:
    """Return the width of the bucket range that each shuffle pass routes a piece to."""
    n_passes = max(1, math.ceil(math.log(n_buckets, MAX_FAN_OUT)))
    fan_out = math.ceil(n_buckets ** (1 / n_passes))
    return [fan_out**remaining for remaining in reversed(range(n_passes))]


def _partition_documents(
    search: RepeatSearch, n_buckets: int, stride: int, batches: Batches
) -> Batches:
    return _partition_items(search, n_buckets, stride, search.pieces(batches))


def _repartition_blocks(
    search: RepeatSearch, n_buckets: int, stride: int, batches: Batches
) -> Batches:
    return _partition_items(
        search, n_buckets, stride, map(_unpack_block, _iter_blocks(batches))
    )


def _partition_items(
    search: RepeatSearch, n_buckets: int, stride: int, items: Iterable[Pieces | Spans]
) -> Batches:
    """Pack items into blocks, each assigned a bucket in its target range of ``stride`` buckets."""
    for item in _combine_buffered(search, items):
        doc_ids, starts, _ = item
        if not len(doc_ids):
            continue
        # When several buckets are valid, balance the load with a salt derived from the first row.
        salt = int(mix64((doc_ids[:1] + starts[:1]).view(np.uint64))[0])
        if isinstance(item, Spans):
            blocks = [(salt % n_buckets, _pack_numbers(item.merged()), None)]
        else:
            target_buckets = (search.keys(item) % np.uint64(n_buckets)).astype(np.int64)
            range_starts = target_buckets - target_buckets % stride
            blocks = _pack_blocks(
                item,
                range_starts
                + (salt >> 1) % np.minimum(stride, n_buckets - range_starts),
            )
        types = [pa.int32(), pa.binary(), pa.binary()]
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*blocks), types)
        ]
        yield pa.record_batch(columns, ["bucket", "places", "contents"])


def _reduce_buckets(search: RepeatSearch, batches: Batches) -> Batches:
    for _, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        for item in _combine_buffered(search, map(_unpack_block, blocks), hold=True):
            spans = item if isinstance(item, Spans) else search.finish(item)
            yield spans.merged().to_rows()


def _combine_buffered(
    search: RepeatSearch, items: Iterable[Pieces | Spans], hold: bool = False
) -> Iterator[Pieces | Spans]:
    """Combine pieces one buffer at a time.

    With ``hold``, the combined pieces stay buffered and are yielded as a single final item.
    """
    buffer, bytes_added = [], 0
    for item in items:
        if isinstance(item, Spans):
            yield item
            continue
        buffer.append(item)
        bytes_added += item.nbytes
        if bytes_added >= BUFFER_BYTES:
            bytes_added = 0
            yield _combine_in_place(search, buffer)
            if not hold:
                yield buffer.pop()
    if buffer:
        yield _combine_in_place(search, buffer)
        yield buffer.pop()


def _combine_in_place(search: RepeatSearch, buffer: list[Pieces]) -> Spans:
    """Reduce the buffer to the pieces still needed and return the confirmed spans.

    Updating in place avoids keeping a second copy of the pieces in memory.
    """
    buffer[:] = [Pieces.joined(buffer)]
    buffer[0], confirmed_spans = search.combine(buffer[0])
    return confirmed_spans


def _iter_blocks(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _pack_blocks(pieces: Pieces, buckets: np.ndarray) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor(level=3)
    order = np.argsort(buckets, kind="stable")
    for indices in np.split(order, np.flatnonzero(run_start_mask(buckets[order]))[1:]):
        doc_id, start, content = pieces.take(indices)
        yield buckets[indices[0]], _pack_numbers([doc_id, start]), compressor.compress(
            content
        )


def _unpack_block(parcel: tuple) -> Pieces | Spans:
    _, packed_positions, packed_content = parcel
    if packed_content is None:
        return Spans(*_unpack_numbers(packed_positions, 3))
    doc_id, start = _unpack_numbers(packed_positions, 2)
    content = np.frombuffer(zstandard.decompress(packed_content), np.uint64)
    return Pieces(doc_id, start, content.reshape(len(start), -1))


def _pack_numbers(columns: Sequence[np.ndarray]) -> bytes:
    """Delta-encode the ids and byte-shuffle all columns to get long runs of zeros, then compress."""
    table = np.column_stack([np.diff(columns[0], prepend=0), *columns[1:]])
    return zstandard.compress(table.view(np.uint8).T.tobytes(), 1)


def _unpack_numbers(packed: bytes, n_columns: int) -> list[np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        8 * n_columns, -1
    )
    id_deltas, *other_columns = np.ascontiguousarray(byte_planes.T).view(np.int64).T
    return [np.cumsum(id_deltas), *other_columns]
