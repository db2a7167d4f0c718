"""Store texts in one contiguous UTF-8 byte array for vectorized splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seatledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    chunk_ranges,
)

# Bytes of text a task processes at a time. This bounds memory usage and fits in the CPU cache.
CHUNK_BYTES = 1 << 19

# Mask n keeps the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.offsets.tolist()
        return (
            self.data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def chunks(self, size: int = CHUNK_BYTES) -> Iterator[Texts]:
        """Yield chunks of about ``size`` bytes in order, without splitting any text."""
        for first, last in chunk_ranges(self.offsets, size):
            offsets = self.offsets[first : last + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lowercased(self) -> Texts:
        """Lowercase ASCII letters, leaving other characters and all offsets unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data | (is_upper.view(np.uint8) * np.uint8(32)), self.offsets)

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(
            (self.data != ord(" ")) & ((self.data - np.uint8(ord("\t"))) > 4)
        )

    def runs(self, mask: np.ndarray) -> Words:
        """Return the contiguous runs of bytes selected by ``mask``, split at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_counts(self, width: int) -> np.ndarray:
        """Count the sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of each ``width``-word window that fits within one text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        blocks = sliding_uint64(self.data)
        sizes = self.sizes
        hashes = mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_idx = np.flatnonzero(sizes > 8)
        if len(long_idx):
            counts = (sizes[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, counts)
            byte_offsets = 8 * concat_ranges(1, counts)
            masks = LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offsets, 8)]
            block_hashes = mix64(
                blocks[self.starts[word_idx] + byte_offsets] & masks
            ) + byte_offsets.astype(np.uint64)
            hashes[long_idx] += np.add.reduceat(
                mix64(block_hashes), lengths_to_offsets(counts)[:-1]
            )
        return mix64(hashes + sizes.astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each window ``hashes[i:i + width]`` by prefix doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield batch slices with about ``size`` bytes of text, each paired with its ``text`` data."""
    for batch in batches:
        row_offset = 0
        for chunk in Texts.of(batch["text"]).chunks(size):
            yield batch.slice(row_offset, len(chunk)), chunk
            row_offset += len(chunk)
