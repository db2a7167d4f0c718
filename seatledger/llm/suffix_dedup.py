"""Deduplicate byte sequences across documents using a partial suffix sort.

A full suffix array sorts entire suffixes, but finding duplicates of length ``min_bytes`` only
requires sorting to that depth. Most-significant-digit radix passes split the suffixes into
progressively smaller groups, and the groups left at that depth are exactly the duplicate windows.

The leading digit, used as the Spark partition key, is a window's *anchor* (its minimizer): the
16-byte substring with the lowest hash. Equal windows share an anchor. Adjacent windows usually do
too, so they are shuffled as one text segment instead of one copy each. Hashes are only used for
partitioning; equality is checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm import repeats
from seatledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    duplicate_run_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    chunk_ranges,
    segment_sums,
)
from seatledger.llm.frames import (
    Batches,
    Workspace,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    total_text_bytes,
)
from seatledger.llm.repeats import Pieces, RepeatSearch, find_repeats
from seatledger.llm.spans import SPANS_TYPE, Spans, join_span_bounds
from seatledger.llm.texts import LOW_BYTE_MASKS, Texts, text_chunks

ANCHOR_BYTES = 16
# The fraction of documents sampled to detect hot anchors (too frequent for one bucket), and the
# maximum number of hot anchors sent to tasks. Both affect only data skew, not the result.
HOT_SAMPLE = 0.01
MAX_HOT_ANCHORS = 1_000_000

_NO_ANCHOR = 255
_STEP = 1 << 16


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``removed`` (the merged byte spans)
    and ``kept`` (the remaining bytes; binary, since a span may split a multibyte character).
    Matches are found in the original input and never cross document boundaries. Duplicates within
    a single document are retained.

    Null text is treated as empty. Rows are deduplicated by id, keeping the maximum text. Rows with
    a null id are excluded from matching and returned intact. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = deduplicate_by_id(select_id_and_text(docs))
    search = _SuffixSearch(min_bytes, _find_hot_anchors(docs, _SuffixSearch(min_bytes)))
    duplicate_spans = find_repeats(
        docs, search, total_text_bytes(docs) * search.expansion
    )
    joined_df = join_span_bounds(
        docs, Workspace(docs.sparkSession).store(duplicate_spans), "left"
    )
    ddl = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return map_batches(joined_df, _remove_byte_spans, ddl)


def group_equal_suffixes(
    uint64s: np.ndarray, suffixes: np.ndarray, leading_keys: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group duplicate suffixes by radix sorting on ``leading_keys`` and the first ``depth`` bytes.

    ``suffixes`` are positions in ``uint64s``, the ``sliding_uint64`` view of the text. Returns the
    indices of the non-unique suffixes, ordered by group, and a mask of the first in each group.
    Suffixes are dropped as soon as they are unique, and each pass sorts only the groups it splits.
    """
    indices = np.argsort(leading_keys)
    is_first = run_start_mask(leading_keys[indices])
    sorted_depth = 0
    while True:
        is_duplicate = duplicate_run_mask(is_first)
        indices = indices[is_duplicate]
        is_first = is_first[is_duplicate]
        if sorted_depth == depth or not len(indices):
            return indices, is_first
        group_ids = np.cumsum(is_first)
        width = min(depth - sorted_depth, (64 - int(group_ids[-1]).bit_length()) // 8)
        digits = uint64s[suffixes[indices] + sorted_depth].byteswap() >> np.uint64(
            64 - 8 * width
        )
        keys = (group_ids.view(np.uint64) << np.uint64(8 * width)) | digits
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_first]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        order = unsorted_idx[np.argsort(keys[unsorted_idx])]
        indices[unsorted_idx], keys[unsorted_idx] = indices[order], keys[order]
        is_first = run_start_mask(keys)
        sorted_depth = sorted_depth + width


class _SuffixSearch(RepeatSearch):
    """Find duplicate byte windows. Each piece is a segment of consecutive windows with one anchor.

    A segment's content is its zero-padded text, followed by one byte for the window count and one
    for the anchor offset. Windows with a hot anchor are shuffled individually, keyed by their full
    content.
    """

    def __init__(self, depth: int, hot_anchors: np.ndarray | None = None):
        self.depth = depth
        self.hot_anchors = (
            np.zeros(0, np.uint64) if hot_anchors is None else hot_anchors
        )
        self.anchor_bytes = min(ANCHOR_BYTES, depth)
        self.choices = min(depth - self.anchor_bytes + 1, _NO_ANCHOR)
        self.width = -(-(depth + self.choices + 1) // 8) * 8
        self.expansion = (self.width + 16) * 2 / (self.choices + 1)

    def pieces(self, batches: Batches) -> Iterator[Pieces]:
        for rows, texts in text_chunks(batches):
            doc_ids = rows["doc_id"].to_numpy()
            padded = np.concatenate(
                [texts.data, np.zeros(self.width + ANCHOR_BYTES, np.uint8)]
            )
            uint64s = sliding_uint64(padded)
            ends = texts.offsets[1:] - self.depth + 1
            for low in range(0, len(texts.data) - self.depth + 1, _STEP):
                high = min(low + _STEP, len(texts.data) - self.depth + 1)
                anchors = low + self._anchors(uint64s[low : high + self.choices + 7])
                is_first = run_start_mask(anchors)
                is_first[
                    texts.offsets[(texts.offsets >= low) & (texts.offsets < high)] - low
                ] = True
                starts = low + np.flatnonzero(is_first)
                row_idx = np.searchsorted(texts.offsets, starts, "right") - 1
                counts = np.minimum(np.r_[starts[1:], high], ends[row_idx]) - starts
                starts, row_idx, counts = (
                    array[counts > 0] for array in (starts, row_idx, counts)
                )
                content = self._segments(
                    padded, starts, counts, anchors[starts - low] - starts
                )
                yield Pieces(doc_ids[row_idx], starts - texts.offsets[row_idx], content)

    def keys(self, pieces: Pieces) -> np.ndarray:
        offsets = _anchor_offsets(pieces)
        is_unanchored = offsets == _NO_ANCHOR
        uint64s = _content_as_uint64(pieces)
        positions = np.arange(len(offsets)) * self.width + np.where(
            is_unanchored, 0, offsets
        )
        keys = mix64(
            self._anchor_hashes(uint64s[positions], uint64s[positions + self._tail])
        )
        keys[is_unanchored] = _content_hashes(pieces.content[is_unanchored])
        return keys

    def combine(self, pieces: Pieces) -> tuple[Pieces, Spans]:
        """Keep each segment's copies in its earliest document and mark the rest for removal."""
        rows = np.arange(len(pieces.start))
        leading_keys = _content_hashes(pieces.content)
        indices, is_first = group_equal_suffixes(
            _content_as_uint64(pieces), rows * self.width, leading_keys, self.width
        )
        dup_idx = indices[_occurs_in_earlier_document(pieces.doc_id[indices], is_first)]
        removed = pieces.spans(
            dup_idx, _window_counts(pieces)[dup_idx] + self.depth - 1
        )
        return self._split_hot(pieces.take(np.delete(rows, dup_idx))), removed

    def finish(self, pieces: Pieces) -> Spans:
        """Find duplicate windows by suffix sorting segments that share an anchor, in chunks."""
        keys = self.keys(pieces)
        order = np.argsort(keys)
        order = order[duplicate_run_mask(run_start_mask(keys[order]))]
        offsets = np.r_[np.flatnonzero(run_start_mask(keys[order])), len(order)]
        duplicate_spans = []
        for start, end in chunk_ranges(offsets, 2 * _STEP // self.choices):
            chunk_idx = order[offsets[start] : offsets[end]]
            duplicate_spans.append(
                self._repeated_windows(pieces.take(chunk_idx), keys[chunk_idx])
            )
        return Spans.joined(duplicate_spans)

    def _repeated_windows(self, pieces: Pieces, keys: np.ndarray) -> Spans:
        segment_idx, offsets = _window_positions(pieces)
        leading_keys = keys[segment_idx] + (
            _anchor_offsets(pieces)[segment_idx] - offsets
        ).view(np.uint64)
        suffixes = segment_idx * self.width + offsets
        indices, is_first = group_equal_suffixes(
            _content_as_uint64(pieces), suffixes, leading_keys, self.depth
        )
        dup_idx = np.sort(
            indices[
                _occurs_in_earlier_document(
                    pieces.doc_id[segment_idx[indices]], is_first
                )
            ]
        )
        run_starts = np.flatnonzero(
            run_start_mask(suffixes[dup_idx] - np.arange(len(dup_idx)))
        )
        lengths = np.diff(np.r_[run_starts, len(dup_idx)]) + self.depth - 1
        segment_idx = segment_idx[dup_idx[run_starts]]
        offsets = offsets[dup_idx[run_starts]]
        starts = pieces.start[segment_idx] + offsets
        return Spans(pieces.doc_id[segment_idx], starts, starts + lengths)

    def _split_hot(self, pieces: Pieces) -> Pieces:
        if not len(self.hot_anchors):
            return pieces
        is_hot = np.isin(self.keys(pieces), self.hot_anchors)
        hot = pieces.take(np.flatnonzero(is_hot))
        segment_idx, offsets = _window_positions(hot)
        data = np.concatenate(
            [hot.content.view(np.uint8).ravel(), np.zeros(self.width, np.uint8)]
        )
        starts = segment_idx * self.width + offsets
        content = self._segments(data, starts, np.ones_like(starts), _NO_ANCHOR)
        single_windows = Pieces(
            hot.doc_id[segment_idx], hot.start[segment_idx] + offsets, content
        )
        return Pieces.joined([pieces.take(np.flatnonzero(~is_hot)), single_windows])

    def _segments(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchor_offsets
    ):
        lengths = np.arange(self.choices + 1) + self.depth - 1
        masks = (np.arange(self.width) < lengths[:, None]) * np.uint8(255)
        rows = sliding_window_view(data, self.width)[starts] & masks.take(
            counts, axis=0
        )
        rows[:, -2], rows[:, -1] = counts, anchor_offsets
        return rows.view(np.uint64)

    def _anchors(self, uint64s: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, breaking ties by the leftmost position."""
        count = len(uint64s) - 8
        uint64s = np.ascontiguousarray(uint64s)
        ranks = self._anchor_hashes(
            uint64s[:count], uint64s[self._tail : self._tail + count]
        )
        ranks = (ranks & ~LOW_BYTE_MASKS[4]) | np.arange(count, dtype=np.uint64)
        n_covered = 1
        while n_covered < self.choices:
            step = min(n_covered, self.choices - n_covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered = n_covered + step
        return (ranks & LOW_BYTE_MASKS[4]).view(np.int64)

    @property
    def _tail(self) -> int:
        """The offset of an anchor's last eight bytes."""
        return max(self.anchor_bytes - 8, 0)

    def _anchor_hashes(
        self, head_bytes: np.ndarray, tail_bytes: np.ndarray
    ) -> np.ndarray:
        mask = LOW_BYTE_MASKS[min(self.anchor_bytes, 8)]
        return (mix64(head_bytes & mask) + (tail_bytes & mask)) * GOLDEN_RATIO_64


def _content_as_uint64(pieces: Pieces) -> np.ndarray:
    return sliding_uint64(pieces.content.view(np.uint8).ravel())


def _window_counts(pieces: Pieces) -> np.ndarray:
    return pieces.content.view(np.uint8)[:, -2].astype(np.int64)


def _anchor_offsets(pieces: Pieces) -> np.ndarray:
    return pieces.content.view(np.uint8)[:, -1].astype(np.int64)


def _window_positions(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's segment index and its offset within that segment."""
    counts = _window_counts(pieces)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(0, counts)


def _content_hashes(content: np.ndarray) -> np.ndarray:
    weights = mix64(np.arange(1, content.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    return mix64(content @ weights)


def _occurs_in_earlier_document(
    doc_ids: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries whose group contains a smaller document id."""
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
    return doc_ids > min_doc_ids[np.cumsum(is_first) - 1]


def _find_hot_anchors(docs: DataFrame, search: _SuffixSearch) -> np.ndarray:
    """Sample documents to find anchors that each have enough distinct segments to fill a bucket."""

    def count_segments(batches: Batches) -> Batches:
        for pieces in search.pieces(batches):
            _, unique_idx = np.unique(
                _content_hashes(pieces.content), return_index=True
            )
            keys, counts = np.unique(
                search.keys(pieces)[unique_idx], return_counts=True
            )
            yield pa.record_batch({"anchor": keys.view(np.int64), "segments": counts})

    sample_df = docs.filter(F.col("doc_id").isNotNull()).sample(HOT_SAMPLE, seed=0)
    hot_anchors_df = (
        map_batches(sample_df, count_segments, "anchor long, segments long")
        .groupBy("anchor")
        .agg(F.sum("segments").alias("segments"))
        .filter(F.col("segments") * search.width > HOT_SAMPLE * repeats.BUFFER_BYTES)
        .orderBy(F.desc("segments"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.array([row.anchor for row in hot_anchors_df.collect()], np.int64).view(
        np.uint64
    )


def _remove_byte_spans(batches: Batches) -> Batches:
    for rows, texts in text_chunks(batches):
        removed = Spans.of_bounds(rows["bounds"]).merged()
        span_offsets = lengths_to_offsets(
            np.bincount(removed.owner, minlength=len(texts))
        )
        sizes = texts.sizes - segment_sums(removed.end - removed.start, span_offsets)
        deduped = Texts(
            texts.data[removed.uncovered(texts.offsets)], lengths_to_offsets(sizes)
        )
        columns = [
            rows["doc_id"],
            texts.sizes,
            removed.to_column(len(texts)),
            deduped.to_arrow(),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
