"""Deduplicate word sequences across a corpus using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose differences produce every residue.
For any two positions, some shift less than ``period`` puts both on the cover. Two equal windows of
``min_words`` words therefore share an *anchor* of ``min_words - period + 1`` words at the same
offset, starting on the cover in both. Only these anchors, about ``1 / sqrt(period)`` of all
positions, are hashed and shuffled across the full corpus.

Each duplicate anchor is then expanded to its candidate windows, and equal windows are grouped to
find the first occurrence. There is no pairwise comparison, so the cost is linear in the number of
occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.arrays import (
    GOLDEN_RATIO_64,
    duplicate_run_mask,
    mix64,
    concat_ranges,
    run_start_mask,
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
from seatledger.llm.texts import text_chunks, window_hashes

# Perfect difference sets for small periods, which are covers of minimum size.
PERFECT_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

# A low estimate of bytes per word, including the separator, used to choose the bucket count.
_BYTES_PER_WORD = 4


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, period: int | None = None
) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by document id, then start position. Words are split on ASCII whitespace
    and are not normalized. Windows are compared by 128-bit hash against the original input. Returns
    one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the merged word
    spans) and ``text`` (the remaining words, joined by single spaces).

    ``period`` does not affect the result. A longer period gives fewer but shorter anchors, which
    are more likely to match by chance. It defaults to two thirds of ``min_words``.

    Null text is treated as empty. Rows are deduplicated by id, keeping the maximum text. Rows with
    a null id are excluded from matching. Other columns are ignored.
    """
    period = max(1, 2 * min_words // 3) if period is None else period
    if not 1 <= period <= min_words:
        raise ValueError("period must be between 1 and min_words")
    docs, spark = deduplicate_by_id(select_id_and_text(docs)), docs.sparkSession
    n_anchors = (
        total_text_bytes(docs)
        / _BYTES_PER_WORD
        * len(difference_cover(period))
        / period
    )
    with Workspace(spark) as scratch:
        candidate_spans = scratch.store(
            find_repeats(docs, _AnchorSearch(min_words, period), 24 * n_anchors)
        )
        candidate_docs = join_span_bounds(docs, candidate_spans, "inner")
        n_windows = (
            candidate_spans.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
        )
        duplicate_spans = find_repeats(
            candidate_docs, _WindowSearch(min_words), 32 * n_windows
        )
        joined_df = join_span_bounds(
            docs, Workspace(spark).store(duplicate_spans), "left"
        )
    ddl = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text binary"
    )
    return map_batches(joined_df, _remove_word_spans, ddl).withColumn(
        "text", F.col("text").cast("string")
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period``, of size at most about ``2 * sqrt(period)``."""
    if period in PERFECT_COVERS:
        return PERFECT_COVERS[period]
    stride = math.isqrt(period - 1) + 1
    multiples = range(stride, period // 2 + stride + 1, stride)
    return tuple(sorted({residue % period for residue in (*range(stride), *multiples)}))


class _AnchorSearch(RepeatSearch):
    """Find duplicate anchors and report the start positions of the windows that contain them."""

    def __init__(self, min_words: int, period: int):
        self.period = period
        self.width = min_words - period + 1
        self.on_cover = np.isin(np.arange(period), difference_cover(period))

    def pieces(self, batches: Batches) -> Iterator[Pieces]:
        for rows, texts in text_chunks(batches):
            words = texts.words()
            starts = words.window_starts(self.width)
            positions = concat_ranges(0, words.window_counts(self.width))
            is_anchor = self.on_cover[positions % self.period]
            starts = starts[is_anchor]
            word_hashes = words.hashes()
            hashes = np.zeros(len(starts), np.uint64)
            for offset in range(self.width):
                hashes = hashes * GOLDEN_RATIO_64 + word_hashes[starts + offset]
            doc_ids = rows["doc_id"].to_numpy()[words.owners()[starts]]
            yield Pieces(doc_ids, positions[is_anchor], mix64(hashes)[:, None])

    def keys(self, pieces: Pieces) -> np.ndarray:
        return pieces.content[:, 0]

    def combine(self, pieces: Pieces) -> tuple[Pieces, Spans]:
        order = np.argsort(self.keys(pieces))
        is_first = run_start_mask(self.keys(pieces)[order])
        doc_id, position, _ = pieces.take(order[duplicate_run_mask(is_first)])
        candidates = Spans(
            doc_id, np.maximum(position - self.period + 1, 0), position + 1
        )
        return (
            pieces.take(np.sort(np.minimum.reduceat(order, np.flatnonzero(is_first)))),
            candidates,
        )


class _WindowSearch(RepeatSearch):
    """Report the word spans of candidate windows in ``bounds`` that duplicate an earlier one."""

    def __init__(self, width: int):
        self.width = width

    def pieces(self, batches: Batches) -> Iterator[Pieces]:
        for rows, texts in text_chunks(batches):
            words = texts.words()
            spans = Spans.of_bounds(rows["bounds"]).merged()
            ends = np.minimum(spans.end, words.window_counts(self.width)[spans.owner])
            counts = np.maximum(ends - spans.start, 0)
            row_idx = np.repeat(spans.owner, counts)
            positions = concat_ranges(spans.start, counts)
            starts, hashes = words.offsets[row_idx] + positions, words.hashes()
            hash_parts = [
                window_hashes(seeded, self.width)[starts]
                for seeded in (hashes, mix64(hashes))
            ]
            yield Pieces(
                rows["doc_id"].to_numpy()[row_idx],
                positions,
                np.column_stack(hash_parts),
            )

    def keys(self, pieces: Pieces) -> np.ndarray:
        return pieces.content[:, 0]

    def combine(self, pieces: Pieces) -> tuple[Pieces, Spans]:
        order = np.argsort(self.keys(pieces))
        candidate_idx = order[
            duplicate_run_mask(run_start_mask(self.keys(pieces)[order]))
        ]
        doc_id, position, hashes = pieces.take(candidate_idx)
        order = np.lexsort([position, doc_id, hashes[:, 1], hashes[:, 0]])
        dup_idx = candidate_idx[
            order[
                ~(run_start_mask(hashes[order, 0]) | run_start_mask(hashes[order, 1]))
            ]
        ]
        unique_idx = np.delete(np.arange(len(pieces.start)), dup_idx)
        return pieces.take(unique_idx), pieces.spans(dup_idx, self.width)


def _remove_word_spans(batches: Batches) -> Batches:
    for rows, texts in text_chunks(batches):
        removed = Spans.of_bounds(rows["bounds"]).merged()
        words = [text.split() for text in texts]
        n_words = np.array([len(doc_words) for doc_words in words], np.int64)
        for row_idx, start, end in zip(*(column[::-1].tolist() for column in removed)):
            del words[row_idx][start:end]
        spans = removed.to_column(len(texts))
        n_removed = segment_sums(removed.end - removed.start, spans.offsets.to_numpy())
        deduped = pa.array(map(b" ".join, words), pa.binary())
        columns = [rows["doc_id"], n_words, n_removed, spans, deduped]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "removed", "text"]
        )
