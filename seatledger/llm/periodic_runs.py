"""Detect and collapse consecutively repeated word sequences in text.

A *run* is a maximal periodic sequence of words, described by its smallest period. Runs are found by
block convolution, with block sizes 1, 2, 4 and so on:

1. Split the words into blocks. A run of at least four periods, with a period in
   ``[block_size, 2 * block_size)``, contains two adjacent blocks that both recur one period later.
2. Use an exact convolution to find every occurrence of a block in the window that follows it. Skip
   the transform if the block has a word that is missing from that window, since it cannot match.
3. Take the smallest distance at which two adjacent blocks both recur as a seed. By the Fine-Wilf
   theorem, no larger distance can be a smallest period.
4. Merge adjacent seeds with the same distance, and extend them by less than a block on each side.

A text of n words takes O(n log^2 n) time, however repetitive it is. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from seatledger.llm.frames import Batches, select_id_and_text, map_batches, map_columns
from seatledger.llm.ntt import occurrences
from seatledger.llm.texts import Texts, Words, text_chunks

_RUN_FIELDS = ("start", "length", "period")
_REPORT_DDL = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, text string"
)
_NO_RECURRENCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RepetitionConfig:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_periods`` periods.

    Only complete periods count. Words are split on ASCII whitespace and compared exactly.
    """

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self):
        if self.min_periods < 4:
            raise ValueError("min_periods must be 4 or more")

    def runs(self, words: Words) -> np.ndarray:
        """Return the starts, lengths and periods of all runs, sorted by start and then period.

        Starts are word indices into the concatenated texts. Runs never cross a text boundary.
        """
        codes, sentinel_positions = _encode_with_sentinels(words)
        candidates = [np.zeros((3, 0), np.int64)]
        block_size = 1
        max_distances = _next_occurrence_distances(codes, sentinel_positions)
        while block_size * self.min_periods <= words.counts.max(initial=0):
            may_recur = max_distances < 2 * block_size
            pair_indices = np.flatnonzero(may_recur[:-1] & may_recur[1:])
            if len(pair_indices):
                candidates.append(
                    _extend_seeds(
                        codes, block_size, *_find_seeds(codes, block_size, pair_indices)
                    )
                )
            max_distances = np.maximum(max_distances[:-1:2], max_distances[1::2])
            block_size = 2 * block_size

        runs = np.hstack(candidates)
        runs = runs[
            :, runs[1] >= np.maximum(self.min_words, self.min_periods * runs[2])
        ]
        # Deduplicate: larger block sizes detect a long run again, with multiples of its period.
        runs = runs[:, np.unique(runs[0] * len(codes) + runs[1], return_index=True)[1]]
        runs[0] -= np.searchsorted(sentinel_positions, runs[0])
        return runs[:, np.lexsort((runs[2], runs[0]))]

    def report(self, batches: Batches) -> Batches:
        for rows, texts in text_chunks(batches):
            yield pa.record_batch({"doc_id": rows["doc_id"], **self._findings(texts)})

    def collapse(self, column: pa.Array) -> pa.Array:
        chunks = [self._findings(texts)["text"] for texts in Texts.of(column).chunks()]
        collapsed = pa.chunked_array(chunks, pa.string()).combine_chunks()
        return collapsed.take(
            pa.array(np.arange(len(column)), mask=np.array(column.is_null()))
        )

    def _findings(self, texts: Texts) -> dict:
        words = texts.words()
        starts, lengths, periods = self.runs(words)
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(coverage_deltas, starts + periods, 1)
        np.add.at(coverage_deltas, starts + lengths, -1)
        drop_indices = np.flatnonzero(coverage_deltas.cumsum())
        drop_offsets = np.searchsorted(drop_indices, words.offsets)

        # Remove each dropped word along with its preceding whitespace.
        drop_sizes = words.ends[drop_indices] - words.ends[drop_indices - 1]
        retained_bytes = np.delete(
            texts.data, concat_ranges(words.ends[drop_indices - 1], drop_sizes)
        )
        collapsed = Texts(
            retained_bytes,
            lengths_to_offsets(texts.sizes - segment_sums(drop_sizes, drop_offsets)),
        )
        run_offsets = np.searchsorted(starts, words.offsets)
        relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(run_offsets))
        run_structs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], _RUN_FIELDS
        )
        return {
            "n_words": words.counts,
            "runs": to_list_array(run_offsets, run_structs),
            "n_dropped": np.diff(drop_offsets),
            "text": collapsed.to_arrow().view(pa.string()),
        }


def find_periodic_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Find the runs in each row's text and collapse each run to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (zero-based word index ``start``, ``length`` and
    ``period``, sorted by start and then period), ``n_dropped`` and ``text``. Runs may overlap or
    nest; a word is dropped if any run contains it after its first period. Whitespace in the
    remaining text is preserved.

    Null text is treated as empty, and texts are searched in full regardless of length. Rows are
    processed independently, so null ids and duplicate rows are preserved, and empty input returns
    no rows. Other columns are ignored.
    """
    return map_batches(select_id_and_text(docs), config.report, _REPORT_DDL)


def collapse_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Collapse ``text`` as in ``find_periodic_runs``, preserving all rows, columns and nulls."""
    return docs.withColumn("text", map_columns(config.collapse, "string", "text"))


def _encode_with_sentinels(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, inserting a unique sentinel at every text boundary.

    Returns the codes and the sentinel positions.
    """
    segments = Texts(words.data, np.column_stack([words.starts, words.ends]).ravel())
    codes = np.zeros(0, np.int64)
    if len(words.starts):
        word_indices = np.arange(0, len(segments), 2)
        codes = (
            segments.to_arrow()
            .take(word_indices)
            .dictionary_encode()
            .indices.to_numpy()
        )
    sentinels = np.arange(len(words.offsets))
    delimited_codes = np.insert(
        codes.astype(np.int64) + len(sentinels), words.offsets, sentinels
    )
    return delimited_codes, words.offsets + sentinels


def _next_occurrence_distances(
    codes: np.ndarray, sentinel_positions: np.ndarray
) -> np.ndarray:
    """Return the distance from each word to its next occurrence in the same text."""
    keys = np.sort(codes << 32 | np.arange(len(codes)))
    positions = keys & 0xFFFFFFFF
    has_next = ~run_start_mask(keys >> 32)[1:]
    distances = np.full(len(codes), _NO_RECURRENCE)
    distances[positions[:-1][has_next]] = np.diff(positions)[has_next]
    sentinel_distances = np.repeat(
        sentinel_positions, np.diff(sentinel_positions, prepend=-1)
    ) - np.arange(len(codes))
    return np.where(distances < sentinel_distances, distances, _NO_RECURRENCE)


def _find_seeds(
    codes: np.ndarray, block_size: int, pair_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacent block pairs that recur, and the smallest recurrence distance of each.

    Pairs are identified by the index of their first block.
    """
    block_indices = np.union1d(pair_indices, pair_indices + 1)
    segments = codes.take(
        block_indices[:, None] * block_size + np.arange(3 * block_size), mode="clip"
    )
    block_matches = occurrences(segments[:, :block_size], segments[:, block_size:])
    rows = np.searchsorted(block_indices, pair_indices)
    pair_matches = block_matches[rows] & block_matches[rows + 1]
    has_match = pair_matches.any(axis=1)
    return pair_indices[has_match], block_size + pair_matches[has_match].argmax(axis=1)


def _extend_seeds(
    codes: np.ndarray, block_size: int, pair_indices: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend each chain of seeds to a maximal run and return its start, length and period."""
    is_chain_start = run_start_mask(
        pair_indices - np.arange(len(pair_indices))
    ) | run_start_mask(periods)
    starts = pair_indices[is_chain_start] * block_size
    ends = (pair_indices[np.roll(is_chain_start, -1)] + 2) * block_size
    periods, offsets = periods[is_chain_start], np.arange(block_size)

    def count_leading_matches(positions: np.ndarray) -> np.ndarray:
        shifted_codes = codes.take(positions + periods[:, None], mode="clip")
        return (codes.take(positions, mode="clip") == shifted_codes).argmin(axis=1)

    starts -= count_leading_matches(starts[:, None] - 1 - offsets)
    ends += count_leading_matches(ends[:, None] + offsets) + periods
    return np.array([starts, ends - starts, periods])
