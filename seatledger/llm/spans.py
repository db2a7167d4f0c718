"""Half-open byte or word spans in documents, stored as NumPy arrays, rows or an array column."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.llm.arrays import to_list_array, lengths_to_offsets

SPAN_ROWS_DDL = "doc_id long, start int, end int"
SPANS_TYPE = "array<struct<start: int, end: int>>"


class Spans(NamedTuple):
    """Spans as parallel arrays. ``owner`` is the document's id or its row index in the batch."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Spans]) -> Spans:
        empty = (np.zeros(0, np.int64),) * 3
        return cls(*map(np.concatenate, zip(empty, *parts)))

    @classmethod
    def of_bounds(cls, bounds: pa.ListArray) -> Spans:
        """Unpack the column added by ``join_span_bounds``, using row indices as owners."""
        packed = bounds.flatten().to_numpy()
        counts = bounds.value_lengths().fill_null(0).to_numpy()
        return cls(
            np.repeat(np.arange(len(bounds)), counts), packed >> 32, packed & 0xFFFFFFFF
        )

    def merged(self) -> Spans:
        """Merge overlapping or adjacent spans and return them sorted by owner and start."""
        if not len(self.owner):
            return self
        owners, rank = np.unique(self.owner, return_inverse=True)
        # Offset each owner into a disjoint range so starts and ends can be sorted independently.
        starts = np.sort((rank << 32) + self.start)
        ends = np.sort((rank << 32) + self.end)
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.r_[True, has_gap]]
        ends = ends[np.r_[has_gap, True]]
        return Spans(owners[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def to_rows(self) -> pa.RecordBatch:
        """Return a record batch with schema ``SPAN_ROWS_DDL`` and one row per span."""
        columns = [self.owner, self.start.astype(np.int32), self.end.astype(np.int32)]
        return pa.record_batch(columns, ["doc_id", "start", "end"])

    def to_column(self, n_rows: int) -> pa.ListArray:
        """Return a ``SPANS_TYPE`` column. Owners must be row indices in ascending order."""
        fields = [self.start.astype(np.int32), self.end.astype(np.int32)]
        offsets = lengths_to_offsets(np.bincount(self.owner, minlength=n_rows))
        return to_list_array(
            offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
        )

    def uncovered(self, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the items outside all spans.

        Spans must already be merged. Row ``i`` starts at ``offsets[i]``.
        """
        boundaries = np.column_stack([self.start, self.end]) + offsets[self.owner, None]
        lengths = np.diff(np.r_[0, boundaries.ravel(), offsets[-1]])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)


def join_span_bounds(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to its spans, collected into a ``bounds`` array column.

    Each span is packed into a long with the start in the upper 32 bits. The array's size is
    bounded by the document's length.
    """
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    bounds_df = spans.groupBy("doc_id").agg(F.collect_list(packed).alias("bounds"))
    return docs.join(bounds_df, "doc_id", how)
