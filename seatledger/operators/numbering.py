"""Distributed row numbering for groups of any size.

``row_number`` processes an entire group in a single task. This module counts rows per chunk
instead, and applies a window only to the chunk counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.numeric import zero_if_null
from seatledger.sources.scratch import Scratch


def compute_chunk_offsets(
    rows: DataFrame, within: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the offset (``shift``) from ``serial`` to a 1-based row number, per group and chunk.

    ``serial`` must be consecutive within each ``chunk``, and chunks must be numbered in row order.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    chunks = rows.groupBy(*within, "chunk").agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("size"), *extra_aggs
    )
    window = Window.partitionBy(*within).orderBy("chunk")
    rows_before = zero_if_null(
        F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    offset = rows_before - F.col("first_serial") + 1
    return chunks.withColumn("shift", offset).drop("first_serial", "size")


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    scratch: Scratch,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per ``within`` group, using a distributed sort on ``order``."""
    position_cols = {
        "chunk": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_rows = scratch.store(
        rows.orderBy(*within, *order).withColumns(position_cols)
    )
    with_offsets = sorted_rows.join(
        compute_chunk_offsets(sorted_rows, within), [*within, "chunk"]
    )
    return with_offsets.select(
        *rows.columns, (F.col("serial") + F.col("shift")).alias(output_col)
    )
