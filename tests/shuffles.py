"""Helpers that read shuffle row counts from the executed plans of a query or job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


class ShuffleStats(NamedTuple):
    rows: int
    partitions: int


def collect_shuffles(df: DataFrame) -> list[ShuffleStats]:
    """Collect a small DataFrame and return the row and partition counts of each shuffle."""
    df.collect()
    return [
        ShuffleStats(
            node.metrics().apply("shuffleRecordsWritten").value(), node.numPartitions()
        )
        for node in _walk_plan_nodes(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]


@contextmanager
def shuffled_rows() -> Iterator[list[int]]:
    """Record the row count of each shuffle for DataFrames written to Parquet in this context."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        row_counts.extend(shuffle.rows for shuffle in collect_shuffles(writer._df))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield row_counts


def _walk_plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan_nodes(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from _walk_plan_nodes(children.apply(i))
