"""Build usage vectors of active days, with one dimension per tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_tool_ids(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct tool IDs, which define a model's feature dimensions."""
    return sorted(row["tool_id"] for row in df.select("tool_id").distinct().collect())


def build_usage_vectors(
    tool_days: DataFrame, group_keys: Sequence[str], tool_ids: Sequence[str]
) -> DataFrame:
    """Pivot ``days`` per key and tool into one ``days`` array per key, in ``tool_ids`` order."""
    day_totals = (
        F.sum(F.when(F.col("tool_id") == tool_id, F.col("days")).otherwise(0))
        for tool_id in tool_ids
    )
    return tool_days.groupBy(*group_keys).agg(
        F.array(*day_totals).cast("array<bigint>").alias("days")
    )
