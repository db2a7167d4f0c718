"""Helpers for aggregated time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], step_col: str, last: Column
) -> DataFrame:
    """Zero-fill missing ``step_col`` values in each series, from its first step through ``last``.

    ``keys`` identifies a series, ``step_col`` is a date or integer column, and all other columns
    are counts. Each row is exploded to fill the gap after it, which avoids a calendar table join.
    """
    next_step = F.lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col))
    exploded = counts.withColumn("_until", F.coalesce(next_step - 1, last)).withColumn(
        "_step", F.explode(F.sequence(step_col, "_until"))
    )
    is_original = F.col("_step") == F.col(step_col)
    return exploded.select(
        *keys,
        F.col("_step").alias(step_col),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in counts.columns
            if name != step_col and name not in keys
        ),
    )
