"""Repartitioning with a partition count that scales with input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# This much Parquet holds up to a million facts, which take about 200 MB in a hash table.
INPUT_BYTES_PER_PARTITION = 4 << 20

# Above this count, task scheduling overhead outweighs the cost of spilling larger partitions.
MAX_PARTITIONS = 20_000

_UNKNOWN_SIZE = 2**63 - 1


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition into partitions of bounded size, assuming few rows per key.

    By default, partial aggregation builds a hash table for each entire input split, which is
    wasted when most keys are unique. After this repartition, the aggregate needs no further
    shuffle and holds only one partition's keys.
    """
    spark = rows.sparkSession
    num_partitions = min(
        math.ceil(_estimate_input_bytes(rows) / INPUT_BYTES_PER_PARTITION),
        MAX_PARTITIONS,
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the known source table sizes from query plan statistics, without running a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
