"""Partition groups into tiles of bounded size for pairwise comparison of their members.

Tasks compare members within a tile and emit only the results, so pairs are never materialized as
rows. Each group has a *core*: members already known to be in the same cluster, which need no
comparison with each other. Core blocks are paired only with non-core blocks, so the cost of a group
that is almost entirely core is linear in its size, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.arrays import run_start_mask
from seatledger.llm.frames import (
    Batches,
    Workspace,
    broadcast_if_small,
    map_batches,
    shuffle_partitions,
)

_TILE_KEY = ["group", "first_block", "second_block"]

# When a group has few non-core members, core blocks shrink by up to this factor to increase
# parallelism. Replicating the non-core members to each tile then at most doubles the row count.
_FINEST_CUT = 64


def plan_tiles(
    members: DataFrame, block_weight: int, workspace: Workspace
) -> DataFrame:
    """Assign group members to tiles, adding the ``is_core`` and ``tiles`` columns.

    ``members`` must be materialized and have ``group``, ``doc_id``, ``label`` and ``weight``.

    A group's core is the label with the highest total weight. Any two members with different labels
    share a tile, and single-label groups are dropped. A tile is a pair of blocks, each weighing up
    to about ``block_weight``. A heavier member counts as one block, since it cannot be split.
    """
    non_core_weight = F.col("total") - F.col("core.weight")
    min_block_weight = F.lit(max(1, block_weight // _FINEST_CUT))
    core_block_weight = F.least(
        F.greatest(non_core_weight, min_block_weight), F.lit(block_weight)
    )
    groups = (
        members.groupBy("group", "label")
        .agg(F.sum(F.least("weight", F.lit(block_weight))).alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "label")).alias("core"),
            F.sum("weight").alias("total"),
        )
        .filter("core.weight < total")
        .select(
            "group",
            F.col("core.label").alias("core_label"),
            F.ceil(non_core_weight / block_weight).alias("other_blocks"),
            F.ceil(F.col("core.weight") / core_block_weight).alias("core_blocks"),
        )
    )
    is_core = F.col("label") == F.col("core_label")
    doc_hash = F.xxhash64("doc_id")
    n_non_core = F.col("other_blocks")
    n_core = F.col("core_blocks")
    block_id = F.when(is_core, n_non_core + F.pmod(doc_hash, n_core)).otherwise(
        F.pmod(doc_hash, n_non_core)
    )
    paired_ids = F.sequence(
        F.lit(0), F.when(is_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )

    def build_tile(paired_id: Column) -> Column:
        return F.struct(
            F.least(block_id, paired_id).alias(_TILE_KEY[1]),
            F.greatest(block_id, paired_id).alias(_TILE_KEY[2]),
        )

    tiles = F.transform(F.array_remove(paired_ids, block_id), build_tile)
    joined = members.join(broadcast_if_small(workspace.store(groups)), "group")
    return joined.select(
        *members.columns, is_core.alias("is_core"), tiles.alias("tiles")
    )


def map_tiles(
    tile_plan: DataFrame,
    function: Callable[[pa.RecordBatch], list[tuple]],
    names: list[str],
) -> DataFrame:
    """Apply ``function`` to each tile, with core rows sorted last.

    ``function`` must return tuples of longs matching the output columns in ``names``.
    """
    rows = tile_plan.select("*", F.inline("tiles")).drop("tiles", "weight")
    partitioned = rows.repartition(shuffle_partitions(rows.sparkSession), *_TILE_KEY)
    sorted_rows = partitioned.sortWithinPartitions(*_TILE_KEY, "is_core", "doc_id")
    schema = ", ".join(f"{name} long" for name in names)
    return map_batches(sorted_rows, partial(_apply_to_tiles, function, names), schema)


def _apply_to_tiles(function, names: list[str], batches: Batches) -> Batches:
    results = (row for tile in _iter_tiles(batches) for row in function(tile))
    for rows in batched(results, 10_000):
        yield pa.record_batch(list(np.array(rows, np.int64).T), names)


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per tile. A tile may span input batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        is_tile_start = np.any(
            [run_start_mask(batch[name].to_numpy()) for name in _TILE_KEY], axis=0
        )
        starts = np.flatnonzero(is_tile_start).tolist()
        yield from (batch[start:end] for start, end in zip(starts, starts[1:]))
        pending = [batch[start:] for start in starts[-1:]]
    yield from pending
