"""Deduplication and upserts for keyed tables, with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.operators.bloom import split_by_bloom_filter
from seatledger.operators.partitioning import repartition_by_key

# Spark decides whether to broadcast based on compressed size, and fact keys compress 20x or more.
# Batches with more rows than this use a shuffle join regardless of their file size.
MAX_BROADCAST_KEYS = 1_000_000


class RecencyOrder(NamedTuple):
    """Ordering for rows that share a key: the row with greater ``order`` values is newer.

    Rows are only comparable when their ``within`` columns match.
    """

    order: tuple[str, ...]
    within: tuple[str, ...] = ()


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order`` values.

    Uses an aggregate instead of a window so that heavily skewed keys are partially aggregated
    before the shuffle. A single order column must be non-null; with multiple order columns,
    nulls sort first.
    """
    value_cols = [
        name for name in rows.columns if name not in key and name not in order
    ]
    if len(order) == 1:
        agg_exprs = [F.max(order[0]).alias(order[0])]
        agg_exprs += [F.max_by(name, order[0]).alias(name) for name in value_cols]
        return rows.groupBy(*key).agg(*agg_exprs).select(*rows.columns)
    grouped = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("_last")
    )
    return grouped.select(
        *(name if name in key else f"_last.{name}" for name in rows.columns)
    )


def keep_last_small_groups(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Variant of ``keep_last`` for small groups not ordered by a single numeric column.

    Spark uses a sort-based aggregate for such orderings, sorting before and after the shuffle.
    Repartitioning first sorts the rows once, in bounded partitions, and the key hash resolves
    nearly every comparison.
    """
    hashed = repartition_by_key(rows, *key).withColumn("_hash", F.xxhash64(*key))
    return keep_last(hashed, ["_hash", *key], order).drop("_hash")


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    recency: RecencyOrder | None = None,
    n_incoming: int = 0,
) -> DataFrame:
    """Upsert ``incoming``, which must have one row per key, into ``existing``.

    With ``recency``, an existing row is retained if it is strictly newer. Only matching keys are
    compared, so a batch small enough to broadcast never shuffles the remaining rows. If
    ``n_incoming`` exceeds the broadcast limit, a Bloom filter on the incoming keys lets most
    existing rows skip the join.
    """
    incoming_keys = incoming
    bypassed = existing.limit(0)
    if n_incoming > MAX_BROADCAST_KEYS:
        incoming_keys = incoming.hint("merge")
        existing, bypassed = split_by_bloom_filter(
            existing, incoming.select(*key), n_incoming
        )
    if recency:
        join_cols = [*key, F.struct(F.lit(0), *recency.within).alias("_within")]
        matched = existing.select("*", join_cols[-1]).join(
            incoming_keys.select(join_cols), [*key, "_within"], "semi"
        )
        candidates = matched.drop("_within").withColumn("_arriving", F.lit(False))
        candidates = candidates.unionByName(
            incoming.withColumn("_arriving", F.lit(True))
        )
        incoming = keep_last(candidates, key, [*recency.order, "_arriving"]).drop(
            "_arriving"
        )
    unmatched = existing.join(incoming_keys.select(*key), list(key), "left_anti")
    return unmatched.unionByName(bypassed).unionByName(incoming)
