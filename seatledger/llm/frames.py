"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.operators.bloom import split_by_bloom_filter
from seatledger.session import add_package_to_worker_path
from seatledger.sources.scratch import Scratch

# Size limits for a broadcast table. Its hash table may use up to twice this many bytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 100 << 20

# Hash table overhead per row and per field, excluding string and binary data.
_BYTES_PER_ROW = 56
_BYTES_PER_FIELD = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stack of previous config values per (session, setting), with one entry per in-progress write.
_writes: defaultdict[tuple[SparkSession, str], list[str]] = defaultdict(list)
_writes_lock = Lock()

Batches = Iterator[pa.RecordBatch]


class Workspace(Scratch):
    """Scratch space that cleans up a step's shuffle files as soon as its table is written.

    The files are no longer needed at that point, and removing them limits a job's peak disk usage
    to that of its largest step rather than the sum of all steps.
    """

    def store(self, rows: DataFrame) -> DataFrame:
        with holding(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
            return super().store(rows)


@contextmanager
def holding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a Spark config during a write. If writes overlap, the last to finish restores it.

    The override is visible to the session's other threads, so it must not affect query results.
    """
    with _writes_lock:
        previous_values = _writes[spark, setting]
        previous_values.append(spark.conf.get(setting))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _writes_lock:
            spark.conf.set(setting, previous_values.pop())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the row and byte limits.

    Expects a materialized table of numeric, string or binary columns.
    """
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)).cast(
        "long"
    )
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(rows[name]), F.lit(0))
    n_rows, n_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    can_broadcast = (
        n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(rows) if can_broadcast else rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in the materialized ``keys_df``, without a shuffle.

    If there are too many keys to broadcast, falls back to a bounded-size Bloom filter, which lets
    false positives through. Use it only before a join that would drop those rows anyway.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_BROADCAST_ROWS:
        cast_keys = keys_df.select(F.col(key).cast(rows.schema[key].dataType))
        return split_by_bloom_filter(rows, cast_keys, n_keys)[0]
    return rows.join(F.broadcast(keys_df.select(key)), key, "left_semi")


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``ids``, preserving all columns."""
    ids = Workspace(docs.sparkSession).store(ids.select("doc_id"))
    return docs.join(
        broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and all rows with null ids.

    Duplicates are detected from the id column alone, and only their rows are aggregated.
    """
    id_counts = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = Workspace(docs.sparkSession).store(
        id_counts.filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    row_struct = F.struct("*")
    deduplicated = (
        docs.join(
            broadcast_if_small(duplicate_ids),
            docs["doc_id"] == duplicate_ids["doc_id"],
            "left_semi",
        )
        .select("doc_id", "text", row_struct.alias("row"))
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("text", F.to_json("row"))).alias("row"))
    )
    return exclude_doc_ids(docs, duplicate_ids).union(deduplicated.select("row.*"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the workers."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Release Arrow memory: the idle worker stays alive, and the JVM's next stage may need it.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_columns(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF, making this package importable on the workers."""
    add_package_to_worker_path(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def sum_over_partitions(
    rows: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    dtype: np.dtype | type = float,
) -> np.ndarray:
    """Sum the fixed-shape arrays from ``batch_func`` per partition, then with ``treeAggregate``."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(batch_func, batches), np.zeros(shape, dtype))
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = map_batches(rows, sum_partition, "total binary").rdd
    arrays = partial_sums.map(
        lambda row: np.frombuffer(row.total, dtype).reshape(shape)
    )
    return np.zeros(shape, dtype) + arrays.treeAggregate(
        0, operator.add, operator.add, depth=3
    )
