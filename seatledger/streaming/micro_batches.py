"""Helpers for streaming from a landing folder and processing micro-batches with foreachBatch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatledger.schemas import Table

# By default Spark ignores files over a week older than the newest one it has seen, which can
# easily skip files copied with their modification time preserved.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_landed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from ``checkpoint_dir``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes all available data and terminates, which suits a scheduled job.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(lambda batch, batch_id: process_batch(batch))
        .start()
    )
