"""Content hashes for detecting changes to input files and configuration."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.sources.routes import CSV_SUFFIX

# Number of 64-bit hashes per row, each with a different seed.
_HASHES_PER_ROW = 3

_LINES_PER_CHUNK = 256


def filter_csv_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines from CSV files, excluding partial downloads and other non-input files."""
    return lines.filter(F.col("file_name").endswith(CSV_SUFFIX))


def fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Return a single 64-character hex digest of the rows in the named tables.

    Row hashes are summed, which allows partial aggregation in each task. The result is independent
    of row order and partitioning, and only a few numbers per table are collected to the driver.
    This is for change detection only and is not cryptographically secure.
    """
    json_dfs = (
        df.select(F.lit(name).alias("table"), F.to_json(F.struct("*")).alias("row"))
        for name, df in tables.items()
    )
    hashes = (F.xxhash64(F.lit(seed), "row") for seed in range(_HASHES_PER_ROW))
    checksums = (
        reduce(DataFrame.unionByName, json_dfs)
        .groupBy("table")
        .agg(
            F.count("*"),
            *(F.sum(row_hash.cast("decimal(28, 0)")) for row_hash in hashes),
        )
    )
    summary = "\n".join(sorted(" ".join(map(str, row)) for row in checksums.collect()))
    return hashlib.sha256(summary.encode()).hexdigest()


def assemble_file_chunks(lines: DataFrame) -> DataFrame:
    """Reassemble each file as ordered binary ``content`` chunks within a single partition.

    Lines are concatenated into chunks in parallel to minimize the work in the per-file task.
    """
    ordered_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    text = F.concat(F.array_join(ordered_lines, "\n"), F.lit("\n"))
    return (
        lines.groupBy(
            "file_name", F.floor(F.col("line_no") / _LINES_PER_CHUNK).alias("piece")
        )
        .agg(text.cast("binary").alias("content"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "piece")
        .select("file_name", "content")
    )


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Return each file's size and SHA-256 digest, matching ``sha256sum`` on the original file.

    SHA-256 is inherently sequential, so each file streams through a single task in constant
    memory. For change detection, use ``fingerprint``, which avoids this bottleneck.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_name, chunks in groupby(rows, key=lambda row: row[0]):
            digest, size = hashlib.sha256(), 0
            for _, content in chunks:
                digest.update(content)
                size += len(content)
            yield pa.record_batch(
                {
                    "file_name": [file_name],
                    "size_bytes": [size],
                    "sha256": [digest.hexdigest()],
                }
            )

    schema = "file_name string, size_bytes bigint, sha256 string"
    return assemble_file_chunks(lines).mapInArrow(hash_files, schema)
