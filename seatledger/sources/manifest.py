"""File manifests as DataFrames. Executors list and move files, so no names reach the driver.

Executors access the file system through Arrow. When that is not possible, e.g. with a scheme or
credentials available only to Hadoop, the driver falls back to Hadoop, making a few calls per file.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.session import add_package_to_worker_path
from seatledger.sources.files import ArrowFiles, FileInfo, Files
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import local_table

_FILE_DDL = "path string, size bigint, modified bigint"
_FILES_PER_TASK = 2000

# Renames are dominated by file system round-trip latency, so run many concurrently.
_CONCURRENT_MOVES = 16


@dataclass(frozen=True)
class Manifest:
    """A non-recursive listing of one folder, with its file count and modification time range.

    ``files`` is materialized and has the ``FileInfo`` columns plus ``file_name``.
    """

    spark: SparkSession
    folder: str
    files: DataFrame
    count: int
    oldest: int | None
    newest: int | None

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, suffix: str, scratch: Scratch
    ) -> Manifest:
        """Build a manifest of files ending in ``suffix``, including empty and hidden files.

        A missing folder gives an empty manifest.
        """
        hadoop_fs = Files(spark)
        folder = hadoop_fs.qualified(folder)

        def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for files in batched(
                ArrowFiles(folder).list_files(folder, suffix), _FILES_PER_TASK
            ):
                yield pa.record_batch(list(zip(*files)), names=FileInfo._fields)

        if ArrowFiles.reaches(folder):
            add_package_to_worker_path(spark)
            listing_df = spark.range(1, numPartitions=1).mapInArrow(
                list_files, _FILE_DDL
            )
        else:
            listing_df = local_table(
                spark, hadoop_fs.list_files(folder, suffix), _FILE_DDL
            )
        return cls.of_listing(spark, folder, listing_df, scratch)

    @classmethod
    def of_listing(
        cls, spark: SparkSession, folder: str, listing_df: DataFrame, scratch: Scratch
    ) -> Manifest:
        """Build a manifest from a DataFrame with the ``FileInfo`` columns."""
        files_df, stats = scratch.measure(
            listing_df.withColumn("file_name", F.substring_index("path", "/", -1)),
            count=F.count("*"),
            oldest=F.min("modified"),
            newest=F.max("modified"),
        )
        return cls(spark, Files(spark).qualified(folder), files_df, **stats)


def move_files(moves_df: DataFrame, folder: str) -> int:
    """Move files from one folder, given the ``FileInfo`` columns and a qualified ``target`` path.

    Missing or modified files are skipped, so tasks are safe to retry. Nothing is overwritten: if
    the target exists (e.g. a copy left by a failed task), ``~`` is appended until the name is
    unique. Returns the input row count.
    """
    moves_df, n_files = moves_df.select(*FileInfo._fields, "target"), moves_df.count()

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _move_unchanged(ArrowFiles(folder), zip(*batch.to_pydict().values()))
            yield batch

    if n_files and ArrowFiles.reaches(folder):
        add_package_to_worker_path(moves_df.sparkSession)
        if n_files > _FILES_PER_TASK:
            moves_df = moves_df.repartition(
                math.ceil(n_files / _FILES_PER_TASK), "path"
            )
        moves_df.mapInArrow(move_partition, moves_df.schema).write.format("noop").mode(
            "append"
        ).save()
    elif n_files:
        _move_unchanged(Files(moves_df.sparkSession), moves_df.toLocalIterator())
    return n_files


def _move_unchanged(file_system: Files | ArrowFiles, moves: Iterable[tuple]) -> None:
    def move_file(path: str, size: int, modified: int, target: str) -> None:
        if file_system.describe(path) == FileInfo(path, size, modified):
            while file_system.exists(target):
                target += "~"
            file_system.move(path, target)

    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        for batch in batched(moves, _FILES_PER_TASK):
            list(pool.map(move_file, *zip(*batch)))
