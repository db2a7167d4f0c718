"""Ingest CSV files from a drop folder and archive the ones that load successfully."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.calendar import (
    utc_timestamp_literal,
    format_file_timestamp,
    utc_now,
)
from seatledger.jobs.csv_exports import prepare_lines
from seatledger.jobs.loads import Load, data_revision, run_loads
from seatledger.operators.layouts import detect_file_layouts, extract_raw_cells
from seatledger.schemas import INGEST_LOG, Table
from seatledger.sources.csv_files import WrapLimits, list_csv_files, read_with_extent
from seatledger.sources.files import FileInfo, Files
from seatledger.sources.manifest import Manifest, move_files
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse

# Files that have been loaded and logged but not yet archived. Each receipt is committed atomically
# with the file's log row, so a restart or replay cannot log the file twice.
FILE_RECEIPTS = Table(
    "file_receipts",
    {
        "path": "string",
        "size": "bigint",
        "modified": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    key=FileInfo._fields,
)

# Bookmark tables for resuming a load whose data is committed but not yet logged. They hold the file
# listing with each file's outcome, and the pending log rows and problems.
UNLOGGED_FILES = Table(
    "unlogged_files",
    {
        "path": "string",
        "size": "bigint",
        "modified": "bigint",
        "limits": "string",
        "revision": "string",
        "file_name": "string",
        "route": "string",
        "outcome": "string",
        "rows_loaded": "bigint",
        "reason": "string",
    },
    key=(*FileInfo._fields, "limits", "revision"),
)
UNLOGGED_ROWS = Table("unlogged_rows", INGEST_LOG.columns)
UNLOGGED_PROBLEMS = Table(
    "unlogged_problems",
    {
        "kind": "string",
        "subject": "string",
        "detail": "string",
        "occurrences": "bigint",
    },
)


def scan_folder(
    spark: SparkSession, folder: str, limits: WrapLimits = WrapLimits()
) -> DataFrame:
    """Return the raw cells of a folder's valid files for inspection, without loading them."""
    scratch = Scratch(spark)
    lines, line_stats = read_with_extent(
        list_csv_files(spark, folder, scratch), scratch, limits
    )
    return extract_raw_cells(
        lines, scratch.store(detect_file_layouts(lines, line_stats)), scratch
    )


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    archive_dir: str | None = None,
    loaded_at: datetime | None = None,
    limits: WrapLimits = WrapLimits(),
) -> DataFrame:
    """Load every CSV directly in ``folder`` and return one outcome row per file.

    Invalid files are reported and left in place without failing the run. Loaded files are moved to
    ``archive_dir`` if it is set; otherwise the next run reloads them. Spark also lists subfolders,
    so keep the archive outside ``folder`` or prefix its name with an underscore.
    """
    loaded_at = loaded_at or utc_now()
    prepare_load = partial(
        prepare_folder, warehouse, folder, archive_dir, loaded_at, limits
    )
    (outcomes,) = run_loads(warehouse, prepare_load)
    archive_loaded(warehouse, folder, archive_dir)
    return outcomes


def prepare_folder(
    warehouse: Warehouse,
    folder: str,
    archive_dir: str | None,
    loaded_at: datetime,
    limits: WrapLimits,
    scratch: Scratch,
) -> Load:
    """Build the ``Load`` for a folder, after completing any archiving pending from an earlier run.

    If an earlier run committed exactly these files but stopped before logging them, resume from its
    bookmark. If the files, limits or stored data have changed since, reread all files.
    """
    archive_loaded(warehouse, folder, archive_dir)
    manifest = list_csv_files(warehouse.spark, folder, scratch)
    listed_files = manifest.files.withColumn("limits", F.lit(repr(limits)))
    if _has_pending_log_write(warehouse, listed_files):
        load = _resume_load(warehouse, loaded_at)
    else:
        load = prepare_files(manifest, loaded_at, limits, scratch, with_receipts=False)
    if manifest.count:
        load = _with_bookmark(load, listed_files)
    return (
        load
        if archive_dir is None
        else _with_processed_files(load, manifest, loaded_at)
    )


def prepare_files(
    manifest: Manifest,
    loaded_at: datetime,
    limits: WrapLimits,
    scratch: Scratch,
    with_receipts: bool,
) -> Load:
    """Build the ``Load`` for the files in a manifest."""
    lines, line_stats = read_with_extent(manifest, scratch, limits)
    load = prepare_lines(lines, loaded_at, scratch, line_stats)
    return _with_processed_files(load, manifest, loaded_at) if with_receipts else load


def archive_loaded(warehouse: Warehouse, folder: str, archive_dir: str | None) -> None:
    """Archive each file in the folder that has a receipt as ``<load time>_<name>``.

    A file that was replaced after being read no longer matches its receipt and is left in place.
    """
    if archive_dir is None or FILE_RECEIPTS.name not in warehouse.table_names():
        return
    folder, archive_dir = map(Files(warehouse.spark).qualified, (folder, archive_dir))
    receipts = warehouse.read(FILE_RECEIPTS)
    in_folder = F.regexp_replace("path", "/[^/]*$", "") == folder
    target_name = F.concat_ws(
        "_",
        format_file_timestamp(F.col("loaded_at")),
        F.substring_index("path", "/", -1),
    )
    to_archive = receipts.filter(in_folder).withColumn(
        "target", F.concat(F.lit(f"{archive_dir}/"), target_name)
    )
    if move_files(to_archive, folder):
        warehouse.replace(FILE_RECEIPTS, receipts.filter(~in_folder))


def _with_processed_files(load: Load, manifest: Manifest, loaded_at: datetime) -> Load:
    loaded_files = load.outcomes.filter(F.col("outcome") == "loaded")
    receipts = manifest.files.join(loaded_files, "file_name", "left_semi")
    receipts = receipts.withColumn("loaded_at", utc_timestamp_literal(loaded_at))
    return replace(load, journal={**load.journal, FILE_RECEIPTS: receipts})


def _with_bookmark(load: Load, listed_files: DataFrame) -> Load:
    bookmark = {
        UNLOGGED_FILES: listed_files.join(load.outcomes, "file_name"),
        UNLOGGED_ROWS: load.journal[INGEST_LOG],
        UNLOGGED_PROBLEMS: load.problems,
    }
    return replace(load, bookmark=bookmark)


def _has_pending_log_write(warehouse: Warehouse, listed_files: DataFrame) -> bool:
    """Return whether a bookmark exists for exactly these files and the current data revision."""
    if UNLOGGED_FILES.name not in warehouse.table_names():
        return False
    key = UNLOGGED_FILES.key
    current_keys = listed_files.withColumn(
        "revision", F.lit(data_revision(warehouse))
    ).select(*key)
    combined_keys = current_keys.union(warehouse.read(UNLOGGED_FILES).select(*key))
    return combined_keys.groupBy(*key).count().filter("count != 2").isEmpty()


def _resume_load(warehouse: Warehouse, loaded_at: datetime) -> Load:
    log_rows = warehouse.read(UNLOGGED_ROWS).withColumn(
        "ingested_at", utc_timestamp_literal(loaded_at)
    )
    return Load(
        journal={INGEST_LOG: log_rows},
        problems=warehouse.read(UNLOGGED_PROBLEMS),
        outcomes=warehouse.read(UNLOGGED_FILES).drop(*UNLOGGED_FILES.key),
    )
