"""Keep a warehouse in sync with a source folder, rebuilding it only when the inputs change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.jobs.csv_exports import load_lines
from seatledger.jobs.initialize import initialize
from seatledger.operators.fingerprints import fingerprint
from seatledger.sources.configuration import Configuration
from seatledger.sources.csv_files import list_csv_files, read_raw_lines, read_lines
from seatledger.sources.scratch import Scratch
from seatledger.sources.settings import (
    HOURLY_RATE,
    SOURCE_FINGERPRINT,
    read_setting,
    build_setting_row,
    write_setting,
)
from seatledger.sources.warehouse import ConcurrentWriteError, Warehouse

REUSED = "existing"
BUILT_FROM_SOURCE = "public"
BUILT_FROM_FALLBACK = "sample"


def rebuild_if_changed(
    warehouse: Warehouse,
    configuration: Configuration,
    source_dir: str,
    fallback_dir: str | None = None,
) -> str:
    """Fully rebuild the warehouse unless it was already built from identical inputs.

    Sample files from ``fallback_dir`` are used when ``source_dir`` has no CSV files. Readers see
    the old warehouse until the rebuild commits, and the input files are left in place. Returns the
    build mode: ``existing``, ``public`` or ``sample``.
    """
    spark = warehouse.spark
    with Scratch(spark) as scratch:
        manifest, mode = list_csv_files(spark, source_dir, scratch), BUILT_FROM_SOURCE
        if not manifest.count and fallback_dir is not None:
            manifest, mode = (
                list_csv_files(spark, fallback_dir, scratch),
                BUILT_FROM_FALLBACK,
            )

        # Fingerprint before loading, so that a file modified mid-run triggers another rebuild.
        sizes = manifest.files.selectExpr("file_name AS name", "size")
        current_fingerprint = input_fingerprint(
            configuration, lines=read_raw_lines(manifest, scratch), sizes=sizes
        )
        if read_setting(warehouse, SOURCE_FINGERPRINT) == current_fingerprint:
            return REUSED
        try:
            with warehouse.transaction(from_empty=True) as txn:
                initialize(txn, configuration)
                load_lines(txn, read_lines(manifest, scratch))
                write_setting(txn, SOURCE_FINGERPRINT, current_fingerprint)
        except ConcurrentWriteError:
            # The write conflict is harmless if the concurrent rebuild used the same inputs.
            if read_setting(warehouse, SOURCE_FINGERPRINT) == current_fingerprint:
                return REUSED
            raise
    return mode


def input_fingerprint(configuration: Configuration, **inputs: DataFrame) -> str:
    """Return a digest that changes whenever any input row or configuration value changes."""
    spark = configuration.registry.sparkSession
    settings = {
        "registry": configuration.registry,
        "entries": configuration.entries,
        "rate": build_setting_row(spark, HOURLY_RATE, float(configuration.hourly_rate)),
    }
    return fingerprint({**inputs, **settings})
