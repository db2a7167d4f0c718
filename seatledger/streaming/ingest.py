"""Streaming ingestion of CSV files, fact batches and API pages, reusing batch preparation logic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatledger.functions.calendar import utc_now
from seatledger.jobs.api_pulls import prepare_pulls
from seatledger.jobs.drop_folder import FILE_RECEIPTS, prepare_files
from seatledger.jobs.loads import Load, apply_loads
from seatledger.operators.api_pages import LOOKBACK_DAYS
from seatledger.operators.batches import latest_facts
from seatledger.schemas import API_PAGES
from seatledger.sources.csv_files import WrapLimits
from seatledger.sources.files import FileInfo
from seatledger.sources.manifest import Manifest
from seatledger.sources.routes import CSV_SUFFIX
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse
from seatledger.streaming.micro_batches import NO_FILE_AGE_LIMIT_OPTIONS, start

# Maximum files per micro-batch. A backlog is processed oldest first.
FILES_PER_BATCH = 10_000

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def watch_drop_folder(
    warehouse: Warehouse,
    folder: str,
    checkpoint_dir: str,
    every: str | None = None,
    limits: WrapLimits = WrapLimits(),
) -> StreamingQuery:
    """Load CSV files as they arrive. Files must land atomically, and names must not be reused.

    The stream carries only file metadata, because each file must be parsed with its own header.
    Skipped files and warnings are recorded in the warehouse's problems table.
    """
    spark = warehouse.spark

    def load_batch(batch: DataFrame) -> None:
        new_files = batch.join(
            warehouse.read(FILE_RECEIPTS), list(FILE_RECEIPTS.key), "left_anti"
        )
        with Scratch(spark) as scratch:
            # Deduplicate: Spark lists files more than once if any name contains a glob character.
            manifest = Manifest.of_listing(spark, folder, new_files.distinct(), scratch)
            if manifest.count:
                prepared = prepare_files(
                    manifest, utc_now(), limits, scratch, with_receipts=True
                )
                apply_loads(warehouse, prepared)

    listing = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_COLUMNS)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(folder, pathGlobFilter=f"*{CSV_SUFFIX}", **NO_FILE_AGE_LIMIT_OPTIONS)
        .select("path", "length", F.unix_millis("modificationTime"))
        .toDF(*FileInfo._fields)
    )
    return start(listing, load_batch, checkpoint_dir, every)


def stream_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of fact batch rows, which may arrive out of order.

    The fact table stores each value's load and row number, so a late-arriving older row cannot
    overwrite its correction. Loads are not logged because one load may span several micro-batches.
    """

    def upsert_batch(batch: DataFrame) -> None:
        with Scratch(warehouse.spark) as scratch:
            apply_loads(
                warehouse, Load(scratch.store(latest_facts(batch)), may_be_late=True)
            )

    return start(batches, upsert_batch, checkpoint_dir, every)


def stream_pulls(
    warehouse: Warehouse,
    pages: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    landing_dir: str | None = None,
) -> StreamingQuery:
    """Load a stream of API pages. Pulls may arrive out of order.

    When a new page arrives for a known pull, the pull is reloaded with its earlier pages from
    ``landing_dir``. If those are unavailable, it is recorded in the problems table like any other
    failed pull.
    """
    spark = warehouse.spark
    read_history = landing_dir and (
        lambda: spark.read.schema(API_PAGES.ddl).parquet(landing_dir)
    )

    def load_batch(batch: DataFrame) -> None:
        with Scratch(spark) as scratch:
            prepared = prepare_pulls(
                warehouse, batch, lookback_days, utc_now(), scratch, read_history
            )
            apply_loads(warehouse, prepared)

    return start(pages, load_batch, checkpoint_dir, every)
