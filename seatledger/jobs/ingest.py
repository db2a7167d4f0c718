"""Daily ingestion job: load the configuration, drop folder and API pulls in a single run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import utc_now
from seatledger.jobs.api_pulls import prepare_pulls
from seatledger.jobs.drop_folder import archive_loaded, prepare_folder
from seatledger.jobs.identities import backfill_identities
from seatledger.jobs.initialize import initialize
from seatledger.jobs.loads import is_identity_resolution_enabled, run_loads
from seatledger.operators.api_pages import LOOKBACK_DAYS
from seatledger.sources.configuration import Configuration
from seatledger.sources.csv_files import WrapLimits
from seatledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IngestReport:
    """Outcomes for each file and, if API pages were provided, each new pull."""

    files: DataFrame
    pulls: DataFrame | None = None

    def refused_anything(self) -> bool:
        """Return whether any file was skipped or any pull failed, which needs investigation."""
        tables = [table for table in (self.files, self.pulls) if table is not None]
        return not all(
            table.filter(F.col("outcome") != "loaded").isEmpty() for table in tables
        )


def ingest(
    warehouse: Warehouse,
    configuration: Configuration,
    drop_dir: str,
    archive_dir: str | None = None,
    pages: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    loaded_at: datetime | None = None,
    resolve_identities: bool = False,
    limits: WrapLimits = WrapLimits(),
    reload_pulls: bool = False,
) -> IngestReport:
    """Initialize the warehouse, then load the drop folder and, if given, the landed API pages.

    Files and pulls have different sources and never overwrite each other's facts, so they are
    prepared concurrently and merged in a single rewrite of the affected partitions.

    With ``resolve_identities``, a warehouse that has never been backfilled is backfilled first.
    This load and all later ones then store their facts under users' current emails.

    Previously loaded pulls are skipped unless ``reload_pulls`` is set. Reloading is required when
    earlier batches of the same facts have been replayed.
    """
    loaded_at = loaded_at or utc_now()
    initialize(warehouse, configuration)
    if resolve_identities and not is_identity_resolution_enabled(warehouse):
        backfill_identities(warehouse)
    prepare_steps = [
        partial(prepare_folder, warehouse, drop_dir, archive_dir, loaded_at, limits)
    ]
    if pages is not None:
        pull_args = warehouse, pages, lookback_days, loaded_at
        prepare_steps.append(partial(prepare_pulls, *pull_args, again=reload_pulls))
    outcomes = run_loads(warehouse, *prepare_steps)
    archive_loaded(warehouse, drop_dir, archive_dir)
    return IngestReport(*outcomes)
