"""Data quality queries for source freshness, consistency and coverage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seatledger.functions.calendar import utc_now
from seatledger.kpis import Kpis
from seatledger.operators import audit, coverage
from seatledger.operators.registry import measurement_catalog
from seatledger.schemas import INGEST_LOG
from seatledger.sources.scratch import Scratch


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest data date and last ingestion time for each source."""
    return Kpis.of_folder(spark, folder).freshness


def stale_sources(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the sources last ingested more than 35 days before ``as_of`` (default: now)."""
    return audit.stale_sources(
        Kpis.of_folder(spark, folder).table(INGEST_LOG), as_of or utc_now()
    )


def source_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find usage reported by multiple sources and quantify the discrepancies."""
    return audit.source_overlaps(Kpis.of_folder(spark, folder).facts)


def tool_measurement_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tool's declared measurement method and licensed seat count."""
    return measurement_catalog(Kpis.of_folder(spark, folder).tools)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual data coverage by tool and month, with the spend excluded from ROI."""
    kpis = Kpis.of_folder(spark, folder)
    coverage_df = coverage.summarize_monthly_coverage(
        kpis.facts, kpis.current_multipliers
    )
    return coverage.coverage_gaps(
        Scratch(spark).store(coverage_df), kpis.tool_mentions, kpis.tools
    )
