"""User retention and churn queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.kpis import Kpis
from seatledger.operators import retention
from seatledger.operators.identities import resolve_renames
from seatledger.schemas import USER_MAPPING
from seatledger.sources.scratch import Scratch


def retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each month's active users who use the same tool the following month."""
    return Kpis.of_folder(spark, folder).retention


def user_churn_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and churned users per tool and month."""
    return retention.churn_flows(Kpis.of_folder(spark, folder).facts)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention per tool, with users grouped into cohorts by first active month."""
    return retention.cohort_retention(Kpis.of_folder(spark, folder).facts)


def identity_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each former email address to the current one, across any number of renames."""
    return resolve_renames(
        Kpis.of_folder(spark, folder).table(USER_MAPPING), Scratch(spark)
    )


def retention_across_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention by resolved identity, so an email change does not count as churn."""
    renames = identity_chain_resolution(spark, folder)
    return retention.retention_by_person(Kpis.of_folder(spark, folder).facts, renames)
