"""Queries on landed API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.jobs.api_pulls import load_pulls, summarize_source_outcomes
from seatledger.jobs.identities import load_mapping
from seatledger.operators.api_pages import CODING_USAGE, CONVERSATION_LOG, ORG_METRICS
from seatledger.plans.trial import create_empty_warehouse, create_trial_warehouse
from seatledger.schemas import API_PAGES, FACTS, INGEST_LOG, USER_MAPPING, USERS
from seatledger.sources.tables import read_table


def conversation_log_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Count conversations per pull, user and day, resolving account ids via the user directory."""
    return CONVERSATION_LOG.facts(read_table(spark, folder, API_PAGES))


def coding_usage_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return coding assistant activity, sessions, lines and commits per pull, user and day."""
    return CODING_USAGE.facts(read_table(spark, folder, API_PAGES))


def org_metrics_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return organization-level active and engaged user counts per pull and day."""
    return ORG_METRICS.facts(read_table(spark, folder, API_PAGES))


def api_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all API pages as a dry run and return the outcome of each pull."""
    warehouse = create_trial_warehouse(spark, folder, FACTS, USERS, INGEST_LOG)
    return load_pulls(warehouse, read_table(spark, folder, API_PAGES))


def payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ``api_payload_ingest`` outcomes per API, including APIs with no landed pages."""
    return summarize_source_outcomes(api_payload_ingest(spark, folder))


def user_mapping_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the identity mapping in an empty warehouse from the seed table and user directory."""
    warehouse = create_empty_warehouse(spark)
    seed, pages = (
        read_table(spark, folder, table) for table in (USER_MAPPING, API_PAGES)
    )
    load_mapping(warehouse, seed, pages)
    return warehouse.read(USER_MAPPING)
