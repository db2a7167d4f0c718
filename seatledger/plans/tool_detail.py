"""Detailed per-tool usage and seat queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.kpis import Kpis
from seatledger.operators import rollups, seats, tool_usage
from seatledger.schemas import MEMBERS
from seatledger.sources.routes import CHAT_WORKSPACE
from seatledger.sources.scratch import Scratch


def monthly_message_total(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Return a tool's total messages per month."""
    facts = Kpis.of_folder(spark, folder).facts
    return tool_usage.monthly_total(facts, tool_id, "messages", "messages")


def credits_monthly(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Return a tool's total credits used per month."""
    facts = Kpis.of_folder(spark, folder).facts
    return tool_usage.monthly_total(facts, tool_id, "credits_used", "credits")


def messages_by_category(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Return a tool's message counts per month and category."""
    return tool_usage.messages_by_category(Kpis.of_folder(spark, folder).facts, tool_id)


def power_users(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Return a tool's total messages and power user count per month."""
    return tool_usage.power_users(Kpis.of_folder(spark, folder).facts, tool_id)


def top_users(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Return a tool's top users by monthly message count, with their department and credits."""
    kpis = Kpis.of_folder(spark, folder)
    return tool_usage.top_users(kpis.facts, kpis.users, tool_id)


def model_family_usage(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Rank a tool's model families by all-time message count."""
    facts = Kpis.of_folder(spark, folder).facts
    return tool_usage.breakdown_ranking(
        facts, tool_id, "model_messages", "model", Scratch(spark)
    )


def feature_usage(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Rank a tool's built-in features and connectors by all-time usage."""
    facts = Kpis.of_folder(spark, folder).facts
    return tool_usage.breakdown_ranking(
        facts, tool_id, "tool_usage", "feature", Scratch(spark)
    )


def latest_seat_snapshot(
    spark: SparkSession, folder: str, tool_id: str = CHAT_WORKSPACE
) -> DataFrame:
    """Return a tool's latest purchased, enabled, pending and deleted seat counts."""
    kpis = Kpis.of_folder(spark, folder)
    return seats.latest_seat_snapshot(kpis.facts, kpis.tools, tool_id)


def usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate tool usage at user-month, month, total and seat snapshot grains in one pass."""
    return rollups.build_usage_rollup(Kpis.of_folder(spark, folder).facts)


def shelfware_seats(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return seats unused for 60 days and their cost, by default as of the latest fact date."""
    kpis = Kpis.of_folder(spark, folder)
    as_of = as_of or kpis.facts.agg(F.max("date")).first()[0] or date.today()
    members = kpis.table(MEMBERS).filter("enabled")
    return seats.find_shelfware(
        kpis.facts, kpis.tools, kpis.users, members, CHAT_WORKSPACE, as_of
    )


def roster_drift_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts still in use whose roster entry is inactive, missing or unmapped."""
    kpis = Kpis.of_folder(spark, folder)
    return seats.detect_roster_drift(kpis.facts, kpis.users)
