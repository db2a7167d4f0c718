"""Data quality checks for source freshness, cross-source consistency, and restatements."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import utc_timestamp_literal
from seatledger.functions.numeric import zero_if_null
from seatledger.operators.activity import FACT_KEY, with_month
from seatledger.operators.partitioning import repartition_by_key
from seatledger.schemas import FACTS

# Manual exports arrive monthly, so allow one month plus a short grace period.
STALE_AFTER_DAYS = 35


def load_summary_aggregates() -> list[Column]:
    """Return the row count and date range aggregates recorded in the load log."""
    return [
        F.count("*").alias("rows_loaded"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ]


def source_freshness(load_log: DataFrame) -> DataFrame:
    """Return the latest data date, last ingestion time, and total rows loaded per source."""
    return load_log.groupBy("source").agg(
        F.max("max_date").alias("latest_data_date"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.sum("rows_loaded").alias("total_rows_loaded"),
    )


def stale_sources(
    load_log: DataFrame, as_of: datetime, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return sources last loaded more than ``days`` before ``as_of``, regardless of data date."""
    is_stale = F.col("last_ingested_at") < utc_timestamp_literal(
        as_of - timedelta(days=days)
    )
    return (
        source_freshness(load_log).filter(is_stale).select("source", "last_ingested_at")
    )


def source_overlaps(facts: DataFrame) -> DataFrame:
    """Summarize overlaps and value conflicts between sources per month, tool and metric.

    ``value_removed`` is the amount that would be double counted without reconciliation.
    """
    per_fact = (
        repartition_by_key(with_month(facts), *FACT_KEY)
        .groupBy("month", *FACT_KEY)
        .agg(
            (F.count("*") > 1).alias("shared"),
            (F.max("value") - F.min("value")).alias("gap"),
            (F.sum("value") - F.max("value")).alias("removed"),
        )
    )
    per_metric = per_fact.groupBy("month", "tool_id", "metric").agg(
        F.count("*").alias("facts"),
        F.count_if("shared").alias("shared_facts"),
        F.count_if(F.col("gap") > 0).alias("conflicting_facts"),
        F.max("gap").alias("largest_gap"),
        F.sum("removed").alias("value_removed"),
    )
    return per_metric.filter(F.col("shared_facts") > 0)


def compute_restatement_impact(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize how upserting ``incoming`` (one row per key) would change each month's facts."""
    new_value = F.col("value")
    old_value = F.col("stored_value")
    existing = stored.select(*FACTS.key, new_value.alias("stored_value"))
    joined = with_month(incoming).join(existing, list(FACTS.key), "left")
    return joined.groupBy("month", "tool_id", "source", "metric").agg(
        F.count_if(old_value.isNull()).alias("inserted"),
        F.count_if(new_value != old_value).alias("changed"),
        F.count_if(new_value == old_value).alias("unchanged"),
        F.sum(new_value - zero_if_null(old_value)).alias("net_change"),
    )
