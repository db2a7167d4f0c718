"""Queries that fit models to the usage and survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.kpis import Kpis
from seatledger.models.calibration import fit_minutes_per_day
from seatledger.models.churn import backtest_churn
from seatledger.models.segments import segment_users
from seatledger.models.themes import assign_themes, summarize_themes
from seatledger.schemas import RESPONSES
from seatledger.sources.scratch import Scratch


def fit_multipliers_from_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each tool's minutes saved per active day from survey responses."""
    kpis = Kpis.of_folder(spark, folder)
    return fit_minutes_per_day(kpis.table(RESPONSES), kpis.facts)


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn risk per user and tool, with the actual outcome in the held-out latest month."""
    return backtest_churn(Kpis.of_folder(spark, folder).facts, Scratch(spark))


def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment users by tool usage, to target training and licence bundles."""
    return segment_users(Kpis.of_folder(spark, folder).facts, Scratch(spark))


def survey_task_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the tasks that respondents say benefit most into themes, with time saved per theme."""
    responses_df = Kpis.of_folder(spark, folder).table(RESPONSES)
    return summarize_themes(assign_themes(responses_df, Scratch(spark)))
