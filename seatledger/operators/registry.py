"""Configuration tables for licensed tools and the versioned task-time model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.numeric import zero_if_null
from seatledger.operators.keyed import keep_last
from seatledger.schemas import MULTIPLIERS, TOOLS

# How a tool's usage can be measured: by API, by admin export, by vendor report, or self-reported.
DATA_QUALITY_LEVELS = ("api", "export", "vendor", "survey")

# Burdened labor cost in dollars per hour, unless overridden in the configuration.
DEFAULT_HOURLY_RATE = 85.0


def apply_registry_defaults(registry: DataFrame) -> DataFrame:
    """Fill nulls with defaults: the tool ID as name, an empty vendor, and zero costs and seats."""
    numeric_cols = ("monthly_cost_per_seat", "monthly_flat_cost", "licensed_seats")
    defaults = {
        "display_name": F.coalesce("display_name", "tool_id"),
        "vendor": F.coalesce("vendor", F.lit("")),
        **{name: zero_if_null(name) for name in numeric_cols},
    }
    return registry.withColumns(defaults).select(*TOOLS.columns)


def is_valid_tool() -> Column:
    """Check that a tool has a known data quality level, which must accompany all its metrics."""
    return F.col("data_quality").isin(*DATA_QUALITY_LEVELS).eqNullSafe(True)


def measurement_catalog(tools: DataFrame) -> DataFrame:
    """Return each tool's data quality level and licensed seat count."""
    return tools.select(
        "tool_id", "display_name", "vendor", "data_quality", "licensed_seats"
    )


def monthly_licence_cost() -> Column:
    return F.col("licensed_seats") * F.col("monthly_cost_per_seat") + F.col(
        "monthly_flat_cost"
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the task-time entries that are missing a version, a tool or either estimate."""
    return entries.select("entry_id", _rejection_reason().alias("fault")).dropna(
        subset="fault"
    )


def build_multipliers(entries: DataFrame) -> DataFrame:
    """Return minutes saved per tool, metric and version, keeping the entire last entry per key."""
    multipliers = entries.filter(_rejection_reason().isNull()).select(
        "tool_id",
        F.explode(F.array_compact("metrics")).alias("metric"),
        F.coalesce("unit", F.lit("")).alias("unit"),
        F.col("conservative").alias("minutes_saved_conservative"),
        F.col("expected").alias("minutes_saved_expected"),
        F.coalesce("basis", F.lit("")).alias("basis"),
        "version",
        "entry_id",
    )
    return keep_last(multipliers, MULTIPLIERS.key, ["entry_id"]).select(
        *MULTIPLIERS.columns
    )


def current_version(multipliers: DataFrame) -> Column:
    """Return the lexicographically greatest version as a scalar subquery."""
    return multipliers.agg(F.max("version")).scalar()


def current_multipliers(multipliers: DataFrame) -> DataFrame:
    """Filter to the current version, which is shared by all tools and applies retroactively."""
    return multipliers.filter(F.col("version") == current_version(multipliers))


def _rejection_reason() -> Column:
    return (
        F.when(F.coalesce("version", F.lit("")) == "", "no version")
        .when(F.col("tool_id").isNull(), "no tool")
        .when(F.col("conservative").isNull(), "no conservative estimate")
        .when(F.col("expected").isNull(), "no expected estimate")
    )
