"""Build the user dimension from HR rosters, with placeholders for users not in any roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.cells import normalize_keyword
from seatledger.operators.keyed import keep_last
from seatledger.schemas import ORG_LEVEL, UNMAPPED, USERS
from seatledger.sources.routes import ROSTER

# Lowercase values of a roster's active column that indicate the user has left.
INACTIVE_VALUES = ("0", "false", "no", "n", "inactive", "terminated")


def is_user_level() -> Column:
    """Check whether a row is user-level rather than organization-level."""
    return F.col("user_id") != ORG_LEVEL


def extract_roster_users(records: DataFrame) -> DataFrame:
    """Return one row per roster user, keeping the entire last record by file name and line."""
    name = F.when(F.col("has_name"), F.col("name")).otherwise(_email_local_part())
    department = F.when(F.col("has_department"), F.col("department")).otherwise(
        UNMAPPED
    )
    users = records.filter((F.col("route") == ROSTER) & is_user_level()).select(
        "user_id",
        name.alias("display_name"),
        department.alias("department"),
        F.col("role").alias("role_family"),
        F.col("rate").alias("burdened_rate"),
        F.coalesce(
            ~normalize_keyword("active").isin(*INACTIVE_VALUES), F.lit(True)
        ).alias("active"),
        "file_name",
        "line_no",
    )
    return keep_last(users, USERS.key, ["file_name", "line_no"]).select(*USERS.columns)


def build_unmapped_users(rows: DataFrame, known_users: DataFrame) -> DataFrame:
    """Build a placeholder user for each user_id in ``rows`` that is not in ``known_users``."""
    user_ids = rows.filter(is_user_level()).select("user_id").distinct()
    return user_ids.join(known_users.select("user_id"), "user_id", "left_anti").select(
        "user_id",
        _email_local_part().alias("display_name"),
        F.lit(UNMAPPED).alias("department"),
        F.lit(None).cast("string").alias("role_family"),
        F.lit(None).cast("double").alias("burdened_rate"),
        F.lit(True).alias("active"),
    )


def with_department(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add each user's current department. Aggregate per user beforehand to avoid join skew."""
    joined = rows.join(users.select("user_id", "department"), "user_id", "left")
    return joined.withColumn("department", F.coalesce("department", F.lit(UNMAPPED)))


def _email_local_part() -> Column:
    return F.substring_index("user_id", "@", 1)
