"""Queries on CSV files staged as a table of raw lines.

Rejected files are recorded in a problems table in scratch storage, and its location is logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.jobs.csv_exports import load_lines, parse_files
from seatledger.jobs.problems import record_problems
from seatledger.jobs.rebuild import input_fingerprint
from seatledger.operators import diagnostics, exports, fingerprints, layouts, responses
from seatledger.plans.trial import create_empty_warehouse, create_trial_warehouse
from seatledger.schemas import DROP_LINES, INGEST_LOG, RESPONSES, USERS
from seatledger.sources.configuration import read_configuration
from seatledger.sources.routes import CHAT_ROUTES, ROSTER, SURVEY, TOOL_ROUTES
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import read_table


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV file's route and whether the file can be loaded."""
    layouts_df = layouts.detect_file_layouts(read_table(spark, folder, DROP_LINES))
    return layouts_df.select(
        "file_name", "route", F.col("fault").isNull().alias("loadable")
    )


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and normalized header names of each file."""
    return layouts.list_header_columns(
        layouts.detect_file_layouts(read_table(spark, folder, DROP_LINES))
    )


def harmonize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's role-to-column mapping, to detect schema drift before loading."""
    return layouts.map_roles_to_columns(
        layouts.detect_file_layouts(read_table(spark, folder, DROP_LINES))
    )


def source_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's size and SHA-256, plus one fingerprint of all files and the config."""
    lines_df = fingerprints.filter_csv_lines(read_table(spark, folder, DROP_LINES))
    fingerprint = input_fingerprint(read_configuration(spark, folder), lines=lines_df)
    return fingerprints.compute_file_digests(lines_df).withColumn(
        "fingerprint", F.lit(fingerprint)
    )


def ingest_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the warnings that ingestion would produce, by file and offending value."""
    return diagnostics.summarize_record_warnings(
        _read_records(spark, folder, *TOOL_ROUTES, SURVEY)
    )


def daily_activity_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract active flags and message counts from chat exports at user-day grain."""
    return exports.extract_daily_chat_facts(_read_records(spark, folder, *CHAT_ROUTES))


def period_activity_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract active days and messages from short chat export periods, dated at period start."""
    return exports.extract_period_chat_facts(_read_records(spark, folder, *CHAT_ROUTES))


def chatgpt_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract ChatGPT facts at any grain, including counters, breakdowns and seat snapshots."""
    return _read_export_facts(spark, folder, "chatgpt").drop("tool_id")


def claude_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract facts at any grain from the per-user Claude and Claude Code chat exports."""
    return _read_export_facts(spark, folder, "claude", "claude_code")


def copilot_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract daily active flags and accepted suggestions from Copilot exports."""
    return _read_export_facts(spark, folder, "copilot").drop("tool_id")


def rovo_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract organization-level active users and actions from Rovo's per-app trend exports.

    A date without an overall row is recorded as a problem: its user count is only a lower bound.
    """
    records_df = _read_records(spark, folder, "rovo", warn=True)
    return exports.extract_export_facts(records_df, ["rovo"]).drop("tool_id")


def pwin_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract draft counts, document counts and active flags from pWin exports."""
    return _read_export_facts(spark, folder, "pwin").drop("tool_id")


def icertis_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract reviewed agreement counts from Icertis exports, at user or organization level."""
    return _read_export_facts(spark, folder, "icertis").drop("tool_id")


def survey_band_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct time-saved answer to its band and midpoint in minutes per week."""
    return responses.profile_band_answers(_read_records(spark, folder, SURVEY))


def survey_tool_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct tools-used answer to its list of tool IDs."""
    return responses.profile_tool_answers(_read_records(spark, folder, SURVEY))


def roster_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the roster files into a trial warehouse and return the user table."""
    warehouse = create_trial_warehouse(spark, folder, USERS, INGEST_LOG)
    load_lines(warehouse, _read_route_lines(spark, folder, ROSTER))
    return warehouse.read(USERS)


def survey_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pulse survey files into a trial warehouse and return the response table."""
    warehouse = create_trial_warehouse(spark, folder, RESPONSES, INGEST_LOG)
    load_lines(warehouse, _read_route_lines(spark, folder, SURVEY))
    return warehouse.read(RESPONSES)


def _read_route_lines(spark: SparkSession, folder: str, *routes: str) -> DataFrame:
    return layouts.filter_by_routes(read_table(spark, folder, DROP_LINES), *routes)


def _read_records(
    spark: SparkSession, folder: str, *routes: str, warn: bool = False
) -> DataFrame:
    parsed = parse_files(_read_route_lines(spark, folder, *routes), Scratch(spark))
    problems_df = (
        parsed.refusals().unionByName(parsed.warnings()) if warn else parsed.refusals()
    )
    record_problems(create_empty_warehouse(spark), problems_df)
    return parsed.records


def _read_export_facts(spark: SparkSession, folder: str, *routes: str) -> DataFrame:
    return exports.extract_export_facts(_read_records(spark, folder, *routes), routes)
