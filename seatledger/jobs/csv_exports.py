"""Load vendor exports, rosters and survey files from a DataFrame of CSV lines.

All files are loaded in a single pass. When several files contain the same key, the file whose name
sorts last wins, as if the files had been loaded sequentially in name order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import utc_timestamp_literal, utc_now
from seatledger.functions.numeric import zero_if_null
from seatledger.jobs.loads import Load, run_loads
from seatledger.jobs.problems import build_problem_rows
from seatledger.jobs.running import run_concurrently
from seatledger.operators.audit import load_summary_aggregates
from seatledger.operators.diagnostics import summarize_record_warnings
from seatledger.operators.exports import extract_export_facts, export_source_name
from seatledger.operators.keyed import keep_last_small_groups
from seatledger.operators.layouts import (
    detect_file_layouts,
    get_rejected_files,
    parse_typed_records,
)
from seatledger.operators.members import get_statuses_from_records
from seatledger.operators.people import is_user_level, extract_roster_users
from seatledger.operators.responses import is_valid_response, normalize_responses
from seatledger.schemas import DROP_LINES, FACTS, INGEST_LOG
from seatledger.sources.csv_files import LineStats
from seatledger.sources.routes import ROSTER, ROUTES, SURVEY, TOOL_ROUTES
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse

# The minimum line count that justifies a task, and the approximate line count of one input block.
_MIN_LINES_PER_TASK = 5_000
_LINES_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class ParsedFiles:
    """Detected layouts of all files, plus the routes and typed records of the valid files."""

    layouts: DataFrame
    routes: frozenset[str]
    records: DataFrame

    def refusals(self) -> DataFrame:
        """Return a problem row for each rejected file."""
        return build_problem_rows(
            get_rejected_files(self.layouts), "skipped_file", "file_name", "fault"
        )

    def warnings(self) -> DataFrame:
        """Return record-level warnings for the valid files as problem rows."""
        column_mapping = {"file_name": "subject", "value": "detail"}
        return summarize_record_warnings(self.records).withColumnsRenamed(
            column_mapping
        )


def parse_files(
    lines: DataFrame, scratch: Scratch, extent: LineStats | None = None
) -> ParsedFiles:
    """Detect each file's layout from its header. Records are parsed lazily."""
    valid_routes = F.collect_set(F.when(F.col("fault").isNull(), F.col("route")))
    layouts = detect_file_layouts(lines, extent)
    layouts, metrics = scratch.measure(
        layouts, routes=valid_routes, size=F.max("all_lines")
    )
    lines = _repartition_small_load(lines, metrics["size"] or 0)
    records = parse_typed_records(lines, layouts, sorted(metrics["routes"]))
    return ParsedFiles(layouts, frozenset(metrics["routes"]), records)


def prepare_lines(
    lines: DataFrame,
    loaded_at: datetime,
    scratch: Scratch,
    extent: LineStats | None = None,
) -> Load:
    """Build a ``Load`` from CSV lines, with one outcome row per file."""
    spark = lines.sparkSession
    parsed = parse_files(lines, scratch, extent)
    parsed = replace(parsed, records=scratch.store(parsed.records))

    def extract_facts() -> DataFrame | None:
        tools = parsed.routes.intersection(TOOL_ROUTES)
        return (
            scratch.store(extract_export_facts(parsed.records, tools))
            if tools
            else None
        )

    file_facts, warnings = run_concurrently(
        spark, extract_facts, lambda: scratch.store(parsed.warnings())
    )
    facts, outcomes = run_concurrently(
        spark,
        lambda: (
            None
            if file_facts is None
            else scratch.store(_deduplicate_facts(file_facts, loaded_at))
        ),
        lambda: scratch.store(_build_file_outcomes(parsed, file_facts)),
    )
    has_member_status = any(
        "status" in ROUTES[route].aliases for route in parsed.routes
    )
    return Load(
        facts=facts,
        roster=(
            extract_roster_users(parsed.records) if ROSTER in parsed.routes else None
        ),
        responses=(
            normalize_responses(parsed.records) if SURVEY in parsed.routes else None
        ),
        members=(
            get_statuses_from_records(parsed.records) if has_member_status else None
        ),
        journal={INGEST_LOG: _build_log_rows(outcomes, loaded_at)},
        problems=parsed.refusals().unionByName(warnings),
        outcomes=outcomes.drop("min_date", "max_date"),
        order="file_name",
    )


def load_lines(
    warehouse: Warehouse, lines: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Load the files and return each file's route, outcome, loaded row count and skip reason."""
    return run_loads(warehouse, partial(prepare_lines, lines, loaded_at or utc_now()))[
        0
    ]


def _repartition_small_load(lines: DataFrame, line_count: int) -> DataFrame:
    """Repartition a load that has fewer input blocks than the cluster has cores.

    Parsing a line costs far more than shuffling it. Larger loads already have enough input blocks
    to be evenly distributed.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if not _MIN_LINES_PER_TASK < line_count < cores * _LINES_PER_BLOCK:
        return lines
    return lines.repartition(
        min(cores, math.ceil(line_count / _MIN_LINES_PER_TASK)), *DROP_LINES.key
    )


def _deduplicate_facts(file_facts: DataFrame, loaded_at: datetime) -> DataFrame:
    facts_with_source = file_facts.withColumn(
        "source", export_source_name(F.col("tool_id"))
    )
    null_columns = {
        name: F.lit(None).cast(FACTS.columns[name])
        for name in ("feed", "load_id", "row_no")
    }
    lineage = {"ingested_at": utc_timestamp_literal(loaded_at), **null_columns}
    return keep_last_small_groups(
        facts_with_source, FACTS.key, ["file_name"]
    ).withColumns(lineage)


def _build_file_outcomes(
    parsed: ParsedFiles, file_facts: DataFrame | None
) -> DataFrame:
    """Build one outcome row per file.

    ``rows_loaded`` counts distinct facts for tool exports and valid records for rosters and surveys.
    """
    route = F.col("route")
    file_stats = (
        parsed.records.filter(route.isin(ROSTER, SURVEY))
        .groupBy("file_name")
        .agg(
            F.count_if(
                is_valid_response() | ((route == ROSTER) & is_user_level())
            ).alias("rows_loaded"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )
    if file_facts is not None:
        file_stats = file_stats.unionByName(
            file_facts.groupBy("file_name").agg(*load_summary_aggregates())
        )
    is_loaded = F.col("fault").isNull()
    return parsed.layouts.join(file_stats, "file_name", "left").select(
        "file_name",
        route,
        F.when(is_loaded, "loaded").otherwise("skipped").alias("outcome"),
        F.when(is_loaded, zero_if_null("rows_loaded")).alias("rows_loaded"),
        F.col("fault").alias("reason"),
        "min_date",
        "max_date",
    )


def _build_log_rows(outcomes: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build the ingest log rows for loaded files.

    Tool exports with no facts are excluded so that they cannot make a stale source look fresh.
    """
    route = F.col("route")
    rows_loaded = F.col("rows_loaded")
    is_tool_export = route.isin(*TOOL_ROUTES)
    return outcomes.filter(
        rows_loaded.isNotNull() & (~is_tool_export | (rows_loaded > 0))
    ).select(
        F.when(is_tool_export, export_source_name(route))
        .otherwise(route)
        .alias("source"),
        F.col("file_name").alias("file_or_run"),
        rows_loaded,
        "min_date",
        "max_date",
        utc_timestamp_literal(loaded_at).alias("ingested_at"),
    )
