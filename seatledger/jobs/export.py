"""Export the KPI tables as CSV with headers, so BI tools need no calculations of their own."""

from __future__ import annotations

import copy
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatledger.functions.calendar import utc_now
from seatledger.jobs.running import run_concurrently
from seatledger.kpis import Kpis
from seatledger.operators.adoption import add_seat_utilization
from seatledger.operators.hours import HOURS_SAVED
from seatledger.sources.files import Files, literal_path
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import local_table

EXPORTED_VIEWS = (
    "kpi_adoption_monthly",
    "kpi_engagement_monthly",
    "kpi_retention_monthly",
    "kpi_hours_saved_monthly",
    "kpi_roi_monthly",
    "kpi_survey_summary",
    "v_department_monthly",
    "v_source_freshness",
    "v_multiplier_current",
)

# Standard CSV: quotes are doubled rather than backslash-escaped, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_kpis(kpis: Kpis, out_dir: str) -> DataFrame:
    """Write each exported view with ``export_tables``, and return its header and row count."""
    with Scratch(kpis.facts.sparkSession) as scratch:
        kpis = materialize_shared_views(kpis, scratch)
        return export_tables(
            {name: kpis.view(name) for name in EXPORTED_VIEWS}, out_dir
        )


def materialize_shared_views(kpis: Kpis, scratch: Scratch) -> Kpis:
    """Materialize the two aggregates that most views depend on, to avoid rescanning the facts."""
    materialized = copy.copy(kpis)
    usage, materialized.engaged_user_months = run_concurrently(
        kpis.facts.sparkSession,
        lambda: scratch.store(materialized.users_and_hours),
        lambda: scratch.store(materialized.engaged_user_months),
    )
    materialized.users_and_hours = usage
    materialized.adoption = add_seat_utilization(
        usage.filter("has_adoption"), materialized.tools
    )
    materialized.hours_saved = usage.filter("has_hours").select(
        "month", "tool_id", *HOURS_SAVED
    )
    return materialized


def export_tables(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as ``<out_dir>/<name>/<name>.csv`` and return its header and row count.

    A table too large for one file continues in ``<name>-2.csv`` and so on. All tables are staged
    and read back before any is published, so a failed run leaves the previous export intact.
    Replaced tables are moved to ``<out_dir>.history/<time>/``.
    """
    spark = next(iter(tables.values())).sparkSession
    files = Files(spark)
    run_dir = f"{files.qualified(out_dir)}.history/{utc_now():%Y%m%dT%H%M%S%f}"
    write_steps = (
        partial(_write_table, rows, name, run_dir) for name, rows in tables.items()
    )
    write_results = run_concurrently(spark, *write_steps)
    for name in tables:
        if files.exists(f"{out_dir}/{name}"):
            files.move(f"{out_dir}/{name}", f"{run_dir}/{name}")
        files.move(f"{run_dir}/{name}.new", f"{out_dir}/{name}")
    return local_table(
        spark, write_results, "table_name string, header string, row_count bigint"
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported table, validating its header against the schema."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT, enforceSchema=False)
    return reader.csv(literal_path(path), mode="FAILFAST")


def _write_table(rows: DataFrame, name: str, run_dir: str) -> tuple[str, str, int]:
    path = f"{run_dir}/{name}.new"
    files = Files(rows.sparkSession)
    # The rebalance hint produces a single file for small tables and splits larger ones as needed.
    rows.hint("rebalance").write.options(**CSV_DIALECT).csv(path)
    for number, part in enumerate(files.list_files(path, ".csv"), start=1):
        files.move(part.path, f"{path}/{name}{f'-{number}' if number > 1 else ''}.csv")
    return (
        name,
        ",".join(rows.columns),
        read_export(rows.sparkSession, path, rows.schema).count(),
    )
