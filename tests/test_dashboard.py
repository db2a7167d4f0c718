import csv
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from seatledger.jobs import dashboard
from seatledger.jobs.dashboard import publish_dashboard
from seatledger.jobs.export import read_export
from seatledger.kpis import Kpis
from seatledger.operators import activity
from seatledger.operators.rollups import filter_by_grain, build_presence_rollup
from seatledger.plans import (
    adoption_sql,
    data_quality_sql,
    retention_sql,
    tool_detail_sql,
)
from seatledger.sources.scratch import Scratch
from tests.builders import ANA, fact, facts, on, rows, tool
from tests.comparison import assert_matches_sql
from tests.shuffles import collect_shuffles

AS_OF = datetime(2026, 6, 15)

ROLLUP_QUERIES = {
    "adoption_weekly": adoption_sql.ADOPTION_WEEKLY,
    "adoption_retention": retention_sql.RETENTION_MONTHLY,
    "methodology_gaps": data_quality_sql.COVERAGE_GAPS,
    "tool_seats": tool_detail_sql.LATEST_SEAT_SNAPSHOT,
    "tool_messages": f"FROM ({tool_detail_sql.POWER_USERS}) WHERE month = '2026-03-01'",
    "tool_top_users": f"FROM ({tool_detail_sql.TOP_USERS}) WHERE month = '2026-03-01'",
    "tool_models": tool_detail_sql.MODEL_FAMILY_USAGE,
    "tool_features": tool_detail_sql.FEATURE_USAGE,
    "tool_categories": tool_detail_sql.MESSAGES_BY_CATEGORY,
    "tool_credits": tool_detail_sql.CREDITS_MONTHLY,
}


def contents(folder: Path) -> dict[str, list[list[str]]]:
    """Return each CSV file's header and sorted records, keyed by relative path."""
    files = {}
    for path in folder.rglob("*.csv"):
        header, *records = csv.reader(path.read_text().splitlines())
        files[str(path.relative_to(folder))] = [header, *sorted(records)]
    return files


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    """Publish the dashboard once and return its folder, tables and materialized DataFrames."""
    folder = tmp_path_factory.mktemp("dashboard") / "pages"
    tables = {}
    stored_dfs = []
    store = Scratch.store
    export = dashboard.export_tables
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Scratch, "store", lambda *args: stored_dfs.append(args[1]) or store(*args)
        )
        patch.setattr(
            dashboard,
            "export_tables",
            lambda *args: tables.update(args[0]) or export(*args),
        )
        kpis = Kpis.of_folder(spark, str(data_dir / "sf0.001"))
        publish_dashboard(kpis, str(folder), on("03-01"), as_of=AS_OF)
    return folder, tables, stored_dfs


@pytest.mark.parametrize("name", ROLLUP_QUERIES)
def test_table_derived_from_rollup_matches_reference_sql(
    spark, data_dir, published, name
):
    folder, tables, _ = published
    exported_df = read_export(spark, str(folder / name), tables[name].schema)
    if name == "methodology_gaps":
        exported_df = exported_df.fillna("", "missing_sources")
    assert_matches_sql(exported_df, ROLLUP_QUERIES[name], str(data_dir / "sf0.001"))


def test_fact_table_has_four_scans_with_one_filtered_by_tool(published, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    _, tables, stored_dfs = published
    plans = (
        df._jdf.queryExecution().sparkPlan() for df in [*stored_dfs, *tables.values()]
    )
    scans = re.findall("FileScan.*fact_usage_daily.*", "".join(map(str, plans)))
    assert len(scans) == 4
    assert sum("EqualTo(tool_id,chatgpt)" in scan for scan in scans) == 1


def test_presence_rollup_shuffles_few_rows_per_seat(spark):
    days = [on("1966-03-02") + timedelta(days=9 * n) for n in range(400)]
    usage_df = facts(
        spark, *(fact("05-04", ANA) | {"date": day} for day in [*days, None])
    )
    presence_df = build_presence_rollup(usage_df)
    for grain, with_period in (
        ("week", activity.with_week),
        ("month", activity.with_month),
    ):
        periods_df = filter_by_grain(presence_df, grain).select("user_id", grain)
        assert sum(shuffle.rows for shuffle in collect_shuffles(periods_df)) < 60
        assert rows(periods_df) == rows(
            with_period(usage_df).select("user_id", grain).distinct()
        )
