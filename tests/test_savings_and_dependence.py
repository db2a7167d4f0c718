"""Test hard savings ROI and dependence summaries with synthetic ledgers and survey responses."""

import pytest

from seatledger.operators.responses import summarize_dependence_answers
from seatledger.operators.returns import roi_with_hard_savings
from seatledger.plans import value, value_sql
from seatledger.schemas import FACTS, HARD_SAVINGS, RESPONSES, USERS
from seatledger.sources.tables import local_table, read_table
from tests.builders import ANA, BO, CY, on, rows, table, tool
from tests.comparison import assert_matches_sql


def compute_roi_with_savings(spark, views, entries):
    ledger = local_table(spark, entries, HARD_SAVINGS.ddl)
    return roi_with_hard_savings(views.hours_saved, ledger, views.tools)


def test_roi_from_stored_ledger_matches_reference_sql(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    path = tmp_path / "hard_savings.parquet"
    usage = read_table(spark, folder, FACTS)
    ledger = usage.selectExpr(
        "tool_id", "date + 45 AS date", "round(value) - 3 AS dollars"
    )
    ledger.write.parquet(str(path))
    statement = f"WITH hard_savings AS (FROM '{path}/*.parquet') {value_sql.ROI_WITH_HARD_SAVINGS}"
    assert_matches_sql(
        value.hard_savings_roi(spark, folder, str(tmp_path)), statement, folder
    )


def test_response_is_counted_once_per_group(spark):
    columns = ("user_id", "dependence", "tools_used", "weekly_minutes_saved_mid")
    records = [
        (ANA, "\u00a0A Lot\t", "claude, claude,,rovo", 120.0),
        (ANA, "a lot", None, None),
        (BO, " ", "claude", 30.0),
        (CY, None, "", None),
    ]
    responses = [
        {"survey_date": on("05-15"), **dict(zip(columns, row))} for row in records
    ]
    users = table(
        spark, USERS, [{"user_id": ANA, "department": "Legal"}, {"user_id": BO}]
    )
    assert rows(
        summarize_dependence_answers(table(spark, RESPONSES, responses), users).drop(
            "month"
        )
    ) == [
        ("all", "all", "(no answer)", 2, 0.5, 30),
        ("all", "all", "a lot", 2, 0.5, 120),
        ("department", "(unmapped)", "(no answer)", 2, 1, 30),
        ("department", "Legal", "a lot", 2, 1, 120),
        ("tool", "claude", "(no answer)", 1, 0.5, 30),
        ("tool", "claude", "a lot", 1, 0.5, 120),
        ("tool", "rovo", "a lot", 1, 1, 120),
    ]
