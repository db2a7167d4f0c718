"""Tests for vendor-specific export rules, using a synthetic drop folder that is parsed once."""

import pytest

from seatledger.jobs.csv_exports import parse_files
from seatledger.operators.diagnostics import summarize_record_warnings
from seatledger.operators.exports import extract_export_facts
from seatledger.operators.people import extract_roster_users
from seatledger.operators.responses import normalize_responses
from seatledger.sources.scratch import Scratch
from tests.builders import ANA, BO, CY, lines, on, rows

FILES = {
    "chatgpt_daily.csv": [
        "Email,Date,Messages",
        f"{ANA},2026-05-04,12",
        f"{BO},2026-05-04,0",
        f"{BO},2026-05-05,5",
        f"{CY},2026-05-05,many",
        f"{CY},Total,17",
    ],
    "chatgpt_repeats.csv": [
        "email,date,messages",
        f"{ANA},2026-05-04,9",
        f"{ANA.upper()},5/4/2026,3",
        ",2026-05-04,40",
        "nan,2026-05-04,-2",
    ],
    "chatgpt_members.csv": [
        "period_start,period_end,email,user_status,messages,credits_used,tool_to_messages",
        f"""2026-05-12,2026-06-11,{ANA},enabled,1123,0,"{{'Search': 95, 'Draw': 0}}\"""",
        f"2026-05-12,2026-06-11,{BO}, Enabled ,0,2.5,",
        f"2026-05-12,2026-06-11,{CY},pending,,,",
        f"soon,never,{CY},enabled,7,,",
    ],
    "chatgpt_year.csv": [
        "period_start,period_end,email,first_active,last_active,active_days,messages,"
        "gpt_messages,model_to_messages",
        f"2025-07-01,2026-06-11,{ANA},2026-04-01,2026-05-30,44,550,60,{{'large': 400}}",
        f"2025-07-01,2026-06-11,{BO},,,3,0,,",
    ],
    "claude_month.csv": [
        "email,period_start,active_days,messages",
        f"{ANA},2026-05-01,10,60",
    ],
    "claude_code_both.csv": [
        "user,day,period,end_date",
        f"{ANA},2026-05-04,2025-01,2026-12-31",
    ],
    "copilot.csv": [
        "email,date,was_active,acceptances",
        f"{ANA},2026-05-04,TRUE,35",
        f"{ANA},2026-05-04,0,",
        f"{BO},2026-05-04,false,0",
        f"{CY},2026-05-04,no,",
    ],
    "rovo_apps.csv": [
        "date,app,active_users,actions",
        "2026-05-04,Wiki,30,100",
        "2026-05-04,Tickets,50,50",
        "5/4/2026, All ,42,160",
        "2026-05-05,Wiki,30,",
        "2026-05-05,Tickets,20,",
        "2026-05-06,Wiki,9,1",
        "2026-05-06,Total,,1",
    ],
    "rovo_weekly.csv": ["Week,Users", "2026-05-04,7"],
    "pwin.csv": [
        "email,date,drafts,docs",
        f"{ANA},2026-05-04,2,7",
        f"{BO},2026-05-04,0,0",
    ],
    "icertis_users.csv": [
        "date,email,ai_reviews",
        "2026-05-04,,3",
        f"2026-05-04,{BO},0",
    ],
    "icertis_totals.csv": ["day,ai_reviews", "2026-05-04,8"],
    "roster_1.csv": [
        "email,name,dept,title,rate,active",
        f"{ANA},Ana,Legal,Counsel,110,yes",
        f"{BO},N/A,,Analyst,$90, Terminated ",
        ",Nobody,Legal,,,",
    ],
    "roster_2.csv": ["mail,is_active", f"{ANA},1", f"{ANA},0"],
    "survey.csv": [
        "timestamp,email,tools,time_saved,task,copilot_days",
        f"2026-05-15,{ANA},Rovo,<30 min,first try,",
        f'2026-05-15 09:00,{ANA},ChatGPT; Abacus,1 - 3 hrs,"two\nlines",2',
        f"2026-05-15,{BO},,Ages,,",
        f",{CY},Abacus,None,,",
    ],
}


@pytest.fixture(scope="module")
def records(spark):
    with Scratch(spark) as scratch:
        yield scratch.store(parse_files(lines(spark, FILES), scratch).records)


@pytest.fixture(scope="module")
def facts_of(records):
    """Return a function mapping a file name to its facts as ``{(MM-dd, user, metric): value}``."""
    fact_rows = extract_export_facts(records).collect()
    return lambda file_name: {
        (f"{row.date:%m-%d}", row.user_id, row.metric): row.value
        for row in fact_rows
        if row.file_name == file_name
    }


def test_daily_record_is_active_unless_message_count_is_zero(facts_of):
    assert facts_of("chatgpt_daily.csv") == {
        ("05-04", ANA, "active"): 1,
        ("05-04", ANA, "messages"): 12,
        ("05-04", BO, "messages"): 0,
        ("05-05", BO, "active"): 1,
        ("05-05", BO, "messages"): 5,
        ("05-05", CY, "active"): 1,
    }


def test_deduplication_keeps_last_record_and_treats_blank_emails_as_one_key(facts_of):
    assert facts_of("chatgpt_repeats.csv") == {
        ("05-04", ANA, "active"): 1,
        ("05-04", ANA, "messages"): 3,
        ("05-04", "", "active"): 1,
        ("05-04", "", "messages"): -2,
    }


def test_member_export_yields_totals_breakdowns_and_seat_snapshot(facts_of):
    assert facts_of("chatgpt_members.csv") == {
        ("05-12", ANA, "messages"): 1123,
        ("05-12", ANA, "tool_usage:Search"): 95,
        ("05-12", BO, "messages"): 0,
        ("05-12", BO, "credits_used"): 2.5,
        ("06-01", "", "seats_enabled"): 3,
        ("06-01", "", "seats_pending"): 1,
    }


def test_long_periods_prorate_totals_and_drop_active_days(facts_of):
    monthly_totals = {"messages": 275, "gpt_messages": 30, "model_messages:large": 200}
    assert facts_of("chatgpt_year.csv") == {
        (month, ANA, metric): value
        for month in ("04-01", "05-01")
        for metric, value in monthly_totals.items()
    }


def test_short_period_facts_use_period_start_date(facts_of):
    assert facts_of("claude_month.csv") == {
        ("05-01", ANA, "active_days"): 10,
        ("05-01", ANA, "messages"): 60,
    }


def test_date_column_takes_precedence_over_period_columns(facts_of):
    assert facts_of("claude_code_both.csv") == {("05-04", ANA, "active"): 1}


def test_only_zero_or_false_flag_means_inactive(facts_of):
    assert facts_of("copilot.csv") == {
        ("05-04", ANA, "active"): 1,
        ("05-04", ANA, "accepted_suggestions"): 35,
        ("05-04", BO, "accepted_suggestions"): 0,
        ("05-04", CY, "active"): 1,
    }


def test_app_trends_prefer_overall_row_and_sum_all_actions(facts_of):
    assert facts_of("rovo_apps.csv") == {
        ("05-04", "", "active_users"): 42,
        ("05-04", "", "actions"): 310,
        ("05-05", "", "active_users"): 30,
        ("05-05", "", "actions"): 0,
        ("05-06", "", "actions"): 2,
    }
    assert facts_of("rovo_weekly.csv") == {("05-04", "", "active_users"): 7}


def test_documents_are_recorded_without_drafts(facts_of):
    assert facts_of("pwin.csv") == {
        ("05-04", ANA, "active"): 1,
        ("05-04", ANA, "drafts"): 2,
        ("05-04", ANA, "documents"): 7,
        ("05-04", BO, "documents"): 0,
    }


def test_reviews_flag_activity_only_in_files_with_email_column(facts_of):
    assert facts_of("icertis_users.csv") == {
        ("05-04", "", "active"): 1,
        ("05-04", "", "agreements_ai_reviewed"): 3,
    }
    assert facts_of("icertis_totals.csv") == {
        ("05-04", "", "agreements_ai_reviewed"): 8
    }


def test_roster_keeps_entire_last_record_and_defaults_missing_columns(records):
    assert rows(extract_roster_users(records)) == [
        (ANA, "ana", "(unmapped)", None, None, False),
        (BO, None, None, "Analyst", None, False),
    ]


def test_responses_are_normalized_and_rows_with_unknown_bands_are_retained(records):
    assert rows(normalize_responses(records)) == [
        (on("05-15"), ANA, "chatgpt", "1-3 hrs", 120, 2, None, "two\nlines"),
        (on("05-15"), BO, "", "ages", None, None, None, None),
    ]


def test_warnings_report_each_offending_value(records):
    assert rows(summarize_record_warnings(records)) == [
        ("chatgpt_daily.csv", "bad_date", "Total", 1),
        ("chatgpt_members.csv", "bad_date", "soon", 1),
        ("rovo_apps.csv", "no_overall_row", "2026-05-05", 1),
        ("survey.csv", "bad_date", "", 1),
        ("survey.csv", "unknown_band", "ages", 1),
        ("survey.csv", "unknown_tool", "Abacus", 1),
    ]
