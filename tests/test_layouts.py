from seatledger.operators import layouts
from tests.builders import evaluate, lines, rows


def test_files_are_routed_by_longest_matching_prefix(spark):
    expected = {
        "chatgpt_2026-05.csv": "chatgpt",
        "claude_code_may.csv": "claude_code",
        "claude_may.csv": "claude",
        "claudecode.csv": "claude",
        "ROSTER_June.csv": "roster",
        "survey q2.csv": "survey",
        "my_rovo.csv": None,
    }
    assert evaluate(spark, layouts.route_of, expected) == expected


def test_columns_resolve_by_alias_priority_not_header_order(spark):
    files = {
        "chatgpt.csv": ["Prompts,User,Message Count,Day,day"],
        "notes.csv": ["email"],
    }
    roles_df = layouts.map_roles_to_columns(
        layouts.detect_file_layouts(lines(spark, files))
    )
    assert rows(
        roles_df.dropna(), "role", "required", "column_name", "position", "header"
    ) == [
        ("date", False, "day", 4, "Day"),
        ("email", True, "user", 2, "User"),
        ("messages", False, "message_count", 3, "Message Count"),
    ]


def test_empty_file_lists_roles_with_null_positions(spark):
    roles_df = layouts.map_roles_to_columns(
        layouts.detect_file_layouts(lines(spark, {"icertis.csv": [""]}))
    )
    assert rows(roles_df, "role", "required", "position") == [
        ("agreements", True, None),
        ("date", True, None),
        ("email", False, None),
    ]


def test_each_invalid_layout_reports_its_error(spark):
    files = {
        "chatgpt_who.csv": ["who,date"],
        "claude_plan.csv": ["email,period_start,plan"],
        "copilot_empty.csv": ["", ""],
        "copilot_twice.csv": ["Email,date,email "],
        "mystery.csv": ["email,date"],
        "pwin_fine.csv": ["email,date,drafts"],
        "pwin_fine.csv.partial": ["email"],
    }
    errors = dict(
        rows(layouts.detect_file_layouts(lines(spark, files)), "file_name", "fault")
    )
    assert errors.pop("mystery.csv").startswith("the name starts with none of: chatgpt")
    assert errors.pop("claude_plan.csv").startswith(
        "no date column, nor a period start"
    )
    assert errors == {
        "chatgpt_who.csv": "no column for email; found: who, date",
        "copilot_empty.csv": "the file is empty",
        "copilot_twice.csv": "column names repeat; found: email, date, email",
        "pwin_fine.csv": None,
    }
