import random
from collections import Counter
from datetime import timedelta

import pytest

from seatledger.operators import members
from seatledger.schemas import MEMBER_EXPORT
from tests.builders import ANA, BO, CY, on, rows, table


def member(start, end, created=None, first=None, last=None, **overrides) -> dict:
    return {
        "email": ANA,
        "period_start": start,
        "period_end": end,
        "created_or_invited_date": created,
        "first_day_active_in_period": first,
        "last_day_active_in_period": last,
        **overrides,
    }


def export(spark, *records):
    numbered_rows = (
        {"file_name": "a.csv", "row_no": n, **row} for n, row in enumerate(records)
    )
    return table(spark, MEMBER_EXPORT, numbered_rows)


def test_explodes_periods_by_month_and_drops_inverted_periods(spark):
    periods = export(
        spark, member("2026-01-15", "2026-03-10"), member("2026-03-10", "2026-01-15")
    )
    assert rows(members.explode_period_months(periods), "month", "overlap_days") == [
        (on("01-01"), 17),
        (on("02-01"), 28),
        (on("03-01"), 10),
    ]


def test_prorates_counters_when_period_ends_over_40_days_after_start(spark):
    export_df = export(
        spark,
        member("2026-01-01", "2026-02-10", gpt_messages="42", credits_used="0"),
        member("2026-01-01", "2026-02-11", gpt_messages="42"),
        member("2026-01-01", "never", projects_created="2"),
        member("unknown", "2026-02-11", gpt_messages="42"),
    )
    assert rows(
        members.extract_counter_facts(export_df), "row_no", "date", "value"
    ) == [
        (0, on("01-01"), 42),
        (1, on("01-01"), 31),
        (1, on("02-01"), 11),
        (2, on("01-01"), 2),
    ]


def test_proration_window_narrows_to_activity_dates_unless_inconsistent(spark):
    period = ("2025-07-01", "2026-06-11")
    prorated_df = members.prorate_messages(
        export(
            spark,
            member(*period, created="2026-05-01", messages="100"),
            member(*period, first="2026-06-30", last="2026-01-01", messages="120"),
            member(*period, messages="0"),
            member(*period),
        )
    )
    totals_df = prorated_df.groupBy("row_no").agg({"month": "min", "messages": "sum"})
    assert rows(totals_df, "row_no", "min(month)", "sum(messages)") == [
        (0, on("05-01"), pytest.approx(100)),
        (1, on("2025-07-01"), pytest.approx(120)),
    ]


def test_proration_matches_brute_force_day_count(spark):
    rng, records, expected = random.Random(3), [], []
    for row_no in range(100):
        start = on("2023-12-01") + timedelta(rng.randrange(400))
        days = [start + timedelta(offset) for offset in range(rng.randrange(42, 500))]
        records.append(member(str(days[0]), str(days[-1]), messages="977"))
        for month, overlap in Counter(day.replace(day=1) for day in days).items():
            expected.append(
                (row_no, month, overlap, len(days), 977 * overlap / len(days))
            )
    prorated = members.prorate_messages(export(spark, *records))
    assert (
        rows(prorated, "row_no", "month", "overlap_days", "window_days", "messages")
        == expected
    )


def test_cleaning_keeps_all_rows_and_counts_unparseable_cells(spark):
    raw_df = export(
        spark,
        member("5/1/26", "N/A", "pending", messages="1,204", credits_used="-3"),
        member(None, None, email=None),
    )
    columns = ("user_id", "period_start", "messages", "credits_used", "bad_cells")
    assert rows(members.clean_members(raw_df), *columns) == [
        ("", None, None, None, 0),
        (ANA, on("05-01"), None, -3, 2),
    ]


def test_seats_are_counted_per_file_and_require_one_valid_period_end(spark):
    export_df = export(
        spark,
        member(None, "2026-04-30", user_status="ENABLED"),
        member(None, "2026-05-02", user_status="suspended"),
        member(None, None, user_status="enabled"),
        member(None, "2026-03-31", user_status="deleted", file_name="b.csv"),
        member(None, "n/a", user_status="enabled", file_name="c.csv"),
    )
    assert rows(members.count_seats_by_status(export_df)) == [
        ("a.csv", on("05-01"), "", "seats_enabled", 2),
        ("b.csv", on("03-01"), "", "seats_deleted", 1),
    ]


def test_member_status_comes_from_latest_dated_row(spark):
    history_df = export(
        spark,
        member(None, "2026-05-31", user_status="enabled"),
        member(None, "2026-04-30", user_status="deleted"),
        member(None, "junk", user_status="deleted"),
        member(None, "2026-05-31", user_status="enabled", email=BO),
        member(None, "2026-05-31", email=BO),
        member(None, None, user_status="enabled", email=CY),
        member(None, "2026-05-31", user_status="enabled", email=" "),
    )
    assert rows(
        members.get_member_statuses(history_df).filter("enabled"), "user_id"
    ) == [(ANA,)]
