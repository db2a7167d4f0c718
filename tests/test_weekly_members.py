"""Tests for the streaming weekly active user state, which packs a quarter's weeks into one row."""

from collections import Counter
from datetime import date, timedelta

from seatledger.schemas import Table
from seatledger.sources.tables import local_table
from seatledger.streaming.activity import (
    WEEKLY_MEMBERS,
    WEEKLY_USERS,
    update_weekly_users,
)
from tests.builders import ANA, BO, CY, fact, facts, on, rows
from tests.shuffles import shuffled_rows


def test_state_is_stored_and_shuffled_as_one_row_per_seat_and_quarter(spark, warehouse):
    mondays = [on("04-06") + timedelta(weeks=n) for n in range(13)]

    def process_batch(days: list[date]) -> None:
        usage_rows = (fact(str(day), f"user{n}") for day in days for n in range(100))
        update_weekly_users(warehouse, facts(spark, *usage_rows).coalesce(1))

    process_batch(mondays[::2])
    with shuffled_rows() as shuffle_counts:
        process_batch(mondays)
    assert rows(warehouse.read(WEEKLY_USERS), "week", "wau") == [
        (day, 100) for day in mondays
    ]
    assert sum(shuffle_counts) < 600
    assert warehouse.read(WEEKLY_MEMBERS).count() == 100


def test_weekly_counts_are_exact_across_quarter_and_year_boundaries(spark, warehouse):
    # The third quarter of 2024 has fourteen Mondays.
    days = [date(2024, 6, 20) + timedelta(days=n) for n in range(480)]
    events = [
        (day, f"user{n % 11 // 2}", f"tool{n % 2}", f"s{n % 3}")
        for n, day in enumerate(days)
    ]
    for batch in (events[::3], events[200::2], events):
        usage_rows = (
            fact(str(day), user, tool=tool, source=src)
            for day, user, tool, src in batch
        )
        update_weekly_users(warehouse, facts(spark, *usage_rows))
    members = {
        (day - timedelta(days=day.weekday()), tool, user)
        for day, user, tool, _ in events
    }
    expected = Counter((week, tool) for week, tool, _ in members)
    actual = rows(warehouse.read(WEEKLY_USERS), "week", "tool_id", "wau")
    assert sorted(actual) == sorted(
        (*key, user_count) for key, user_count in expected.items()
    )


def test_legacy_per_week_state_is_migrated_without_losing_members(spark, warehouse):
    columns = {
        "week": "date",
        "tool_id": "string",
        "user_id": "string",
        "source": "string",
    }
    legacy_table = Table("weekly_members", columns, dated_by="week")
    members = [(on("05-04"), "pwin", user, "export") for user in (ANA, BO)]
    warehouse.replace(legacy_table, local_table(spark, members, legacy_table.ddl))
    for user in (BO, CY):
        update_weekly_users(warehouse, facts(spark, fact("05-06", user, tool="pwin")))
    assert rows(warehouse.read(WEEKLY_USERS), "week", "wau") == [(on("05-04"), 3)]
    assert legacy_table.name not in warehouse.table_names()
