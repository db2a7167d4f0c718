import random
from datetime import timedelta

from seatledger.operators import adoption, engagement, retention
from tests.builders import ANA, BO, CY, fact, facts, on, rows, tool


def test_depth_uses_organization_totals_only_without_user_level_totals(spark):
    usage = facts(
        spark,
        fact("05-04", ANA, "messages", 6),
        fact("05-04", "", "messages", 100),
        fact("05-05", BO),
        fact("05-11", "", "actions", 30),
        fact("05-11", "", "active_users", 10),
        fact("05-18", ANA, "sessions", 0),
    )
    assert rows(
        engagement.weekly_depth(usage), "metric", "total", "active_users", "depth"
    ) == [
        ("actions", 30, 10, 3),
        ("messages", 6, 2, 3),
        ("sessions", 0, None, None),
    ]


def test_rolling_active_users_match_brute_force(spark):
    rng, start = random.Random(4), on("01-01")
    offsets = [*range(40), *range(100, 130)]
    activity = {(rng.choice(offsets), f"user{rng.randrange(12)}") for _ in range(70)}
    usage = [fact(str(start + timedelta(day)), user) for day, user in activity]
    usage += [fact("12-01", ANA, value=0), fact("12-01", "", "active_users", 4)]

    def count_users(end_day, window_days):
        return len(
            {user for day, user in activity if end_day - window_days < day <= end_day}
        )

    expected = [
        (
            start + timedelta(day),
            count_users(day, 1),
            count_users(day, 7),
            count_users(day, 30),
        )
        for day in range(min(activity)[0], max(activity)[0] + 1)
    ]
    rolling_df = adoption.rolling_active_users(facts(spark, *usage))
    assert rows(rolling_df, "date", "dau", "wau", "mau") == expected
    assert any(mau == 0 for *_, mau in expected)


def test_overlap_requires_both_tools_in_same_month(spark):
    tools_by_user = {ANA: "abc", BO: "ab", CY: "a"}
    usage = [
        fact("05-04", user, tool=name)
        for user, tools in tools_by_user.items()
        for name in tools
    ]
    usage.append(fact("06-04", CY, tool="c"))
    assert rows(adoption.tool_overlap(facts(spark, *usage)).drop("month")) == [
        ("a", "b", 3, 2, 2, 2 / 3),
        ("a", "c", 3, 1, 1, 1 / 3),
        ("b", "c", 2, 1, 1, 1 / 2),
    ]


USAGE_HISTORY = [
    fact("02-10", ANA),
    fact("02-11", BO),
    fact("03-10", ANA),
    fact("05-10", BO),
    fact("05-10", CY),
    fact("06-01", "", "seats_enabled", 3, tool="other"),
]


def test_churn_flows_include_inactive_months_through_latest_fact(spark):
    assert rows(
        retention.churn_flows(facts(spark, *USAGE_HISTORY)).drop("tool_id")
    ) == [
        (on("02-01"), 2, 2, 0, 0, 0),
        (on("03-01"), 1, 0, 1, 0, 1),
        (on("04-01"), 0, 0, 0, 0, 1),
        (on("05-01"), 2, 1, 0, 1, 0),
        (on("06-01"), 0, 0, 0, 0, 2),
    ]


def test_cohort_retention_counts_reactivated_users(spark):
    cohorts = rows(retention.cohort_retention(facts(spark, *USAGE_HISTORY)))
    assert [(row[1].month, row[2], row[5]) for row in cohorts] == [
        *((2, age, rate) for age, rate in enumerate([1, 0.5, 0, 0.5, 0])),
        *((5, age, rate) for age, rate in enumerate([1, 0])),
    ]
