from datetime import datetime

from pyspark.sql import functions as F

from seatledger.operators import audit, outcomes, seats, tool_usage
from seatledger.operators.numbering import with_row_number
from seatledger.schemas import BIDS, INGEST_LOG, SUGGESTIONS, USERS
from seatledger.sources.tables import local_table
from tests.builders import ANA, BO, CY, fact, facts, on, rows, table, tool


def test_power_users_uses_unrounded_values_and_includes_org_level_rows(spark):
    messages = {ANA: 149.75, BO: 150, "": 200}
    usage_df = facts(
        spark, *(fact("05-01", user, "messages", n) for user, n in messages.items())
    )
    assert rows(tool_usage.power_users(usage_df, "chatgpt")) == [(on("05-01"), 500, 2)]


def test_top_users_ranks_by_rounded_messages_with_nulls_last(spark):
    usage_df = facts(
        spark,
        fact("05-01", CY, "messages", 10.4),
        fact("05-01", BO, "messages", 9.6),
        fact("05-02", BO, "credits_used", 1.25),
        fact("05-01", ANA, "tool_usage:Search", 0),
        fact("05-01", "zed@example.com", "active"),
    )
    users_df = table(spark, USERS, [{"user_id": BO, "department": "Legal"}])
    assert rows(
        tool_usage.top_users(usage_df, users_df, "chatgpt", k=3).drop("month")
    ) == [
        (1, BO, "Legal", 10, 1.3),
        (2, CY, None, 10, None),
        (3, ANA, None, None, None),
    ]


def test_breakdown_matches_prefix_literally_and_preserves_key_case(spark, scratch):
    counts = {
        "tool_usage:b": 2,
        "tool_usage:B": 2,
        "tool_usage:a:1": 5,
        "toolXusage:c": 9,
    }
    usage_df = facts(
        spark, *(fact("05-01", ANA, metric, n) for metric, n in counts.items())
    )
    ranking_df = tool_usage.breakdown_ranking(
        usage_df, "chatgpt", "tool_usage", "feature", scratch
    )
    assert rows(ranking_df, "position", "feature") == [(1, "a:1"), (2, "B"), (3, "b")]


def test_row_numbers_are_consecutive_across_partitions(spark, scratch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(1000).withColumn("is_large", F.col("id") >= 100)
    numbered_df = with_row_number(
        df, "place", [F.desc("id")], scratch, within=["is_large"]
    )
    expected = [(n, (1000 if n >= 100 else 100) - n) for n in range(1000)]
    assert rows(numbered_df, "id", "place") == expected


def test_roster_drift_lists_unknown_leaver_and_unmapped_users_in_latest_month(spark):
    usage = [fact("05-04", user) for user in (ANA, BO, CY, "fine@example.com")]
    usage += [
        fact("05-04", ANA, tool="a"),
        fact("05-09", ANA),
        fact("04-01", "old@example.com"),
    ]
    roster = [
        {"user_id": BO, "active": False},
        {"user_id": CY, "department": "(unmapped)"},
        {"user_id": "fine@example.com", "department": "Legal"},
    ]
    assert rows(
        seats.detect_roster_drift(facts(spark, *usage), table(spark, USERS, roster))
    ) == [
        (ANA, "unknown", "a,chatgpt", 2, on("05-09")),
        (BO, "leaver", "chatgpt", 1, on("05-04")),
        (CY, "unmapped", "chatgpt", 1, on("05-04")),
    ]


def test_source_staleness_depends_only_on_ingestion_time(spark):
    loads = [
        ("on the line", datetime(2026, 5, 11), on("01-31")),
        ("overdue", datetime(2026, 5, 10, 23, 59, 59), None),
        ("overdue", datetime(2026, 4, 1), on("06-14")),
    ]
    log_df = table(
        spark,
        INGEST_LOG,
        (
            {"source": s, "ingested_at": t, "max_date": d, "rows_loaded": 2}
            for s, t, d in loads
        ),
    )
    assert rows(audit.stale_sources(log_df, datetime(2026, 6, 15))) == [
        ("overdue", loads[1][1])
    ]
    assert rows(audit.source_freshness(log_df))[1] == (
        "overdue",
        on("06-14"),
        loads[1][1],
        4,
    )


def test_overlap_counts_shared_and_conflicting_facts(spark):
    values_by_day = {"05-01": [5, 5], "05-02": [9, 3, 1], "05-03": [7], "06-01": [2]}
    usage = [
        fact(day, ANA, "messages", value, source=str(source_index))
        for day, values in values_by_day.items()
        for source_index, value in enumerate(values)
    ]
    overlaps_df = audit.source_overlaps(facts(spark, *usage))
    assert rows(overlaps_df) == [(on("05-01"), "chatgpt", "messages", 3, 2, 1, 8, 9)]


def test_case_is_assisted_if_owner_used_tool_while_case_was_open(spark):
    usage_df = facts(
        spark,
        fact("04-20", ANA, "drafts", 2, "pwin"),
        fact("05-02", BO, "drafts", 0, "pwin"),
        fact("05-05", BO, "agreements_ai_reviewed", 1, "icertis"),
        fact("05-04", ANA, "accepted_suggestions", 10, "copilot"),
        fact("05-04", ANA, "accepted_suggestions", 12, "copilot", "api"),
        fact("05-05", ANA, "accepted_suggestions", 99, "copilot"),
    )
    cases = [
        *[(1, " Former@example.com", on("04-20"), on("05-10"), True)] * 2,
        (2, ANA, on("04-21"), on("05-11"), True),
        (3, BO, on("05-01"), on("05-05"), False),
        (4, None, on("05-01"), on("05-09"), None),
        (5, CY, on("05-01"), None, True),
        (6, CY, on("05-09"), on("05-01"), True),
    ]
    bids_df = local_table(spark, cases, BIDS.ddl)
    shown = [("05-04", ANA, "a", 30), ("05-04", ANA, "b", 18), ("05-04", ANA, "c", -5)]
    shown += [("05-05", ANA, "a", 2), ("05-04", BO, "a", 500)]
    suggestions_df = local_table(
        spark, [(on(day), *rest) for day, *rest in shown], SUGGESTIONS.ddl
    )
    renames_df = spark.createDataFrame(
        [("former@example.com", ANA)], ["address", "current_user_id"]
    )
    kpis_df = outcomes.outcome_kpis(
        usage_df, bids_df, bids_df, suggestions_df, renames_df
    )
    assert rows(kpis_df.drop("month", "tool_id")) == [
        ("acceptance_rate", "users", 50, 0.28),
        ("cycle_days", "assisted", 1, 4),
        ("cycle_days", "no owner", 1, 8),
        ("cycle_days", "unassisted", 2, 20),
        ("win_rate", "assisted", 1, 1),
        ("win_rate", "unassisted", 2, 0.5),
    ]
