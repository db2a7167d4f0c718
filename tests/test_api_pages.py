"""Tests for API page ingestion. All payloads, titles and malformed bodies are synthetic."""

import re
from datetime import timedelta, timezone

from pyspark.sql import functions as F

from seatledger.jobs.api_pulls import load_pulls, summarize_source_outcomes
from seatledger.jobs.problems import PROBLEMS
from seatledger.operators import api_pages
from seatledger.operators.api_pages import (
    CODING_USAGE,
    CONVERSATION_LOG,
    ORG_METRICS,
    failed_pulls,
)
from seatledger.schemas import FACTS, INGEST_LOG, USERS
from seatledger.sources.scratch import Scratch
from tests.builders import ANA, BO, CY, PULLED_AT, on, page, pages, rows


def epoch_seconds_ago(**duration) -> float:
    return (PULLED_AT.replace(tzinfo=timezone.utc) - timedelta(**duration)).timestamp()


def conversations(spark, *records):
    facts = CONVERSATION_LOG.facts(pages(spark, *records))
    return rows(
        facts.filter("metric = 'conversations'"), "pull_id", "date", "user_id", "value"
    )


def test_single_invalid_page_fails_its_pull(spark):
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"data": [',
        '{"data": []} x',
        "{'data': []}",
        '{"a": NaN}',
        "1,2",
    ]
    invalid_bodies += ['{"data": []},"has_more":false', '{"data": []}]', "{},0] x"]
    valid_bodies = ["{}", "[]", "null", ' {"a": 1, "a": 2}\n']
    raw_pages = [
        page(pull_id, 1, "users", body)
        for pull_id, body in enumerate(invalid_bodies + valid_bodies)
    ]
    raw_pages += [page(50, 1, "users", []), page(50, 2, "anything", [], status=429)]
    for endpoint in ("users", "org_metrics"):
        parsed = api_pages.parse_pages(
            pages(spark, *raw_pages).replace("users", endpoint)
        )
        assert rows(failed_pulls(parsed)) == [
            (pull_id,) for pull_id in [*range(len(invalid_bodies)), 50]
        ]


def test_body_matching_schema_is_parsed_once(spark, monkeypatch):
    reparse_error = F.raise_error(F.lit("parsed again"))
    original_read = api_pages._read_leniently
    monkeypatch.setattr(
        api_pages, "_is_one_json_value", lambda: reparse_error.cast("boolean")
    )
    monkeypatch.setattr(
        api_pages,
        "_read_leniently",
        lambda arg: F.coalesce(reparse_error, original_read(arg)),
    )
    endpoints = ("users", "conversations", "coding_usage", "org_metrics")
    pages_df = pages(
        spark, *(page(1, 1, name, [{"unknown": [1]}, {}]) for name in endpoints)
    )
    parsed = api_pages.parse_pages(pages_df.repartition(1)).collect()
    assert [(row.sound, len(row[row.endpoint])) for row in parsed] == [(True, 2)] * 4


def test_type_mismatch_in_one_field_does_not_drop_record(spark):
    records = [
        {
            "user_email": ANA,
            "created_at": epoch_seconds_ago(hours=1),
            "last_active_at": "soon",
        }
    ] * 2
    assert conversations(spark, page(1, 1, "conversations", records)) == [
        (1, on("06-10"), ANA, 2)
    ]


def test_accounts_resolve_using_directory_from_same_pull(spark):
    recent = {"created_at": epoch_seconds_ago(hours=1)}
    directory = [
        {"id": "a", "email": CY},
        {"id": "a", "email": ANA},
        {"id": "a", "email": ""},
    ]
    records = [
        {"user_id": "a", "user_email": BO, **recent},
        {"user_id": "", "owner_id": "a", **recent},
        {"user_id": "stranger", "owner_id": "a", "user_email": ANA.upper(), **recent},
        {"user_email": BO, **recent},
        {"user_id": "stranger", **recent},
    ]
    assert conversations(
        spark,
        page(1, 1, "users", directory),
        page(1, 2, "conversations", records),
        page(2, 1, "conversations", records[:1]),
    ) == [(1, on("06-10"), ANA, 3), (1, on("06-10"), BO, 1), (2, on("06-10"), BO, 1)]


def test_conversation_counts_on_last_active_utc_day_within_lookback(spark):
    timestamps = [
        {
            "created_at": epoch_seconds_ago(days=90),
            "last_active_at": epoch_seconds_ago(hours=12, seconds=0.5),
        },
        {"created_at": epoch_seconds_ago(days=2), "last_active_at": 0},
        {"created_at": epoch_seconds_ago(days=30)},
        {"created_at": epoch_seconds_ago(days=30, seconds=0.25)},
        {},
    ]
    raw_page = page(
        1, 1, "conversations", [{"user_email": ANA, **fields} for fields in timestamps]
    )
    days = [row[1] for row in conversations(spark, raw_page)]
    assert days == [on("05-11"), on("06-08"), on("06-09")]


def test_deduplicates_pages_but_not_records(spark):
    raw_page = page(
        1,
        1,
        "conversations",
        [{"user_email": ANA, "created_at": epoch_seconds_ago(hours=1)}] * 2,
    )
    assert conversations(spark, raw_page, raw_page) == [(1, on("06-10"), ANA, 2)]


def test_content_fields_are_not_in_the_plan(spark):
    raw_page = page(
        1, 1, "conversations", [{"user_email": ANA, "title": "a private matter"}]
    )
    parsed = api_pages.parse_pages(pages(spark, raw_page))
    assert "title" not in parsed._jdf.queryExecution().analyzed().toString()
    assert "private" not in str(parsed.collect())


def test_coding_records_are_flattened_keeping_last_value(spark):
    metrics = {"num_sessions": 9, "lines_of_code": {"added": 0}}
    first_record = {"actor": {"email": ANA}, "core_metrics": metrics}
    records = [
        first_record,
        {
            "actor_email": "",
            "actor": {"email_address": ANA},
            "core_metrics": {"num_sessions": 2},
        },
        {"date": "2026-06-01T00:00:00Z"},
        {"date": "yesterday", "actor_email": BO},
        None,
    ]
    pages_df = pages(
        spark,
        page(1, 1, "coding_usage", records, day="06-09"),
        page(1, 2, "coding_usage", [first_record], day="06-10"),
        page(1, 3, "coding_usage", [first_record], day="05-10"),
        page(1, 4, "coding_usage", [first_record]),
    )
    assert rows(CODING_USAGE.facts(pages_df).drop("pull_id")) == [
        (on("06-01"), "", "active", 1),
        (on("06-09"), ANA, "active", 1),
        (on("06-09"), ANA, "lines_added", 0),
        (on("06-09"), ANA, "sessions", 2),
    ]


def test_organization_metrics_look_back_at_most_27_days(spark):
    daily_metrics = [
        {"date": "2026-05-13", "total_active_users": 5},
        {"date": "2026-05-14", "total_active_users": 6, "total_engaged_users": 0},
        {"date": "2026-05-14", "total_active_users": 4, "total_engaged_users": None},
        {"total_active_users": 1},
    ]
    non_array_body = '{"date": "2026-06-01", "total_active_users": 1}'
    pages_df = pages(
        spark,
        page(1, 1, "org_metrics", daily_metrics),
        page(1, 2, "org_metrics", non_array_body),
    )
    assert rows(ORG_METRICS.facts(pages_df), "date", "metric", "value") == [
        (on("05-14"), "active_users", 4),
        (on("05-14"), "engaged_users", 0),
    ]
    assert ORG_METRICS.facts(pages_df, lookback_days=7).isEmpty()


def test_failed_pull_is_isolated_and_later_pulls_take_precedence(
    spark, warehouse, caplog
):
    def make_usage_page(pull_id, sessions):
        record = {"actor_email": ANA, "core_metrics": {"num_sessions": sessions}}
        return page(pull_id, 1, "coding_usage", [record], day="06-09")

    raw_pages = [
        make_usage_page(1, 9),
        make_usage_page(2, 4),
        make_usage_page(3, 7),
        page(3, 2, "coding_usage", None, status=503),
    ]
    raw_pages += [page(4, 1, "users", []), page(5, 1, "billing", [])]
    outcomes = load_pulls(warehouse, pages(spark, *raw_pages))

    day = on("06-09")
    label = "claude_code_api:last30d"
    assert rows(outcomes.drop("source")) == [
        (1, "loaded", label, 2, day, day),
        (2, "loaded", label, 2, day, day),
        (3, "failed", label, None, None, None),
        (4, "loaded", "openai_api:last30d", 0, None, None),
    ]
    assert rows(warehouse.read(FACTS), "metric", "value") == [
        ("active", 1),
        ("sessions", 4),
    ]
    assert rows(warehouse.read(USERS), "user_id", "department") == [(ANA, "(unmapped)")]
    assert rows(warehouse.read(INGEST_LOG), "file_or_run") == [(label,), (label,)]
    assert rows(summarize_source_outcomes(outcomes)) == [
        ("claude_code_api", "failed", 3, 1, 4),
        ("copilot_api", "skipped", 0, 0, 0),
        ("openai_api", "loaded", 1, 0, 0),
    ]
    assert "1 of failed_pull, such as 3: claude_code_api" in caplog.text


def active_users(pull_id: int, page_number: int, day: str, n_users: int) -> dict:
    return page(
        pull_id,
        page_number,
        "org_metrics",
        [{"date": str(on(day)), "total_active_users": n_users}],
    )


def test_rerun_parses_and_logs_only_new_pulls(spark, warehouse):
    raw_pages = [
        active_users(5, 1, "06-01", 5),
        page(6, 1, "org_metrics", None, status=500),
    ]
    load_pulls(warehouse, pages(spark, *raw_pages))
    # Corrupt the processed bodies so that their pulls would fail if parsed again.
    rerun_pages = [{**old_page, "body": "not JSON"} for old_page in raw_pages]
    assert load_pulls(warehouse, pages(spark, *rerun_pages)).isEmpty()

    for new_page in (active_users(7, 1, "06-02", 7), active_users(4, 1, "06-01", 4)):
        rerun_pages.append(new_page)
        outcomes = load_pulls(warehouse, pages(spark, *rerun_pages))
        assert rows(outcomes, "pull_id", "outcome") == [(new_page["pull_id"], "loaded")]
    assert rows(warehouse.read(FACTS), "value") == [(5,), (7,)]
    assert (warehouse.read(INGEST_LOG).count(), warehouse.read(PROBLEMS).count()) == (
        3,
        1,
    )


def test_pull_with_new_pages_is_reloaded_only_if_complete(spark, warehouse):
    page1, page2, page3 = (
        page(
            1,
            page_number,
            "conversations",
            [{"user_email": ANA, "created_at": epoch_seconds_ago(hours=1)}],
        )
        for page_number in (1, 2, 3)
    )
    for raw_pages, outcome in (
        ([page1], "loaded"),
        ([page1, page2], "loaded"),
        ([page3], "failed"),
    ):
        assert rows(load_pulls(warehouse, pages(spark, *raw_pages)), "outcome") == [
            (outcome,)
        ]
    assert rows(warehouse.read(FACTS), "metric", "value") == [
        ("active", 1),
        ("conversations", 2),
    ]


def test_endpoint_filter_is_pushed_down_to_body_scans(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(Scratch, "store", lambda scratch, df: df)
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    pages_df = pages(spark, active_users(1, 1, "06-01", 5), page(2, 1, "users", []))
    pages_df.write.parquet(str(tmp_path / "pages"))
    facts = ORG_METRICS.facts(spark.read.parquet(str(tmp_path / "pages")))
    scans = re.findall(
        "FileScan.*body.*", facts._jdf.queryExecution().executedPlan().toString()
    )
    assert scans and all("EqualTo(endpoint,org_metrics)" in scan for scan in scans)


def test_invalid_page_from_another_endpoint_still_fails_its_pull(spark):
    raw_pages = [active_users(pull_id, 1, "06-01", 5) for pull_id in (1, 2)] + [
        page(1, 2, "billing", "?")
    ]
    assert rows(ORG_METRICS.facts(pages(spark, *raw_pages)), "pull_id") == [(2,)]
