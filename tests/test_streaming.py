"""Streaming tests that restart each query between input batches and replay its last micro-batch."""

import os
import time
from functools import partial
from pathlib import Path

import pytest

from seatledger.jobs.api_pulls import load_pulls
from seatledger.jobs.identities import backfill_identities, load_mapping
from seatledger.jobs.problems import PROBLEMS
from seatledger.operators.seats import flag_idle_seats
from seatledger.schemas import (
    API_PAGES,
    FACT_BATCHES,
    FACTS,
    IDENTITY_CLOSURE,
    INGEST_LOG,
    USERS,
)
from seatledger.sources import warehouse as storage
from seatledger.sources.tables import local_table
from seatledger.streaming import activity, ingest
from seatledger.streaming.micro_batches import read_landed
from tests.builders import (
    ANA,
    BO,
    CY,
    batch_row,
    fact,
    on,
    page,
    rows,
    table,
    write_files,
)
from tests.shuffles import shuffled_rows


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after a micro-batch is processed but before it is committed."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    def run(job, spec, *batches):
        landing_dir = str(tmp_path / "landing")
        checkpoint = tmp_path / "progress"

        def resume():
            job(
                warehouse, read_landed(spark, landing_dir, spec), str(checkpoint)
            ).awaitTermination()

        for batch in batches:
            table(spark, spec, batch).write.mode("append").parquet(landing_dir)
            resume()
        remove_last_commit(checkpoint)
        resume()

    return run


def test_files_are_loaded_incrementally_and_logged_once(warehouse, tmp_path, caplog):
    header = "email,date,drafts"
    batches = [
        {
            "pwin 1.csv": [header, f"{ANA},2025-01-01,9"],
            "notes.csv": ["x"],
            "pwin.tmp": ["x"],
        },
        {
            "pwin 2.csv": [header, f"{ANA},2025-01-01,4"],
            "roster.csv": ["mail,dept", f"{ANA},Bids"],
        },
    ]
    for files in batches:
        folder = write_files(tmp_path / "drop", files)
        ingest.watch_drop_folder(
            warehouse, folder, str(tmp_path / "progress")
        ).awaitTermination()
    remove_last_commit(tmp_path / "progress")
    for checkpoint in ("progress", "progress lost altogether"):
        ingest.watch_drop_folder(
            warehouse, folder, str(tmp_path / checkpoint)
        ).awaitTermination()

    assert rows(warehouse.read(FACTS), "metric", "value") == [
        ("active", 1),
        ("drafts", 4),
    ]
    assert rows(warehouse.read(USERS), "user_id", "department") == [(ANA, "Bids")]
    logged_files = rows(warehouse.read(INGEST_LOG), "file_or_run")
    assert logged_files == [("pwin 1.csv",), ("pwin 2.csv",), ("roster.csv",)]
    assert "skipped_file, such as notes.csv" in caplog.text


def test_loads_file_with_old_modification_time(warehouse, tmp_path):
    for day, mtime in ((1, time.time()), (2, 86_400)):
        folder = write_files(
            tmp_path / "drop", {f"rovo{day}.csv": ["day,users", f"5/{day}/26,1"]}
        )
        os.utime(f"{folder}/rovo{day}.csv", (mtime, mtime))
        ingest.watch_drop_folder(
            warehouse, folder, str(tmp_path / "progress")
        ).awaitTermination()
    assert rows(warehouse.read(FACTS), "date") == [(on("05-01"),), (on("05-02"),)]


def test_glob_character_in_filename_does_not_cause_duplicate_loads(warehouse, tmp_path):
    files = {
        "rovo [1].csv": ["date,actions", "2026-05-04,1"],
        "rovo 2.csv": ["date,actions", "2026-05-05,2"],
    }
    folder = write_files(tmp_path / "drop", files)
    ingest.watch_drop_folder(
        warehouse, folder, str(tmp_path / "progress")
    ).awaitTermination()
    assert rows(warehouse.read(FACTS), "value") == [(1,), (2,)]


def test_late_arriving_row_does_not_overwrite_correction(spark, warehouse, feed):
    existing_rows = [fact("05-04", user, "messages", 100) for user in (ANA, CY)]
    warehouse.upsert(FACTS, table(spark, FACTS, existing_rows))
    feed(
        ingest.stream_batches,
        FACT_BATCHES,
        [batch_row(2, 1, "05-04", ANA, "2"), batch_row(1, 1, "05-04", BO, "5")],
        [batch_row(3, 1, "05-04", ANA, "junk")],
        [batch_row(1, 9, "05-04", ANA, "7"), batch_row(1, 2, "05-04", BO, "3")],
    )
    assert rows(warehouse.read(FACTS), "user_id", "value") == [
        (ANA, 2),
        (BO, 3),
        (CY, 100),
    ]


def test_loads_out_of_order_pulls_and_ignores_redelivered_page_of_failed_pull(
    warehouse, feed
):
    def build_metrics_page(pull_id, users_by_day):
        days = [
            {"date": str(on(day)), "total_active_users": n}
            for day, n in users_by_day.items()
        ]
        return page(pull_id, 1, "org_metrics", days)

    failed_pull = [
        build_metrics_page(3, {"06-02": 99}),
        page(3, 2, "org_metrics", None, status=500),
    ]
    feed(
        ingest.stream_pulls,
        API_PAGES,
        [build_metrics_page(2, {"06-02": 20}), *failed_pull],
        [build_metrics_page(1, {"06-01": 11, "06-02": 12}), failed_pull[0]],
    )
    assert rows(warehouse.read(FACTS), "date", "value", "load_id") == [
        (on("06-01"), 11, 1),
        (on("06-02"), 20, 2),
    ]
    assert warehouse.read(INGEST_LOG).count() == 2


@pytest.mark.parametrize("can_look_back", [True, False])
def test_pull_split_across_triggers_is_fully_loaded_or_reported(
    warehouse, feed, tmp_path, can_look_back
):
    page_1, page_2 = (
        page(1, n, "org_metrics", [{"date": f"2026-06-0{n}", "total_active_users": n}])
        for n in (1, 2)
    )
    landing_dir = str(tmp_path / "landing") if can_look_back else None
    feed(
        partial(ingest.stream_pulls, landing_dir=landing_dir),
        API_PAGES,
        [page_1],
        [page_2],
    )
    actual = rows(warehouse.read(FACTS), "value"), rows(
        warehouse.read(PROBLEMS), "kind"
    )
    assert actual == (
        ([(1,), (2,)], []) if can_look_back else ([(1,)], [("failed_pull",)])
    )


def test_streamed_correction_overwrites_api_value(spark, warehouse, feed):
    api_page = page(
        7, 1, "org_metrics", [{"date": "2026-06-01", "total_active_users": 1}]
    )
    load_pulls(warehouse, table(spark, API_PAGES, [api_page]))
    correction = batch_row(1, 1, "06-01", "", "99", "active_users")
    correction |= {"tool_id": "copilot", "source": "copilot_api"}
    feed(ingest.stream_batches, FACT_BATCHES, [correction])
    assert rows(warehouse.read(FACTS), "value") == [(99,)]


def test_user_is_counted_once_per_week_despite_late_or_repeated_events(
    spark, warehouse, feed
):
    warehouse.replace(
        USERS, table(spark, USERS, [{"user_id": ANA, "department": "Legal"}])
    )
    feed(
        activity.track_weekly_users,
        FACTS,
        [fact("05-04", ANA), fact("05-04", BO), fact("03-02", BO)],
        [fact("05-04", "", "active_users", 9), fact("05-11", CY, value=0)],
        [fact("05-10", ANA), fact("05-05", CY), fact("2025-01-01", ANA)],
    )
    assert rows(warehouse.read(activity.WEEKLY_USERS).drop("tool_id")) == [
        (on("2024-12-30"), "Legal", 1),
        (on("03-02"), "(unmapped)", 1),
        (on("05-04"), "(unmapped)", 2),
        (on("05-04"), "Legal", 1),
    ]


def test_roster_change_retracts_counts_for_empty_departments(spark, warehouse, feed):
    def run_with_roster(departments: dict, *batches) -> list[tuple]:
        roster = [
            {"user_id": user, "department": name} for user, name in departments.items()
        ]
        warehouse.replace(USERS, table(spark, USERS, roster))
        feed(activity.track_weekly_users, FACTS, *batches)
        return rows(warehouse.read(activity.WEEKLY_USERS).drop("tool_id"))

    march, may = on("03-02"), on("05-04")
    initial = run_with_roster({}, [fact("03-02", ANA), fact("05-04", ANA)])
    assert initial == [(march, "(unmapped)", 1), (may, "(unmapped)", 1)]
    after_roster_update = run_with_roster({ANA: "Eng", BO: "Eng"}, [fact("05-05", BO)])
    assert after_roster_update == [(march, "Eng", 1), (may, "Eng", 2)]
    without_new_facts = run_with_roster({ANA: "Legal", BO: None})
    assert without_new_facts == [
        (march, "Legal", 1),
        (may, "(unmapped)", 1),
        (may, "Legal", 1),
    ]


def test_streams_deduplicate_users_across_email_aliases(spark, warehouse, feed):
    closure_df = table(spark, IDENTITY_CLOSURE, [{"alias": BO, "present": ANA}])
    warehouse.replace(IDENTITY_CLOSURE, closure_df)
    usage_df = table(spark, FACTS, [fact("05-04", ANA), fact("05-05", BO)])
    activity.update_weekly_users(warehouse, usage_df)
    assert rows(warehouse.read(activity.WEEKLY_USERS), "wau") == [(1,)]

    correction = batch_row(2, 1, "05-04", BO, "2")
    late_row = batch_row(1, 1, "05-04", ANA, "9")
    feed(ingest.stream_batches, FACT_BATCHES, [correction], [late_row])
    assert rows(warehouse.read(FACTS), "user_id", "value") == [(ANA, 2)]


def add_identity_links(warehouse, *links) -> None:
    ddl = "source string, native_id string, user_id string"
    load_mapping(warehouse, local_table(warehouse.spark, links, ddl))
    if IDENTITY_CLOSURE.name not in warehouse.table_names():
        backfill_identities(warehouse)


def test_late_identity_links_merge_previously_counted_users(spark, warehouse, feed):
    def run_stream(*batches) -> list[tuple]:
        feed(activity.track_weekly_users, FACTS, *batches)
        return rows(warehouse.read(activity.WEEKLY_USERS).drop("tool_id"))

    march, may = on("03-02"), on("05-04")
    warehouse.replace(
        USERS, table(spark, USERS, [{"user_id": ANA, "department": "Legal"}])
    )
    accounts = [
        fact("05-05", "u-1") | {"source": source} for source in ("api", "other")
    ]
    initial = run_stream(
        [fact("03-02", BO), fact("05-04", ANA), fact("05-04", BO), *accounts]
    )
    assert initial == [
        (march, "(unmapped)", 1),
        (may, "(unmapped)", 2),
        (may, "Legal", 1),
    ]
    add_identity_links(warehouse, ("rename", BO, ANA), ("api", "u-1", BO))
    assert run_stream() == [
        (march, "Legal", 1),
        (may, "(unmapped)", 1),
        (may, "Legal", 1),
    ]
    add_identity_links(warehouse, ("other", "u-1", ANA))
    assert run_stream([fact("05-06", BO)]) == [(march, "Legal", 1), (may, "Legal", 1)]


def test_former_email_is_not_flagged_idle_once_linked(warehouse, feed):
    def run_stream(*batches) -> list[tuple]:
        feed(activity.track_seat_use, FACTS, *batches)
        return rows(flag_idle_seats(warehouse.read(activity.SEAT_USE)).drop("tool_id"))

    usage_rows = [
        fact("01-15", "u-1") | {"source": "api"},
        fact("02-01", BO),
        fact("05-30", ANA),
    ]
    assert [seat[-1] for seat in run_stream(usage_rows)] == [False, True, True]
    add_identity_links(warehouse, ("rename", BO, ANA), ("api", "u-1", BO))
    assert run_stream() == [(ANA, on("01-15"), on("05-30"), False)]


def test_seats_become_idle_as_event_time_advances(warehouse, feed):
    feed(
        activity.track_seat_use,
        FACTS,
        [fact("04-01", ANA), fact("04-02", BO), fact("04-02", CY, value=0)],
        [fact("01-15", BO), fact("05-31", "", "seats_enabled", 3, tool="other")],
    )
    assert rows(flag_idle_seats(warehouse.read(activity.SEAT_USE)).drop("tool_id")) == [
        (ANA, on("04-01"), on("04-01"), True),
        (BO, on("01-15"), on("04-02"), False),
        (CY, None, None, True),
    ]


def test_backfill_from_another_stream_does_not_move_last_used_backwards(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    for day in ("05-30", "01-15", "02-01"):
        table(spark, FACTS, [fact(day, ANA)]).write.parquet(str(tmp_path / day))
        df = read_landed(spark, str(tmp_path / day), FACTS)
        activity.track_seat_use(
            warehouse, df, str(tmp_path / f"{day} done")
        ).awaitTermination()
    usage_dates = rows(warehouse.read(activity.SEAT_USE), "first_used", "last_used")
    assert usage_dates == [(on("01-15"), on("05-30"))]


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {})
    stream_df = read_landed(spark, landing_dir, FACT_BATCHES)
    query = ingest.stream_batches(
        warehouse, stream_df, str(tmp_path / "progress"), "1 second"
    )
    try:
        for load_id in (1, 2):
            df = table(
                spark, FACT_BATCHES, [batch_row(load_id, 1, "05-04", ANA, str(load_id))]
            )
            df.write.mode("append").parquet(landing_dir)
            deadline = time.monotonic() + 120
            while rows(warehouse.read(FACTS), "value") != [(load_id,)]:
                assert not query.awaitTermination(1)
                assert time.monotonic() < deadline
    finally:
        query.stop()


def test_members_are_shuffled_once_each_for_merge_write_and_count(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    warehouse.replace(
        USERS, table(spark, USERS, [{"user_id": "user0", "department": "Legal"}])
    )

    def process_batch(users: range) -> None:
        usage_df = table(spark, FACTS, [fact("05-04", f"user{n}") for n in users])
        activity.update_weekly_users(warehouse, usage_df)

    process_batch(range(1000))
    with shuffled_rows() as shuffle_counts:
        process_batch(range(990, 1010))
    wau_rows = rows(warehouse.read(activity.WEEKLY_USERS), "department", "wau")
    assert wau_rows == [("(unmapped)", 1009), ("Legal", 1)]
    assert sum(shuffle_counts) < 3500
