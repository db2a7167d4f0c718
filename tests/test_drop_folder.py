from datetime import datetime
from pathlib import Path

import pytest

from seatledger.jobs import drop_folder
from seatledger.jobs.drop_folder import ingest_folder
from seatledger.schemas import FACTS, INGEST_LOG, RESPONSES, USERS
from seatledger.sources.files import ArrowFiles, Files
from seatledger.sources.manifest import Manifest, move_files
from seatledger.sources.warehouse import Warehouse
from tests.builders import ANA, BO, CY, list_file_names, on, rows, write_files

LOADED_AT = datetime(2026, 6, 15, 8, 30)

FILES = {
    "claude_1.csv": [
        "email,date,messages",
        f"{ANA},2026-05-04,9",
        f"{BO},2026-04-30,0",
    ],
    "claude_2.csv": ["Prompts,Day,User", f"3,5/4/2026,{ANA}"],
    "mystery.csv": ["email,date", f"{ANA},2026-05-04"],
    "pwin_none.csv": ["email,date,drafts"],
    "roster.csv": ["email,dept", f"{ANA},Sales", f"{ANA},Legal", ",Legal"],
    "survey.csv": [
        "date,email,time_saved",
        f"2026-05-15,{CY},1-3 hrs",
        "2026-05-20,,0",
        f",{CY},0",
    ],
    "survey_zero_bytes.csv": [],
}
SKIPPED = ["mystery.csv", "survey_zero_bytes.csv"]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the ingestion process."""


def assert_loaded_exactly_once(warehouse, folder, archive) -> None:
    assert rows(
        warehouse.read(FACTS), "date", "user_id", "metric", "source", "value"
    ) == [
        (on("04-30"), BO, "messages", "claude_export", 0),
        (on("05-04"), ANA, "active", "claude_export", 1),
        (on("05-04"), ANA, "messages", "claude_export", 3),
    ]
    departments = rows(warehouse.read(USERS), "user_id", "department")
    assert departments == [(ANA, "Legal"), (BO, "(unmapped)")]
    assert rows(warehouse.read(RESPONSES), "user_id", "weekly_minutes_saved_mid") == [
        (CY, 120)
    ]
    assert rows(warehouse.read(INGEST_LOG)) == [
        ("claude_export", "claude_1.csv", 3, on("04-30"), on("05-04"), LOADED_AT),
        ("claude_export", "claude_2.csv", 2, on("05-04"), on("05-04"), LOADED_AT),
        ("roster", "roster.csv", 2, None, None, LOADED_AT),
        ("survey", "survey.csv", 1, on("05-15"), on("05-20"), LOADED_AT),
    ]
    assert list_file_names(folder) == SKIPPED
    archived_names = [
        f"20260615T083000000000_{name}" for name in FILES if name not in SKIPPED
    ]
    assert list_file_names(archive) == archived_names


@pytest.fixture
def folders(tmp_path):
    return write_files(tmp_path / "drop", FILES), str(tmp_path / "archive")


def test_loads_and_archives_valid_files_and_skips_invalid_files(
    warehouse, folders, caplog
):
    outcomes_df = ingest_folder(warehouse, *folders, LOADED_AT)
    assert rows(outcomes_df.drop("reason")) == [
        ("claude_1.csv", "claude", "loaded", 3),
        ("claude_2.csv", "claude", "loaded", 2),
        ("mystery.csv", None, "skipped", None),
        ("pwin_none.csv", "pwin", "loaded", 0),
        ("roster.csv", "roster", "loaded", 2),
        ("survey.csv", "survey", "loaded", 1),
        ("survey_zero_bytes.csv", "survey", "skipped", None),
    ]
    assert [
        name for name, reason in rows(outcomes_df, "file_name", "reason") if reason
    ] == SKIPPED
    assert "2 of skipped_file, such as mystery.csv" in caplog.text
    assert "bad_date" in caplog.text
    assert_loaded_exactly_once(warehouse, *folders)


@pytest.mark.parametrize(
    ("owner", "step", "is_fatal", "facts_after_crash"),
    [
        (Warehouse, "upsert", lambda table, *rest: table is RESPONSES, 0),
        (Warehouse, "append", lambda table, *rest: table is INGEST_LOG, 3),
        (Files, "move", lambda source, target: source.endswith("claude_2.csv"), 3),
    ],
    ids=["while storing", "before logging", "while archiving through Hadoop"],
)
def test_rerun_completes_ingestion_after_crash(
    spark, warehouse, folders, monkeypatch, owner, step, is_fatal, facts_after_crash
):
    original = getattr(owner, step)

    def inject_crash(self, *args):
        if is_fatal(*args):
            raise SimulatedCrash
        return original(self, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, inject_crash)
        patch.setattr(ArrowFiles, "reaches", lambda folder: owner is not Files)
        ingest_folder(warehouse, *folders, LOADED_AT)
    assert warehouse.read(FACTS).count() == facts_after_crash

    restarted_warehouse = Warehouse(spark, warehouse.root)
    ingest_folder(restarted_warehouse, *folders, LOADED_AT)
    assert_loaded_exactly_once(restarted_warehouse, *folders)


def test_rerun_completes_archiving_after_task_failure(warehouse, folders, monkeypatch):
    def crash_after_partial_move(moves_df, folder):
        move_files(moves_df.filter("path LIKE '%/claude__.csv'"), folder)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(drop_folder, "move_files", crash_after_partial_move)
        ingest_folder(warehouse, *folders, LOADED_AT)
    assert len(list_file_names(folders[1])) == 2
    ingest_folder(warehouse, *folders, LOADED_AT)
    assert_loaded_exactly_once(warehouse, *folders)


@pytest.mark.parametrize("in_tasks", [True, False])
def test_move_files_is_idempotent_skips_modified_files_and_never_overwrites(
    spark, tmp_path, scratch, monkeypatch, in_tasks
):
    assert not ArrowFiles.reaches("unknown://cluster/drop")
    monkeypatch.setattr(ArrowFiles, "reaches", lambda folder: in_tasks)
    folder = write_files(tmp_path, {"a 1:0.csv": ["a"], "b.csv": ["b"], "c.csv": ["c"]})
    manifest = Manifest.of_folder(spark, folder, ".csv", scratch)
    write_files(tmp_path, {"b.csv": ["changed"], "c.csv.done": ["taken"]})
    for _ in range(2):
        move_files(
            manifest.files.selectExpr("*", "path || '.done' AS target"), manifest.folder
        )
    assert {
        name: Path(folder, name).read_text().strip() for name in list_file_names(folder)
    } == {
        "a 1:0.csv.done": "a",
        "b.csv": "changed",
        "c.csv.done": "taken",
        "c.csv.done~": "c",
    }


def test_jvm_call_count_does_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_flags = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        # Don't count "m" commands: they release objects whenever Python's garbage collector runs.
        call_flags.append(not command.startswith("m"))
        return original_send(command, *args, **kwargs)

    def count_jvm_calls(file_count: int) -> int:
        files = {
            f"pwin {n}.csv": ["email,date,drafts", f"{n}@x,5/4/26,1"]
            for n in range(file_count)
        }
        folder = write_files(tmp_path / f"drop {file_count}", files)
        warehouse = Warehouse(spark, str(tmp_path / f"warehouse {file_count}"))
        call_flags.clear()
        ingest_folder(warehouse, folder, f"{folder}/_archive")
        call_count = sum(call_flags)
        assert (
            len(list_file_names(folder)),
            len(list_file_names(f"{folder}/_archive")),
        ) == (0, file_count)
        assert (
            warehouse.read(FACTS).count()
            == 2 * warehouse.read(INGEST_LOG).count()
            == 2 * file_count
        )
        return call_count

    monkeypatch.setattr(client, "send_command", record_and_send)
    baseline_calls = count_jvm_calls(2)
    assert count_jvm_calls(20_000) < baseline_calls + 500


def test_monthly_actuals_replace_prorated_estimate_when_file_name_is_reused(
    warehouse, tmp_path
):
    header = "email,period_start,period_end,messages"
    archive = str(tmp_path / "archive")
    may_values = []
    for period in ("2026-04-01,2026-05-30,1200", "2026-05-01,2026-05-31,333"):
        folder = write_files(
            tmp_path / "drop", {"claude.csv": [header, f"{ANA},{period}"]}
        )
        ingest_folder(warehouse, folder, archive)
        may_values += rows(warehouse.read(FACTS, [on("05-01")]), "value")
    assert may_values == [(600,), (333,)]
    assert len(list_file_names(archive)) == 2


def test_ingesting_missing_folder_is_noop(warehouse, tmp_path):
    assert ingest_folder(
        warehouse, str(tmp_path / "absent"), str(tmp_path / "archive")
    ).isEmpty()
    assert warehouse.read(INGEST_LOG).isEmpty()
