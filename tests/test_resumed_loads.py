"""Test recovery when a folder load crashes between writing its data and writing the ingest log."""

from pathlib import Path

import pytest

from seatledger.jobs import drop_folder
from seatledger.jobs.drop_folder import ingest_folder
from seatledger.jobs.problems import PROBLEMS
from seatledger.schemas import FACTS, INGEST_LOG
from seatledger.sources.csv_files import WrapLimits
from seatledger.sources.warehouse import Warehouse
from tests.builders import ANA, facts, rows, write_files
from tests.test_drop_folder import (
    FILES,
    LOADED_AT,
    SimulatedCrash,
    assert_loaded_exactly_once,
)

HEADER = "date,actions"


class CrashBeforeIngestLog(Warehouse):
    def append(self, table, *args):
        if table is INGEST_LOG:
            raise SimulatedCrash
        super().append(table, *args)


def run_interrupted_load(warehouse, *args) -> None:
    with pytest.raises(SimulatedCrash):
        ingest_folder(CrashBeforeIngestLog(warehouse.spark, warehouse.root), *args)
    assert warehouse.read(INGEST_LOG).isEmpty()


def test_restart_does_not_reread_files_or_rewrite_data(
    spark, warehouse, tmp_path, monkeypatch
):
    folders = write_files(tmp_path / "drop", FILES), str(tmp_path / "archive")
    baseline = Warehouse(spark, str(tmp_path / "unbroken"))
    expected = ingest_folder(baseline, folders[0])
    run_interrupted_load(warehouse, *folders)
    fact_files = warehouse.read(FACTS).inputFiles()

    monkeypatch.setattr(
        drop_folder, "read_with_extent", lambda *_: pytest.fail("read again")
    )
    run_interrupted_load(warehouse, *folders)
    outcomes = ingest_folder(Warehouse(spark, warehouse.root), *folders, LOADED_AT)

    assert (outcomes.dtypes, rows(outcomes)) == (expected.dtypes, rows(expected))
    assert warehouse.read(FACTS).inputFiles() == fact_files
    assert_loaded_exactly_once(warehouse, *folders)
    resumed, control = (
        rows(wh.read(PROBLEMS).drop("reported_at")) for wh in (warehouse, baseline)
    )
    assert resumed == control
    assert set(warehouse.table_names()) == {*baseline.table_names(), "file_receipts"}


@pytest.mark.parametrize(
    ("change", "value", "logged"),
    [("added", 2, "012"), ("edited", 30, "12"), ("removed", 1, "1"), ("data", 2, "12")],
)
def test_restart_reloads_folder_when_files_or_stored_data_change(
    spark, warehouse, tmp_path, change, value, logged
):
    files = {f"rovo{n}.csv": [HEADER, f"2026-05-04,{n}"] for n in (1, 2)}
    folder = write_files(tmp_path / "drop", files)
    run_interrupted_load(warehouse, folder)
    changes = {
        "added": lambda: write_files(
            Path(folder), {"rovo0.csv": [HEADER, "2026-05-04,9"]}
        ),
        "edited": lambda: write_files(
            Path(folder), {"rovo2.csv": [HEADER, "2026-05-04,30"]}
        ),
        "removed": Path(folder, "rovo2.csv").unlink,
        "data": lambda: warehouse.replace(FACTS, facts(spark)),
    }
    changes[change]()
    ingest_folder(warehouse, folder)
    assert rows(warehouse.read(FACTS), "value") == [(value,)]
    assert rows(warehouse.read(INGEST_LOG), "file_or_run") == [
        (f"rovo{n}.csv",) for n in logged
    ]


def test_restart_with_higher_multiline_limits_loads_rejected_file(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "drop", {"roster.csv": ["email,dept", f'{ANA},"A', 'B"']}
    )
    run_interrupted_load(warehouse, folder, None, LOADED_AT, WrapLimits(max_lines=1))
    assert rows(ingest_folder(warehouse, folder), "outcome", "rows_loaded") == [
        ("loaded", 1)
    ]
