"""Test that all rejections and warnings are persisted at any volume. Bad inputs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from seatledger.jobs.api_pulls import load_pulls
from seatledger.jobs.drop_folder import ingest_folder
from seatledger.jobs.problems import PROBLEMS
from seatledger.plans.csv_exports import rovo_export_facts
from seatledger.schemas import API_PAGES, FACTS, INGEST_LOG
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse
from seatledger.streaming.ingest import stream_pulls, watch_drop_folder
from seatledger.streaming.micro_batches import read_landed
from tests.builders import (
    ANA,
    BO,
    lines,
    list_file_names,
    page,
    pages,
    rows,
    write_files,
)


@pytest.mark.parametrize("streamed", [False, True])
def test_persists_all_failed_pulls_and_skipped_files(
    spark, warehouse, tmp_path, caplog, streamed
):
    failed_df = pages(
        spark, *(page(pull, 1, "users", None, status=500) for pull in range(50))
    )
    drop_dir = write_files(
        tmp_path / "drop", {f"notes {n}.csv": ["x"] for n in range(50)}
    )
    if streamed:
        failed_df.write.parquet(str(tmp_path / "pages"))
        stream_df = read_landed(spark, str(tmp_path / "pages"), API_PAGES)
        stream_pulls(warehouse, stream_df, str(tmp_path / "pulls")).awaitTermination()
        watch_drop_folder(
            warehouse, drop_dir, str(tmp_path / "files")
        ).awaitTermination()
    else:
        load_pulls(warehouse, failed_df)
        ingest_folder(warehouse, drop_dir)

    expected = [("failed_pull", str(n)) for n in range(50)]
    expected += [("skipped_file", name) for name in list_file_names(drop_dir)]
    assert rows(warehouse.read(PROBLEMS), "kind", "subject") == sorted(expected)
    assert "50 of failed_pull" in caplog.text and "50 of skipped_file" in caplog.text


def test_query_without_warehouse_logs_location_of_warnings(spark, tmp_path, caplog):
    days = [f"2026-05-{day:02}" for day in range(1, 32)]
    export = {"rovo.csv": ["date,app,users", *(f"{day},wiki,3" for day in days)]}
    lines(spark, export).write.parquet(str(tmp_path / "drop_lines.parquet"))
    assert rovo_export_facts(spark, str(tmp_path)).count() == 31
    stored = Warehouse(
        spark, re.search("ingest_problems of (.*)", caplog.text)[1]
    ).read(PROBLEMS)
    assert rows(stored, "kind", "detail") == [("no_overall_row", day) for day in days]


def test_file_with_unterminated_quote_is_rejected_and_not_archived(warehouse, tmp_path):
    header = "email,date,drafts,note"
    record = f"{ANA},2026-05-04,1,"
    files = {
        "pwin stray.csv": [header, record, f'{record}"never closed', *[record] * 5000],
        "pwin wrapped.csv": [header, f'{BO},2026-05-04,2,"two', 'lines"'],
    }
    drop_dir = write_files(tmp_path / "drop", files)
    outcomes = ingest_folder(warehouse, drop_dir, str(tmp_path / "archive"))
    assert rows(outcomes, "file_name", "outcome", "reason") == [
        ("pwin stray.csv", "skipped", "the file ends inside a quoted cell"),
        ("pwin wrapped.csv", "loaded", None),
    ]
    assert list_file_names(drop_dir) == ["pwin stray.csv"]
    assert rows(warehouse.read(FACTS), "user_id") == [(BO,), (BO,)]
    assert rows(warehouse.read(INGEST_LOG), "file_or_run") == [("pwin wrapped.csv",)]


def test_distant_stray_quotes_are_reported_without_merging_lines(
    warehouse, tmp_path, monkeypatch
):
    max_line_lengths = []
    multiline_counts = []
    original_store = Scratch.store

    def spy_store(scratch, df):
        stored_df = original_store(scratch, df)
        if "line" in stored_df.columns:
            max_line_lengths.append(stored_df.agg(F.max(F.length("line"))).first()[0])
        if "until" in stored_df.columns:
            multiline_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", spy_store)
    record = f"{ANA},2026-05-04,1,"
    text = [
        "email,date,drafts,note",
        f'{record}"5 inch',
        *[record] * 49_999,
        f'{record}7"',
        record,
    ]
    ingest_folder(warehouse, write_files(tmp_path / "drop", {"pwin.csv": text}))
    assert rows(warehouse.read(PROBLEMS), "kind", "subject", "detail") == [
        (
            "skipped_file",
            "pwin.csv",
            "a stray quote seems to make one record of lines 2 to 50002",
        )
    ]
    assert max(max_line_lengths) < 50 and multiline_counts == [1]
    assert warehouse.read(FACTS).isEmpty()
