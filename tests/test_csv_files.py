"""Tests for reading CSV files from disk. All contents, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from seatledger.functions import csv_text
from seatledger.jobs.drop_folder import scan_folder
from seatledger.sources.csv_files import WrapLimits, list_csv_files, read_lines
from seatledger.sources.scratch import Scratch
from tests.builders import ANA, BO, rows, write_files


def read(spark, folder, scratch):
    lines_df = read_lines(list_csv_files(spark, str(folder), scratch), scratch)
    assert lines_df.dropna(subset="fault").isEmpty()
    return lines_df.drop("fault")


def test_only_top_level_csv_files_are_listed_and_read(spark, tmp_path, scratch):
    write_files(tmp_path, {"a.csv": ["top"], "b.CSV": ["x"], "c.csv.partial": ["x"]})
    for subfolder in ("old.csv", "year=2025"):
        write_files(tmp_path / subfolder, {"a.csv": ["sub"], "d.csv": ["x"]})
    assert rows(list_csv_files(spark, str(tmp_path), scratch).files, "file_name") == [
        ("a.csv",)
    ]
    assert rows(read(spark, tmp_path, scratch)) == [("a.csv", 1, "top")]
    assert list_csv_files(spark, str(tmp_path / "absent"), scratch).count == 0


def test_files_modified_or_added_after_listing_are_not_loaded(spark, tmp_path, scratch):
    manifest = list_csv_files(spark, write_files(tmp_path, {"a.csv": ["x"]}), scratch)
    write_files(tmp_path, {"a.csv": ["x", "more"], "late.csv": ["x"]})
    errors_df = read_lines(manifest, scratch).groupBy("file_name").agg(F.max("fault"))
    assert rows(errors_df) == [("a.csv", "the file changed as it was read")]


def test_multiline_records_are_checked_against_line_byte_and_lookalike_limits(
    spark, tmp_path, scratch
):
    def build_multiline_csv(inner_lines: list[str]) -> list[str]:
        return ["", "a,b,c", '1,2,"', *inner_lines, '1,2,3"', "4,5,6"]

    files = {
        "lines.csv": build_multiline_csv(["x"] * 9),
        "bytes.csv": build_multiline_csv(["é" * 45]),
        "fields.csv": build_multiline_csv(["1,2,3"] * 3),
        "lines fit.csv": build_multiline_csv(["x"] * 8),
        "bytes fit.csv": build_multiline_csv(["x" * 89]),
        "fields fit.csv": build_multiline_csv(["1,2,3"] * 2),
        "prose.csv": build_multiline_csv(["a, b, c", "and so on"] * 4),
    }
    manifest = list_csv_files(spark, write_files(tmp_path, files), scratch)
    lines_df = read_lines(
        manifest, scratch, WrapLimits(max_lines=10, max_bytes=100, max_lookalikes=4)
    )
    records = {
        row.file_name: row.fault or row.line
        for row in lines_df.filter("line_no = 3").collect()
    }
    assert records == {
        name: "\n".join(file_lines[2:-1]) for name, file_lines in files.items()
    } | {
        f"{name}.csv": f"a stray quote seems to make one record of lines 3 to {last_line}"
        for name, last_line in {"lines": 13, "bytes": 5, "fields": 7}.items()
    }


def test_special_characters_in_file_names_are_preserved_and_hidden_files_read_as_empty(
    spark, tmp_path, scratch
):
    special_names = ["a b+c%20 (1).csv", "[x]{y}*?.csv", "é,ü#.csv", "at 10:00.csv"]
    hidden_names = ["_hidden.csv", ".hidden.csv"]
    write_files(
        tmp_path,
        {name: ["x"] for name in special_names + hidden_names} | {"zero.csv": []},
    )
    expected = [(name, 1, "x") for name in special_names]
    expected += [(name, 0, "") for name in [*hidden_names, "zero.csv"]]
    assert rows(read(spark, tmp_path, scratch)) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [23, 200, 1 << 20])
def test_records_are_reassembled_across_partition_boundaries(
    spark, tmp_path, scratch, configure, monkeypatch, block_bytes
):
    def store_with_split_size(df):
        """Store ``df``, using ``block_bytes`` splits for CSV input but not for derived Parquet."""
        reads_csv = any(path.endswith(".csv") for path in df.inputFiles())
        configure(
            {"spark.sql.files.maxPartitionBytes": block_bytes if reads_csv else "128m"}
        )
        stored_df = Scratch.store(scratch, df)
        if reads_csv:
            configure({"spark.sql.files.maxPartitionBytes": "128m"})
            assert stored_df.select("chunk").distinct().count() >= 1000 // block_bytes
        return stored_df

    monkeypatch.setattr(scratch, "store", store_with_split_size)
    rng = random.Random(block_bytes)
    texts = {
        "noise.csv": "".join(rng.choices('aaa,,""\n', k=1500)) + 'a"a\n',
        "one_long_cell.csv": 'h\n"' + "many, lines\n" * 30 + '",end\nlast\n',
        "plain.csv": "".join(f'{number},5",x\n' for number in range(60)),
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)

    cells = csv_text.split_record(F.col("line"))
    expected = []
    for name, text in texts.items():
        reader = csv.reader(io.StringIO(text))
        first_line = 1
        for record in reader:
            expected.append((name, first_line, record or [""]))
            first_line = reader.line_num + 1
    assert rows(read(spark, tmp_path, scratch).withColumn("line", cells)) == expected


def test_scanned_cells_include_file_name_record_number_and_column(spark, tmp_path):
    files = {
        "roster_a.csv": [
            f'{csv_text.BYTE_ORDER_MARK}"Email",Full Name\r',
            "\r",
            f'{ANA}," Ana ""A"",\r\nSmith"\r',
            f"{BO},N/A,beyond the header\r",
        ],
        "roster_b.csv": ["", "Notes,mail", "short", "", f",{BO}"],
        "roster_refused.csv": ["name", "Ana"],
    }
    assert rows(scan_folder(spark, write_files(tmp_path, files))) == [
        ("roster_a.csv", 1, "email", ANA),
        ("roster_a.csv", 1, "full_name", ' Ana "A",\r\nSmith'),
        ("roster_a.csv", 2, "email", BO),
        ("roster_b.csv", 1, "notes", "short"),
        ("roster_b.csv", 2, "mail", BO),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    (tmp_path / "roster.csv").write_bytes(
        f"email,name\n{ANA},Ren\xe9e\n".encode("latin-1")
    )
    assert rows(scan_folder(spark, str(tmp_path)), "cell") == [
        ("Ren\N{REPLACEMENT CHARACTER}e",),
        (ANA,),
    ]
