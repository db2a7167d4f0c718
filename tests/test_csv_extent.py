import pytest

from seatledger.operators.layouts import detect_file_layouts
from seatledger.sources.csv_files import LineStats, list_csv_files, read_with_extent

# Synthetic files: leading blank lines, a multiline header, truncated input and missing headers.
EDGE_CASE_FILES = {
    "copilot.csv": "email,date\na@x.example,2026-01-01\n",
    "copilot_late.csv": "\r\n" * 300 + "email,date\na@x.example,2026-01-01\n",
    "copilot_wrapped.csv": '\n"e\n\nmail",date\n',
    "copilot_cut.csv": 'email,date\n"a',
    "copilot_blank.csv": "\n\n",
    "copilot_empty.csv": "",
}


@pytest.mark.parametrize(
    "files, expected",
    [
        (EDGE_CASE_FILES, LineStats(301, 312)),
        ({"roster.csv": "\n\n"}, LineStats(1, 2)),
        ({"roster.csv": ""}, LineStats(1, 0)),
        ({}, LineStats(0, 0)),
    ],
)
def test_layouts_detected_with_line_stats_match_full_scan(
    spark, tmp_path, scratch, configure, files, expected
):
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    manifest = list_csv_files(spark, str(tmp_path), scratch)
    configure({"spark.sql.files.maxPartitionBytes": 500})
    lines_df, line_stats = read_with_extent(manifest, scratch)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert line_stats == expected

    def collect_layouts(*args) -> dict:
        rows = detect_file_layouts(lines_df, *args).drop("all_lines").collect()
        return {row.file_name: row for row in rows}

    actual = collect_layouts(line_stats)
    assert actual == collect_layouts() and actual.keys() == files.keys()
