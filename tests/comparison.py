"""Compare a DataFrame with the result of a DuckDB query over the same Parquet files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from pandas.testing import assert_frame_equal
from pyspark.sql import DataFrame


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    """Assert that column names, order, types and rows match the query's, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(query, folder)
    assert _column_signatures(actual) == _column_signatures(expected), (
        _column_signatures(actual),
        _column_signatures(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        check_exact=False,
        rtol=1e-11,
        atol=1e-9,
    )


def _column_signatures(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _to_sorted_pandas(table: pa.Table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return sorted_table.to_pandas(date_as_object=False)
