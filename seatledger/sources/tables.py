"""Create DataFrames from Parquet tables and from small collections of Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger.schemas import Table
from seatledger.sources.files import literal_path


def table_path(folder: str, table: Table) -> str:
    """Return the table's path under ``folder``: a single file or a folder of part files."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(literal_path(table_path(folder, table)))


def local_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, such as settings or file names.

    Converting through Arrow gives Spark's query planner accurate size statistics.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
