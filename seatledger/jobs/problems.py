"""Record rejected input and data quality warnings in the problems table.

The number of problems can grow with the input size, so Spark writes them all to the table. Only a
count per kind, one example of each, and the table's location are logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import utc_timestamp_literal, utc_now
from seatledger.jobs.running import logger
from seatledger.schemas import Table
from seatledger.sources.warehouse import Warehouse

# ``subject`` is the affected file, pull or entry; ``detail`` is the reason or offending value.
PROBLEMS = Table(
    "ingest_problems",
    {
        "kind": "string",
        "subject": "string",
        "detail": "string",
        "occurrences": "bigint",
        "reported_at": "timestamp_ntz",
    },
)


def build_problem_rows(
    df: DataFrame, kind: str, subject: Column | str, detail: Column | str
) -> DataFrame:
    """Build one problem row of the given kind for each input row."""
    problems = df.select(F.lit(kind), subject, detail, F.lit(1).cast("bigint"))
    renamed = problems.toDF("kind", "subject", "detail", "occurrences")
    return renamed.withColumn("subject", F.col("subject").cast("string"))


def record_problems(warehouse: Warehouse, problems: DataFrame) -> None:
    """Append all problems to the problems table and log a summary for each kind."""
    example_expr = F.min(F.concat_ws(": ", "subject", "detail"))
    summaries = (
        problems.groupBy("kind").agg(F.sum("occurrences"), example_expr).collect()
    )
    if summaries:
        warehouse.append(
            PROBLEMS,
            problems.withColumn("reported_at", utc_timestamp_literal(utc_now())),
        )
    for kind, count, example in sorted(summaries):
        location = f"table {PROBLEMS.name} of {warehouse.root}"
        logger.warning(
            "%d of %s, such as %s; all are in %s", count, kind, example, location
        )
