"""Builders for small test inputs. All people, addresses and figures are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from seatledger.operators.registry import build_multipliers, apply_registry_defaults
from seatledger.schemas import (
    API_PAGES,
    DROP_LINES,
    FACT_BATCHES,
    FACTS,
    Table,
)
from seatledger.sources.tables import local_table

ANA = "ana@example.com"
BO = "bo@example.com"
CY = "cy@example.com"
PULLED_AT = datetime(2026, 6, 10, 12)


def on(date_str: str) -> date:
    """Parse ``yyyy-MM-dd``, or ``MM-dd`` with the year defaulting to 2026."""
    return date.fromisoformat(date_str if len(date_str) > 5 else f"2026-{date_str}")


def table(spark: SparkSession, spec: Table, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    data = [[record.get(name) for name in spec.columns] for record in records]
    return local_table(spark, data, spec.ddl)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each string and return a mapping of input to result."""
    df = local_table(spark, [(text,) for text in texts], "cell string").repartition(1)
    return dict(df.select("cell", column_fn(F.col("cell"))).collect())


def fact(
    day: str, user: str, metric="active", value=1.0, tool="chatgpt", source="export"
) -> dict:
    return {
        "date": on(day),
        "tool_id": tool,
        "user_id": user,
        "metric": metric,
        "value": value,
        "source": source,
    }


def facts(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, FACTS, records)


def batch_row(
    load_id: int, row_no: int, day: str | None, user, value, metric="messages"
) -> dict:
    return {
        "load_id": load_id,
        "row_no": row_no,
        "tool_id": "chatgpt",
        "source": "export",
        "file_or_run": f"load-{load_id}",
        "loaded_at": datetime(2026, 6, load_id),
        "date": day and on(day),
        "user_id": user,
        "metric": metric,
        "value": value,
    }


def batches(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, FACT_BATCHES, records)


def page(
    pull_id: int, page_no: int, endpoint: str, body, status=200, day: str | None = None
) -> dict:
    """Build an API page record.

    A list body is serialized in the endpoint's JSON format; strings and None are left unchanged.
    """
    if isinstance(body, list):
        body = json.dumps(body if endpoint == "org_metrics" else {"data": body})
    return {
        "pull_id": pull_id,
        "page_no": page_no,
        "endpoint": endpoint,
        "pulled_at": PULLED_AT,
        "requested_day": day and on(day),
        "http_status": status,
        "body": body,
    }


def pages(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, API_PAGES, records)


def tool(tool_id="chatgpt", seats=10, per_seat=0.0, **overrides) -> dict:
    licence = {"licensed_seats": seats, "monthly_cost_per_seat": per_seat}
    return {"tool_id": tool_id, "data_quality": "export", **licence, **overrides}


def multiplier_entry(
    metrics: str,
    conservative: float,
    expected: float,
    tool="chatgpt",
    version="2026-01",
) -> dict:
    estimates = {"conservative": conservative, "expected": expected}
    return {
        "tool_id": tool,
        "metrics": metrics.split(),
        "version": version,
        **estimates,
    }


DEFAULT_MULTIPLIERS = (
    multiplier_entry("active active_days active_users", 10, 25),
    multiplier_entry("messages", 1, 2.5),
)


def lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    numbered_lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return local_table(spark, numbered_lines, DROP_LINES.ddl)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, file_lines in files.items():
        (folder / name).write_bytes(
            "".join(f"{line}\n" for line in file_lines).encode()
        )
    return str(folder)


def list_file_names(folder: Path | str) -> list[str]:
    return sorted(path.name for path in Path(folder).glob("[!.]*") if path.is_file())
