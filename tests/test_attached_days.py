"""Tests for copy-on-write in attached tables, where only the affected days are copied."""

import json
from pathlib import Path

import pytest

from seatledger.schemas import FACTS
from seatledger.sources import warehouse as storage
from seatledger.sources.tables import table_path
from tests.builders import ANA, BO, fact, facts, on, rows

EXISTING_KEYS = [
    (day, tool, user) for day in (1, 2, 31) for tool in "ab" for user in (ANA, BO)
]


def make_may_facts(spark, *keys, value=1):
    return facts(
        spark, *(fact(f"05-{d:02}", user, tool=t, value=value) for d, t, user in keys)
    )


def values(warehouse) -> list[tuple]:
    stored_rows = rows(warehouse.read(FACTS), "date", "tool_id", "user_id", "value")
    assert rows(warehouse.read(FACTS, [on("05-01")])) == rows(warehouse.read(FACTS))
    return sorted(
        ((day.day, tool, user), value) for day, tool, user, value in stored_rows
    )


@pytest.fixture
def attached(spark, warehouse, tmp_path):
    make_may_facts(spark, *EXISTING_KEYS).write.parquet(
        table_path(str(tmp_path), FACTS)
    )
    return warehouse.attach(str(tmp_path), [FACTS])


@pytest.mark.parametrize("uncut_rows", [3, 100])
def test_upsert_copies_only_affected_days_per_tool(
    spark, attached, monkeypatch, uncut_rows
):
    monkeypatch.setattr(storage, "MAX_UNCUT_ROWS", uncut_rows)
    expected = dict.fromkeys(EXISTING_KEYS, 1)
    for key, n_copied in [((1, "a", ANA), 2), ((31, "a", BO), 4), ((1, "a", BO), 4)]:
        attached.upsert(FACTS, make_may_facts(spark, key, value=7))
        expected[key] = 7
        assert values(attached) == sorted(expected.items())
        managed_files = [
            path for path in attached.read(FACTS).inputFiles() if "/write=" in path
        ]
        assert (
            sum(spark.read.parquet(path).count() for path in managed_files) == n_copied
        )


def test_day_emptied_by_rewrite_stays_empty(spark, attached):
    attached.rewrite(
        FACTS,
        make_may_facts(spark, (2, "b", ANA)),
        lambda df: df.filter("day(date) != 2"),
    )
    assert values(attached) == sorted(
        (key, 1) for key in EXISTING_KEYS if key[:2] != (2, "b")
    )


def test_fully_copied_month_still_supersedes_all_attached_days(
    spark, attached, tmp_path
):
    attached.upsert(FACTS, make_may_facts(spark, *EXISTING_KEYS, value=5))
    latest_manifest = max(Path(tmp_path, "warehouse", "_versions").glob("*.json"))
    tables = json.loads(latest_manifest.read_text())
    tables[FACTS.name].pop("copied", None)
    latest_manifest.with_stem(f"{int(latest_manifest.stem) + 1:012d}").write_text(
        json.dumps(tables)
    )

    attached.upsert(FACTS, make_may_facts(spark, EXISTING_KEYS[0], value=5))
    assert values(attached) == sorted((key, 5) for key in EXISTING_KEYS)
