import pytest

from seatledger.cli import main
from seatledger.schemas import FACTS
from seatledger.streaming.activity import SEAT_USE
from tests.builders import (
    BO,
    batch_row,
    batches,
    facts,
    rows,
    table,
    tool,
)


@pytest.fixture
def run(warehouse, capsys):
    def run_command(name, *options):
        exit_code = main([name, "--warehouse", warehouse.root, *map(str, options)])
        return exit_code, capsys.readouterr().out

    return run_command


def test_preview_writes_nothing_and_watch_writes_facts(spark, run, warehouse, tmp_path):
    landing_dir = tmp_path / "batches"
    batches(spark, batch_row(1, 1, "05-04", BO, "60")).write.parquet(str(landing_dir))
    assert "60.0" in run("upsert", "--batches", landing_dir, "--preview")[1]
    assert warehouse.table_names() == []
    assert (
        run("watch", "--batches", landing_dir, "--progress-dir", tmp_path / "progress")[
            0
        ]
        == 0
    )
    assert rows(warehouse.read(FACTS), "value") == [(60,)]
