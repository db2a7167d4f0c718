import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from seatledger.operators import keyed
from seatledger.operators.keyed import RecencyOrder
from seatledger.schemas import FACTS, SETTINGS, USERS
from seatledger.sources import warehouse as storage
from seatledger.sources.files import Files
from seatledger.sources.scratch import Scratch, get_checkpoint_dir
from seatledger.sources.settings import read_setting, build_setting_row, write_setting
from seatledger.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.builders import ANA, BO, fact, facts, on, rows


def values(warehouse, months=None):
    return rows(warehouse.read(FACTS, months), "date", "user_id", "value")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)


def test_missing_tables_read_as_empty_with_schema(warehouse):
    assert warehouse.read(USERS).dtypes == list(USERS.columns.items())
    assert warehouse.read(FACTS).columns == [*FACTS.columns, "month"]
    assert values(warehouse) == []


@pytest.mark.usefixtures("either_join")
def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse):
    warehouse.upsert(
        FACTS, facts(spark, fact("04-01", ANA), fact("05-01", ANA), fact("05-02", BO))
    )
    april_files = warehouse.read(FACTS, [on("04-01")]).inputFiles()
    before_df = warehouse.read(FACTS)

    warehouse.upsert(FACTS, facts(spark, fact("05-01", ANA, value=0.5)))
    assert values(warehouse) == [
        (on("04-01"), ANA, 1),
        (on("05-01"), ANA, 0.5),
        (on("05-02"), BO, 1),
    ]
    assert warehouse.read(FACTS, [on("04-01")]).inputFiles() == april_files
    assert rows(before_df, "value") == [(1,)] * 3
    (superseded,) = warehouse.superseded_folders()
    assert "month=2026-05-01" in superseded


def test_attached_table_is_copy_on_write(spark, warehouse, tmp_path):
    source_dir = tmp_path / "given" / "fact_usage_daily.parquet"
    source_df = facts(spark, fact("04-01", ANA), fact("05-01", ANA), fact("05-02", BO))
    source_df.drop("load_id", "row_no").write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}

    warehouse.attach(str(tmp_path / "given"), [FACTS])
    warehouse.upsert(FACTS, facts(spark, fact("05-01", ANA, value=7)))
    warehouse.upsert(FACTS, facts(spark, fact("05-02", BO, value=8)))
    assert values(warehouse) == [
        (on("04-01"), ANA, 1),
        (on("05-01"), ANA, 7),
        (on("05-02"), BO, 8),
    ]
    assert values(warehouse, [on("04-01")]) == [(on("04-01"), ANA, 1)]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


@pytest.mark.usefixtures("either_join")
def test_ordered_upsert_keeps_newer_existing_row(spark, warehouse):
    newer_row = {**fact("05-01", ANA, value=5), "load_id": 2, "row_no": 1}
    existing_rows = [newer_row, fact("05-01", BO, value=5)]
    late_rows = [
        {**fact("05-01", user, value=9), "load_id": 1, "row_no": 8}
        for user in (ANA, BO)
    ]
    warehouse.upsert(FACTS, facts(spark, *existing_rows))
    warehouse.upsert(
        FACTS, facts(spark, *late_rows), RecencyOrder(("load_id", "row_no"))
    )
    assert values(warehouse) == [(on("05-01"), ANA, 5), (on("05-01"), BO, 9)]


def test_fact_update_does_not_rewrite_files_for_other_days_or_tools(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_UNCUT_ROWS", 3)
    special_chars = [fact("05-01", ANA, tool="a/b=%"), fact("05-02", ANA, tool="a/b=%")]
    warehouse.upsert(
        FACTS, facts(spark, fact("05-01", ANA), fact("05-02", ANA), *special_chars)
    )
    assert len(warehouse.read(FACTS).inputFiles()) == 2
    warehouse.upsert(FACTS, facts(spark, fact("05-02", BO), fact("05-03", BO)))
    files_before = set(warehouse.read(FACTS).inputFiles())
    assert len(files_before) == 4

    warehouse.upsert(FACTS, facts(spark, fact("05-02", BO, value=7)))
    (replaced_file,) = files_before - set(warehouse.read(FACTS).inputFiles())
    assert "/day=2/" in replaced_file
    assert sorted(value for *_, value in values(warehouse)) == [1, 1, 1, 1, 1, 7]


def test_small_upsert_writes_single_file_sorted_by_user(spark, warehouse):
    usage = [fact(f"05-{day:02}", user) for day in range(1, 11) for user in (BO, ANA)]
    warehouse.upsert(FACTS, facts(spark, *usage).repartition(4))
    assert len(warehouse.read(FACTS).inputFiles()) == 1
    assert [row.user_id for row in warehouse.read(FACTS).collect()] == [ANA] * 10 + [
        BO
    ] * 10


def test_transaction_is_isolated_and_rolls_back_on_write_failure(spark, warehouse):
    write_setting(warehouse, "colour", "red")
    failing_df = facts(spark, fact("05-01", ANA)).withColumn(
        "value", F.raise_error("lost")
    )
    with pytest.raises(PySparkException, match="lost"), warehouse.transaction() as txn:
        write_setting(txn, "colour", "blue")
        assert (read_setting(txn, "colour"), read_setting(warehouse, "colour")) == (
            "blue",
            "red",
        )
        txn.upsert(FACTS, failing_df)
    assert read_setting(warehouse, "colour") == "red"

    warehouse.upsert(FACTS, facts(spark, fact("05-01", BO)))
    assert values(warehouse) == [(on("05-01"), BO, 1)]


def test_write_conflict_raises_and_preserves_first_commit(warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_txn:
        write_setting(slow_txn, "winner", "slow")
        write_setting(warehouse, "winner", "quick")
    assert read_setting(warehouse, "winner") == "quick"


def test_snapshot_ignores_later_writes(warehouse):
    write_setting(warehouse, "colour", "red")
    snapshot = warehouse.snapshot()
    write_setting(warehouse, "colour", "blue")
    assert read_setting(snapshot, "colour") == "red"


def test_appends_are_compacted_without_losing_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    for i in range(5):
        warehouse.append(SETTINGS, build_setting_row(spark, str(i), i))
    assert rows(warehouse.read(SETTINGS), "key") == [(str(i),) for i in range(5)]
    assert (
        len({Path(file).parent for file in warehouse.read(SETTINGS).inputFiles()}) <= 2
    )


def test_warehouse_can_be_moved_to_path_with_special_characters(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "here")).upsert(
        FACTS, facts(spark, fact("05-01", ANA))
    )
    moved = Warehouse(
        spark, str((tmp_path / "here").rename(tmp_path / "over [there] 100%"))
    )
    moved.upsert(FACTS, facts(spark, fact("06-01", BO)))
    assert values(moved) == [(on("05-01"), ANA, 1), (on("06-01"), BO, 1)]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_folder(spark):
    with Scratch(spark) as other_scratch:
        with Scratch(spark) as scratch:
            assert scratch.store(spark.range(3)).count() == 3
        assert scratch.folder.startswith(f"{get_checkpoint_dir(spark)}/")
        assert not Files(spark).exists(scratch.folder)
        assert Files(spark).exists(other_scratch.folder)


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize(("size", "greatest"), [(0, None), (1000, 999)])
def test_measure_collects_metrics_without_extra_spark_job(
    spark, scratch, size, greatest
):
    sc = spark.sparkContext
    job_group = f"measuring {size}"
    sc.setJobGroup(job_group, job_group)
    stored_df, metrics = scratch.measure(
        spark.range(size), rows=F.count("*"), greatest=F.max("id")
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert metrics == {"rows": size, "greatest": greatest} and stored_df.count() == size
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_metrics_are_recomputed_when_observation_times_out(spark, scratch, monkeypatch):
    monkeypatch.setattr("seatledger.sources.scratch._OBSERVATION_WAIT", 0)
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: time.sleep(60))
    )
    assert scratch.measure(spark.range(5), rows=F.count("*"))[1] == {"rows": 5}
