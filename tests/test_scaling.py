"""Test the physical plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from seatledger.kpis import VIEWS, Kpis
from seatledger.operators import partitioning
from seatledger.operators.activity import reconcile_facts
from seatledger.operators.identities import resolve_renames, resolve_accounts
from seatledger.operators.layouts import detect_file_layouts, parse_typed_records
from seatledger.plans import june_2026, tool_detail
from seatledger.sources.scratch import Scratch
from tests.builders import ANA, fact, facts, on, rows
from tests.shuffles import collect_shuffles

# These settings make a few thousand rows behave like a table too large to broadcast or fit one task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.shuffle.partitions": 64,
}


def plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("view", VIEWS)
def test_views_avoid_python_udfs_and_cartesian_joins(spark, folder, view):
    physical_plan = plan(Kpis.of_folder(spark, folder).view(view))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop", physical_plan
    )


def test_config_tables_are_auto_broadcast_without_hints(spark, folder, configure):
    assert "SortMergeJoin" not in plan(Kpis.of_folder(spark, folder).hours_saved)
    configure({"spark.sql.autoBroadcastJoinThreshold": 10})
    assert "Broadcast" not in plan(Kpis.of_folder(spark, folder).hours_saved)


def test_roi_scans_fact_table_once(spark, folder):
    assert (
        len(re.findall("FileScan.*fact_usage", plan(Kpis.of_folder(spark, folder).roi)))
        == 1
    )


def test_tool_metric_query_pushes_down_filters_and_prunes_columns(spark, folder):
    (scan,) = re.findall("FileScan.*", plan(tool_detail.credits_monthly(spark, folder)))
    assert "EqualTo(tool_id,chatgpt), EqualTo(metric,credits_used)" in scan
    assert not re.search("source|ingested_at", scan.split("ReadSchema")[1])


def test_adoption_page_pushes_date_filters_down_to_every_fact_scan(spark, folder):
    scans = re.findall(
        "FileScan.*fact_usage_daily.*", plan(june_2026.sql_over_kpis(spark, folder))
    )
    date_filters = (
        "GreaterThanOrEqual(date,2026-04-01), LessThanOrEqual(date,2026-05-31)"
    )
    assert scans and all(date_filters in scan for scan in scans)
    assert spark.table("kpi_adoption_monthly").select("month").distinct().count() > 2


def test_top_users_applies_window_group_limit_before_shuffle(spark, folder):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(tool_detail.top_users(spark, folder))
    )


def test_record_parsing_uses_skew_join_for_large_file(spark, scratch, configure):
    configure(LARGE_SCALE_CONF)
    file_number = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    records = spark.range(1, 60_000, numPartitions=8).select(
        F.format_string("rovo_%d.csv", file_number).alias("file_name"),
        F.col("id").alias("line_no"),
        F.format_string("2026-05-04,%d", "id").alias("line"),
    )
    headers = (
        records.select("file_name").distinct().selectExpr("*", "0L", "'date,users'")
    )
    lines = scratch.store(records.union(headers))
    parsed = parse_typed_records(
        lines, scratch.store(detect_file_layouts(lines)), ["rovo"]
    ).select("users")
    assert len(parsed.collect()) == 59_999
    assert "skew=true" in plan(parsed)


def test_account_resolution_uses_skew_join_for_hot_key(spark, scratch, configure):
    configure(LARGE_SCALE_CONF)
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "1L AS load_id",
        "id AS row_no",
        "'api' AS source",
        "string(if(id % 3 = 0, 0, id)) AS user_id",
    )
    mapping = skewed_df.selectExpr(
        "source", "string(row_no) AS native_id", f"'{ANA}' AS user_id"
    )
    resolved_df = resolve_accounts(skewed_df, mapping, scratch)
    assert {row.user_id for row in resolved_df.collect()} == {ANA}
    assert "skew=true" in plan(resolved_df)


def test_rename_resolution_uses_skew_join_for_hot_key(
    spark, scratch, configure, monkeypatch
):
    configure(LARGE_SCALE_CONF)
    renames_df = spark.range(1, 60_000, numPartitions=8).selectExpr(
        "'rename' AS source",
        "string(id) AS native_id",
        "string(if(id % 3 = 0, 0, -id)) AS user_id",
    )
    plans = []

    def spy_store(df: DataFrame) -> DataFrame:
        df.collect()
        plans.append(plan(df))
        return Scratch.store(scratch, df)

    monkeypatch.setattr(scratch, "store", spy_store)
    resolved_df = resolve_renames(renames_df, scratch)
    assert resolved_df.where("current_user_id = '0'").count() == 19_999
    assert plans[0].count("skew=true") == plans[0].count("SortMergeJoin") > 0


def test_results_are_invariant_to_partitioning_and_duplicate_sources(
    spark, folder, configure
):
    view_names = ("kpi_roi_monthly", "kpi_engagement_monthly", "kpi_retention_monthly")
    expected = [rows(Kpis.of_folder(spark, folder).view(name)) for name in view_names]

    configure({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    kpis = Kpis.of_folder(spark, folder)
    duplicates_df = kpis.facts.withColumn("source", F.concat("source", F.lit(" again")))
    kpis.facts = kpis.facts.unionByName(duplicates_df).repartition(5)
    assert [rows(kpis.view(name)) for name in view_names] == expected


def test_reconciliation_partition_count_scales_with_input_size(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(partitioning, "INPUT_BYTES_PER_PARTITION", 200)
    records = [
        fact("05-04", f"user{n // 2}", value=n % 2, source=f"s{n % 2}")
        for n in range(200)
    ]
    reconciled_df = reconcile_facts(scratch.store(facts(spark, *records).coalesce(1)))
    (shuffle,) = collect_shuffles(reconciled_df)
    assert shuffle.partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "Aggregate" not in plan(reconciled_df).split("Exchange")[1]
    assert rows(reconciled_df, "value") == [(1,)] * 100
