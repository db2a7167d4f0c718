from datetime import datetime

from seatledger.jobs.csv_exports import load_lines
from seatledger.jobs.identities import backfill_identities, load_mapping
from seatledger.jobs.problems import PROBLEMS
from seatledger.schemas import FACTS, IDENTITY_CLOSURE, USER_MAPPING, USERS
from seatledger.sources.tables import local_table
from tests.builders import (
    ANA,
    BO,
    CY,
    batches,
    fact,
    facts,
    lines,
    on,
    page,
    pages,
    rows,
)
from tests.shuffles import shuffled_rows


def seed(spark, *mappings):
    return local_table(
        spark, mappings, "source string, native_id string, user_id string"
    )


def test_directory_overrides_seed_and_rejected_rows_do_not_overwrite(spark, warehouse):
    seed_df = seed(
        spark, *(("openai_api", account, f" {ANA.upper()}") for account in "abc")
    )
    pages_df = pages(
        spark,
        page(1, 1, "users", [{"id": "a", "email": CY}, {"id": "d", "email": CY}]),
        page(
            2,
            1,
            "users",
            [{"id": "a", "email": BO}, {"id": "b", "email": "nan"}, {"email": BO}],
        ),
        page(3, 1, "users", [{"id": "c", "email": BO}]),
        page(3, 2, "conversations", None, status=500),
    )
    for _ in range(2):
        load_mapping(warehouse, seed_df, pages_df)
        assert rows(warehouse.read(USER_MAPPING).drop("source")) == [
            ("a", BO, "directory"),
            ("b", ANA, "seed"),
            ("c", ANA, "seed"),
            ("d", CY, "directory"),
        ]
    problems = set(rows(warehouse.read(PROBLEMS), "subject", "detail"))
    assert problems == {
        ("3", "openai_api"),
        ("openai_api", "no account id"),
        ("openai_api b", "no email"),
    }


def test_backfill_rekeys_facts_to_current_emails_without_summing(spark, warehouse):
    renames = [
        ("rename", BO, ANA),
        ("rename", "loop", "pool"),
        ("rename", "pool", "loop"),
    ]
    load_mapping(warehouse, seed(spark, ("export", "U-1", BO), *renames))
    historical_facts = [
        {**fact("05-04", "u-1", value=2), "ingested_at": datetime(2026, 6, 2)},
        {**fact("05-04", BO, value=5), "ingested_at": datetime(2026, 6, 1)},
        fact("05-04", ANA, value=9),
        fact("05-04", "u-1", value=3, source="api"),
        fact("04-01", "loop"),
    ]
    warehouse.upsert(FACTS, facts(spark, *historical_facts))
    april_files = warehouse.read(FACTS, [on("04-01")]).inputFiles()

    backfill_identities(warehouse)
    assert rows(warehouse.read(FACTS), "user_id", "value") == [
        (ANA, 2),
        ("loop", 1),
        ("u-1", 3),
    ]
    assert warehouse.read(FACTS, [on("04-01")]).inputFiles() == april_files
    assert rows(warehouse.read(USERS), "user_id") == [(ANA,), ("loop",), ("u-1",)]


def test_reload_after_backfill_or_later_rename_creates_no_duplicates(spark, warehouse):
    def build_export(user: str, drafts: int) -> list[str]:
        return ["email,date,drafts", f"{user},2026-05-04,{drafts}"]

    def load_and_get_drafts(files: dict) -> list[tuple]:
        load_lines(warehouse, lines(spark, files))
        return rows(
            warehouse.read(FACTS).filter("metric = 'drafts'"), "user_id", "value"
        )

    initial_files = {"pwin_1.csv": build_export(ANA, 10)}
    load_mapping(warehouse, seed(spark, ("rename", ANA, BO)))
    assert load_and_get_drafts(initial_files) == [(ANA, 10)]
    backfill_identities(warehouse)
    assert load_and_get_drafts(initial_files) == [(BO, 10)]

    load_mapping(warehouse, seed(spark, ("rename", BO, CY)))
    renames_df = warehouse.read(IDENTITY_CLOSURE).filter("source IS NULL")
    assert rows(renames_df, "alias", "present") == [(ANA, CY), (BO, CY)]
    assert load_and_get_drafts(initial_files | {"pwin_2.csv": build_export(BO, 4)}) == [
        (CY, 4)
    ]


def test_backfill_is_idempotent_with_chained_mappings(spark, warehouse):
    load_mapping(warehouse, seed(spark, ("export", ANA, BO), ("export", BO, CY)))
    warehouse.upsert(FACTS, facts(spark, fact("05-04", ANA)))
    backfill_identities(warehouse)
    first_run_files = warehouse.read(FACTS).inputFiles()
    backfill_identities(warehouse)
    assert warehouse.read(FACTS).inputFiles() == first_run_files
    assert rows(warehouse.read(FACTS), "user_id") == [(BO,)]


def test_backfill_joins_and_sorts_only_facts_with_mapped_ids(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    load_mapping(warehouse, seed(spark, ("rename", BO, ANA)))
    unmapped_facts = [fact("05-04", f"user{n % 10}", f"metric{n}") for n in range(1000)]
    colliding_facts = [fact("05-04", ANA, value=2), fact("05-04", BO, value=5)]
    warehouse.upsert(FACTS, facts(spark, *unmapped_facts, *colliding_facts))
    with shuffled_rows() as shuffle_row_counts:
        backfill_identities(warehouse)

    facts_df = warehouse.read(FACTS)
    assert rows(facts_df.filter("metric = 'active'"), "user_id", "value") == [(ANA, 5)]
    assert facts_df.count() == 1001
    assert sum(shuffle_row_counts) < 1500
