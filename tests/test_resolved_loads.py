from seatledger.jobs.loads import Load, apply_loads
from seatledger.schemas import FACTS, IDENTITY_CLOSURE
from tests.builders import ANA, BO, fact, facts, rows, table
from tests.shuffles import shuffled_rows


def test_facts_with_unlinked_ids_are_shuffled_only_on_write(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    links = [
        {"alias": BO, "present": ANA},
        {"source": "export", "alias": "u-1", "present": ANA},
    ]
    warehouse.replace(IDENTITY_CLOSURE, table(spark, IDENTITY_CLOSURE, links))
    unlinked_facts = [fact("05-04", f"user{n % 10}", f"metric{n}") for n in range(1000)]
    colliding_facts = [
        fact("05-04", user, value=value) | {"load_id": load_id}
        for user, load_id, value in [(ANA, 1, 9), (BO, 2, 3), ("U-1", 2, 4)]
    ]
    with shuffled_rows() as shuffle_row_counts:
        apply_loads(warehouse, Load(facts(spark, *unlinked_facts, *colliding_facts)))

    stored_df = warehouse.read(FACTS)
    assert rows(stored_df.filter("metric = 'active'"), "user_id", "value") == [(ANA, 4)]
    assert stored_df.count() == 1001
    assert sum(shuffle_row_counts) < 1500
