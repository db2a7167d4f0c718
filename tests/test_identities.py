import random

from seatledger.operators.identities import resolve_renames, resolve_accounts
from seatledger.operators.retention import retention_by_person
from seatledger.sources.tables import local_table
from tests.builders import ANA, BO, CY, batch_row, batches, fact, facts, on, rows

MAPPING_DDL = "source string, native_id string, user_id string"


def make_rename_mappings(spark, renames: dict):
    return local_table(
        spark, [("rename", *pair) for pair in renames.items()], MAPPING_DDL
    )


def test_accounts_resolve_in_one_hop_within_their_source(spark, scratch):
    mapping = [
        ("export", "ID-1", CY),
        ("export", "id-1", f" {ANA.upper()}"),
        ("export", "id-2", "none"),
        ("export", " ", BO),
        ("other", "id-2", BO),
        ("rename", ANA, BO),
    ]
    input_rows = [
        batch_row(1, n, None, user, None)
        for n, user in enumerate([" Id-1", "ID-2", None])
    ]
    resolved_df = resolve_accounts(
        batches(spark, *input_rows, input_rows[0]),
        local_table(spark, mapping, MAPPING_DDL),
        scratch,
    )
    assert rows(resolved_df, "row_no", "user_id", "resolved_by") == [
        (0, ANA, "mapping"),
        (1, "id-2", "own"),
        (2, "", "blank"),
    ]


def test_resolve_renames_matches_sequential_traversal(spark, scratch):
    rng = random.Random(5)
    renames = {f"chain{n}": f"chain{n + 1}" for n in range(300)}
    renames |= {f"ring{n}": f"ring{(n + 1) % 64}" for n in range(64)}
    renames |= {f"any{n}": f"any{rng.randrange(220)}" for n in range(200)}
    renames |= {
        "self": "self",
        "into": "ring7",
        "blank": "",
        "null": None,
        "to null": "null",
    }

    def traverse(address):
        current, visited = address, set()
        while renames.get(current):
            if current in visited:
                return address, address, None, True
            visited.add(current)
            current = renames[current]
        return address, current, len(visited), False

    assert rows(
        resolve_renames(make_rename_mappings(spark, renames), scratch)
    ) == sorted(map(traverse, renames))


def test_empty_rename_mapping_returns_no_rows(spark, scratch):
    assert resolve_renames(make_rename_mappings(spark, {}), scratch).isEmpty()


def test_renamed_user_is_not_counted_as_churn(spark, scratch):
    usage_df = facts(spark, fact("04-01", ANA), fact("04-30", BO), fact("05-01", CY))
    resolved_df = resolve_renames(
        make_rename_mappings(spark, {ANA: BO, BO: CY}), scratch
    )
    assert rows(retention_by_person(usage_df, resolved_df).drop("tool_id")) == [
        (on("04-01"), 2, 1, 1, 1),
        (on("05-01"), 1, 1, 0, 0),
    ]
