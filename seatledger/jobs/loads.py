"""Write prepared rows to the warehouse tables, the final step of every ingestion job."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.jobs.problems import record_problems
from seatledger.jobs.running import run_concurrently
from seatledger.operators.identities import find_affected_ids, resolve_fact_identities
from seatledger.operators.keyed import RecencyOrder, upsert
from seatledger.operators.people import build_unmapped_users
from seatledger.schemas import FACTS, IDENTITY_CLOSURE, MEMBERS, RESPONSES, USERS, Table
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse

# Load ids are only comparable within the same feed.
_FEED_RECENCY = RecencyOrder(("load_id", "row_no"), within=("feed",))


@dataclass(frozen=True)
class Load:
    """Rows to write to a warehouse for one input, with one row per key in each table.

    ``journal`` holds the rows to append to the ingest log and other load-tracking tables.
    ``outcomes`` is returned to the caller and not stored. ``may_be_late`` marks potentially
    late-arriving facts, which must not overwrite newer corrections from the same feed. ``order``
    names the fact column that orders files, pulls or batches by recency.

    ``bookmark`` holds recovery tables that exist only between the data and journal commits, so a
    restarted run can resume. Any ``revision`` column is set to the ``data_revision`` at that point.
    """

    facts: DataFrame | None = None
    roster: DataFrame | None = None
    responses: DataFrame | None = None
    members: DataFrame | None = None
    journal: dict[Table, DataFrame] = field(default_factory=dict)
    problems: DataFrame | None = None
    outcomes: DataFrame | None = None
    may_be_late: bool = False
    order: str = "load_id"
    bookmark: dict[Table, DataFrame] = field(default_factory=dict)


def run_loads(
    warehouse: Warehouse, *prepare_steps: Callable[[Scratch], Load]
) -> list[DataFrame]:
    """Prepare loads concurrently in scratch space, apply them together, and return the outcomes."""
    spark = warehouse.spark
    with Scratch(spark) as scratch:
        loads = run_concurrently(
            spark, *(partial(prepare, scratch) for prepare in prepare_steps)
        )
        outcomes = (load.outcomes for load in loads if load.outcomes is not None)
        materialize_steps = (partial(Scratch(spark).store, df) for df in outcomes)
        return run_concurrently(
            spark, partial(apply_loads, warehouse, *loads), *materialize_steps
        )[1:]


def apply_loads(warehouse: Warehouse, *loads: Load) -> None:
    """Write loads with disjoint keys, rewriting each affected fact partition only once.

    The data is committed before the journal. Upserts are idempotent and appends are not, so this
    order makes it safe to rerun a job that was interrupted at any point.

    If identity resolution is enabled, facts are stored under users' current emails.
    """
    roster = _union(load.roster for load in loads)
    responses = _union(load.responses for load in loads)
    members = _union(load.members for load in loads)
    problems = _union(load.problems for load in loads)
    bookmark = {table: df for load in loads for table, df in load.bookmark.items()}
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        facts = _prepare_facts(
            txn, [load for load in loads if load.facts is not None], scratch
        )
        steps = [partial(_store_users, txn, roster, facts)]
        if facts is not None:
            recency = _FEED_RECENCY if any(load.may_be_late for load in loads) else None
            steps.append(partial(txn.upsert, FACTS, facts, recency))
        if responses is not None:
            steps.append(partial(txn.upsert, RESPONSES, responses))
        if members is not None:
            steps.append(
                partial(txn.upsert, MEMBERS, members, RecencyOrder(("period_end",)))
            )
        run_concurrently(warehouse.spark, *steps)
        _store_bookmark(txn, bookmark)

    with warehouse.transaction() as txn:
        txn.drop(bookmark)
        steps = [
            partial(
                txn.append, table, _union(load.journal.get(table) for load in loads)
            )
            for table in {table for load in loads for table in load.journal}
        ]
        if problems is not None:
            steps.append(partial(record_problems, txn, problems))
        run_concurrently(warehouse.spark, *steps)


def data_revision(warehouse: Warehouse) -> str:
    """Return the combined revision of all tables read or written when storing a load's data."""
    return warehouse.revision([FACTS, USERS, RESPONSES, MEMBERS, IDENTITY_CLOSURE])


def register_users(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert unknown user_ids from ``df`` as ``(unmapped)`` so their usage is still reported."""
    warehouse.append(USERS, build_unmapped_users(df, warehouse.read(USERS)))


def is_identity_resolution_enabled(warehouse: Warehouse) -> bool:
    """Return whether identities have been backfilled, in which case loads must resolve them too."""
    return IDENTITY_CLOSURE.name in warehouse.table_names()


def _prepare_facts(
    warehouse: Warehouse, loads: list[Load], scratch: Scratch
) -> DataFrame | None:
    if not loads or not is_identity_resolution_enabled(warehouse):
        return _union(load.facts.select(*FACTS.columns) for load in loads)
    closure = warehouse.read(IDENTITY_CLOSURE)

    def resolve_identities(load: Load) -> DataFrame:
        affected_ids = find_affected_ids(load.facts, closure, scratch)
        return resolve_fact_identities(
            load.facts, closure, load.order, affected_ids
        ).select(*FACTS.columns)

    resolved_facts = run_concurrently(
        warehouse.spark, *(partial(resolve_identities, load) for load in loads)
    )
    return scratch.store(_union(resolved_facts))


def _store_users(
    warehouse: Warehouse, roster: DataFrame | None, facts: DataFrame | None
) -> None:
    if roster is None:
        if facts is not None:
            register_users(warehouse, facts)
        return
    users = upsert(warehouse.read(USERS), roster, USERS.key)
    unmapped_users = None if facts is None else build_unmapped_users(facts, users)
    warehouse.replace(USERS, _union([users, unmapped_users]))


def _store_bookmark(warehouse: Warehouse, bookmark: dict[Table, DataFrame]) -> None:
    revision = F.lit(data_revision(warehouse))
    steps = (
        partial(warehouse.replace, table, df.withColumn("revision", revision))
        for table, df in bookmark.items()
    )
    run_concurrently(warehouse.spark, *steps)


def _union(dfs: Iterable[DataFrame | None]) -> DataFrame | None:
    provided_dfs = [df for df in dfs if df is not None]
    return reduce(DataFrame.unionByName, provided_dfs) if provided_dfs else None
