"""Load the mapping from account ids and former emails to users, and backfill historical facts.

The first backfill stores the mapping's transitive closure, which all later loads use to resolve
identities. The closure and the stored facts are always updated atomically, so reloaded rows match
the keys of the rows they replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.cells import identity, non_empty
from seatledger.jobs.loads import register_users, is_identity_resolution_enabled
from seatledger.jobs.problems import build_problem_rows, record_problems
from seatledger.operators import api_pages
from seatledger.operators.identities import (
    find_affected_ids,
    build_identity_closure,
    get_remapped_rows,
    resolve_fact_identities,
)
from seatledger.operators.keyed import keep_last
from seatledger.schemas import FACTS, IDENTITY_CLOSURE, ORG_LEVEL, USER_MAPPING
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse

# These columns are null for seed rows. Nulls sort first, so directory entries take precedence.
_PRECEDENCE = ("pull_id", "page_no", "position")


def load_mapping(
    warehouse: Warehouse, seed: DataFrame, pages: DataFrame | None = None
) -> None:
    """Upsert a seed (``source``, ``native_id``, ``user_id``), then the API pages' user directory.

    The latest entry for each id wins, and ids that are no longer listed are retained. Rows missing
    a source, id or email are rejected and recorded in the problems table, as are failed pulls.

    If identity resolution is enabled, the warehouse is backfilled in the same transaction.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        mappings = seed.select(
            "source", "native_id", "user_id", F.lit("seed").alias("origin")
        )
        mappings = mappings.withColumns(
            dict.fromkeys(_PRECEDENCE, F.lit(None).cast("bigint"))
        )
        if pages is not None:
            parsed = api_pages.parse_pulls(pages, ["users"], scratch)
            failed_pulls = api_pages.failed_pulls(parsed)
            source = api_pages.CONVERSATION_LOG.source
            record_problems(
                txn,
                build_problem_rows(
                    failed_pulls, "failed_pull", "pull_id", F.lit(source)
                ),
            )
            directory_entries = api_pages.extract_directory_entries(parsed).join(
                failed_pulls, "pull_id", "left_anti"
            )
            columns = (F.lit(source), "id", "email", F.lit("directory"), *_PRECEDENCE)
            mappings = mappings.union(directory_entries.select(*columns))
        rejection_reason = (
            F.when(F.col("source").isNull(), "no source")
            .when(non_empty("native_id").isNull(), "no account id")
            .when(F.col("user_id") == ORG_LEVEL, "no email")
        )
        mappings = mappings.withColumn(
            "user_id", identity(F.col("user_id"))
        ).withColumn("fault", rejection_reason)
        mappings = scratch.store(mappings)
        valid = mappings.filter("fault IS NULL")
        rejected = mappings.filter("fault IS NOT NULL").distinct()
        txn.upsert(USER_MAPPING, keep_last(valid, USER_MAPPING.key, _PRECEDENCE))
        account = F.concat_ws(" ", *USER_MAPPING.key)
        record_problems(
            txn, build_problem_rows(rejected, "bad_mapping", account, "fault")
        )
        if is_identity_resolution_enabled(txn):
            backfill_identities(txn)


def backfill_identities(warehouse: Warehouse) -> None:
    """Remap stored facts to users' current emails and enable identity resolution for later loads.

    Key collisions are deduplicated by latest ingestion time, then greatest value; values are never
    summed. Only links added since the last backfill are applied, and only partitions containing a
    remapped fact are rewritten. Changing a link does not affect facts it has already remapped.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        is_first_backfill = not is_identity_resolution_enabled(txn)
        applied_links = txn.read(IDENTITY_CLOSURE)
        txn.replace(
            IDENTITY_CLOSURE, build_identity_closure(txn.read(USER_MAPPING), scratch)
        )
        new_links = txn.read(IDENTITY_CLOSURE).subtract(applied_links)
        new_links, metrics = scratch.measure(new_links, links=F.count("*"))
        if metrics["links"]:
            facts = txn.read(FACTS)
            affected_ids = find_affected_ids(facts, new_links, scratch)
            affected_facts, _ = affected_ids.split(facts)
            txn.rewrite(
                FACTS,
                get_remapped_rows(affected_facts, new_links),
                lambda existing: resolve_fact_identities(
                    existing, new_links, "ingested_at", affected_ids
                ),
            )
        if metrics["links"] or is_first_backfill:
            register_users(txn, txn.read(FACTS))
