"""Identity resolution: map account ids and former email addresses to current user ids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.cells import identity, non_empty
from seatledger.functions.numeric import zero_if_null
from seatledger.operators.bloom import split_by_bloom_filter
from seatledger.operators.keyed import keep_last
from seatledger.schemas import FACTS, IDENTITY_CLOSURE, ORG_LEVEL
from seatledger.sources.scratch import Scratch

# The ``source`` value of mapping rows that link a former address to its successor.
RENAME_SOURCE = "rename"

# With three pointer jumps, each materialized pass covers four times as many hops as the last.
_JUMPS_PER_PASS = 3


class AffectedIds(NamedTuple):
    """The ``(source, user_id)`` pairs that a closure remaps facts from or to, and their count."""

    ids: DataFrame
    size: int

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possibly affected and unaffected rows without shuffling them."""
        return split_by_bloom_filter(facts, self.ids, self.size)


def count_identity_variants(df: DataFrame) -> DataFrame:
    """Count the rows and distinct raw ``user_id`` variants for each normalized identity."""
    variants = df.groupBy(F.col("user_id").alias("spelling")).count()
    return variants.groupBy(identity(F.col("spelling")).alias("user_id")).agg(
        F.count("*").alias("spellings"), F.sum("count").alias("occurrences")
    )


def resolve_accounts(
    batches: DataFrame, mapping: DataFrame, scratch: Scratch
) -> DataFrame:
    """Resolve each batch row's user id and record whether it came from the mapping or the row.

    Account ids are matched within their source, ignoring case and surrounding whitespace.
    """
    account_lookup = _build_account_lookup(mapping, scratch)
    batch_accounts = batches.select(
        "load_id", "row_no", "source", identity(F.col("user_id")).alias("account")
    ).distinct()
    resolved_by = (
        F.when(F.col("mapped").isNotNull(), "mapping")
        .when(F.col("account") != ORG_LEVEL, "own")
        .otherwise("blank")
    )
    return batch_accounts.join(account_lookup, ["source", "account"], "left").select(
        "load_id",
        "row_no",
        "source",
        F.coalesce("mapped", "account").alias("user_id"),
        resolved_by.alias("resolved_by"),
    )


def resolve_renames(mapping: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each former address to its current one and count the renames in between.

    An address that is part of a rename cycle, or leads into one, maps to itself and is flagged.

    Pointer jumping advances each unresolved address to its target's target, so the number of
    passes is logarithmic in the chain length. The unresolved address nearest the end of a chain
    always resolves in the next pass, so a pass with no progress means the rest all reach a cycle.
    """
    next_address = non_empty("user_id")
    pointers = mapping.filter(F.col("source") == RENAME_SOURCE).select(
        F.col("native_id").alias("address"),
        F.coalesce(next_address, "native_id").alias("target"),
        next_address.isNotNull().cast("bigint").alias("hops"),
        next_address.isNull().alias("closed"),
    )
    prev_unresolved_count = None
    while True:
        next_pointers = pointers.filter("NOT closed")
        for _ in range(_JUMPS_PER_PASS):
            next_pointers = _jump_pointers(next_pointers, pointers)
        next_pointers = next_pointers.unionByName(pointers.filter("closed"))
        pointers, metrics = scratch.measure(
            next_pointers, open=F.count_if(~F.col("closed"))
        )
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]

    is_resolved = F.col("closed")
    return pointers.select(
        "address",
        F.when(is_resolved, F.col("target"))
        .otherwise(F.col("address"))
        .alias("current_user_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("in_loop"),
    )


def build_identity_closure(mapping: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the ``IDENTITY_CLOSURE`` table mapping account ids and former addresses to current ones.

    The transitive closure is computed once here, so resolving facts takes only two lookup joins.
    """
    renames = resolve_renames(mapping, scratch).filter(F.col("address") != ORG_LEVEL)
    renames = renames.filter("current_user_id != address")
    accounts = _build_account_lookup(mapping, scratch).withColumnRenamed(
        "mapped", "address"
    )
    return (
        accounts.join(renames, "address", "left")
        .select("source", "account", F.coalesce("current_user_id", "address"))
        .union(renames.select(F.lit(None), "address", "current_user_id"))
        .toDF(*IDENTITY_CLOSURE.columns)
    )


def apply_identity_closure(facts: DataFrame, closure: DataFrame) -> DataFrame:
    """Replace each ``user_id`` with its current address from the closure.

    Account ids match only within their ``source`` and take precedence over former addresses.
    Unknown ids, addresses in a rename cycle and organization-level rows are left unchanged.
    """
    accounts = closure.dropna(subset="source").toDF("source", "_account", "_by_account")
    renames = (
        closure.filter("source IS NULL").drop("source").toDF("user_id", "_by_rename")
    )
    return (
        facts.withColumn("_account", identity(F.col("user_id")))
        .join(accounts, ["source", "_account"], "left")
        .join(renames, "user_id", "left")
        .withColumn("user_id", F.coalesce("_by_account", "_by_rename", "user_id"))
        .select(facts.columns)
    )


def get_remapped_rows(df: DataFrame, closure: DataFrame) -> DataFrame:
    """Return the rows whose ``user_id`` the closure changes, with the original in ``written``."""
    with_original_id = df.withColumn("written", F.col("user_id"))
    return apply_identity_closure(with_original_id, closure).filter(
        "user_id != written"
    )


def find_affected_ids(
    facts: DataFrame, closure: DataFrame, scratch: Scratch
) -> AffectedIds:
    """Look up each distinct id in ``facts`` once and return the remapped ids and their targets."""
    remapped = get_remapped_rows(facts.select("source", "user_id").distinct(), closure)
    affected = remapped.select(
        "source", F.explode(F.array("written", "user_id")).alias("user_id")
    )
    ids, metrics = scratch.measure(affected, size=F.count("*"))
    return AffectedIds(ids, metrics["size"])


def resolve_fact_identities(
    facts: DataFrame,
    closure: DataFrame,
    load_order_col: str,
    affected: AffectedIds | None = None,
) -> DataFrame:
    """Remap facts to current addresses and deduplicate them by key.

    When several ids resolve to the same key, keep the latest fact by ``load_order_col``, breaking
    ties by highest value. Duplicates describe the same usage, so they are never summed.

    If ``facts`` is already unique by key, pass the result of ``find_affected_ids`` as ``affected``.
    Facts with other ids cannot be remapped or overwritten, so they bypass the joins and the
    aggregation without being shuffled.
    """
    candidates, unaffected = (
        (facts, facts.limit(0)) if affected is None else affected.split(facts)
    )
    remapped = apply_identity_closure(candidates, closure)
    return keep_last(remapped, FACTS.key, [load_order_col, "value"]).unionByName(
        unaffected
    )


def _build_account_lookup(mapping: DataFrame, scratch: Scratch) -> DataFrame:
    accounts = mapping.select(
        "source",
        identity(F.col("native_id")).alias("account"),
        identity(F.col("user_id")).alias("mapped"),
        "native_id",
    ).filter((F.col("account") != ORG_LEVEL) & (F.col("mapped") != ORG_LEVEL))
    # Materialize the lookup so Spark broadcasts it when small. When it is larger, Spark can split
    # skewed partitions for hot accounts, which it cannot do when joining directly to an aggregate.
    return scratch.store(keep_last(accounts, ["source", "account"], ["native_id"]))


def _jump_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    successors = all_pointers.select(
        F.col("address").alias("target"),
        F.col("target").alias("next_target"),
        F.col("hops").alias("next_hops"),
        F.col("closed").alias("next_closed"),
    )
    return pointers.join(successors, "target", "left").select(
        "address",
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + zero_if_null("next_hops")).alias("hops"),
        F.coalesce("next_closed", F.lit(True)).alias("closed"),
    )
