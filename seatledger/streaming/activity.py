"""Activity metrics maintained incrementally from a stream of facts.

Like the stored facts, the state tracks the identity mapping: new links apply retroactively to
activity already counted. The state records each observation's source because account ids are
scoped to their source.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatledger.functions.calendar import quarter_of, week_of
from seatledger.jobs.loads import is_identity_resolution_enabled
from seatledger.operators.activity import filter_user_activity, with_week
from seatledger.operators.identities import apply_identity_closure
from seatledger.operators.partitioning import repartition_by_key
from seatledger.operators.people import with_department
from seatledger.operators.seats import merge_seat_usage, seat_use
from seatledger.schemas import IDENTITY_CLOSURE, UNMAPPED, USERS, Table
from seatledger.sources.scratch import Scratch
from seatledger.sources.warehouse import Warehouse, get_distinct_months
from seatledger.streaming.micro_batches import start

_TOOL_WEEK_KEY = ["week", "tool_id"]
_TOOL_QUARTER_KEY = ["quarter", "tool_id"]
_MAX_WEEKS_PER_QUARTER = 14

# ``weeks`` is a bitmask: bit n marks activity in the week of the quarter's nth Monday (zero-based).
WEEKLY_MEMBERS = Table(
    "weekly_members_by_quarter",
    {
        "quarter": "date",
        "tool_id": "string",
        "user_id": "string",
        "source": "string",
        "weeks": "int",
    },
    key=("quarter", "tool_id", "source", "user_id"),
    dated_by="quarter",
)

# Membership schema used by earlier versions. The first update migrates and drops this table.
_LEGACY_WEEKLY_MEMBERS = Table(
    "weekly_members",
    {"week": "date", "tool_id": "string", "user_id": "string", "source": "string"},
    dated_by="week",
)

WEEKLY_USERS = Table(
    "weekly_active_users",
    {"week": "date", "tool_id": "string", "department": "string", "wau": "bigint"},
    key=("week", "tool_id", "department"),
)

# The department each user is counted under in ``WEEKLY_USERS``. Users without one are omitted here.
COUNTED_DEPARTMENTS = Table(
    "weekly_departments",
    {"user_id": "string", "department": "string"},
    key=("user_id",),
)

# A seat may have multiple rows; ``merge_seat_usage`` and ``flag_idle_seats`` aggregate them.
SEAT_USE = Table(
    "seat_use",
    {
        "tool_id": "string",
        "user_id": "string",
        "source": "string",
        "first_used": "date",
        "last_used": "date",
        "last_seen": "date",
    },
)

# Identity closure links already applied to ``WEEKLY_MEMBERS`` and ``SEAT_USE``, respectively.
WEEKLY_LINKS = Table("weekly_links", IDENTITY_CLOSURE.columns)
SEAT_LINKS = Table("seat_links", IDENTITY_CLOSURE.columns)


def track_weekly_users(
    warehouse: Warehouse,
    facts: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``WEEKLY_USERS``, the exact active user count per week, tool and department.

    Without a watermark, Spark's state store would retain every user and week indefinitely.
    Membership is stored in a table instead, with one row per seat and quarter and one bit per week,
    and ``update_weekly_users`` processes each micro-batch. Roster or identity mapping changes made
    while the stream was stopped are applied at startup.
    """
    if WEEKLY_USERS.name in warehouse.table_names():
        update_weekly_users(warehouse)
    activity = filter_user_activity(facts).select(
        "date", "tool_id", "user_id", "source", "value"
    )
    return start(
        activity,
        lambda batch: update_weekly_users(warehouse, batch),
        checkpoint_dir,
        every,
    )


def update_weekly_users(warehouse: Warehouse, facts: DataFrame | None = None) -> None:
    """Atomically update ``WEEKLY_USERS`` from the identity mapping, the roster and any new facts.

    A tool's week is recomputed if it gained a member, or if a member's address or department
    changed. All of its rows are replaced, which removes departments that are now empty. The table
    therefore always matches a full recompute, and the department counts sum to the week's total
    users.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        _migrate_legacy_members(txn)
        changes = [_apply_member_renames(txn, scratch), _sync_departments(txn, scratch)]
        if facts is not None:
            changes.append(
                _upsert_new_member_weeks(txn, _resolve_user_ids(txn, facts), scratch)
            )
        changes = [
            df.select(*_TOOL_QUARTER_KEY, "weeks") for df in changes if df is not None
        ]
        if not changes:
            return
        stale_weeks, stats = scratch.measure(
            _merge_week_bitmasks(reduce(DataFrame.union, changes), _TOOL_QUARTER_KEY),
            quarters=F.collect_set("quarter").cast("array<string>"),
        )
        members = txn.read(WEEKLY_MEMBERS, map(date.fromisoformat, stats["quarters"]))
        recomputed = _recompute_weekly_users(members, stale_weeks, txn.read(USERS))
        unchanged = txn.read(WEEKLY_USERS).join(
            _explode_week_bitmasks(stale_weeks), _TOOL_WEEK_KEY, "left_anti"
        )
        txn.replace(WEEKLY_USERS, unchanged.unionByName(recomputed))


def track_seat_use(
    warehouse: Warehouse,
    facts: DataFrame,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``SEAT_USE``, the first and last usage dates per user and tool.

    The table is the only state. Each micro-batch appends one row per seat it contains, and the rows
    are compacted periodically. Replays and backfills are safe because only minima and maxima are
    used. Idle status depends on the latest date overall, so ``flag_idle_seats`` derives it on read.
    """
    if SEAT_USE.name in warehouse.table_names():
        update_seat_use(warehouse)
    return start(
        facts, lambda batch: update_seat_use(warehouse, batch), checkpoint_dir, every
    )


def update_seat_use(warehouse: Warehouse, facts: DataFrame | None = None) -> None:
    """Atomically update ``SEAT_USE`` from the identity mapping and any new facts.

    Usage under an old address is reassigned to the current one, so the old address is never
    reported as an idle seat.
    """

    def compact(usage: DataFrame) -> DataFrame:
        return merge_seat_usage(usage, "source")

    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        links = _sync_identity_links(txn, SEAT_LINKS, scratch)
        if links is not None:
            txn.replace(
                SEAT_USE, compact(apply_identity_closure(txn.read(SEAT_USE), links))
            )
        if facts is not None:
            txn.append(
                SEAT_USE, seat_use(_resolve_user_ids(txn, facts), "source"), compact
            )


def _resolve_user_ids(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Resolve the user_ids in ``facts`` the same way warehouse loads do."""
    if not is_identity_resolution_enabled(warehouse):
        return facts
    return apply_identity_closure(facts, warehouse.read(IDENTITY_CLOSURE))


def _recompute_weekly_users(
    members: DataFrame, stale_weeks: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute ``WEEKLY_USERS`` rows for ``stale_weeks``, which has a bitmask per tool and quarter."""
    affected = members.join(
        F.broadcast(stale_weeks.withColumnRenamed("weeks", "stale")), _TOOL_QUARTER_KEY
    )
    affected = affected.selectExpr(
        *_TOOL_QUARTER_KEY, "user_id", "weeks & stale AS weeks"
    ).filter("weeks != 0")
    # A single shuffle on user_id covers both user deduplication and the department join.
    deduplicated = _merge_week_bitmasks(
        repartition_by_key(affected, "user_id"), [*_TOOL_QUARTER_KEY, "user_id"]
    )
    user_weeks = _explode_week_bitmasks(with_department(deduplicated, users))
    return user_weeks.groupBy(*WEEKLY_USERS.key).agg(F.count("*").alias("wau"))


def _migrate_legacy_members(warehouse: Warehouse) -> None:
    if _LEGACY_WEEKLY_MEMBERS.name in warehouse.table_names():
        warehouse.replace(
            WEEKLY_MEMBERS,
            _merge_week_bitmasks(
                _encode_week_bitmasks(warehouse.read(_LEGACY_WEEKLY_MEMBERS))
            ),
        )
        warehouse.drop([_LEGACY_WEEKLY_MEMBERS])


def _upsert_new_member_weeks(
    warehouse: Warehouse, facts: DataFrame, scratch: Scratch
) -> DataFrame | None:
    """Upsert members' newly active weeks and return only those weeks, or None if there are none."""
    incoming = _encode_week_bitmasks(with_week(filter_user_activity(facts)))
    members = warehouse.read(WEEKLY_MEMBERS, get_distinct_months(incoming, "quarter"))
    existing = members.select(*WEEKLY_MEMBERS.columns, F.col("weeks").alias("known"))
    combined = incoming.withColumn("known", F.lit(0)).unionByName(existing)
    mask_aggs = (F.bit_or(name).alias(name) for name in ("weeks", "known"))
    has_new_weeks = F.col("weeks") != F.col("known")
    merged = combined.groupBy(*WEEKLY_MEMBERS.key).agg(*mask_aggs)
    merged, stats = scratch.measure(merged, rows=F.count_if(has_new_weeks))
    if not stats["rows"]:
        return None
    new_weeks = merged.filter(has_new_weeks).withColumn(
        "weeks", F.expr("weeks & ~known")
    )
    # ``merged`` includes the existing rows, so overwrite the partitions without joining to them.
    affected_keys = F.broadcast(new_weeks.select(_TOOL_QUARTER_KEY).distinct())
    warehouse.rewrite(
        WEEKLY_MEMBERS,
        new_weeks,
        lambda _: merged.join(affected_keys, _TOOL_QUARTER_KEY, "semi"),
    )
    return new_weeks


def _apply_member_renames(warehouse: Warehouse, scratch: Scratch) -> DataFrame | None:
    """Apply new identity links to members. Return the renamed rows, or None if there are none."""
    links = _sync_identity_links(warehouse, WEEKLY_LINKS, scratch)
    if links is None:
        return None
    members = warehouse.read(WEEKLY_MEMBERS).withColumn("written", F.col("user_id"))
    renamed = apply_identity_closure(members, links).filter("user_id != written")
    renamed, stats = scratch.measure(renamed, rows=F.count("*"))
    if not stats["rows"]:
        return None
    warehouse.rewrite(
        WEEKLY_MEMBERS,
        renamed,
        lambda existing: _merge_week_bitmasks(apply_identity_closure(existing, links)),
    )
    return renamed


def _sync_departments(warehouse: Warehouse, scratch: Scratch) -> DataFrame | None:
    """Sync departments from the roster. Return the affected members, or None if nothing changed."""
    mapped_users = warehouse.read(USERS).filter(F.col("department") != UNMAPPED)
    changes = _sync_table(warehouse, COUNTED_DEPARTMENTS, mapped_users, scratch)
    if changes is None:
        return None
    return warehouse.read(WEEKLY_MEMBERS).join(changes, "user_id", "left_semi")


def _sync_identity_links(
    warehouse: Warehouse, target: Table, scratch: Scratch
) -> DataFrame | None:
    """Sync the identity closure to ``target``. Return the new links, or None if it is unchanged."""
    if not is_identity_resolution_enabled(warehouse):
        return None
    changes = _sync_table(warehouse, target, warehouse.read(IDENTITY_CLOSURE), scratch)
    return None if changes is None else changes.filter("change > 0").drop("change")


def _sync_table(
    warehouse: Warehouse, target: Table, source_df: DataFrame, scratch: Scratch
) -> DataFrame | None:
    """Sync ``target`` with ``source_df`` and return the diff, or None if they already match.

    The ``change`` column is positive for inserted rows and negative for deleted rows.
    """
    source_df = source_df.select(*target.columns)
    incoming = source_df.withColumn("change", F.lit(1))
    existing = warehouse.read(target).withColumn("change", F.lit(-1))
    net_counts = (
        incoming.union(existing)
        .groupBy(source_df.columns)
        .agg(F.sum("change").alias("change"))
    )
    changes, stats = scratch.measure(
        net_counts.filter("change != 0"), rows=F.count("*")
    )
    if not stats["rows"]:
        return None
    warehouse.replace(target, source_df)
    return changes


def _encode_week_bitmasks(activity: DataFrame) -> DataFrame:
    """Convert rows to the ``WEEKLY_MEMBERS`` schema, encoding ``week`` as a single-bit mask."""
    mask = F.expr("shiftleft(1, int(datediff(week, quarter) div 7))")
    with_quarter = activity.withColumn("quarter", quarter_of("week"))
    return with_quarter.select(*WEEKLY_MEMBERS.key, mask.alias("weeks"))


def _merge_week_bitmasks(
    members: DataFrame, key: Sequence[str] = WEEKLY_MEMBERS.key
) -> DataFrame:
    """Aggregate to one row per key, combining the ``weeks`` bitmasks with bitwise OR."""
    return members.groupBy(*key).agg(F.bit_or("weeks").alias("weeks"))


def _explode_week_bitmasks(members: DataFrame) -> DataFrame:
    """Explode each ``weeks`` bitmask into one row per set bit, adding its ``week``."""
    first_monday = week_of(F.date_add("quarter", 6))
    return (
        members.withColumn("bit", F.explode(F.lit(list(range(_MAX_WEEKS_PER_QUARTER)))))
        .filter(F.getbit("weeks", "bit") == 1)
        .withColumn("week", F.date_add(first_monday, F.col("bit") * 7))
    )
