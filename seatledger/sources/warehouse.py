"""Warehouse tables stored as Parquet folders, with a versioned metadata file listing current ones.

Data files are immutable. A write adds new folders and then commits the next metadata version, so
readers see only complete loads and a job that fails midway has no effect. Schedule one writer at a
time: if two overlap, the later commit fails with a version conflict.

Date-partitioned tables have one partition per tool and day, and an update rewrites only the
affected partitions. A tool's month stays in a single monthly partition until it exceeds the target
file size. Attached tables are copy-on-write: only the affected days are copied.
"""

from __future__ import annotations

import copy
import hashlib
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.calendar import in_months, month_of
from seatledger.operators.keyed import RecencyOrder, upsert
from seatledger.schemas import Table
from seatledger.sources.files import Files, base_name, literal_path
from seatledger.sources.tables import local_table, table_path

# Appending to a table with this many folders compacts it into one.
MAX_FOLDERS = 32

# A monthly partition is split into daily partitions above this row count (roughly 10 MB).
MAX_UNCUT_ROWS = 2_000_000

_PARTITION_COLUMNS = ("month", "tool", "day")
_ALL_DAYS = 0
_EVERY_DAY_BITS = (1 << 32) - 1


class ConcurrentWriteError(RuntimeError):
    """Raised when a transaction is aborted because another job committed while it was open."""


class _Partition(NamedTuple):
    """A partition key. ``tool`` is the CRC-32 of the tool_id, so it is path-safe for any id."""

    month: date
    tool: int
    day: int

    @classmethod
    def of_folder(cls, folder: str) -> _Partition:
        month, tool, day = (name.partition("=")[2] for name in folder.split("/")[-3:])
        return cls(date.fromisoformat(month), int(tool), int(day))

    @property
    def folder(self) -> str:
        return "/".join(f"{name}={value}" for name, value in self._asdict().items())

    @property
    def uncut(self) -> _Partition:
        return self._replace(day=_ALL_DAYS)


@dataclass
class _TableSnapshot:
    """A table's current data: ``attached`` plus all ``folders``, which are relative to the root.

    A date-partitioned table has one folder per partition. These supersede the ``attached`` rows for
    the same tool and month, unless ``copied`` has a bitmask for that pair. In that case only the
    days set in the bitmask have been copied, and the rest are still read from ``attached``.
    """

    attached: str | None = None
    folders: list[str] = field(default_factory=list)
    copied: dict[str, int] = field(default_factory=dict)

    def partitions(self) -> dict[_Partition, str]:
        return {_Partition.of_folder(folder): folder for folder in self.folders}

    def superseded_days(self) -> dict[_Partition, int]:
        """Return the days superseded in ``attached``, in ``_build_day_bitmasks`` format."""
        full_months = {
            partition.uncut: _EVERY_DAY_BITS for partition in self.partitions()
        }
        return full_months | {
            _Partition.of_folder(folder): mask for folder, mask in self.copied.items()
        }


class Warehouse:
    """The tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = Files(spark)
        self.root = self._files.qualified(root)
        self._draft: dict[str, _TableSnapshot] | None = None
        self._pinned: tuple[int, dict[str, _TableSnapshot]] | None = None

    def table_names(self) -> list[str]:
        return sorted(self._tables())

    def revision(self, tables: Iterable[Table]) -> str:
        """Return a hash that changes on every write to any of the tables. Reads only metadata."""
        current = self._tables()
        snapshots = [
            asdict(current.get(table.name, _TableSnapshot())) for table in tables
        ]
        return hashlib.sha256(
            json.dumps(snapshots, sort_keys=True).encode()
        ).hexdigest()

    def snapshot(self) -> Warehouse:
        """Return a point-in-time view, for reports that need consistent reads across tables."""
        version, published = self._published()
        tables = published if self._draft is None else copy.deepcopy(self._draft)
        view = copy.copy(self)
        view._draft, view._pinned = None, (version, tables)
        return view

    def read(self, table: Table, months: Iterable[date] | None = None) -> DataFrame:
        """Read the table's current snapshot, isolated from later writes. Missing tables are empty.

        Date-partitioned tables have an extra ``month`` column that supports partition pruning.
        Pass ``months`` to read only those months and skip file listing for the rest.
        """
        snapshot = self._tables().get(table.name, _TableSnapshot())
        if table.dated_by:
            return self._read_months(table, snapshot, months)
        paths = [f"{self.root}/{folder}" for folder in snapshot.folders]
        return self._scan(
            table.ddl, paths + [snapshot.attached] if snapshot.attached else paths
        )

    @contextmanager
    def transaction(self, from_empty: bool = False) -> Iterator[Warehouse]:
        """Yield a view of the warehouse whose writes commit atomically if the block succeeds.

        With ``from_empty``, the view starts with no tables and replaces all existing ones. A nested
        transaction joins the enclosing one.
        """
        if self._draft is not None:
            if from_empty:
                self._draft.clear()
            yield self
            return
        version, published = self._published()
        txn = copy.copy(self)
        txn._draft = {} if from_empty else copy.deepcopy(published)
        try:
            yield txn
            if txn._draft != published:
                self._publish(version + 1, txn._draft)
        finally:
            txn._draft = None

    def create(self, tables: Iterable[Table]) -> None:
        """Create each table as an empty table if it does not exist."""
        with self.transaction() as txn:
            for table in tables:
                txn._contents(table)

    def drop(self, tables: Iterable[Table]) -> None:
        """Drop each table if it exists. Its folders become superseded but are not deleted."""
        with self.transaction() as txn:
            for table in tables:
                txn._draft.pop(table.name, None)

    def attach(self, folder: str, tables: Iterable[Table]) -> Warehouse:
        """Register tables as copy-on-write clones of ``<folder>/<name>.parquet``.

        No data is moved and the source files are never written to. They must remain unchanged.
        """
        with self.transaction() as txn:
            for table in tables:
                path = self._files.qualified(table_path(folder, table))
                txn._draft[table.name] = _TableSnapshot(attached=path)
        return self

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        with self.transaction() as txn:
            txn._draft[table.name] = _TableSnapshot(folders=self._write(table, rows))

    def append(
        self,
        table: Table,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to an unpartitioned table. ``compact`` merges its rows during compaction."""
        if table.dated_by:
            raise ValueError(f"{table.name} is stored by date; use upsert")
        with self.transaction() as txn:
            if len(txn._contents(table).folders) >= MAX_FOLDERS:
                combined = txn.read(table).unionByName(_cast_to_schema(table, rows))
                txn.replace(table, compact(combined) if compact else combined)
            else:
                txn._contents(table).folders += self._write(table, rows)

    def upsert(
        self, table: Table, rows: DataFrame, recency: RecencyOrder | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique on the table's key.

        With ``recency``, an existing row is kept if it is newer. ``rows`` is evaluated more than
        once, so materialize it first if it is expensive to compute.
        """
        rows = _cast_to_schema(table, rows)
        with self.transaction() as txn:
            if not table.dated_by:
                txn.replace(table, upsert(txn.read(table), rows, table.key, recency))
                return
            incoming_counts = _count_rows_per_day(table, rows)
            row_count = incoming_counts.total()
            txn._rewrite(
                table,
                incoming_counts,
                lambda existing: upsert(existing, rows, table.key, recency, row_count),
            )

    def rewrite(
        self,
        table: Table,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the partitions covering the days and tools in ``affected_rows``.

        The transform may insert, update and delete rows, but not move them to another day or tool.
        """
        with self.transaction() as txn:
            txn._rewrite(table, _count_rows_per_day(table, affected_rows), transform)

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version no longer references.

        The library never deletes them, since a running query may still read them. Pass this list
        to the storage retention job while no load is running.
        """
        snapshots = self._tables().values()
        current = {
            f"{self.root}/{folder}"
            for snapshot in snapshots
            for folder in snapshot.folders
        }
        referenced_writes = {folder.rpartition("/month=")[0] for folder in current}
        superseded = []
        for write_dir in self._files.glob(self.root, "*/write=*"):
            folders = (
                self._partition_folders(write_dir)
                if write_dir in referenced_writes
                else [write_dir]
            )
            superseded += [folder for folder in folders if folder not in current]
        return superseded

    def _tables(self) -> dict[str, _TableSnapshot]:
        return self._published()[1] if self._draft is None else self._draft

    def _contents(self, table: Table) -> _TableSnapshot:
        return self._draft.setdefault(table.name, _TableSnapshot())

    def _published(self) -> tuple[int, dict[str, _TableSnapshot]]:
        if self._pinned:
            return self._pinned
        path = self._files.last_match(f"{self.root}/_versions", "*.json")
        if path is None:
            return 0, {}
        tables = json.loads(self._files.read_text(path))
        version = int(base_name(path).removesuffix(".json"))
        return version, {
            name: _TableSnapshot(**metadata) for name, metadata in tables.items()
        }

    def _publish(self, version: int, tables: dict[str, _TableSnapshot]) -> None:
        text = json.dumps(
            {name: asdict(snapshot) for name, snapshot in tables.items()}, indent=1
        )
        pending_path = f"{self.root}/_versions/{uuid.uuid4().hex}.pending"
        self._files.create_text(pending_path, text)
        try:
            self._files.move(pending_path, f"{self.root}/_versions/{version:012d}.json")
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {version} of {self.root} is taken"
            ) from error

    def _scan(self, ddl: str, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl)
            .options(**options)
            .parquet(*map(literal_path, paths))
        )

    def _read_months(
        self, table: Table, snapshot: _TableSnapshot, months: Iterable[date] | None
    ) -> DataFrame:
        partitions = snapshot.partitions()
        if months is None:
            return self._read_partitions(table, snapshot, partitions, F.lit(True))
        months = set(months)
        selected = [partition for partition in partitions if partition.month in months]
        month_filter = in_months(F.col(table.dated_by), months)
        return self._read_partitions(table, snapshot, selected, month_filter)

    def _read_partitions(
        self,
        table: Table,
        snapshot: _TableSnapshot,
        selected: Iterable[_Partition],
        attached_filter: Column,
    ) -> DataFrame:
        """Read the selected partitions plus current attached rows matching ``attached_filter``."""
        folders = snapshot.partitions()
        rows = self._scan(
            f"{table.ddl}, month date",
            [
                f"{self.root}/{folders[partition]}"
                for partition in sorted(folders.keys() & selected)
            ],
            basePath=f"{self.root}/{table.name}",
        ).select(*table.columns, "month")
        if snapshot.attached is None:
            return rows
        attached = self._scan(table.ddl, [snapshot.attached]).filter(attached_filter)
        current = attached.filter(
            ~_matches_day_bitmasks(table, snapshot.superseded_days())
        )
        return rows.unionByName(current.withColumn("month", month_of(table.dated_by)))

    def _rewrite(
        self,
        table: Table,
        incoming_counts: Counter,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if not incoming_counts:
            return
        snapshot = self._contents(table)
        split_months = {
            partition.uncut
            for partition in snapshot.partitions()
            if partition.day != _ALL_DAYS
        }
        affected = {
            day if day.uncut in split_months else day.uncut for day in incoming_counts
        }
        day_masks = _build_day_bitmasks(incoming_counts)
        dates = [p.month.replace(day=p.day) for p in incoming_counts]
        attached_filter = F.col(table.dated_by).between(
            min(dates), max(dates)
        ) & _matches_day_bitmasks(table, day_masks)
        existing = self._read_partitions(
            table, snapshot, affected, attached_filter
        ).drop("month")

        monthly_counts = Counter()
        if any(partition.day == _ALL_DAYS for partition in affected):
            for day, count in (
                incoming_counts + _count_rows_per_day(table, existing)
            ).items():
                monthly_counts[day.uncut] += count
        split_months |= {
            partition
            for partition, count in monthly_counts.items()
            if count > MAX_UNCUT_ROWS
        }
        new_folders = self._write(table, transform(existing), split_months)
        if snapshot.attached is not None:
            previous_masks = snapshot.superseded_days()
            snapshot.copied |= {
                p.folder: previous_masks.get(p, 0) | mask
                for p, mask in day_masks.items()
            }
        unchanged_folders = (
            folder for p, folder in snapshot.partitions().items() if p not in affected
        )
        snapshot.folders = [*unchanged_folders, *new_folders]

    def _write(
        self, table: Table, rows: DataFrame, split_months: Collection[_Partition] = ()
    ) -> list[str]:
        """Write rows to a unique folder, isolated from other writers.

        Rebalancing scales each partition's file count to its size. Sorting by user improves
        compression and lets tasks partially aggregate each user's rows before a shuffle.
        """
        # The "w" prefix stops Spark from inferring a numeric type for this partition value.
        folder = f"{table.name}/write=w{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        rows = _cast_to_schema(table, rows)
        if not table.dated_by:
            rows.write.parquet(path)
            return [folder]
        partition_cols = _partition_columns(table)
        partition_cols["day"] = F.when(
            _in_tool_months(table, split_months), partition_cols["day"]
        ).otherwise(_ALL_DAYS)
        rebalanced = rows.withColumns(partition_cols).hint(
            "rebalance", *_PARTITION_COLUMNS
        )
        ordered = rebalanced.sortWithinPartitions(*_PARTITION_COLUMNS, "user_id")
        ordered.write.partitionBy(*_PARTITION_COLUMNS).parquet(path)
        return [
            f"{folder}/{'/'.join(subdir.split('/')[-3:])}"
            for subdir in self._partition_folders(path)
        ]

    def _partition_folders(self, write_dir: str) -> list[str]:
        return self._files.glob(
            write_dir, "/".join(f"{name}=*" for name in _PARTITION_COLUMNS)
        )


def get_distinct_months(rows: DataFrame, date_column: str) -> list[date]:
    """Return a date column's sorted distinct months. Low cardinality makes them safe to collect."""
    return sorted(rows.agg(F.collect_set(month_of(date_column))).first()[0])


def _partition_columns(table: Table) -> dict[str, Column]:
    values = month_of(table.dated_by), F.crc32("tool_id"), F.dayofmonth(table.dated_by)
    return dict(zip(_PARTITION_COLUMNS, values, strict=True))


def _count_rows_per_day(table: Table, rows: DataFrame) -> Counter:
    """Count rows per tool and day. Low cardinality makes the result safe to collect."""
    daily_counts = rows.groupBy(table.dated_by, "tool_id").count()
    partition_counts = Counter()
    for *key, count in daily_counts.select(
        *_partition_columns(table).values(), "count"
    ).collect():
        partition_counts[_Partition(*key)] += count
    return partition_counts


def _in_tool_months(table: Table, partitions: Iterable[_Partition]) -> Column:
    """Return a predicate for rows whose tool and month match any of the partitions."""
    keys = {
        f"{((p.month.year * 12 + p.month.month) << 32) + p.tool}L" for p in partitions
    }
    month_index = f"bigint(year({table.dated_by}) * 12 + month({table.dated_by}))"
    return F.expr(
        f"shiftleft({month_index}, 32) + crc32(tool_id) IN ({', '.join(sorted(keys)) or -1})"
    )


def _build_day_bitmasks(days: Iterable[_Partition]) -> dict[_Partition, int]:
    """Encode ``days`` as one bitmask per tool and month, where bit n represents day n."""
    masks = defaultdict(int)
    for partition in days:
        masks[partition.uncut] |= 1 << partition.day
    return masks


def _matches_day_bitmasks(table: Table, days: dict[_Partition, int]) -> Column:
    """Return a predicate matching the tools and dates in ``days`` (see ``_build_day_bitmasks``)."""
    in_month = _in_tool_months(table, days)
    entries_by_tool = defaultdict(list)
    if not days:
        return in_month
    for p, mask in sorted(days.items()):
        entries_by_tool[p.tool].append(f"{p.month.year * 12 + p.month.month}, {mask}L")
    # Spark map lookups are linear scans, so use a small nested map per tool.
    tool_entries = ", ".join(
        f"{tool}L, map({', '.join(entries)})"
        for tool, entries in entries_by_tool.items()
    )
    month_index = f"year({table.dated_by}) * 12 + month({table.dated_by})"
    mask_expr = f"try_element_at(try_element_at(map({tool_entries}), crc32(tool_id)), {month_index})"
    return in_month & F.expr(f"getbit({mask_expr}, day({table.dated_by})) = 1")


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    casts = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in table.columns.items()
    )
    return rows.selectExpr(*casts)
