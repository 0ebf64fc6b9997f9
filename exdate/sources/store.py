"""Versioned Parquet tables that a job can safely read and then overwrite or update.

Overwriting a folder in place loses data if a lazy plan still reads it or the write is interrupted.
Each write therefore goes to a new folder and becomes visible only once a commit file references it.
Existing folders are immutable, so a DataFrame from ``read`` stays valid after later writes.

Schema evolution is supported: columns may be added, dropped or change type. Each folder is read
with the schema it was written with, then widened to the table schema.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exdate.functions.expressions import exprs, quoted
from exdate.operators.columns import (
    align_schemas,
    common_schema,
    conform_to_schema,
    restore_prefixed_columns,
    prefix_conflicting_columns,
)
from exdate.operators.selection import BROADCAST_TICKERS
from exdate.operators.sizing import repartition_if_needed, tasks_for_files
from exdate.session import checkpoint
from exdate.sources.filesystem import Folder

# Once this many update folders follow the base folder, the next write compacts them into one.
MAX_UPDATE_FOLDERS = 8
# Updates are compacted into the base instead when they exceed both this fraction of its size and
# this many bytes, which bounds write amplification.
FOLD_SHARE, FOLD_BYTES = 0.25, 8 << 20

# Helper columns added temporarily during reads and writes.
_INTERNAL_COLUMNS = ("_removed", "_quarter", "_update", "_age")

Filter = Callable[[DataFrame], DataFrame]


def _identity_filter(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _Commit:
    """Metadata for a table version. If ``key`` is set, folders after the base hold upserts."""

    version: int
    folders: list[str]
    schema: dict
    key: list[str]
    tag: str | None
    dated_by: str | None = None
    # Write schemas by folder, only where they differ from the current table schema.
    own_schemas: dict[str, dict] = field(default_factory=dict)
    zones: list[str] = field(default_factory=list)

    def schema_of(self, folder: str) -> dict:
        return self.own_schemas.get(folder, self.schema)


class StoredTable:
    """A versioned table stored under ``path``. Concurrent writers are not supported.

    Every write takes an optional ``tag`` that identifies the unit of work, such as a micro-batch.
    A write with the same tag as the latest commit is skipped, which makes restarts idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, dated_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._dated_by = dated_by
        self._log = Folder(spark, f"{path}/_commits")

    def by_quarter(self, date_column: str) -> StoredTable:
        """Return a handle to this table that partitions by the quarter of ``date_column``.

        The column must be non-null and, if the table has a key, part of that key.
        """
        return StoredTable(self.spark, self.path, date_column)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.holds(_commit_file_name(1))

    def version(self) -> int:
        """Return the number of commits, using binary search to avoid listing a long commit log."""

        def is_missing(version: int) -> bool:
            return not self._log.holds(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def tag(self) -> str | None:
        """Return the tag of the latest commit."""
        commit = self._latest()
        return commit.tag if commit else None

    def folders(self) -> list[str]:
        """Return the data folders of the current version; all others are eligible for cleanup."""
        commit = self._latest()
        return [f"{self.path}/{name}" for name in commit.folders] if commit else []

    def read(
        self, default: DataFrame | None = None, prune: Filter = _identity_filter
    ) -> DataFrame:
        """Read the current snapshot, or ``default`` if the table does not exist yet.

        ``prune`` must filter on key columns only, and is applied before any updates are shuffled.
        """
        commit = self._latest()
        if commit is None:
            if default is None:
                raise FileNotFoundError(f"no table is stored at {self.path}")
            return prune(default)
        return restore_prefixed_columns(
            self._rows(commit, prune=prune), *_INTERNAL_COLUMNS
        )

    def read_dates(
        self,
        first: date = date.min,
        last: date = date.max,
        prune: Filter = _identity_filter,
    ) -> DataFrame:
        """Read the current rows in an inclusive date range, pruning other quarters' partitions."""
        commit = self._latest()
        date_range = f"DATE'{first}' AND DATE'{last}'"
        partition_filter = (
            f"_quarter BETWEEN trunc(DATE'{first}', 'QUARTER') AND DATE'{last}'"
        )
        rows = restore_prefixed_columns(
            self._rows(commit, partition_filter, prune), *_INTERNAL_COLUMNS
        )
        return rows.filter(f"{quoted(self._dated_by)} BETWEEN {date_range}")

    def replace(
        self, rows: DataFrame, tag: str | None = None, **options: object
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back. ``options`` go to the writer."""
        commit = self._write(
            prefix_conflicting_columns(rows, *_INTERNAL_COLUMNS),
            tag,
            keep=False,
            options=options,
        )
        return restore_prefixed_columns(
            self._scan(commit, commit.folders), *_INTERNAL_COLUMNS
        )

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``rows`` and read them back. Only valid for tables that are never upserted."""
        commit = self._write(
            prefix_conflicting_columns(rows, *_INTERNAL_COLUMNS), tag, keep=True
        )
        return restore_prefixed_columns(
            self._scan(commit, commit.folders[-1:]), *_INTERNAL_COLUMNS
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        tag: str | None = None,
        zones: Sequence[str] = (),
    ) -> None:
        """Insert or replace rows by their unique, non-null ``key``, writing only those rows.

        ``zones`` are low-cardinality key columns. Rows whose zone values match no update are
        read back without a shuffle.
        """
        self._write(
            prefix_conflicting_columns(rows, *_INTERNAL_COLUMNS),
            tag,
            keep=True,
            key=key,
            zones=zones,
        )

    def exchange(
        self,
        scope: Filter,
        rows: DataFrame,
        key: Sequence[str],
        tag: str | None = None,
        prune: Filter = _identity_filter,
    ) -> None:
        """Replace the rows matching ``prune`` and ``scope`` with ``rows``, writing only the diff."""
        rows = prefix_conflicting_columns(rows, *_INTERNAL_COLUMNS)
        if self.exists():
            existing, rows = align_schemas(
                prefix_conflicting_columns(
                    scope(self.read(prune=prune)), *_INTERNAL_COLUMNS
                ),
                rows,
            )
            value_struct = (
                f"struct({', '.join(quoted(c) for c in rows.columns if c not in key)})"
            )
            # Spark cannot compare map columns, so compare their JSON representation instead.
            serializer = "to_json" if "map<" in rows.schema.simpleString() else ""
            rows = (
                rows.selectExpr(*key, f"{value_struct} AS new")
                .join(
                    existing.selectExpr(*key, f"{value_struct} AS old"),
                    list(key),
                    "full",
                )
                .filter(f"{serializer}(new) IS DISTINCT FROM {serializer}(old)")
                .selectExpr(*key, "new.*", "new IS NULL AS _removed")
            )
        self._write(rows, tag, keep=True, key=key)

    def _latest(self) -> _Commit | None:
        version = self.version()
        if version == 0:
            return None
        return _Commit(**json.loads(self._log.read_text(_commit_file_name(version))))

    def _rows(
        self,
        commit: _Commit,
        partition_filter: str = "true",
        prune: Filter = _identity_filter,
    ) -> DataFrame:
        if not commit.key or len(commit.folders) == 1:
            return prune(self._scan(commit, commit.folders, partition_filter))
        latest_rows = self._newest(commit, commit.folders, partition_filter, prune)
        return latest_rows.filter("_removed IS NOT TRUE").drop("_removed")

    def _write(
        self,
        rows: DataFrame,
        tag: str | None,
        keep: bool,
        key: Sequence[str] = (),
        options: dict | None = None,
        zones: Sequence[str] = (),
    ) -> _Commit:
        latest = self._latest()
        if latest and tag is not None and latest.tag == tag:
            return latest
        retained_folders = latest.folders if latest and keep else []
        if retained_folders and latest.key and latest.key != list(key):
            raise ValueError(f"{self.path} must be upserted by {latest.key}")
        if len(retained_folders) > MAX_UPDATE_FOLDERS:
            retained_folders = self._compacted(latest)
        dated_by = latest.dated_by if retained_folders else self._dated_by
        write_schema = rows.drop("_removed").schema
        existing_schemas = (
            [StructType.fromJson(latest.schema)] if retained_folders else []
        )
        schema = common_schema([*existing_schemas, write_schema]).jsonValue()
        folder = self._write_folder(rows, dated_by, options, gather=not keep)
        if (
            key
            and retained_folders
            and tag is None
            and schema == latest.schema
            and self._is_empty(folder)
        ):
            return latest
        schemas = {name: latest.schema_of(name) for name in retained_folders}
        schemas[folder] = common_schema([write_schema]).jsonValue()
        commit = _Commit(
            version=latest.version + 1 if latest else 1,
            folders=[*retained_folders, folder],
            schema=schema,
            key=list(key),
            tag=tag,
            dated_by=dated_by,
            own_schemas={
                name: folder_schema
                for name, folder_schema in schemas.items()
                if folder_schema != schema
            },
            zones=list(zones),
        )
        self._log.create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        return commit

    def _is_empty(self, folder: str) -> bool:
        return Folder(self.spark, self.path).size_of(folder) == 0

    def _compacted(self, commit: _Commit) -> list[str]:
        """Compact the commit's data into one or two folders and return their names."""
        base, *updates = commit.folders
        size_of = Folder(self.spark, self.path).size_of
        if sum(map(size_of, updates)) > max(FOLD_SHARE * size_of(base), FOLD_BYTES):
            return [self._write_folder(self._rows(commit), commit.dated_by)]
        merged = (
            self._newest(commit, updates) if commit.key else self._scan(commit, updates)
        )
        return [base, self._write_folder(merged, commit.dated_by)]

    def _write_folder(
        self,
        rows: DataFrame,
        dated_by: str | None,
        options: dict | None = None,
        gather: bool = True,
    ) -> str:
        """Write a new data folder and return its name.

        ``gather`` rebalances by quarter. Incremental batches can skip it, as compaction does it later.
        """
        name = f"data-{uuid.uuid4().hex}"
        writer = rows.write
        if dated_by:
            quarter_expr = f"trunc({quoted(dated_by)}, 'QUARTER') AS _quarter"
            with_quarter = rows.selectExpr("*", quarter_expr)
            # Input is partitioned by ticker, so each task would write a small file per quarter.
            output = (
                with_quarter.hint("rebalance", "_quarter") if gather else with_quarter
            )
            writer = output.write.partitionBy("_quarter")
        writer.options(**(options or {})).parquet(f"{self.path}/{name}")
        return name

    def _scan(
        self,
        commit: _Commit,
        folders: list[str],
        partition_filter: str = "true",
        marked: bool = False,
    ) -> DataFrame:
        def build_schema(schema_json: dict) -> StructType:
            schema = StructType.fromJson(schema_json)
            return schema.add("_removed", "boolean") if marked else schema

        def read_folder(folder: str) -> DataFrame:
            schema = build_schema(commit.schema_of(folder))
            if commit.dated_by:
                schema.add("_quarter", "date")
            rows = self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
            return conform_to_schema(
                rows.filter(partition_filter) if commit.dated_by else rows,
                target_schema,
            )

        target_schema = build_schema(commit.schema)
        return reduce(DataFrame.union, map(read_folder, folders))

    def _newest(
        self,
        commit: _Commit,
        folders: list[str],
        partition_filter: str = "true",
        prune: Filter = _identity_filter,
    ) -> DataFrame:
        """Return the latest row per key across ``folders``, including ``_removed`` tombstones.

        The last folder is never shuffled, and the others only if there are too many updated keys
        to broadcast. With large updates, an unpruned read of a date-partitioned table shuffles only
        the date ranges where its folders overlap.
        """
        scans = [
            prune(self._scan(commit, [name], partition_filter, marked=True)).withColumn(
                "_update", F.lit(n)
            )
            for n, name in enumerate(folders)
        ]
        result_parts = scans[-1:]
        if len(scans) > 1:
            older = reduce(DataFrame.union, scans[:-1])
            newer = reduce(DataFrame.union, scans[1:]).select(*commit.key, "_update")
            if commit.zones:
                updated_zones = F.broadcast(newer.select(*commit.zones).distinct())
                result_parts.append(
                    older.join(updated_zones, commit.zones, "left_anti")
                )
                older = older.join(updated_zones, commit.zones, "left_semi")
            elif (
                commit.dated_by
                and prune is _identity_filter
                and tasks_for_files(newer) > 1
            ):
                num_partitions = max(map(tasks_for_files, (older, newer)))
                unaffected, older, newer = _split_by_overlap(commit, older, newer)
                result_parts.append(unaffected)
                older, newer = (
                    repartition_if_needed(rows, num_partitions, *commit.key)
                    for rows in (older, newer)
                )
            key_conditions = (
                f"older.{quoted(name)} = newer.{quoted(name)}" for name in commit.key
            )
            is_superseded = F.expr(
                " AND ".join([*key_conditions, "older._update < newer._update"])
            )
            # An anti join would be repeated for every folder, shuffling the keys each time.
            joined = older.alias("older").join(
                newer.alias("newer"), is_superseded, "left"
            )
            result_parts.append(
                joined.filter("newer._update IS NULL").select("older.*")
            )
        return reduce(DataFrame.unionByName, result_parts).drop("_update")


def _split_by_overlap(
    commit: _Commit, older: DataFrame, newer: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return older rows that predate all later updates, other older rows, and overlapping new keys.

    Dates are compared within each series, identified by the non-date key columns. If there are too
    many series to broadcast, all rows are treated as overlapping.
    """
    date_column = quoted(commit.dated_by)
    folder_indices = range(len(commit.folders))
    series_columns = [quoted(name) for name in commit.key if name != commit.dated_by]
    later_min_dates = ", ".join(
        f"min({date_column}) FILTER (WHERE _update > {n})" for n in folder_indices
    )
    earlier_max_dates = ", ".join(
        f"max({date_column}) FILTER (WHERE _update < {n})" for n in folder_indices
    )
    date_bounds = checkpoint(
        newer.union(older.filter("_update = 0").select(*newer.columns))
        .groupBy(*exprs(f"xxhash64({', '.join(['0', *series_columns])}) AS series"))
        .agg(
            *exprs(
                f"array({later_min_dates}) AS later_from",
                f"array({earlier_max_dates}) AS earlier_until",
            )
        )
    )
    if date_bounds.count() > BROADCAST_TICKERS:
        return older.limit(0), older, newer

    def join_date_bounds(rows: DataFrame, comparison: str, how: str) -> DataFrame:
        hash_args = ", ".join(["0", *(f"rows.{name}" for name in series_columns)])
        condition = F.expr(
            f"xxhash64({hash_args}) = spans.series AND rows.{date_column} {comparison}[rows._update]"
        )
        return rows.alias("rows").join(
            F.broadcast(date_bounds).alias("spans"), condition, how
        )

    return (
        join_date_bounds(older, ">= spans.later_from", "left_anti"),
        join_date_bounds(older, ">= spans.later_from", "left_semi"),
        join_date_bounds(newer, "<= spans.earlier_until", "left_semi"),
    )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
