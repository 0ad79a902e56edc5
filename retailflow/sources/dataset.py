"""A versioned set of Parquet tables with atomic multi-table commits.

Parquet files are immutable, and overwriting a directory breaks concurrent readers. Every write
therefore goes to a new directory, and a small numbered JSON manifest lists the directories of each
table. Writing the manifest is the last step of a job: readers see all of its tables or none, and a
job that fails midway leaves the previous version current. Only a single writer is supported.

    <root>/versions/0000000001.json
    <root>/tables/<table>/<id>/*.parquet
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.joins import having_keys, anti_join_keys, sift, union_all
from retailflow.operators.merge import REMOVED_COLUMN, get_latest_per_key, apply_patch
from retailflow.schema import Table
from retailflow.session import create_single_row_df
from retailflow.shop import Shop
from retailflow.sources.filesystem import Location

# Above this count, a table's patches are merged into one to keep reads cheap.
MAX_PATCHES = 16
# Compact a table when its merged patch exceeds this fraction of its base row count.
MAX_PATCHED_FRACTION = 0.25
# Tiered compaction: this many appends at one level are merged into one at the next level.
MAX_APPENDS = 8
MIN_BUCKETS = 16
# Ids that differ only in this many low bits were assigned at about the same time.
RANGE_BITS = 16
# Partitions and patches are retained for the versions that reference them, so favor small files.
COMPRESSION = "zstd"

SnapshotProperties = dict[str, int | str]

_PARTITION_COLUMN = "partition"
_UNPARTITIONED = "all"


def hash_buckets(spark: SparkSession, column: str, buckets: int | None = None) -> str:
    """Return a ``partition_by`` that hash-buckets a column, by default with one bucket per core."""
    buckets = buckets or max(MIN_BUCKETS, spark.sparkContext.defaultParallelism)
    return f"pmod(xxhash64({column}), {buckets})"


def range_buckets(spark: SparkSession, column: str) -> str:
    """Like ``hash_buckets``, but hash id ranges so that recent ids fall into few partitions."""
    return hash_buckets(spark, f"shiftright({column}, {RANGE_BITS})")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _TableLayout:
    """A table's storage layout: its base parts, and patches that override their rows by key."""

    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    partition_by: str | None = None

    def is_partitioned_on(self, columns: Collection[str]) -> bool:
        return any(
            token in columns for token in re.findall(r"\w+", self.partition_by or "")
        )

    def patch_groups(self) -> list[list[str]]:
        """Group directories by patch, oldest first. A merged patch may have one per partition."""
        return [list(dirs) for _, dirs in groupby(self.patches, _parent)]

    def only(self, partitions: Collection[str], key: Collection[str]) -> _TableLayout:
        """Prune the layout to the directories needed to read the given partitions."""
        parts = [
            part for part in self.parts if _parse_partition_name(part) in partitions
        ]
        if not self.is_partitioned_on(key):
            # Patches cannot be pruned: any of them may move a row into or out of these partitions.
            return replace(self, parts=parts)
        selected = {*partitions, _UNPARTITIONED}
        patches = [
            patch for patch in self.patches if _parse_partition_name(patch) in selected
        ]
        return replace(self, parts=parts, patches=patches)


class Dataset:
    """All versions of the tables under one root directory.

    ``listeners`` are called with every snapshot published through this instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.listeners: list[Callable[[Snapshot], object]] = []

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or the empty version 0 if there is none."""
        # A stream can publish thousands of versions. They are consecutive, so an exponential
        # search finds the latest in a few probes.
        upper = 1
        while self.version_file(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        offset = bisect_left(
            candidates, True, key=lambda v: not self.version_file(v).exists()
        )
        return self.at(upper // 2 + offset)

    def at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.version_file(version).read_text())
        tables = {
            name: _TableLayout(**layout) for name, layout in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["marks"])

    def draft(self, *, from_scratch: bool = False) -> Draft:
        """Start the next version from the current tables, or empty if ``from_scratch`` is set."""
        return Draft(self.current(), from_scratch)

    def version_file(self, version: int) -> Location:
        return self.root / f"versions/{version:010d}.json"


class Snapshot:
    """One version of a dataset, isolated from later writes.

    ``marks`` holds small metadata properties committed together with the tables, such as the id of
    the last micro-batch that a stream has applied.
    """

    def __init__(
        self,
        dataset: Dataset,
        version: int,
        tables: dict[str, _TableLayout],
        marks: SnapshotProperties,
    ):
        self.dataset = dataset
        self.spark = dataset.spark
        self.version = version
        self.marks = marks
        self._tables = tables

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    @property
    def shop(self) -> Shop:
        """A point-in-time view of the typed tables."""
        return Shop(Snapshot(self.dataset, self.version, dict(self._tables), {}).read)

    def read(self, table: Table) -> DataFrame:
        return self._patched(table, self._folders(table))

    def read_in_place(self, table: Table) -> DataFrame:
        """Like ``read``, but evaluate the patch keys eagerly to reduce or avoid the shuffle."""
        layout = self._folders(table)
        patch_dfs, newer_patches = [], []
        for patch in reversed(layout.patch_groups()):
            upserts_df = (
                self._scan(_get_patch_table(table), patch)
                .filter(f"NOT {REMOVED_COLUMN}")
                .drop(REMOVED_COLUMN)
            )
            patch_dfs.append(self._unpatched(table, upserts_df, newer_patches))
            newer_patches = newer_patches + patch
        return union_all(
            [
                self._unpatched(table, self._scan(table, layout.parts), newer_patches),
                *patch_dfs,
            ]
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        return self.read(table) if table in self else table.empty(self.spark)

    def lookup(self, table: Table, column: str, values: Collection) -> DataFrame:
        """Return the rows whose ``column`` is in ``values``; ``None`` matches nulls.

        ``column`` must be the column the table is partitioned on. Other partitions are pruned, and
        row groups are skipped based on their min/max statistics.
        """
        layout = self._folders(table)
        if layout.partition_by:
            layout = layout.only(self._partitions_of(table, column, values), table.key)
        return self._patched(table, layout).filter(_isin_null_safe(column, values))

    def matching(
        self, table: Table, keys: DataFrame, at_most: int | None = None
    ) -> DataFrame:
        """Semi-join the table with ``keys``, whose columns are a subset of the table's key.

        Partitions are pruned if the table is partitioned on one of these columns. ``at_most`` is an
        upper bound on the number of keys and avoids a count. A missing table is treated as empty.
        """
        return self._narrowed(table, keys, at_most, having_keys)

    def covering(
        self, table: Table, keys: DataFrame, at_most: int | None = None
    ) -> DataFrame:
        """Like ``matching``, but as a join pre-filter: may keep other rows to avoid a shuffle."""
        return self._narrowed(table, keys, at_most, sift)

    def _narrowed(
        self, table: Table, keys: DataFrame, at_most: int | None, filter_fn: Callable
    ) -> DataFrame:
        layout = self._tables.get(table.name, _TableLayout())
        if not layout.parts and not layout.patches:
            return table.empty(self.spark)
        if layout.is_partitioned_on(keys.columns):
            key_counts = dict(
                keys.groupBy(_partition_name(layout.partition_by)).count().collect()
            )
            layout = layout.only(key_counts, table.key)
            at_most = sum(key_counts.values())
        elif at_most is None:
            at_most = keys.count()
        key_filter = partial(filter_fn, keys=keys, at_most=at_most)
        base_df = key_filter(self._scan(table, layout.parts))
        if not layout.patches:
            return base_df
        upserts_df = self._merged_patches(table, layout, key_filter).filter(
            f"NOT {REMOVED_COLUMN}"
        )
        return self._unpatched(table, base_df, layout.patches).union(
            upserts_df.select(base_df.columns)
        )

    def _unpatched(
        self, table: Table, rows: DataFrame, patches: Sequence[str]
    ) -> DataFrame:
        if not patches:
            return rows
        # Count the patch keys so that the anti-join can avoid shuffling unpatched rows.
        patch_keys_df = self._scan(table, patches).select(*table.key)
        return anti_join_keys(rows, patch_keys_df, patch_keys_df.count())

    def _folders(self, table: Table) -> _TableLayout:
        if table not in self:
            raise LookupError(f"{self.dataset.root.path} has no table {table.name}")
        return self._tables[table.name]

    def _partitions_of(self, table: Table, column: str, values: Collection) -> set[str]:
        values_array = F.array(*map(F.lit, values)).cast(
            f"array<{table.columns[column]}>"
        )
        values_df = create_single_row_df(self.spark).select(
            F.explode(values_array).alias(column)
        )
        names = values_df.select(
            _partition_name(self._folders(table).partition_by)
        ).collect()
        return {name for (name,) in names}

    def _scan(self, table: Table, dirs: Sequence[str]) -> DataFrame:
        if not dirs:
            return table.empty(self.spark)
        root = self.dataset.root.path
        paths = [
            f"{root}/{path}" if path.startswith("tables/") else path for path in dirs
        ]
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def _patched(self, table: Table, layout: _TableLayout) -> DataFrame:
        base_df = self._scan(table, layout.parts)
        if not layout.patches:
            return base_df
        return apply_patch(base_df, self._merged_patches(table, layout), table.key)

    def _merged_patches(
        self, table: Table, layout: _TableLayout, key_filter: Callable = _identity
    ) -> DataFrame:
        patch_dfs = [
            self._scan(_get_patch_table(table), dirs) for dirs in layout.patch_groups()
        ]
        if len(patch_dfs) == 1:
            return key_filter(patch_dfs[0])
        indexed_dfs = (
            df.withColumn("_patch", F.lit(index)) for index, df in enumerate(patch_dfs)
        )
        return get_latest_per_key(
            key_filter(union_all(indexed_dfs)), table.key, "_patch"
        )


class Draft(Snapshot):
    """The uncommitted next version. Its writes are visible only to itself until published.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot, from_scratch: bool):
        tables, marks = (
            ({}, {}) if from_scratch else (dict(base._tables), dict(base.marks))
        )
        super().__init__(base.dataset, base.version + 1, tables, marks)
        self._base = base
        self._written: list[str] = []

    def create(self, table: Table, partition_by: str | None = None) -> None:
        """Create an empty table if it does not exist. See ``replace`` for ``partition_by``.

        If ``partition_by`` is given, an existing unpartitioned table is rewritten once to use it.
        """
        layout = self._tables.setdefault(
            table.name, _TableLayout(partition_by=partition_by)
        )
        if partition_by and not layout.partition_by:
            self.replace(table, self.read(table), partition_by)

    def link(self, table: Table, path: str) -> None:
        """Register external Parquet files as a table, without copying or modifying them."""
        self._tables[table.name] = _TableLayout([Location(self.spark, path).absolute()])

    def replace(
        self, table: Table, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``rows``.

        ``partition_by`` is a SQL expression over one column that yields a number or a date. Each
        value gets a directory of files sorted by the table's key, which lets ``lookup`` prune them.
        """
        if partition_by:
            parts = self._write(table, rows, partition_by)
        else:
            parts = [self._new_folder(table)]
            table.conform(rows).write.parquet(f"{self.dataset.root.path}/{parts[0]}")
        self._tables[table.name] = _TableLayout(parts, partition_by=partition_by)

    def replace_partitions(
        self, table: Table, rows: DataFrame, values: Collection
    ) -> None:
        """Overwrite the partitions for ``values`` in a table partitioned by a plain column."""
        layout = self._folders(table)
        column = layout.partition_by
        if column not in table.columns or layout.patches:
            raise ValueError(f"{table.name} cannot be replaced one partition at a time")
        stale_partitions = self._partitions_of(table, column, values)
        retained_parts = [
            part
            for part in layout.parts
            if _parse_partition_name(part) not in stale_partitions
        ]
        new_parts = self._write(
            table, rows.filter(_isin_null_safe(column, values)), column
        )
        self._tables[table.name] = replace(layout, parts=retained_parts + new_parts)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows with new keys by column name and return them. Creates the table if needed."""
        layout = self._tables.get(table.name, _TableLayout())
        if layout.patches:
            # An earlier patch may hold a tombstone for one of these keys, which would mask the row
            # in a new part.
            return self.upsert(table, rows).drop(REMOVED_COLUMN)
        return self._scan(table, self._add_part(table, rows, merges=0))

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert or replace rows by key, and delete those whose ``removed`` column is true.

        ``rows`` must be unique by key. Only these rows are written, so the cost scales with the
        change rather than the table. Returns the written rows, including the ``removed`` column.
        """
        layout = self._tables.get(table.name, _TableLayout())
        if REMOVED_COLUMN not in rows.columns:
            rows = rows.withColumn(REMOVED_COLUMN, F.lit(False))
        patch = self._write(_get_patch_table(table), rows)
        self._tables[table.name] = replace(layout, patches=layout.patches + patch)
        if len(self._folders(table).patch_groups()) > MAX_PATCHES:
            self._merge_patches(table)
        return self._scan(_get_patch_table(table), patch)

    def compact(self, table: Table) -> None:
        """Rewrite a table to consolidate its parts and patches, without changing its rows."""
        self.replace(table, self.read(table), self._folders(table).partition_by)

    def publish(self) -> Snapshot:
        """Commit all writes atomically. A draft with no changes creates no new version.

        Raises ``FileExistsError`` if another job has published since this draft was started.
        """
        if (self._tables, self.marks) == (self._base._tables, self._base.marks):
            return self._base
        tables = {name: asdict(layout) for name, layout in sorted(self._tables.items())}
        manifest = json.dumps({"tables": tables, "marks": self.marks}, indent=1)
        # Only a write conflict proves that the commit failed and its files are safe to discard.
        written_dirs, self._written = self._written, []
        try:
            self.dataset.version_file(self.version).create_text(manifest)
        except FileExistsError:
            self._written = written_dirs
            raise
        snapshot = Snapshot(
            self.dataset, self.version, dict(self._tables), dict(self.marks)
        )
        for listener in self.dataset.listeners:
            listener(snapshot)
        return snapshot

    def discard(self) -> None:
        """Delete the unpublished directories written by this draft."""
        for folder in self._written:
            (self.dataset.root / folder).remove()
        self._written = []

    def _add_part(self, table: Table, rows: DataFrame, merges: int) -> list[str]:
        """Append rows at compaction level ``merges``, and merge the level into the next when full.

        Directory count and write amplification thus grow logarithmically with the appends.
        """
        layout = self._tables.get(table.name, _TableLayout())
        suffix = f"-merges{merges}"
        new_parts = self._write(table, rows, layout.partition_by, suffix)
        parts = layout.parts + new_parts
        level_parts = [
            part for part in parts if f"{suffix}/{_PARTITION_COLUMN}=" in part
        ]
        if len(set(map(_parent, level_parts))) < MAX_APPENDS:
            self._tables[table.name] = replace(layout, parts=parts)
        else:
            self._tables[table.name] = replace(
                layout, parts=sorted(set(parts) - set(level_parts))
            )
            self._add_part(table, self._scan(table, level_parts), merges + 1)
        return new_parts

    def _merge_patches(self, table: Table) -> None:
        """Merge all patches into one. It grows with the table, so it uses the same partitioning."""
        layout = self._folders(table)
        partition_by = (
            layout.partition_by if layout.is_partitioned_on(table.key) else None
        )
        merged_patch = self._write(
            _get_patch_table(table), self._merged_patches(table, layout), partition_by
        )
        self._tables[table.name] = replace(layout, patches=merged_patch)
        patch_count, base_count = (
            self._scan(table, dirs).count() for dirs in (merged_patch, layout.parts)
        )
        if patch_count > base_count * MAX_PATCHED_FRACTION:
            self.compact(table)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        partition_by: str | None = None,
        suffix: str = "",
    ) -> list[str]:
        """Write one directory per partition and return their paths; empty input yields none."""
        rows = table.conform(rows).withColumn(
            _PARTITION_COLUMN, _partition_name(partition_by)
        )
        if partition_by:
            # Unlike repartitioning, rebalancing lets several tasks write a large partition.
            rows = rows.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
                _PARTITION_COLUMN, *table.key
            )
        folder = self._new_folder(table, suffix)
        target = self.dataset.root / folder
        rows.write.parquet(
            target.path, partitionBy=_PARTITION_COLUMN, compression=COMPRESSION
        )
        return [f"{folder}/{name}" for name in target.names()]

    def _new_folder(self, table: Table, suffix: str = "") -> str:
        folder = f"tables/{table.name}/{uuid.uuid4().hex}{suffix}"
        self._written.append(folder)
        return folder


def _get_patch_table(table: Table) -> Table:
    return table.extended(**{REMOVED_COLUMN: "boolean"})


def _partition_name(partition_by: str | None) -> Column:
    if not partition_by:
        return F.lit(_UNPARTITIONED)
    return F.expr(f"coalesce(CAST({partition_by} AS string), 'none')")


def _parse_partition_name(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parent(folder: str) -> str:
    return folder.rpartition("/")[0]


def _isin_null_safe(column: str, values: Collection) -> Column:
    is_match = F.col(column).isin([value for value in values if value is not None])
    return is_match | F.col(column).isNull() if None in values else is_match
