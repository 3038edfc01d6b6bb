"""Hive-style partitioned Parquet tables with crash-safe writes.

Spark's overwrite modes delete old files before the new ones are in place. Here, each change is
fully staged next to the table, marked as pending, and only then committed by renaming directories.
A failed job leaves the table unchanged. Readers see an interrupted commit as complete, and the next
write finishes it. Replaced data is retained under `_versions/<table>/`, alongside the change log.

Each table supports one writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from frostbay.operators.reshape import with_sql_columns, union_all
from frostbay.sources import own_files
from frostbay.sources.changes import WHOLE_TABLE, TableChange, ChangeLog
from frostbay.sources.files import Location, empty_parquet
from frostbay.workspace import default_setting, file_bytes, size_limit

# A version contains either a full table, or replacement partitions and appended files.
_WHOLE = "table"
_PARTS = "partitions"
_ADDED = "added"
REPLACED = "replaced"

# Input size per write task, from files or from a shuffle. Each is about a million readings, which
# take roughly 200 MB to sort.
_TASK_FILE_BYTES = 16 << 20
_TASK_SHUFFLE_BYTES = 32 << 20
# Matches the number of small files per task under Spark's defaults.
_FILES_PER_TASK = 32
# Thresholds for skipping the shuffle: maximum rows sorted per task, minimum average rows per file.
_MAX_TASK_ROWS, _MIN_FILE_ROWS = 2_500_000, 4096

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """Partition columns (name to SQL expression) and the sort order within each file.

    If `shuffled` is false, every task writes to every partition, which is cheaper when there are
    only a few. If set, `max_file_rows` caps the number of rows per file.
    """

    partition_by: Mapping[str, str] = field(default_factory=dict)
    cluster_by: Sequence[str] = ()
    shuffled: bool = True
    max_file_rows: int | None = None

    @property
    def pattern(self) -> str:
        """A glob that matches every partition directory."""
        return self.matching()

    def matching(self, **values: object) -> str:
        """Return a glob for the given partition values, with wildcards for omitted columns."""
        return self.folder({**dict.fromkeys(self.partition_by, "*"), **values})

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        return with_sql_columns(df, **self.partition_by)

    def labels_of(self, df: DataFrame) -> list[Row]:
        """Collect the distinct partition values of `df`: only one small row per partition."""
        return self.label(df).select(*self.partition_by).distinct().collect()

    def folder(self, partition_values: Mapping[str, object] | Row) -> str:
        """Return the partition path for the given values, relative to the table root."""
        return "/".join(
            f"{name}={partition_values[name]}" for name in self.partition_by
        )

    def is_gathered(self, df: DataFrame) -> bool:
        """Return whether `df` can be written to reasonably sized files without a shuffle."""
        files = self.label(df).groupBy(
            spark_partition_id().alias("_task"), *self.partition_by
        )
        task_stats = (
            files.count()
            .groupBy("_task")
            .agg(expr("sum(count) n"), expr("count(*) files"))
        )
        within_limits = (
            f"max(n) <= {_MAX_TASK_ROWS} AND sum(n) >= sum(files) * {_MIN_FILE_ROWS}"
        )
        return bool(task_stats.selectExpr(within_limits).first()[0])

    def distribute(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns if `shuffled` is set, splitting skewed partitions."""
        if self.partition_by and self.shuffled:
            return df.hint("rebalance", *self.partition_by)
        return df

    def arrange(self, df: DataFrame) -> DataFrame:
        """Distribute and sort `df` for writing. It must already have the partition columns."""
        sort_columns = [*self.partition_by, *self.cluster_by]
        return (
            self.distribute(df).sortWithinPartitions(*sort_columns)
            if sort_columns
            else df
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema. The table does not have to exist yet.

    `audit` lists optional string columns that incoming rows may include. They are stored and
    preserved across rewrites, but only `scan` returns them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: Layout = field(default_factory=Layout)
    audit: Sequence[str] = ()

    def recover(self) -> None:
        """Complete any interrupted commit. Only the table's writer may call this."""
        for version in self._log.pending_versions():
            self._swap(version)

    def exists(self) -> bool:
        """Run recovery, then return whether anything has been published."""
        self.recover()
        return self._home.exists()

    def is_readable(self) -> bool:
        """Like `exists`, but safe for readers, which must not run recovery."""
        return self._home.exists() or bool(self._log.pending_versions())

    def is_partitioned(self) -> bool:
        """Run recovery, then return whether the table exists with no data files at its root."""
        return self.exists() and self._home.find_first("*.parquet") is None

    def marks(self) -> dict[str, int]:
        """Run recovery, then return the progress markers committed with the table's changes."""
        return self._log.marks() if self.exists() else {}

    def read(self, where: Column | str | None = None) -> DataFrame:
        """Read the table. `where` may reference partition columns for partition pruning."""
        df = self.scan()
        return self._unlabelled(df if where is None else df.where(where))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the partitions matching the given paths or globs, without listing any others."""
        return self._unlabelled(self.scan(folders))

    def scan(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read all or only the given partitions, including partition and audit columns."""
        for version in self._log.pending_versions():
            staging_dir, patterns = self._log.versions / version, folders
            if (staging_dir / _WHOLE).exists():
                return self._scan_matching(staging_dir / _WHOLE, patterns)
            retained_partitions = [WHOLE_TABLE]
            if self.layout.partition_by:
                patterns = [self.layout.pattern] if patterns is None else patterns
                retained_partitions = sorted(
                    {*self._home.find_all(patterns)} - {*self._drafted_folders(version)}
                )
            staged_dfs = [
                self._scan_matching(staging_dir / scope, patterns)
                for scope in (_PARTS, _ADDED)
            ]
            return union_all([self._scan(self._home, retained_partitions), *staged_dfs])
        return self._scan_matching(self._home, folders)

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the partition paths that `df` would be written to."""
        return sorted(map(self.layout.folder, self.layout.labels_of(df)))

    def stored_folders(self, folders: Sequence[str]) -> list[str]:
        """Run recovery, then list the existing partitions matching the given paths or globs."""
        return self._home.find_all(folders) if self.exists() else []

    def files_in(self, folders: Sequence[str]) -> list[str]:
        """List the data files in the partitions matching the given paths or globs."""
        patterns = [f"{folder}/[^_.]*.parquet" for folder in folders]
        return self._home.find_all(patterns) if self.exists() else []

    def folders_holding(
        self, row_filter: RowFilter, folders: Sequence[str] | None = None
    ) -> list[str]:
        """List the partitions in `folders` (default: all) with rows matching `row_filter`."""
        folders = [self.layout.pattern] if folders is None else folders
        if not (existing_partitions := self.stored_folders(folders)):
            return []
        partition_values = row_filter(
            self._scan(self._home, existing_partitions)
        ).select(*self.layout.partition_by)
        return sorted(map(self.layout.folder, partition_values.distinct().collect()))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.publish(self.draft_replacement(df))

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files."""
        self.publish(self.draft_append(df))

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def copy(self, df: DataFrame) -> None:
        """Like `replace`, for data read directly from files, which is cheap to profile first.

        Logs and landed files are mostly in time order, so each task covers only a few partitions.
        If row counts confirm this, the table is written without a shuffle.
        """
        with sorted_in_memory(self.spark):
            skip_shuffle = file_bytes(
                df
            ) > _TASK_FILE_BYTES and self.layout.is_gathered(df)
            writer = (
                replace(self, layout=replace(self.layout, shuffled=False))
                if skip_shuffle
                else self
            )
            writer.replace(df)

    def copy_if_absent(self, df: DataFrame) -> None:
        """Create the table from `df` using `copy` if it does not exist."""
        if not self.exists():
            self.copy(df)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        stale: DataFrame | None = None,
        folders: Sequence[str] | None = None,
    ) -> None:
        """Delete existing rows whose keys appear in `stale` (default: `df`) and insert `df`.

        Only partitions affected by `stale` are rewritten; pass them as `folders` if known.
        """
        self.publish(self.draft_upsert(df, keys, stale, folders))

    def draft_replacement(self, df: DataFrame) -> str:
        """Stage a full overwrite and return the version to `publish`."""
        return self._write(self._labelled(df), _WHOLE)

    def draft_upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        stale: DataFrame | None = None,
        folders: Sequence[str] | None = None,
    ) -> str:
        """Stage an `upsert` and return the version to `publish`."""
        stale = df if stale is None else stale

        def drop_stale_rows(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(stale.select(*keys), list(keys), "left_anti")

        if not self.exists():
            return self._write(self._labelled(df), _WHOLE)
        if not self.layout.partition_by:
            return self._write(
                union_all([self._labelled(df), drop_stale_rows(self.scan())]), _WHOLE
            )
        affected_partitions = self.folders_of(stale) if folders is None else folders
        return self.draft_merge(df, affected_partitions, drop_stale_rows)

    def draft_merge(
        self,
        df: DataFrame,
        folders: Sequence[str],
        retain_filter: RowFilter | None = None,
        create_empty: bool = False,
    ) -> str:
        """Stage an overwrite of the given partitions and return the version to `publish`.

        Writes `df`, which must fall within `folders`, plus the existing rows selected by
        `retain_filter`, which stay in their original partitions. An existing partition that ends up
        empty gets a schema-only file; `create_empty` extends this to every partition in `folders`.
        """
        output_df = self._labelled(df)
        if not self.exists():
            return self._write(output_df, _WHOLE, folders if create_empty else ())
        existing_partitions = self._home.find_all(folders)
        if not existing_partitions:
            self._check_layout()
        elif retain_filter is not None:
            output_df = union_all(
                [output_df, retain_filter(self._scan(self._home, existing_partitions))]
            )
        version = self._write(
            output_df, _PARTS, folders if create_empty else existing_partitions
        )
        if unexpected_partitions := {*self._drafted_folders(version)} - {*folders}:
            raise ValueError(
                f"rows for {min(unexpected_partitions)} would displace that part of {self.path}"
            )
        return version

    def draft_append(
        self,
        df: DataFrame,
        stale: Sequence[str] = (),
        retain_filter: RowFilter | None = None,
        expected: Sequence[str] = (),
    ) -> str:
        """Stage an append and return the version to `publish`.

        Existing files are untouched, except in `stale` partitions, which keep only the rows
        selected by `retain_filter`. Any `expected` partition still missing gets a schema-only file.
        """
        output_df = self._labelled(df)
        if not self.exists():
            return self._write(output_df, _WHOLE, expected)
        self._check_layout()
        if not self.layout.partition_by:
            return self._write(output_df, _ADDED)
        stale = self._home.find_all(stale)
        if stale and retain_filter is not None:
            output_df = union_all(
                [output_df, retain_filter(self._scan(self._home, stale))]
            )
        missing_partitions = {*expected} - {*self._home.find_all(expected)}
        version = self._write(output_df, _PARTS, [*stale, *missing_partitions])
        staging_dir = self._log.versions / version
        for name in {*self._home.find_all(self._drafted_folders(version))} - {*stale}:
            (staging_dir / _PARTS / name).move_to(staging_dir / _ADDED / name)
        return version

    def publish(self, version: str, **markers: int) -> TableChange:
        """Commit a staged version along with any updated progress markers."""
        markers = self.marks() | markers
        staging_dir = self._log.versions / version
        replaced = self._home.find_all(self._drafted_folders(version))
        if (staging_dir / _WHOLE).exists() and self._home.exists():
            replaced = [WHOLE_TABLE]
        change = TableChange(
            version, replaced, self._drafted_folders(version, _ADDED), markers
        )
        self._log.begin(change)
        self._swap(version)
        return change

    @cached_property
    def _home(self) -> Location:
        return Location.of(self.spark, self.path)

    @cached_property
    def _log(self) -> ChangeLog:
        return ChangeLog(self._home)

    def _unlabelled(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names)

    def _labelled(self, df: DataFrame) -> DataFrame:
        audit_columns = [name for name in self.audit if name in df.columns]
        return self.layout.label(df.selectExpr(*self.schema.names, *audit_columns))

    @cached_property
    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.schema
        ]
        null_exprs += [f"string(NULL) AS {name}" for name in self.audit]
        return self.layout.label(
            self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        )

    def _scan_matching(
        self, base_path: Location, folders: Sequence[str] | None
    ) -> DataFrame:
        if not base_path.exists():
            return self._no_rows
        return self._scan(
            base_path, [WHOLE_TABLE] if folders is None else base_path.find_all(folders)
        )

    def _scan(self, base_path: Location, folders: Sequence[str]) -> DataFrame:
        """Read the given directories, deriving partition columns from their paths."""
        if not folders:
            return self._no_rows
        reader = self.spark.read.schema(self._no_rows.schema).option(
            "basePath", base_path.uri
        )
        with bulk_partition_listing(self.spark):
            return reader.parquet(*[(base_path / name).uri for name in folders])

    def _check_layout(self) -> None:
        """Reject conflicting partition columns, which would make the whole table unreadable."""
        existing_columns = {name.partition("=")[0] for name in self._home.find("*=*")}
        if unexpected_columns := existing_columns - {*self.layout.partition_by}:
            raise ValueError(
                f"{self.path} is partitioned by {min(unexpected_columns)}, unlike the new rows"
            )

    def _write(self, df: DataFrame, scope: str, expected: Sequence[str] = ()) -> str:
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        target = self._log.versions / version / scope
        writer = self.layout.arrange(df).write.partitionBy(*self.layout.partition_by)
        # Parquet v2 delta-encodes timestamps and IDs, so they take almost no space when sorted.
        writer = writer.option("parquet.writer.version", "v2")
        if self.layout.max_file_rows:
            writer = writer.option("maxRecordsPerFile", self.layout.max_file_rows)
        is_rebalanced = self.layout.partition_by and self.layout.shuffled
        task_size_limits = (
            sorted_in_memory(self.spark) if is_rebalanced else nullcontext()
        )
        with parallel_partition_writes(self.spark), task_size_limits:
            writer.parquet(target.uri)
        if written_file := target.find_first(f"{self.layout.pattern}/*.parquet"):
            own_files.register_write(self._home, written_file.name)
        if missing_partitions := {*expected} - {*target.find_all(expected)}:
            own_files.register_write(
                self._home, empty_filename := f"empty-{uuid.uuid4()}.parquet"
            )
            for name in missing_partitions:
                (target / name / empty_filename).create(empty_parquet(self.schema))
        return version

    def _drafted_folders(self, version: str, scope: str = _PARTS) -> list[str]:
        staging_dir = self._log.versions / version / scope
        has_partitions = self.layout.partition_by and staging_dir.exists()
        return staging_dir.find(self.layout.pattern) if has_partitions else []

    def _swap(self, version: str) -> None:
        """Move a version's remaining staged data into place. Safe to interrupt between renames."""
        staging_dir = self._log.versions / version
        if (staging_dir / _WHOLE).exists():
            moves = [(staging_dir / _WHOLE, self._home, staging_dir / REPLACED)]
        else:
            moves = [
                (
                    staging_dir / _PARTS / name,
                    self._home / name,
                    staging_dir / REPLACED / name,
                )
                for name in self._drafted_folders(version)
            ]
        for staged_path, live_path, backup_path in moves:
            if live_path.exists():
                live_path.move_to(backup_path)
            staged_path.move_to(live_path)
        if (staging_dir / _ADDED).exists():
            for name in (staging_dir / _ADDED).find(
                f"{self.layout.pattern}/*.parquet".lstrip("/")
            ):
                (staging_dir / _ADDED / name).move_to(self._home / name)
        self._log.finish(version)


def require_consistent_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise if the table has a pending commit.

    Reading the path as plain Parquet during a commit would silently miss rows.
    """
    if versions := ChangeLog(Location.of(spark, path)).pending_versions():
        raise OSError(
            f"{path} is amid change {versions[0]}; let its job end, or run it again"
        )
    return path


def parallel_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Stop AQE from coalescing a small table into one task that must write every partition."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k"
    )


@contextmanager
def sorted_in_memory(spark: SparkSession) -> Iterator[None]:
    """Limit task sizes so that sorts fit in memory.

    Spark sizes tasks by compressed bytes, so rows would spill once decompressed for sorting. Read
    tasks are limited too, because a rebalance cannot split one task's output for a partition.
    """
    with (
        size_limit(spark, "spark.sql.files.maxPartitionBytes", _TASK_FILE_BYTES),
        size_limit(
            spark,
            "spark.sql.files.openCostInBytes",
            _TASK_FILE_BYTES // _FILES_PER_TASK,
        ),
        size_limit(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            _TASK_SHUFFLE_BYTES,
        ),
    ):
        yield


def bulk_partition_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism to avoid launching one task per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def store(df: DataFrame, path: str, layout: Layout | None = None) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, df.schema, layout or Layout())
    table.replace(df)
    return table.read()
