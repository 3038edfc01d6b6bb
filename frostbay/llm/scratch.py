"""Temporary storage for corpus-sized intermediate tables, deleted once no longer needed."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from frostbay.workspace import default_setting, shared_folder


@dataclass(frozen=True)
class ScratchTable:
    """A table stored in a `ScratchSpace`."""

    path: str
    rows: DataFrame


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout that lets tables join on `key` without a shuffle.

    Spark keeps bucketing metadata only in its catalog, so each table is registered temporarily.
    """

    spark: SparkSession
    schema: str
    key: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key, with one partition per bucket."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory, sorted within each bucket."""
        writer = df.write.bucketBy(self.count, self.key).sortBy(self.key)
        with self._name() as name:
            writer.saveAsTable(name, "parquet", path=path, compression="zstd")

    def read(self, path: str) -> DataFrame:
        """Read a bucketed table created by `write`."""
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema}) USING parquet CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. It is external, so files remain."""
        name = f"frostbay_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


class ScratchSpace:
    """A new scratch directory, under the shared folder by default. Deletes only its own data."""

    def __init__(self, spark: SparkSession, prefix: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            f"{prefix or f'{shared_folder(spark)}/frostbay-scratch'}-{uuid.uuid4().hex}"
        )
        self._paths: list[str] = []

    def store(self, df: DataFrame, *partition_by: str) -> ScratchTable:
        """Write `df` to storage that survives executor loss, and read it back.

        Use this in loops instead of a checkpoint, which retains Spark's size estimate. Every join
        multiplies those estimates, until query planning takes longer than execution.
        """
        path = self._new_path()
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return ScratchTable(path, self.spark.read.schema(df.schema).parquet(path))

    def store_buckets(self, df: DataFrame, bucket_spec: BucketSpec) -> str:
        """Write `df` as a bucketed table and return its path."""
        path = self._new_path()
        bucket_spec.write(df, path)
        return path

    def drop(self, *paths: str) -> None:
        """Delete the tables at `paths`, ignoring any that this instance did not create."""
        for managed_path in self._paths:
            if managed_path in paths:
                self._remove(managed_path)

    def close(self) -> None:
        """Delete the scratch directory and all its tables."""
        self._remove(self.folder)

    def _new_path(self) -> str:
        self._paths.append(f"{self.folder}/{len(self._paths)}")
        return self._paths[-1]

    def _remove(self, uri: str) -> None:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable eager shuffle file cleanup by default within a block.

    Use only when every step stores its result, so no step needs another's shuffle files.
    """
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a `ScratchSpace` and delete it on exit."""
    scratch = ScratchSpace(spark)
    try:
        yield scratch
    finally:
        scratch.close()
