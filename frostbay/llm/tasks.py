"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow slices."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udf import UserDefinedFunction

import frostbay
from frostbay.sources.files import Location
from frostbay.workspace import default_setting, shared_folder

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the workers so they can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(frostbay.__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        target = (
            Location.of(spark, shared_folder(spark))
            / f"frostbay-{uuid.uuid4().hex}.zip"
        )
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
    _contexts_with_package.add(spark.sparkContext)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for actions that send full texts to Python.

    Each batch is buffered in both the JVM and the Python worker.
    """
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2 * SLICE_BYTES
    )


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a binary or list array into slices of at most `max_bytes` bytes plus one value."""
    if pa.types.is_list(values.type):
        sizes = values.value_lengths().to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> UserDefinedFunction:
    """Create an Arrow UDF that applies `func` to a binary or list column one slice at a time."""
    ship_package(spark)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_bytes(values):
                yield func(values[row_slice])
        _release_memory()

    return arrow_udf(process_slices, return_type)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and convert its output columns to `schema`."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(columns, arrow_schema).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like `map_partitions`, but apply `func` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, with one batch per group. The caller must bound the group size."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(pa.concat_batches(group.to_batches())), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _release_memory() -> None:
    """Release unused Arrow memory so that Spark's idle workers don't retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
