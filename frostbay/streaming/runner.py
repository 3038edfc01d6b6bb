"""Helpers for reading input tables as file streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from frostbay.sources.tables import Table
from frostbay.workspace import run_concurrently


class StreamSource(NamedTuple):
    """A file stream and a function that resolves each micro-batch to its data rows."""

    files: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files at or below `path` as a stream, processing each file once."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark ignores files a week older than the newest, which can skip late arrivals.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, root: str, name: str, keep_running: bool
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under `root`.

    The query stops after processing the available files unless `keep_running` is set.
    """
    writer = writer.option("checkpointLocation", f"{root}/_progress/{name}")
    return (writer if keep_running else writer.trigger(availableNow=True)).start()


def start_stateful(
    source: StreamSource,
    root: str,
    name: str,
    update_state: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]],
    keep_running: bool,
) -> StreamingQuery:
    """Start a stateful stream that writes each micro-batch to the table `name` exactly once.

    `update_state` takes a micro-batch and the previous state (initially None) and returns the rows
    to append and the new state. Both are stored under the batch ID, so a replayed micro-batch
    reads the same state and overwrites its own output.

    `applyInPandasWithState` would send all of a room's rows in a micro-batch to one Python worker.
    Keeping the state in a table lets `update_state` be a distributed batch operator.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = read_previous_state(
            batch_df.sparkSession, root, name, batch_id
        )
        output_df, state_df = update_state(source.rows_of(batch_df), previous_state_df)
        write_micro_batch(root, batch_id, {name: output_df, f"{name}_state": state_df})

    return start(
        source.files.writeStream.foreachBatch(process_batch), root, name, keep_running
    )


def read_previous_state(
    spark: SparkSession, root: str, name: str, batch_id: int
) -> DataFrame | None:
    """Read `<name>_state` as of the previous micro-batch, or return None for the first one."""
    return (
        spark.read.parquet(f"{root}/{name}_state/delivery={batch_id - 1}")
        if batch_id
        else None
    )


def write_micro_batch(
    root: str, batch_id: int, tables: Mapping[str, DataFrame]
) -> None:
    """Write a micro-batch's partition of each table, overwriting any earlier attempt."""
    writes = [
        (Table(df.sparkSession, f"{root}/{name}/delivery={batch_id}", df.schema), df)
        for name, df in tables.items()
    ]
    run_concurrently(
        writes[0][0].spark,
        *[partial(partition.replace, df) for partition, df in writes],
    )


def read_output(
    spark: SparkSession, root: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the rows a stream has written to the table `name` so far."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return Table(spark, f"{root}/{name}", parsed_schema).read()
