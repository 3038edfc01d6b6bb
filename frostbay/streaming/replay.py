"""Inbox and backfill for streams that need their micro-batches in event-time order.

Each micro-batch is a directory moved into `<root>/inbox/<table>/` as a unit, so rows with the same
timestamp are never split. A new stream backfills the historical table through the same inbox. If
that table is partitioned by day or month, a micro-batch only links to partitions, which are read
in place. Otherwise the files are unordered, so their rows are first copied into time ranges.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from frostbay.sources.files import Location, to_parquet_bytes
from frostbay.sources.inputs import (
    DatePartitions,
    list_date_partitions,
    read_raw,
    table_path,
    replace_nan_with_null,
)
from frostbay.sources.schemas import SCHEMAS
from frostbay.sources.tables import Layout, Table, require_consistent_path
from frostbay.streaming.runner import StreamSource, read_file_stream

# By default, each micro-batch covers a time range holding roughly this much source data.
MICRO_BATCH_BYTES = 64 << 30

_LINK_COLUMN = "linked_folder"


def catch_up(
    spark: SparkSession,
    data_dir: str,
    name: str,
    time_column: str,
    root: str,
    num_batches: int | None,
    start_stream: Callable[[StreamSource], StreamingQuery],
    columns: Sequence[str] = ("*",),
) -> None:
    """Run a stream until it has consumed the unmodified rows of table `name` and its inbox.

    Each date partition is ingested once and must be complete by then; later runs add partitions
    with later dates. A table without date partitions is split on `time_column` only once, copying
    just the `columns` the stream needs. Later runs also process the micro-batches still pending
    after a stop, and any that producers have since added to the inbox.
    """
    root_dir = Location.of(spark, root)
    source_path = require_consistent_path(spark, table_path(data_dir, name))
    backlog = root_dir / "backlog" / name
    inbox = root_dir / "inbox" / name
    if num_batches is None:
        size_bytes = Location.of(spark, source_path).size_in_bytes()
        num_batches = max(2, math.ceil(size_bytes / MICRO_BATCH_BYTES))
    if num_batches < 1:
        raise ValueError("catching up takes at least one delivery")

    inbox.make_folder()
    if partitions := list_date_partitions(spark, source_path):
        pending = _link_new_partitions(partitions, num_batches, backlog, inbox)
        source = _build_linked_source(spark, inbox, name)
    else:
        if not backlog.exists():
            _write_micro_batches(
                read_raw(spark, data_dir, name).select(*columns),
                time_column,
                num_batches,
                backlog.uri,
            )
        pending = (backlog / folder for folder in backlog.find("delivery=*"))
        stream_df = read_file_stream(spark, inbox.uri, SCHEMAS[name])
        source = StreamSource(
            stream_df, lambda batch_df: replace_nan_with_null(batch_df, name)
        )
    query = start_stream(source)
    try:
        query.processAllAvailable()
        for batch_dir in pending:
            batch_dir.move_to(inbox / batch_dir.name)
            query.processAllAvailable()
    finally:
        query.stop()


def _link_new_partitions(
    partitions: DatePartitions, num_batches: int, backlog: Location, inbox: Location
) -> Iterator[Location]:
    """Yield micro-batches for partitions after the last one linked, named by their latest date."""
    last_linked = max(inbox.find("through=*"), default="")
    starts = [
        start
        for start in sorted(partitions.by_start)
        if f"through={start}" > last_linked
    ]
    chunk_size = math.ceil(len(partitions.by_start) / num_batches)
    for chunk in (
        starts[offset : offset + chunk_size]
        for offset in range(0, len(starts), chunk_size)
    ):
        links = pa.table(
            {
                _LINK_COLUMN: [
                    path for start in chunk for path in partitions.by_start[start]
                ]
            }
        )
        batch_dir = backlog / uuid.uuid4().hex / f"through={chunk[-1]}"
        (batch_dir / "links.parquet").create(to_parquet_bytes(links))
        yield batch_dir


def _build_linked_source(
    spark: SparkSession, inbox: Location, name: str
) -> StreamSource:
    def resolve_links(batch_df: DataFrame) -> DataFrame:
        paths = [path for (path,) in batch_df.select(_LINK_COLUMN).dropna().collect()]
        reader = batch_df.sparkSession.read.schema(batch_df.schema)
        linked_df = reader.parquet(*paths, recursiveFileLookup=True)
        return replace_nan_with_null(
            batch_df.where(isnull(_LINK_COLUMN)).unionByName(linked_df), name
        )

    schema = StructType(list(SCHEMAS[name])).add(_LINK_COLUMN, "string")
    return StreamSource(read_file_stream(spark, inbox.uri, schema), resolve_links)


def _write_micro_batches(
    df: DataFrame, time_column: str, num_batches: int, path: str
) -> None:
    quantiles = [index / num_batches for index in range(num_batches)]
    starts = (
        df.agg(percentile_approx(time_column, quantiles, 100 * num_batches)).first()[0]
        or []
    )
    batch_id_sql = " + ".join(
        [
            "0",
            *[f"int({time_column} >= TIMESTAMP_NTZ '{start}')" for start in starts[1:]],
        ]
    )
    layout = Layout({"delivery": f"lpad({batch_id_sql}, 6, '0')"}, shuffled=False)
    Table(df.sparkSession, path, df.schema, layout).replace(df)
