"""Stream telemetry files from a directory whose partitions may be overwritten.

Spark's file source treats the files of an overwritten partition as new, which would double-count
their rows. Each stream therefore keeps a file log of the days in every file and tracks its offset
in the table's change log. When a change removes a logged file, that file's days are *restated*:
reread from the currently active files. The replaced files are not needed and may have expired.

Only an overwrite through one of this library's tables triggers a restatement. Files that are
simply deleted from a landing directory remain counted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from frostbay.functions.clock import is_on_days
from frostbay.sources.changes import WHOLE_TABLE, ChangeLog
from frostbay.sources.compaction import compact_if_fragmented
from frostbay.sources.files import Location, list_files, without_globs
from frostbay.sources.inputs import empty_input, replace_nan_with_null
from frostbay.sources.schemas import SCHEMAS, TELEMETRY
from frostbay.sources.tables import Layout, Table
from frostbay.streaming.runner import read_file_stream, start

_FILE_LOG_SCHEMA = "file string, day date, is_replaced boolean, number long"
_FILE_LOG_LAYOUT = Layout({"month": "trunc(day, 'month')"}, ("file",))


class MicroBatch(NamedTuple):
    """A micro-batch of `readings`. For `restated_days`, they fully replace all earlier readings."""

    number: int
    readings: DataFrame
    restated_days: list[date]


@dataclass(frozen=True)
class TelemetryFileSource:
    """Streaming source for the telemetry files at or below `path`."""

    spark: SparkSession
    path: str
    files_per_delivery: int | None = None

    def no_readings(self) -> DataFrame:
        """Return an empty telemetry DataFrame for deriving output schemas."""
        return empty_input(self.spark, TELEMETRY)

    def start(
        self,
        root: str,
        name: str,
        process_batch: Callable[[MicroBatch], None],
        keep_running: bool,
    ) -> StreamingQuery:
        """Start or resume the stream `name`. A restart may replay the last micro-batch."""
        schema = StructType.fromDDL(_FILE_LOG_SCHEMA)

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            file_log = Table(
                batch_df.sparkSession, f"{root}/_files/{name}", schema, _FILE_LOG_LAYOUT
            )
            days = self._note(batch_df, batch_id, file_log)
            if days:
                batch_df = batch_df.where(~is_on_days("datetime", days)).unionByName(
                    self._reread(days, file_log)
                )
            process_batch(
                MicroBatch(batch_id, replace_nan_with_null(batch_df, TELEMETRY), days)
            )

        stream_df = read_file_stream(
            self.spark, self.path, SCHEMAS[TELEMETRY], self.files_per_delivery
        )
        writer = stream_df.select("*", self._file()).writeStream.foreachBatch(
            handle_batch
        )
        return start(writer, root, name, keep_running)

    def _note(self, batch_df: DataFrame, batch_id: int, file_log: Table) -> list[date]:
        """Log the ingested and newly replaced files, and return the days of the replaced ones.

        The file log's `since` and `until` marks hold the change log offsets a micro-batch consumed.
        A replay starts at the same offset, so it restates every day the first attempt did.
        """
        change_log = ChangeLog(Location.of(file_log.spark, self.path))
        marks = file_log.marks()
        is_replay = marks.get("delivery") == batch_id
        since = (
            marks["since" if is_replay else "until"]
            if marks
            else change_log.last_number()
        )
        pending = change_log.unfinished()
        committed = change_log.since(since)
        partitions = {
            partition for change in committed + pending for partition in change.replaced
        }

        entries_df = batch_df.selectExpr(
            "file", "date(datetime) AS day", "false AS is_replaced"
        )
        if partitions:
            entries_df = entries_df.unionByName(
                self._gone(partitions, file_log).withColumn("is_replaced", lit(True))
            )
        version = file_log.draft_append(
            entries_df.distinct().withColumn("number", expr(f"{batch_id}L"))
        )
        change = file_log.publish(
            version, delivery=batch_id, since=since, until=since + len(committed)
        )
        compact_if_fragmented(file_log, change.added)
        if not partitions:
            return []
        logged_df = file_log.read_folders(_get_file_log_partitions(partitions))
        days_df = (
            logged_df.where(f"is_replaced AND number = {batch_id}")
            .select("day")
            .distinct()
        )
        return sorted(day for (day,) in days_df.collect())

    def _gone(self, partitions: Collection[str], file_log: Table) -> DataFrame:
        """Return the active log entries whose files are missing from the replaced partitions."""
        active_df = _get_active_file_days(
            file_log, _get_file_log_partitions(partitions)
        )
        if WHOLE_TABLE not in partitions:
            active_df = active_df.where(_folder().isin(*partitions))
        existing_df = list_files(file_log.spark, self._existing(partitions)).select(
            self._file("file")
        )
        return active_df.join(existing_df, "file", "left_anti")

    def _reread(self, days: list[date], file_log: Table) -> DataFrame:
        """Reread `days` from ingested files only; the others will arrive in a later micro-batch."""
        months = {_FILE_LOG_LAYOUT.matching(month=day.replace(day=1)) for day in days}
        files_df = _get_active_file_days(file_log, sorted(months)).where(
            col("day").isin(days)
        )
        partitions = [
            unquote(partition)
            for (partition,) in files_df.select(_folder()).distinct().collect()
        ]
        reader = file_log.spark.read.schema(SCHEMAS[TELEMETRY]).option(
            "recursiveFileLookup", True
        )
        paths = map(without_globs, self._existing(partitions))
        readings_df = reader.parquet(*paths).select("*", self._file())
        return readings_df.where(is_on_days("datetime", days)).join(
            files_df, "file", "left_semi"
        )

    def _existing(self, partitions: Collection[str]) -> list[str]:
        """Return the partition paths, skipping any that are missing or nested in another."""
        base_dir = Location.of(self.spark, self.path)
        outermost = []
        for path in sorted(
            f"{base_dir.uri}/{partition}".rstrip("/") + "/" for partition in partitions
        ):
            if (
                not (outermost and path.startswith(outermost[-1]))
                and base_dir.resolve(path).exists()
            ):
                outermost.append(path)
        return outermost

    def _file(self, path_column: str = "_metadata.file_path") -> Column:
        table_name = self.path.rstrip("/").rpartition("/")[2]
        return substring_index(path_column, f"/{table_name}/", -1).alias("file")


def _folder() -> Column:
    return regexp_extract("file", "(.*)/", 1)


def _get_file_log_partitions(source_partitions: Collection[str]) -> list[str]:
    """Map source partitions to monthly file log partitions. Undated ones match every month."""
    matches = [
        re.search(r"\b(?:month|date)=(\d{4}-\d\d)-", partition)
        for partition in source_partitions
    ]
    return sorted(
        {
            _FILE_LOG_LAYOUT.matching(month=f"{match[1]}-01" if match else "*")
            for match in matches
        }
    )


def _get_active_file_days(file_log: Table, months: list[str]) -> DataFrame:
    """Return the (file, day) pairs of ingested files that are not marked as replaced."""
    grouped = file_log.read_folders(months).groupBy("file", "day")
    return grouped.agg(F.max("is_replaced").alias("is_replaced")).where(
        "NOT is_replaced"
    )
