"""Compact the small files that appends leave in a table's partitions.

Like any other write, a compaction is staged beside the table and swapped in, so an interruption
neither loses nor duplicates rows. Writer audit values are preserved.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, struct

from frostbay.operators.reshape import union_all
from frostbay.operators.windows import preceding_window
from frostbay.sources.tables import Table

MAX_FILE_ROWS = 1_000_000
# A partition is fragmented when it exceeds twice its required file count by more than this.
MAX_EXTRA_FILES = 8


class _PartitionStats(NamedTuple):
    folder: str
    files: int
    needed_files: int
    has_oversized_file: bool


def compact(table: Table, max_rows: int = MAX_FILE_ROWS) -> list[str]:
    """Compact partitions into the fewest files of at most `max_rows`; return those rewritten."""
    partitions = _collect_partition_stats(
        table, _count_files(table, [table.layout.pattern]), max_rows
    )
    to_compact = [
        p for p in partitions if p.files > p.needed_files or p.has_oversized_file
    ]
    return _rewrite(table, to_compact, max_rows)


def compact_if_fragmented(
    table: Table, folders: Sequence[str], max_rows: int = MAX_FILE_ROWS
) -> list[str]:
    """Like `compact`, but only for fragmented partitions in `folders`. Call after each append.

    The threshold avoids rewriting a large partition every time it gains a few small files.
    """
    file_counts = {
        folder: n
        for folder, n in _count_files(table, folders).items()
        if n > MAX_EXTRA_FILES + 2
    }
    partitions = _collect_partition_stats(table, file_counts, max_rows)
    fragmented = [
        p for p in partitions if p.files > 2 * p.needed_files + MAX_EXTRA_FILES
    ]
    return _rewrite(table, fragmented, max_rows)


def _count_files(table: Table, folders: Sequence[str]) -> dict[str, int]:
    return Counter(file.rpartition("/")[0] for file in table.files_in(folders))


def _collect_partition_stats(
    table: Table, file_counts: dict[str, int], max_rows: int
) -> list[_PartitionStats]:
    """Collect file statistics per partition. Counting rows reads only the Parquet footers."""
    if max_rows < 1:
        raise ValueError("a file must have room for a row")
    if not file_counts:
        return []
    partition_cols = list(table.layout.partition_by)
    rows_per_file = (
        table.scan(list(file_counts))
        .groupBy(*partition_cols, "_metadata.file_name")
        .count()
    )
    stats_df = rows_per_file.groupBy(*partition_cols).agg(
        F.sum("count").alias("rows"), F.max("count").alias("most")
    )
    stats_by_folder = {
        table.layout.folder(stats): stats for stats in stats_df.collect()
    }
    return [
        _PartitionStats(
            folder,
            file_counts[folder],
            math.ceil(stats.rows / max_rows),
            stats.most > max_rows,
        )
        for folder, stats in sorted(stats_by_folder.items())
    ]


def _rewrite(
    table: Table, partitions: Sequence[_PartitionStats], max_rows: int
) -> list[str]:
    """Rewrite the partitions, shuffling all rows of each output file to the same task.

    A task that receives several files' rows splits its output at `max_rows`.
    """
    if not partitions:
        return []
    small_folders = [p.folder for p in partitions if p.needed_files == 1]
    large_folders = [p.folder for p in partitions if p.needed_files > 1]
    dfs = [
        table.scan(small_folders),
        *(
            [_assign_output_files(table, large_folders, max_rows)]
            if large_folders
            else []
        ),
    ]
    shuffle_keys = [
        *table.layout.partition_by,
        *(["_new_file"] if large_folders else []),
    ]
    writer = replace(
        table, layout=replace(table.layout, shuffled=False, max_file_rows=max_rows)
    )
    writer.publish(
        writer.draft_merge(
            union_all(dfs).repartition(*shuffle_keys), small_folders + large_folders
        )
    )
    return sorted(small_folders + large_folders)


def _assign_output_files(
    table: Table, folders: Sequence[str], max_rows: int
) -> DataFrame:
    """Assign each row a `_new_file` index in cluster order, without a full partition sort.

    A run is the rows of one cluster in one source file. Run offsets come from a cumulative sum
    of run lengths, so only those lengths are sorted across the partition.
    """
    partition_cols = list(table.layout.partition_by)
    order_cols = [*table.layout.cluster_by[:-1], "_old_file"]
    df = table.scan(folders).withColumn("_old_file", col("_metadata.file_name"))
    df = df.withColumn("_run", struct(*partition_cols, *order_cols))
    run_offset = coalesce(
        F.sum("count").over(preceding_window(partition_cols, "_run")), lit(0)
    )
    offsets_df = (
        df.groupBy(*partition_cols, "_run")
        .count()
        .select("_run", run_offset.alias("_start"))
    )
    run_window = Window.partitionBy("_run").orderBy(
        *table.layout.cluster_by[-1:], "_old_file"
    )
    indexed_df = df.join(offsets_df, "_run").withColumn(
        "_place", row_number().over(run_window) - 1
    )
    return indexed_df.withColumn("_new_file", expr(f"(_start + _place) DIV {max_rows}"))
