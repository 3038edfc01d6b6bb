"""Balanced shards that support data skipping on multiple metadata columns.

Each column is binned into quantile cells, the rows are sorted along a Hilbert curve through those
cells, and the sorted sequence is split into shards. `rows/shard=S/run=R/` holds a contiguous range
of the curve, and `bounds/` holds the min/max of every dimension for each partition directory.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from frostbay.llm.hilbert import hilbert_index
from frostbay.llm.relations import (
    sort_across_partitions,
    sum_preceding_partitions,
    text_bytes,
)
from frostbay.llm.scratch import ScratchSpace, scratch_folder
from frostbay.llm.tasks import ship_package, sliced_udf

_PLACEMENT_COLUMNS = ("shard", "run", "slot", "curve")
_PADDING_BYTES = 2048


def write_shards(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
) -> None:
    """Write all rows to a new directory `path`, in shards whose row counts differ by at most one.

    Adds `shard`, `slot` (consecutive from 0 within each shard), `curve` (the Hilbert index) and
    `run`, replacing any columns with these names. Dimensions may be of any orderable type, with
    nulls in the lowest cell. Rows within a cell are ordered by `doc_id`. Shard boundaries can fall
    between any two rows, so skewed values or duplicate rows cannot unbalance the shards. If there
    are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be at least one shard, and 1 to 63 bits over all dimensions"
        )
    documents = documents.drop(*_PLACEMENT_COLUMNS)
    with scratch_folder(documents.sparkSession) as scratch:
        curve_index = _compute_curve_index(documents, dimensions, bits, scratch)
        padded = _add_padding_rows(documents, curve_index)
        is_data_row = isnotnull("row").cast("int")
        ranked, n_rows = _rank_by_cumulative_weight(
            padded, ["curve", "doc_id"], is_data_row, scratch
        )
        # Shard s begins at rank ceil(s * n_rows / n_shards).
        shard = f"rank * {n_shards} DIV {max(n_rows, 1)}"
        slot = f"rank - (({shard}) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
        sharded = ranked.selectExpr(
            "row.*", "curve", f"{slot} slot", f"int({shard}) shard", "run"
        )
        writer = sharded.sortWithinPartitions("shard", "run", "slot").write
        writer.partitionBy("shard", "run").parquet(f"{path}/rows", compression="zstd")
    _write_bounds(documents.sparkSession, path, sharded.schema, dimensions)


def read_shards(
    spark: SparkSession,
    path: str,
    ranges: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Read rows whose dimensions are within the inclusive `ranges`, pruning partitions by min/max."""
    bounds = spark.read.parquet(f"{path}/bounds")
    reader = spark.read.schema(bounds.schema["row_type"].dataType)
    if not ranges:
        return reader.parquet(f"{path}/rows")
    predicate = lit(True)
    for name, (low, high) in ranges.items():
        bounds = bounds.where((col("high")[name] >= low) & (col("low")[name] <= high))
        predicate &= col(name).between(low, high)
    # Small enough to collect: one directory per partition of the write job, plus one per shard.
    partition_paths = [
        f"{path}/rows/shard={row.shard}/run={row.run}" for row in bounds.collect()
    ]
    if not partition_paths:
        return bounds.select("row_type.*")
    return (
        reader.option("basePath", f"{path}/rows")
        .parquet(*partition_paths)
        .where(predicate)
    )


def _compute_curve_index(
    df: DataFrame, dimensions: Sequence[str], bits: int, scratch: ScratchSpace
) -> Column:
    def encode_cells(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(len(cells), -1), bits)
        )

    cells = [
        _find_cell(col(name), _compute_cell_boundaries(df, name, bits, scratch))
        for name in dimensions
    ]
    return sliced_udf(df.sparkSession, encode_cells, "long")(array(*cells))


def _compute_cell_boundaries(
    df: DataFrame, column: str, bits: int, scratch: ScratchSpace
) -> list[tuple[int, object]]:
    """Return each non-empty cell and its minimum value. Values are binned by midpoint rank."""
    counts = df.groupBy(col(column).alias("value")).count().where("value IS NOT NULL")
    ranked, n_rows = _rank_by_cumulative_weight(
        counts, ["value"], col("count"), scratch
    )
    cell = expr(f"(rank + weight DIV 2) * {1 << bits} DIV {max(n_rows, 1)}")
    return sorted(map(tuple, ranked.groupBy(cell).agg(F.min("value")).collect()))


def _find_cell(value: Column, boundaries: Sequence[tuple[int, object]]) -> Column:
    """Find the cell for `value` using a binary search built from nested `when` expressions."""
    if len(boundaries) <= 1:
        return lit(boundaries[0][0] if boundaries else 0)
    middle = len(boundaries) // 2
    upper = when(
        value >= lit(boundaries[middle][1]), _find_cell(value, boundaries[middle:])
    )
    return upper.otherwise(_find_cell(value, boundaries[:middle]))


def _add_padding_rows(documents: DataFrame, curve_index: Column) -> DataFrame:
    """Pair each `row` with its curve index and add a null row per `_PADDING_BYTES` of its text.

    Range partitioning balances row counts, but long texts may cluster on the curve. The padding
    rows make the partitions roughly equal in bytes.
    """
    size = length(text_bytes()) if "text" in documents.columns else lit(0)
    indexed = documents.select(
        curve_index.alias("curve"),
        "doc_id",
        struct("*").alias("row"),
        size.alias("size"),
    )
    exploded = indexed.withColumn(
        "copy", expr(f"explode(sequence(0, size DIV {_PADDING_BYTES}))")
    )
    return exploded.selectExpr("curve", "doc_id", "if(copy = 0, row, NULL) AS row")


def _rank_by_cumulative_weight(
    df: DataFrame, keys: Sequence[str], weight: Column, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return positive-weight rows with `rank` (the sum of preceding weights), and the total weight.

    Prefix sums are local to each sorted partition (`run`). Only their totals go to a single task.
    """
    ship_package(df.sparkSession)
    prefix_sum_udf = arrow_udf(_exclusive_prefix_sums, "long").asNondeterministic()
    locally_ranked = sort_across_partitions(
        df.withColumn("weight", weight), *keys
    ).withColumns({"run": spark_partition_id(), "rank": prefix_sum_udf("weight")})
    runs = scratch.store(locally_ranked.where("weight > 0")).rows
    totals = runs.groupBy("run").agg(F.sum("weight").alias("total"))
    offsets = scratch.store(
        totals.withColumn("start", sum_preceding_partitions("total", "run"))
    ).rows
    ranked = runs.join(broadcast(offsets), "run").withColumn(
        "rank", expr("start + rank")
    )
    return ranked, offsets.agg(F.sum("total")).first()[0] or 0


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total = 0
    for weights in batches:
        sums = np.cumsum(np.append(total, weights.to_numpy()), dtype=np.int64)
        total = sums[-1]
        yield pa.array(sums[:-1])


def _write_bounds(
    spark: SparkSession, path: str, schema: StructType, dimensions: Sequence[str]
) -> None:
    """Write the row count and min/max statistics for each partition.

    The `row_type` column is always null. Its type preserves the schema even if there are no rows.
    """
    low, high = (
        struct(*[agg_func(name).alias(name) for name in dimensions])
        for agg_func in (F.min, F.max)
    )
    bounds = (
        spark.read.schema(schema)
        .parquet(f"{path}/rows")
        .groupBy("shard", "run")
        .agg(count("*").alias("n_rows"), low.alias("low"), high.alias("high"))
    )
    bounds.withColumn("row_type", lit(None).cast(schema)).write.parquet(
        f"{path}/bounds"
    )
