"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    spark_partition_id,
    transform,
    unhex,
)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def valid_text_bytes() -> Column:
    """Like `text_bytes`, but replace invalid UTF-8, which tokenizers reject, with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def text_digest() -> Column:
    """Return the SHA-256 digest of `text`. Unlike a document id, it is never null or ambiguous."""
    return unhex(sha2(text_bytes(), 256))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def sort_across_partitions(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally, allowing rows with equal keys to span partitions to avoid skew."""
    return df.repartitionByRange(*keys, spark_partition_id()).sortWithinPartitions(
        *keys
    )


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise run in too few tasks."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sum_preceding_partitions(value_col: str, partition_col: str) -> Column:
    """Return the exclusive prefix sum over a summary with one row per sorted partition."""
    preceding_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))
