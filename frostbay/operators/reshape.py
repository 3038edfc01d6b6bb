"""Reshaping helpers for deriving columns, exploding structs and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr


def with_sql_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def explode_structs(
    df: DataFrame, keep_exprs: Sequence[str], structs: Iterable[Column | str]
) -> DataFrame:
    """Return one row per non-null struct, with `keep_exprs` followed by the struct's fields.

    Unlike a union it reads `df` once, and unlike `unpivot` it preserves the partitioning.
    """
    struct_cols = [
        expr(struct) if isinstance(struct, str) else struct for struct in structs
    ]
    exploded_df = df.withColumn("_record", explode(array(*struct_cols)))
    return exploded_df.where("_record IS NOT NULL").selectExpr(*keep_exprs, "_record.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
