"""Quality checks across the raw tables: missing values, allowed values and key uniqueness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from frostbay.domain import EVENT_TYPES, GRADES, ROOM_KEY_COLUMNS
from frostbay.functions.clock import month_of
from frostbay.functions.values import build_struct
from frostbay.operators.reshape import explode_structs, union_all
from frostbay.sources.inputs import read_input, read_raw
from frostbay.sources.schemas import (
    BATCHES,
    EVENTS,
    FRUITS,
    RESPIRATION,
    SENSORS,
    TELEMETRY,
    WEATHER,
    WEATHER_VALUES,
)

PROFILED_COLUMNS = {TELEMETRY: SENSORS, WEATHER: WEATHER_VALUES}

ALLOWED_VALUES = {"event_type": EVENT_TYPES, "quality_grade": GRADES}
TABLES_WITH_FRUIT = (TELEMETRY, EVENTS, BATCHES)

UNIQUE_KEYS = {
    TELEMETRY: (*ROOM_KEY_COLUMNS, "datetime"),
    BATCHES: (*ROOM_KEY_COLUMNS, "batch_id"),
    WEATHER: ("plant_id", "datetime"),
}


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and NaNs per table, column, plant and month. Inputs must preserve raw NaNs."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        counts_sql = ", ".join(
            f"struct('{column}' AS column_name, count(*) - count({column}) AS null_count, "
            f"count_if(isnan({column})) AS nan_count)"
            for column in PROFILED_COLUMNS[table_name]
        )
        return (
            df.groupBy("plant_id", month_of("datetime").alias("month"))
            .agg(count("*").alias("row_count"), expr(f"array({counts_sql}) AS counts"))
            .selectExpr(f"'{table_name}' AS raw_table", "*", "inline(counts)")
        )

    return union_all(
        [profile_table(table_name, df) for table_name, df in tables.items()]
    ).selectExpr(
        "raw_table",
        "column_name",
        "plant_id",
        "month",
        "row_count",
        "null_count",
        "nan_count",
        "(null_count + nan_count) / row_count AS missing_share",
    )


def find_disallowed_values(
    tables: Mapping[str, DataFrame], fruits: DataFrame, respiration: DataFrame
) -> DataFrame:
    """Return values missing from an allowed list or lookup table, per table, rule and plant.

    Each table is scanned once and pre-aggregated by its low-cardinality checked columns.
    """
    lookups = {
        "fruit_config": fruits.select("fruit_type"),
        "respiration": respiration.select("fruit"),
    }

    def get_candidate_violations(table_name: str, df: DataFrame) -> DataFrame:
        enum_columns = [column for column in ALLOWED_VALUES if column in df.columns]
        candidates = [
            when(
                ~col(column).isin(*ALLOWED_VALUES[column]).eqNullSafe(True),
                build_struct(rule_name=lit(column), bad_value=column),
            )
            for column in enum_columns
        ] + [
            build_struct(rule_name=lit(rule), bad_value="fruit_type")
            for rule in lookups
        ]
        counts = df.groupBy(*ROOM_KEY_COLUMNS, *enum_columns).count()
        return explode_structs(
            counts, [f"'{table_name}' AS raw_table", "plant_id", "count"], candidates
        )

    valid_values = union_all(
        [
            lookup_df.toDF("bad_value").withColumn("rule_name", lit(rule))
            for rule, lookup_df in lookups.items()
        ]
    )
    return (
        union_all(
            [
                get_candidate_violations(table_name, df)
                for table_name, df in tables.items()
            ]
        )
        .join(valid_values, ["rule_name", "bad_value"], "left_anti")
        .groupBy("raw_table", "rule_name", "plant_id", "bad_value")
        .agg(F.sum("count").alias("row_count"))
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate key, with its number of distinct rows as `versions`."""

    def find_table_duplicates(table_name: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(*UNIQUE_KEYS[table_name])
            .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
            .where("row_count > 1")
            .withColumn("raw_table", lit(table_name))
        )

    return union_all(
        [find_table_duplicates(name, tables[name]) for name in UNIQUE_KEYS]
    ).selectExpr(
        "raw_table",
        *ROOM_KEY_COLUMNS,
        "datetime",
        "batch_id",
        "row_count",
        "versions",
        "versions > 1 AS is_conflict",
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of every sensor and weather column, per plant and month."""
    return count_missing_values(
        {name: read_raw(spark, data_dir, name) for name in PROFILED_COLUMNS}
    )


def allowed_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types, grades and fruits that are not in the allowed lists or lookup tables."""
    return find_disallowed_values(
        {name: read_raw(spark, data_dir, name) for name in TABLES_WITH_FRUIT},
        read_raw(spark, data_dir, FRUITS),
        read_raw(spark, data_dir, RESPIRATION),
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables, distinguishing exact duplicates from conflicts."""
    return find_duplicate_keys(
        {name: read_input(spark, data_dir, name) for name in UNIQUE_KEYS}
    )
