"""Quality gate that raw data must pass before it is published."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from frostbay.operators.reshape import union_all
from frostbay.plans.quality import books, readings, tables
from frostbay.sources.inputs import read_input, read_raw
from frostbay.sources.schemas import RAW_TABLES, STATES, TELEMETRY
from frostbay.sources.tables import store
from frostbay.workspace import output_folder, run_concurrently


def _find_out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.find_range_violations(read_input(spark, data_dir, TELEMETRY))


def _find_incomplete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.telemetry_hour_completeness(spark, data_dir).where(
        "NOT is_complete"
    )


def _find_unbalanced_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.ledger_mass_balance(spark, data_dir).where("NOT is_balanced")


# Check name -> function that returns its failing rows.
QUALITY_CHECKS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "telemetry_range_check": _find_out_of_range_readings,
    "telemetry_hour_completeness": _find_incomplete_hours,
    "allowed_values_check": tables.allowed_values_check,
    "duplicate_key_check": tables.duplicate_key_check,
    "batch_time_order_check": books.batch_time_order_check,
    "ledger_mass_balance": _find_unbalanced_rooms,
}


def warehouse_test_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all quality checks, write their failing rows, and report results per check and plant.

    When run from the command line, exits with status 1 unless every check `passed`.
    """
    output_root = output_folder(spark, out_dir)

    def run_check(name: str) -> DataFrame:
        failing_rows = store(
            QUALITY_CHECKS[name](spark, data_dir), f"{output_root}/test_failures/{name}"
        )
        return failing_rows.selectExpr(
            f"'{name}' AS test_name", "plant_id", "true AS failed"
        )

    failures = run_concurrently(
        spark, *[partial(run_check, name) for name in QUALITY_CHECKS]
    )
    plants = union_all(
        read_raw(spark, data_dir, name).select("plant_id")
        for name in (*RAW_TABLES, STATES)
    )
    plant_check_pairs = plants.distinct().withColumn(
        "test_name", explode(lit(list(QUALITY_CHECKS)))
    )
    return (
        union_all([*failures, plant_check_pairs])
        .groupBy("test_name", "plant_id")
        .agg(count("failed").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )
