"""Models that transform batch lifecycle records into the batch quality mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, try_divide

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import (
    day_of,
    is_in_time_ranges,
    month_of,
    whole_units_between,
)
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import BATCHES
from frostbay.sources.tables import store
from frostbay.workspace import output_folder

QUALITY_KEY = (*ROOM_KEY_COLUMNS, "quality_grade", "month")


def build_batch_summary(batches: DataFrame) -> DataFrame:
    """Compute residence hours, truncated to whole minutes, and weight change per closed batch.

    Only dispatches reduce a batch's remaining mass, so its "weight loss" is the mass shipped
    before any end-of-day clearance, not moisture lost to evaporation.
    """
    weight_loss = col("mass_kg_initial") - col("mass_kg_remaining")
    return batches.where(is_closed()).select(
        *ROOM_KEY_COLUMNS,
        "quality_grade",
        day_of("arrival_ts").alias("arrival_date"),
        (whole_units_between("arrival_ts", "final_dispatch_ts", 60) / 60).alias(
            "residence_hours"
        ),
        "mass_kg_initial",
        weight_loss.alias("weight_loss_kg"),
        (try_divide(weight_loss, "mass_kg_initial") * 100).alias("weight_loss_pct"),
        "tunnel_exit_temp_c",
    )


def is_closed() -> Column:
    """Return whether a batch row is closed, meaning it has a final dispatch timestamp."""
    return isnotnull("final_dispatch_ts")


def build_batch_quality(summary: DataFrame) -> DataFrame:
    """Aggregate `build_batch_summary` rows into the mart by room, grade and arrival month."""
    return (
        summary.withColumn("month", month_of("arrival_date"))
        .groupBy(*QUALITY_KEY)
        .agg(
            count("*").alias("batch_count"),
            F.sum("mass_kg_initial").alias("total_mass_kg"),
            avg("weight_loss_pct").alias("avg_weight_loss_pct"),
            avg("residence_hours").alias("avg_residence_hours"),
            avg("tunnel_exit_temp_c").alias("avg_tunnel_exit_temp_c"),
        )
    )


def build_quality_mart_from_raw(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Build the mart from raw batches without writing it. `year` filters the scan by arrival year."""
    batches = read_input(spark, data_dir, BATCHES)
    if year is not None:
        batches = batches.where(
            is_in_time_ranges("arrival_ts", [(date(year, 1, 1), date(year + 1, 1, 1))])
        )
    return build_batch_quality(build_batch_summary(batches))


def int_batch_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the residence time and weight change of every closed batch."""
    summary = build_batch_summary(read_input(spark, data_dir, BATCHES))
    return store(summary, f"{output_folder(spark, out_dir)}/int_batch_summary")


def mart_batch_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quality mart: monthly count, mass and residence time per room and grade."""
    mart = build_quality_mart_from_raw(spark, data_dir)
    return store(mart, f"{output_folder(spark, out_dir)}/mart_batch_quality")
