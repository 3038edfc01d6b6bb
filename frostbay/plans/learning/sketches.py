"""Approximate fleet-wide statistics using bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from frostbay.functions.clock import month_of
from frostbay.functions.values import build_struct
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import EVENTS, TELEMETRY

MAIN_SENSORS = ("t_room", "t_pulp", "rh_room", "co2_ppm", "w_compressor_kw")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_RANK_ACCURACY = 2000

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six sigma.
_REGISTER_BITS = 14


def estimate_sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles and exact count, min and max per fruit, month and main sensor."""
    probabilities = list(QUANTILES.values())
    agg_exprs = [
        build_struct(
            sensor=lit(name),
            value_count=count(name),
            min_value=F.min(name),
            max_value=F.max(name),
            quantiles=percentile_approx(name, probabilities, _RANK_ACCURACY),
        )
        for name in MAIN_SENSORS
    ]
    return (
        readings.groupBy("fruit_type", month_of("datetime").alias("month"))
        .agg(array(*agg_exprs).alias("sensors"))
        .select("fruit_type", "month", inline("sensors"))
        .where("value_count > 0")
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_active_counts(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct batches and plants per fruit and period.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall totals.
    """
    hashed_keys = {
        "batches": xxhash64("plant_id", "batch_id"),
        "plants": xxhash64("plant_id"),
    }
    monthly_sketches = events.groupBy(
        "fruit_type", month_of("event_ts").alias("month")
    ).agg(
        count("*").alias("event_count"),
        *[
            hll_sketch_agg(key, _REGISTER_BITS).alias(name)
            for name, key in hashed_keys.items()
        ],
    )
    month = col("month").cast("string")
    periods = array(month.substr(1, 7), month.substr(1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("fruit_type", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in hashed_keys
            ],
        )
    )


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly percentiles of the main sensors per fruit, over all plants."""
    return estimate_sensor_quantiles(read_input(spark, data_dir, TELEMETRY))


def active_batches_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batches and plants with stock movements per fruit by month, year and overall."""
    return estimate_active_counts(read_input(spark, data_dir, EVENTS))
