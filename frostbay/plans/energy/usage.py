"""Compressor on-cycles and energy usage based on the actual intervals between readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from frostbay.domain import MAX_GAP_SECONDS, READING_INTERVAL_SECONDS, ROOM_KEY_COLUMNS
from frostbay.functions.clock import seconds_between
from frostbay.functions.refrigeration import reading_kwh
from frostbay.functions.values import sum_or_zero
from frostbay.operators.dedupe import deduplicate_readings
from frostbay.operators.measures import Measure
from frostbay.operators.neighbours import with_next_within, with_lags
from frostbay.operators.runs import find_runs
from frostbay.operators.scans import BLOCK
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import TELEMETRY


def find_cooling_cycles(readings: DataFrame) -> DataFrame:
    """Return one row per cooling cycle, with its duration, energy and preceding idle time."""
    deduped_df = deduplicate_readings(readings, ["cooling_call", "w_compressor_kw"])
    labels = {"cooling": when(col("cooling_call") == 1, True)}
    measures = {"energy_kwh": Measure(F.sum, reading_kwh("w_compressor_kw"))}
    cycles_df = find_runs(
        deduped_df, ROOM_KEY_COLUMNS, "datetime", labels, MAX_GAP_SECONDS, measures
    )
    return with_lags(cycles_df, ROOM_KEY_COLUMNS, "start_ts", "end_ts").select(
        *ROOM_KEY_COLUMNS,
        "start_ts",
        "end_ts",
        "instants",
        (seconds_between("start_ts", "end_ts") + READING_INTERVAL_SECONDS).alias(
            "on_seconds"
        ),
        "energy_kwh",
        (seconds_between("end_ts_lag1", "start_ts") - READING_INTERVAL_SECONDS).alias(
            "rest_seconds"
        ),
    )


def compute_gap_aware_energy(readings: DataFrame) -> DataFrame:
    """Compute nominal (ten seconds per row), measured and extrapolated energy per room and day.

    Each power value applies until the next one. The last value before a gap counts for ten seconds.
    """
    power_df = (
        readings.groupBy(*ROOM_KEY_COLUMNS, "datetime")
        .agg(
            F.max("w_compressor_kw").alias("power"),
            F.sum("w_compressor_kw").alias("power_sum"),
        )
        .withColumn("metered", isnotnull("power"))
    )
    series_keys = [*ROOM_KEY_COLUMNS, "metered"]
    intervals_df = with_next_within(
        power_df, series_keys, "datetime", ["datetime"], MAX_GAP_SECONDS
    )
    duration = coalesce(
        seconds_between("datetime", "next_datetime"), lit(READING_INTERVAL_SECONDS)
    )
    return (
        intervals_df.withColumn("seconds", when(col("metered"), duration))
        .groupBy(*ROOM_KEY_COLUMNS, col(BLOCK).alias("date"))
        .agg(
            reading_kwh(F.sum("power_sum")).alias("nominal_kwh"),
            sum_or_zero("seconds").alias("covered_seconds"),
            (F.sum(col("power") * col("seconds")) / 3600).alias("measured_kwh"),
        )
        .withColumn(
            "full_day_kwh", try_divide(col("measured_kwh") * 86_400, "covered_seconds")
        )
    )


def compressor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment telemetry into compressor on-cycles to help detect short cycling."""
    return find_cooling_cycles(read_input(spark, data_dir, TELEMETRY))


def energy_daily_gap_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily compressor energy without assuming 360 readings an hour."""
    return compute_gap_aware_energy(read_input(spark, data_dir, TELEMETRY))
