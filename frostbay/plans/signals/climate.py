"""Room compliance with the temperature and humidity targets for each fruit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, when

from frostbay.domain import (
    HUMIDITY_BAND,
    MAX_GAP_SECONDS,
    READINGS_PER_MINUTE,
    ROOM_KEY_COLUMNS,
    THERMOSTAT_BAND_C,
    OVERTEMP_THRESHOLD_C,
)
from frostbay.functions.clock import day_of, interval_seconds
from frostbay.operators.dedupe import deduplicate_readings
from frostbay.operators.measures import Measure
from frostbay.operators.runs import find_runs
from frostbay.plans.fruits import with_fruit_settings
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import FRUITS, TELEMETRY

MIN_EXCURSION_SECONDS = 300


def get_room_temperatures(readings: DataFrame, fruits: DataFrame) -> DataFrame:
    """Return `t_room` and `setpoint` for each room and timestamp where both are available."""
    deduplicated = deduplicate_readings(readings.where(isnotnull("t_room")), ["t_room"])
    return with_fruit_settings(deduplicated, fruits, "setpoint")


def is_too_warm() -> Column:
    """Return whether a `get_room_temperatures` row exceeds its fruit's over-temperature limit."""
    return col("t_room") > col("setpoint") + OVERTEMP_THRESHOLD_C


def find_excursions(readings: DataFrame, fruits: DataFrame) -> DataFrame:
    """Return one row per contiguous over-temperature excursion lasting at least five minutes."""
    excess_temp = col("t_room") - col("setpoint")
    measures = {
        "peak_t_room": Measure(F.max, col("t_room")),
        "degree_minutes": Measure(F.sum, excess_temp / READINGS_PER_MINUTE),
    }
    temperatures = get_room_temperatures(readings, fruits)
    run_labels = {"warm": when(is_too_warm(), True)}
    return (
        find_runs(
            temperatures,
            ROOM_KEY_COLUMNS,
            "datetime",
            run_labels,
            MAX_GAP_SECONDS,
            measures,
        )
        .where(
            col("end_ts") - col("start_ts") >= interval_seconds(MIN_EXCURSION_SECONDS)
        )
        .drop("series", "label")
    )


def compute_daily_compliance(readings: DataFrame, fruits: DataFrame) -> DataFrame:
    """Compute per room and day the shares of readings too warm, too cold and in the humidity band."""
    t_room = col("t_room")
    setpoint = col("setpoint")
    target_rh = col("target_rh")

    def share_where(condition: Column) -> Column:
        return avg(condition.cast("double"))

    rh_in_band = col("rh_room").between(
        target_rh - HUMIDITY_BAND, target_rh + HUMIDITY_BAND
    )
    return (
        with_fruit_settings(
            readings, fruits, "setpoint", "target_rh", keep_unknown=True
        )
        .groupBy(*ROOM_KEY_COLUMNS, day_of("datetime").alias("date"))
        .agg(
            count("*").alias("readings"),
            share_where(t_room > setpoint + THERMOSTAT_BAND_C).alias("too_warm_share"),
            share_where(t_room < setpoint - THERMOSTAT_BAND_C).alias("too_cold_share"),
            avg(F.abs(t_room - setpoint)).alias("mean_abs_error_c"),
            share_where(rh_in_band).alias("rh_in_band_share"),
        )
    )


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a room stayed above its fruit's temperature limit."""
    return find_excursions(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, FRUITS)
    )


def setpoint_compliance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each room's daily compliance with its fruit's target temperature and humidity."""
    return compute_daily_compliance(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, FRUITS)
    )
