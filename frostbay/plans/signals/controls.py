"""Replay room controller logic over recorded telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from frostbay.domain import (
    HUMIDITY_BAND,
    READING_INTERVAL_SECONDS,
    ROOM_KEY_COLUMNS,
    THERMOSTAT_BAND_C,
)
from frostbay.functions.clock import seconds_between
from frostbay.functions.values import clamp
from frostbay.operators.dedupe import deduplicate_readings
from frostbay.operators.neighbours import with_previous_within
from frostbay.operators.recurrence import Blend, blend
from frostbay.operators.scans import with_hysteresis_state
from frostbay.plans.fruits import with_fruit_settings
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import FRUITS, TELEMETRY

# The humidifier's deadband is halved during cooling. The humidifier switches on once humidity
# falls a third of the deadband below the target.
COOLING_BAND_SHARE = 0.5
DRY_BAND_SHARE = 0.33

# Output column -> (input column, time constant in seconds).
SENSOR_LAGS = {"t_room_lagged": ("t_room", 90), "rh_room_lagged": ("rh_room", 300)}
ACTUATOR_RAMPS = {
    "cooling_frac": ("cooling_call", 120),
    "humidifier_frac": ("humidifier_call", 180),
}


def replay_thermostat(readings: DataFrame, fruits: DataFrame) -> DataFrame:
    """Return the replayed and recorded cooling calls for each room and timestamp."""
    columns = ["t_room", "cooling_call"]
    with_setpoint = with_fruit_settings(
        deduplicate_readings(readings, columns), fruits, "setpoint"
    )
    t_room = col("t_room")
    setpoint = col("setpoint")
    return _replay_controller(
        with_setpoint,
        columns,
        on=t_room > setpoint + THERMOSTAT_BAND_C,
        off=t_room < setpoint - THERMOSTAT_BAND_C,
    )


def replay_humidistat(readings: DataFrame, fruits: DataFrame) -> DataFrame:
    """Return the replayed and recorded humidifier calls for each room and timestamp."""
    deduplicated = deduplicate_readings(
        readings, ["rh_room", "cooling_call", "humidifier_call"]
    )
    cooling_band = when(col("cooling_call") == 1, HUMIDITY_BAND * COOLING_BAND_SHARE)
    deduplicated = deduplicated.withColumn(
        "band", cooling_band.otherwise(HUMIDITY_BAND)
    )
    humidity = col("rh_room")
    target_rh = col("target_rh")
    band = col("band")
    return _replay_controller(
        with_fruit_settings(deduplicated, fruits, "target_rh"),
        ["rh_room", "band", "humidifier_call"],
        on=humidity < target_rh - band * DRY_BAND_SHARE,
        off=humidity > target_rh + band,
    )


def apply_lag_filters(readings: DataFrame) -> DataFrame:
    """Compute lagged sensor values and ramped cooler and humidifier outputs per room and timestamp.

    Sensor filters start at their first value and actuator filters ramp up from zero. After a gap
    longer than a filter's time constant, its output equals its input.
    """
    filters = {**SENSOR_LAGS, **ACTUATOR_RAMPS}
    deduplicated = deduplicate_readings(
        readings, [input_column for input_column, _ in filters.values()]
    )
    max_tau = max(tau for _, tau in filters.values())
    time_steps = with_previous_within(
        deduplicated, ROOM_KEY_COLUMNS, "datetime", ["datetime"], max_tau
    )
    time_steps = time_steps.withColumn(
        "dt", seconds_between("previous_datetime", "datetime")
    )

    def build_first_order_filter(name: str, input_column: str, tau: int) -> Blend:
        initial_value = (
            col(input_column) * (READING_INTERVAL_SECONDS / tau)
            if name in ACTUATOR_RAMPS
            else None
        )
        return Blend(
            col(input_column), least(col("dt") / tau, lit(1.0)), first=initial_value
        )

    filter_specs = {
        name: build_first_order_filter(name, *params)
        for name, params in filters.items()
    }
    return blend(time_steps, ROOM_KEY_COLUMNS, "datetime", filter_specs).withColumns(
        {name: clamp(col(name), 0.0, 1.0) for name in ACTUATOR_RAMPS}
    )


def cooling_deadband_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the thermostat's on/off rule and flag where the recorded cooling call differs."""
    return replay_thermostat(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, FRUITS)
    )


def humidifier_deadband_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the humidifier's on/off rule and flag where the recorded call differs."""
    return replay_humidistat(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, FRUITS)
    )


def sensor_lag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply first-order lag filters to each room's temperature, humidity and control calls."""
    return apply_lag_filters(read_input(spark, data_dir, TELEMETRY))


def _replay_controller(
    readings: DataFrame, columns: list[str], on: Column, off: Column
) -> DataFrame:
    """Replay a hysteresis controller. Outputs `columns`, which must end with the recorded call."""
    *input_columns, call_column = columns
    return with_hysteresis_state(
        readings, ROOM_KEY_COLUMNS, "datetime", "replayed_call", on, off
    ).select(
        *ROOM_KEY_COLUMNS,
        "datetime",
        *input_columns,
        col(call_column).cast("int").alias(call_column),
        "replayed_call",
        (col("replayed_call") == col(call_column)).alias("agrees"),
    )
