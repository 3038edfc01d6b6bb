"""Parse logger frames: one upload per room and minute, with an array of 60 values per channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, posexplode

from frostbay.domain import READING_INTERVAL_SECONDS, ROOM_KEY_COLUMNS, SENSOR_LIMITS
from frostbay.functions.clock import interval_seconds
from frostbay.functions.values import clamp
from frostbay.operators.dedupe import get_latest_records
from frostbay.sources.inputs import replace_nan_with_null
from frostbay.sources.schemas import CALLS, SENSORS, TELEMETRY

FRAME_SECONDS = 60
_CHANNELS = (*SENSORS, *CALLS)


def explode_frames(
    frames: DataFrame, step_seconds: int = READING_INTERVAL_SECONDS
) -> DataFrame:
    """Explode frames into one raw reading every `step_seconds`, clamped to the sensor ranges.

    Only the latest valid frame per room and minute is used. Arrays are downsampled before
    deduplication, so the discarded samples are never shuffled.
    """
    sample_indices = f"sequence(0, {FRAME_SECONDS - 1}, {step_seconds})"
    downsampled_df = frames.where(_is_valid_frame()).selectExpr(
        *ROOM_KEY_COLUMNS,
        "minute_ts",
        "frame_id",
        *[
            f"transform({sample_indices}, second -> {name}[second]) AS {name}"
            for name in _CHANNELS
        ],
    )
    readings = (
        get_latest_records(
            downsampled_df, [*ROOM_KEY_COLUMNS, "minute_ts"], ["frame_id"]
        )
        .select(
            *ROOM_KEY_COLUMNS,
            "minute_ts",
            posexplode(arrays_zip(*_CHANNELS)).alias("step", "values"),
        )
        .withColumn(
            "datetime", col("minute_ts") + col("step") * interval_seconds(step_seconds)
        )
        .select(*ROOM_KEY_COLUMNS, "datetime", "values.*")
    )
    return clamp_to_sensor_ranges(replace_nan_with_null(readings, TELEMETRY))


def clamp_to_sensor_ranges(readings: DataFrame) -> DataFrame:
    """Clamp each sensor's values to its physical range."""
    return readings.withColumns(
        {
            name: clamp(col(name), low, high)
            for name, (low, high) in SENSOR_LIMITS.items()
        }
    )


def get_invalid_frames(frames: DataFrame) -> DataFrame:
    """Return invalid frames, with `faults` listing each malformed array and its length."""
    length_exprs = [
        f"struct('{name}' AS list, array_size({name}) AS length)" for name in _CHANNELS
    ]
    faults = expr(
        f"filter(array({', '.join(length_exprs)}), it -> NOT it.length <=> {FRAME_SECONDS})"
    )
    return frames.where(~_is_valid_frame()).withColumn("faults", faults)


def _is_valid_frame() -> Column:
    return expr(
        " AND ".join(f"array_size({name}) <=> {FRAME_SECONDS}" for name in _CHANNELS)
    )
