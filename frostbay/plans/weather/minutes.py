"""Resample hourly weather and align it with telemetry readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, isnotnull

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import (
    hour_start,
    minute_start,
    month_of,
    whole_units_between,
)
from frostbay.operators import alignment
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import TELEMETRY, WEATHER

HOUR_KEY = ("plant_id", "datetime")

# SQL expressions that derive the minute-level weather columns from the raw columns. Humidity is
# converted to a fraction and pressure to Pa.
MINUTE_WEATHER_EXPRS = {
    "t_ambient": "t2m",
    "rh_ambient": "rh2m / 100",
    "p_pa": "ps * 1000",
    "ghi": "allsky_sfc_sw_dwn",
    "wind_speed": "ws10m",
    "dew_point": "t2mdew",
    "t_soil": "tsoil_54cm",
}


def average_duplicate_hours(weather: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by plant and timestamp, averaging each of `columns`."""
    return weather.groupBy(*HOUR_KEY).agg(*[avg(name).alias(name) for name in columns])


def hourly_ambient(weather: DataFrame) -> DataFrame:
    """Return the mean outdoor temperature, `t_ambient`, for each plant and `hour_ts` with data."""
    return (
        weather.where(isnotnull("t2m"))
        .groupBy("plant_id", hour_start("datetime").alias("hour_ts"))
        .agg(avg("t2m").alias("t_ambient"))
    )


def with_minute_weather(
    df: DataFrame, weather: DataFrame, minute_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add the plant's interpolated weather at each row's `minute_column`, or null if unavailable.

    Each row is linearly interpolated from its hourly segment, so no minute-level table is built.
    """
    segments = _build_interpolation_segments(weather, columns)
    return alignment.join_interpolated(
        df, segments, ["plant_id"], minute_column, columns
    )


def weather_minute_forcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample each plant's weather to minutes within each month, and add calendar fields."""
    columns = list(MINUTE_WEATHER_EXPRS)
    segments = _build_interpolation_segments(
        read_input(spark, data_dir, WEATHER), columns
    )
    date_parts = ("year", "month", "day", "hour")
    calendar_fields = {**dict(zip(date_parts, date_parts)), "day_of_year": "dayofyear"}
    resampled = alignment.resample_minutes(
        segments, "datetime", columns, calendar_fields
    )
    return resampled.selectExpr(
        *HOUR_KEY, *columns, *date_parts, "minute", "day_of_year"
    )


def telemetry_weather_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the interpolated outdoor weather at the start of its minute."""
    readings = read_input(spark, data_dir, TELEMETRY).select(
        *ROOM_KEY_COLUMNS,
        "datetime",
        "t_room",
        "w_compressor_kw",
        minute_start("datetime").alias("minute_ts"),
    )
    columns = ["t_ambient", "rh_ambient", "p_pa", "ghi", "wind_speed"]
    weather = read_input(spark, data_dir, WEATHER)
    return with_minute_weather(readings, weather, "minute_ts", columns).drop(
        "minute_ts"
    )


def telemetry_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the last known outdoor temperature, and add that value's age."""
    readings = read_input(spark, data_dir, TELEMETRY).select(
        *ROOM_KEY_COLUMNS, "datetime", "t_room"
    )
    temperatures = average_duplicate_hours(
        read_input(spark, data_dir, WEATHER).where(isnotnull("t2m")), ["t2m"]
    ).toDF("plant_id", "weather_ts", "t_ambient")
    joined = alignment.join_as_of(
        readings, temperatures, ["plant_id"], "datetime", "weather_ts"
    )
    return joined.withColumn(
        "age_seconds", whole_units_between("weather_ts", "datetime", 1)
    )


def _build_interpolation_segments(
    weather: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build linear interpolation segments per plant and month.

    Weather is fetched one month at a time, so segments never cross a month boundary.
    """
    converted = weather.selectExpr(
        *HOUR_KEY, *[f"{MINUTE_WEATHER_EXPRS[name]} AS {name}" for name in columns]
    )
    knots = average_duplicate_hours(converted, columns).withColumn(
        "_month", month_of("datetime")
    )
    return alignment.linear_stretches(
        knots, ["plant_id", "_month"], "datetime", columns
    )
