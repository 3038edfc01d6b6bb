"""Parse weather API responses: JSON whose `hourly` object holds one array per variable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    transform,
    when,
    year,
)

from frostbay.functions.clock import timestamp_literal
from frostbay.functions.json_text import parse_json_object
from frostbay.operators.dedupe import get_latest_records
from frostbay.sources.schemas import WEATHER_VALUES

# Maps each weather column to its API field name.
API_FIELD_NAMES = {
    "t2m": "temperature_2m",
    "rh2m": "relative_humidity_2m",
    "ws10m": "wind_speed_10m",
    "allsky_sfc_sw_dwn": "shortwave_radiation",
    "t2mdew": "dewpoint_2m",
    "ps": "surface_pressure",
    "tsoil_54cm": "soil_temperature_54cm",
}

# The API has no data before this day.
FIRST_WEATHER_DAY = date(2021, 3, 23)

# Fills missing soil temperatures in years without a default.
FALLBACK_SOIL_C = 27.0

# When an hour is fetched more than once, the row that sorts last by these columns is kept.
FETCH_ORDER = ("fetched_at", "payload_id", "hour_index")

_HOUR_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def explode_payloads(payloads: DataFrame, soil_defaults: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per array index, in the raw weather table's units.

    Missing soil temperatures are filled with the default for the year the payload starts in.
    """
    arrays = [
        col(f"hourly.{api_field}").alias(name)
        for name, api_field in API_FIELD_NAMES.items()
    ]
    hourly_df = (
        _parse_payloads(payloads)
        .where(isnull("reason"))
        .join(soil_defaults, year(get("datetime", 0)) == col("soil_year"), "left")
        .select(
            "payload_id",
            "plant_id",
            "fetched_at",
            "t_soil",
            posexplode(arrays_zip("datetime", *arrays)).alias("hour_index", "hour"),
        )
        .select("*", "hour.*")
    )
    derived_cols = {
        "ps": col("ps") / 10,
        "tsoil_54cm": coalesce("tsoil_54cm", "t_soil", lit(FALLBACK_SOIL_C)),
        "soil_filled": isnull("tsoil_54cm"),
    }
    return hourly_df.withColumns(derived_cols).select(
        "payload_id",
        "hour_index",
        "plant_id",
        "datetime",
        *WEATHER_VALUES,
        "soil_filled",
        "fetched_at",
    )


def get_latest_hours(hourly_df: DataFrame) -> DataFrame:
    """Return the latest fetched row for each plant and hour, including any null values."""
    return get_latest_records(hourly_df, ["plant_id", "datetime"], FETCH_ORDER)


def get_invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that fail validation, each with its rejection `reason`."""
    return (
        _parse_payloads(payloads)
        .where(isnotnull("reason"))
        .select(*payloads.columns, "reason")
    )


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    array_fields = ", ".join(
        f"{api_field} array<double>" for api_field in API_FIELD_NAMES.values()
    )
    schema = f"hourly struct<time array<string>, {array_fields}>"
    timestamps = transform(
        "document.hourly.time",
        lambda text: when(text.rlike(_HOUR_PATTERN), text.try_cast("timestamp_ntz")),
    )
    parsed_df = payloads.select("*", parse_json_object(col("payload"), schema)).select(
        "*", "document.hourly", explode_outer(array(timestamps)).alias("datetime")
    )
    hour_count = array_size("datetime")
    reason = coalesce(
        when(isnull("is_complete"), "not complete JSON"),
        when(isnull("datetime"), "no hourly times"),
        *[
            when(
                ~array_size(f"hourly.{api_field}").eqNullSafe(hour_count),
                f"{api_field} is not one number or null per time",
            )
            for api_field in API_FIELD_NAMES.values()
        ],
        when(exists("datetime", lambda ts: ts.isNull()), "unreadable time"),
        when(
            array_min("datetime") < timestamp_literal(FIRST_WEATHER_DAY),
            f"time before {FIRST_WEATHER_DAY}",
        ),
    )
    return parsed_df.withColumn("reason", reason)
