"""Declared schemas of all inputs.

Nothing is inferred from files: the drop of an empty month may carry untyped columns, and
inference would cost a job per read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TELEMETRY = "telemetry_ext"
EVENTS = "events_ext"
BATCHES = "batches_ext"
WEATHER = "satellite_ext"
RAW_TABLES = (TELEMETRY, EVENTS, BATCHES, WEATHER)

PAYLOADS = "weather_payloads"
FRAMES = "sensor_frames"
WEIGHINGS = "mass_delta"
STATES = "run_state"
DOORS = "door_openings"
FRUITS = "fruit_config"
RESPIRATION = "respiration"
SOIL_DEFAULTS = "soil_defaults"
LOOKUPS = (FRUITS, RESPIRATION, SOIL_DEFAULTS)

# The time that decides which day or month a row of a raw table belongs to.
TIME_COLUMN = {
    TELEMETRY: "datetime",
    EVENTS: "event_ts",
    BATCHES: "arrival_ts",
    WEATHER: "datetime",
}

# What makes two rows of a raw table versions of each other. Events have no such key.
ROW_KEYS = {
    TELEMETRY: ("plant_id", "fruit_type", "datetime"),
    EVENTS: (),
    BATCHES: ("plant_id", "fruit_type", "batch_id", "arrival_ts"),
    WEATHER: ("plant_id", "datetime"),
}

SENSORS = (
    "t_room",
    "t_pulp",
    "rh_room",
    "co2_ppm",
    "o2_pct",
    "w_compressor_kw",
    "t_evap_in_air",
    "t_evap_out_air",
    "rh_evap_out",
    "m_dot_evap_air_kg_s",
)
CALLS = ("cooling_call", "humidifier_call")
WEATHER_VALUES = (
    "t2m",
    "rh2m",
    "ws10m",
    "allsky_sfc_sw_dwn",
    "t2mdew",
    "ps",
    "tsoil_54cm",
)
RESPIRATION_TEMPERATURES = (0, 5, 10, 15, 20, 25)

_TEXT = StringType()
_TIME = TimestampNTZType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


def _columns_of_type(names: Iterable[str], kind: DataType) -> dict[str, DataType]:
    return dict.fromkeys(names, kind)


SCHEMAS = {
    TELEMETRY: _build_schema(
        plant_id=_TEXT,
        datetime=_TIME,
        **_columns_of_type(SENSORS, _DOUBLE),
        **_columns_of_type(CALLS, ByteType()),
        fruit_type=_TEXT,
    ),
    EVENTS: _build_schema(
        plant_id=_TEXT,
        event_ts=_TIME,
        event_type=_TEXT,
        batch_id=_LONG,
        mass_kg=_DOUBLE,
        fruit_type=_TEXT,
        quality_grade=_TEXT,
        tunnel_exit_temp_c=_DOUBLE,
    ),
    BATCHES: _build_schema(
        plant_id=_TEXT,
        batch_id=_LONG,
        fruit_type=_TEXT,
        arrival_ts=_TIME,
        mass_kg_initial=_DOUBLE,
        mass_kg_remaining=_DOUBLE,
        tunnel_exit_temp_c=_DOUBLE,
        quality_grade=_TEXT,
        first_dispatch_ts=_TIME,
        final_dispatch_ts=_TIME,
    ),
    WEATHER: _build_schema(
        plant_id=_TEXT, datetime=_TIME, **_columns_of_type(WEATHER_VALUES, _DOUBLE)
    ),
    PAYLOADS: _build_schema(
        payload_id=_LONG, plant_id=_TEXT, fetched_at=_TIME, payload=_TEXT
    ),
    FRAMES: _build_schema(
        frame_id=_LONG,
        plant_id=_TEXT,
        fruit_type=_TEXT,
        minute_ts=_TIME,
        **_columns_of_type(SENSORS, ArrayType(_DOUBLE)),
        **_columns_of_type(CALLS, ArrayType(ByteType())),
    ),
    WEIGHINGS: _build_schema(
        seq=_LONG,
        plant_id=_TEXT,
        fruit_type=_TEXT,
        ts=_TIME,
        delta_kg=_DOUBLE,
        tunnel_exit_temp_c=_DOUBLE,
        quality_grade=_TEXT,
    ),
    STATES: _build_schema(
        save_id=_LONG,
        plant_id=_TEXT,
        fruit_type=_TEXT,
        saved_at=_TIME,
        state_json=_TEXT,
    ),
    DOORS: _build_schema(
        opening_id=_LONG,
        plant_id=_TEXT,
        fruit_type=_TEXT,
        door=_TEXT,
        opened_ts=_TIME,
        duration_min=_DOUBLE,
    ),
    FRUITS: _build_schema(
        fruit_type=_TEXT,
        tunnel_exit_fruit_temp=_DOUBLE,
        target_rh=_DOUBLE,
        setpoint=_DOUBLE,
        cp_fruit=_DOUBLE,
        k_p=_DOUBLE,
        t_coil_ref=_DOUBLE,
        monthly_weight=ArrayType(_DOUBLE),
        yearly_weight=ArrayType(_build_schema(crop_year=IntegerType(), weight=_DOUBLE)),
    ),
    RESPIRATION: _build_schema(
        fruit=_TEXT,
        **_columns_of_type(
            [f"r_{degrees}" for degrees in RESPIRATION_TEMPERATURES], _TEXT
        ),
    ),
    SOIL_DEFAULTS: _build_schema(soil_year=_LONG, t_soil=_DOUBLE),
}
