"""Builders for synthetic input rows. All rows belong to the same room by default."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from frostbay.sources.payloads import API_FIELD_NAMES
from frostbay.sources.schemas import CALLS, SCHEMAS, SENSORS

DEFAULT_ROOM = {"plant_id": "north", "fruit_type": "plum"}

DEFAULT_READING = {
    "t_room": 2.0,
    "t_pulp": 2.5,
    "rh_room": 0.9,
    "co2_ppm": 600.0,
    "o2_pct": 20.9,
    "w_compressor_kw": 3.6,
    "t_evap_in_air": 2.0,
    "t_evap_out_air": 1.0,
    "rh_evap_out": 0.98,
    "m_dot_evap_air_kg_s": 5.0,
    "cooling_call": 1,
    "humidifier_call": 0,
}


def at(timestamp: str | datetime | None, seconds: float = 0) -> datetime | None:
    if timestamp is None:
        return None
    start = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return start + timedelta(seconds=seconds)


def reading(timestamp: str | datetime, **overrides) -> dict:
    return {**DEFAULT_ROOM, "datetime": at(timestamp), **DEFAULT_READING, **overrides}


def frame(frame_id: int, minute: str | datetime, **overrides) -> dict:
    arrays = {name: [DEFAULT_READING[name]] * 60 for name in (*SENSORS, *CALLS)}
    return {
        **DEFAULT_ROOM,
        "frame_id": frame_id,
        "minute_ts": at(minute),
        **arrays,
        **overrides,
    }


def weighing(
    seq: int, timestamp: str | datetime, delta_kg: float | None, **overrides
) -> dict:
    return {
        **DEFAULT_ROOM,
        "seq": seq,
        "ts": at(timestamp),
        "delta_kg": delta_kg,
        **overrides,
    }


def event(
    timestamp: str | datetime, event_type: str, batch_id: int, mass: float, **overrides
) -> dict:
    row = {
        "event_ts": at(timestamp),
        "event_type": event_type,
        "batch_id": batch_id,
        "mass_kg": mass,
    }
    return {**DEFAULT_ROOM, **row, "quality_grade": "A", **overrides}


def batch(
    batch_id: int,
    arrived: str | datetime,
    dispatched: str | datetime | None,
    **overrides,
) -> dict:
    dispatched = at(dispatched)
    times = {
        "arrival_ts": at(arrived),
        "first_dispatch_ts": dispatched,
        "final_dispatch_ts": dispatched,
    }
    masses = {"mass_kg_initial": 100.0, "mass_kg_remaining": 0.0}
    return {
        **DEFAULT_ROOM,
        "batch_id": batch_id,
        "quality_grade": "A",
        **times,
        **masses,
        **overrides,
    }


def opening(
    opening_id: int, timestamp: str | datetime, minutes: float | None, **overrides
) -> dict:
    row = {
        "opening_id": opening_id,
        "opened_ts": at(timestamp),
        "duration_min": minutes,
    }
    return {**DEFAULT_ROOM, "door": "ext", **row, **overrides}


def weather(timestamp: str | datetime, **values) -> dict:
    return {"plant_id": DEFAULT_ROOM["plant_id"], "datetime": at(timestamp), **values}


def queued_batch(batch_id: int, arrived: str, remaining_kg: float, **overrides) -> dict:
    masses = {"mass_kg_initial": 2 * remaining_kg, "mass_kg_remaining": remaining_kg}
    return {"batch_id": batch_id, "arrival_ts": arrived, **masses, **overrides}


def save(
    save_id: int,
    next_start: str,
    next_batch_id: int = 1,
    queue: Iterable[dict] = (),
    **overrides,
) -> dict:
    state = {
        "next_start": next_start,
        "next_batch_id": next_batch_id,
        "active_batches": [*queue],
    }
    row = {
        "save_id": save_id,
        "saved_at": at("2024-01-01"),
        "state_json": json.dumps(state),
    }
    return {**DEFAULT_ROOM, **row, **overrides}


def payload(
    payload_id: int, first_hour: str, num_hours: int, fetched: str, **arrays
) -> dict:
    times = [
        f"{at(first_hour, 3600 * hour):%Y-%m-%dT%H:%M}" for hour in range(num_hours)
    ]
    hourly = {
        name: [float(payload_id)] * num_hours for name in API_FIELD_NAMES.values()
    }
    return {
        "payload_id": payload_id,
        "plant_id": DEFAULT_ROOM["plant_id"],
        "fetched_at": at(fetched),
        "payload": json.dumps(
            {"elevation": 3, "hourly": {"time": times, **hourly, **arrays}}
        ),
    }


def fruit(name: str = "plum", **overrides) -> dict:
    return {
        "fruit_type": name,
        "tunnel_exit_fruit_temp": 1.5,
        "target_rh": 0.9013,
        "setpoint": 2.0,
        "cp_fruit": 3500.0,
        "k_p": 3e-10,
        "t_coil_ref": -1.0,
        "monthly_weight": [0.3 + month / 10 for month in range(12)],
        "yearly_weight": [
            {"crop_year": 2023, "weight": 1.1},
            {"crop_year": 2021, "weight": 0.7},
        ],
        **overrides,
    }


def to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def to_spark_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a Spark DataFrame, keeping timestamps timezone-naive."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def copy_tables(source_dir: str, folder: Path, **tables: Iterable[dict]) -> str:
    """Copy a data directory to `folder`, replacing the given tables."""
    source_tables = {
        name: pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS
    }
    return write_tables(folder, **source_tables | tables)


@contextmanager
def unreadable(*files: Path) -> Iterator[None]:
    """Corrupt files for the duration of a `with` block, preserving their size and mtime."""

    def overwrite(file: Path, content: bytes) -> None:
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(content)
        os.utime(file, ns=(mtime_ns, mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        overwrite(file, bytes(len(content)))
    yield
    for file, content in original_contents.items():
        overwrite(file, content)
