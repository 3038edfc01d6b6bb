"""Per-room state persisted between loads: next start time, next batch ID and open batches.

In a DataFrame, state is held in the `next_start`, `next_batch_id` and `queue` columns. It is
persisted as a JSON object in a row of the `run_state` table.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import (
    format_iso_timestamp,
    parse_iso_timestamp,
    interval_seconds,
    timestamp_literal,
)
from frostbay.functions.json_text import parse_json_object
from frostbay.functions.values import nan_to_null, build_struct
from frostbay.operators.dedupe import get_latest_records

# The state of a room that has never been loaded.
INITIAL_START = datetime(2022, 1, 1)
INITIAL_BATCH_ID = 1

# Sentinel for a null timestamp in serialized state.
NO_TIME = "NaT"

# Identifies a point in a room's history. The same savepoint can be written more than once.
SAVEPOINT_KEY = (*ROOM_KEY_COLUMNS, "next_start")

QUEUE_FIELDS = {
    "batch_id": "bigint",
    "arrival_ts": "timestamp_ntz",
    "mass_kg_initial": "double",
    "mass_kg_remaining": "double",
    "tunnel_exit_temp_c": "double",
    "quality_grade": "string",
    "first_dispatch_ts": "timestamp_ntz",
}


def restore_states(saves: DataFrame, *room_dfs: DataFrame) -> DataFrame:
    """Restore the latest valid saved state for each room in any of the given DataFrames.

    Rooms without a valid save get the initial state, with null `save_id` and `saved_at`.
    """
    state = struct(
        "save_id", "saved_at", "next_start", "next_batch_id", "active_batches"
    )
    candidates = _parse_saves(saves).select(
        *ROOM_KEY_COLUMNS, when(isnull("reason"), state).alias("state")
    )
    if room_dfs:
        rooms = reduce(
            DataFrame.union, [df.select(*ROOM_KEY_COLUMNS) for df in room_dfs]
        )
        candidates = candidates.unionByName(rooms.distinct(), allowMissingColumns=True)
    latest = get_latest_records(
        candidates.select(*ROOM_KEY_COLUMNS, "state.*"),
        ROOM_KEY_COLUMNS,
        ["saved_at", "save_id"],
    )
    queue = transform("active_batches", _cast_batch)
    return fill_initial_state(latest.withColumn("queue", queue).drop("active_batches"))


def fill_initial_state(states: DataFrame) -> DataFrame:
    """Fill null state columns with their initial values."""
    defaults = {
        "next_start": timestamp_literal(INITIAL_START),
        "next_batch_id": lit(INITIAL_BATCH_ID),
        "queue": array(),
    }
    return states.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def deduplicate_savepoints(saves: DataFrame) -> DataFrame:
    """Return the latest valid save per room and `next_start`, with its JSON parsed into columns."""
    valid_saves = _parse_saves(saves).where(isnull("reason"))
    parsed = valid_saves.select(
        *saves.columns, "next_start", "next_batch_id", "active_batches"
    )
    latest = get_latest_records(
        parsed.drop("state_json"), SAVEPOINT_KEY, ["saved_at", "save_id"]
    )
    queue = transform("active_batches", _cast_batch)
    return latest.withColumn("queue", queue).drop("active_batches")


def get_state_history(saves: DataFrame) -> DataFrame:
    """Return each room's state at every savepoint."""
    return deduplicate_savepoints(saves).select(
        *SAVEPOINT_KEY, "next_batch_id", "queue"
    )


def get_invalid_saves(saves: DataFrame) -> DataFrame:
    """Return the invalid saves that `restore_states` skips, each with its rejection `reason`."""
    return (
        _parse_saves(saves).where(isnotnull("reason")).select(*saves.columns, "reason")
    )


def serialize_states(states: DataFrame) -> DataFrame:
    """Serialize states to `run_state` rows that supersede the previous save, given by `saved_at`.

    Within a room, later states get a later `saved_at`. Rewriting a savepoint gets a new `save_id`.
    """
    now = timestamp_literal(datetime.now(timezone.utc).replace(tzinfo=None))
    row_number = F.row_number().over(
        Window.partitionBy(*ROOM_KEY_COLUMNS).orderBy("next_start")
    )
    timestamped = states.withColumn(
        "saved_at", greatest("saved_at", now) + row_number * interval_seconds(1e-6)
    )
    save_id = shiftrightunsigned(xxhash64(*SAVEPOINT_KEY, "saved_at", now), 1).alias(
        "save_id"
    )
    return timestamped.select(
        save_id, *ROOM_KEY_COLUMNS, "saved_at", state_json().alias("state_json")
    )


def state_json() -> Column:
    """Return an expression that serializes the state columns to JSON."""

    def serialize_batch(batch: Column) -> Column:
        return build_struct(
            plant_id="plant_id",
            batch_id=batch["batch_id"],
            fruit_type="fruit_type",
            arrival_ts=_format_timestamp(batch["arrival_ts"]),
            mass_kg_initial=batch["mass_kg_initial"],
            mass_kg_remaining=batch["mass_kg_remaining"],
            tunnel_exit_temp_c=batch["tunnel_exit_temp_c"],
            quality_grade=batch["quality_grade"],
            first_dispatch_ts=_format_timestamp(batch["first_dispatch_ts"]),
            final_dispatch_ts=lit(NO_TIME),
        )

    state = build_struct(
        next_start=_format_timestamp(col("next_start")),
        next_batch_id="next_batch_id",
        active_batches=transform("queue", serialize_batch),
    )
    return to_json(state, {"ignoreNullFields": "false"})


def queue_metrics() -> list[Column]:
    """Return the `open_batches` and `open_mass_kg` columns, computed from `queue`."""
    open_mass = aggregate(
        "queue.mass_kg_remaining",
        lit(0.0),
        lambda acc, kg: acc + coalesce(kg, lit(0.0)),
    )
    return [
        array_size("queue").cast("bigint").alias("open_batches"),
        open_mass.alias("open_mass_kg"),
    ]


def queue_ids() -> Column:
    """Return the `open_batch_ids` column: comma-separated batch IDs in queue order."""
    return array_join(col("queue.batch_id").cast("array<string>"), ",").alias(
        "open_batch_ids"
    )


def _parse_saves(saves: DataFrame) -> DataFrame:
    """Parse and validate `state_json`, setting `reason` on invalid rows.

    Batch fields are read as strings so that a type mismatch affects only that field.
    """
    batch_schema = ", ".join(f"{name} string" for name in QUEUE_FIELDS)
    state_schema = f"next_start string, next_batch_id bigint, active_batches array<struct<{batch_schema}>>"
    reason = (
        when(isnull("is_complete"), "not complete JSON")
        .when(isnull("next_start"), "next_start is not an ISO time")
        .when(isnull("next_batch_id"), "next_batch_id is not an integer")
        .when(isnull("active_batches"), "active_batches is not a list of objects")
    )
    return (
        saves.select("*", parse_json_object(col("state_json"), state_schema))
        .select("*", "document.*")
        .withColumn("next_start", parse_iso_timestamp(col("next_start")))
        .withColumn("reason", reason)
    )


def _cast_batch(batch: Column) -> Column:
    def cast_field(value: Column, data_type: str) -> Column:
        if data_type == "timestamp_ntz":
            return parse_iso_timestamp(value)
        return (
            nan_to_null(value.try_cast(data_type))
            if data_type == "double"
            else value.try_cast(data_type)
        )

    return build_struct(
        **{
            name: cast_field(batch[name], data_type)
            for name, data_type in QUEUE_FIELDS.items()
        }
    )


def _format_timestamp(timestamp: Column) -> Column:
    return coalesce(format_iso_timestamp(timestamp), lit(NO_TIME))
