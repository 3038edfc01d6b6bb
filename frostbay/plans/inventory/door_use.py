"""Actual versus expected door openings per room."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    hour,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from frostbay.domain import ARRIVAL, DISPATCH, ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of, month_of
from frostbay.functions.values import map_code_to_label, build_struct
from frostbay.operators.reshape import explode_structs, union_all
from frostbay.plans.signals.doors import DOOR_NAMES, HALL_DOOR, OUTER_DOOR
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import DOORS, EVENTS

DOOR_BY_MOVEMENT = {ARRIVAL: HALL_DOOR, DISPATCH: OUTER_DOOR}

# Baseline traffic unrelated to stock movements, indexed by hour of day (0-23), and the fraction
# of that traffic that opens each door.
BASELINE_OPENINGS_PER_HOUR = {
    OUTER_DOOR: (
        0,
        0,
        0,
        0,
        0,
        0.02,
        0.05,
        0.1,
        0.2,
        0.25,
        0.2,
        0.15,
        0.1,
        0.1,
        0.15,
        0.2,
        0.25,
        0.2,
        0.1,
        0.05,
        0.02,
        0,
        0,
        0,
    ),
    HALL_DOOR: (
        0.02,
        0.02,
        0.02,
        0.02,
        0.02,
        0.05,
        0.2,
        0.5,
        1,
        1.2,
        1.3,
        1.2,
        1,
        0.8,
        1,
        1.2,
        1.3,
        1.1,
        0.6,
        0.2,
        0.08,
        0.05,
        0.02,
        0.02,
    ),
}
OPENING_SHARE = {OUTER_DOOR: 0.5, HALL_DOOR: 0.7}


def compute_door_usage(openings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute actual and expected openings and their ratio per room, month, door and hour of day.

    Each arrival accounts for one hall door opening and each shipment for one outer door opening,
    regardless of batch count. `background` covers baseline traffic. Both are counted only on days
    with at least one opening, since door logging is assumed to have been off on the other days.
    """
    valid_openings = openings.where(col("door").isin(*DOOR_NAMES)).distinct()
    logged_days = valid_openings.select(
        *ROOM_KEY_COLUMNS, day_of("opened_ts").alias("day")
    ).distinct()
    movements = (
        events.where(col("event_type").isin(*DOOR_BY_MOVEMENT))
        .select(
            *ROOM_KEY_COLUMNS,
            day_of("event_ts").alias("day"),
            col("event_ts").alias("ts"),
            "event_type",
        )
        .distinct()
        .join(logged_days, logged_days.columns)
    )
    usage_dfs = [
        valid_openings.selectExpr(
            *ROOM_KEY_COLUMNS, "opened_ts AS ts", "door AS opened"
        ),
        movements.withColumn(
            "needed", map_code_to_label(col("event_type"), DOOR_BY_MOVEMENT)
        ),
    ]
    count_exprs = {
        f"{usage_col}_{door}": count_if(col(usage_col) == door)
        for usage_col in ("opened", "needed")
        for door in DOOR_NAMES
    }
    hourly_counts = (
        union_all(usage_dfs)
        .groupBy(
            *ROOM_KEY_COLUMNS, month_of("ts").alias("month"), hour("ts").alias("hour")
        )
        .agg(
            expr("bit_or(shiftleft(1L, day(ts))) AS days"),
            build_struct(**count_exprs).alias("counts"),
        )
        .groupBy(*ROOM_KEY_COLUMNS, "month")
        .agg(
            expr("bigint(bit_count(bit_or(days))) AS logged_days"),
            map_from_entries(collect_list(struct("hour", "counts"))).alias("by_hour"),
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
    )
    door_usage = explode_structs(
        hourly_counts, [*ROOM_KEY_COLUMNS, "month"], map(_door_metrics, DOOR_NAMES)
    )
    return door_usage.withColumn(
        "use_index", expr("try_divide(openings, background + movements)")
    )


def door_use_vs_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each door's actual and expected openings by month and hour of day."""
    return compute_door_usage(
        read_input(spark, data_dir, DOORS), read_input(spark, data_dir, EVENTS)
    )


def _door_metrics(door: str) -> Column:
    counts = try_element_at("by_hour", "hour_of_day")
    baseline_rates = lit(
        [rate * OPENING_SHARE[door] for rate in BASELINE_OPENINGS_PER_HOUR[door]]
    )
    return build_struct(
        door=lit(door),
        hour_of_day="hour_of_day",
        logged_days="logged_days",
        openings=coalesce(counts[f"opened_{door}"], lit(0)),
        movements=coalesce(counts[f"needed_{door}"], lit(0)),
        background=col("logged_days") * get(baseline_rates, "hour_of_day"),
    )
