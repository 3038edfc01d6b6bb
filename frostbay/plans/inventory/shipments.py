"""Trace shipments to their source batches and those batches' exposure to temperature excursions.

Exposure is the room's cumulative excursion time at shipment minus its value at batch arrival.
This avoids a range join between storage intervals and excursions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    isnull,
    lit,
    sort_array,
    when,
)

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import whole_units_between
from frostbay.functions.values import sum_or_zero
from frostbay.operators.movements import is_arrival, get_stock_movements
from frostbay.operators.reshape import union_all
from frostbay.operators.scans import last_non_null, scan, total
from frostbay.plans.signals.climate import find_excursions
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import EVENTS, FRUITS, TELEMETRY
from frostbay.workspace import materialize

_MICROSECONDS_PER_MINUTE = 60e6


def trace_shipments(events: DataFrame, excursions: DataFrame) -> DataFrame:
    """Summarise outbound batches and their excursion exposure per room and shipment timestamp.

    `excursions` holds non-overlapping intervals per room, from `start_ts` to `end_ts`. Batch IDs
    can be reused, so each is matched to its latest arrival as of the shipment. Mass with no
    matching arrival is reported as untraced.
    """
    movements = (
        get_stock_movements(events)
        .groupBy(*ROOM_KEY_COLUMNS, "batch_id", "event_ts")
        .agg(
            bool_or(is_arrival()).alias("arrives"),
            F.sum(when(~is_arrival(), col("mass_kg"))).alias("leaving_kg"),
        )
    )
    movements = materialize(movements)
    enriched_movements = materialize(
        movements.join(
            _with_cumulative_warm_time(movements, excursions),
            [*ROOM_KEY_COLUMNS, "event_ts"],
        )
    )
    traced_movements = scan(
        enriched_movements,
        [*ROOM_KEY_COLUMNS, "batch_id"],
        "event_ts",
        arrival_ts=last_non_null(when(col("arrives"), col("event_ts"))),
        warm_at_arrival=last_non_null(when(col("arrives"), col("warm"))),
    )
    exposure_us = col("warm") - col("warm_at_arrival")
    mass = col("leaving_kg")
    exposed_ids = sort_array(collect_list(when(exposure_us > 0, col("batch_id"))))
    return (
        traced_movements.where(mass.isNotNull())
        .groupBy(*ROOM_KEY_COLUMNS, col("event_ts").alias("shipped_ts"))
        .agg(
            count("*").alias("batches"),
            F.sum(mass).alias("mass_kg"),
            sum_or_zero(when(isnull("arrival_ts"), mass)).alias("untraced_kg"),
            sum_or_zero(when(exposure_us > 0, mass)).alias("exposed_kg"),
            F.min("arrival_ts").alias("oldest_arrival_ts"),
            (F.max(exposure_us) / _MICROSECONDS_PER_MINUTE).alias("max_warm_minutes"),
            array_join(exposed_ids.cast("array<string>"), ",").alias(
                "exposed_batch_ids"
            ),
        )
    )


def shipment_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shipment to its batches and flag those exposed to a high-temperature excursion."""
    readings, fruits = (
        read_input(spark, data_dir, name) for name in (TELEMETRY, FRUITS)
    )
    excursions = materialize(find_excursions(readings, fruits))
    return trace_shipments(read_input(spark, data_dir, EVENTS), excursions)


def _with_cumulative_warm_time(
    movements: DataFrame, excursions: DataFrame
) -> DataFrame:
    """Return the room's cumulative excursion time in microseconds (`warm`) at each `event_ts`."""
    duration_us = whole_units_between("start_ts", "end_ts", 1e-6).alias("length")
    excursion_starts = excursions.select(
        *ROOM_KEY_COLUMNS, col("start_ts").alias("event_ts"), "end_ts", duration_us
    )
    timeline = (
        union_all([movements.select(*ROOM_KEY_COLUMNS, "event_ts"), excursion_starts])
        .groupBy(*ROOM_KEY_COLUMNS, "event_ts")
        .agg(F.max("end_ts").alias("end_ts"), F.max("length").alias("length"))
    )
    running_totals = scan(
        timeline,
        ROOM_KEY_COLUMNS,
        "event_ts",
        begun=total("length"),
        until=last_non_null("end_ts"),
    )
    remaining_us = greatest(whole_units_between("event_ts", "until", 1e-6), lit(0))
    return running_totals.select(
        *ROOM_KEY_COLUMNS, "event_ts", (col("begun") - remaining_us).alias("warm")
    )
