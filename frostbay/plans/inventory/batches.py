"""Storage conditions, water loss and energy allocation per batch.

Between consecutive batch arrivals or departures, all batches in a room share the same readings.
Readings are therefore pre-aggregated into these segments, then rolled up per storage interval.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from frostbay.domain import (
    DISPATCH,
    READING_INTERVAL_SECONDS,
    READINGS_PER_MINUTE,
    ROOM_KEY_COLUMNS,
)
from frostbay.functions import psychrometrics as air
from frostbay.functions.clock import month_of, seconds_between
from frostbay.functions.refrigeration import reading_kwh
from frostbay.functions.values import clamp, build_struct
from frostbay.operators.intervals import aggregate_over_intervals, aggregate_segments
from frostbay.operators.measures import Measure
from frostbay.operators.movements import get_stock_movements
from frostbay.operators.reshape import explode_structs
from frostbay.operators.scans import scan, total
from frostbay.plans.fruits import with_fruit_settings
from frostbay.plans.warehouse.batch_models import is_closed
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import BATCHES, EVENTS, FRUITS, TELEMETRY
from frostbay.workspace import materialize

# Batch IDs restart when a room loses its state, so the key also includes the arrival timestamp.
_BATCH_KEY = (*ROOM_KEY_COLUMNS, "batch_id", "arrival_ts")
_STORAGE_BOUNDS = ("arrival_ts", "left_ts")


def compute_storage_exposure(
    batches: DataFrame, readings: DataFrame, fruits: DataFrame
) -> DataFrame:
    """Compute storage temperature, humidity and degree-minutes above setpoint per closed batch."""
    storage_intervals = _get_storage_intervals(batches)
    timeline = _build_timeline(readings, ["t_room", "rh_room"], storage_intervals)
    timeline = with_fruit_settings(timeline, fruits, "setpoint", keep_unknown=True)
    t_room = col("t_room")
    rh_room = col("rh_room")
    excess_temp = clamp(t_room - col("setpoint"), low=0.0)
    measures = {
        "instants": Measure(F.sum, col("recorded")),
        "t_sum": Measure(F.sum, t_room),
        "t_count": Measure(F.sum, t_room.isNotNull().cast("int")),
        "max_t_room": Measure(F.max, t_room),
        "rh_sum": Measure(F.sum, rh_room),
        "rh_count": Measure(F.sum, rh_room.isNotNull().cast("int")),
        "degree_minutes": Measure(F.sum, excess_temp / READINGS_PER_MINUTE),
    }
    segments = aggregate_segments(
        timeline, ROOM_KEY_COLUMNS, "datetime", isnotnull("change"), measures
    )
    return _aggregate_over_storage_intervals(
        storage_intervals, segments, measures
    ).select(
        *_BATCH_KEY,
        "left_ts",
        coalesce("instants", lit(0)).alias("instants"),
        try_divide("t_sum", "t_count").alias("avg_t_room"),
        "max_t_room",
        try_divide("rh_sum", "rh_count").alias("avg_rh_room"),
        "degree_minutes",
    )


def compute_water_losses(
    batches: DataFrame, events: DataFrame, readings: DataFrame, fruits: DataFrame
) -> DataFrame:
    """Estimate transpiration water loss for each closed batch with a positive initial mass.

    Each timestamp with a known transpiration rate represents ten seconds of storage, applied to
    the mass remaining after dispatches. Gaps are not imputed: `coverage` is the fraction of the
    storage interval covered by `instants`, and the loss is null when that count is zero.
    """
    storage_intervals = materialize(
        _get_storage_intervals(batches.where("mass_kg_initial > 0"))
    )
    mass_intervals = materialize(
        _build_mass_intervals(storage_intervals.where("arrival_ts < left_ts"), events)
    )
    bounds = ("since_ts", "until_ts")
    timeline = _build_timeline(
        readings, ["t_room", "t_pulp", "rh_room"], mass_intervals, bounds
    )
    vapour_pressure = air.vapour_pressure(col("t_room"), col("rh_room"))
    loss_rate = air.transpiration_rate(
        col("k_p"), air.vapour_pressure_deficit(col("t_pulp"), vapour_pressure)
    )
    timeline = with_fruit_settings(timeline, fruits, "k_p").withColumn(
        "rate", loss_rate
    )
    measures = {
        "instants": Measure(F.sum, isnotnull("rate").cast("int")),
        "rate": Measure(F.sum, col("rate")),
    }
    segments = aggregate_segments(
        timeline, ROOM_KEY_COLUMNS, "datetime", isnotnull("change"), measures
    )
    water_loss_kg = F.sum(col("rate") * col("mass_kg")) * READING_INTERVAL_SECONDS
    losses = (
        _aggregate_over_storage_intervals(mass_intervals, segments, measures, bounds)
        .groupBy(*_BATCH_KEY)
        .agg(F.sum("instants").alias("instants"), water_loss_kg.alias("water_loss_kg"))
    )
    duration_s = seconds_between("arrival_ts", "left_ts")
    return (
        storage_intervals.join(losses, list(_BATCH_KEY), "left")
        .fillna(0, "instants")
        .select(
            *_BATCH_KEY,
            "mass_kg",
            "instants",
            when(
                duration_s > 0, READING_INTERVAL_SECONDS * col("instants") / duration_s
            ).alias("coverage"),
            "water_loss_kg",
            (100 * col("water_loss_kg") / col("mass_kg")).alias("water_loss_pct"),
        )
    )


def allocate_energy(batches: DataFrame, readings: DataFrame) -> DataFrame:
    """Allocate compressor energy to each closed batch by mass over its storage interval.

    Energy per kilogram is the same for all batches in a segment, so it is computed once per
    segment and summed over each storage interval. This avoids joining readings to batches.
    """
    storage_intervals = materialize(
        _get_storage_intervals(batches.where("mass_kg_initial > 0")).where(
            "arrival_ts < left_ts"
        )
    )
    timeline = _build_timeline(
        readings.where("w_compressor_kw IS NOT NULL"),
        ["w_compressor_kw"],
        storage_intervals,
    )
    sum_measures = {
        name: Measure(F.sum, col(name))
        for name in ("recorded", "w_compressor_kw", "change", "change_kg")
    }
    segments = aggregate_segments(
        timeline, ROOM_KEY_COLUMNS, "datetime", isnotnull("change"), sum_measures
    )
    running_totals = {"present": total("change"), "present_kg": total("change_kg")}
    measures = {
        "instants": Measure(F.sum, col("recorded")),
        "kwh_per_kg": Measure(
            F.sum, try_divide(reading_kwh("w_compressor_kw"), "present_kg")
        ),
    }
    occupied_segments = (
        scan(materialize(segments), ROOM_KEY_COLUMNS, "datetime", **running_totals)
        .where("present > 0")
        .withColumns({name: measure.value for name, measure in measures.items()})
    )
    return (
        _aggregate_over_storage_intervals(
            storage_intervals, occupied_segments, measures
        )
        .where("instants > 0")
        .select(
            *_BATCH_KEY,
            "mass_kg",
            "instants",
            (col("kwh_per_kg") * col("mass_kg")).alias("energy_kwh"),
            (col("kwh_per_kg") * 1000).alias("kwh_per_tonne"),
        )
    )


def batch_storage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage temperature and humidity of each closed batch."""
    return compute_storage_exposure(
        *[read_input(spark, data_dir, name) for name in (BATCHES, TELEMETRY, FRUITS)]
    )


def batch_water_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each closed batch's water loss from its recorded storage conditions."""
    return compute_water_losses(
        *[
            read_input(spark, data_dir, name)
            for name in (BATCHES, EVENTS, TELEMETRY, FRUITS)
        ]
    )


def batch_energy_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate compressor energy across the batches in each room in proportion to mass."""
    return allocate_energy(
        read_input(spark, data_dir, BATCHES), read_input(spark, data_dir, TELEMETRY)
    )


def _get_storage_intervals(batches: DataFrame) -> DataFrame:
    return (
        batches.where(is_closed())
        .groupBy(*_BATCH_KEY)
        .agg(
            F.max("final_dispatch_ts").alias("left_ts"),
            F.max("mass_kg_initial").alias("mass_kg"),
        )
    )


def _build_mass_intervals(storage_intervals: DataFrame, events: DataFrame) -> DataFrame:
    """Split storage intervals at each dispatch and compute the batch's remaining `mass_kg`.

    The join key includes the month to limit fan-out for frequently reused batch IDs.
    """
    dispatches = (
        get_stock_movements(events).where(col("event_type") == DISPATCH).drop("mass_kg")
    )
    months = sequence(
        month_of("arrival_ts"), month_of("left_ts"), expr("INTERVAL 1 MONTH")
    )
    matched_dispatches = (
        storage_intervals.withColumn("month", explode(months))
        .join(
            dispatches.withColumn("month", month_of("event_ts")),
            [*ROOM_KEY_COLUMNS, "batch_id", "month"],
        )
        .where("arrival_ts <= event_ts AND event_ts < left_ts")
        .select(
            *storage_intervals.columns, col("event_ts").alias("since_ts"), "change_kg"
        )
    )
    arrivals = storage_intervals.selectExpr(
        "*", "arrival_ts AS since_ts", "mass_kg AS change_kg"
    )
    mass_changes = arrivals.unionByName(matched_dispatches).groupBy(
        *_BATCH_KEY, "left_ts", "since_ts"
    )
    batch_window = Window.partitionBy(*_BATCH_KEY).orderBy("since_ts")
    return mass_changes.agg(F.sum("change_kg").alias("change_kg")).select(
        *_BATCH_KEY,
        "since_ts",
        coalesce(lead("since_ts").over(batch_window), "left_ts").alias("until_ts"),
        greatest(F.sum("change_kg").over(batch_window), lit(0.0)).alias("mass_kg"),
    )


def _build_timeline(
    readings: DataFrame,
    columns: Sequence[str],
    intervals: DataFrame,
    bounds: tuple[str, str] = _STORAGE_BOUNDS,
) -> DataFrame:
    """Merge readings (`recorded`) and interval bounds (`change`), one row per room and timestamp."""
    mass = col("mass_kg")
    boundary_events = [
        build_struct(datetime=bounds[0], change=lit(1), change_kg=mass),
        build_struct(datetime=bounds[1], change=lit(-1), change_kg=-mass),
    ]
    return (
        readings.select(
            *ROOM_KEY_COLUMNS, "datetime", *columns, lit(1).alias("recorded")
        )
        .unionByName(
            explode_structs(intervals, ROOM_KEY_COLUMNS, boundary_events),
            allowMissingColumns=True,
        )
        .groupBy(*ROOM_KEY_COLUMNS, "datetime")
        .agg(
            *[F.max(name).alias(name) for name in (*columns, "recorded")],
            *[F.sum(name).alias(name) for name in ("change", "change_kg")],
        )
    )


def _aggregate_over_storage_intervals(
    intervals: DataFrame,
    segments: DataFrame,
    measures: Mapping[str, Measure],
    bounds: tuple[str, str] = _STORAGE_BOUNDS,
) -> DataFrame:
    nonempty_segments = materialize(
        segments.where("instants > 0").select(*ROOM_KEY_COLUMNS, "datetime", *measures)
    )
    return aggregate_over_intervals(
        intervals, nonempty_segments, ROOM_KEY_COLUMNS, bounds, "datetime", measures
    )
