"""Benchmark equipment efficiency against theoretical values, other plants and its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    ln,
    struct,
    try_divide,
    unix_date,
    when,
)

from frostbay.domain import ROOM_KEY_COLUMNS, STANDARD_ROOM, RoomDesign
from frostbay.functions.clock import day_of, month_of
from frostbay.functions.refrigeration import (
    cooling_capacity_kw,
    reading_kwh,
    theoretical_cop,
)
from frostbay.operators.scans import BLOCK, scan, total
from frostbay.plans.fruits import with_fruit_settings
from frostbay.plans.warehouse import energy_models
from frostbay.plans.warehouse.batch_models import is_closed
from frostbay.plans.weather.minutes import hourly_ambient
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import BATCHES, FRUITS, TELEMETRY, WEATHER
from frostbay.workspace import materialize

RECENT_DAYS = 7


def benchmark_cop(
    readings: DataFrame, weather: DataFrame, design: RoomDesign = STANDARD_ROOM
) -> DataFrame:
    """Compare each cooling hour's measured COP with the theoretical COP for its temperatures."""
    hourly_df = _hours_with_weather(readings.where("cooling_call = 1"), weather)
    ideal_cop = col("theoretical_cop")
    sensible_kw = col("q_sensible_kw")
    return hourly_df.withColumn(
        "theoretical_cop", theoretical_cop(col("avg_t_room"), col("t_ambient"), design)
    ).select(
        *ROOM_KEY_COLUMNS,
        "hour_ts",
        "t_ambient",
        col("cop").alias("measured_cop"),
        ideal_cop,
        (ideal_cop - col("cop")).alias("cop_gap"),
        (sensible_kw / ideal_cop).alias("expected_compressor_kw"),
        (sensible_kw / ideal_cop + sensible_kw).alias("expected_condenser_kw"),
    )


def compute_capacity_utilization(
    readings: DataFrame, weather: DataFrame, design: RoomDesign = STANDARD_ROOM
) -> DataFrame:
    """Compute sensible load as a fraction of cooling capacity, per room and day.

    Capacity falls as ambient temperature rises. Hours with missing weather or load are excluded.
    """
    duty_cycle = col("one_hour_duty_cycle_cooling")
    load = col("load_kw")
    capacity = col("capacity_kw")
    metrics = {
        "load_kw": when(duty_cycle > 0, duty_cycle * col("q_sensible_kw")).otherwise(
            0.0
        ),
        "capacity_kw": cooling_capacity_kw(col("t_ambient"), design),
    }
    return (
        _hours_with_weather(readings, weather)
        .withColumns(metrics)
        .where(load.isNotNull() & (capacity > 0))
        .groupBy(*ROOM_KEY_COLUMNS, day_of("hour_ts").alias("date"))
        .agg(
            count("*").alias("hours"),
            avg(load).alias("mean_load_kw"),
            avg(capacity).alias("mean_capacity_kw"),
            F.max(load / capacity).alias("peak_use"),
            F.min(capacity - load).alias("least_headroom_kw"),
        )
    )


def compute_coil_bypass(
    readings: DataFrame, fruits: DataFrame, design: RoomDesign = STANDARD_ROOM
) -> DataFrame:
    """Compute the fraction of air that bypasses the coil during cooling, per room and day.

    `outlet_excess_c` is how much warmer the outlet air is than the design bypass factor predicts.
    """
    cooling_df = readings.where("cooling_call = 1").dropna(
        subset=["t_evap_in_air", "t_evap_out_air"]
    )
    inlet_delta = avg(col("t_evap_in_air") - col("t_coil_ref"))
    outlet_delta = avg(col("t_evap_out_air") - col("t_coil_ref"))
    return (
        with_fruit_settings(cooling_df, fruits, "t_coil_ref")
        .groupBy(*ROOM_KEY_COLUMNS, day_of("datetime").alias("date"))
        .agg(
            count("*").alias("readings"),
            when(inlet_delta > 0, outlet_delta / inlet_delta).alias("bypass_factor"),
            (outlet_delta - design.coil_bypass_factor * inlet_delta).alias(
                "outlet_excess_c"
            ),
        )
    )


def rank_plants(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Rank plants by energy per tonne received, within each fruit type and month.

    Only days with both energy and intake count. Plants are ranked within narrow score buckets and
    offset by the preceding buckets' counts, so no single task sorts all plants of a common fruit.
    """
    energy_df = readings.groupBy(
        *ROOM_KEY_COLUMNS, day_of("datetime").alias("date")
    ).agg(reading_kwh(F.sum("w_compressor_kw")).alias("energy_kwh"))
    intake_df = (
        batches.where(is_closed())
        .groupBy(*ROOM_KEY_COLUMNS, day_of("arrival_ts").alias("date"))
        .agg((F.sum("mass_kg_initial") / 1000).alias("tonnes"))
    )
    rank_keys = ["fruit_type", "month"]
    kwh_per_tonne = F.sum("energy_kwh") / F.sum("tonnes")
    plants_df = materialize(
        energy_df.join(intake_df, [*ROOM_KEY_COLUMNS, "date"])
        .where("energy_kwh > 0 AND tonnes > 0")
        .groupBy("fruit_type", month_of("date").alias("month"), "plant_id")
        .agg(
            count("*").alias("day_count"),
            F.sum("energy_kwh").alias("energy_kwh"),
            F.sum("tonnes").alias("tonnes"),
            kwh_per_tonne.alias("kwh_per_tonne"),
        )
    )
    score = F.round("kwh_per_tonne", 6)
    bucketed_df = plants_df.withColumns(
        {
            "standing": struct(score.alias("score"), "plant_id"),
            BLOCK: floor(100 * ln(score + 1e-6)),
        }
    )
    fleet_df = plants_df.groupBy(*rank_keys).agg(
        kwh_per_tonne.alias("fleet_kwh_per_tonne")
    )
    return (
        scan(bucketed_df, rank_keys, "standing", efficiency_rank=total(lit(1)))
        .join(fleet_df, rank_keys)
        .select(*plants_df.columns, "efficiency_rank", "fleet_kwh_per_tonne")
    )


def compute_cop_trend(mart: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Compute each mart row's mean COP over the last `recent_days` days and all earlier days."""
    room_window = Window.partitionBy(*ROOM_KEY_COLUMNS).orderBy(unix_date("date"))
    recent_window = room_window.rangeBetween(1 - recent_days, 0)
    baseline_window = room_window.rangeBetween(Window.unboundedPreceding, -recent_days)
    cop = col("daily_avg_sensible_cop")
    return mart.select(
        *ROOM_KEY_COLUMNS,
        "date",
        cop.alias("cop"),
        count("*").over(recent_window).alias("recent_days"),
        avg(cop).over(recent_window).alias("recent_cop"),
        count("*").over(baseline_window).alias("baseline_days"),
        avg(cop).over(baseline_window).alias("baseline_cop"),
    ).withColumn("cop_ratio", try_divide("recent_cop", "baseline_cop"))


def cop_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cooling hour's measured COP with the theoretical COP."""
    return benchmark_cop(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, WEATHER)
    )


def cooling_capacity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cooler's daily utilization of its weather-dependent capacity."""
    return compute_capacity_utilization(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, WEATHER)
    )


def coil_bypass_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each evaporator's daily bypass factor, which rises with coil icing or fouling."""
    return compute_coil_bypass(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, FRUITS)
    )


def plant_efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plants by compressor energy per tonne for each fruit type and month."""
    return rank_plants(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, BATCHES)
    )


def cop_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's seven-day rolling mean COP with its historical baseline."""
    return compute_cop_trend(energy_models.build_energy_mart_from_raw(spark, data_dir))


def _hours_with_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    hourly_df = energy_models.compute_hourly_totals(readings).select(
        *ROOM_KEY_COLUMNS,
        col("date").alias("hour_ts"),
        *energy_models.climate_metrics(),
        *energy_models.evaporator_metrics(),
    )
    return hourly_df.join(hourly_ambient(weather), ["plant_id", "hour_ts"], "left")
