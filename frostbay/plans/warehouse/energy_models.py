"""Aggregate telemetry readings into hourly models, daily models and the energy mart.

Readings are aggregated once, into sums and counts per room and hour. This reduces the data
360-fold before the only large shuffle. Every model is derived from these totals, which are
additive across deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    try_divide,
    when,
)

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of, hour_start
from frostbay.functions.refrigeration import reading_kwh, sensible_cooling_kw
from frostbay.functions.values import clamp
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import CALLS, TELEMETRY
from frostbay.sources.tables import store
from frostbay.workspace import output_folder

# An hourly COP is plausible only if power was measured and the ratio is physically possible.
MIN_COOLING_POWER_KW = 0.01
MAX_PLAUSIBLE_COP = 2.5

# Hourly and daily models both name their period column `date`.
PERIOD_KEY = (*ROOM_KEY_COLUMNS, "date")

_CLIMATE_COLUMNS = ("t_room", "t_pulp", "rh_room", "co2_ppm", "o2_pct")


def compute_hourly_totals(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate readings by room and hour.

    Returns the `readings` count, `sum_<name>` and `count_<name>` for each metric, and `extra_aggs`.
    """
    is_cooling = col("cooling_call") == 1
    cooling_kw = sensible_cooling_kw(
        col("m_dot_evap_air_kg_s"), col("t_evap_in_air"), col("t_evap_out_air")
    )
    derived_columns = {
        "cooling_kw": when(is_cooling, cooling_kw),
        "cooling_power": when(is_cooling, col("w_compressor_kw")),
    }
    totals = [
        expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in (*_CLIMATE_COLUMNS, *CALLS, "w_compressor_kw", *derived_columns)
        for agg_func in ("sum", "count")
    ]
    counts = [
        count("*").alias("readings"),
        count_if(is_cooling).alias("cooling_readings"),
    ]
    grouped = readings.withColumns(derived_columns).groupBy(
        *ROOM_KEY_COLUMNS, hour_start("datetime").alias("date")
    )
    return grouped.agg(*counts, *totals, *extra_aggs)


def climate_metrics() -> list[Column]:
    """Return mean climate, energy and duty cycle columns over `compute_hourly_totals` output."""
    return [
        *[_mean(name).alias(f"avg_{name}") for name in _CLIMATE_COLUMNS],
        reading_kwh("sum_w_compressor_kw").alias("compressor_energy_kwh"),
        _mean("cooling_call").alias("one_hour_duty_cycle_cooling"),
        _mean("humidifier_call").alias("one_hour_duty_cycle_humidifier"),
    ]


def evaporator_metrics() -> list[Column]:
    """Return columns for hourly output, power and COP while cooling. COP is a ratio of means."""
    output = _mean("cooling_kw")
    power = _mean("cooling_power")
    return [
        output.alias("q_sensible_kw"),
        power.alias("w_compressor_kw"),
        try_divide(output, power).alias("cop"),
    ]


def build_telemetry_hourly(totals: DataFrame) -> DataFrame:
    """Build the hourly climate table."""
    return totals.select(*PERIOD_KEY, *climate_metrics())


def build_evaporator_hourly(totals: DataFrame) -> DataFrame:
    """Build the hourly evaporator table, keeping only hours with cooling."""
    return totals.where("cooling_readings > 0").select(
        *PERIOD_KEY, *evaporator_metrics()
    )


def build_energy_daily(hourly: DataFrame) -> DataFrame:
    """Aggregate the hourly climate table by day. Duty cycles weight all recorded hours equally."""
    return _group_by_day(hourly).agg(*_daily_energy_aggs())


def build_energy_overview(daily: DataFrame, evaporator: DataFrame) -> DataFrame:
    """Build the mart from the daily and evaporator tables, dropping days with no plausible COP."""
    performance = _group_by_day(evaporator.where(_is_plausible_cop())).agg(
        *_daily_performance_aggs()
    )
    return _select_mart_columns(daily.join(performance, list(PERIOD_KEY)))


def build_energy_overview_from_totals(totals: DataFrame) -> DataFrame:
    """Build the energy mart directly from `compute_hourly_totals` output, avoiding a join."""
    hourly = totals.select(*PERIOD_KEY, *climate_metrics(), *evaporator_metrics())
    daily = _group_by_day(hourly).agg(*_daily_energy_aggs(), *_daily_performance_aggs())
    return _select_mart_columns(daily.where(isnotnull("daily_avg_sensible_cop")))


def build_energy_mart_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the energy mart from raw readings in a single scan, without writing any tables."""
    return build_energy_overview_from_totals(
        compute_hourly_totals(read_input(spark, data_dir, TELEMETRY))
    )


def int_telemetry_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each room's hourly climate, compressor energy and duty cycles."""
    hourly = build_telemetry_hourly(
        compute_hourly_totals(read_input(spark, data_dir, TELEMETRY))
    )
    return store(hourly, f"{output_folder(spark, out_dir)}/int_telemetry_hourly")


def int_evaporator_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each room's hourly sensible cooling, power and COP while cooling is on."""
    cooling_readings = read_input(spark, data_dir, TELEMETRY).where("cooling_call = 1")
    hourly = build_evaporator_hourly(compute_hourly_totals(cooling_readings))
    return store(hourly, f"{output_folder(spark, out_dir)}/int_evaporator_hourly")


def int_energy_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each room's daily compressor energy and duty cycles."""
    daily = build_energy_daily(
        build_telemetry_hourly(
            compute_hourly_totals(read_input(spark, data_dir, TELEMETRY))
        )
    )
    return store(daily, f"{output_folder(spark, out_dir)}/int_energy_daily")


def mart_energy_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the energy mart: each room's daily energy, cooling duty cycle and mean sensible COP."""
    mart = build_energy_mart_from_raw(spark, data_dir)
    return store(mart, f"{output_folder(spark, out_dir)}/mart_energy_overview")


def _mean(name: str) -> Column:
    return expr(f"try_divide(sum_{name}, count_{name})")


def _group_by_day(hourly: DataFrame) -> GroupedData:
    return hourly.groupBy(*ROOM_KEY_COLUMNS, day_of("date").alias("date"))


def _is_plausible_cop() -> Column:
    return (col("w_compressor_kw") > MIN_COOLING_POWER_KW) & (
        col("cop") <= MAX_PLAUSIBLE_COP
    )


def _daily_energy_aggs() -> list[Column]:
    return [
        F.sum("compressor_energy_kwh").alias("daily_compressor_energy_kwh"),
        avg("one_hour_duty_cycle_cooling").alias("daily_one_hour_duty_cycle_cooling"),
        avg("one_hour_duty_cycle_humidifier").alias(
            "daily_one_hour_duty_cycle_humidifier"
        ),
    ]


def _daily_performance_aggs() -> list[Column]:
    is_plausible = _is_plausible_cop()
    return [
        clamp(avg(when(is_plausible, col("cop"))), low=0.0).alias(
            "daily_avg_sensible_cop"
        ),
        avg(when(is_plausible, col("q_sensible_kw"))).alias("daily_avg_q_sensible_kw"),
    ]


def _select_mart_columns(daily: DataFrame) -> DataFrame:
    return daily.drop("daily_one_hour_duty_cycle_humidifier")
