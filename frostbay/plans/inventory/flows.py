"""Reports on inbound and outbound stock per room."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    posexplode,
    try_divide,
    when,
)

from frostbay.domain import ARRIVAL, DISPATCH_EOD, DISPATCH, ROOM_KEY_COLUMNS
from frostbay.functions import seasons
from frostbay.functions.clock import day_of, month_of
from frostbay.functions.values import map_code_to_label, weighted_mean
from frostbay.operators.movements import get_arrivals, is_arrival
from frostbay.plans.fruits import with_fruit_settings
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import EVENTS, FRUITS

FLOW_LABELS = {ARRIVAL: "received", DISPATCH: "shipped", DISPATCH_EOD: "cleared"}


def compute_daily_flows(
    events: DataFrame, labels: Mapping[str, str] = FLOW_LABELS
) -> DataFrame:
    """Aggregate events, batches and mass by room, day and `flow` (null for unmapped event types)."""
    flow = map_code_to_label(col("event_type"), labels).alias("flow")
    return (
        events.distinct()
        .groupBy(*ROOM_KEY_COLUMNS, day_of("event_ts").alias("date"), flow)
        .agg(
            count("*").alias("event_count"),
            count_distinct("batch_id").alias("batch_count"),
            F.sum("mass_kg").alias("mass_kg"),
        )
    )


def compute_intake_temperatures(events: DataFrame, fruits: DataFrame) -> DataFrame:
    """Return the mass-weighted arrival temperature and the fruit's target per room and day."""
    daily_intake = (
        get_arrivals(events)
        .groupBy(*ROOM_KEY_COLUMNS, day_of("event_ts").alias("date"))
        .agg(
            count("*").alias("arrivals"),
            F.sum("mass_kg").alias("intake_kg"),
            weighted_mean(col("tunnel_exit_temp_c"), col("mass_kg")).alias(
                "intake_temp_c"
            ),
            F.max("tunnel_exit_temp_c").alias("max_temp_c"),
        )
    )
    return with_fruit_settings(
        daily_intake, fruits, "tunnel_exit_fruit_temp", keep_unknown=True
    ).select(
        *daily_intake.columns, col("tunnel_exit_fruit_temp").alias("target_temp_c")
    )


def compare_to_plan(
    movements: DataFrame,
    fruits: DataFrame,
    condition: Column,
    profile: Sequence[float],
    metric: str,
) -> DataFrame:
    """Compare counts of movements matching `condition` to `profile` by room, month and hour of day.

    Expected counts cover only days on which the room had a movement of any type. The last output
    columns are `expected_<metric>s`, `actual_<metric>s` and their ratio, `<metric>_index`.
    """
    hourly_counts_sql = ", ".join(
        f"count_if(counted_hour = {hour})" for hour in range(24)
    )
    monthly_counts = (
        movements.withColumn("counted_hour", when(condition, F.hour("event_ts")))
        .groupBy(*ROOM_KEY_COLUMNS, month_of("event_ts").alias("month"))
        .agg(
            expr(
                "bigint(bit_count(bit_or(shiftleft(1L, day(event_ts))))) AS active_days"
            ),
            expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
    )
    weight = seasons.season_weight(
        col("monthly_weight"), col("yearly_weight"), col("month")
    )
    hourly_counts = (
        with_fruit_settings(monthly_counts, fruits, "monthly_weight", "yearly_weight")
        .withColumn("weight", weight)
        .select("*", posexplode("by_hour").alias("hour_of_day", "actual"))
    )
    expected_per_day = seasons.expected_movements(
        profile, col("hour_of_day"), col("weight")
    )
    expected = col("active_days") * expected_per_day
    return hourly_counts.select(
        *ROOM_KEY_COLUMNS,
        "month",
        "hour_of_day",
        "active_days",
        "weight",
        expected.alias(f"expected_{metric}s"),
        col("actual").alias(f"actual_{metric}s"),
        try_divide("actual", expected).alias(f"{metric}_index"),
    )


def ledger_daily_flows(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = FLOW_LABELS
) -> DataFrame:
    """Report the mass received, shipped and force-cleared per room and day."""
    return compute_daily_flows(read_input(spark, data_dir, EVENTS), labels)


def intake_temperature_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily intake temperature against the fruit's pre-cooling target."""
    return compute_intake_temperatures(
        read_input(spark, data_dir, EVENTS), read_input(spark, data_dir, FRUITS)
    )


def expected_vs_actual_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's arrivals by month and hour of day with the seasonal plan."""
    events = read_input(spark, data_dir, EVENTS).distinct()
    fruits = read_input(spark, data_dir, FRUITS)
    return compare_to_plan(
        events, fruits, is_arrival(), seasons.ARRIVALS_PER_HOUR, "arrival"
    )


def expected_vs_actual_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's shipments by month and hour of day with the seasonal plan.

    Dispatches with the same room and timestamp count as one shipment, regardless of batch count.
    """
    events = (
        read_input(spark, data_dir, EVENTS)
        .select(*ROOM_KEY_COLUMNS, "event_ts", "event_type")
        .distinct()
    )
    fruits = read_input(spark, data_dir, FRUITS)
    is_dispatch = col("event_type") == DISPATCH
    return compare_to_plan(
        events, fruits, is_dispatch, seasons.SHIPMENTS_PER_HOUR, "shipment"
    )
