"""Reconciliation and consistency checks for the inventory ledger and the batch table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, isnotnull, when

from frostbay.domain import (
    AUDIT_TOLERANCE_KG,
    DISPATCH_EOD,
    DISPATCH,
    EVENT_TYPES,
    ROOM_KEY_COLUMNS,
)
from frostbay.functions.values import sum_or_zero
from frostbay.operators.movements import is_arrival
from frostbay.plans.warehouse.batch_models import is_closed
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import BATCHES, EVENTS, STATES

# Rule name -> (later, earlier) timestamp columns. The first must not precede the second.
TIME_ORDER_RULES = {
    "first_before_arrival": ("first_dispatch_ts", "arrival_ts"),
    "final_before_first": ("final_dispatch_ts", "first_dispatch_ts"),
    "final_before_arrival": ("final_dispatch_ts", "arrival_ts"),
}

_BATCH_KEY = [*ROOM_KEY_COLUMNS, "batch_id"]
_BATCH_TIMES = ("arrival_ts", "first_dispatch_ts", "final_dispatch_ts")


def check_mass_balance(events: DataFrame, saves: DataFrame) -> DataFrame:
    """Check per room that inbound mass equals outbound mass plus the open mass in its saved state.

    Events are deliberately not deduplicated, because this check is meant to expose duplicates.
    """
    ledger_totals = events.groupBy(*ROOM_KEY_COLUMNS).agg(
        _sum_mass_where(is_arrival()).alias("arrived_kg"),
        _sum_mass_where(col("event_type") == DISPATCH).alias("dispatched_kg"),
        _sum_mass_where(col("event_type") == DISPATCH_EOD).alias("cleared_kg"),
        _sum_mass_where(~col("event_type").isin(*EVENT_TYPES)).alias("other_kg"),
    )
    open_inventory = (
        state.restore_states(saves)
        .select(*ROOM_KEY_COLUMNS, *state.queue_metrics())
        .selectExpr(*ROOM_KEY_COLUMNS, "open_mass_kg AS open_kg")
    )
    return (
        ledger_totals.join(open_inventory, list(ROOM_KEY_COLUMNS), "full")
        .fillna(0.0)
        .withColumn(
            "imbalance_kg", expr("arrived_kg - dispatched_kg - cleared_kg - open_kg")
        )
        .withColumn("is_balanced", F.abs("imbalance_kg") <= AUDIT_TOLERANCE_KG)
    )


def find_time_order_violations(batches: DataFrame) -> DataFrame:
    """Return batch rows that violate any of `TIME_ORDER_RULES`. Null timestamps violate no rule."""
    flags = [
        (col(later) < col(earlier)).eqNullSafe(True).alias(rule)
        for rule, (later, earlier) in TIME_ORDER_RULES.items()
    ]
    flagged = batches.select(*ROOM_KEY_COLUMNS, "batch_id", *_BATCH_TIMES, *flags)
    return flagged.where(" OR ".join(TIME_ORDER_RULES))


def reconcile_batches(events: DataFrame, batches: DataFrame) -> DataFrame:
    """Reconcile the ledger with closed batches, returning each mismatch's most severe `finding`."""
    mass_diffs = {
        "arrival_gap_kg": col("arrived_kg") - col("initial_kg"),
        "dispatch_gap_kg": col("dispatched_kg") - col("shipped_kg"),
    }
    finding = (
        when(col("event_rows") == 0, "no_events")
        .when(col("batch_rows") == 0, "no_closed_row")
        .when(greatest("batch_rows", "arrivals") > 1, "reused_id")
        .when(greatest(*map(F.abs, mass_diffs)) > AUDIT_TOLERANCE_KG, "mass")
        .when(
            ~expr(" AND ".join(f"{name} <=> booked_{name}" for name in _BATCH_TIMES)),
            "time",
        )
    )
    return (
        _summarize_ledger_batches(events)
        .join(_summarize_closed_batches(batches), _BATCH_KEY, "full")
        .fillna(0)
        .withColumns(mass_diffs)
        .select(
            *_BATCH_KEY,
            finding.alias("finding"),
            "event_rows",
            "batch_rows",
            *mass_diffs,
        )
        .where(isnotnull("finding"))
    )


def ledger_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each room's arrived mass equals the mass dispatched, cleared and still open."""
    return check_mass_balance(
        read_input(spark, data_dir, EVENTS), read_input(spark, data_dir, STATES)
    )


def batch_time_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose arrival, first dispatch and final dispatch are out of order."""
    return find_time_order_violations(read_input(spark, data_dir, BATCHES))


def ledger_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches that do not match between the event ledger and the batch table."""
    return reconcile_batches(
        read_input(spark, data_dir, EVENTS), read_input(spark, data_dir, BATCHES)
    )


def _summarize_ledger_batches(events: DataFrame) -> DataFrame:
    """Deduplicate ledger events of known types and aggregate them by batch key."""
    event_ts = col("event_ts")
    return (
        events.where(col("event_type").isin(*EVENT_TYPES))
        .distinct()
        .groupBy(*_BATCH_KEY)
        .agg(
            count("*").alias("event_rows"),
            count_if(is_arrival()).alias("arrivals"),
            _sum_mass_where(is_arrival()).alias("arrived_kg"),
            _sum_mass_where(col("event_type") == DISPATCH).alias("dispatched_kg"),
            F.min(when(is_arrival(), event_ts)).alias("booked_arrival_ts"),
            F.min(when(~is_arrival(), event_ts)).alias("booked_first_dispatch_ts"),
            F.max(when(~is_arrival(), event_ts)).alias("booked_final_dispatch_ts"),
        )
    )


def _summarize_closed_batches(batches: DataFrame) -> DataFrame:
    """Deduplicate closed batch rows and aggregate them by batch key."""
    return (
        batches.where(is_closed())
        .distinct()
        .groupBy(*_BATCH_KEY)
        .agg(
            count("*").alias("batch_rows"),
            F.sum("mass_kg_initial").alias("initial_kg"),
            F.sum(col("mass_kg_initial") - col("mass_kg_remaining")).alias(
                "shipped_kg"
            ),
            *[F.min(name).alias(name) for name in _BATCH_TIMES],
        )
    )


def _sum_mass_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("mass_kg")))
