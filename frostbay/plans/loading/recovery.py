"""Rebuild a room's carry-over state from its ledger when its snapshots are missing or stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from frostbay.domain import DISPATCH_EOD, DISPATCH, NEGLIGIBLE_KG, ROOM_KEY_COLUMNS
from frostbay.functions.clock import next_month_start
from frostbay.functions.values import build_struct, sum_or_zero
from frostbay.operators.movements import is_arrival, get_stock_movements
from frostbay.sources import state
from frostbay.sources.inputs import read_if_present, read_input
from frostbay.sources.lake import Lake
from frostbay.sources.schemas import EVENTS, STATES
from frostbay.workspace import materialize, output_folder

_BATCH_KEY = [*ROOM_KEY_COLUMNS, "batch_id"]


def run_state_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each room's state from its ledger, and save it if the existing state is unusable.

    The `finding` for the existing state is `missing`, `behind` (older than the ledger), `differs`
    (in batch numbering or open batches), or `agrees`. The first two would reset the numbering or
    reload history, so in those cases the rebuilt state is appended to the lake at `out_dir`.
    Existing snapshots are not modified.
    """
    lake = Lake(spark, output_folder(spark, out_dir))
    restored = state.restore_states(
        read_if_present(spark, data_dir, STATES).unionByName(lake.saves())
    )
    validated = materialize(
        validate_restored_states(
            rebuild_states_from_ledger(read_input(spark, data_dir, EVENTS)), restored
        )
    )
    states_to_save = validated.where("finding IN ('missing', 'behind')")
    if not states_to_save.isEmpty():
        lake.states.append(state.serialize_states(states_to_save))
    return validated.select(
        *ROOM_KEY_COLUMNS,
        "next_start",
        "next_batch_id",
        *state.queue_metrics(),
        state.queue_ids(),
        "finding",
    )


def rebuild_states_from_ledger(events: DataFrame) -> DataFrame:
    """Compute each room's state at the end of the month containing its `last_event_ts`."""
    movements = get_stock_movements(events)
    rooms = movements.groupBy(*ROOM_KEY_COLUMNS).agg(
        F.max("event_ts").alias("last_event_ts"),
        (F.max("batch_id") + 1).alias("next_batch_id"),
    )
    queue_entry = build_struct(since="arrival_ts", batch=struct(*state.QUEUE_FIELDS))
    queue_agg = sort_array(collect_list(queue_entry))["batch"].alias("queue")
    queues = _get_open_batches(movements).groupBy(*ROOM_KEY_COLUMNS).agg(queue_agg)
    states = rooms.withColumn("next_start", next_month_start("last_event_ts"))
    return state.fill_initial_state(states.join(queues, list(ROOM_KEY_COLUMNS), "left"))


def validate_restored_states(rebuilt: DataFrame, restored: DataFrame) -> DataFrame:
    """Return `rebuilt` with the validation `finding` and `saved_at` of each room's restored state."""
    restored_struct = build_struct(
        save="save_id",
        start="next_start",
        next_id="next_batch_id",
        ids="queue.batch_id",
    )
    rebuilt_ids, restored_ids = (
        sort_array(array_distinct(column)) for column in ("queue.batch_id", "own.ids")
    )
    finding = (
        when(isnull("own.save"), "missing")
        .when(col("own.start") <= col("last_event_ts"), "behind")
        .when(
            (col("own.next_id") < col("next_batch_id")) | (restored_ids != rebuilt_ids),
            "differs",
        )
        .otherwise("agrees")
    )
    joined = rebuilt.join(
        restored.select(*ROOM_KEY_COLUMNS, "saved_at", restored_struct.alias("own")),
        list(ROOM_KEY_COLUMNS),
        "left",
    )
    return joined.withColumn("finding", finding).drop("own")


def _get_open_batches(movements: DataFrame) -> DataFrame:
    """Return batches that have mass remaining and have not been cleared.

    Batch IDs can be reused, so take the latest arrival per ID, breaking ties by largest mass.
    """
    arrival = build_struct(
        arrival_ts="event_ts",
        mass_kg_initial="mass_kg",
        tunnel_exit_temp_c="tunnel_exit_temp_c",
        quality_grade="quality_grade",
    )
    latest_arrivals = (
        movements.where(is_arrival())
        .groupBy(*_BATCH_KEY)
        .agg(F.max(arrival).alias("arrival"))
    )
    batches = latest_arrivals.select(*_BATCH_KEY, "arrival.*")
    removals = movements.where(~is_arrival())
    removals = removals.select(*_BATCH_KEY, "event_ts", "event_type", "mass_kg").alias(
        "removal"
    )
    same_batch_key = " AND ".join(
        f"batch.{name} = removal.{name}" for name in _BATCH_KEY
    )
    is_dispatch = col("event_type") == DISPATCH
    return (
        batches.alias("batch")
        .join(removals, expr(f"{same_batch_key} AND event_ts >= arrival_ts"), "left")
        .groupBy(*[f"batch.{name}" for name in batches.columns])
        .agg(
            count_if(col("event_type") == DISPATCH_EOD).alias("clears"),
            sum_or_zero(when(is_dispatch, col("mass_kg"))).alias("dispatched_kg"),
            F.min("event_ts").alias("first_dispatch_ts"),
        )
        .withColumn("mass_kg_remaining", col("mass_kg_initial") - col("dispatched_kg"))
        .where((col("clears") == 0) & (col("mass_kg_remaining") > NEGLIGIBLE_KG))
    )
