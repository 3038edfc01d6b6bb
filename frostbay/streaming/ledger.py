"""Stream weighings into the FIFO ledger. Micro-batches must arrive in event-time order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.operators import bookkeeping, fifo
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import STATES, WEIGHINGS
from frostbay.streaming.replay import catch_up
from frostbay.streaming.runner import StreamSource, read_output, start_stateful
from frostbay.workspace import materialize, output_folder

LEDGER = "live_ledger"
LEDGER_SCHEMA = (
    "plant_id string, fruit_type string, seq bigint, event_type string, batch_id bigint, "
    "event_ts timestamp_ntz, mass_kg double, quality_grade string, tunnel_exit_temp_c double"
)


def start_ledger(
    weighings: StreamSource, saves: DataFrame, root: str, keep_running: bool = False
) -> StreamingQuery:
    """Append each micro-batch's events to the ledger, initialising room state from `saves`."""

    def update_state(
        batch_df: DataFrame, state_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        if state_df is None:
            null_weighing = lit(None).cast("struct<ts timestamp_ntz, seq bigint>")
            state_df = state.restore_states(saves).drop("save_id", "saved_at")
            state_df = state_df.withColumn("last_weighing", null_weighing)
        return apply_micro_batch(batch_df, state_df)

    return start_stateful(weighings, root, LEDGER, update_state, keep_running)


def apply_micro_batch(
    batch_df: DataFrame, state_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a micro-batch's events and the updated room states, including `last_weighing`.

    A day is only known to be over once a later one begins. Each room's last weighing is therefore
    replayed in the next micro-batch with no mass change, so that the end-of-day dispatch can be
    attributed to it. A micro-batch that overlaps the time already processed fails, because events
    cannot be retracted. Rooms with no weighings in the micro-batch keep their state unchanged.
    """
    bounds_df = batch_df.groupBy(*ROOM_KEY_COLUMNS).agg(
        F.min("ts").alias("oldest_ts"), F.max(struct("ts", "seq")).alias("newest")
    )
    out_of_order_error = raise_error(
        concat_ws(" ", lit("weighings delivered out of order for"), *ROOM_KEY_COLUMNS)
    )
    validated_newest = when(
        expr("oldest_ts <= last_weighing.ts"), out_of_order_error
    ).otherwise(col("newest"))
    active_rooms_df = state.fill_initial_state(
        bounds_df.join(state_df, list(ROOM_KEY_COLUMNS), "left")
    )
    initial_state_df = materialize(
        active_rooms_df.withColumn("newest", validated_newest).drop("oldest_ts")
    )
    last_weighings_df = initial_state_df.select(*ROOM_KEY_COLUMNS, "last_weighing.*")
    movements_df = materialize(
        fifo.allocate_fifo(
            batch_df.unionByName(last_weighings_df, allowMissingColumns=True),
            initial_state_df,
        )
    )
    updated_rooms_df = initial_state_df.withColumn(
        "last_weighing", greatest("last_weighing", "newest")
    ).drop("newest")
    idle_rooms_df = state_df.join(initial_state_df, list(ROOM_KEY_COLUMNS), "left_anti")
    new_state_df = bookkeeping.compute_final_states(
        movements_df, updated_rooms_df
    ).unionByName(idle_rooms_df)
    return bookkeeping.build_ledger_events(movements_df), new_state_df


def stream_fifo_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Stream the historical weighings and any later micro-batches, and return the ledger."""
    root = output_folder(spark, out_dir)
    saves = read_input(spark, data_dir, STATES)
    start_stream = partial(start_ledger, saves=saves, root=root, keep_running=True)
    catch_up(spark, data_dir, WEIGHINGS, "ts", root, deliveries, start_stream)
    return read_output(spark, root, LEDGER, LEDGER_SCHEMA)
