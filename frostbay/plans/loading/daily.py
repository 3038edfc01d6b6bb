"""Daily loads. Each day is the last of its run, so stock carries over and is never cleared."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, date_add, posexplode, when

from frostbay.domain import ARRIVAL, DISPATCH, ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of, day_start
from frostbay.functions.values import sum_or_zero
from frostbay.operators.windows import cumulative_window
from frostbay.plans.loading.backfill import backfill, row_count_aggs
from frostbay.plans.loading.loader import DAILY, Loader, in_periods
from frostbay.sources import state
from frostbay.sources.lake import Lake
from frostbay.workspace import output_folder, run_concurrently


def daily_chunk_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fruit: str | None = None,
    last_day: date | None = None,
    days_per_step: int = 92,
) -> DataFrame:
    """Load all pending days into date partitions and report each room's end-of-day queues.

    Restarting with the same `out_dir` resumes from the saved states.
    """
    loader = Loader(
        spark, data_dir, Lake(spark, output_folder(spark, out_dir)), DAILY, fruit
    )
    periods, activity = backfill(loader, last_day, days_per_step)
    return _build_daily_report(periods, activity)


def daily_load_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fruit: str | None = None,
) -> DataFrame:
    """Load each room's next pending day and report its end-of-day queue."""
    loader = Loader(
        spark, data_dir, Lake(spark, output_folder(spark, out_dir)), DAILY, fruit
    )
    states, _ = run_concurrently(spark, loader.states, loader.quarantine_saves)
    periods = states.withColumn(
        "period_end", day_start(date_add(day_of("next_start"), 1))
    )
    loaded = in_periods(loader.landed(loader.load(periods)), periods, "ts")
    all_rooms = periods.select(*ROOM_KEY_COLUMNS, col("next_start").alias("ts"))
    return _build_daily_report(
        periods, loaded.unionByName(all_rooms, allowMissingColumns=True)
    )


def _build_daily_report(opening_states: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute each room's daily queue metrics from its opening state and loaded rows.

    Batches close in FIFO order, so the running count of closed batches identifies the queue head.
    """

    def sum_mass(event_type: str) -> Column:
        return sum_or_zero(when(col("event_type") == event_type, col("mass_kg")))

    daily_totals = activity.groupBy(*ROOM_KEY_COLUMNS, day_of("ts").alias("date")).agg(
        *row_count_aggs(),
        sum_mass(DISPATCH).alias("dispatched_kg"),
        sum_mass(ARRIVAL).alias("arrived_kg"),
        count_if(col("event_type") == ARRIVAL).alias("arrivals"),
    )
    running_window = cumulative_window(ROOM_KEY_COLUMNS, "date")
    running_totals = {
        "arrived": F.sum("arrivals").over(running_window),
        "closed": F.sum("batch_rows").over(running_window),
        "gained_kg": F.sum(col("arrived_kg") - col("dispatched_kg")).over(
            running_window
        ),
    }
    opening_metrics = opening_states.select(
        *ROOM_KEY_COLUMNS, "next_batch_id", *state.queue_metrics()
    )
    queue_heads = opening_states.select(
        *ROOM_KEY_COLUMNS, posexplode("queue.batch_id").alias("closed", "carried_head")
    )
    carried_count = col("open_batches")
    closed_count = col("closed")
    open_count = carried_count + col("arrived") - closed_count
    new_head_id = when(
        open_count > 0, col("next_batch_id") + closed_count - carried_count
    )
    open_mass = when(open_count > 0, col("open_mass_kg") + col("gained_kg")).otherwise(
        0.0
    )
    return (
        daily_totals.withColumns(running_totals)
        .join(opening_metrics, list(ROOM_KEY_COLUMNS))
        .join(queue_heads, [*ROOM_KEY_COLUMNS, "closed"], "left")
        .select(
            *daily_totals.drop("arrived_kg", "arrivals").columns,
            (col("next_batch_id") + col("arrived")).alias("next_batch_id"),
            open_count.alias("open_batches"),
            open_mass.alias("open_mass_kg"),
            coalesce("carried_head", new_head_id).alias("head_batch_id"),
        )
    )
