"""Backfill all pending input in resumable steps."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import timestamp_literal
from frostbay.plans.loading.loader import MONTHLY, Loader, in_periods
from frostbay.sources.schemas import BATCHES, EVENTS, TELEMETRY, WEIGHINGS
from frostbay.workspace import run_concurrently

_log = logging.getLogger(__name__)


class BackfillResult(NamedTuple):
    """The periods covered by a backfill, and all weighings and loaded rows within them.

    Both start from the states in the input, so they are unaffected by restarts.
    """

    periods: DataFrame
    activity: DataFrame


def backfill(
    loader: Loader, last_run: date | None, runs_per_step: int
) -> BackfillResult:
    """Load every room through the run starting on `last_run` (default: the last run with input).

    The ledger carries stock between runs within a single Spark job, so runs can be loaded
    `runs_per_step` at a time instead of one by one. The step size does not affect the result: a
    failed run blocks later runs, and all earlier runs are loaded and their state saved.
    """
    if runs_per_step < 1:
        raise ValueError("a step must load at least one run")
    is_resuming = loader.lake.states.exists()
    initial_states, runs, _ = run_concurrently(
        loader.spark,
        lambda: loader.states(resume=False),
        loader.runs_with_input,
        loader.quarantine_saves,
    )
    if last_run is not None:
        runs = [run for run in runs if run < last_run] + [last_run]
    for offset in range(0, len(runs), runs_per_step):
        states = loader.states() if is_resuming or offset else initial_states
        _load_step(loader, states, runs[offset : offset + runs_per_step])

    period_end = (
        timestamp_literal(loader.cadence.following(runs[-1]))
        if runs
        else col("next_start")
    )
    periods = initial_states.withColumn("period_end", period_end)
    weighings = (
        loader.read(WEIGHINGS)
        .where(loader.in_runs("ts", runs))
        .select(*ROOM_KEY_COLUMNS, "ts")
    )
    activity = loader.landed(runs).unionByName(weighings, allowMissingColumns=True)
    return BackfillResult(periods, in_periods(activity, periods, "ts"))


def _load_step(loader: Loader, states: DataFrame, runs: Sequence[date]) -> None:
    """Load several runs together. On failure, bisect and retry to isolate the failing run."""
    periods = states.withColumn(
        "period_end", timestamp_literal(loader.cadence.following(runs[-1]))
    )
    try:
        loader.load(periods, runs, save_every_month=loader.cadence is MONTHLY)
        return
    except Exception as exc:
        if len(runs) == 1:
            raise
        _log.warning(
            "retrying %s to %s in halves after: %.200s", runs[0], runs[-1], exc
        )
    for half in (runs[: len(runs) // 2], runs[len(runs) // 2 :]):
        _load_step(loader, loader.states(), half)


def row_count_aggs() -> list[Column]:
    """Return aggregate expressions that count loaded telemetry, event and batch rows."""
    aliases = {TELEMETRY: "telemetry_rows", EVENTS: "event_rows", BATCHES: "batch_rows"}
    return [
        count_if(col("raw_table") == table).alias(alias)
        for table, alias in aliases.items()
    ]
