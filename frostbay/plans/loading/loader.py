"""Shared load step: process one period per room from raw input into table partitions and state."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
)

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import (
    day_of,
    following_day,
    following_month,
    is_in_time_ranges,
    month_of,
    next_month_start,
)
from frostbay.operators import bookkeeping, fifo
from frostbay.operators.reshape import union_all
from frostbay.sources import state
from frostbay.sources.frames import explode_frames, get_invalid_frames
from frostbay.sources.inputs import read_input
from frostbay.sources.lake import Lake
from frostbay.sources.provenance import LOAD, is_loaded, with_writer
from frostbay.sources.schemas import (
    BATCHES,
    EVENTS,
    FRAMES,
    STATES,
    TELEMETRY,
    WEIGHINGS,
)
from frostbay.sources.tables import Table
from frostbay.workspace import MAX_BROADCAST_BYTES, materialize, run_concurrently

# Timestamp column that assigns a row to a period. A batch is written by the load that closes it.
LOAD_TIME_COLUMNS = {
    TELEMETRY: "datetime",
    EVENTS: "event_ts",
    BATCHES: "final_dispatch_ts",
}

# A room key and its period bounds take about 100 bytes.
_MAX_BROADCAST_PERIODS = MAX_BROADCAST_BYTES // 100


@dataclass(frozen=True)
class Cadence:
    """The interval covered by one run, which determines its partitions and the days it clears."""

    run_of: Callable[[Column | str], Column]
    following: Callable[[date], date]
    drops: Callable[..., Table]
    folder: str


MONTHLY = Cadence(month_of, following_month, Lake.monthly_drops, folder="month")
DAILY = Cadence(day_of, following_day, Lake.daily_drops, folder="date")


@dataclass(frozen=True)
class Loader:
    """Loads pending input from `data_dir` into a lake, optionally filtered to one fruit.

    It operates on *periods*: states with an additional `period_end` column. A room's period is the
    half-open interval [`next_start`, `period_end`), which must end at midnight on a run boundary.

    The input includes late-arriving rows already ingested into the lake, plus any passed in `late`.
    Set `rooms` to restrict it to a subset of rooms.
    """

    spark: SparkSession
    data_dir: str
    lake: Lake
    cadence: Cadence
    fruit: str | None = None
    rooms: DataFrame | None = None
    late: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read an input table, filtered to the selected fruit and rooms."""
        return self._narrowed(self._whole_input(name))

    def states(self, resume: bool = True) -> DataFrame:
        """Restore each room's state. With `resume`, include snapshots that loads wrote to the lake."""
        snapshots = self.read(STATES)
        if resume:
            snapshots = snapshots.unionByName(self._narrowed(self.lake.saves()))
        return materialize(
            state.restore_states(snapshots, self.read(WEIGHINGS), self.read(FRAMES))
        )

    def quarantine_saves(self) -> None:
        """Quarantine unreadable state snapshots."""
        self.lake.quarantine(
            STATES, state.get_invalid_saves(self.read(STATES)), "save_id"
        )

    def runs_with_input(self) -> list[date]:
        """Return the sorted start dates of the runs (months or days) with input for any fruit."""
        weighing_times = self._whole_input(WEIGHINGS).select("ts")
        frame_times = self._whole_input(FRAMES).select("minute_ts")
        runs = (
            weighing_times.union(frame_times)
            .select(self.cadence.run_of("ts"))
            .distinct()
        )
        return sorted(run for (run,) in runs.collect())

    def drops(self, name: str) -> Table:
        """Return the partitioned raw table that a load writes for `name`."""
        return self.cadence.drops(self.lake, name, LOAD_TIME_COLUMNS[name])

    def load(
        self,
        periods: DataFrame,
        runs: Sequence[date] | None = None,
        save_every_month: bool = False,
    ) -> list[date]:
        """Load the periods and return the start dates of the runs that they overlap.

        Partitions are written for every run, even if empty. If `runs` lists the runs with input,
        all others are skipped instead, and their partitions are neither read nor written.

        New rows overwrite the output of earlier loads for the same periods, as well as existing
        readings and batches with the same key. All other rows are preserved. All three tables are
        staged before any is published, and states are committed last, so an interruption never
        leaves a state ahead of its data.
        """
        periods = periods.where("next_start < period_end")
        partitions, covered_runs = self._reach(periods, runs)
        if not covered_runs and periods.isEmpty():
            return []
        frames = self.read(FRAMES).where(self.in_runs("minute_ts", covered_runs))
        filter_by_period = partial(
            in_periods, periods=periods, are_few=_can_broadcast(periods)
        )

        def stage_table(name: str, rows: DataFrame) -> str:
            time_column = LOAD_TIME_COLUMNS[name]
            return self.lake.traced(name, self.cadence.drops, time_column).draft_load(
                with_writer(rows, LOAD, self.cadence.run_of(time_column)),
                partitions,
                own=lambda existing, how: filter_by_period(
                    existing, time=time_column, how=how, only=is_loaded()
                ),
                expected=partitions if runs is None else (),
            )

        def stage_ledger() -> list:
            weighings = self.read(WEIGHINGS).where(self.in_runs("ts", covered_runs))
            movements = materialize(
                fifo.allocate_fifo(weighings, periods, self.cadence.run_of)
            )
            return run_concurrently(
                self.spark,
                lambda: stage_table(EVENTS, bookkeeping.build_ledger_events(movements)),
                lambda: stage_table(
                    BATCHES, bookkeeping.build_closed_batches(movements)
                ),
                lambda: self.lake.states.draft_append(
                    with_writer(
                        _build_state_snapshots(movements, periods, save_every_month),
                        LOAD,
                    )
                ),
            )

        (events_version, batches_version, states_version), telemetry_version, _ = (
            run_concurrently(
                self.spark,
                stage_ledger,
                lambda: stage_table(
                    TELEMETRY, filter_by_period(explode_frames(frames), time="datetime")
                ),
                lambda: self.lake.quarantine(
                    FRAMES, get_invalid_frames(frames), "frame_id"
                ),
            )
        )
        for name, version in (
            (TELEMETRY, telemetry_version),
            (EVENTS, events_version),
            (BATCHES, batches_version),
        ):
            self.drops(name).publish(version)
        self.lake.states.publish(states_version)
        return covered_runs

    def landed(self, runs: Sequence[date]) -> DataFrame:
        """Union the rows loaded for `runs` into one narrow table, listing only their partitions.

        The result has the room key, `raw_table`, the row's timestamp as `ts`, and, for events,
        `event_type` and `mass_kg`.
        """

        def read_loaded_rows(name: str) -> DataFrame:
            table = self.drops(name)
            time_column = LOAD_TIME_COLUMNS[name]
            partitions = [
                table.layout.matching(**{self.cadence.folder: run}) for run in runs
            ]
            extra_columns = ("event_type", "mass_kg") if name == EVENTS else ()
            rows = table.scan(partitions).where(
                is_loaded() & self.in_runs(time_column, runs)
            )
            return rows.selectExpr(
                *ROOM_KEY_COLUMNS,
                f"'{name}' AS raw_table",
                f"{time_column} AS ts",
                *extra_columns,
            )

        return self._narrowed(union_all(map(read_loaded_rows, LOAD_TIME_COLUMNS)))

    def in_runs(self, time: str, runs: Sequence[date]) -> Column:
        """Build a predicate that checks whether `time` falls within `runs`.

        Literal bounds can be pushed down to the Parquet scan, unlike per-room period bounds.
        """
        return is_in_time_ranges(
            time, [(run, self.cadence.following(run)) for run in runs]
        )

    def _whole_input(self, name: str) -> DataFrame:
        inputs = [read_input(self.spark, self.data_dir, name)]
        if (late_table := self.lake.late_input(name)).is_readable():
            inputs.append(late_table.read())
        return union_all(inputs + [self.late[name]] if name in self.late else inputs)

    def _narrowed(self, rows: DataFrame) -> DataFrame:
        if self.rooms is not None:
            rows = rows.join(self.rooms, list(ROOM_KEY_COLUMNS), "left_semi").select(
                *rows.columns
            )
        return (
            rows if self.fruit is None else rows.where(col("fruit_type") == self.fruit)
        )

    def _reach(
        self, periods: DataFrame, runs: Sequence[date] | None
    ) -> tuple[list[str], list[date]]:
        """Return the partition paths (the same in each table) and runs that the periods overlap."""
        layout = self.drops(TELEMETRY).layout
        run_key = self.cadence.folder
        days = periods.select(
            "fruit_type", _explode_period_days().alias(LOAD_TIME_COLUMNS[TELEMETRY])
        )
        partition_specs = [
            spec
            for spec in layout.labels_of(days)
            if runs is None or spec[run_key] in runs
        ]
        return sorted(map(layout.folder, partition_specs)), sorted(
            {spec[run_key] for spec in partition_specs}
        )


def in_periods(
    rows: DataFrame,
    periods: DataFrame,
    time: str,
    how: str = "left_semi",
    only: Column | None = None,
    are_few: bool | None = None,
) -> DataFrame:
    """Return rows that match `only` and fall in their room's period, or the rest with `left_anti`.

    If `are_few` is true, the periods are broadcast to avoid a shuffle; if unset, they are counted
    to decide. Without a broadcast, rows matching `only` are joined on room and day, which reduces
    skew from high-volume rooms.
    """
    bounds = periods.where("next_start < period_end").select(
        *[col(key).alias(f"_{key}") for key in ROOM_KEY_COLUMNS],
        "next_start",
        "period_end",
    )
    same_room = " AND ".join(f"{key} = _{key}" for key in ROOM_KEY_COLUMNS)
    start_condition = expr(f"{same_room} AND {time} >= next_start")
    matches_filter = lit(True) if only is None else coalesce(only, lit(False))
    are_few = _can_broadcast(bounds) if are_few is None else are_few
    if are_few:
        is_in_period = start_condition & (day_of(time) < day_of("period_end"))
        return rows.join(broadcast(bounds), is_in_period & matches_filter, how)
    period_days = bounds.withColumn("_day", _explode_period_days())
    joined = rows.where(matches_filter).join(
        period_days, start_condition & (day_of(time) == col("_day")), how
    )
    return joined if how == "left_semi" else joined.union(rows.where(~matches_filter))


def _can_broadcast(periods: DataFrame) -> bool:
    return periods.count() <= _MAX_BROADCAST_PERIODS


def _explode_period_days() -> Column:
    return explode(sequence(day_of("next_start"), date_sub(day_of("period_end"), 1)))


def _build_state_snapshots(
    movements: DataFrame, periods: DataFrame, save_every_month: bool
) -> DataFrame:
    if not save_every_month:
        cutoffs = periods.withColumn("next_start", col("period_end"))
        return state.serialize_states(
            bookkeeping.compute_final_states(movements, cutoffs)
        )
    month_starts = sequence(
        next_month_start("next_start"), "period_end", expr("INTERVAL 1 MONTH")
    )
    cutoffs = periods.withColumn("next_start", explode(month_starts))
    return state.serialize_states(
        bookkeeping.compute_states_at_cutoffs(movements, cutoffs)
    )
