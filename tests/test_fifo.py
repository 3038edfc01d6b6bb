"""Tests for FIFO inventory allocation."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from frostbay.functions.clock import day_of, month_of
from frostbay.operators import bookkeeping, fifo
from frostbay.plans.loading import run_state_save
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import STATES, WEIGHINGS
from frostbay.workspace import materialize
from tests import samples
from tests.comparing import assert_same_rows, rows_of, run_reference_sql
from tests.samples import at, queued_batch

DAY_1 = "2024-01-30T08:00"
DAY_2 = "2024-01-31T08:00"
NEXT_MONTH = "2024-02-02T08:00"

# Each case uses a separate room and lists its weighings as (day, kg), one minute apart.
CASES = {
    "oldest first": [(DAY_1, 5), (DAY_1, 7), (DAY_1, -8)],
    "too much asked": [(DAY_1, 4), (DAY_1, -10), (DAY_1, 3), (DAY_1, -1)],
    "cleared": [(DAY_1, 5), (DAY_1, -2), (DAY_1, 0), (DAY_2, None)],
    "carried": [(DAY_1, 5), (DAY_1, -4)],
    "tenths": [(DAY_1, 0.1), (DAY_1, 0.2), (DAY_1, 9), (DAY_1, -(0.1 + 0.2))],
    "sliver left": [(DAY_1, 1), (DAY_1, -(1 - 5e-10)), (DAY_2, 0)],
    "feather": [(DAY_1, 1e-20), (DAY_1, 2), (DAY_1, -1)],
    "three days": [(DAY_1, 5), (DAY_2, 6), (NEXT_MONTH, -8)],
}
QUEUE = [
    queued_batch(
        9, "2024-01-02T00:00:00", 1.0, first_dispatch_ts="2024-01-03T00:00:00"
    ),
    queued_batch(3, "2024-01-04T00:00:00", 2.0, first_dispatch_ts="NaT"),
]


@pytest.fixture(scope="module")
def book(spark):
    rows = [
        samples.weighing(100 * room_index + step, at(day, 60 * step), kg, plant_id=name)
        for room_index, (name, steps) in enumerate(CASES.items())
        for step, (day, kg) in enumerate(steps)
    ]
    weighings = samples.to_spark_df(spark, samples.to_arrow_table(WEIGHINGS, rows))
    saves = [samples.save(1, "2024-01-30T00:00:00", 20, QUEUE, plant_id="carried")]
    initial_states = state.restore_states(
        samples.to_spark_df(spark, samples.to_arrow_table(STATES, saves)), weighings
    )
    return lambda run_of=None: materialize(
        fifo.allocate_fifo(weighings, initial_states, run_of)
    )


@pytest.fixture(scope="module")
def movements(book):
    return book()


def collect_removals(movements) -> dict[str, list[tuple]]:
    events = bookkeeping.build_ledger_events(movements).where("event_type != 'arrival'")
    removals_by_room = defaultdict(list)
    columns = ("plant_id", "seq % 100", "event_type", "batch_id", "mass_kg")
    for room, *event in rows_of(events, *columns):
        removals_by_room[room].append(tuple(event))
    return removals_by_room


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("oldest first", [(2, "dispatch", 1, 5), (2, "dispatch", 2, 3)]),
        ("too much asked", [(1, "dispatch", 1, 4), (3, "dispatch", 2, 1)]),
        ("cleared", [(1, "dispatch", 1, 2), (2, "dispatch_eod", 1, 3)]),
        (
            "carried",
            [(1, "dispatch", 3, 2), (1, "dispatch", 9, 1), (1, "dispatch", 20, 1)],
        ),
        ("tenths", [(3, "dispatch", 1, 0.1), (3, "dispatch", 2, 0.2)]),
        ("sliver left", [(1, "dispatch", 1, 1 - 5e-10)]),
        ("feather", [(2, "dispatch", 1, pytest.approx(0)), (2, "dispatch", 2, 1)]),
    ],
)
def test_removals_are_allocated_in_fifo_order(movements, case, expected):
    assert collect_removals(movements)[case] == expected


@pytest.mark.parametrize(
    ("run_of", "expected"),
    [
        (None, [(0, "dispatch_eod", 1, 5), (1, "dispatch_eod", 2, 6)]),
        (month_of, [(0, "dispatch_eod", 1, 5), (2, "dispatch", 2, 6)]),
        (day_of, [(2, "dispatch", 1, 5), (2, "dispatch", 2, 3)]),
    ],
)
def test_eod_dispatch_skips_last_day_of_each_run(book, run_of, expected):
    assert collect_removals(book(run_of))["three days"] == expected


def test_carried_over_batches_emit_no_arrival_events(movements):
    arrivals = movements.where("plant_id = 'carried' AND event_type = 'arrival'")
    assert rows_of(arrivals, "batch_id") == [(20,)]


def test_closed_batches_preserve_eod_mass_and_carried_over_first_dispatch(movements):
    closed_batches = bookkeeping.build_closed_batches(movements).where(
        "plant_id IN ('carried', 'cleared')"
    )
    columns = (
        "batch_id",
        "mass_kg_remaining",
        "first_dispatch_ts",
        "final_dispatch_ts",
    )
    assert rows_of(closed_batches, *columns) == [
        (1, 3, at(DAY_1, 60), at(DAY_1, 120)),
        (3, 0, at(DAY_1, 60), at(DAY_1, 60)),
        (9, 0, at("2024-01-03"), at(DAY_1, 60)),
    ]


def test_saved_state_matches_reference_queue_and_round_trips(spark, any_dir, out):
    saved = run_state_save(spark, any_dir, out)
    assert_same_rows(
        saved.drop("state_json"), run_reference_sql(any_dir, "closing_state_figures")
    )

    expected_queues = {
        (step["plant_id"], step["fruit_type"]): step["queue"]
        for step in run_reference_sql(any_dir, "single_run_steps")
        .sort_by("step")
        .to_pylist()
    }
    restored = state.restore_states(read_input(spark, out, STATES))
    queues = rows_of(restored, "plant_id", "fruit_type", "queue")
    assert len(queues) == len(expected_queues)
    for plant, fruit, queue in queues:
        expected = [
            {
                **batch,
                "mass_kg_remaining": pytest.approx(
                    batch["mass_kg_remaining"], rel=1e-9
                ),
            }
            for batch in expected_queues[plant, fruit]
        ]
        assert queue == expected
    reserialized = restored.select(state.state_json().alias("state_json"))
    assert rows_of(reserialized, "state_json") == rows_of(saved, "state_json")

    saved_queues = [
        json.loads(text)["active_batches"] for (text,) in rows_of(saved, "state_json")
    ]
    assert all(
        len(b) == 10 and b["final_dispatch_ts"] == "NaT"
        for queue in saved_queues
        for b in queue
    )
