"""Tests for loads, reruns and state rebuilds on a lake with history. All data is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from frostbay.plans import loading
from frostbay.plans.loading.rerun import rerun_loaded_months
from frostbay.plans.loading.rollback import roll_back_loads, trace_writers
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.lake import Lake
from frostbay.sources.schemas import BATCHES, EVENTS, STATES, TELEMETRY
from frostbay.sources.tables import Table
from tests import samples
from tests.comparing import assert_same_rows, data_files, rows_of
from tests.failures import match_publish, stopped_at
from tests.lakes import (
    assert_same_raw_tables,
    read_raw_tables,
    create_populated_lake,
    read_saved_states,
)
from tests.samples import at, batch, queued_batch, event, frame, reading, save, weighing

SOUTH = {"plant_id": "south", "fruit_type": "pear"}


@pytest.mark.parametrize(
    "saves", [[], [save(1, "2023-12-01")]], ids=["missing", "behind"]
)
def test_backfill_preserves_history_when_state_is_missing_or_stale(
    spark, tmp_path, saves
):
    duplicate_event = event("2024-01-05T08:00", "arrival", 1, 40.0, quality_grade=None)
    data_dir = samples.write_tables(
        tmp_path,
        run_state=saves,
        telemetry_ext=[reading("2024-01-02")] * 2 + [reading("2024-01-05T09:00")] * 2,
        events_ext=[duplicate_event, duplicate_event],
        batches_ext=[batch(1, "2024-01-02", "2024-01-03")],
        sensor_frames=[frame(1, "2024-01-05T09:00", t_room=[9.0] * 60)],
        mass_delta=[
            weighing(1, "2024-01-05T08:00", 40.0),
            weighing(2, "2024-01-05T10:00", -40.0),
        ],
    )
    lake = create_populated_lake(spark, data_dir, tmp_path / "lake")
    with stopped_at(Table, "publish", match_publish(STATES)):
        loading.backfill_months(spark, data_dir, lake)
    report = loading.backfill_months(spark, data_dir, lake)

    assert rows_of(report, "telemetry_rows", "event_rows", "batch_rows") == [(6, 2, 1)]
    assert (
        rows_of(read_input(spark, lake, TELEMETRY), "t_room")
        == [(2.0,)] * 2 + [(9.0,)] * 6
    )
    assert rows_of(read_input(spark, lake, BATCHES), "day(arrival_ts)") == [(2,), (5,)]
    events = Lake(spark, lake).monthly_drops(EVENTS).scan()
    assert rows_of(events, "event_type", "written_by") == [
        *[("arrival", None)] * 2,
        ("arrival", "load 2024-01-01"),
        ("dispatch", "load 2024-01-01"),
    ]


def test_reload_restores_superseded_rows_when_their_key_is_no_longer_produced(
    spark, tmp_path
):
    history = {
        "run_state": [
            save(1, "2024-02-01", 8, [queued_batch(7, "2024-01-31T00:00", 50.0)])
        ],
        "telemetry_ext": [reading("2024-02-05")] * 2,
        "batches_ext": [
            batch(7, "2024-01-31", None),
            batch(7, "2023-11-01", "2023-11-02"),
        ],
    }
    corrected_dir = samples.write_tables(tmp_path / "corrected", **history)
    incorrect_dir = samples.write_tables(
        tmp_path / "mistaken",
        **history,
        sensor_frames=[frame(1, "2024-02-05", t_room=[9.0] * 60)],
        mass_delta=[weighing(1, "2024-02-05", -50.0)],
    )
    lake = create_populated_lake(spark, corrected_dir, tmp_path / "lake")
    november_partition = f"{lake}/{BATCHES}.parquet/fruit=plum/month=2023-11-01"
    original_tables = read_raw_tables(spark, lake)
    files_before = data_files(november_partition)

    loading.monthly_load_run(spark, incorrect_dir, lake)
    assert rows_of(read_input(spark, lake, TELEMETRY), "t_room") == [(9.0,)] * 6
    assert rows_of(read_input(spark, lake, BATCHES), "month(final_dispatch_ts)") == [
        (2,),
        (11,),
    ]
    for _ in range(2):
        loading.monthly_load_run(spark, corrected_dir, lake, resume=False)
        assert_same_raw_tables(read_raw_tables(spark, lake), original_tables)
    assert files_before and data_files(november_partition) == files_before


def test_reruns_with_late_data_match_single_full_load(spark, tmp_path):
    on_time = [weighing(n, f"2024-0{n}-20", 10.0 * n) for n in (1, 2, 3)]
    on_time += [
        weighing(4, "2024-03-21", -15.0),
        weighing(5, "2024-02-20", 5.0, **SOUTH),
    ]
    first_late = {
        "mass_delta": [
            weighing(6, "2024-02-10", 7.0),
            weighing(7, "2023-12-31", 1.0, **SOUTH),
        ],
        "sensor_frames": [frame(2, "2024-02-05", t_room=[9.0] * 60)],
    }
    second_late = {
        "mass_delta": [weighing(8, "2024-02-25", -3.0), weighing(9, "2024-04-02", 2.0)]
    }
    tables = {
        "run_state": [save(1, "2024-01-01"), save(2, "2024-01-01", **SOUTH)],
        "events_ext": [event("2024-02-20", "arrival", 2, 20.0, quality_grade=None)],
        "mass_delta": on_time,
        "sensor_frames": [frame(1, "2024-02-05")],
    }
    full_tables = {
        name: rows + first_late.get(name, []) + second_late.get(name, [])
        for name, rows in tables.items()
    }
    data_dir, full_dir, *late_dirs = (
        samples.write_tables(tmp_path / str(index), **dataset)
        for index, dataset in enumerate([tables, full_tables, first_late, second_late])
    )
    lake, reference_lake = (
        create_populated_lake(spark, data_dir, tmp_path / name) for name in ("a", "b")
    )
    loading.backfill_months(spark, full_dir, reference_lake)
    loading.backfill_months(spark, data_dir, lake)
    event_files = data_files(f"{lake}/{EVENTS}.parquet")
    unaffected_files = {
        path for path in event_files if "pear" in str(path) or "2024-01" in str(path)
    }

    with stopped_at(Table, "publish", match_publish(BATCHES)):
        rerun_loaded_months(spark, data_dir, lake, late_dirs[0])
    for late_dir in late_dirs:
        report = rerun_loaded_months(spark, data_dir, lake, late_dir)
    february_report = report.where(f"raw_table = '{EVENTS}' AND month = '2024-02-01'")
    assert rows_of(february_report, "plant_id", "rows_before", "row_count") == [
        ("north", 5, 6),
        ("south", 1, 1),
    ]
    files_before = data_files(lake)
    rerun_loaded_months(spark, data_dir, lake, late_dirs[0])
    assert data_files(lake) == files_before
    assert len(unaffected_files) == 2 and unaffected_files < data_files(
        f"{lake}/{EVENTS}.parquet"
    )

    loading.backfill_months(spark, data_dir, lake)
    assert_same_raw_tables(
        read_raw_tables(spark, lake), read_raw_tables(spark, reference_lake)
    )
    assert_same_rows(
        read_saved_states(spark, lake), read_saved_states(spark, reference_lake)
    )


def test_rollback_restores_earlier_snapshot_and_next_load_resumes(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path / "data",
        run_state=[save(1, "2024-01-01"), save(2, "2024-03-01", **SOUTH)],
        telemetry_ext=[reading("2024-02-05")] * 2,
        batches_ext=[batch(1, "2024-01-20", None)],
        sensor_frames=[frame(1, "2024-02-05", t_room=[9.0] * 60)],
        mass_delta=[
            *[weighing(n, f"2024-0{n}-20", 10.0 * n) for n in (1, 2, 3)],
            weighing(4, "2024-03-20", 5.0, **SOUTH),
            weighing(5, "2024-02-20T12:00", -10.0),
        ],
    )
    lake = create_populated_lake(spark, data_dir, tmp_path / "lake")
    loading.backfill_months(spark, data_dir, lake, last_month=date(2024, 1, 1))
    january_partition = f"{lake}/{EVENTS}.parquet/fruit=plum/month=2024-01-01"
    january_snapshot = read_raw_tables(spark, lake)
    files_before = data_files(january_partition)
    loading.backfill_months(spark, data_dir, lake)
    full_snapshot = read_raw_tables(spark, lake)
    history = trace_writers(spark, lake).where("written_by IS NULL")
    assert rows_of(history, "row_count", "displaced_rows") == [(0, 1), (0, 2)]

    def get_next_load_months() -> list[tuple]:
        return rows_of(
            state.restore_states(Lake(spark, lake).saves()),
            "plant_id",
            "month(next_start)",
        )

    with stopped_at(Table, "publish", match_publish(EVENTS)):
        roll_back_loads(spark, data_dir, lake, date(2024, 2, 10), plant="north")
    assert get_next_load_months() == [("north", 2), ("south", 4)]
    report = roll_back_loads(spark, data_dir, lake, date(2024, 2, 1)).where(
        "written_by IS NULL"
    )
    # The interrupted rollback already restored the two readings.
    assert rows_of(report, "rows_before", "row_count", "displaced_rows") == [
        (0, 1, 0),
        (2, 2, 0),
    ]
    assert get_next_load_months() == [("north", 2), ("south", 3)]
    assert_same_raw_tables(read_raw_tables(spark, lake), january_snapshot)
    assert files_before and data_files(january_partition) == files_before

    loading.backfill_months(spark, data_dir, lake)
    assert_same_raw_tables(read_raw_tables(spark, lake), full_snapshot)


def test_rollback_requires_loaded_lake(spark, tmp_path, out):
    with pytest.raises(ValueError, match="has been loaded"):
        roll_back_loads(spark, str(tmp_path), out, date(2024, 1, 1))


def test_rerun_requires_loaded_lake(spark, awkward_dir, out):
    with pytest.raises(ValueError, match="has been loaded"):
        rerun_loaded_months(spark, awkward_dir, out, awkward_dir)


def test_rebuilt_state_handles_reused_batch_ids_and_is_restored_by_next_load(
    spark, tmp_path, out
):
    ledger = [
        ("2024-01-02", "arrival", 9, 5.0),
        ("2024-01-02", "arrival", 1, 80.0),
        ("2024-01-02", "dispatch_eod", 1, 80.0),
        ("2024-01-02", "dispatch", 9, 5.0),
        ("2024-01-30", "arrival", 2, 30.0),
        ("2024-01-31", "arrival", 1, 10.0),
        ("2024-01-31", "arrival", 1, 20.0),
        *[("2024-01-31", "dispatch", 2, 12.0)] * 2,
        ("2024-03-01", "recount", 50, 0.0),
    ]
    queue = [queued_batch(1, "2024-01-31", 20.0), queued_batch(2, "2024-01-30", 18.0)]
    saved_states = [
        save(1, "2024-01-31", 10, queue, plant_id="behind"),
        save(2, "2024-02-01", 10, queue[:1], plant_id="differs"),
        save(3, "2024-02-01", 11, queue, plant_id="agrees"),
    ]
    plants = ["agrees", "behind", "differs", "missing"]
    data_dir = samples.write_tables(
        tmp_path,
        run_state=saved_states,
        events_ext=[event(*row, plant_id=plant) for plant in plants for row in ledger],
        mass_delta=[weighing(1, "2024-02-02", -19.0, plant_id="missing")],
    )
    report = loading.run_state_rebuild(spark, data_dir, out)
    expected_state = (at("2024-02-01"), 10, 2, 38.0, "2,1")
    assert rows_of(report, "*") == [
        (plant, "plum", *expected_state, plant) for plant in plants
    ]
    state_files = data_files(Path(out, f"{STATES}.parquet"))
    assert rows_of(read_input(spark, out, STATES), "plant_id") == [
        ("behind",),
        ("missing",),
    ]
    assert (
        loading.run_state_rebuild(spark, data_dir, out)
        .where("finding = 'agrees'")
        .count()
        == 3
    )

    loading.scheduled_month_close(spark, data_dir, out, date(2024, 3, 1))
    assert rows_of(read_input(spark, out, EVENTS), "batch_id", "mass_kg") == [
        (1, 1.0),
        (2, 18.0),
    ]
    assert rows_of(read_input(spark, out, BATCHES), "first_dispatch_ts") == [
        (at("2024-01-31"),)
    ]
    assert state_files < data_files(Path(out, f"{STATES}.parquet"))
    restored_states = state.restore_states(read_input(spark, out, STATES))
    assert rows_of(restored_states, "next_start") == [(at("2024-03-01"),)] * 4
