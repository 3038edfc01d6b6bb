"""Tests for load idempotency, failure recovery and partial loads."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from frostbay.plans import loading, warehouse
from frostbay.plans.loading.loader import LOAD_TIME_COLUMNS
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import (
    BATCHES,
    EVENTS,
    SCHEMAS,
    STATES,
    TELEMETRY,
    WEATHER,
)
from frostbay.sources.tables import Table
from tests import samples
from tests.comparing import assert_same_rows, data_files, rows_of, run_reference_sql
from tests.failures import match_publish, stopped_at
from tests.lakes import assert_same_raw_tables, read_raw_tables, read_saved_states
from tests.samples import at, frame, weighing


def test_monthly_load_from_same_state_is_idempotent(spark, awkward_dir, out):
    with stopped_at(Table, "publish", match_publish(BATCHES)):
        loading.monthly_load_run(spark, awkward_dir, out)
    assert not Path(
        out, f"{STATES}.parquet"
    ).exists(), "the state ran ahead of the drops"

    expected = run_reference_sql(awkward_dir, "monthly_load_run")
    assert_same_rows(loading.monthly_load_run(spark, awkward_dir, out), expected)
    first_run_tables = read_raw_tables(spark, out)
    assert_same_rows(
        loading.monthly_load_run(spark, awkward_dir, out, resume=False), expected
    )
    assert_same_raw_tables(read_raw_tables(spark, out), first_run_tables)


def test_rerun_overwrites_only_its_own_rows(spark, tmp_path, out):
    south = {"plant_id": "south"}
    original_dir = samples.write_tables(
        tmp_path / "january",
        run_state=[
            samples.save(1, "2024-01-01"),
            samples.save(2, "2024-01-01", **south),
        ],
        mass_delta=[
            weighing(1, "2024-01-05", 1.0),
            weighing(2, "2024-01-20", 2.0),
            weighing(3, "2024-01-20", 3.0, **south),
            weighing(4, "2024-02-20", 4.0),
        ],
    )
    for _ in ("January", "February"):
        loading.monthly_load_run(spark, original_dir, out)
    february_partition = f"{out}/{EVENTS}.parquet/fruit=plum/month=2024-02-01"
    february_files = data_files(february_partition)

    corrected_dir = samples.write_tables(
        tmp_path / "corrected",
        run_state=[samples.save(1, "2024-01-10", 2)],
        mass_delta=[weighing(2, "2024-01-21", 2.5)],
    )
    loading.monthly_load_run(spark, corrected_dir, out, resume=False)
    arrivals = read_input(spark, out, EVENTS).where("event_type = 'arrival'")
    assert rows_of(arrivals, "mass_kg") == [(1.0,), (2.5,), (3.0,), (4.0,)]
    assert data_files(february_partition) == february_files

    empty_partition = f"{out}/{TELEMETRY}.parquet/fruit=plum/month=2024-01-01"
    assert pq.read_table(empty_partition, partitioning=None).equals(
        samples.to_arrow_table(TELEMETRY, [])
    )


def test_resumed_backfill_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    baseline_dir = str(tmp_path / "unbroken")
    resumed_dir = str(tmp_path / "broken")
    report = loading.backfill_months(spark, awkward_dir, baseline_dir).toArrow()

    with stopped_at(Table, "publish", match_publish(EVENTS, after=1)):
        loading.backfill_months(spark, awkward_dir, resumed_dir, months_per_step=2)
    assert max(read_saved_states(spark, resumed_dir)["next_start"].to_pylist()) == at(
        "2024-06-01"
    )
    assert not list(
        Path(resumed_dir, f"{EVENTS}.parquet").glob("*/month=2024-0[678]-01")
    )

    assert_same_rows(
        loading.backfill_months(spark, awkward_dir, resumed_dir, months_per_step=2),
        report,
    )
    assert_same_raw_tables(
        read_raw_tables(spark, resumed_dir), read_raw_tables(spark, baseline_dir)
    )
    assert_same_rows(
        read_saved_states(spark, resumed_dir), read_saved_states(spark, baseline_dir)
    )


@pytest.mark.parametrize(
    "job, reached",
    [
        (loading.backfill_months, "2024-03-01"),
        (loading.daily_chunk_backfill, "2024-02-06"),
    ],
)
def test_failed_run_keeps_earlier_runs_committed(spark, tmp_path, out, job, reached):
    # The March arrival is deliberately invalid: its mass overflows the ledger's numeric type.
    masses = {1: 1.0, 2: 2.0, 3: 1e30, 4: 4.0}
    weighings = [
        weighing(month, f"2024-0{month}-05", kg) for month, kg in masses.items()
    ]
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        job(spark, samples.write_tables(tmp_path, mass_delta=weighings), out)
    assert rows_of(read_input(spark, out, EVENTS), "mass_kg") == [(1.0,), (2.0,)]
    assert max(read_saved_states(spark, out)["next_start"].to_pylist()) == at(reached)


@pytest.mark.parametrize("job", [loading.backfill_months, loading.daily_chunk_backfill])
def test_new_room_only_appends_files_to_existing_lake(spark, tmp_path, out, job):
    days = ["2024-01-05", "2024-02-05"]
    tables = {
        "mass_delta": [weighing(n, day, 1.0) for n, day in enumerate(days)],
        "sensor_frames": [frame(n, day) for n, day in enumerate(days)],
    }
    job(spark, samples.write_tables(tmp_path / "first", **tables), out)
    before = {name: data_files(f"{out}/{name}.parquet") for name in LOAD_TIME_COLUMNS}

    tables["mass_delta"].append(weighing(9, days[1], 9.0, plant_id="south"))
    job(spark, samples.write_tables(tmp_path / "second", **tables), out)
    after = {name: data_files(f"{out}/{name}.parquet") for name in LOAD_TIME_COLUMNS}
    assert after[TELEMETRY] == before[TELEMETRY] and len(before[TELEMETRY]) == 2
    assert after[EVENTS] > before[EVENTS] and len(after[EVENTS]) == 3
    assert rows_of(read_input(spark, out, EVENTS), "mass_kg") == [
        (1.0,),
        (1.0,),
        (9.0,),
    ]


def test_backfill_filters_by_fruit_and_end_month(spark, awkward_dir, out):
    report = loading.backfill_months(spark, awkward_dir, out, "plum", date(2024, 6, 15))
    expected = [
        row
        for row in run_reference_sql(awkward_dir, "backfill_months").to_pylist()
        if row["fruit_type"] == "plum" and row["month"] <= date(2024, 6, 1)
    ]
    assert_same_rows(report, expected)
    assert [path.name for path in Path(out, f"{EVENTS}.parquet").glob("fruit=*")] == [
        "fruit=plum"
    ]


def test_daily_load_and_resumed_backfill_match_full_backfill(spark, awkward_dir, out):
    loading.daily_load_run(spark, awkward_dir, out)
    with stopped_at(Table, "publish", match_publish(STATES)):
        loading.daily_chunk_backfill(spark, awkward_dir, out, last_day=date(2024, 6, 2))
    report = loading.daily_chunk_backfill(spark, awkward_dir, out, days_per_step=5)
    assert_same_rows(report, run_reference_sql(awkward_dir, "daily_chunk_backfill"))
    for partition_dir in Path(out, f"{EVENTS}.parquet").glob("date=*"):
        timestamps = pq.read_table(partition_dir, partitioning=None)[
            "event_ts"
        ].to_pylist()
        assert {f"date={ts.date()}" for ts in timestamps} <= {partition_dir.name}


def test_month_close_is_idempotent_and_does_not_rewind_state(spark, awkward_dir, out):
    expected = run_reference_sql(awkward_dir, "scheduled_month_close")
    with stopped_at(Table, "publish", match_publish(STATES)):
        loading.scheduled_month_close(spark, awkward_dir, out, date(2024, 6, 1))
    assert_same_rows(loading.scheduled_month_close(spark, awkward_dir, out), expected)
    raw_tables = read_raw_tables(spark, out)
    states = read_saved_states(spark, out)

    rerun_report = loading.scheduled_month_close(
        spark, awkward_dir, out, date(2024, 6, 30)
    )
    assert_same_rows(rerun_report, expected)
    assert_same_raw_tables(read_raw_tables(spark, out), raw_tables)
    assert_same_rows(read_saved_states(spark, out), states)
    assert not {"ahead", "idle"} & set(states["plant_id"].to_pylist())


def test_daily_load_rejects_lake_partitioned_by_month(spark, tmp_path, out):
    data_dir = samples.write_tables(
        tmp_path, mass_delta=[weighing(1, "2022-01-05", 1.0)]
    )
    loading.monthly_load_run(spark, data_dir, out)
    with pytest.raises(ValueError, match="partitioned by fruit"):
        loading.daily_load_run(spark, data_dir, out)


def test_month_close_rejects_month_before_weather_history(spark, awkward_dir, out):
    with pytest.raises(ValueError, match="2021-03"):
        loading.scheduled_month_close(spark, awkward_dir, out, date(2021, 4, 1))
    assert not Path(out).exists()


def test_warehouse_builds_from_month_close_output(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path / "waiting",
        mass_delta=[
            weighing(1, "2024-01-05T08:00", 40.0),
            weighing(2, "2024-01-05T10:30", -40.0),
        ],
        sensor_frames=[frame(1, "2024-01-05T09:00")],
        weather_payloads=[samples.payload(1, "2024-01-31T22:00", 4, "2024-02-01")],
    )
    lake_dir = str(tmp_path / "lake")
    warehouse_dir = str(tmp_path / "warehouse")
    loading.scheduled_month_close(spark, input_dir, lake_dir)
    assert read_input(spark, lake_dir, WEATHER).schema == SCHEMAS[WEATHER]
    counts = dict(
        rows_of(
            warehouse.warehouse_full_build(spark, lake_dir, warehouse_dir),
            "model",
            "row_count",
        )
    )
    assert (counts["stg_telemetry"], counts["stg_events"], counts["stg_satellite"]) == (
        6,
        2,
        2,
    )

    energy = warehouse.dashboard_daily_energy(
        spark, lake_dir, warehouse_dir=warehouse_dir
    )
    assert rows_of(energy, "compressor_energy_kwh") == [(pytest.approx(0.06),)]
    for year, expected in ((2024, [(40.0,)]), (2023, [])):
        throughput = warehouse.dashboard_monthly_throughput(
            spark, lake_dir, warehouse_dir, year
        )
        assert rows_of(throughput, "throughput_kg") == expected
