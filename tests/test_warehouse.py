"""Tests for warehouse edge cases, partition layout, failure recovery and idempotency."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from frostbay.plans import warehouse, weather
from frostbay.plans.warehouse import batch_models, energy_models
from frostbay.sources.inputs import read_days
from frostbay.sources.schemas import BATCHES, TELEMETRY
from frostbay.sources.tables import Table
from tests import samples
from tests.comparing import assert_same_rows, data_files, rows_of, run_reference_sql
from tests.failures import stopped_at
from tests.lakes import create_populated_lake
from tests.samples import batch, frame, payload, reading


def test_energy_mart_excludes_days_without_valid_hours_and_clamps_negative_cop(table):
    readings = [
        reading("2024-01-01T10:00"),
        reading("2024-01-01T11:00", cooling_call=0),
        reading("2024-01-02T10:00", w_compressor_kw=0.0),
        reading("2024-01-03T10:00", cooling_call=0),
        reading("2024-01-04T10:00", t_evap_out_air=3.0),
        reading("2024-01-05T10:00", w_compressor_kw=1.0),
    ]
    totals = energy_models.compute_hourly_totals(table(TELEMETRY, readings))
    mart = energy_models.build_energy_overview_from_totals(totals)
    assert rows_of(mart, "day(date)", "* EXCEPT (plant_id, fruit_type, date)") == [
        pytest.approx((1, 0.02, 0.5, 5.03 / 3.6, 5.03)),
        pytest.approx((4, 0.01, 1.0, 0.0, -5.03)),
    ]
    daily = energy_models.build_energy_daily(
        energy_models.build_telemetry_hourly(totals)
    )
    joined = energy_models.build_energy_overview(
        daily, energy_models.build_evaporator_hourly(totals)
    )
    assert_same_rows(joined, mart)


def test_batch_summary_counts_residence_in_whole_minutes_and_excludes_open_batches(
    table,
):
    batches = [
        batch(1, "2024-01-01T00:00:59", "2024-01-01T00:02:10", mass_kg_remaining=25.0),
        batch(2, "2024-01-01T00:02:10", "2024-01-01T00:00:59", mass_kg_initial=0.0),
        batch(3, "2024-01-01", None),
    ]
    summary = batch_models.build_batch_summary(table(BATCHES, batches))
    assert rows_of(summary, "residence_hours", "weight_loss_pct") == [
        (-1 / 60, None),
        (1 / 60, 75),
    ]


def test_staging_is_partitioned_by_day_and_clustered_by_room(spark, awkward_dir, out):
    warehouse.stg_telemetry(spark, awkward_dir, out)
    for file in data_files(f"{out}/stg_telemetry"):
        rows = pq.read_table(
            Path(out, "stg_telemetry", file), partitioning=None
        ).to_pylist()
        assert {f"day={row['datetime'].date()}" for row in rows} == {file.parent.name}
        sort_keys = [
            (row["plant_id"], row["fruit_type"], row["datetime"]) for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_failed_model_preserves_its_table_and_blocks_only_downstream_models(
    spark, tmp_path, out
):
    def write_inputs(name, num_days):
        timestamps = [f"2024-01-0{day}T10:00" for day in range(1, num_days + 1)]
        return samples.write_tables(
            tmp_path / name,
            telemetry_ext=[reading(ts) for ts in timestamps],
            batches_ext=[batch(1, ts, ts) for ts in timestamps],
        )

    warehouse.warehouse_full_build(spark, write_inputs("old", 1), out)
    new_dir = write_inputs("new", 2)
    with stopped_at(
        Table, "publish", lambda table, _: table.path.endswith("int_energy_daily")
    ):
        warehouse.warehouse_full_build(spark, new_dir, out)
    energy_tables = ("int_telemetry_hourly", "int_energy_daily", "mart_energy_overview")
    models = (*energy_tables, "int_batch_summary")
    assert [pq.read_table(f"{out}/{name}").num_rows for name in models] == [2, 1, 1, 2]

    counts = dict(
        rows_of(
            warehouse.warehouse_full_build(spark, new_dir, out), "model", "row_count"
        )
    )
    assert [counts[name] for name in (*models, "stg_events")] == [2, 2, 2, 2, 0]


def test_refresh_inserts_updates_and_deletes_days_and_is_idempotent(
    spark, tmp_path, out
):
    data_dir = samples.write_tables(
        tmp_path,
        telemetry_ext=[reading(f"2024-0{month}-01T10:00") for month in (1, 2, 3)],
        sensor_frames=[
            frame(1, "2024-02-01T10:00", cooling_call=[0] * 60),
            frame(2, "2024-03-01T11:00"),
            frame(3, "2024-04-01T10:00"),
        ],
    )
    expected = run_reference_sql(data_dir, "energy_mart_incremental")
    assert sorted(expected["outcome"].to_pylist()) == ["added", "kept", "refreshed"]
    with stopped_at(
        Table, "upsert", lambda table, *_, **__: "mart" in Path(table.path).name
    ):
        warehouse.energy_mart_incremental(spark, data_dir, out)
    january_files = data_files(f"{out}/energy_hourly/month=2024-01-01")
    assert_same_rows(warehouse.energy_mart_incremental(spark, data_dir, out), expected)

    rerun = warehouse.energy_mart_incremental(spark, data_dir, out)
    assert_same_rows(rerun.drop("outcome"), expected.drop_columns("outcome"))
    assert (
        january_files
        and data_files(f"{out}/energy_hourly/month=2024-01-01") == january_files
    )
    daily = spark.read.parquet(f"{out}/energy_daily")
    energy_kwh = [
        kwh for _, kwh in rows_of(daily, "date", "daily_compressor_energy_kwh")
    ]
    assert energy_kwh == pytest.approx([0.01, 0.06, 0.07, 0.06])


def test_refresh_from_lake_prunes_unaffected_month_partitions(spark, tmp_path, out):
    history = [reading(f"2024-0{month}-01T10:00") for month in (1, 2, 3)]
    lake = create_populated_lake(
        spark, samples.write_tables(tmp_path, telemetry_ext=history), tmp_path / "l"
    )
    pruned = read_days(spark, lake, TELEMETRY, [date(2024, 2, 1), date(2024, 5, 9)])
    assert [Path(file).parent.name for file in pruned.inputFiles()] == [
        "month=2024-02-01"
    ]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"PartitionFilters: \[month#\d+ IN \(2024-02-01,2024-05-01\)\]", plan
    )

    frames_path = Path(lake, "sensor_frames.parquet")
    pq.write_table(samples.to_arrow_table("sensor_frames", []), frames_path)
    warehouse.energy_mart_incremental(spark, lake, out)
    pq.write_table(
        samples.to_arrow_table("sensor_frames", [frame(1, "2024-02-01T10:30")]),
        frames_path,
    )
    with samples.unreadable(*Path(lake).rglob("month=2024-0[13]-01/*.parquet")):
        mart = warehouse.energy_mart_incremental(spark, lake, out).toArrow()
    assert_same_rows(mart, run_reference_sql(lake, "energy_mart_incremental"))


def test_frames_in_same_hour_accumulate_and_deduplicate_to_latest_reading(
    spark, tmp_path, out
):
    frames = [
        frame(1, "2024-01-01T10:05"),
        frame(2, "2024-01-01T10:06"),
        frame(3, "2024-01-01T10:05", w_compressor_kw=[7.2] * 60),
    ]
    history = [reading("2024-01-01T10:00")]
    energy_kwh = []
    for i, new_frame in enumerate(frames):
        run_dir = tmp_path / str(i)
        data_dir = samples.write_tables(
            run_dir, telemetry_ext=history, sensor_frames=[new_frame]
        )
        mart = warehouse.energy_mart_incremental(spark, data_dir, out)
        energy_kwh.append(mart.first().daily_compressor_energy_kwh)
    assert energy_kwh == pytest.approx([0.07, 0.13, 0.19])


def test_retrying_interrupted_batch_merge_does_not_double_count(
    spark, awkward_dir, out
):
    with stopped_at(
        Table, "draft_merge", lambda table, *_: "mart" in Path(table.path).name
    ):
        warehouse.batch_mart_merge(spark, awkward_dir, out)
    merged = warehouse.batch_mart_merge(spark, awkward_dir, out)
    assert_same_rows(merged, run_reference_sql(awkward_dir, "batch_mart_merge"))


def test_weather_upsert_does_not_overwrite_newer_fetch_with_older(spark, tmp_path, out):
    history = [
        samples.weather("2024-01-01", t2m=5.0),
        samples.weather("2024-02-01", t2m=5.0),
    ]
    newer = payload(1, "2024-01-01", 1, fetched="2024-03-02")
    older = payload(2, "2024-01-01", 2, fetched="2024-03-01")
    february_files = set()
    for i, incoming_payload in enumerate([newer, older, older]):
        data_dir = samples.write_tables(
            tmp_path / str(i),
            satellite_ext=history,
            weather_payloads=[incoming_payload],
        )
        merged = weather.weather_upsert(spark, data_dir, out)
        february_files |= data_files(f"{out}/weather_hourly/month=2024-02-01")
    assert rows_of(merged, "date(datetime)", "t2m", "payload_id", "outcome") == [
        (date(2024, 1, 1), 1.0, 1, "replaced"),
        (date(2024, 1, 1), 2.0, 2, "added"),
        (date(2024, 2, 1), 5.0, None, "kept"),
    ]
    assert len(february_files) == 1
