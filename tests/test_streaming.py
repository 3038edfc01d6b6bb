"""Tests for streaming jobs across micro-batches, failures and restarts."""

from __future__ import annotations

import os
import shutil
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from frostbay import streaming
from frostbay.sources.schemas import TELEMETRY, WEIGHINGS
from frostbay.sources.tables import Table
from tests import samples
from tests.comparing import (
    assert_same_rows,
    group_by_room,
    data_files,
    rows_of,
    run_reference_sql,
)
from tests.failures import stopped_at
from tests.samples import at, frame, reading, weighing


def write_input_file(
    data_dir: Path, name: str, rows, mtime: float | None = None
) -> None:
    input_dir = data_dir / f"{TELEMETRY}.parquet" / name
    input_dir.mkdir(parents=True)
    table = samples.to_arrow_table(TELEMETRY, rows) if isinstance(rows, list) else rows
    pq.write_table(table, input_dir / "drop.parquet")
    if mtime is not None:
        os.utime(input_dir / "drop.parquet", (mtime, mtime))


def delete_last_commit(out_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = Path(out_dir, "_progress").glob("*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_readings_stay_counted_after_source_file_is_deleted(spark, tmp_path, out):
    write_input_file(tmp_path, "first", [reading("2024-01-01T10:00")])
    streaming.stream_telemetry_hourly(spark, str(tmp_path), out)
    (tmp_path / f"{TELEMETRY}.parquet" / "first" / "drop.parquet").unlink()
    write_input_file(tmp_path, "second", [reading("2024-01-01T10:30")])
    hourly = streaming.stream_telemetry_hourly(spark, str(tmp_path), out)
    assert rows_of(hourly, "readings") == [(2,)]


def test_late_reading_can_remove_day_from_energy_mart(spark, tmp_path, out):
    write_input_file(
        tmp_path, "first", [reading("2024-01-01T10:00"), reading("2024-02-01T10:00")]
    )
    assert streaming.stream_energy_mart(spark, str(tmp_path), out).count() == 2
    february_partition = f"{out}/live_energy_mart/month=2024-02-01"
    files_before = data_files(february_partition)
    write_input_file(
        tmp_path, "late", [reading("2024-01-01T10:30", t_evap_in_air=40.0)]
    )
    assert rows_of(
        streaming.stream_energy_mart(spark, str(tmp_path), out), "month(date)"
    ) == [(2,)]
    assert files_before and data_files(february_partition) == files_before


def test_closed_hour_is_published_once_and_never_updated(spark, tmp_path, out):
    published = []
    for batch_id, times in enumerate(
        [["10:00", "11:10"], ["10:59", "11:20"], ["10:30", "12:15"]]
    ):
        write_input_file(
            tmp_path, str(batch_id), [reading(f"2024-01-01T{time}") for time in times]
        )
        hourly = streaming.stream_closed_hours(spark, str(tmp_path), out)
        published.append(rows_of(hourly, "hour(date)", "readings"))
    assert published == [[], [(10, 2)], [(10, 2), (11, 2)]]


def test_per_room_watermarks_close_hours_without_data_loss(spark, tmp_path, out):
    first_hours = {"east": 13, "west": 8, "faulty": 8}
    bad_timestamps = ["2099-01-01", "2099-01-01T00:00:10", "2024-06-01", "2024-06-01"]
    write_input_file(
        tmp_path,
        "wrong clock",
        [reading(time, plant_id="faulty") for time in bad_timestamps],
    )
    for step in range(3):
        rows = [
            reading(at("2024-01-01T00:20", 3600 * (hour + step)), plant_id=plant)
            for plant, hour in first_hours.items()
        ]
        write_input_file(tmp_path, str(step), rows)
        streaming.stream_closed_hours(spark, str(tmp_path), out)
    delete_last_commit(out)
    hourly = streaming.stream_closed_hours(spark, str(tmp_path), out)

    expected_closed = [
        (plant, hour + step, 1)
        for plant, hour in first_hours.items()
        for step in range(2)
    ]
    assert rows_of(hourly, "plant_id", "hour(date)", "readings") == sorted(
        expected_closed
    )
    assert spark.read.parquet(f"{out}/late_readings").isEmpty()
    assert (
        rows_of(spark.read.parquet(f"{out}/future_readings"), "year(datetime)")
        == [(2099,)] * 2
    )
    state = spark.read.parquet(f"{out}/closed_hours_state/delivery=2").where(
        "readings > 0"
    )
    expected_open = [("east", 15), ("faulty", 0), ("faulty", 10), ("west", 10)]
    assert rows_of(state, "plant_id", "hour(date)") == expected_open


def test_room_watermark_advances_on_second_reading_after_gap(spark, tmp_path, out):
    published_counts = []
    for batch_id, time in enumerate(
        ["01-01T10:00", "03-01T10:00", "03-01T10:01", "01-01T10:30"]
    ):
        write_input_file(tmp_path, str(batch_id), [reading(f"2024-{time}")])
        published_counts.append(
            streaming.stream_closed_hours(spark, str(tmp_path), out).count()
        )
    assert published_counts == [0, 0, 1, 1]
    assert rows_of(spark.read.parquet(f"{out}/late_readings"), "minute(datetime)") == [
        (30,)
    ]


def test_date_partitioned_input_is_streamed_without_copying(
    spark, awkward_dir, tmp_path, out
):
    weighings = pq.read_table(f"{awkward_dir}/{WEIGHINGS}.parquet")
    with_date = weighings.append_column("date", weighings["ts"].cast("date32"))
    is_early = pc.field("date") < date(2024, 6, 15)
    shutil.copy(f"{awkward_dir}/run_state.parquet", tmp_path)

    pq.write_to_dataset(
        with_date.filter(is_early), tmp_path / f"{WEIGHINGS}.parquet", ["date"]
    )
    with stopped_at(
        Table, "publish", lambda table, _: table.path.endswith("_state/delivery=1")
    ):
        streaming.stream_fifo_ledger(spark, str(tmp_path), out)
    pq.write_to_dataset(
        with_date.filter(~is_early), tmp_path / f"{WEIGHINGS}.parquet", ["date"]
    )
    events = streaming.stream_fifo_ledger(spark, str(tmp_path), out)

    assert_same_rows(events, run_reference_sql(awkward_dir, "fifo_ledger_events"))
    links = pq.read_table(f"{out}/inbox/{WEIGHINGS}", partitioning=None)
    assert links.column_names == ["linked_folder"] and not data_files(f"{out}/backlog")


def test_streaming_ledger_matches_batch_ledger_after_restart(spark, awkward_dir, out):
    with stopped_at(
        Table, "publish", lambda table, _: table.path.endswith("_state/delivery=2")
    ):
        streaming.stream_fifo_ledger(spark, awkward_dir, out, deliveries=5)
    events = streaming.stream_fifo_ledger(spark, awkward_dir, out, deliveries=5)
    assert_same_rows(events, run_reference_sql(awkward_dir, "fifo_ledger_events"))


def test_ledger_processes_new_micro_batches_unless_out_of_order(spark, tmp_path, out):
    def ingest_weighing(name: str, row: dict):
        input_dir = Path(out, "inbox", WEIGHINGS, name)
        input_dir.mkdir()
        pq.write_table(
            samples.to_arrow_table(WEIGHINGS, [row]), input_dir / "drop.parquet"
        )
        return streaming.stream_fifo_ledger(spark, data_dir, out)

    data_dir = samples.write_tables(
        tmp_path, mass_delta=[weighing(1, "2024-01-01T08:00", 5.0)]
    )
    streaming.stream_fifo_ledger(spark, data_dir, out)
    events = ingest_weighing("next day", weighing(2, "2024-01-02T08:00", 0.0))
    assert rows_of(events, "event_type", "seq") == [("arrival", 1), ("dispatch_eod", 1)]
    with pytest.raises(Exception, match="out of order for north plum"):
        ingest_weighing("straggler", weighing(3, "2024-01-01T09:00", -1.0))


def compute_expected_alerts(data_dir: str) -> list[dict]:
    fruits = pq.read_table(f"{data_dir}/fruit_config.parquet").to_pylist()
    setpoints = {fruit["fruit_type"]: fruit["setpoint"] for fruit in fruits}
    alerts = []
    for series in group_by_room(run_reference_sql(data_dir, "instants"), "datetime"):
        setpoint = setpoints.get(series[0]["fruit_type"])
        streak = 0
        alarm_active = False
        for row in series:
            if setpoint is None or row["t_room"] is None:
                continue
            streak = streak + 1 if row["t_room"] > setpoint + 1 else 0
            if row["t_room"] < setpoint + 0.5 if alarm_active else streak == 3:
                alarm_active = not alarm_active
                alerts.append({**row, "alert": "raised" if alarm_active else "cleared"})
    return alerts


def test_alerts_match_sequential_reference(spark, any_dir):
    expected = compute_expected_alerts(any_dir)
    assert len(expected) > 10
    assert_same_rows(streaming.stream_excursion_alerts(spark, any_dir), expected)


def test_alert_state_persists_across_days_micro_batches_and_restart(
    spark, tmp_path, out
):
    """Use one room per sequence of six cool, deadband or warm readings, nine hours apart."""
    readings = [
        reading(
            at("2024-01-01", 9 * 3600 * step), plant_id=str(room), t_room=temperature
        )
        for room, temperatures in enumerate(product([2.0, 2.75, 3.5], repeat=6))
        for step, temperature in enumerate(temperatures)
    ]
    fruits = [samples.fruit()]
    data_dir = samples.write_tables(
        tmp_path, telemetry_ext=readings, fruit_config=fruits
    )
    with stopped_at(
        Table, "publish", lambda table, _: table.path.endswith("alerts/delivery=2")
    ):
        streaming.stream_excursion_alerts(spark, data_dir, out, deliveries=4)
    alerts = streaming.stream_excursion_alerts(spark, data_dir, out, deliveries=4)
    assert_same_rows(alerts, compute_expected_alerts(data_dir))
    inbox_table = pq.read_table(f"{out}/inbox/{TELEMETRY}", partitioning=None)
    assert inbox_table.column_names == ["plant_id", "fruit_type", "datetime", "t_room"]
