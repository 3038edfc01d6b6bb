"""Tests that task count scales with input size while rows per task stay bounded."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from frostbay.jobs import JOBS
from frostbay.operators.dedupe import deduplicate_readings
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import TELEMETRY
from tests import samples
from tests.comparing import assert_same_rows, data_files, rows_of
from tests.metrics import measured

READINGS, TASKS = 12_000, 32


def make_synthetic_readings(num_readings: int) -> list[dict]:
    """Generate 20 readings around each midnight, the last of which has a duplicate timestamp."""
    rng = Random(3)
    offsets = [
        n // 20 * 86_400 + min(n % 20, 18) * 10 - 100 for n in range(num_readings)
    ]
    return [
        samples.reading(samples.at("2024-01-01", offset), t_room=rng.random())
        for offset in offsets
    ]


def write_readings(data_dir: Path, rows: list[dict]) -> str:
    (table_dir := data_dir / f"{TELEMETRY}.parquet").mkdir(parents=True)
    for part in range(8):
        pq.write_table(
            samples.to_arrow_table(TELEMETRY, rows[part::8]),
            table_dir / f"{part}.parquet",
        )
    return str(data_dir)


def simulate_large_input(data_dir: str, monkeypatch: pytest.MonkeyPatch) -> None:
    total_bytes = sum(
        Path(data_dir, file).stat().st_size for file in data_files(data_dir)
    )
    monkeypatch.setattr(
        "frostbay.operators.sizing.FILE_BYTES_PER_TASK", total_bytes // TASKS
    )


@pytest.mark.parametrize(
    "name", ["sensor_lag_filter", "sensor_spike_check", "sensor_noise_fit"]
)
def test_large_input_produces_same_rows_with_bounded_task_size(
    spark, tmp_path, monkeypatch, name
):
    data_dir = write_readings(tmp_path / "in", make_synthetic_readings(READINGS))
    expected = JOBS[name](spark, data_dir).toArrow()
    simulate_large_input(data_dir, monkeypatch)
    with measured(spark, tmp_path) as metrics:
        actual = JOBS[name](spark, data_dir).toArrow()
    assert len(expected) and metrics.largest_task_rows < 2.5 * READINGS / TASKS
    assert_same_rows(actual, expected)


def test_deduplication_spreads_hot_key_across_tasks(spark, tmp_path, monkeypatch):
    duplicates = [
        samples.reading("2023-06-01", t_room=float(n)) for n in range(READINGS)
    ]
    data_dir = write_readings(
        tmp_path / "in", duplicates + make_synthetic_readings(200)
    )
    simulate_large_input(data_dir, monkeypatch)
    with measured(spark, tmp_path) as metrics:
        deduplicated = deduplicate_readings(
            read_input(spark, data_dir, TELEMETRY), ["t_room"]
        )
        first_row, *other_rows = rows_of(deduplicated, "datetime", "t_room")
    assert (
        first_row == (samples.at("2023-06-01"), READINGS - 1) and len(other_rows) == 190
    )
    assert metrics.largest_task_rows < READINGS
