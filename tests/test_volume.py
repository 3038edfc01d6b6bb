"""Tests for the shuffle volume of lake jobs, which drives disk usage on a long history."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from frostbay.functions.clock import month_of, timestamp_literal
from frostbay.operators import bookkeeping, fifo
from frostbay.plans.loading.backfill import backfill
from frostbay.plans.loading.loader import MONTHLY, Loader, in_periods
from frostbay.plans.loading.rollback import roll_back_loads, trace_writers
from frostbay.plans.warehouse.build import build_branch
from frostbay.sources import state
from frostbay.sources.inputs import read_raw
from frostbay.sources.lake import Lake
from frostbay.sources.provenance import LOAD, MERGE, WRITER_COLUMN, no_rows, with_writer
from frostbay.sources.schemas import SENSORS, STATES, TELEMETRY, WEIGHINGS
from frostbay.workspace import default_setting, materialize
from tests import samples
from tests.comparing import assert_same_rows, data_files, rows_of
from tests.metrics import measured

READINGS = 240_000
FEBRUARY = date(2024, 2, 1)


def with_history(data_dir: Path, offsets: np.ndarray) -> str:
    """Write synthetic telemetry at `offsets` seconds into 2024, plus pending February input."""
    samples.write_tables(
        data_dir,
        run_state=[samples.save(1, "2024-02-01T00:00:00")],
        mass_delta=[samples.weighing(1, "2024-02-05 08:00", 100.0)],
        sensor_frames=[samples.frame(1, "2024-02-05 08:00")],
    )
    template = samples.to_arrow_table(TELEMETRY, [samples.reading("2024-01-01")]).take(
        offsets * 0
    )
    columns = dict(zip(template.column_names, template.columns))
    columns |= zip(
        SENSORS, np.random.default_rng(1).random((len(SENSORS), len(offsets)))
    )
    columns["datetime"] = np.datetime64("2024-01-01", "us") + offsets.astype(
        "timedelta64[s]"
    )
    history = pa.table(columns, schema=template.schema)
    pq.write_table(history, data_dir / f"{TELEMETRY}.parquet", row_group_size=10_000)
    return str(data_dir)


@pytest.fixture(scope="module")
def january(tmp_path_factory) -> str:
    return with_history(tmp_path_factory.mktemp("january"), np.arange(READINGS) * 10)


def test_sorted_history_is_written_without_shuffle(spark, january, out, tmp_path):
    lake = Lake(spark, out)
    original_conf = spark.conf.getAll
    with measured(spark, tmp_path) as metrics:
        lake.fill_from(january)
    assert metrics.shuffled_rows < READINGS / 100
    assert_same_rows(
        lake.monthly_drops(TELEMETRY).read(), read_raw(spark, january, TELEMETRY)
    )
    assert spark.conf.getAll == original_conf


def test_unsorted_history_is_written_as_one_file_per_partition(spark, out, tmp_path):
    four_year_offsets = np.random.default_rng(2).permutation(READINGS) * 525
    drops = Lake(spark, out).monthly_drops(TELEMETRY)
    Lake(spark, out).fill_from(
        with_history(tmp_path / "in", four_year_offsets), [TELEMETRY]
    )
    assert len(data_files(drops.path)) == 48 and drops.read().count() == READINGS


@pytest.mark.parametrize("are_few", [True, False])
def test_period_join_shuffles_only_rows_written_by_a_load(spark, tmp_path, are_few):
    df = spark.range(-24, 3000).selectExpr(
        "id",
        "if(id = 7, NULL, 'north') AS plant_id",
        "'plum' AS fruit_type",
        "timestamp_ntz'2024-01-01' + id * INTERVAL 1 HOUR AS ts",
        "if(id = 8, NULL, id < 30 AND id != 9) AS is_own",
    )
    periods = spark.sql(
        """SELECT 'north' AS plant_id, 'plum' AS fruit_type,
        timestamp_ntz'2024-01-01 06:00' AS next_start, timestamp_ntz'2024-01-02' AS period_end"""
    )
    with measured(spark, tmp_path) as metrics:
        matched, unmatched = (
            rows_of(
                in_periods(df, periods, "ts", join_type, col("is_own"), are_few), "id"
            )
            for join_type in ("left_semi", "left_anti")
        )
    assert matched == [(hour,) for hour in (6, *range(10, 24))]
    assert sorted(matched + unmatched) == rows_of(df, "id")
    assert metrics.shuffled_rows < 200


def test_saving_state_shuffles_only_batches_held_overnight(spark, table, tmp_path):
    cleared = [
        samples.weighing(seq, samples.at("2024-01-05", seq), 5.0) for seq in range(1000)
    ]
    weighings = table(WEIGHINGS, [*cleared, samples.weighing(1000, "2024-01-31", 7.0)])
    initial_states = state.restore_states(
        table(STATES, [samples.save(1, "2024-01-01T00:00:00")])
    )
    movements = materialize(fifo.allocate_fifo(weighings, initial_states, month_of))
    cutoffs = initial_states.withColumn("next_start", timestamp_literal(FEBRUARY))
    with measured(spark, tmp_path) as metrics:
        states = bookkeeping.compute_states_at_cutoffs(movements, cutoffs)
        assert rows_of(states, "next_batch_id", "queue.batch_id") == [(1002, [1001])]
    assert metrics.shuffled_rows < 100


def test_build_stages_dense_partitions_without_shuffle(spark, january, out, tmp_path):
    Lake(spark, out).fill_from(january, [TELEMETRY])
    with measured(spark, tmp_path) as metrics:
        models = build_branch(spark, out, f"{out}/warehouse", TELEMETRY)
    assert metrics.shuffled_rows < READINGS / 10
    expected = read_raw(spark, january, TELEMETRY).select("datetime", *SENSORS)
    assert_same_rows(models["stg_telemetry"].select("datetime", *SENSORS), expected)


def test_load_and_rollback_do_not_shuffle_history(spark, january, out, tmp_path):
    with measured(spark, tmp_path) as metrics:
        Lake(spark, out).fill_from(january)
        backfill(Loader(spark, january, Lake(spark, out), MONTHLY), None, 12)
        report = roll_back_loads(spark, january, out, FEBRUARY).where(
            f"raw_table = '{TELEMETRY}'"
        )
        counts = rows_of(report, "written_by", "rows_before", "row_count")
    assert counts == [(None, READINGS, READINGS), ("load 2024-02-01", 6, 0)]
    assert metrics.shuffled_rows < READINGS / 100


def test_ingest_and_provenance_trace_do_not_shuffle_history(
    spark, january, out, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        Lake(spark, out).fill_from(january)
        counts = rows_of(
            trace_writers(spark, out), "written_by", "row_count", "displaced_rows"
        )
    assert counts == [(None, READINGS, 0)]
    assert metrics.shuffled_rows < READINGS / 100


@pytest.fixture
def large_joins(spark):
    """Disable automatic broadcast joins to simulate joins where both sides are large."""
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.mark.parametrize("are_few", [True, False])
def test_large_load_shuffles_history_only_for_loaded_days(
    spark, table, january, out, tmp_path, large_joins, monkeypatch, are_few
):
    if not are_few:
        monkeypatch.setattr("frostbay.workspace.MAX_BROADCAST_BYTES", 0)
    lake = Lake(spark, out)
    lake.fill_from(january, [TELEMETRY])
    traced = lake.traced(TELEMETRY, Lake.monthly_drops)
    old_rows = [
        samples.reading(samples.at("2024-02-05", sec), t_room=1.0) for sec in (0, 0, 10)
    ]
    new_rows = [
        samples.reading(samples.at("2024-02-05", sec), t_room=2.0) for sec in (0, 20)
    ]
    traced.drops.append(table(TELEMETRY, old_rows))
    loaded = with_writer(table(TELEMETRY, new_rows), LOAD)
    patterns = [traced.drops.layout.pattern]
    with measured(spark, tmp_path) as metrics:
        traced.drops.publish(traced.draft_load(loaded, patterns, no_rows))
    february = traced.drops.read("month = '2024-02-01'").selectExpr(
        "second(datetime) s", "t_room"
    )
    assert rows_of(february, "s", "t_room") == [(0, 2.0), (10, 1.0), (20, 2.0)]
    assert_same_rows(traced.displaced.read(), table(TELEMETRY, old_rows[:2]))
    assert traced.drops.read().count() == READINGS + 3
    assert metrics.shuffled_rows < (READINGS / 100 if are_few else 4 * READINGS)


def test_provenance_trace_shuffles_loaded_rows_only_for_days_with_displaced_rows(
    spark, table, january, out, tmp_path, large_joins
):
    traced = Lake(spark, out).traced(TELEMETRY, Lake.monthly_drops)
    traced.drops.copy(with_writer(read_raw(spark, january, TELEMETRY), MERGE))
    matched, orphan = (samples.reading(samples.at("2024-01-02", sec)) for sec in (0, 5))
    traced.displaced.replace(
        table(TELEMETRY, [matched, matched, orphan, {**matched, "plant_id": None}])
    )
    with measured(spark, tmp_path) as metrics:
        counts = rows_of(
            trace_writers(spark, out), WRITER_COLUMN, "row_count", "displaced_rows"
        )
    assert counts == [(None, 0, 2), (MERGE, READINGS, 0)]
    assert metrics.shuffled_rows < READINGS / 10
