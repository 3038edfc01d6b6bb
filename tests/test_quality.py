"""Tests for the output of data quality checks and the CLI that runs them."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from frostbay import cli
from frostbay.plans import quality
from frostbay.plans.quality.readings import find_range_violations
from tests import samples
from tests.comparing import assert_same_rows, rows_of, run_reference_sql
from tests.samples import at, reading


def test_clamped_output_keeps_all_readings_and_passes_range_check(spark, tmp_path, out):
    humidities = [-0.1, 0.0, 1.2, None, float("nan")]
    readings = [
        reading(at("2024-01-01", n), rh_room=value)
        for n, value in enumerate(humidities)
    ]
    data_dir = samples.write_tables(tmp_path, telemetry_ext=readings)
    quality.telemetry_range_check(spark, data_dir, out)
    clamped = spark.read.parquet(f"{out}/telemetry_clamped")
    assert [
        row[1:] for row in rows_of(clamped, "datetime", "rh_room", "had_violation")
    ] == [
        (0.0, True),
        (0.0, False),
        (1.0, True),
        (None, False),
        (None, False),
    ]
    assert find_range_violations(clamped).isEmpty()


def test_quality_gate_fails_on_dirty_data_and_stores_all_failing_rows(
    spark, awkward_dir, out
):
    args = [
        "warehouse_test_gate",
        awkward_dir,
        "--out-dir",
        out,
        "--report",
        f"{out}/report",
    ]
    assert cli.main(args, spark) == 1
    expected = run_reference_sql(awkward_dir, "warehouse_test_gate")
    assert_same_rows(pq.read_table(f"{out}/report"), expected)
    failure_counts = Counter()
    for row in expected.to_pylist():
        failure_counts[row["test_name"]] += row["failures"]
    stored_counts = {
        name: pq.read_table(f"{out}/test_failures/{name}").num_rows
        for name in failure_counts
    }
    assert stored_counts == failure_counts


def test_quality_gate_passes_on_clean_data(spark, tmp_path, out, capsys):
    data_dir = samples.write_tables(
        tmp_path,
        telemetry_ext=[reading(at("2024-01-01", 10 * step)) for step in range(360)],
        fruit_config=[samples.fruit()],
        respiration=[{"fruit": "plum"}],
    )
    assert cli.main(["warehouse_test_gate", data_dir, "--out-dir", out], spark) == 0
    assert capsys.readouterr().out.count("true") == 6


def test_cli_exposes_job_parameters_as_typed_options():
    parse = cli.build_parser().parse_args
    dir_args = ["in", "--out-dir=out"]
    limit_args = ["--last-month=2024-06-01", "--months-per-step=1"]
    backfill_args = parse(["backfill_months", *dir_args, *limit_args])
    assert (backfill_args.last_month, backfill_args.months_per_step) == (
        date(2024, 6, 1),
        1,
    )
    assert parse(["monthly_load_run", *dir_args, "--no-resume"]).resume is False
    assert parse(["ledger_daily_flows", "in", "--labels", '{"a": "b"}']).labels == {
        "a": "b"
    }


def test_cli_requires_out_dir_for_jobs_that_write_tables(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["monthly_load_run", "in"])
    assert "required: --out-dir" in capsys.readouterr().err
