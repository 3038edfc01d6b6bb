"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

from __future__ import annotations

import re

import pytest

from frostbay.jobs import JOBS
from frostbay.plans.loading.ledger import allocate_all_weighings
from frostbay.plans.warehouse.energy_models import build_energy_mart_from_raw


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def executed_plan(df, capsys) -> str:
    df.toArrow()
    df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out.split("== Initial Plan")[0])


def test_allocation_joins_only_on_room_and_day(
    spark, awkward_dir, nothing_is_small, capsys
):
    plan = executed_plan(allocate_all_weighings(spark, awkward_dir), capsys)
    assert re.findall(r"Join (\[.*?\])", plan) == ["[plant_id, fruit_type, _block]"]
    assert "ReusedExchange" in plan and "SinglePartition" not in plan


def test_energy_mart_prunes_columns_and_aggregates_before_shuffle(
    spark, awkward_dir, capsys
):
    plan = executed_plan(build_energy_mart_from_raw(spark, awkward_dir), capsys)
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert not {"t_room", "t_pulp", "rh_room", "co2_ppm", "humidifier_call"} & {
        *columns.split(",")
    }
    assert "Join" not in plan and "partial_sum" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["telemetry_weather_aligned", "telemetry_weather_asof"]
)
def test_readings_join_weather_on_plant_and_hour(
    spark, awkward_dir, nothing_is_small, capsys, name
):
    plan = executed_plan(JOBS[name](spark, awkward_dir), capsys)
    assert re.findall(r"Join (\[.*?\])", plan)[0] == "[plant_id, _own_hour]"


def test_lookup_is_broadcast_only_within_size_limit(
    spark, awkward_dir, nothing_is_small, capsys, monkeypatch
):
    job = JOBS["setpoint_compliance_daily"]
    assert "BroadcastHashJoin" in executed_plan(job(spark, awkward_dir), capsys)
    monkeypatch.setattr("frostbay.sources.inputs.MAX_LOOKUP_BYTES", 10)
    assert "Broadcast" not in executed_plan(job(spark, awkward_dir), capsys)


def test_throughput_year_filter_is_pushed_down_to_scan(spark, awkward_dir, capsys):
    JOBS["dashboard_monthly_throughput"](spark, awkward_dir, year=2024).explain(
        "formatted"
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
    assert "GreaterThanOrEqual(arrival_ts,2024-01-01" in pushed_filters
    assert "LessThan(arrival_ts,2025-01-01" in pushed_filters


def test_lag_filter_shuffles_readings_only_to_deduplicate_and_group_by_day(
    spark, awkward_dir, nothing_is_small, capsys
):
    plan = executed_plan(JOBS["sensor_lag_filter"](spark, awkward_dir), capsys)
    plan_above_scan = plan.partition("FileScan")[0]
    assert plan_above_scan.count(" Exchange ") == 2
    assert " Exchange " not in plan_above_scan.partition("MapInArrow")[0]
    assert "ReusedExchange" in plan


def test_anomaly_scoring_avoids_shuffle_by_fruit(
    spark, awkward_dir, nothing_is_small, capsys
):
    plan = executed_plan(JOBS["telemetry_anomaly_scores"](spark, awkward_dir), capsys)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
