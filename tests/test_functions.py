"""Tests for column functions, using reference values and round-trip conversions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr, lit
from frostbay.functions import clock, refrigeration, seasons
from frostbay.functions import psychrometrics as air
from frostbay.functions.values import clamp, map_code_to_label
from tests.samples import at


@pytest.fixture
def value(spark):
    return (
        lambda column: spark.range(1)
        .select(column.alias("it"))
        .toArrow()["it"][0]
        .as_py()
    )


def test_saturation_pressure_matches_steam_table(value):
    pressures = [value(air.saturation_pressure(lit(temp_c))) for temp_c in (0, 10, 20)]
    assert pressures == pytest.approx([611.2, 1228.2, 2339.3], rel=1e-3)


def test_humidity_ratio_round_trips_to_vapour_pressure(value):
    pressure = lit(98_000.0)
    ratio = air.humidity_ratio(lit(700.0), pressure)
    assert value(air.vapour_pressure_of_ratio(ratio, pressure)) == pytest.approx(700)
    assert value(air.humidity_ratio(pressure, pressure)) is None


def test_cop_lower_bound_does_not_replace_null(value):
    def compute_cop(t_room, t_ambient):
        return value(refrigeration.theoretical_cop(lit(t_room), lit(t_ambient)))

    assert compute_cop(0.0, 20.0) == pytest.approx(0.55 * 265.15 / 40)
    assert (compute_cop(30.0, 0.0), compute_cop(20.0, 0.0), compute_cop(0.0, None)) == (
        0.5,
        None,
        None,
    )


def test_clamp_preserves_null(value):
    assert [value(clamp(lit(x), 0.0, 1.0)) for x in (-1.0, 0.5, 2.0, None)] == [
        0,
        0.5,
        1,
        None,
    ]


def test_unknown_codes_map_to_null(value):
    assert [value(map_code_to_label(lit(code), {1: "one"})) for code in (1, 2)] == [
        "one",
        None,
    ]
    assert value(map_code_to_label(lit(1), {})) is None


def test_season_weight_falls_back_to_latest_configured_year(value):
    monthly = lit([float(month) for month in range(1, 13)])
    yearly = expr(
        "array((2023 AS crop_year, 3D AS weight), (2021 AS crop_year, 5D AS weight))"
    )
    weights = [
        value(seasons.season_weight(monthly, yearly, lit(date(year, 2, 1))))
        for year in (2020, 2021, 2022, 2030)
    ]
    assert weights == [6, 10, 6, 6]


def test_timestamp_in_session_dst_gap_is_not_shifted(value):
    dst_gap_ts = clock.timestamp_literal(at("2024-03-10T02:30:15.5"))
    assert value(clock.hour_start(dst_gap_ts)) == at("2024-03-10T02:00")
    assert value(
        clock.time_bucket_start(clock.time_bucket_index(dst_gap_ts, 60), 60)
    ) == at("2024-03-10T02:30")
    assert (
        value(
            clock.seconds_between(
                clock.timestamp_literal(date(2024, 3, 10)), dst_gap_ts
            )
        )
        == 9015.5
    )
    assert value(
        clock.parse_iso_timestamp(clock.format_iso_timestamp(dst_gap_ts))
    ) == at("2024-03-10T02:30:15.5")


@pytest.mark.parametrize("year", [1969, 2024, 9999])
def test_time_bucket_includes_last_microsecond_in_any_year(value, year):
    bucket_index = clock.time_bucket_index(
        clock.timestamp_literal(at(f"{year}-12-31T23:59:59.999999")), 60
    )
    assert value(clock.time_bucket_start(bucket_index, 60)) == at(f"{year}-12-31T23:59")
