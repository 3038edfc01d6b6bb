"""Tests for per-key time series operators against pure Python reference implementations."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from frostbay.operators import intervals, neighbours
from frostbay.operators.measures import Measure
from frostbay.plans.signals import sensor_lag_filter
from frostbay.plans.signals.controls import replay_thermostat
from frostbay.plans.weather import weather_minute_forcing
from frostbay.sources.schemas import FRUITS, TELEMETRY
from tests import samples
from tests.comparing import assert_same_rows, group_by_room, rows_of, run_reference_sql
from tests.samples import at

LAG_FILTERS = {
    "t_room_lagged": ("t_room", 90, None),
    "rh_room_lagged": ("rh_room", 300, None),
    "cooling_frac": ("cooling_call", 120, 0.0),
    "humidifier_frac": ("humidifier_call", 180, 0.0),
}


def test_lag_filters_match_sequential_reference(spark, any_dir):
    expected = []
    for series in group_by_room(run_reference_sql(any_dir, "instants"), "datetime"):
        prev_ts = at(series[0]["datetime"], -10)
        state = {name: initial for name, (_, _, initial) in LAG_FILTERS.items()}
        for row in series:
            elapsed = (row["datetime"] - prev_ts).total_seconds()
            prev_ts = row["datetime"]
            for name, (source_col, tau, _) in LAG_FILTERS.items():
                if state[name] is None:
                    state[name] = row[source_col]
                elif row[source_col] is not None:
                    state[name] += (row[source_col] - state[name]) * min(
                        1, elapsed / tau
                    )
            expected.append({**row, **state})
    assert_same_rows(sensor_lag_filter(spark, any_dir), expected, tolerance=1e-12)


def test_thermostat_is_initially_off_and_carries_state_across_months(table):
    temperatures = [2.5, 2.6, None, 1.5, 2.0, 1.4, 2.0]
    readings = [
        samples.reading(f"2024-0{month}-01", t_room=value)
        for month, value in enumerate(temperatures, 1)
    ]
    replayed = replay_thermostat(
        table(TELEMETRY, readings), table(FRUITS, [samples.fruit()])
    )
    calls = [call for _, call in rows_of(replayed, "datetime", "replayed_call")]
    assert calls == [0, 1, 1, 1, 1, 0, 0]


def test_interpolation_keeps_leading_nulls_fills_gaps_and_forward_fills_tail(
    spark, tmp_path
):
    values = [None, 10.0, None, 14.0, None]
    hourly = [
        samples.weather(f"2024-01-01T0{i}:00", t2m=value)
        for i, value in enumerate(values)
    ]
    resampled = weather_minute_forcing(
        spark, samples.write_tables(tmp_path, satellite_ext=hourly)
    )
    series = [value for _, value in rows_of(resampled, "datetime", "t_ambient")]
    assert series[::30] == [
        None,
        None,
        *map(pytest.approx, [10, 11, 12, 13, 14, 14, 14]),
    ]
    assert len(series) == 241


def test_lags_span_multiple_sparse_days(spark):
    rng = Random(1)
    times = sorted(
        at("2024-01-01", 86_400 * day + second)
        for day in rng.sample(range(400), 40)
        for second in rng.sample(range(86_400), rng.choice([1, 1, 2, 3, 9]))
    )
    rows = pa.table({"key": [1] * len(times), "time": times, "n": range(len(times))})
    lagged = neighbours.with_lags(
        samples.to_spark_df(spark, rows), ["key"], "time", "n", depth=3
    )
    expected = [
        tuple(n - k if n >= k else None for k in range(4)) for n in range(len(times))
    ]
    assert rows_of(lagged, "n", "n_lag1", "n_lag2", "n_lag3") == expected


def test_interval_aggregates_match_brute_force(spark):
    rng = Random(2)

    def sample_timestamp():
        offset = rng.uniform(-1, 1) * 10 ** rng.randrange(1, 9)
        return at("1970-01-01", rng.choice([offset, offset // 60 * 60]))

    times = [sample_timestamp() for _ in range(400)]
    spans = [
        (span_id, rng.choice([sample_timestamp(), *times[:3]]), sample_timestamp())
        for span_id in range(300)
    ]
    points = pa.table(
        {"key": [1] * 400, "time": times, "total": range(400), "top": range(400)}
    )
    query_intervals = pa.Table.from_pylist(
        [dict(key=1, id=i, start=a, end=b) for i, a, b in spans]
    )
    measures = {
        "total": Measure(F.sum, col("total")),
        "top": Measure(F.max, col("top")),
    }
    actual = intervals.aggregate_over_intervals(
        samples.to_spark_df(spark, query_intervals),
        samples.to_spark_df(spark, points),
        ["key"],
        ("start", "end"),
        "time",
        measures,
    )
    expected = []
    for span_id, start, end in spans:
        in_range = [value for value, time in enumerate(times) if start <= time < end]
        expected.append(
            (span_id, sum(in_range) if in_range else None, max(in_range, default=None))
        )
    assert rows_of(actual, "id", "total", "top") == expected


def test_min_over_covering_intervals_matches_brute_force(spark):
    rng = Random(4)
    starts = [rng.randrange(-50_000, 50_000) for _ in range(200)]
    spans = [
        (1, low, low + rng.choice([1, 5, 300, 40_000]), rng.random()) for low in starts
    ]
    points = sorted(
        {
            bound + offset
            for _, *bounds, _ in spans
            for bound in bounds
            for offset in (-1, 0)
        }
    )
    actual = intervals.min_over_covering_intervals(
        samples.to_spark_df(
            spark, pa.table({"key": [1] * len(points), "place": points})
        ),
        samples.to_spark_df(
            spark, pa.table(dict(zip(("key", "low", "high", "value"), zip(*spans))))
        ),
        ["key"],
        "place",
        ("low", "high"),
        "value",
    )
    expected = [
        (
            point,
            min(
                (value for _, low, high, value in spans if low <= point < high),
                default=None,
            ),
        )
        for point in points
    ]
    assert rows_of(actual, "place", "value") == expected
