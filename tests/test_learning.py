"""Tests for sketches and models, using exact results, optimality conditions and holdout data."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from frostbay.operators.huber import fit_huber_lines
from frostbay.plans import learning
from frostbay.plans.learning import behaviour, calibration, forecasts, sketches
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import DOORS, EVENTS, FRUITS, TELEMETRY, WEATHER
from frostbay.statements import load_statement
from tests import samples
from tests.comparing import assert_same_rows, run_duckdb, rows_of, run_reference_sql
from tests.samples import at

HOUR_KEY = ["plant_id", "fruit_type", "hour_ts"]
ROOM_HOURS_SQL = f"""
    SELECT * FROM (
        SELECT plant_id, fruit_type, date_trunc('hour', datetime) AS hour_ts, count(*) AS readings,
            count(w_compressor_kw) AS metered, avg(t_room) AS t_room, avg(w_compressor_kw) AS power,
            avg(cooling_call) AS cooling, avg(humidifier_call) AS humidifying,
            avg(t_evap_in_air - t_evap_out_air) AS coil_drop
        FROM ({load_statement("clean_readings")}) GROUP BY ALL)
    LEFT JOIN ({load_statement("ambient_hours")}) USING (plant_id, hour_ts)
    LEFT JOIN (SELECT fruit_type, setpoint FROM fruit_config) USING (fruit_type)
"""


@pytest.fixture(scope="module")
def hours(sample_dir) -> pd.DataFrame:
    return run_duckdb(sample_dir, ROOM_HOURS_SQL).to_pandas()


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def huber_loss(residuals) -> float:
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= 0.25, abs_error * abs_error / 2, 0.25 * (abs_error - 0.125)
    ).mean()


def min_huber_loss(x, y) -> float:
    design = np.c_[np.ones(len(x)), x]
    weights = np.ones(len(x))
    for _ in range(2000):
        scale = np.sqrt(weights)
        residuals = y - design @ np.linalg.lstsq(design * scale[:, None], y * scale)[0]
        weights = 0.25 / np.maximum(np.abs(residuals), 0.25)
    return huber_loss(residuals)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    readings = run_reference_sql(any_dir, "clean_readings").to_pandas()
    readings["month"] = readings["datetime"].dt.to_period("M").dt.start_time.dt.date
    values = readings.melt(
        ["fruit_type", "month"], sketches.MAIN_SENSORS, "sensor"
    ).dropna()
    groups = values.groupby(["fruit_type", "month", "sensor"])["value"]
    rows = learning.sensor_quantiles_approx(spark, any_dir).toArrow().to_pylist()
    assert len(rows) == groups.ngroups
    for row in rows:
        group = np.sort(
            groups.get_group((row["fruit_type"], row["month"], row["sensor"]))
        )
        assert row["value_count"] == len(group)
        assert (row["min_value"], row["max_value"]) == (group[0], group[-1])
        for name, level in sketches.QUANTILES.items():
            ranks = np.flatnonzero(group == row[name]) + 1
            assert np.abs(ranks - level * len(group)).min() <= 0.001 * len(group) + 1


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, any_dir):
    exact_counts_sql = """
        SELECT fruit_type, period, count(*),
            count(DISTINCT (plant_id, batch_id)), count(DISTINCT plant_id)
        FROM (
            SELECT *, unnest([strftime(event_ts, '%Y-%m'), year(event_ts)::TEXT, 'all']) AS period
            FROM events_ext)
        GROUP BY ALL"""
    expected = sorted(
        tuple(row.values()) for row in run_duckdb(any_dir, exact_counts_sql).to_pylist()
    )
    actual = rows_of(learning.active_batches_approx(spark, any_dir), "*")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.05) for row in expected
    ]


def test_season_weights_reproduce_yearly_and_monthly_arrival_totals(spark, any_dir):
    fit = learning.season_weights_fit(spark, any_dir)
    arrival_counts_sql = f"""
        SELECT fruit_type, date_trunc('month', event_ts)::DATE AS month,
            count(DISTINCT (plant_id, event_ts::DATE)) AS room_days, count(*) AS arrivals
        FROM (SELECT DISTINCT * FROM ({load_statement("clean_events")})) WHERE event_type = 'arrival'
        GROUP BY ALL"""
    cells = fit.toArrow()
    assert_same_rows(cells.select(range(4)), run_duckdb(any_dir, arrival_counts_sql))
    cells = cells.to_pandas(date_as_object=False)
    product = cells["room_days"] * cells["month_rate"] * cells["year_weight"]
    np.testing.assert_allclose(product, cells["fitted_arrivals"], rtol=1e-12)
    dates = cells["month"].dt
    for date_part, factor in ((dates.year, "year_weight"), (dates.month, "month_rate")):
        margins = cells.groupby(["fruit_type", date_part])
        fitted = margins["fitted_arrivals"].sum()
        observed = margins["arrivals"].sum()
        np.testing.assert_allclose(fitted, observed, rtol=1e-9)
        assert (margins[factor].nunique() == 1).all()
    assert (
        cells.sort_values("month").groupby("fruit_type")["year_weight"].first() == 1
    ).all()


def test_power_curves_minimize_huber_loss(spark, sample_dir, hours):
    points = hours[hours["metered"] >= 180].dropna(subset=["t_room", "t_ambient"])
    groups = {
        name: group for name, group in points.groupby("fruit_type") if len(group) >= 3
    }
    curves = rows_of(learning.power_curve_robust_fit(spark, sample_dir), "*")
    assert [curve[0] for curve in curves] == sorted(groups)
    for name, count, intercept, slope, loss in curves:
        lift = groups[name].eval("t_ambient - t_room").values
        power = groups[name]["power"].values
        assert count == len(lift)
        assert loss == pytest.approx(
            huber_loss(power - intercept - slope * lift), rel=1e-9
        )
        assert loss == pytest.approx(min_huber_loss(lift, power), rel=1e-5)


def test_huber_fit_handles_degenerate_groups_and_outliers(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 30, 60)
    groups = {
        "exact": (x, 1 + 0.1 * x),
        "one lift": (np.full(9, 12.3), rng.normal(3, 2, 9)),
        "all outliers": (x, rng.normal(0, 500, 60)),
        "half dead": (x, np.where(rng.random(60) < 0.45, 0, 2 + 0.3 * x)),
        **{
            f"few {i}": (rng.uniform(0, 30, 3 + i), rng.normal(3, 3, 3 + i))
            for i in range(12)
        },
    }
    rows = [
        dict(key=key, x=a, y=b) for key, pair in groups.items() for a, b in zip(*pair)
    ]
    fits = fit_huber_lines(
        samples.to_spark_df(spark, pa.Table.from_pylist(rows)), "key", "x", "y", 0.25
    )
    assert dict(rows_of(fits, "key", "loss")) == {
        key: pytest.approx(min_huber_loss(*pair), rel=1e-5)
        for key, pair in groups.items()
    }


def error_ratio(predictions: pd.DataFrame, unit: str) -> float:
    estimates = predictions[[f"predicted_{unit}", f"baseline_{unit}"]]
    model_mae, baseline_mae = (
        estimates.sub(predictions[f"actual_{unit}"], axis=0).abs().mean()
    )
    return model_mae / baseline_mae


def assert_chronological_holdout(
    predictions: pd.DataFrame, examples: pd.DataFrame, days: pd.Series, unit: str
):
    distinct_days = sorted(set(days))
    is_holdout = days >= distinct_days[-math.ceil(len(distinct_days) / 5)]
    labels = examples[f"actual_{unit}"]
    assert sorted(predictions[f"actual_{unit}"]) == pytest.approx(
        sorted(labels[is_holdout])
    )
    np.testing.assert_allclose(
        predictions[f"baseline_{unit}"], labels[~is_holdout].mean()
    )
    assert (predictions[f"predicted_{unit}"] >= 0).all()


def test_power_model_beats_mean_baseline_on_holdout(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    hours = (
        run_duckdb(data_dir, ROOM_HOURS_SQL)
        .to_pandas()
        .rename(columns={"power": "actual_kw"})
    )
    examples = hours[hours["metered"] >= 180].dropna(subset=["setpoint", "t_ambient"])
    predictions = as_pandas(learning.hourly_energy_model(spark, data_dir))
    assert_chronological_holdout(
        predictions, examples, examples["hour_ts"].dt.date, "kw"
    )
    assert len(predictions) >= 200 and error_ratio(predictions, "kw") <= 0.6


def test_intake_forecast_beats_mean_baseline_on_holdout(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    daily_intake = run_reference_sql(data_dir, "intake_temperature_daily").to_pandas()
    examples = daily_intake.dropna(subset="target_temp_c").rename(
        columns={"intake_kg": "actual_kg"}
    )
    predictions = as_pandas(learning.daily_intake_forecast(spark, data_dir))
    assert_chronological_holdout(predictions, examples, examples["date"], "kg")
    assert len(predictions) >= 500 and error_ratio(predictions, "kg") <= 0.6


def test_holdout_values_do_not_leak_into_predictions(spark, sample_dir):
    readings, *other_inputs = (
        read_input(spark, sample_dir, name)
        for name in (TELEMETRY, WEATHER, FRUITS, DOORS)
    )
    expected = forecasts.predict_power(readings, *other_inputs)
    is_holdout = (
        to_date("datetime") >= expected.agg(to_date(F.min("hour_ts"))).first()[0]
    )
    perturbed_readings = readings.withColumns(
        {
            name: when(is_holdout, col(name) * 3 + 1).otherwise(col(name))
            for name in ("w_compressor_kw", "t_room")
        }
    )
    actual = forecasts.predict_power(perturbed_readings, *other_inputs)
    assert_same_rows(actual.drop("actual_kw"), expected.drop("actual_kw"))


def test_forecast_is_null_without_training_data_and_finite_for_unseen_room(table):
    fruits = table(FRUITS, [samples.fruit()])
    first_arrival = samples.event("2024-01-01", "arrival", 1, 50.0)
    untrained_forecast = forecasts.predict_intake(
        table(EVENTS, [first_arrival, first_arrival]), fruits
    )
    assert rows_of(untrained_forecast, "actual_kg", "baseline_kg", "predicted_kg") == [
        (50.0, None, None)
    ]
    later_arrival = samples.event("2024-01-02", "arrival", 1, 70.0, plant_id="south")
    unseen_room_forecast = forecasts.predict_intake(
        table(EVENTS, [first_arrival, later_arrival]), fruits
    )
    (row,) = rows_of(unseen_room_forecast, "actual_kg", "baseline_kg", "predicted_kg")
    assert row == pytest.approx((70, 50, 50))


def test_operating_mode_clusters_are_compact_and_converged(spark, sample_dir, hours):
    clusters = as_pandas(
        learning.operating_mode_clusters(spark, sample_dir)
    ).sort_values(HOUR_KEY)
    eligible = (
        hours[hours["readings"] >= 180]
        .eval("error = t_room - setpoint")
        .sort_values(HOUR_KEY)
    )
    features = (
        eligible[["error", "power", "cooling", "humidifying"]].dropna().to_numpy()
    )
    np.testing.assert_allclose(
        clusters[list(behaviour.MODE_FEATURES)], features, atol=1e-9
    )

    points = (features - features.mean(0)) / features.std(0)
    modes = clusters["mode_id"].to_numpy()
    assert set(modes) == set(range(5))
    centroids = np.array([points[modes == mode].mean(0) for mode in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == modes).mean() >= 0.98
    assert distances[np.arange(len(modes)), modes].sum() <= 0.55 * (points**2).sum()


def make_synthetic_hours(hourly_overrides: list[dict]) -> list[dict]:
    """Generate 30 minutes of constant readings per entry, in consecutive hours."""
    return [
        samples.reading(at("2024-01-01", 3600 * hour + 10 * step), **overrides)
        for hour, overrides in enumerate(hourly_overrides)
        for step in range(180)
    ]


@pytest.mark.parametrize("powers", [[], [1.0], [1.0, 1.0, None], [1.0, 5.0, 1.0]])
def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(table, powers):
    readings = table(
        TELEMETRY,
        make_synthetic_hours([{"w_compressor_kw": power} for power in powers]),
    )
    modes = behaviour.cluster_operating_modes(
        readings, table(FRUITS, [samples.fruit()])
    )
    assignments = rows_of(modes, "mean_kw", "mode_id")
    non_null_powers = [power for power in powers if power]
    assert len(assignments) == len(non_null_powers)
    assert (
        len(set(assignments))
        == len({mode for _, mode in assignments})
        == len(set(non_null_powers))
    )


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, sample_dir, hours):
    feature_columns = ["t_room", "power", "cooling", "coil_drop"]
    expected = []
    for _, group in (
        hours[hours["readings"] >= 180]
        .dropna(subset=feature_columns)
        .groupby("fruit_type")
    ):
        scores = [None] * len(group)
        if len(group) >= 20:
            centred = (
                group[feature_columns] - group[feature_columns].mean()
            ).to_numpy()
            scores = (
                (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(1).tolist()
            )
        for row, score in zip(group[HOUR_KEY].to_dict("records"), scores):
            is_anomaly = None if score is None else score > 18.47
            expected.append(
                dict(row, training_hours=len(group), score=score, is_anomaly=is_anomaly)
            )
    assert_same_rows(
        learning.telemetry_anomaly_scores(spark, sample_dir), expected, tolerance=1e-8
    )


def test_fruits_with_constant_or_collinear_features_are_not_scored(table):
    rng = Random(6)

    def make_hour(fruit: str, **overrides) -> dict:
        random_values = {
            name: rng.random()
            for name in ("t_room", "w_compressor_kw", "t_evap_in_air")
        }
        return {
            "fruit_type": fruit,
            **random_values,
            "cooling_call": rng.randrange(2),
            **overrides,
        }

    hours = [make_hour("varied") for _ in range(20)] + [
        make_hour("constant", t_room=0.1) for _ in range(20)
    ]
    hours += [
        make_hour("collinear", t_room=n / 7, w_compressor_kw=n / 3) for n in range(20)
    ]
    hours += [make_hour("lonely")]
    scores = behaviour.compute_anomaly_scores(
        table(TELEMETRY, make_synthetic_hours(hours))
    )
    totals = dict(rows_of(scores.groupBy("fruit_type").sum("score"), "*"))
    assert totals.pop("varied") == pytest.approx(4 * 19)
    assert totals == {"constant": None, "collinear": None, "lonely": None}


def test_unconverged_fits_warn_or_return_null(spark, sample_dir):
    points = spark.range(200).selectExpr(
        "'plum' AS fruit", "id AS x", "id + 999 * int(id > 150) y"
    )
    with pytest.warns(RuntimeWarning, match="did not converge, such as: plum"):
        assert (
            fit_huber_lines(points, "fruit", "x", "y", 0.25, max_passes=1).count() == 1
        )

    tables = [read_input(spark, sample_dir, name) for name in (TELEMETRY, FRUITS)]
    with pytest.warns(RuntimeWarning, match="did not converge"):
        behaviour.cluster_operating_modes(*tables, max_passes=1)

    weights = calibration.fit_season_weights(
        read_input(spark, sample_dir, EVENTS), max_steps=1
    )
    assert not weights.where("fitted_arrivals IS NULL AND month_rate IS NULL").isEmpty()
