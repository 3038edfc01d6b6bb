"""Calibrate seasonal plan and room parameters from historical data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, sqrt, when

from frostbay.domain import PROBE_NOISE_C, ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of, hour_start, minute_start, month_of
from frostbay.functions.values import clamp, build_struct
from frostbay.operators.huber import fit_huber_lines
from frostbay.operators.movements import is_arrival
from frostbay.operators.neighbours import with_next_within
from frostbay.operators.reshape import explode_structs
from frostbay.plans.learning.room_hours import build_hourly_features
from frostbay.plans.quality.readings import compute_probe_deltas, rated_noise
from frostbay.plans.weather.minutes import hourly_ambient
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import EVENTS, TELEMETRY, WEATHER

# Huber threshold in kW. Larger residuals are penalised linearly to limit the influence of faults.
OUTLIER_KW = 0.25
MIN_CURVE_POINTS = 3

MIN_THERMAL_SAMPLES = 60
MAX_SQUARED_COSINE = 0.999999


def fit_season_weights(events: DataFrame, max_steps: int = 200) -> DataFrame:
    """Fit arrivals per working day as `month_rate * year_weight` for each fruit and month.

    Uses Poisson regression, so fitted and actual totals match for every year and calendar month.
    Spark aggregates to one row per fruit and month before fitting. All three fitted columns are
    null for a fruit whose fit does not converge within `max_steps` iterations.
    """
    monthly_arrivals = (
        events.where(is_arrival())
        .distinct()
        .groupBy("fruit_type", month_of("event_ts").alias("month"))
        .agg(
            count_distinct("plant_id", day_of("event_ts")).alias("room_days"),
            count("*").alias("arrivals"),
        )
    )

    def fit_poisson(pdf: pd.DataFrame) -> pd.DataFrame:
        dates = pd.DatetimeIndex(pdf["month"])
        month_dummies = pd.get_dummies(dates.month, dtype=float).to_numpy()
        year_dummies = pd.get_dummies(dates.year, dtype=float).to_numpy()[:, 1:]
        design_matrix = np.hstack([month_dummies, year_dummies])
        room_days = pdf["room_days"].to_numpy(float)
        arrivals = pdf["arrivals"].to_numpy(float)
        fitted = arrivals
        for _ in range(max_steps):
            working_response = np.log(fitted / room_days) + arrivals / fitted - 1
            scale = np.sqrt(fitted)
            coefs, *_ = np.linalg.lstsq(
                design_matrix * scale[:, None], working_response * scale, rcond=None
            )
            prev_fitted = fitted
            fitted = room_days * np.exp(design_matrix @ coefs)
            if np.allclose(fitted, prev_fitted, rtol=1e-11, atol=0):
                break
        else:
            coefs = np.full_like(coefs, np.nan)
            fitted = np.nan
        month_coefs, year_coefs = np.split(coefs, [month_dummies.shape[1]])
        return pdf.assign(
            month_rate=np.exp(month_dummies @ month_coefs),
            year_weight=np.exp(year_dummies @ year_coefs),
            fitted_arrivals=fitted,
        )

    schema = (
        "fruit_type string, month date, room_days bigint, arrivals bigint, "
        "month_rate double, year_weight double, fitted_arrivals double"
    )
    return monthly_arrivals.groupBy("fruit_type").applyInPandas(fit_poisson, schema)


def fit_power_curves(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a Huber regression of hourly power on outdoor minus room temperature for each fruit."""
    hourly_features = build_hourly_features(
        readings, "w_compressor_kw", power="w_compressor_kw", t_room="t_room"
    )
    samples = hourly_features.join(
        hourly_ambient(weather), ["plant_id", "hour_ts"]
    ).withColumn("lift", col("t_ambient") - col("t_room"))
    return (
        fit_huber_lines(samples, "fruit_type", "lift", "power", OUTLIER_KW)
        .where(col("points") >= MIN_CURVE_POINTS)
        .withColumnsRenamed(
            {
                "intercept": "intercept_kw",
                "slope": "slope_kw_per_c",
                "loss": "mean_loss",
            }
        )
    )


def fit_thermal_coefficients(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit each room's temperature change per minute as `leak * lift - cooling * power`.

    Uses least squares. The coefficients and RMSE are null when lift and power are nearly collinear.
    """
    minute_averages = readings.groupBy(
        *ROOM_KEY_COLUMNS, minute_start("datetime").alias("minute_ts")
    ).agg(avg("t_room").alias("t_room"), avg("w_compressor_kw").alias("power"))
    samples = (
        with_next_within(
            minute_averages, ROOM_KEY_COLUMNS, "minute_ts", ["t_room"], reach_seconds=60
        )
        .withColumn("hour_ts", hour_start("minute_ts"))
        .join(hourly_ambient(weather), ["plant_id", "hour_ts"])
        .selectExpr(
            *ROOM_KEY_COLUMNS,
            "t_ambient - t_room AS u",
            "-power AS v",
            "next_t_room - t_room AS y",
        )
        .dropna()
    )
    products = ("uu", "uv", "vv", "uy", "vy", "yy")
    product_sums = samples.groupBy(*ROOM_KEY_COLUMNS).agg(
        count("*").alias("samples"),
        *[expr(f"sum({left} * {right}) AS {left}{right}") for left, right in products],
    )
    uu, uv, vv, uy, vy, yy = map(col, products)
    is_identifiable = (uu * vv > 0) & (uv * uv <= MAX_SQUARED_COSINE * uu * vv)
    determinant = when(is_identifiable, uu * vv - uv * uv)
    leak = (uy * vv - vy * uv) / determinant
    cooling = (vy * uu - uy * uv) / determinant
    squared_error = clamp(yy - leak * uy - cooling * vy, low=0.0)
    return product_sums.where(col("samples") >= MIN_THERMAL_SAMPLES).select(
        *ROOM_KEY_COLUMNS,
        "samples",
        leak.alias("leak_per_min"),
        cooling.alias("cooling_c_per_kw_min"),
        sqrt(squared_error / col("samples")).alias("rmse_c"),
    )


def estimate_probe_noise(readings: DataFrame) -> DataFrame:
    """Compare measured and rated noise per room, cooling state and temperature probe.

    The true temperature barely changes between readings, so deltas are mostly noise. Sigma is
    estimated from the mean absolute delta, which is less sensitive to spikes than squared deltas.
    """
    agg_exprs = [
        build_struct(
            sensor=lit(probe),
            steps=count(f"step_{probe}"),
            rated_sigma=rated_noise(probe),
            measured_sigma=avg(F.abs(f"step_{probe}")) * math.sqrt(math.pi) / 2,
        ).alias(probe)
        for probe in PROBE_NOISE_C
    ]
    group_cols = [*ROOM_KEY_COLUMNS, "cooling"]
    noise_stats = compute_probe_deltas(readings).groupBy(*group_cols).agg(*agg_exprs)
    return (
        explode_structs(noise_stats, group_cols, PROBE_NOISE_C)
        .where("steps > 0")
        .withColumn("noise_ratio", col("measured_sigma") / col("rated_sigma"))
    )


def season_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate each fruit's monthly and yearly throughput weights from its recorded arrivals."""
    return fit_season_weights(read_input(spark, data_dir, EVENTS))


def power_curve_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power curve per fruit that is robust to outliers from failed meters and open doors."""
    return fit_power_curves(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, WEATHER)
    )


def room_thermal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's ambient heat gain rate and cooling rate per kilowatt."""
    return fit_thermal_coefficients(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, WEATHER)
    )


def sensor_noise_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each temperature probe's noise to detect sensor degradation."""
    return estimate_probe_noise(read_input(spark, data_dir, TELEMETRY))
