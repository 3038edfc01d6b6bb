"""Power and intake forecasts, with the most recent 20% of days held out for evaluation.

Both use a fleet-wide linear model of physically meaningful features, scaled by a per-room factor.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
)

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import day_of, hour_start
from frostbay.functions.seasons import season_weight
from frostbay.functions.values import clamp
from frostbay.operators.moments import fit_least_squares
from frostbay.operators.movements import get_arrivals
from frostbay.plans.fruits import with_fruit_settings
from frostbay.plans.learning.room_hours import build_hourly_features
from frostbay.plans.signals.doors import DOOR_NAMES, open_minutes
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import DOORS, EVENTS, FRUITS, TELEMETRY, WEATHER
from frostbay.workspace import materialize

HELD_OUT_PARTS = 5

# Weight, in examples, of the prior that shrinks each room's factor towards 1.
PRIOR_EXAMPLES = 20


def train_and_predict_holdout(
    examples: DataFrame, time_col: str, features: Mapping[str, Column], unit: str
) -> DataFrame:
    """Train on earlier days and predict `actual_<unit>` for the most recent, held-out days.

    Returns the room key, `time_col`, the actual value, the training mean as `baseline_<unit>`, and
    `predicted_<unit>`. Null features are filled with 0, and unseen rooms get a factor of 1.
    """
    target_col = f"actual_{unit}"
    terms = {
        "_constant": lit(1.0),
        **{name: coalesce(value, lit(0.0)) for name, value in features.items()},
    }
    examples = materialize(
        examples.withColumns(terms).select(
            *ROOM_KEY_COLUMNS, time_col, target_col, *terms
        )
    )
    daily_totals = examples.groupBy(day_of(time_col).alias("day")).agg(
        count("*").alias("examples"), F.sum(target_col).alias("total")
    )
    days = sorted(daily_totals.collect())
    training_days = days[: len(days) - math.ceil(len(days) / HELD_OUT_PARTS)]
    if not training_days:
        null_exprs = [
            f"double(NULL) AS {name}_{unit}" for name in ("baseline", "predicted")
        ]
        return examples.selectExpr(*ROOM_KEY_COLUMNS, time_col, target_col, *null_exprs)

    baseline = sum(day.total for day in training_days) / sum(
        day.examples for day in training_days
    )
    is_training = day_of(time_col) <= lit(training_days[-1].day)
    fleet_prediction = clamp(
        fit_least_squares(examples.where(is_training), list(terms), target_col), low=0.0
    )
    prior = PRIOR_EXAMPLES * abs(baseline)
    room_factors = (
        examples.where(is_training)
        .groupBy(*ROOM_KEY_COLUMNS)
        .agg(
            try_divide(
                F.sum(target_col) + prior, F.sum(fleet_prediction) + prior
            ).alias("factor")
        )
    )
    room_prediction = clamp(fleet_prediction * coalesce("factor", lit(1.0)), low=0.0)
    return (
        examples.where(~is_training)
        .join(room_factors, list(ROOM_KEY_COLUMNS), "left")
        .select(
            *ROOM_KEY_COLUMNS,
            time_col,
            target_col,
            lit(baseline).alias(f"baseline_{unit}"),
            room_prediction.alias(f"predicted_{unit}"),
        )
    )


def predict_power(
    readings: DataFrame, weather: DataFrame, fruits: DataFrame, openings: DataFrame
) -> DataFrame:
    """Predict hourly compressor power from weather, setpoint and doors, without same-hour telemetry.

    Heat gain is proportional to the lift (outdoor temperature minus setpoint), as is the power
    needed per watt removed. Hence the squared lift and its interactions with sunshine and doors.
    """
    hourly_weather = weather.groupBy(
        "plant_id", hour_start("datetime").alias("hour_ts")
    ).agg(avg("t2m").alias("t_ambient"), avg("allsky_sfc_sw_dwn").alias("sunshine"))
    hourly_door_usage = (
        open_minutes(openings)
        .groupBy(*ROOM_KEY_COLUMNS, hour_start("minute_ts").alias("hour_ts"))
        .agg(
            *[
                (count_if(f"{door}_open") / 60).alias(f"{door}_share")
                for door in DOOR_NAMES
            ]
        )
    )
    hourly_power = build_hourly_features(
        readings, "w_compressor_kw", actual_kw="w_compressor_kw"
    )
    examples = (
        with_fruit_settings(hourly_power, fruits, "setpoint")
        .join(hourly_weather.where(isnotnull("t_ambient")), ["plant_id", "hour_ts"])
        .join(hourly_door_usage, [*ROOM_KEY_COLUMNS, "hour_ts"], "left")
    )
    lift = (col("t_ambient") - col("setpoint")) / 10
    features = {
        "lift": lift,
        "conduction": lift * lift,
        "sun": lift * col("sunshine") / 1000,
        **{f"{door}_door": lift * col(f"{door}_share") for door in DOOR_NAMES},
    }
    return train_and_predict_holdout(examples, "hour_ts", features, "kw")


def predict_intake(events: DataFrame, fruits: DataFrame) -> DataFrame:
    """Predict intake mass per working day from the seasonal weight.

    Both delivery count and delivery size grow with the weight, so a quadratic term is included.
    """
    daily_intake = (
        get_arrivals(events)
        .groupBy(*ROOM_KEY_COLUMNS, day_of("event_ts").alias("date"))
        .agg(F.sum("mass_kg").alias("actual_kg"))
    )
    examples = with_fruit_settings(
        daily_intake, fruits, "monthly_weight", "yearly_weight"
    )
    weight = season_weight(col("monthly_weight"), col("yearly_weight"), col("date"))
    return train_and_predict_holdout(
        examples, "date", {"season": weight, "peak": weight * weight}, "kg"
    )


def hourly_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each room's hourly compressor power and predict it for the holdout period."""
    return predict_power(
        *[
            read_input(spark, data_dir, name)
            for name in (TELEMETRY, WEATHER, FRUITS, DOORS)
        ]
    )


def daily_intake_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each room's intake mass on held-out working days from historical seasonality."""
    return predict_intake(
        read_input(spark, data_dir, EVENTS), read_input(spark, data_dir, FRUITS)
    )
