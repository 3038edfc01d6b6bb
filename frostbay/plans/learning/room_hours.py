"""Hourly features per room for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from frostbay.domain import READINGS_PER_HOUR, ROOM_KEY_COLUMNS
from frostbay.functions.clock import hour_start

# Hours with less than 50% coverage are too sparse to be representative.
MIN_READINGS = READINGS_PER_HOUR // 2


def build_hourly_features(
    readings: DataFrame, count_col: str = "*", **features: Column | str
) -> DataFrame:
    """Average each feature per room and hour.

    Drops hours where any feature average is null or the count of `count_col` is below `MIN_READINGS`.
    """
    return (
        readings.groupBy(*ROOM_KEY_COLUMNS, hour_start("datetime").alias("hour_ts"))
        .agg(
            count(count_col).alias("_counted"),
            *[avg(value).alias(name) for name, value in features.items()],
        )
        .where(col("_counted") >= MIN_READINGS)
        .drop("_counted")
        .dropna(subset=list(features))
    )
