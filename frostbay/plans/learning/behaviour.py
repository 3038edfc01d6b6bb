"""Operating mode clustering and anomaly detection on hourly telemetry."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.operators.moments import with_mahalanobis_distance
from frostbay.plans.fruits import with_fruit_settings
from frostbay.plans.learning.room_hours import build_hourly_features
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import FRUITS, TELEMETRY
from frostbay.workspace import materialize

MODE_FEATURES = ("t_error_c", "mean_kw", "cooling_duty", "humidifier_duty")

# 99.9th percentile of chi-squared with four degrees of freedom: a 0.1% false positive rate.
ANOMALY_THRESHOLD = 18.47
MIN_TRAINING_HOURS = 20

# Standard deviations below this are treated as numerical noise.
_MIN_STDDEV = 1e-9


def cluster_operating_modes(
    readings: DataFrame,
    fruits: DataFrame,
    num_clusters: int = 5,
    seed: int = 1,
    max_passes: int = 100,
) -> DataFrame:
    """Return each room-hour's `MODE_FEATURES` and the k-means cluster of their standardised values.

    If k-means does not converge within `max_passes` iterations, warn and return the last clusters.
    """
    hourly_features = build_hourly_features(
        readings,
        t_room="t_room",
        mean_kw="w_compressor_kw",
        cooling_duty="cooling_call",
        humidifier_duty="humidifier_call",
    )
    hourly_features = materialize(
        with_fruit_settings(hourly_features, fruits, "setpoint")
        .withColumn("t_error_c", col("t_room") - col("setpoint"))
        .select(*ROOM_KEY_COLUMNS, "hour_ts", *MODE_FEATURES)
    )
    means, stddevs = hourly_features.select(
        array(*map(avg, MODE_FEATURES)), array(*map(stddev_pop, MODE_FEATURES))
    ).first()
    standardised_cols = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(MODE_FEATURES, means, stddevs)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not standardised_cols:
        return hourly_features.withColumn("mode_id", lit(0))
    feature_vectors = hourly_features.withColumn(
        "features", array_to_vector(array(*standardised_cols))
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_passes,
        tol=0.005,
        predictionCol="mode_id",
    )
    model = kmeans.fit(feature_vectors)
    if model.summary.numIter >= max_passes:
        warnings.warn(
            f"the modes did not converge in {max_passes} passes", RuntimeWarning, 2
        )
    return model.transform(feature_vectors).drop("features")


def compute_anomaly_scores(readings: DataFrame) -> DataFrame:
    """Score each room-hour by its squared Mahalanobis distance within its fruit type."""
    features = {
        "t_room": "t_room",
        "power": "w_compressor_kw",
        "duty": "cooling_call",
        "coil_drop": col("t_evap_in_air") - col("t_evap_out_air"),
    }
    hourly_features = materialize(build_hourly_features(readings, **features))
    score = when(col("group_size") >= MIN_TRAINING_HOURS, col("distance"))
    return with_mahalanobis_distance(
        hourly_features, "fruit_type", list(features), _MIN_STDDEV
    ).select(
        *ROOM_KEY_COLUMNS,
        "hour_ts",
        col("group_size").alias("training_hours"),
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster room-hours into five operating modes by temperature error, power and duty cycle."""
    return cluster_operating_modes(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, FRUITS)
    )


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each room-hour relative to its fruit type's baseline."""
    return compute_anomaly_scores(read_input(spark, data_dir, TELEMETRY))
