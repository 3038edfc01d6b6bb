"""Ingest fetched weather payloads into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from frostbay.plans.weather.minutes import HOUR_KEY, average_duplicate_hours
from frostbay.sources.inputs import read_input
from frostbay.sources.lake import Lake
from frostbay.sources.payloads import (
    FETCH_ORDER,
    get_invalid_payloads,
    explode_payloads,
)
from frostbay.sources.schemas import PAYLOADS, SOIL_DEFAULTS, WEATHER, WEATHER_VALUES
from frostbay.sources.tables import Layout, Table, store
from frostbay.workspace import materialize, output_folder, run_concurrently

_BY_MONTH = Layout({"month": "trunc(to_date(datetime), 'month')"}, HOUR_KEY)


def weather_payload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a typed row per fetch and hour, partitioned by month, and quarantine invalid payloads."""
    root = output_folder(spark, out_dir)
    hourly = _read_fetched_hours(spark, data_dir).drop("fetched_at")
    rejected = get_invalid_payloads(read_input(spark, data_dir, PAYLOADS))
    stored, _ = run_concurrently(
        spark,
        lambda: store(hourly, f"{root}/weather_fetched", _BY_MONTH),
        lambda: Lake(spark, root).quarantine(PAYLOADS, rejected, "payload_id"),
    )
    return stored


def weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched weather into the hourly table, keeping one row per plant and hour.

    `outcome` indicates whether a historical hour was `kept` or `replaced`, or whether a fetch
    `added` the hour.
    """
    history = read_input(spark, data_dir, WEATHER)
    path = f"{output_folder(spark, out_dir)}/weather_hourly"
    merged = upsert_weather(history, _read_fetched_hours(spark, data_dir), path)
    outcome = (
        when(isnull("payload_id"), "kept")
        .when(col("in_history"), "replaced")
        .otherwise("added")
    )
    return merged.select(
        *HOUR_KEY, *WEATHER_VALUES, "payload_id", outcome.alias("outcome")
    )


def upsert_weather(history: DataFrame, fetched: DataFrame, path: str) -> DataFrame:
    """Upsert fetched hours into the table at `path`, initialized from `history`, and return it.

    Each stored row retains its fetch metadata, and the latest fetch is kept per plant and hour.
    This makes the upsert idempotent and independent of delivery order. Only month partitions with
    fetched data are rewritten.
    """
    fetched = fetched.select(*HOUR_KEY, *WEATHER_VALUES, *FETCH_ORDER)
    fetched = fetched.withColumn("in_history", lit(False))
    deduplicated_history = average_duplicate_hours(history, WEATHER_VALUES).withColumn(
        "in_history", lit(True)
    )
    initial = fetched.limit(0).unionByName(
        deduplicated_history, allowMissingColumns=True
    )
    table = Table(history.sparkSession, path, initial.schema, _BY_MONTH)
    delivery, _ = run_concurrently(
        history.sparkSession,
        lambda: materialize(fetched),
        lambda: table.create_if_absent(initial),
    )

    partitions = table.folders_of(delivery)
    latest_values = max_by(struct(*WEATHER_VALUES, *FETCH_ORDER), struct(*FETCH_ORDER))
    latest_records = (
        table.read_folders(partitions)
        .unionByName(delivery)
        .groupBy(*HOUR_KEY)
        .agg(latest_values.alias("newest"), F.max("in_history").alias("in_history"))
        .select(*HOUR_KEY, "newest.*", "in_history")
    )
    table.publish(table.draft_merge(latest_records, partitions))
    return table.read()


def _read_fetched_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = read_input(spark, data_dir, PAYLOADS)
    return explode_payloads(payloads, read_input(spark, data_dir, SOIL_DEFAULTS))
