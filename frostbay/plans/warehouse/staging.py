"""Staging models: cast types, replace NaN with null and partition by day. No rows are dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.sources.inputs import empty_input, read_raw, replace_nan_with_null
from frostbay.sources.schemas import (
    BATCHES,
    CALLS,
    EVENTS,
    SCHEMAS,
    SENSORS,
    TELEMETRY,
    TIME_COLUMN,
    WEATHER,
)
from frostbay.sources.tables import Layout, Table
from frostbay.workspace import output_folder


@dataclass(frozen=True)
class StagingModel:
    """A staging table definition: source, SQL column expressions and clustering columns."""

    name: str
    source: str
    columns: Sequence[str]
    cluster_by: Sequence[str] = ()

    @property
    def layout(self) -> Layout:
        """The table layout: partitioned by day, sorted by clustering columns and then by time."""
        time_column = TIME_COLUMN[self.source]
        return Layout(
            {"day": f"to_date({time_column})"}, (*self.cluster_by, time_column)
        )

    def rows(self, raw: DataFrame) -> DataFrame:
        """Apply the staging transformation to a raw batch or streaming DataFrame."""
        return replace_nan_with_null(raw, self.source).selectExpr(*self.columns)

    def table(self, spark: SparkSession, path: str) -> Table:
        """Return the staging table at `path`."""
        return Table(
            spark, path, self.rows(empty_input(spark, self.source)).schema, self.layout
        )

    def build(
        self, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> DataFrame:
        """Overwrite the entire staging table and read it back."""
        table = self.table(spark, f"{output_folder(spark, out_dir)}/{self.name}")
        table.copy(self.rows(read_raw(spark, data_dir, self.source)))
        return table.read()


STAGED_TELEMETRY = StagingModel(
    "stg_telemetry",
    TELEMETRY,
    (
        *ROOM_KEY_COLUMNS,
        "datetime",
        *SENSORS,
        *[f"bigint({name}) AS {name}" for name in CALLS],
    ),
    cluster_by=ROOM_KEY_COLUMNS,
)
STAGED_EVENTS = StagingModel(
    "stg_events",
    EVENTS,
    SCHEMAS[EVENTS].names,
    cluster_by=("fruit_type", "quality_grade"),
)
STAGED_BATCHES = StagingModel(
    "stg_batches",
    BATCHES,
    (
        "plant_id",
        "batch_id",
        "fruit_type",
        "quality_grade",
        "arrival_ts",
        "first_dispatch_ts",
        "final_dispatch_ts",
        "mass_kg_initial",
        "mass_kg_remaining",
        "tunnel_exit_temp_c",
    ),
    cluster_by=("fruit_type", "quality_grade"),
)
STAGED_WEATHER = StagingModel(
    "stg_satellite",
    WEATHER,
    (
        "plant_id",
        "datetime",
        "t2m AS temp_2m",
        "rh2m AS rh_2m",
        "ws10m AS wind_speed_10m",
        "allsky_sfc_sw_dwn AS shortwave_radiation",
        "t2mdew AS dew_point_2m",
        "ps AS pressure",
        "tsoil_54cm AS t_soil_54cm",
    ),
    cluster_by=("plant_id",),
)
STAGING = {
    model.source: model
    for model in (STAGED_TELEMETRY, STAGED_EVENTS, STAGED_BATCHES, STAGED_WEATHER)
}


def stg_telemetry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the readings, partitioned by day and clustered by room."""
    return STAGED_TELEMETRY.build(spark, data_dir, out_dir)


def stg_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the stock ledger, partitioned by day and clustered by fruit and grade."""
    return STAGED_EVENTS.build(spark, data_dir, out_dir)


def stg_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the batch lifecycles, partitioned by arrival day and clustered by fruit and grade."""
    return STAGED_BATCHES.build(spark, data_dir, out_dir)


def stg_satellite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the hourly weather with descriptive column names, partitioned by day."""
    return STAGED_WEATHER.build(spark, data_dir, out_dir)
