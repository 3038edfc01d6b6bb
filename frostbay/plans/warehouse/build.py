"""Full warehouse build: all ten models, each built from its persisted upstream models.

Each raw table feeds a branch of models in which no row depends on more than one month. Staging
tables are partitioned by day and the rest by month, so individual months can be rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.functions.clock import month_of
from frostbay.operators.reshape import union_all
from frostbay.plans.warehouse import batch_models, energy_models
from frostbay.plans.warehouse.staging import STAGING
from frostbay.sources.files import FILE_METADATA_SCHEMA, file_metadata_columns
from frostbay.sources.inputs import empty_input, read_raw
from frostbay.sources.schemas import BATCHES, RAW_TABLES, TELEMETRY, TIME_COLUMN
from frostbay.sources.tables import Layout, Table
from frostbay.workspace import materialize, output_folder, run_concurrently

# Takes a model's name and DataFrame, and returns the DataFrame that downstream models read.
ModelSink = Callable[[str, DataFrame], DataFrame]


class Model(NamedTuple):
    """A model's layer, time column and the column summed for its control total."""

    layer: str
    time: str
    control: str


MODELS = {
    "stg_telemetry": Model("staging", "datetime", "w_compressor_kw"),
    "stg_events": Model("staging", "event_ts", "mass_kg"),
    "stg_batches": Model("staging", "arrival_ts", "mass_kg_initial"),
    "stg_satellite": Model("staging", "datetime", "temp_2m"),
    "int_telemetry_hourly": Model("intermediate", "date", "compressor_energy_kwh"),
    "int_evaporator_hourly": Model("intermediate", "date", "q_sensible_kw"),
    "int_energy_daily": Model("intermediate", "date", "daily_compressor_energy_kwh"),
    "int_batch_summary": Model("intermediate", "arrival_date", "mass_kg_initial"),
    "mart_energy_overview": Model("marts", "date", "daily_compressor_energy_kwh"),
    "mart_batch_quality": Model("marts", "month", "total_mass_kg"),
}


def warehouse_full_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and report each model's row count, plant count and control total."""
    tables = build_warehouse(spark, data_dir, output_folder(spark, out_dir))
    return compute_control_totals(spark, tables)


def build_warehouse(
    spark: SparkSession, raw_dir: str, warehouse_dir: str
) -> dict[str, DataFrame]:
    """Overwrite all ten tables and return them by name.

    The four raw tables feed independent branches, which run concurrently. A failed model keeps
    its existing table and stops its branch; the other branches finish before the error is raised.
    """
    tasks = [
        partial(build_branch, spark, raw_dir, warehouse_dir, source)
        for source in RAW_TABLES
    ]
    return {
        name: df
        for branch in run_concurrently(spark, *tasks)
        for name, df in branch.items()
    }


def build_branch(
    spark: SparkSession, raw_dir: str, warehouse_dir: str, source: str
) -> dict[str, DataFrame]:
    """Overwrite the models derived from one raw table, then publish its source file manifest."""
    raw_df = read_raw(spark, raw_dir, source)
    manifest = get_file_manifest(spark, warehouse_dir, source)
    models: dict[str, DataFrame] = {}

    def write_model(name: str, df: DataFrame) -> DataFrame:
        table = _table(warehouse_dir, source, name, df)
        write = table.copy if name == STAGING[source].name else table.replace
        write(df)
        models[name] = table.read()
        return models[name]

    _, manifest_draft = run_concurrently(
        spark,
        lambda: build_branch_models(source, raw_df, write_model),
        lambda: manifest.draft_replacement(list_months_by_file(raw_df, source)),
    )
    manifest.publish(manifest_draft)
    return models


def build_branch_models(
    source: str,
    raw_df: DataFrame,
    sink: ModelSink,
    share: Callable[[DataFrame], DataFrame] = materialize,
) -> None:
    """Build each model derived from a raw table and pass it to `sink`.

    `share` is applied to intermediate results read by two models, and materializes them by default.
    """
    staged = sink(STAGING[source].name, STAGING[source].rows(raw_df))
    if source == TELEMETRY:
        totals = share(energy_models.compute_hourly_totals(staged))
        hourly, evaporator = run_concurrently(
            raw_df.sparkSession,
            lambda: sink(
                "int_telemetry_hourly", energy_models.build_telemetry_hourly(totals)
            ),
            lambda: sink(
                "int_evaporator_hourly", energy_models.build_evaporator_hourly(totals)
            ),
        )
        daily = sink("int_energy_daily", energy_models.build_energy_daily(hourly))
        sink(
            "mart_energy_overview",
            energy_models.build_energy_overview(daily, evaporator),
        )
    elif source == BATCHES:
        summary = sink("int_batch_summary", batch_models.build_batch_summary(staged))
        sink("mart_batch_quality", batch_models.build_batch_quality(summary))


def get_branch_tables(
    spark: SparkSession, warehouse_dir: str, source: str
) -> dict[str, Table]:
    """Return the model tables derived from one raw table by name, whether or not they exist yet."""
    tables: dict[str, Table] = {}

    def register_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = _table(warehouse_dir, source, name, df)
        return df

    build_branch_models(
        source, empty_input(spark, source), register_table, share=lambda df: df
    )
    return tables


def get_file_manifest(spark: SparkSession, warehouse_dir: str, source: str) -> Table:
    """Return a raw table's manifest: its `list_months_by_file` output as of the last model build."""
    schema = StructType.fromDDL(f"{FILE_METADATA_SCHEMA}, month date")
    return Table(spark, f"{warehouse_dir}/_taken/{source}", schema)


def list_months_by_file(raw_df: DataFrame, source: str) -> DataFrame:
    """Return one row per distinct source file and month in a raw table."""
    return raw_df.select(
        *file_metadata_columns(), month_of(TIME_COLUMN[source]).alias("month")
    ).distinct()


def compute_control_totals(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count, plant count and control total of each model, including empty models."""
    metrics = (
        select_control_values(tables)
        .groupBy("model")
        .agg(
            count("*").alias("row_count"),
            count_distinct("plant_id").alias("plant_count"),
            F.sum("value").alias("control_total"),
        )
    )
    values_sql = ", ".join(
        f"('{name}', '{model.layer}')" for name, model in MODELS.items()
    )
    models = spark.sql(f"VALUES {values_sql} AS models(model, layer)")
    return models.join(metrics, "model", "left").fillna(0, ["row_count", "plant_count"])


def select_control_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `model`, `plant_id`, `month` and control `value` for all rows of the given models."""
    return union_all(
        df.select(
            lit(name).alias("model"),
            "plant_id",
            month_of(MODELS[name].time).alias("month"),
            col(MODELS[name].control).alias("value"),
        )
        for name, df in tables.items()
    )


def _table(warehouse_dir: str, source: str, name: str, df: DataFrame) -> Table:
    layout = STAGING[source].layout
    time_column = MODELS[name].time
    if name != STAGING[source].name:
        layout = Layout(
            {"period": f"trunc(to_date({time_column}), 'month')"},
            (*ROOM_KEY_COLUMNS, time_column),
        )
    return Table(df.sparkSession, f"{warehouse_dir}/{name}", df.schema, layout)
