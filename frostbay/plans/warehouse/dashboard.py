"""Queries for the dashboard's four charts.

Each query reads the stored mart if `warehouse_dir` is given, and otherwise computes the mart from
the raw tables on the fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, when

from frostbay.operators.reshape import union_all
from frostbay.plans.warehouse.batch_models import build_quality_mart_from_raw
from frostbay.plans.warehouse.build import get_branch_tables
from frostbay.plans.warehouse.energy_models import build_energy_mart_from_raw
from frostbay.sources.schemas import BATCHES, TELEMETRY
from frostbay.sources.tables import Table


def dashboard_daily_energy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum daily compressor energy by fruit, across the plants in the energy mart for that day."""
    return (
        _load_energy_mart(spark, data_dir, warehouse_dir)
        .groupBy("date", "fruit_type")
        .agg(
            count("*").alias("plants"),
            F.sum("daily_compressor_energy_kwh").alias("compressor_energy_kwh"),
        )
    )


def dashboard_daily_cop(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the daily mean sensible COP by fruit, weighting all plants equally."""
    return (
        _load_energy_mart(spark, data_dir, warehouse_dir)
        .groupBy("date", "fruit_type")
        .agg(
            count("*").alias("plants"),
            avg("daily_avg_sensible_cop").alias("mean_sensible_cop"),
        )
    )


def dashboard_monthly_throughput(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return closed batch counts and mass in kg by fruit and arrival month, optionally for one year."""
    mart = _load_quality_mart(spark, data_dir, warehouse_dir, year)
    return mart.groupBy("fruit_type", "month").agg(
        F.year("month").alias("year"),
        F.sum("batch_count").alias("batch_count"),
        F.sum("total_mass_kg").alias("throughput_kg"),
    )


def dashboard_grade_share(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the share of closed batches in each grade, per fruit and overall."""
    grade_counts = (
        _load_quality_mart(spark, data_dir, warehouse_dir)
        .groupingSets(
            [("fruit_type", "quality_grade"), ("quality_grade",)],
            "fruit_type",
            "quality_grade",
        )
        .agg(
            when(grouping("fruit_type") == 1, "all").otherwise("fruit").alias("scope"),
            F.sum("batch_count").alias("batch_count"),
        )
    )
    total = F.sum("batch_count").over(Window.partitionBy("scope", "fruit_type"))
    share = (col("batch_count") / total).alias("share")
    return grade_counts.select(
        "scope", "fruit_type", "quality_grade", "batch_count", share
    )


def build_all_charts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Union the four charts of a stored warehouse, with each chart's plotted metric in `value`."""
    columns_by_chart = {
        dashboard_daily_energy: ("date", "NULL", "plants", "compressor_energy_kwh"),
        dashboard_daily_cop: ("date", "NULL", "plants", "mean_sensible_cop"),
        dashboard_monthly_throughput: ("month", "NULL", "batch_count", "throughput_kg"),
        dashboard_grade_share: ("NULL", "quality_grade", "batch_count", "share"),
    }
    return union_all(
        chart(spark, warehouse_dir, warehouse_dir)
        .selectExpr(f"'{chart.__name__}'", "fruit_type", *columns)
        .toDF("chart", "fruit_type", "period", "quality_grade", "item_count", "value")
        for chart, columns in columns_by_chart.items()
    )


def _load_energy_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    if warehouse_dir:
        return _stored(spark, warehouse_dir, TELEMETRY, "mart_energy_overview").read()
    return build_energy_mart_from_raw(spark, data_dir)


def _load_quality_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    year: int | None = None,
) -> DataFrame:
    if not warehouse_dir:
        return build_quality_mart_from_raw(spark, data_dir, year)
    mart = _stored(spark, warehouse_dir, BATCHES, "mart_batch_quality").read()
    if year is None:
        return mart
    return mart.where(col("month").between(f"{year:04}-01-01", f"{year:04}-12-01"))


def _stored(spark: SparkSession, warehouse_dir: str, source: str, name: str) -> Table:
    mart = get_branch_tables(spark, warehouse_dir, source)[name]
    if not mart.is_readable():
        raise FileNotFoundError(f"{mart.path} has not been built")
    return mart
