"""Downsampling of telemetry time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from frostbay.domain import ROOM_KEY_COLUMNS
from frostbay.operators.dedupe import deduplicate_readings
from frostbay.operators.scans import scan, total
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import CALLS, SENSORS, TELEMETRY


def decimate(readings: DataFrame, factor: int = 10) -> DataFrame:
    """Keep every `factor`-th deduplicated reading of each room.

    Sampling is by row position across the room's full history, not by time interval.
    """
    deduplicated = deduplicate_readings(readings, [*SENSORS, *CALLS])
    return (
        scan(deduplicated, ROOM_KEY_COLUMNS, "datetime", seen=total(lit(1)))
        .withColumn("sample_index", col("seen") - 1)
        .where(col("sample_index") % factor == 0)
        .select(*ROOM_KEY_COLUMNS, "datetime", "sample_index", *SENSORS, *CALLS)
    )


def telemetry_decimate(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Downsample each room's series to every tenth reading by default, starting with the first."""
    return decimate(read_input(spark, data_dir, TELEMETRY), factor)
