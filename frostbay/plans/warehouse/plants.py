"""Build the plant dimension by decoding the plant keys in the raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from frostbay.functions import plant_key
from frostbay.operators.reshape import union_all
from frostbay.sources.inputs import read_raw
from frostbay.sources.schemas import RAW_TABLES
from frostbay.sources.tables import store
from frostbay.workspace import output_folder


def build_plant_dimension(tables: Iterable[DataFrame]) -> DataFrame:
    """Return one row per plant with its coordinates, room count and raw row count.

    Each key is decoded only once. Keys that are free text or decode to out-of-range coordinates
    are kept with `is_valid` set to false.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    key_bytes = col("bytes")
    is_valid = ((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)).eqNullSafe(True)
    validated_columns = {
        name: when(is_valid, col(name)) for name in ("latitude", "longitude", "bytes")
    }
    return (
        union_all(tables)
        .groupBy("plant_id")
        .agg(count_distinct("fruit_type").alias("rooms"), count("*").alias("raw_rows"))
        .withColumn("bytes", plant_key.decode_key_bytes(col("plant_id")))
        .withColumns(
            dict(
                zip(("latitude", "longitude"), plant_key.decode_coordinates(key_bytes))
            )
        )
        .withColumns({"is_valid": is_valid, **validated_columns})
        .select(
            "plant_id",
            "is_valid",
            latitude,
            longitude,
            plant_key.format_coordinates(latitude, longitude).alias("coord_key"),
            plant_key.encode_coordinates(latitude, longitude).alias("encoded_id"),
            plant_key.decode_utf8(key_bytes).alias("key_text"),
            "rooms",
            "raw_rows",
        )
    )


def plant_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the plant dimension, with coordinates decoded from each plant key."""
    plants = build_plant_dimension(
        read_raw(spark, data_dir, name) for name in RAW_TABLES
    )
    return store(plants, f"{output_folder(spark, out_dir)}/dim_plant")
