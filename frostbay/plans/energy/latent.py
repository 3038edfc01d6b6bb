"""Latent cooling load from dehumidification, which the sensible COP excludes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, try_divide, when

from frostbay.domain import READING_INTERVAL_SECONDS, ROOM_KEY_COLUMNS
from frostbay.functions import psychrometrics as air
from frostbay.functions.clock import hour_start, minute_start
from frostbay.functions.refrigeration import sensible_cooling_kw
from frostbay.functions.values import clamp
from frostbay.plans.weather.minutes import with_minute_weather
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import TELEMETRY, WEATHER


def total_cop(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute sensible and latent load, condensate and total COP per room and cooling hour.

    Inlet air uses the room's humidity and outlet air its own recorded humidity, both at the plant's
    pressure for that minute. Moisture removal is floored at zero. All metrics use only readings
    with no missing inputs, and are null if there are none. Ratios with a zero denominator are null.
    """

    def compute_humidity_ratio(temperature_col: str, humidity_col: str) -> Column:
        vapour_pressure = air.vapour_pressure(col(temperature_col), col(humidity_col))
        return air.humidity_ratio(vapour_pressure, col("p_pa"))

    def null_if_incomplete(name: str) -> Column:
        return when(col("is_complete"), col(name))

    mass_flow = col("m_dot_evap_air_kg_s")
    moisture_removed = compute_humidity_ratio(
        "t_room", "rh_room"
    ) - compute_humidity_ratio("t_evap_out_air", "rh_evap_out")
    power_cols = {
        "q_sensible_kw": sensible_cooling_kw(
            mass_flow, col("t_evap_in_air"), col("t_evap_out_air")
        ),
        "q_latent_kw": col("condensed_kg_s") * air.latent_heat(col("t_room")) / 1000,
        "w_compressor_kw": col("w_compressor_kw"),
    }
    cooling_df = readings.where("cooling_call = 1").withColumn(
        "minute", minute_start("datetime")
    )
    total_load = col("q_sensible_kw") + col("q_latent_kw")
    return (
        with_minute_weather(cooling_df, weather, "minute", ["p_pa"])
        .withColumn("dried", moisture_removed)
        .withColumn("condensed_kg_s", mass_flow * clamp(col("dried"), low=0.0))
        .withColumns(power_cols)
        .withColumn("is_complete", expr(" + ".join(power_cols)).isNotNull())
        .groupBy(*ROOM_KEY_COLUMNS, hour_start("datetime").alias("hour_ts"))
        .agg(
            count_if("is_complete").alias("readings"),
            *[avg(null_if_incomplete(name)).alias(name) for name in power_cols],
            (
                F.sum(null_if_incomplete("condensed_kg_s")) * READING_INTERVAL_SECONDS
            ).alias("condensate_kg"),
        )
        .withColumn("total_cop", try_divide(total_load, "w_compressor_kw"))
        .withColumn("sensible_heat_ratio", try_divide("q_sensible_kw", total_load))
    )


def evaporator_total_cop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cooling hour's total COP, including the latent load from dehumidification."""
    return total_cop(
        read_input(spark, data_dir, TELEMETRY), read_input(spark, data_dir, WEATHER)
    )
