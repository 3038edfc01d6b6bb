"""Ingest outdoor weather and align it with telemetry readings."""

from frostbay.plans.weather.ingest import weather_payload_ingest, weather_upsert
from frostbay.plans.weather.minutes import (
    telemetry_weather_aligned,
    telemetry_weather_asof,
    weather_minute_forcing,
)

__all__ = [
    "telemetry_weather_aligned",
    "telemetry_weather_asof",
    "weather_minute_forcing",
    "weather_payload_ingest",
    "weather_upsert",
]
