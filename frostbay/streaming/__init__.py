"""Structured Streaming jobs. Each resumes after a restart without data loss or duplicates."""

from frostbay.streaming.alerts import stream_excursion_alerts
from frostbay.streaming.closed_hours import stream_closed_hours
from frostbay.streaming.ledger import stream_fifo_ledger
from frostbay.streaming.telemetry import (
    stream_energy_mart,
    stream_telemetry_hourly,
    stream_telemetry_staging,
)

__all__ = [
    "stream_closed_hours",
    "stream_energy_mart",
    "stream_excursion_alerts",
    "stream_fifo_ledger",
    "stream_telemetry_hourly",
    "stream_telemetry_staging",
]
