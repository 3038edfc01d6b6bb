"""Time series analysis of room signals: controls, doors and climate."""

from frostbay.plans.signals.climate import (
    setpoint_compliance_daily,
    temperature_excursions,
)
from frostbay.plans.signals.controls import (
    cooling_deadband_replay,
    humidifier_deadband_replay,
    sensor_lag_filter,
)
from frostbay.plans.signals.sampling import telemetry_decimate

__all__ = [
    "cooling_deadband_replay",
    "humidifier_deadband_replay",
    "sensor_lag_filter",
    "setpoint_compliance_daily",
    "telemetry_decimate",
    "temperature_excursions",
]
