"""Sketches, fitted parameters, forecasts and anomaly scores."""

from frostbay.plans.learning.behaviour import (
    operating_mode_clusters,
    telemetry_anomaly_scores,
)
from frostbay.plans.learning.calibration import (
    power_curve_robust_fit,
    room_thermal_calibration,
    season_weights_fit,
    sensor_noise_fit,
)
from frostbay.plans.learning.forecasts import daily_intake_forecast, hourly_energy_model
from frostbay.plans.learning.sketches import (
    active_batches_approx,
    sensor_quantiles_approx,
)

__all__ = [
    "active_batches_approx",
    "daily_intake_forecast",
    "hourly_energy_model",
    "operating_mode_clusters",
    "power_curve_robust_fit",
    "room_thermal_calibration",
    "season_weights_fit",
    "sensor_noise_fit",
    "sensor_quantiles_approx",
    "telemetry_anomaly_scores",
]
