"""Data quality checks for the raw tables, and the quality gate that runs them before publishing."""

from frostbay.plans.quality.books import (
    batch_time_order_check,
    ledger_batch_reconcile,
    ledger_mass_balance,
)
from frostbay.plans.quality.gate import warehouse_test_gate
from frostbay.plans.quality.readings import (
    sensor_spike_check,
    stuck_sensor_runs,
    telemetry_hour_completeness,
    telemetry_range_check,
)
from frostbay.plans.quality.tables import (
    allowed_values_check,
    duplicate_key_check,
    missing_value_profile,
)

__all__ = [
    "allowed_values_check",
    "batch_time_order_check",
    "duplicate_key_check",
    "ledger_batch_reconcile",
    "ledger_mass_balance",
    "missing_value_profile",
    "sensor_spike_check",
    "stuck_sensor_runs",
    "telemetry_hour_completeness",
    "telemetry_range_check",
    "warehouse_test_gate",
]
