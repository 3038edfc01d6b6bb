"""Warehouse layers: staging, intermediate models, marts and dashboard queries."""

from frostbay.plans.warehouse.batch_models import int_batch_summary, mart_batch_quality
from frostbay.plans.warehouse.build import warehouse_full_build
from frostbay.plans.warehouse.dashboard import (
    dashboard_daily_cop,
    dashboard_daily_energy,
    dashboard_grade_share,
    dashboard_monthly_throughput,
)
from frostbay.plans.warehouse.energy_models import (
    int_energy_daily,
    int_evaporator_hourly,
    int_telemetry_hourly,
    mart_energy_overview,
)
from frostbay.plans.warehouse.incremental import (
    batch_mart_merge,
    energy_mart_incremental,
)
from frostbay.plans.warehouse.plants import plant_dimension
from frostbay.plans.warehouse.staging import (
    stg_batches,
    stg_events,
    stg_satellite,
    stg_telemetry,
)

__all__ = [
    "batch_mart_merge",
    "dashboard_daily_cop",
    "dashboard_daily_energy",
    "dashboard_grade_share",
    "dashboard_monthly_throughput",
    "energy_mart_incremental",
    "int_batch_summary",
    "int_energy_daily",
    "int_evaporator_hourly",
    "int_telemetry_hourly",
    "mart_batch_quality",
    "mart_energy_overview",
    "plant_dimension",
    "stg_batches",
    "stg_events",
    "stg_satellite",
    "stg_telemetry",
    "warehouse_full_build",
]
