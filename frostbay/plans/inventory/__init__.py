"""Stock, flow and batch reports built from the inventory ledger."""

from frostbay.plans.inventory.batches import (
    batch_energy_allocation,
    batch_storage_exposure,
    batch_water_loss,
)
from frostbay.plans.inventory.door_use import door_use_vs_profile
from frostbay.plans.inventory.flows import (
    expected_vs_actual_arrivals,
    expected_vs_actual_shipments,
    intake_temperature_daily,
    ledger_daily_flows,
)
from frostbay.plans.inventory.shipments import shipment_trace

__all__ = [
    "batch_energy_allocation",
    "batch_storage_exposure",
    "batch_water_loss",
    "door_use_vs_profile",
    "expected_vs_actual_arrivals",
    "expected_vs_actual_shipments",
    "intake_temperature_daily",
    "ledger_daily_flows",
    "shipment_trace",
]
