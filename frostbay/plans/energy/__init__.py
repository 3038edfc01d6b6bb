"""Compressor energy and efficiency jobs that supplement the energy mart."""

from frostbay.plans.energy.efficiency import (
    coil_bypass_daily,
    cooling_capacity_daily,
    cop_benchmark,
    cop_rolling_trend,
    plant_efficiency_ranking,
)
from frostbay.plans.energy.latent import evaporator_total_cop
from frostbay.plans.energy.usage import compressor_cycles, energy_daily_gap_aware

__all__ = [
    "coil_bypass_daily",
    "compressor_cycles",
    "cooling_capacity_daily",
    "cop_benchmark",
    "cop_rolling_trend",
    "energy_daily_gap_aware",
    "evaporator_total_cop",
    "plant_efficiency_ranking",
]
