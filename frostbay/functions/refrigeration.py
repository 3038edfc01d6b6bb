"""Column expressions for a cooler's energy use, cooling output, efficiency and capacity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from frostbay.domain import READINGS_PER_HOUR, STANDARD_ROOM, RoomDesign
from frostbay.functions.psychrometrics import AIR_HEAT_CAPACITY, ZERO_CELSIUS_K
from frostbay.functions.values import as_column, clamp

# The refrigerant evaporates this far below room temperature and condenses this far above ambient.
EVAPORATOR_APPROACH_C = 8.0
CONDENSER_APPROACH_C = 12.0
MIN_COP = 0.5

# Capacity is rated at this ambient temperature and derated by this fraction per degree above it.
RATING_AMBIENT_C = 35.0
CAPACITY_LOSS_PER_C = 0.007


def reading_kwh(power_kw: Column | str) -> Column:
    """Convert a power reading, or a sum of readings, to kWh, assuming ten seconds per reading."""
    return as_column(power_kw) / READINGS_PER_HOUR


def sensible_cooling_kw(
    air_flow: Column, inlet_temp: Column, outlet_temp: Column
) -> Column:
    """Compute the sensible heat the evaporator removes from the air stream, in kW."""
    return AIR_HEAT_CAPACITY * air_flow * (inlet_temp - outlet_temp) / 1000


def theoretical_cop(
    room_c: Column, ambient_c: Column, design: RoomDesign = STANDARD_ROOM
) -> Column:
    """Compute the Carnot coefficient of performance, scaled by the cooler's efficiency."""
    evaporating_k = room_c - EVAPORATOR_APPROACH_C + ZERO_CELSIUS_K
    condensing_k = ambient_c + CONDENSER_APPROACH_C + ZERO_CELSIUS_K
    cop = try_divide(
        design.carnot_efficiency * evaporating_k, condensing_k - evaporating_k
    )
    return clamp(cop, low=MIN_COP)


def cooling_capacity_kw(
    ambient_c: Column, design: RoomDesign = STANDARD_ROOM
) -> Column:
    """Compute the maximum cooling capacity at the given ambient temperature, in kW."""
    derating = CAPACITY_LOSS_PER_C * (ambient_c - RATING_AMBIENT_C)
    return design.rated_cooling_w / 1000 * (1 - derating)
