"""Properties of moist air. Temperatures are in degrees Celsius and pressures in Pa.

Functions return null on null input or division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, try_divide

from frostbay.domain import STANDARD_ROOM, RoomDesign
from frostbay.functions.values import clamp

# Physical constants, in SI units.
ZERO_CELSIUS_K = 273.15
GAS_CONSTANT = 8.314
AIR_MOLAR_MASS = 0.02897
CO2_MOLAR_MASS = 0.044
AIR_HEAT_CAPACITY = 1006.0
WATER_TO_AIR_MASS = 0.622


def saturation_pressure(temperature: Column) -> Column:
    """Compute the saturation vapour pressure of water using the Magnus-Tetens formula."""
    return 610.78 * exp(try_divide(17.27 * temperature, temperature + 237.3))


def vapour_pressure(temperature: Column, relative_humidity: Column | float) -> Column:
    """Compute the partial pressure of water vapour. `relative_humidity` ranges from 0 to 1."""
    return relative_humidity * saturation_pressure(temperature)


def humidity_ratio(vapour_pa: Column, pressure: Column) -> Column:
    """Compute the humidity ratio, in kg of water per kg of dry air."""
    return try_divide(WATER_TO_AIR_MASS * vapour_pa, pressure - vapour_pa)


def vapour_pressure_of_ratio(ratio: Column, pressure: Column) -> Column:
    """Convert a humidity ratio to vapour pressure; the inverse of `humidity_ratio`."""
    return try_divide(ratio * pressure, WATER_TO_AIR_MASS + ratio)


def vapour_pressure_deficit(pulp_temperature: Column, room_vapour_pa: Column) -> Column:
    """Compute the vapour pressure deficit between saturated air inside the fruit and room air."""
    return saturation_pressure(pulp_temperature) - room_vapour_pa


def transpiration_rate(coefficient: Column, deficit: Column) -> Column:
    """Compute water loss in kg/s per kg of fruit, clamped at 0 as fruit does not reabsorb water."""
    return clamp(coefficient * deficit, low=0.0)


def latent_heat(temperature: Column) -> Column:
    """Compute the latent heat of vaporisation of water, in J/kg."""
    return 2_501_000.0 - 2361.0 * temperature


def air_density(temperature: Column, pressure: Column) -> Column:
    """Compute the density of dry air, in kg/m^3."""
    return try_divide(
        pressure * AIR_MOLAR_MASS, GAS_CONSTANT * (temperature + ZERO_CELSIUS_K)
    )


def moist_air_density(temperature: Column, pressure: Column, ratio: Column) -> Column:
    """Compute the density of moist air, in kg/m^3. It decreases as the humidity ratio rises."""
    return try_divide(air_density(temperature, pressure), 1 + 0.608 * ratio)


def free_air_fraction(stock_kg: Column, design: RoomDesign = STANDARD_ROOM) -> Column:
    """Compute the fraction of a room's volume not occupied by stock."""
    occupied_fraction = stock_kg / design.load_density / design.volume_m3
    return clamp(1 - occupied_fraction, low=design.least_free_air_share)
