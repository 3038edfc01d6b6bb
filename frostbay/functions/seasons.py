"""Seasonal throughput plan: expected stock movements per room by year, month and hour of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    element_at,
    get,
    least,
    lit,
    map_from_entries,
    month,
    try_element_at,
    when,
    year,
)

# Planned movements per hour at a season weight of 1, for the working hours 5 to 20.
FIRST_WORKING_HOUR = 5
ARRIVALS_PER_HOUR = (
    0.05,
    0.2,
    0.6,
    1.2,
    1.5,
    1.2,
    0.8,
    0.6,
    0.5,
    0.8,
    1,
    1.2,
    1,
    0.5,
    0.2,
    0.05,
)
SHIPMENTS_PER_HOUR = (
    0,
    0,
    0,
    0.05,
    0.1,
    0.15,
    0.2,
    0.4,
    0.5,
    0.8,
    1,
    1.2,
    1,
    0.5,
    0.2,
    0.05,
)

# A room handles at most one movement per minute.
MAX_MOVEMENTS_PER_HOUR = 60.0


def season_weight(monthly: Column, yearly: Column, day: Column) -> Column:
    """Multiply the month and year weights. Unlisted years fall back to the latest listed year."""
    year_weight = try_element_at(map_from_entries(yearly), year(day))
    return element_at(monthly, month(day)) * coalesce(
        year_weight, array_max(yearly)["weight"]
    )


def expected_movements(
    profile: Sequence[float], hour_of_day: Column, weight: Column
) -> Column:
    """Return the expected movements in one hour of one day, given a working-hours rate profile."""
    rates = array(*[lit(float(rate)) for rate in profile])
    rate = coalesce(get(rates, hour_of_day - FIRST_WORKING_HOUR), lit(0.0))
    return when(weight.isNotNull(), least(lit(MAX_MOVEMENTS_PER_HOUR), rate * weight))
