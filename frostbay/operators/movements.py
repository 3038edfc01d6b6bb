"""Deduplicated stock movements from the ledger, whose files may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from frostbay.domain import ARRIVAL, EVENT_TYPES


def is_arrival() -> Column:
    """Return a predicate that matches fruit arrival events."""
    return col("event_type") == ARRIVAL


def get_stock_movements(events: DataFrame) -> DataFrame:
    """Return distinct movements with a non-null mass, adding `change_kg` (negative if outbound)."""
    mass = col("mass_kg")
    movements_df = events.where(
        col("event_type").isin(*EVENT_TYPES) & mass.isNotNull()
    ).distinct()
    return movements_df.withColumn(
        "change_kg", when(is_arrival(), mass).otherwise(-mass)
    )


def get_arrivals(events: DataFrame) -> DataFrame:
    """Return distinct arrivals with a positive mass."""
    return events.where(is_arrival() & (col("mass_kg") > 0)).distinct()
