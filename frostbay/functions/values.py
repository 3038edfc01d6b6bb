"""Null-preserving helpers for sensor values, masses and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, struct, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp `value` to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    clamped = value
    if high is not None:
        clamped = when(value > high, high).otherwise(clamped)
    if low is not None:
        clamped = when(value < low, low).otherwise(clamped)
    return clamped


def is_out_of_bounds(value: Column, low: float, high: float | None = None) -> Column:
    """Check whether `value` is outside the inclusive bounds."""
    return value < low if high is None else (value < low) | (value > high)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute a group's weighted mean, excluding null values and their weights."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def map_code_to_label(code: Column, labels: Mapping[object, str]) -> Column:
    """Look up the label for `code`, returning null if the code is not in `labels`."""
    matches = [when(code == key, label) for key, label in labels.items()]
    return coalesce(*matches, lit(None).cast("string"))


def build_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names, in the given order."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])
