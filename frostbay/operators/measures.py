"""Mergeable aggregates for two-phase (partial, then final) aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col


class Measure(NamedTuple):
    """A value expression and its aggregate function: `F.sum`, `F.min` or `F.max`."""

    reduce: Callable[[Column], Column]
    value: Column


def partial_aggs(measures: Mapping[str, Measure]) -> list[Column]:
    """Return one partial aggregate expression per measure."""
    return [
        measure.reduce(measure.value).alias(name) for name, measure in measures.items()
    ]


def merge_aggs(measures: Mapping[str, Measure]) -> list[Column]:
    """Return aggregate expressions that merge the columns produced by `partial_aggs`."""
    return [measure.reduce(col(name)).alias(name) for name, measure in measures.items()]
