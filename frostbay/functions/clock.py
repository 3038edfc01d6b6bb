"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `timestampdiff` and `date_format` convert these through the session time
zone and shift values that fall in a daylight-saving gap. These helpers are time zone independent.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    expr,
    lit,
    translate,
    trunc,
    when,
    window,
)

from frostbay.functions.values import as_column

EPOCH = date(1970, 1, 1)

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?\z"
)


def timestamp_literal(value: date) -> Column:
    """Build a timestamp literal from a naive `datetime`, or from a `date` at midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_seconds(seconds: float) -> Column:
    """Build an interval literal with microsecond precision."""
    return expr(f"INTERVAL '{seconds:.6f}' SECOND")


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of a date."""
    return as_column(day).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def month_of(time: Column | str) -> Column:
    """Return the first day of the calendar month, as a date."""
    return trunc(day_of(time), "month")


def next_month_start(time: Column | str) -> Column:
    """Return the timestamp at the start of the next month."""
    return day_start(add_months(month_of(time), 1))


def following_day(day: date) -> date:
    """Return the day after `day`."""
    return day + timedelta(days=1)


def following_month(day: date) -> date:
    """Return the first day of the month after the one containing `day`."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def is_on_days(time: str, days: Collection[date]) -> Column:
    """Check whether `time` is on one of `days`, with min/max bounds for predicate pushdown."""
    if not days:
        return lit(False)
    start = timestamp_literal(min(days))
    end = timestamp_literal(following_day(max(days)))
    return (col(time) >= start) & (col(time) < end) & day_of(time).isin(*days)


def is_in_time_ranges(time: str, ranges: Iterable[tuple[date, date]]) -> Column:
    """Check whether `time` is in the disjoint, half-open `ranges`. Supports predicate pushdown."""
    boundaries: set[date] = set()
    for time_range in ranges:
        boundaries ^= {*time_range}
    literals = [f"TIMESTAMP_NTZ '{boundary}'" for boundary in sorted(boundaries)]
    predicates = [
        f"{time} >= {a} AND {time} < {b}" for a, b in zip(literals[::2], literals[1::2])
    ]
    return expr(" OR ".join(predicates) or "false")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour.

    Uses a tumbling window, which is plain integer arithmetic and many times faster than
    `date_trunc`. Spark allows only one such window per `select` and drops rows with a null `time`.
    """
    return window(time, "1 hour")["start"]


def minute_start(time: Column | str) -> Column:
    """Truncate a timestamp to the minute, with the same restrictions as `hour_start`."""
    return window(time, "1 minute")["start"]


def whole_units_between(
    start: Column | str, end: Column | str, unit_seconds: float
) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero."""
    return call_function(
        "div", as_column(end) - as_column(start), interval_seconds(unit_seconds)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including the fractional part."""
    return whole_units_between(start, end, 1e-6) / 1e6


def time_bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the epoch-based bucket index of `time`. The bucket size must divide a day evenly."""
    # Count from `date.min` so that truncating division does not round pre-epoch timestamps up.
    epoch_offset = (EPOCH - date.min) // timedelta(seconds=bucket_seconds)
    return (
        whole_units_between(timestamp_literal(date.min), time, bucket_seconds)
        - epoch_offset
    )


def time_bucket_start(bucket_index: Column | str, bucket_seconds: float) -> Column:
    """Return the start timestamp of a bucket indexed by `time_bucket_index`."""
    return timestamp_literal(EPOCH) + as_column(bucket_index) * interval_seconds(
        bucket_seconds
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a wall-clock timestamp, returning null for any other string."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO 8601, with fractional seconds only if they are non-zero."""
    return translate(time.cast("string"), " ", "T")
