"""Telemetry quality checks. Unless noted otherwise, an empty result means the check passed."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from frostbay.domain import (
    MAX_GAP_SECONDS,
    PROBE_NOISE_C,
    READING_INTERVAL_SECONDS,
    READINGS_PER_HOUR,
    ROOM_KEY_COLUMNS,
    SENSOR_LIMITS,
)
from frostbay.functions.clock import (
    day_of,
    hour_start,
    interval_seconds,
    whole_units_between,
)
from frostbay.functions.values import clamp, is_out_of_bounds, build_struct
from frostbay.operators.dedupe import deduplicate_readings
from frostbay.operators.neighbours import with_previous_within
from frostbay.operators.reshape import with_sql_columns, explode_structs
from frostbay.operators.runs import find_runs
from frostbay.sources.frames import clamp_to_sensor_ranges
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import TELEMETRY
from frostbay.sources.tables import store
from frostbay.workspace import output_folder

# The spike threshold is four standard deviations of the difference between two noisy readings
# taken close together in time.
SPIKE_SIGMAS = 4 * math.sqrt(2)
SPIKE_MAX_GAP_SECONDS = 20

# Noise prevents a working probe from reporting the same value this many times in a row.
STUCK_PROBES = ("t_room", "t_pulp", "rh_room")
MIN_STUCK_READINGS = 30

_MASK_BITS = 60


def find_range_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and sensor outside its physical range, with the violated limit."""
    violation_flags = _limit_violation_flags()
    violations = [
        when(
            violation_flags[name],
            build_struct(
                column_name=lit(name),
                raw_value=name,
                clamped_value=clamp(col(name), *limits),
            ),
        )
        for name, limits in SENSOR_LIMITS.items()
    ]
    return explode_structs(
        readings.where(reduce(or_, violation_flags.values())),
        [*ROOM_KEY_COLUMNS, "datetime"],
        violations,
    )


def clamp_readings(readings: DataFrame) -> DataFrame:
    """Clamp readings to the sensor limits and flag changed rows with `had_violation`."""
    had_violation = reduce(or_, _limit_violation_flags().values()).eqNullSafe(True)
    return clamp_to_sensor_ranges(readings.withColumn("had_violation", had_violation))


def compute_hourly_completeness(readings: DataFrame) -> DataFrame:
    """Compare each hour, from a room's first to its last of the day, with the 360 expected slots.

    Each hour's slots are tracked in a bitmap of six integers. This gives an exact distinct count
    while still allowing partial aggregation to one row per hour before the shuffle.
    """
    word_indices = range(READINGS_PER_HOUR // _MASK_BITS)
    filled_slots_sql = " + ".join(
        f"bit_count(bit_or(if(slot div {_MASK_BITS} = {word_index}, 1L << slot % {_MASK_BITS}, 0L)))"
        for word_index in word_indices
    )
    hourly_counts = (
        readings.withColumn("recorded_hour", hour_start("datetime"))
        .withColumn(
            "slot",
            whole_units_between(
                "recorded_hour", "datetime", READING_INTERVAL_SECONDS
            ).cast("int"),
        )
        .groupBy(*ROOM_KEY_COLUMNS, "recorded_hour")
        .agg(
            count("*").alias("readings"),
            expr(f"bigint({filled_slots_sql}) AS filled_slots"),
        )
    )
    hour = col("recorded_hour")
    one_hour = interval_seconds(3600)
    next_hour = lead(hour).over(
        Window.partitionBy(*ROOM_KEY_COLUMNS, day_of(hour)).orderBy(hour)
    )
    count_columns = {
        name: when(col("hour_ts") == hour, col(name)).otherwise(0)
        for name in ("readings", "filled_slots")
    }
    return (
        hourly_counts.withColumn("until", coalesce(next_hour - one_hour, hour))
        .withColumn("hour_ts", explode(sequence(hour, "until", one_hour)))
        .withColumns(count_columns)
        .select(
            *ROOM_KEY_COLUMNS,
            "hour_ts",
            *count_columns,
            (READINGS_PER_HOUR - col("filled_slots")).alias("missing_slots"),
            (col("readings") - col("filled_slots")).alias("surplus_rows"),
        )
        .withColumn("is_complete", expr("missing_slots = 0 AND surplus_rows = 0"))
    )


def compute_probe_deltas(readings: DataFrame) -> DataFrame:
    """Return a `cooling` flag, probe values and `step_<probe>` deltas per room and timestamp.

    A delta is null unless the previous reading is within `SPIKE_MAX_GAP_SECONDS`.
    """
    probes = list(PROBE_NOISE_C)
    deduplicated = deduplicate_readings(readings, [*probes, "cooling_call"])
    with_previous = with_previous_within(
        deduplicated, ROOM_KEY_COLUMNS, "datetime", probes, SPIKE_MAX_GAP_SECONDS
    )
    delta_exprs = {f"step_{probe}": f"{probe} - previous_{probe}" for probe in probes}
    return with_sql_columns(with_previous, cooling="cooling_call = 1", **delta_exprs)


def rated_noise(probe: str) -> Column:
    """Return a probe's expected noise level based on the row's `cooling` flag."""
    cooling_noise, idle_noise = PROBE_NOISE_C[probe]
    return when(col("cooling"), cooling_noise).otherwise(idle_noise)


def find_spikes(readings: DataFrame) -> DataFrame:
    """Return one row per reading and probe whose delta exceeds the spike threshold."""
    spike_conditions, findings = [], []
    for probe in PROBE_NOISE_C:
        delta_column = f"step_{probe}"
        sigma = rated_noise(probe)
        is_spike = F.abs(delta_column) > SPIKE_SIGMAS * sigma
        finding = build_struct(
            sensor=lit(probe), value_c=probe, step_c=delta_column, sigma=sigma
        )
        spike_conditions.append(is_spike)
        findings.append(when(is_spike, finding))
    return explode_structs(
        compute_probe_deltas(readings).where(reduce(or_, spike_conditions)),
        [*ROOM_KEY_COLUMNS, "datetime"],
        findings,
    )


def find_stuck_runs(readings: DataFrame) -> DataFrame:
    """Return one row per contiguous run of at least `MIN_STUCK_READINGS` identical probe values."""
    deduplicated = deduplicate_readings(readings, STUCK_PROBES)
    probe_columns = {probe: col(probe) for probe in STUCK_PROBES}
    runs = find_runs(
        deduplicated,
        ROOM_KEY_COLUMNS,
        "datetime",
        probe_columns,
        MAX_GAP_SECONDS,
        min_rows=MIN_STUCK_READINGS,
    )
    return runs.selectExpr(
        *ROOM_KEY_COLUMNS,
        "series AS sensor",
        "start_ts",
        "end_ts",
        "instants",
        "label AS stuck_value",
    )


def telemetry_range_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find readings outside physical limits, and write a clamped, flagged copy of all readings."""
    readings = read_input(spark, data_dir, TELEMETRY)
    store(
        clamp_readings(readings), f"{output_folder(spark, out_dir)}/telemetry_clamped"
    )
    return find_range_violations(readings)


def telemetry_hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each hour has the 360 readings that the energy aggregations assume."""
    return compute_hourly_completeness(read_input(spark, data_dir, TELEMETRY))


def sensor_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature spikes between consecutive readings that sensor noise cannot explain."""
    return find_spikes(read_input(spark, data_dir, TELEMETRY))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck probes that report the same value for too many consecutive readings."""
    return find_stuck_runs(read_input(spark, data_dir, TELEMETRY))


def _limit_violation_flags() -> dict[str, Column]:
    return {
        name: is_out_of_bounds(col(name), *limits)
        for name, limits in SENSOR_LIMITS.items()
    }
