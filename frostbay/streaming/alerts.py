"""High-temperature alerts on streaming readings. Micro-batches must arrive in event-time order.

An alarm is raised on the third consecutive warm sample and cleared only when the room is back
within the thermostat band. This hysteresis prevents isolated spikes from causing flapping.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from frostbay.domain import ROOM_KEY_COLUMNS, THERMOSTAT_BAND_C
from frostbay.functions.clock import interval_seconds, timestamp_literal
from frostbay.operators.neighbours import with_lags
from frostbay.plans.signals.climate import is_too_warm, get_room_temperatures
from frostbay.sources.inputs import read_input
from frostbay.sources.schemas import FRUITS, TELEMETRY
from frostbay.streaming.replay import catch_up
from frostbay.streaming.runner import StreamSource, read_output, start_stateful
from frostbay.workspace import materialize, output_folder

ALERTS = "alerts"
ALERT_SCHEMA = "plant_id string, fruit_type string, datetime timestamp_ntz, alert string, t_room double"
WARM_STREAK_THRESHOLD = 3

_WARM, _BETWEEN, _COOL = 1, 0, -1


def start_alerts(
    readings: StreamSource, fruits: DataFrame, root: str, keep_running: bool = False
) -> StreamingQuery:
    """Start a query that appends each raised or cleared alarm to the alerts table."""

    def process_batch(
        batch_df: DataFrame, streaks: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        return detect_alarm_transitions(
            get_room_temperatures(batch_df, fruits), streaks
        )

    return start_stateful(readings, root, ALERTS, process_batch, keep_running)


def detect_alarm_transitions(
    samples: DataFrame, streaks: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts in `samples` and each room's updated `streak` of warm samples.

    A streak stays at `WARM_STREAK_THRESHOLD` while the alarm is active, so it is the only state a
    room needs. Previous `streaks` are replayed as synthetic warm samples before the real ones.
    """
    is_cool = col("t_room") < col("setpoint") + THERMOSTAT_BAND_C
    zone = when(is_too_warm(), _WARM).when(is_cool, _COOL).otherwise(_BETWEEN)
    zones = samples.select(*ROOM_KEY_COLUMNS, "datetime", "t_room", zone.alias("zone"))
    if streaks is not None:
        zones = zones.unionByName(_explode_streaks(streaks), allowMissingColumns=True)

    enters_cool_zone = (col("zone") == _COOL) & ~col("zone_lag1").eqNullSafe(_COOL)
    alarm = when(_streak_length() == WARM_STREAK_THRESHOLD, True).when(
        enters_cool_zone, False
    )
    is_candidate = alarm.isNotNull() | col("ends_day")
    candidates = materialize(
        with_lags(
            zones,
            ROOM_KEY_COLUMNS,
            "datetime",
            "zone",
            WARM_STREAK_THRESHOLD - 1,
            keep=is_candidate,
        ).select(
            *ROOM_KEY_COLUMNS,
            "datetime",
            "t_room",
            alarm.alias("alarm"),
            _streak_length().alias("streak"),
        )
    )

    is_transition = col("alarm") != col("alarm_lag1").eqNullSafe(True)
    alerts = (
        with_lags(
            candidates.where(isnotnull("alarm")),
            ROOM_KEY_COLUMNS,
            "datetime",
            "alarm",
            keep=is_transition,
        )
        .where(isnotnull("t_room"))
        .selectExpr(
            *ROOM_KEY_COLUMNS,
            "datetime",
            "if(alarm, 'raised', 'cleared') AS alert",
            "t_room",
        )
    )
    is_alarm_active = max_by("alarm", when(isnotnull("alarm"), col("datetime")))
    streak = when(is_alarm_active, WARM_STREAK_THRESHOLD).otherwise(
        max_by("streak", "datetime")
    )
    return alerts, candidates.groupBy(*ROOM_KEY_COLUMNS).agg(
        streak.alias("streak")
    ).where("streak > 0")


def stream_excursion_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Process historical and newly arrived readings as a stream and return the alerts."""
    root = output_folder(spark, out_dir)
    fruits = read_input(spark, data_dir, FRUITS)
    start_stream = partial(start_alerts, fruits=fruits, root=root, keep_running=True)
    required_columns = [*ROOM_KEY_COLUMNS, "datetime", "t_room"]
    catch_up(
        spark,
        data_dir,
        TELEMETRY,
        "datetime",
        root,
        deliveries,
        start_stream,
        required_columns,
    )
    return read_output(spark, root, ALERTS, ALERT_SCHEMA)


def _streak_length() -> Column:
    zone_columns = [
        "zone",
        *[f"zone_lag{offset}" for offset in range(1, WARM_STREAK_THRESHOLD)],
    ]
    break_offsets = [
        when(~col(name).eqNullSafe(_WARM), offset)
        for offset, name in enumerate(zone_columns)
    ]
    return coalesce(*break_offsets, lit(WARM_STREAK_THRESHOLD))


def _explode_streaks(streaks: DataFrame) -> DataFrame:
    return streaks.withColumn("tick", explode(sequence(lit(1), "streak"))).select(
        *ROOM_KEY_COLUMNS,
        (timestamp_literal(date.min) + col("tick") * interval_seconds(1)).alias(
            "datetime"
        ),
        lit(_WARM).alias("zone"),
    )
