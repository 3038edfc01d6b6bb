"""Synthetic tables with frequent edge cases. All malformed text here is deliberate.

Time series cross midnights, a leap day, a month end and the daylight saving gap. Timestamps have
fractional seconds, masses are inexact in floating point, and names have path-unsafe characters.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import count
from math import nan
from random import Random

from frostbay.sources.schemas import CALLS, SENSORS, WEATHER_VALUES
from tests import samples
from tests.samples import at

_ENCODED_PLANT_ID = (
    base64.urlsafe_b64encode(struct.pack(">dd", -12.00005, 77.5)).decode().rstrip("=")
)
ROOMS = [
    {"plant_id": plant, "fruit_type": fruit}
    for plant, fruit in [
        ("north", "plum"),
        ("north", "pear"),
        (_ENCODED_PLANT_ID, "plum"),
        ("süd 1", "Plum /*é"),
        ("", ""),
    ]
]
_SHIFTS = (
    "2024-02-28T23:45",
    "2024-02-29T23:40",
    "2024-03-10T01:50",
    "2024-05-31T23:57",
)
_PENDING_DAYS = (
    "2024-05-30",
    "2024-06-01",
    "2024-06-02",
    "2024-06-29",
    "2024-08-01",
    "2024-08-04",
)
_GRADES = ("A", "A", "B", "C", None, "", "a", "B ")


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    events, batches = _generate_history(rng)
    generated = {
        "telemetry_ext": _generate_readings(rng),
        "events_ext": events,
        "batches_ext": batches,
        "satellite_ext": _generate_weather(rng),
        "mass_delta": _generate_weighings(rng),
        "door_openings": _generate_openings(rng),
    }
    return {
        **{
            name: _duplicate_and_shuffle(rng, list(rows))
            for name, rows in generated.items()
        },
        "sensor_frames": list(_generate_frames(rng)),
        "run_state": _generate_saves(),
        "weather_payloads": _generate_payloads(),
        "fruit_config": [
            samples.fruit("plum"),
            samples.fruit(
                "pear", setpoint=1.5, yearly_weight=[{"crop_year": 2024, "weight": 90}]
            ),
        ],
        "respiration": [
            {
                "fruit": "plum",
                "r_0": "4",
                "r_5": " 7.5 ",
                "r_10": "nd",
                "r_15": "20",
                "r_25": "61",
            },
            {"fruit": "", "r_0": "<3", "r_5": "0", "r_10": "12"},
            {"fruit": "fig"},
        ],
        "soil_defaults": [{"soil_year": 2024, "t_soil": 21.5}],
    }


def _duplicate_and_shuffle(rng: Random, rows: list[dict]) -> list[dict]:
    rows += rng.sample(rows, len(rows) // 12)
    rng.shuffle(rows)
    return rows


def _inject_missing(
    rng: Random, value: float, probability: float = 0.03
) -> float | None:
    return rng.choice([None, nan]) if rng.random() < probability else value


def _generate_readings(rng: Random) -> Iterator[dict]:
    intervals = [10] * 60 + [0, 0.25, 7, 20, 20.5, 60, 61]
    for room in ROOMS:
        for shift in _SHIFTS:
            ts = at(shift, rng.randrange(60))
            room_temp = 2.0
            cooling = 1
            flatline_start = rng.randrange(40, 80)
            for index in range(rng.randrange(120, 330)):
                if rng.random() < 0.03:
                    room_temp = rng.choice([1.2, 2.0, 2.75, 3.0, 3.6])
                cooling ^= rng.random() < 0.05
                baselines = {**samples.DEFAULT_READING, "t_room": room_temp}
                values = {
                    name: _inject_missing(
                        rng, round(baselines[name] * rng.gauss(1, 0.04), 3)
                    )
                    for name in SENSORS
                }
                if rng.random() < 0.05:
                    values[rng.choice(SENSORS[2:])] = rng.choice([-0.5, 0.0, 1.0, 1.3])
                    values["t_pulp"] = rng.choice(
                        [-9.0, -1.0, 0.0, 5.0, 7.0, 10.0, 25.0, 40.0]
                    )
                if flatline_start <= index < flatline_start + 45:
                    values["t_pulp"] = 2.25
                calls = {"cooling_call": cooling, "humidifier_call": rng.randrange(2)}
                yield samples.reading(ts, **room, **values, **calls)
                ts = at(ts, rng.choice(intervals))
        yield samples.reading(
            "2024-03-10T09:00", **room, cooling_call=0, w_compressor_kw=0.0
        )
        yield samples.reading("2024-04-02T12:00", **room, **dict.fromkeys(SENSORS))


def _generate_history(rng: Random) -> tuple[list[dict], list[dict]]:
    events, batches = [], []
    for room in ROOMS:
        for index in range(36):
            arrival_ts = at(
                rng.choice(_SHIFTS), rng.choice([0, 60, 1200, rng.uniform(-9000, 2000)])
            )
            dwell_seconds = rng.choice(
                [0, 25, 71, 600, 1500.5, 86_400, 9_000_000, -130]
            )
            first_dispatch_ts = at(arrival_ts, dwell_seconds / 2)
            last_dispatch_ts = at(arrival_ts, dwell_seconds)
            mass = round(rng.uniform(1, 900), 1)
            remaining_mass = rng.choice([0.0, 0.0, 0.3])
            batch_id = index % 30
            attributes = {
                **room,
                "quality_grade": rng.choice(_GRADES),
                "tunnel_exit_temp_c": _inject_missing(rng, rng.uniform(0, 4), 0.2),
            }
            batch_events = [
                samples.event(arrival_ts, "arrival", batch_id, mass, **attributes),
                samples.event(
                    first_dispatch_ts,
                    "dispatch",
                    batch_id,
                    mass - remaining_mass,
                    **attributes,
                ),
                samples.event(
                    last_dispatch_ts,
                    "dispatch_eod",
                    batch_id,
                    remaining_mass,
                    **attributes,
                ),
            ]
            if rng.random() < 0.2:
                invalid_field = rng.choice(
                    [{"event_type": "recount"}, {"mass_kg": nan}, {"batch_id": 99}]
                )
                rng.choice(batch_events).update(invalid_field)
            events += batch_events
            initial_mass = rng.choice([mass] * 10 + [0.0, nan])
            row = samples.batch(
                batch_id,
                arrival_ts,
                rng.choice([last_dispatch_ts] * 9 + [None]),
                **attributes,
            )
            row.update(
                first_dispatch_ts=first_dispatch_ts,
                mass_kg_initial=initial_mass,
                mass_kg_remaining=remaining_mass,
            )
            batches.append(row)
    return events, batches


def _generate_weather(rng: Random) -> Iterator[dict]:
    baselines = dict(zip(WEATHER_VALUES, (22, 70, 3, 400, 15, 100, 24)))
    for plant in ("north", _ENCODED_PLANT_ID, ""):
        for shift in _SHIFTS:
            for hour in range(-4, 5):
                offset_seconds = rng.choice([0] * 6 + [1800, 95.5, 3600, 7200])
                ts = at(at(shift).replace(minute=0), 3600 * hour + offset_seconds)
                values = {
                    name: _inject_missing(rng, baseline * rng.gauss(1, 0.1), 0.2)
                    for name, baseline in baselines.items()
                }
                yield samples.weather(ts, plant_id=plant, **values)


def _generate_weighings(rng: Random) -> Iterator[dict]:
    sequence_numbers = iter(rng.sample(range(10_000), 10_000))
    for room in ROOMS:
        for day in rng.sample(_PENDING_DAYS, 5):
            for _ in range(rng.choice([1, 6, 14])):
                mass = rng.choice(
                    [0.1, 0.2, 0.3, 250.0, rng.uniform(1, 900), rng.uniform(1, 900)]
                )
                delta = rng.choice(
                    [mass] * 6 + [-mass] * 3 + [-4 * mass, 0.0, None, nan]
                )
                yield samples.weighing(
                    next(sequence_numbers),
                    at(day, rng.choice([0, 43_200, 86_399.5, rng.randrange(86_400)])),
                    delta,
                    **room,
                    quality_grade=rng.choice(_GRADES),
                    tunnel_exit_temp_c=_inject_missing(rng, 1.5, 0.3),
                )


def _generate_openings(rng: Random) -> Iterator[dict]:
    for opening_id in range(160):
        yield samples.opening(
            opening_id,
            at(rng.choice(_SHIFTS), rng.choice([300, rng.uniform(-900, 3000)])),
            rng.choice([0.4, 0.5, 1.5, 2.5, 3.49, 60.0, 131.0, 0.0, -2.0, None, nan]),
            **rng.choice(ROOMS),
            door=rng.choice(["ext", "ext", "int", "int", "EXT"]),
        )


def _generate_frames(rng: Random) -> Iterator[dict]:
    frame_ids = count()
    minutes = [
        at(_SHIFTS[0], 120),
        at(_SHIFTS[-1], 180),
        at("2024-06-01T12:00"),
        at("2024-07-05"),
    ]
    for room in [*ROOMS, {"plant_id": "new", "fruit_type": "plum"}]:
        for minute in rng.choices(minutes, k=6):
            sensor_arrays = {
                name: [
                    _inject_missing(rng, rng.gauss(baseline, 0.6)) for _ in range(60)
                ]
                for name, baseline in samples.DEFAULT_READING.items()
                if name not in CALLS
            }
            if rng.random() < 0.25:
                sensor_arrays[rng.choice(SENSORS)] = rng.choice(
                    [None, [], [1.0] * 59, [1.0] * 61]
                )
            yield samples.frame(next(frame_ids), minute, **room, **sensor_arrays)


def _generate_saves() -> list[dict]:
    queue = [
        samples.queued_batch(
            9, "2024-03-01T08:00", 120.7, first_dispatch_ts="2024-05-31T09:00:00.25"
        ),
        samples.queued_batch(
            4, "2024-05-31T10:00:00", 0.3, first_dispatch_ts="NaT", quality_grade="B"
        ),
    ]
    later_save = {"saved_at": at("2024-06-01")}
    return [
        samples.save(5, "2024-05-01T00:00:00", 3, **ROOMS[0]),
        samples.save(2, "2024-06-01T00:00:00", 12, queue, **ROOMS[0], **later_save),
        samples.save(
            3,
            "",
            **ROOMS[0],
            **later_save,
            state_json='{"next_start": "2024-07-01T00:0',
        ),
        samples.save(6, "2024-05-30T00:00:00", 1, **ROOMS[1]),
        samples.save(7, "2024-06-01T12:00:25", 40, queue, **ROOMS[1]),
        samples.save(8, "2024-05-30T00:00:00", 10, queue[:1], **ROOMS[2]),
        samples.save(9, "", **ROOMS[3], state_json=None),
        samples.save(10, "2024-06-02T00:00:00", 10, queue, plant_id="idle"),
        samples.save(11, "2025-01-01T00:00:00", 10, queue, plant_id="ahead"),
    ]


def _generate_payloads() -> list[dict]:
    valid_row = samples.payload(1, "2024-05-31T20:00", 8, "2024-06-02")
    return [
        valid_row,
        samples.payload(
            2, "2024-05-31T22:00", 2, "2024-06-02", temperature_2m=[None, 7]
        ),
        samples.payload(
            3, "2024-05-31T23:00", 3, "2024-06-01", soil_temperature_54cm=[None] * 3
        ),
        samples.payload(
            4, "2023-12-31T23:00", 2, "2024-01-02", soil_temperature_54cm=[None] * 2
        ),
        samples.payload(5, "2024-03-10T01:00", 3, "2024-03-11"),
        samples.payload(6, "2021-03-22T23:00", 2, "2024-06-03"),
        samples.payload(7, "2024-05-31T20:00", 2, "2024-06-03", wind_speed_10m=[1.0]),
        samples.payload(
            8, "2024-05-31T20:00", 1, "2024-06-03", time=["2024-02-30T00:00"]
        ),
        samples.payload(
            9, "2024-05-31T20:00", 2, "2024-06-03", dewpoint_2m=[1.0, "2.0"]
        ),
        {**valid_row, "payload_id": 10, "payload": valid_row["payload"][:-1]},
        {**valid_row, "payload_id": 11, "payload": valid_row["payload"] + " and more"},
        {**valid_row, "payload_id": 12, "payload": '{"error": true}'},
        {**valid_row, "payload_id": 13, "payload": None},
    ]
