"""Boundary tests that run jobs on small synthetic inputs and check hand-calculated results."""

from __future__ import annotations

import math
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from frostbay.jobs import JOBS
from tests import samples
from tests.comparing import rows_of
from tests.samples import at, batch, event, opening, reading, weighing

MIDNIGHT = "2024-02-01"


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    def run_job(name: str, **tables: list[dict]) -> DataFrame:
        tables = {"fruit_config": [samples.fruit()], **tables}
        return JOBS[name](spark, samples.write_tables(tmp_path, **tables))

    return run_job


def near_midnight(seconds: float, **overrides) -> dict:
    return reading(at(MIDNIGHT, seconds), **overrides)


def approx_rows(*rows: tuple, tolerance: float = 1e-6) -> list:
    def approx_if_numeric(value: object) -> object:
        return (
            pytest.approx(value, rel=tolerance)
            if isinstance(value, int | float)
            else value
        )

    return [tuple(map(approx_if_numeric, row)) for row in rows]


def test_compressor_cycle_spans_month_boundary_and_splits_on_gaps_over_60_seconds(run):
    readings = [
        near_midnight(seconds) for seconds in (-40, -30, -30, 30, 90.000001, 200)
    ]
    cycles = run(
        "compressor_cycles",
        telemetry_ext=[*readings, near_midnight(150, cooling_call=0)],
    )
    assert rows_of(
        cycles, "rest_seconds", "instants", "on_seconds", "energy_kwh"
    ) == approx_rows(
        (None, 3, 80, 0.03), (50.000001, 1, 10, 0.01), (99.999999, 1, 10, 0.01)
    )


def test_excursion_requires_300_seconds_more_than_one_degree_above_setpoint(run):
    def make_readings(plant: str, last_offset: float, celsius: float) -> list[dict]:
        offsets = (-120, -60, 0, 60, 120, last_offset)
        return [
            near_midnight(seconds, plant_id=plant, t_room=celsius)
            for seconds in offsets
        ]

    readings = (
        make_readings("long", 180, 5.0)
        + make_readings("short", 179.9, 5.0)
        + make_readings("mild", 180, 3.0)
    )
    excursions = run("temperature_excursions", telemetry_ext=readings)
    assert rows_of(excursions, "plant_id", "instants", "degree_minutes") == [
        ("long", 6, 3.0)
    ]


def test_sensor_is_stuck_after_same_value_at_30_consecutive_timestamps(run):
    readings = [
        near_midnight(
            60 * (step - 15),
            t_pulp=float(step == 0),
            rh_room=0.9 if step != 9 else None,
        )
        for step in [*range(30), 29]
    ]
    stuck_runs = run("stuck_sensor_runs", telemetry_ext=readings)
    assert rows_of(stuck_runs, "sensor", "instants", "stuck_value", "start_ts") == [
        ("t_room", 30, 2.0, at(MIDNIGHT, -900))
    ]


def test_spike_check_uses_20_second_max_gap_and_cooling_state_of_later_reading(run):
    steps = [(-10, 2.0, 1), (10, 2.5, 1), (20, 2.0, 0), (41, 9.0, 1)]
    readings = [
        near_midnight(s, t_room=celsius, cooling_call=call)
        for s, celsius, call in steps
    ]
    spikes = run("sensor_spike_check", telemetry_ext=readings)
    assert rows_of(spikes, "sensor", "step_c", "sigma") == [("t_room", 0.5, 0.08)]


def test_power_is_forward_filled_up_to_60_seconds_and_attributed_to_reading_date(run):
    readings = [near_midnight(seconds) for seconds in (-20, -20, 40, 101)]
    daily = run("energy_daily_gap_aware", telemetry_ext=readings)
    assert rows_of(
        daily, "month(date)", "* EXCEPT (plant_id, fruit_type, date)"
    ) == approx_rows((1, 0.02, 60, 0.06, 86.4), (2, 0.02, 20, 0.02, 86.4))


def test_half_degree_deviation_from_setpoint_is_compliant(run):
    temperatures = [2.5, 2.75, 1.5, 1.0, None]
    readings = [
        near_midnight(n, t_room=celsius) for n, celsius in enumerate(temperatures)
    ]
    daily = run("setpoint_compliance_daily", telemetry_ext=readings)
    assert rows_of(daily, "* EXCEPT (plant_id, fruit_type, date)") == [
        (5, 0.25, 0.25, 0.6875, 1.0)
    ]


def test_expected_door_openings_are_one_per_movement_plus_background_rate(run):
    events = [event(f"2024-02-0{day}T09:10", "arrival", 1, 5.0) for day in (1, 3)]
    events += [
        event("2024-02-01T09:30", "dispatch", batch_id, 1.0) for batch_id in (1, 2)
    ]
    events += [event("2024-02-02T09:00", "recount", 1, 0)]
    openings = [
        opening(opening_id, "2024-02-01T09:30", 1.0) for opening_id in (1, 1, 2)
    ]
    openings += [opening(3, "2024-02-02T23:00", None, door="int")]
    door_usage = run("door_use_vs_profile", events_ext=events, door_openings=openings)
    columns = ("door", "logged_days", "movements", "background", "use_index")
    assert door_usage.count() == 48
    assert rows_of(door_usage.where("hour_of_day = 9"), *columns) == approx_rows(
        ("ext", 2, 1, 0.25, 1.6), ("int", 2, 1, 1.68, 0.0)
    )


def test_dispatches_with_same_timestamp_count_as_one_shipment(run):
    events = [
        event("2024-02-01T16:30", "dispatch", batch_id, 1.0) for batch_id in (1, 2)
    ]
    events += [event("2024-02-09T16:00", "dispatch_eod", 3, 1.0)]
    hourly = run("expected_vs_actual_shipments", events_ext=events).where(
        "actual_shipments > 0"
    )
    columns = (
        "hour_of_day",
        "active_days",
        "weight",
        "expected_shipments",
        "actual_shipments",
    )
    assert rows_of(hourly, *columns) == approx_rows((16, 2, 0.44, 1.056, 1))


def test_cooling_capacity_is_derated_in_hot_weather_and_load_scales_with_duty_cycle(
    run,
):
    daily = run(
        "cooling_capacity_daily",
        telemetry_ext=[
            near_midnight(0),
            near_midnight(10, cooling_call=0),
            near_midnight(7200),
        ],
        satellite_ext=[samples.weather(MIDNIGHT, t2m=45.0)],
    )
    assert rows_of(daily, "* EXCEPT (plant_id, fruit_type, date)") == approx_rows(
        (1, 2.515, 20.46, 2.515 / 20.46, 17.945)
    )


def test_bypass_factor_is_computed_from_coil_inlet_and_outlet_temperatures(run):
    readings = [near_midnight(0), near_midnight(10, cooling_call=0, t_evap_out_air=2.0)]
    daily = run("coil_bypass_daily", telemetry_ext=readings)
    assert rows_of(
        daily, "readings", "bypass_factor", "outlet_excess_c"
    ) == approx_rows((1, 2 / 3, 1.4))


def test_sensor_noise_is_estimated_from_consecutive_differences(run):
    readings = [
        near_midnight(10 * step, t_room=2 + step % 2 / 10) for step in range(-2, 3)
    ]
    fit = run("sensor_noise_fit", telemetry_ext=readings).where("sensor = 't_room'")
    actual = rows_of(fit, "steps", "rated_sigma", "measured_sigma")
    assert actual == approx_rows((4, 0.08, 0.0886227))


def test_dehumidification_adds_latent_load_at_local_air_pressure(run):
    zero_celsius = {
        "t_room": 0.0,
        "rh_room": 1.0,
        "t_evap_in_air": 1.0,
        "t_evap_out_air": 0.0,
    }
    readings = [
        near_midnight(0, **zero_celsius, rh_evap_out=0.9),
        near_midnight(10, rh_evap_out=None),
    ]
    readings += [near_midnight(3600, rh_room=0.5), near_midnight(10_800)]
    readings += [near_midnight(7200, rh_room=0.5, w_compressor_kw=0.0)]
    low_pressure = [
        samples.weather(at(MIDNIGHT, seconds), ps=93.0) for seconds in (0, 7200)
    ]
    hourly = run(
        "evaporator_total_cop", telemetry_ext=readings, satellite_ext=low_pressure
    )
    # At 93 kPa, air at 0 °C holds 4.1120 g/kg when saturated and 3.6984 g/kg at 90 % RH.
    condensed_kg_s = 5 * (4.1120 - 3.6984) / 1000
    load_kw = 5.03 + condensed_kg_s * 2501
    columns = (
        "hour(hour_ts)",
        "readings",
        "condensate_kg",
        "total_cop",
        "sensible_heat_ratio",
    )
    assert rows_of(hourly, *columns) == approx_rows(
        (0, 1, 10 * condensed_kg_s, load_kw / 3.6, 5.03 / load_kw),
        (1, 1, 0.0, 5.03 / 3.6, 1.0),
        (2, 1, 0.0, None, 1.0),
        (3, 0, None, None, None),
        tolerance=1e-3,
    )


def test_batch_water_loss_scales_with_remaining_mass_and_counts_only_recorded_timestamps(
    run,
):
    humidity_by_offset = {-10: 0.5, 0: 1.2, 10: None, 60: 0.5, 80: 0.5, 90: 0.0}
    movements = [
        (-20, "dispatch", 99.0),
        (60, "dispatch", 50.0),
        (60, "dispatch", 50.0),
    ]
    movements += [(0, "dispatch_eod", 10.0), (70, "dispatch", 70.0)]
    losses = run(
        "batch_water_loss",
        batches_ext=[
            batch(1, at(MIDNIGHT, -10), at(MIDNIGHT, 90)),
            batch(2, MIDNIGHT, MIDNIGHT),
        ],
        events_ext=[
            event(at(MIDNIGHT, seconds), kind, 1, kg) for seconds, kind, kg in movements
        ],
        telemetry_ext=[
            near_midnight(seconds, t_room=0.0, t_pulp=0.0, rh_room=humidity)
            for seconds, humidity in humidity_by_offset.items()
        ],
    )
    loss_kg = 10 * (100 + 50 + 0) * 3e-10 * 305.39
    columns = ("batch_id", "instants", "coverage", "water_loss_kg", "water_loss_pct")
    assert rows_of(losses, *columns) == approx_rows(
        (1, 4, 0.4, loss_kg, loss_kg), (2, 0, None, None, None)
    )


def test_shipment_exposure_is_overlap_of_batch_storage_with_excursions(run):
    warm_readings = [
        near_midnight(seconds, t_room=4.0) for seconds in range(-300, 301, 60)
    ]
    movements = [(-900, "arrival", 10), (-300, "dispatch", 10), (-90, "arrival", 9)]
    movements += [(-600, "arrival", 3), (300, "arrival", 3)]
    movements += [(60, "dispatch", 10), (60, "dispatch_eod", 9), (60, "dispatch", 77)]
    movements += [(400, "dispatch", 3), (500, "dispatch", 10), (600, "dispatch", 5)]
    events = [
        event(at(MIDNIGHT, sec), kind, batch_id, 2.0)
        for sec, kind, batch_id in movements
    ]
    shipments = run(
        "shipment_trace", telemetry_ext=warm_readings, events_ext=events * 2
    )
    columns = (
        "batches",
        "untraced_kg",
        "exposed_kg",
        "max_warm_minutes",
        "exposed_batch_ids",
    )
    assert [row[1:] for row in rows_of(shipments, "shipped_ts", *columns)] == [
        (1, 0, 0, 0, ""),
        (3, 2, 4, 6, "9,10"),
        (1, 0, 0, 0, ""),
        (1, 0, 2, 10, "10"),
        (1, 2, 0, None, ""),
    ]


def test_ledger_batch_reconciliation_reports_each_mismatch_type(run):
    start_ts = "2024-01-31T08:00"
    end_ts = "2024-01-31T09:00"
    shipped_kg = {1: 100.0005, 3: 100.0, 4: 100.0, 5: 99.99, 6: 100.0}
    events = [event(start_ts, "arrival", batch_id, 100.0) for batch_id in shipped_kg]
    events += [
        event(end_ts, "dispatch", batch_id, kg) for batch_id, kg in shipped_kg.items()
    ]
    batches = [batch(batch_id, start_ts, end_ts) for batch_id in (1, 1, 2, 4, 5)]
    batches += [
        batch(3, start_ts, None),
        batch(4, end_ts, end_ts),
        batch(6, start_ts, MIDNIGHT),
    ]
    findings = run("ledger_batch_reconcile", events_ext=events, batches_ext=batches)
    assert rows_of(findings, "batch_id", "finding") == list(
        enumerate(["no_events", "no_closed_row", "reused_id", "mass", "time"], start=2)
    )


@pytest.mark.parametrize("demand", [-1e15, -1e300, -math.inf])
def test_oversized_shipment_is_capped_at_available_stock(run, demand):
    mass_deltas = [10.0, demand, demand, 3.0, -1.0]
    weighings = [weighing(n, at(MIDNIGHT, n), kg) for n, kg in enumerate(mass_deltas)]
    events = run("fifo_ledger_events", mass_delta=weighings)
    assert rows_of(events, "seq", "mass_kg") == [
        (0, 10.0),
        (1, 10.0),
        (3, 3.0),
        (4, 1.0),
    ]


def test_clearing_stock_closes_batch_without_reducing_remaining_mass(run):
    mass_deltas = {-30: 10.0, -20: -4.0, -10: 0.0, 0: 7.0}
    weighings = [
        weighing(100 + sec, at(MIDNIGHT, sec), kg) for sec, kg in mass_deltas.items()
    ]
    closed = run("fifo_closed_batches", mass_delta=weighings)
    assert rows_of(
        closed, "mass_kg_remaining", "first_dispatch_ts", "final_dispatch_ts"
    ) == [(6.0, at(MIDNIGHT, -20), at(MIDNIGHT, -10))]


def test_cop_chart_weights_plants_equally(run):
    readings = [near_midnight(0, w_compressor_kw=5.03)] * 3
    readings += [near_midnight(0, w_compressor_kw=2.515, plant_id="south")]
    chart = run("dashboard_daily_cop", telemetry_ext=readings)
    assert rows_of(chart, "plants", "mean_sensible_cop") == approx_rows((2, 1.5))


def test_grade_shares_count_closed_rows_by_fruit_and_overall(run):
    overrides = [{}, {}, {"quality_grade": None}, {"fruit_type": "fig"}]
    batches = [batch(1, MIDNIGHT, MIDNIGHT, **kw) for kw in overrides] + [
        batch(2, MIDNIGHT, None)
    ]
    shares = run("dashboard_grade_share", batches_ext=batches).where(
        "quality_grade = 'A'"
    )
    assert rows_of(shares, "fruit_type", "share") == [
        (None, 0.75),
        ("fig", 1),
        ("plum", 2 / 3),
    ]


def test_weather_interpolation_stays_within_month_but_asof_join_crosses_months(run):
    tables = {
        "satellite_ext": [
            samples.weather(at(MIDNIGHT, -3600 * n), t2m=6.0 * n) for n in (1, 2)
        ],
        "telemetry_ext": [near_midnight(seconds) for seconds in (-7201, -5370, 0)],
    }
    aligned = rows_of(
        run("telemetry_weather_aligned", **tables), "datetime", "t_ambient"
    )
    asof = rows_of(
        run("telemetry_weather_asof", **tables), "datetime", "t_ambient", "age_seconds"
    )
    assert [row[1] for row in aligned] == [None, 9.0, None]
    assert [row[1:] for row in asof] == [(None, None), (12.0, 1830), (6.0, 3600)]


@pytest.mark.parametrize(
    "name, sensor, values",
    [
        ("cooling_deadband_replay", "t_room", [2.5, 2.6, None, 1.5, 1.4]),
        ("humidifier_deadband_replay", "rh_room", [0.899, 0.897, None, 0.911, 0.912]),
    ],
)
def test_controller_keeps_state_within_deadband_across_days(run, name, sensor, values):
    readings = [
        near_midnight(86_400 * (day - 2), **{sensor: v}) for day, v in enumerate(values)
    ]
    replayed = rows_of(run(name, telemetry_ext=readings), "datetime", "replayed_call")
    assert [call for _, call in replayed] == [0, 1, 1, 1, 0]


def test_downsampling_counts_distinct_timestamps_across_midnight(run):
    readings = [near_midnight(7 * step) for step in range(-4, 17)]
    sampled = run("telemetry_decimate", telemetry_ext=readings * 2)
    assert rows_of(sampled, "datetime") == [
        (at(MIDNIGHT, seconds),) for seconds in (-28, 42, 112)
    ]


def test_readings_are_allocated_to_batches_over_half_open_storage_interval(run):
    heavy_batch = batch(2, MIDNIGHT, at(MIDNIGHT, 20), mass_kg_initial=300.0)
    tables = {
        "batches_ext": [batch(1, at(MIDNIGHT, -10), at(MIDNIGHT, 10)), heavy_batch],
        "telemetry_ext": [
            near_midnight(10 * n, t_room=5.0 + 6 * n) for n in (-1, 0, 1, 2)
        ],
    }
    allocation = run("batch_energy_allocation", **tables)
    exposure = run("batch_storage_exposure", **tables)
    assert rows_of(allocation, "batch_id", "energy_kwh") == approx_rows(
        (1, 0.0125), (2, 0.0175)
    )
    assert rows_of(exposure, "batch_id", "avg_t_room", "degree_minutes") == [
        (1, 2, 0.5),
        (2, 8, 2),
    ]


def test_recent_cop_window_covers_seven_calendar_days(run):
    cops = {0: 2.0, 1: 1.0, 7: 0.5}
    readings = [
        near_midnight(86_400 * day, w_compressor_kw=5.03 / cop)
        for day, cop in cops.items()
    ]
    latest = run("cop_rolling_trend", telemetry_ext=readings).where("day(date) = 8")
    assert rows_of(latest, "recent_days", "baseline_days", "cop_ratio") == approx_rows(
        (2, 1, 0.375)
    )


def test_efficiency_ranking_breaks_ties_by_plant_id(run):
    tonnes_by_plant = {"a": 1, "B": 1, "c": 2}
    ranking = run(
        "plant_efficiency_ranking",
        telemetry_ext=[near_midnight(0, plant_id=plant) for plant in tonnes_by_plant],
        batches_ext=[
            batch(
                1, MIDNIGHT, MIDNIGHT, plant_id=plant, mass_kg_initial=1000.0 * tonnes
            )
            for plant, tonnes in tonnes_by_plant.items()
        ],
    )
    assert rows_of(
        ranking, "efficiency_rank", "plant_id", "fleet_kwh_per_tonne"
    ) == approx_rows((1, "c", 0.0075), (2, "B", 0.0075), (3, "a", 0.0075))


def test_each_data_quality_check_reports_its_expected_violation(run):
    tables = {
        "telemetry_ext": [near_midnight(0, t_room=value) for value in (None, math.nan)],
        "batches_ext": [batch(1, MIDNIGHT, at(MIDNIGHT, -1), quality_grade="a")],
        "respiration": [{"fruit": "plum"}],
    }
    expected_by_check = {
        "allowed_values_check": {"rule_name": "quality_grade", "bad_value": "a"},
        "batch_time_order_check": {
            "first_before_arrival": True,
            "final_before_first": False,
        },
        "duplicate_key_check": {"row_count": 2, "is_conflict": False},
        "telemetry_hour_completeness": {"missing_slots": 359, "surplus_rows": 1},
    }
    for name, expected in expected_by_check.items():
        assert rows_of(run(name, **tables), *expected) == [
            tuple(expected.values())
        ], name
    missing = run("missing_value_profile", **tables).where("missing_share > 0")
    assert rows_of(missing, "column_name", "null_count", "nan_count") == [
        ("t_room", 1, 1)
    ]


def test_thermal_calibration_recovers_leak_and_cooling_coefficients_from_simulated_data(
    run,
):
    celsius, readings = 2.0, []
    for minute in range(61):
        power = 4.0 * (minute % 3 == 0)
        readings.append(
            near_midnight(60 * minute, t_room=celsius, w_compressor_kw=power)
        )
        celsius += 0.002 * (20 - celsius) - 0.03 * power
    weather = [samples.weather(MIDNIGHT, t2m=20.0)]
    fit = run("room_thermal_calibration", telemetry_ext=readings, satellite_ext=weather)
    actual = rows_of(fit, "samples", "leak_per_min", "cooling_c_per_kw_min")
    assert actual == approx_rows((60, 0.002, 0.03))
