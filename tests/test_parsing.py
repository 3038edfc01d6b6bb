"""Tests for quarantining invalid records with a reason. All malformed input is synthetic."""

from __future__ import annotations

from frostbay.plans.loading import run_state_restore
from frostbay.plans.weather import weather_payload_ingest
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.payloads import get_invalid_payloads
from frostbay.sources.schemas import PAYLOADS, STATES
from tests import samples
from tests.comparing import rows_of
from tests.samples import at

VALID_STATE_JSON = (
    '{"next_start": "2024-02-01T00:00:00", "next_batch_id": 4, "active_batches": []}'
)
INVALID_STATE_CASES = {
    None: "not complete JSON",
    "": "not complete JSON",
    VALID_STATE_JSON[:-1]: "not complete JSON",
    VALID_STATE_JSON + "}": "not complete JSON",
    VALID_STATE_JSON + VALID_STATE_JSON: "not complete JSON",
    VALID_STATE_JSON + ',"x":1': "not complete JSON",
    VALID_STATE_JSON + ',"is_complete":true}': "not complete JSON",
    VALID_STATE_JSON + "]": "not complete JSON",
    VALID_STATE_JSON.replace(
        "[]", '[{"tunnel_exit_temp_c": NaN}]'
    ): "not complete JSON",
    VALID_STATE_JSON.replace("{", '{"x": -Infinity, '): "not complete JSON",
    VALID_STATE_JSON.replace('"', "'"): "not complete JSON",
    '{"active_batches": []}': "next_start is not an ISO time",
    VALID_STATE_JSON.replace(
        "2024-02-01T00:00:00", "2024"
    ): "next_start is not an ISO time",
    VALID_STATE_JSON.replace("02-01", "02-30"): "next_start is not an ISO time",
    VALID_STATE_JSON.replace(" 4,", ' "4",'): "next_batch_id is not an integer",
    VALID_STATE_JSON.replace(" 4,", " 4.5,"): "next_batch_id is not an integer",
    VALID_STATE_JSON.replace("[]", "null"): "active_batches is not a list of objects",
    VALID_STATE_JSON.replace("[]", '"none"'): "active_batches is not a list of objects",
}


def test_invalid_saves_are_reported_and_skipped(table):
    json_strings = [VALID_STATE_JSON, *INVALID_STATE_CASES]
    saves = table(
        STATES,
        [samples.save(i, "", state_json=text) for i, text in enumerate(json_strings)],
    )
    assert (
        dict(rows_of(state.get_invalid_saves(saves), "state_json", "reason"))
        == INVALID_STATE_CASES
    )
    assert rows_of(state.restore_states(saves), "save_id", "next_batch_id") == [(0, 4)]


def test_batch_field_type_mismatch_nulls_only_that_field(table):
    queue = [
        samples.queued_batch(1, "2024-01-05T10:00:00", 3.0, tunnel_exit_temp_c="warm"),
        samples.queued_batch(2, "2024-01-05T11:00:00", 4.0, tunnel_exit_temp_c="NaN"),
    ]
    restored = state.restore_states(
        table(STATES, [samples.save(1, "2024-02-01T00:00:00", 3, queue)])
    )
    actual = rows_of(restored, "queue.mass_kg_remaining", "queue.tunnel_exit_temp_c")
    assert actual == [([3.0, 4.0], [None, None])]


def test_restore_quarantines_invalid_saves_and_initializes_new_rooms_once(
    spark, awkward_dir, out
):
    for _ in range(2):
        run_state_restore(spark, awkward_dir, out)
    assert rows_of(spark.read.parquet(f"{out}/quarantine/run_state"), "save_id") == [
        (3,),
        (9,),
    ]
    initial_states = state.get_state_history(read_input(spark, out, STATES))
    assert rows_of(
        initial_states, "plant_id", "next_start", "next_batch_id", "size(queue)"
    ) == [
        ("", at("2022-01-01"), 1, 0),
        ("süd 1", at("2022-01-01"), 1, 0),
    ]


def test_invalid_payloads_are_quarantined_with_reason(spark, awkward_dir, out):
    weather_payload_ingest(spark, awkward_dir, out)
    quarantined = spark.read.parquet(f"{out}/quarantine/weather_payloads")
    assert dict(rows_of(quarantined, "payload_id", "reason")) == {
        6: "time before 2021-03-23",
        7: "wind_speed_10m is not one number or null per time",
        8: "unreadable time",
        9: "dewpoint_2m is not one number or null per time",
        10: "not complete JSON",
        11: "not complete JSON",
        12: "no hourly times",
        13: "not complete JSON",
    }


def test_payload_with_trailing_content_is_invalid(table):
    valid_row = samples.payload(1, "2024-01-01", 2, "2024-01-02")
    malformed_row = {
        **valid_row,
        "payload_id": 2,
        "payload": valid_row["payload"] + ',"x":1',
    }
    invalid_payloads = get_invalid_payloads(table(PAYLOADS, [valid_row, malformed_row]))
    assert rows_of(invalid_payloads, "payload_id", "reason") == [
        (2, "not complete JSON")
    ]
