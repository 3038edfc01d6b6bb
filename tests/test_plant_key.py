"""Tests for plant key encoding and decoding against a pure Python reference."""

from __future__ import annotations

import base64
import struct
from math import inf, nan, nextafter
from random import Random

import pyarrow as pa

from frostbay.plans.warehouse import plant_dimension
from frostbay.plans.warehouse.plants import build_plant_dimension
from frostbay.statements import load_statement
from tests import samples
from tests.comparing import assert_same_rows, run_duckdb, rows_of


def encode_plant_key(latitude: float, longitude: float) -> str:
    return base64.urlsafe_b64encode(struct.pack(">dd", latitude, longitude)).decode()[
        :22
    ]


def plain(degrees: float) -> str:
    text = f"{degrees:.4f}".rstrip("0")
    return text + "0" if text.endswith(".") else text


def decode_plant_keys(spark, keys):
    rooms = pa.table({"plant_id": keys, "fruit_type": ["plum"] * len(keys)})
    return build_plant_dimension([samples.to_spark_df(spark, rooms)])


def test_coordinates_round_trip_losslessly(spark):
    rng = Random(3)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        2.0**-1022,
        1e-5,
        -5e-5,
        0.03125,
        64.0,
        nextafter(64.0, 0),
        -90.0,
    ]
    positions = [(value, -2 * value) for value in edge_cases] + [
        (float(f"{rng.uniform(-89, 89):.4f}5"), rng.uniform(-180, 180))
        for _ in range(3000)
    ]
    expected = {
        (
            encode_plant_key(*position),
            True,
            *position,
            ",".join(map(plain, position)),
            encode_plant_key(*position),
        )
        for position in positions
    }
    plants = decode_plant_keys(spark, [row[0] for row in expected])
    columns = (
        "plant_id",
        "is_valid",
        "latitude",
        "longitude",
        "coord_key",
        "encoded_id",
    )
    assert rows_of(plants, *columns) == sorted(expected)


def test_invalid_keys_are_kept_with_null_coordinates(spark):
    valid_key = encode_plant_key(1.0, 2.0)
    keys = [
        "",
        "depot 7",
        valid_key + "==",
        valid_key[:-1],
        valid_key + "\n",
        valid_key[:-1] + "+",
    ]
    keys += [
        encode_plant_key(90.1, 0),
        encode_plant_key(0, -180.1),
        encode_plant_key(nan, 0),
        encode_plant_key(0, inf),
    ]
    plants = decode_plant_keys(spark, keys)
    assert set(rows_of(plants, "* EXCEPT (plant_id)")) == {(False, *[None] * 5, 1, 1)}


def test_reencoding_clears_base64_padding_bits(spark):
    valid_key = encode_plant_key(32.5, 8.0)
    key_text = struct.pack(">dd", 32.5, 8.0).decode("utf-8", "replace")
    assert rows_of(
        decode_plant_keys(spark, [valid_key[:-1] + "B"]), "encoded_id", "key_text"
    ) == [(valid_key, key_text)]


def test_dimension_lists_every_plant_with_room_and_row_counts(spark, any_dir):
    counts_sql = f"""SELECT plant_id, count(DISTINCT fruit_type) AS rooms, count(*) AS raw_rows
        FROM ({load_statement("raw_rows")}) GROUP BY ALL"""
    plants = plant_dimension(spark, any_dir)
    assert_same_rows(
        plants.select("plant_id", "rooms", "raw_rows"), run_duckdb(any_dir, counts_sql)
    )
    key_checks = rows_of(
        plants.where("is_valid"), "plant_id = encoded_id", "key_text LIKE '%�%'"
    )
    assert set(key_checks) == {(True, True)}
