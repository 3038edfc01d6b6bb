"""Helpers for populating data lakes and comparing their contents."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from frostbay.plans.loading.loader import LOAD_TIME_COLUMNS
from frostbay.sources import state
from frostbay.sources.inputs import read_input
from frostbay.sources.lake import Lake
from frostbay.sources.schemas import STATES
from tests.comparing import assert_same_rows


def create_populated_lake(spark: SparkSession, data_dir: str, lake_dir: Path) -> str:
    Lake(spark, str(lake_dir)).fill_from(data_dir)
    return str(lake_dir)


def read_raw_tables(spark: SparkSession, lake_dir: str) -> dict[str, pa.Table]:
    return {
        name: read_input(spark, lake_dir, name).toArrow() for name in LOAD_TIME_COLUMNS
    }


def assert_same_raw_tables(
    actual: dict[str, pa.Table], expected: dict[str, pa.Table]
) -> None:
    for name in expected:
        assert_same_rows(actual[name], expected[name])


def read_saved_states(spark: SparkSession, lake_dir: str) -> pa.Table:
    history_df = state.get_state_history(read_input(spark, lake_dir, STATES))
    return history_df.selectExpr("* EXCEPT (queue)", "inline_outer(queue)").toArrow()
