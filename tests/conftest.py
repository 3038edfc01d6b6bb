"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from frostbay.session import build_session
from frostbay.sources.inputs import replace_nan_with_null
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "frostbay tests",
        local_cores=os.cpu_count(),
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use small batches so that groups span batch boundaries in the Arrow operators.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    """Return the directory of the recorded sample tables."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small synthetic edge-case dataset covering all tables and return its directory."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7)
    )


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds an input table from rows, as `read_input` would return it."""
    return lambda name, rows: replace_nan_with_null(
        samples.to_spark_df(spark, samples.to_arrow_table(name, rows)), name
    )


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")
