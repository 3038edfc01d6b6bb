"""Tests for the change log, retention and compaction, using synthetic tables."""

from __future__ import annotations

import uuid
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from frostbay.sources.changes import ChangeLog
from frostbay.sources.compaction import MAX_EXTRA_FILES, compact
from frostbay.sources.files import Location
from frostbay.sources.schemas import TELEMETRY
from frostbay.sources.tables import Layout, Table
from frostbay.streaming.drops import MicroBatch
from frostbay.streaming.staging import compact_staging, stage_micro_batch
from frostbay.streaming.telemetry import staging_table
from tests.comparing import assert_same_rows, data_files, rows_of
from tests.failures import stopped_at
from tests.samples import at, frame, reading


@pytest.fixture
def version(spark):
    """Return a factory that builds a DataFrame of keys tagged with a version number."""

    def build_df(version_number, *keys):
        values_sql = ", ".join(f"({key}, {version_number})" for key in keys)
        return spark.sql(f"VALUES {values_sql} AS pairs(key, version)")

    return build_df


@pytest.fixture
def versioned(spark, version, out):
    """Create a table whose history has four versions of key 1 and two versions of key 2."""
    table = Table(spark, f"{out}/pairs", version(0, 1).schema, Layout({"part": "key"}))
    for version_number, keys in enumerate([(1, 2), (1, 2), (1,), (1,)]):
        table.upsert(version(version_number, *keys), ["key"])
    return table


def test_change_log_returns_changes_and_progress_markers_without_listing_files(
    spark, versioned, version, monkeypatch
):
    versioned.publish(versioned.draft_append(version(4, 2, 3)), delivery=7)
    versioned.replace(version(5, 1))
    log = ChangeLog(Location.of(spark, versioned.path))
    monkeypatch.delattr(Location, "find")
    assert (log.last_number(), log.marks(), log.since(6)) == (6, {"delivery": 7}, [])
    changes = [(change.replaced, change.added) for change in log.since(3)]
    assert changes == [(["part=1"], []), ([], ["part=2"]), ([""], [])]


def test_compaction_minimizes_file_count_clusters_rows_and_recovers_from_crash(
    spark, table, out
):
    staging = staging_table(spark, out)

    def make_micro_batch(batch_id: int) -> MicroBatch:
        rows = [
            reading(at("2024-01-01", n), plant_id=f"plant {n % 7}") for n in range(90)
        ]
        rows += [reading("2024-01-02")] + [reading("2024-01-03")] * (batch_id == 0)
        return MicroBatch(batch_id, table(TELEMETRY, rows), [])

    for batch_id in range(3):
        stage_micro_batch(staging, make_micro_batch(batch_id))
    expected = staging.read().toArrow()
    unaffected_files = data_files(f"{staging.path}/day=2024-01-03")
    with stopped_at(
        Location, "move_to", lambda source, _: "partitions/day=2024-01-02" in source.uri
    ):
        compact(staging, max_rows=50)
    assert_same_rows(staging.read(), expected)

    report = compact_staging(spark, staging.path, max_rows=50)
    assert rows_of(report, "row_count", "files_after") == [(1, 1), (3, 1), (270, 6)]
    assert data_files(f"{staging.path}/day=2024-01-03") == unaffected_files
    files = Path(staging.path, "day=2024-01-01").glob("*.parquet")
    plants = sum(
        sorted(pq.ParquetFile(path).read()["plant_id"].to_pylist() for path in files),
        [],
    )
    assert plants == sorted(plants)
    assert compact(staging, max_rows=50) == []

    for batch_id in (2, 0):
        stage_micro_batch(staging, make_micro_batch(batch_id))
    assert_same_rows(staging.read(), expected)
    stage_micro_batch(staging, make_micro_batch(3))
    assert staging.read().count() == expected.num_rows + 91


def test_partition_file_count_stays_bounded_across_micro_batches(spark, table, out):
    staging = staging_table(spark, out)
    readings = table(TELEMETRY, [reading("2024-01-01")])
    for batch_id in range(100):
        stage_micro_batch(staging, MicroBatch(batch_id, readings, []))
        assert len(data_files(staging.path)) <= MAX_EXTRA_FILES + 2
    stage_micro_batch(staging, MicroBatch(99, readings, []))
    assert staging.read().count() == 100
