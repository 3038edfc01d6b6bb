"""Tests for table writes: which partitions are rewritten and how interrupted writes recover."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from frostbay.sources.files import Location
from frostbay.sources.lake import Lake
from frostbay.sources.schemas import EVENTS, SCHEMAS
from frostbay.sources.tables import Layout, Table, require_consistent_path
from tests import samples
from tests.comparing import assert_same_rows, data_files, rows_of
from tests.failures import stopped_at


@pytest.fixture
def pairs(spark):
    def build_df(*rows):
        values_sql = ", ".join(map(str, rows))
        return spark.sql(f"VALUES {values_sql} AS pairs(key, value)")

    return build_df


@pytest.fixture
def tens(spark, pairs, out):
    """Create a table with one partition per range of ten keys."""
    df = pairs((1, "old"), (2, "old"), (11, "old"), (21, "old"))
    table = Table(spark, out, df.schema, Layout({"ten": "key div 10"}, ["key"]))
    table.replace(df)
    return table


def test_missing_table_reads_as_empty_with_schema(spark, out):
    df = Table(spark, out, SCHEMAS[EVENTS]).read()
    assert df.isEmpty() and df.schema == SCHEMAS[EVENTS]


def test_upsert_rewrites_only_affected_partitions(tens, pairs, out):
    files_before = data_files(f"{out}/ten=1")
    tens.upsert(pairs((2, "new"), (35, "new")), ["key"])
    expected = [(1, "old"), (2, "new"), (11, "old"), (21, "old"), (35, "new")]
    assert rows_of(tens.read(), "*") == expected
    assert data_files(f"{out}/ten=1") == files_before


def test_emptied_partition_preserves_schema(tens, pairs, out):
    stale_rows = pairs((11, "gone"))
    tens.upsert(stale_rows.limit(0), ["key"], stale_rows)
    assert rows_of(tens.read(), "key") == [(1,), (2,), (21,)]
    assert pq.read_table(f"{out}/ten=1", partitioning=None).column_names == [
        "key",
        "value",
    ]


def test_upsert_rejects_rows_outside_target_partitions(tens, pairs):
    with pytest.raises(ValueError, match="ten=2"):
        tens.upsert(pairs((2, "new"), (22, "stray")), ["key"], folders=["ten=0"])
    assert {value for _, value in rows_of(tens.read(), "*")} == {"old"}


def test_failed_replace_leaves_table_unchanged(tens, pairs):
    with pytest.raises(Exception, match="bad row"):
        tens.replace(
            pairs((5, "new")).withColumn("value", raise_error("bad row").cast("string"))
        )
    assert tens.read().count() == 4


@pytest.mark.parametrize("renames_done", range(5))
def test_next_write_completes_interrupted_partition_swap(tens, pairs, renames_done):
    rename_counter = count()
    with stopped_at(
        Location, "move_to", lambda *_: next(rename_counter) == renames_done
    ):
        tens.upsert(pairs((2, "new"), (12, "new")), ["key"])
    assert rows_of(tens.read(), "key") == [(1,), (2,), (11,), (12,), (21,)]
    assert rows_of(tens.read_folders(["ten=0"]), "*") == [(1, "old"), (2, "new")]
    tens.upsert(pairs((3, "later")), ["key"])
    expected = [
        (1, "old"),
        (2, "new"),
        (3, "later"),
        (11, "old"),
        (12, "new"),
        (21, "old"),
    ]
    assert rows_of(tens.read(), "*") == expected


def test_interrupted_replace_is_not_treated_as_missing_table(tens, pairs):
    with stopped_at(Location, "move_to", lambda source, target: source.name == "table"):
        tens.replace(pairs((7, "new")))
    assert rows_of(tens.read(), "*") == [(7, "new")]
    with pytest.raises(OSError, match="amid change"):
        require_consistent_path(tens.spark, tens.path)
    tens.create_if_absent(pairs((8, "never")))
    assert rows_of(tens.read(), "*") == [(7, "new")]


@pytest.mark.parametrize("renames_done", range(5))
def test_append_preserves_existing_files_and_recovers_from_crash(
    tens, pairs, out, renames_done
):
    files_before = data_files(f"{out}/ten=0")
    rename_counter = count()
    version = tens.draft_append(pairs((3, "new"), (35, "new")), stale=["ten=1"])
    assert tens.marks() == {}
    with stopped_at(
        Location, "move_to", lambda *_: next(rename_counter) == renames_done
    ):
        tens.publish(version, delivery=3)
    for _ in ("amid the swap", "after it"):
        assert rows_of(tens.read(), "key") == [(1,), (2,), (3,), (21,), (35,)]
        assert tens.marks() == {"delivery": 3}
    assert files_before < data_files(f"{out}/ten=0")


def test_replaced_files_are_retained(tens, pairs, out):
    files_before = {path.name for path in data_files(out)}
    tens.replace(pairs((7, "new")))
    assert files_before <= {
        path.name for path in data_files(Path(out).parent / "_versions")
    }


@pytest.mark.parametrize("database", [None, "default"])
def test_registered_table_reads_new_files_and_ignores_untyped_empty_files(
    spark, out, database
):
    table_name = Lake(spark, out).register(EVENTS, "growing_", database)
    assert spark.table(table_name).isEmpty()
    empty_dir, populated_dir = (
        Path(out, f"{EVENTS}.parquet/fruit=plum/month=2024-0{n}-01") for n in (1, 2)
    )
    empty_dir.mkdir(parents=True)
    populated_dir.mkdir()
    pd.DataFrame(columns=SCHEMAS[EVENTS].names).to_parquet(
        empty_dir / "drop.parquet", index=False
    )
    arrival = samples.to_arrow_table(
        EVENTS, [samples.event("2024-02-03", "arrival", 1, 5.0)]
    )
    pq.write_table(arrival, populated_dir / "drop.parquet")
    assert_same_rows(spark.table(table_name), arrival)
