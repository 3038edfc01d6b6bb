"""Tests for importing synthetic raw files from multiple sites with different schemas."""

from __future__ import annotations

import math
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from frostbay.sources.footers import group_files_by_schema
from frostbay.sources.inputs import read_input, read_raw
from frostbay.sources.lake import Lake
from frostbay.sources.migration import Site, import_sites
from frostbay.sources.schemas import EVENTS, TELEMETRY
from tests import samples
from tests.comparing import assert_same_rows, rows_of
from tests.samples import event, frame, reading

DST_GAP_TIMESTAMP = "2024-03-10T02:30:00.000007"


def write_raw_file(path: Path, pdf: pd.DataFrame, **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pdf.to_parquet(path, index=False, **options)


def without_room_key(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).drop(columns=["plant_id", "fruit_type"])


def test_import_uses_per_file_schema_and_adds_only_missing_key_columns(
    spark, tmp_path, out
):
    north = tmp_path / "north [old]"
    south = tmp_path / "süd 1"
    rows = [
        event(DST_GAP_TIMESTAMP, "arrival", n, 0.5, tunnel_exit_temp_c=1.0)
        for n in range(4)
    ]
    legacy_pdf = without_room_key(rows[:1] * 2).rename(
        columns={"event_ts": "timestamp"}
    )
    write_raw_file(
        north / "events/2024/a*.parquet",
        legacy_pdf,
        use_deprecated_int96_timestamps=True,
    )
    downcast_pdf = without_room_key(rows[1:2]).astype(
        {"batch_id": "int8", "mass_kg": "float32", "event_ts": str}
    )
    downcast_pdf = downcast_pdf.rename(columns=str.upper).assign(fruit_type="fig")
    write_raw_file(north / "events/b.parquet", downcast_pdf)
    write_raw_file(
        north / "events/empty.parquet", pd.DataFrame(columns=legacy_pdf.columns)
    )
    tz_aware_pdf = without_room_key(rows[2:3]).assign(
        event_ts=lambda pdf: pdf.event_ts.dt.tz_localize("UTC")
    )
    write_raw_file(
        south / "events/a.parquet",
        tz_aware_pdf.assign(quality_grade=None, note="unknown"),
    )
    write_raw_file(
        south / "events/b.parquet", without_room_key(rows[3:]).assign(plant_id="annex")
    )
    (south / "telemetry").mkdir()
    telemetry = samples.to_arrow_table(
        TELEMETRY, [reading(DST_GAP_TIMESTAMP, t_room=math.nan, t_pulp=None)]
    )
    pq.write_table(telemetry.drop_columns("plant_id"), south / "telemetry/a.parquet")
    source_contents = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}

    sites = [Site(str(north), "north", "plum"), Site(str(south), "", "pear")]
    for _ in range(2):
        import_sites(Lake(spark, out), sites)
        expected = [rows[0], rows[0], {**rows[1], "fruit_type": "fig"}]
        expected += [
            {**rows[2], "plant_id": "", "fruit_type": "pear", "quality_grade": None}
        ]
        expected += [{**rows[3], "plant_id": "annex", "fruit_type": "pear"}]
        assert_same_rows(read_input(spark, out, EVENTS), expected)
        readings = rows_of(
            read_raw(spark, out, TELEMETRY), "fruit_type", "isnan(t_room)", "t_pulp"
        )
        assert readings == [("plum", True, None)]
    assert all(
        path.read_bytes() == content for path, content in source_contents.items()
    )


def test_reads_footers_from_session_configured_filesystem(spark, tmp_path):
    write_raw_file(tmp_path / "a.parquet", pd.DataFrame({"T2M": [1.5]}))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.sites.link./old", tmp_path.as_uri()
    )
    assert group_files_by_schema(spark, ["viewfs://sites/old"]) == {
        (("T2M", "double"),): ["viewfs://sites/old/a.parquet"]
    }
