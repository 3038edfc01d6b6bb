"""Tests for checksum-based table reconciliation and audits of deliberately corrupted lakes."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from frostbay.operators.reconcile import diff_rows
from tests.comparing import rows_of
from tests.samples import event, reading

COUNT_COLUMNS = (
    "source_rows",
    "held_rows",
    "superseded_rows",
    "lost_rows",
    "extra_rows",
    "intact",
)


@pytest.mark.parametrize("max_listed", [1000, 0])
def test_diff_rows_matches_row_count_differences(spark, monkeypatch, max_listed):
    monkeypatch.setattr("frostbay.operators.reconcile._MAX_LISTED_GROUPS", max_listed)
    rng = random.Random(5)
    values = [None, math.nan, 0.0, 1.5]
    shared = [(rng.randrange(30), *rng.choices(values, k=2)) for _ in range(400)]
    expected = [
        *shared,
        (40, None, 1.5),
        (41, math.nan, 0.0),
        (None, 0.0, 0.0),
        (42, 0.0, 0.0),
    ]
    actual = [
        *shared[7:],
        *shared[-4:],
        (40, 1.5, None),
        (41, None, 0.0),
        *[(42, 0.0, 0.0)] * 3,
    ]
    dfs = [
        spark.createDataFrame(rows, "day int, a double, b double")
        for rows in (expected, actual)
    ]

    count_diffs = Counter(map(repr, actual))
    count_diffs.subtract(map(repr, expected))
    mismatches = {
        repr(row[:3]): row.surplus for row in diff_rows(*dfs, ["day"]).collect()
    }
    assert mismatches == {row: count for row, count in count_diffs.items() if count}
    assert diff_rows(dfs[0], dfs[0], ["day"]).collect() == []
