"""Test Hilbert curve ordering, shard balance and file skipping."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from frostbay.llm import queries
from frostbay.llm.hilbert import hilbert_index
from frostbay.llm.sharding import read_shards, write_shards
from frostbay.llm.tables import SCHEMAS
from tests.comparing import rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_df,
    sort_rows,
    generate_text,
    sample_rows,
)


def assert_balanced_contiguous_shards(df: DataFrame, n_shards: int) -> None:
    assignments = rows_of(df, "shard", "slot", "curve")
    counts = Counter(shard for shard, _, _ in assignments)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert [row[:2] for row in assignments] == expected_slots
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


@pytest.mark.parametrize("n_dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def build_hilbert_curve(bits: int) -> list[tuple[int, int]]:
    """Build a 2D Hilbert curve recursively from four transformed copies of the previous order."""
    if not bits:
        return [(0, 0)]
    half = 1 << bits - 1
    subcurve = build_hilbert_curve(bits - 1)
    first = [(y, x) for x, y in subcurve]
    last = [(2 * half + ~y, half + ~x) for x, y in subcurve]
    return (
        first
        + [(x + x_offset, y + half) for x_offset in (0, half) for x, y in subcurve]
        + last
    )


def test_curve_indexes_and_shard_assignments_match_reference(spark, out):
    rows = [
        (n, [None, "a", "b", "b", "b", "c", "d"][n % 7], n * n % 101)
        for n in range(203)
    ]

    def quantize(value: object, column: int) -> int:
        sorted_values = sorted(row[column] for row in rows if row[column] is not None)
        mid_rank = (
            0
            if value is None
            else sorted_values.index(value) + sorted_values.count(value) // 2
        )
        return mid_rank * 8 // len(sorted_values)

    curve = build_hilbert_curve(3)
    sort_keys = sorted(
        (curve.index((quantize(lang, 1), quantize(n_chars, 2))), doc_id)
        for doc_id, lang, n_chars in rows
    )
    shards = [rank * 5 // len(rows) for rank in range(len(rows))]
    df = make_df(spark, "doc_id long, lang string, n_chars long", rows)
    write_shards(df, out, ["lang", "n_chars"], n_shards=5, bits=3)
    assert rows_of(read_shards(spark, out), "curve", "doc_id", "shard", "slot") == [
        (*sort_key, shard, shards[:rank].count(shard))
        for rank, (sort_key, shard) in enumerate(zip(sort_keys, shards))
    ]


def test_shards_stay_balanced_with_nulls_and_skew(spark, out):
    rows = [
        (n, generate_text(n, 5), "en" if n % 3 else None, f"s{n % 5}", n % 40)
        for n in range(200)
    ]
    rows += [(7, "hot", "en", "s0", 3)] * 150 + [
        (None,) * 5,
        (1, generate_text(1, 300_000), "", "", -1),
    ]
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "shard", "Slot", "run", "curve"], lit("extra")
    )
    corpus_df = make_df(spark, SCHEMAS["documents"], rows).withColumns(
        conflicting_columns
    )
    write_shards(corpus_df, out, queries.SHARD_DIMENSIONS, n_shards=7)
    shards_df = read_shards(spark, out)
    assert_balanced_contiguous_shards(shards_df, 7)
    assert rows_of(shards_df, *corpus_df.columns[:5], "rank") == sort_rows(
        (*row, "extra") for row in rows
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_rows_than_shards(spark, out, n_rows):
    write_shards(spark.range(n_rows).toDF("doc_id"), out, ["doc_id"], n_shards=8)
    assert_balanced_contiguous_shards(read_shards(spark, out), 8)
    assert read_shards(spark, out, {"doc_id": (0, 9)}).count() == n_rows


def test_range_filter_on_either_dimension_skips_most_files(spark, out):
    grid_df = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id DIV 64) AS y"
    )
    write_shards(grid_df, out, ["x", "y"], n_shards=16)
    n_files = len(read_shards(spark, out).inputFiles())
    for range_filter in ({"x": (0, 7)}, {"y": (1.0, 2000.0)}):
        filtered_df = read_shards(spark, out, range_filter)
        assert filtered_df.count() == 8 * 64
        assert len(filtered_df.inputFiles()) <= 0.4 * n_files
    assert read_shards(spark, out, {"x": (70, 80)}).collect() == []


def test_long_texts_adjacent_on_curve_are_distributed_across_tasks(spark, out):
    lengths_df = spark.range(2000).selectExpr(
        "id AS doc_id", "if(id < 1920, 1, 1000) AS n_chars"
    )
    random_text_expr = "array_join(transform(sequence(1, n_chars), n -> sha2(doc_id || '/' || n, 256)), '')"
    write_shards(
        lengths_df.withColumn("text", expr(random_text_expr)),
        out,
        ["n_chars"],
        n_shards=2,
    )
    run_sizes_df = (
        read_shards(spark, out).groupBy("run").agg(F.sum("n_chars").alias("size"))
    )
    sizes = [size for (size,) in rows_of(run_sizes_df, "size")]
    assert max(sizes) < 0.4 * sum(sizes)


def test_sharding_preserves_all_sample_documents(spark, sample_dir):
    shards_df = queries.document_shards(spark, sample_dir)
    assert_balanced_contiguous_shards(shards_df, 8)
    assert rows_of(
        shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    )
