"""Tests for Bloom-filtered joins against standard Spark joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from frostbay.llm import lookups
from frostbay.llm.lookups import join_lookup, sieved_join, spread_join
from tests.comparing import rows_of
from tests.llm.corpus import make_df


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_words", [1, 1000])
def test_matches_standard_join_with_saturated_or_sparse_bloom_filter(
    spark, monkeypatch, how, n_words
):
    monkeypatch.setattr(lookups, "_SIEVE_WORDS", n_words)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    keys = (
        [(n % 300, "ab"[n % 2]) for n in range(700)]
        + [(6, "a")] * 400
        + [(None, "a")] * 50
    )
    df = make_df(
        spark, "n long, kind string, sieve_lane string", [(*key, "own") for key in keys]
    )
    lookup_rows = [(n, "a", -n) for n in range(0, 900, 3)] + [(None, "a", 1)]
    lookup_df = make_df(spark, "n long, kind string, fact long", lookup_rows)
    join_keys = ["n", "kind"]
    actual_df = join_lookup(df, lookup_df, join_keys, 1, how)
    expected_df = df.join(lookup_df, join_keys, how)
    assert actual_df.columns == expected_df.columns
    assert rows_of(actual_df, "*") == rows_of(expected_df, "*")
    assert how == "left" or rows_of(
        spread_join(df, lookup_df, join_keys), "*"
    ) == rows_of(expected_df, "*")


def test_either_side_may_be_empty(spark):
    non_empty_df = spark.range(5)
    empty_df = spark.range(0)
    assert rows_of(
        sieved_join(non_empty_df, empty_df.withColumn("fact", lit(1)), ["id"], "left"),
        "*",
    ) == [(n, None) for n in range(5)]
    assert sieved_join(empty_df, non_empty_df, ["id"], "left").isEmpty()


def test_hot_key_is_salted_and_bloom_filter_has_few_false_positives(spark):
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(0, 30_000, 10).toDF("key")
    word_index, mask = lookups._bloom_index_and_mask(["key"])
    bloom_df = lookups._build_bloom_filter(df, lookup_df, ["key"])
    candidates_df = df.join(bloom_df, word_index == col("place")).where(
        mask.bitwiseAND(bloom_df.bits) == mask
    )
    assert candidates_df.where("key % 10 != 0").count() < 20
    assert rows_of(
        candidates_df.where("lanes > 1").distinct(), "key", "lanes > 16"
    ) == [(0, True)]


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        sieved_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])
