"""An incremental index of sparse suffix arrays, using the Bentley-Saxe logarithmic method.

A level is a table of distinct anchored suffixes. All levels share the same bucketing and are sorted
in byte order within each bucket, so two levels can be merge-joined without a shuffle or a sort.
Each batch of text is shuffled once into a new level and joined against the existing levels. Levels
of equal size are merged like the carries of a binary counter, so `n` batches produce at most
`log2(n) + 1` levels and rewrite a suffix at most that many times.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, lit, substring, xxhash64

from frostbay.llm.scratch import BucketSpec, ScratchSpace
from frostbay.operators.reshape import explode_structs, union_all
from frostbay.workspace import broadcast_if_small, default_setting

# Only unique suffixes need a position. Positions of duplicate suffixes have already been reported.
_ENTRY_SCHEMA = "suffix binary, uses long, segment long, position int"
_POSITION_KEY = ("segment", "position")
# Suffixes with more occurrences in one batch are hot keys that would overload a single join task.
_MAX_JOINED_OCCURRENCES = 100_000


class Level(NamedTuple):
    """A stored suffix array covering one or more batches."""

    n_batches: int
    path: str


class SuffixIndex:
    """Finds anchors that share their first `depth` bytes with another anchor in any batch."""

    def __init__(
        self,
        scratch: ScratchSpace,
        depth: int,
        n_buckets: int,
        levels: Iterable[Level] = (),
    ) -> None:
        self._scratch, self._depth = scratch, depth
        self._buckets = BucketSpec(scratch.spark, _ENTRY_SCHEMA, "suffix", n_buckets)
        self.levels = list(levels)

    def add(self, segments: DataFrame) -> str:
        """Index a batch of rows with the columns `segment` (unique), `data` and `anchors`.

        Returns the path of a table of this batch's matching anchors, plus earlier anchors matched
        for the first time. Its columns are `segment`, `position` and `key` (the suffix hash).
        """
        suffixes = segments.select("segment", "data", inline("anchors")).select(
            substring("data", col("position") + 1, lit(self._depth)).alias("suffix"),
            *_POSITION_KEY,
        )
        position_aggs = [
            expr(f"if(count(*) = 1, min({name}), NULL) AS {name}")
            for name in _POSITION_KEY
        ]
        entries = suffixes.groupBy("suffix").agg(
            count("*").alias("uses"), *position_aggs
        )
        new_level = Level(
            1, self._scratch.store_buckets(self._buckets.deal(entries), self._buckets)
        )

        ordering_conf_key = "spark.sql.legacy.bucketedTableScan.outputOrdering"
        with default_setting(segments.sparkSession, ordering_conf_key, "true"):
            cross_matches = [
                self._matches_across(new_level, level) for level in self.levels
            ]
            matches = self._scratch.store(
                union_all([self._matches_within(new_level, suffixes), *cross_matches])
            )
            while self.levels and self.levels[-1].n_batches == new_level.n_batches:
                new_level = self._merged(self.levels.pop(), new_level)
        self.levels.append(new_level)
        return matches.path

    def _merge_scan(self, left: Level, right: Level, how: str) -> DataFrame:
        left_df, right_df = (self._buckets.read(level.path) for level in (left, right))
        return (
            left_df.alias("one")
            .hint("merge")
            .join(right_df.alias("other"), "suffix", how)
        )

    def _matches_across(self, left: Level, right: Level) -> DataFrame:
        sides = ("one", "other")
        positions = [
            f"if({side}.uses = 1, struct({side}.segment, {side}.position), NULL)"
            for side in sides
        ]
        return explode_structs(
            self._merge_scan(left, right, "inner"),
            ["xxhash64(suffix) AS key"],
            positions,
        )

    def _matches_within(self, level: Level, suffixes: DataFrame) -> DataFrame:
        """Find duplicate suffixes in a batch, salting hot keys before the shuffle to avoid skew."""
        key = xxhash64("suffix").alias("key")
        duplicates = (
            self._buckets.read(level.path).where("uses > 1").select(key, "uses")
        )
        hot_keys = broadcast_if_small(
            duplicates.where(col("uses") > _MAX_JOINED_OCCURRENCES), 24
        )
        join_key = expr("if(uses IS NULL, key, xxhash64(segment, position))")
        duplicate_keys = duplicates.selectExpr("key AS twin").hint("merge")
        return (
            suffixes.select(key, *_POSITION_KEY)
            .join(hot_keys, "key", "left")
            .join(duplicate_keys, join_key == col("twin"), "left")
            .where("uses IS NOT NULL OR twin IS NOT NULL")
            .drop("uses", "twin")
        )

    def _merged(self, left: Level, right: Level) -> Level:
        entries = self._merge_scan(left, right, "full").selectExpr(
            "suffix",
            "nvl(one.uses, 0) + nvl(other.uses, 0) AS uses",
            *[f"nvl(one.{name}, other.{name}) AS {name}" for name in _POSITION_KEY],
        )
        path = self._scratch.store_buckets(entries, self._buckets)
        self._scratch.drop(left.path, right.path)
        return Level(left.n_batches + right.n_batches, path)
