"""Split a candidate group of similar sets by how each differs from a pivot set, the hub.

A set's *deviations* are its symmetric difference with the hub. Two sets differ in exactly the
deviations they do not share. Content common to the whole group, such as a site's page template,
therefore cancels out, leaving two cases:

- Sets that match without sharing a deviation both match the hub as well.
- Any other matching pair shares one of the rarest few deviations of each set. This is the prefix
  filter of Xiao et al. (2008), with their positional and length bounds.

The sets that share such a deviation form a smaller group with its own hub. Splitting never loses
a match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    row_number,
    size,
    struct,
    when,
)

from frostbay.llm.lookups import join_lookup
from frostbay.llm.shingles import Counts, threshold_to_fraction
from frostbay.workspace import materialize


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold in integer arithmetic: two sets match if `cost` times the size of their
    symmetric difference is at most `allowance` times the sum of their sizes.
    """

    cost: int
    allowance: int

    @classmethod
    def of(cls, threshold: float) -> JaccardThreshold:
        """Build the integer form that matches exactly the sets with similarity >= `threshold`."""
        fraction = threshold_to_fraction(threshold)
        return cls(
            fraction.denominator + fraction.numerator,
            fraction.denominator - fraction.numerator,
        )

    def excess(self, n_deviations: Counts, n_shingles: Counts) -> Counts:
        """Return the cost of `n_deviations` minus the allowance for `n_shingles`."""
        return self.cost * n_deviations - self.allowance * n_shingles

    def links(self, n_shared: Counts, excess: Counts, other_excess: Counts) -> Counts:
        """Return whether two sets with `n_shared` deviations in common meet the threshold."""
        return 2 * self.cost * n_shared >= excess + other_excess


def compare_with_hubs(
    members: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Add `deviations`, `excess` and `side` to rows of `hub`, `node` and `component`.

    `side` is the hub if any member of the component matches it, and the component otherwise.
    """
    hub_sets = (
        members.select("hub").distinct().join(shingle_sets.toDF("hub", "centre"), "hub")
    )
    pairs = join_lookup(
        members.join(shingle_sets, "node"),
        hub_sets,
        ["hub"],
        32 + 8 * _size_as_long("centre"),
    )
    member_only = array_except("shingles", "centre")
    hub_only = array_except("centre", "shingles")
    compared = materialize(
        pairs.withColumn("deviations", concat(member_only, hub_only))
        .withColumn(
            "excess",
            threshold.excess(_size_as_long("deviations"), _size_as_long("shingles")),
        )
        .withColumn(
            "is_linked", col("excess") <= threshold.allowance * _size_as_long("centre")
        )
        .drop("shingles", "centre")
    )
    matched_components = (
        compared.where("is_linked")
        .selectExpr("hub", "component", "hub AS side")
        .distinct()
    )
    joined_df = join_lookup(
        compared.drop("is_linked"), matched_components, ["hub", "component"], 32, "left"
    )
    return joined_df.withColumn("side", coalesce("side", "component"))


def split_candidate_groups(groups: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Split groups so that any two matching members from different sides still share a subgroup.

    `groups` is the output of `compare_with_hubs` plus each group's `least_excess`. The result has
    `hub`, `node` and `component`. In a matching pair, the member with lower excess also meets the
    overlap bound against its own excess, and only such members are eligible as hubs.
    """
    prefixes = materialize(_select_prefix_deviations(groups, threshold))
    join_keys = ["hub", "shingle"]
    is_hub_candidate = threshold.links(col("rest"), col("excess"), col("excess"))
    best_hub = F.min(when(is_hub_candidate, struct("excess", "node"))).alias("head")
    new_hubs = prefixes.groupBy(*join_keys).agg(best_hub, _has_multiple_sides())
    return (
        join_lookup(
            prefixes,
            new_hubs.where("is_contested AND head IS NOT NULL"),
            join_keys,
            row_bytes=64,
        )
        .where(threshold.links(col("rest"), col("excess"), col("head.excess")))
        .groupBy(col("head.node").alias("hub"), "node")
        .agg(F.min("side").alias("component"))
    )


def _select_prefix_deviations(
    groups: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Select each member's deviations that could be the rarest one shared with a matching member.

    `rest` counts the deviation and all more frequent ones, an upper bound on the pair's overlap.
    """
    join_keys = ["hub", "shingle"]
    member_cols = ("hub", "node", "side", "excess", "least_excess")
    deviations = groups.select(*member_cols, explode("deviations").alias("shingle"))
    frequencies = deviations.groupBy(*join_keys).agg(
        count("*").alias("uses"), _has_multiple_sides()
    )
    frequency_window = Window.partitionBy("hub", "node").orderBy(
        desc("uses"), "shingle"
    )
    return (
        join_lookup(
            deviations, frequencies.where("is_contested"), join_keys, row_bytes=40
        )
        .select(
            *member_cols,
            "shingle",
            row_number().over(frequency_window).cast("long").alias("rest"),
        )
        .where(threshold.links(col("rest"), col("excess"), col("least_excess")))
    )


def _has_multiple_sides() -> Column:
    return (F.min("side") != F.max("side")).alias("is_contested")


def _size_as_long(name: str) -> Column:
    return size(name).cast("long")
