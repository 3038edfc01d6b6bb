"""Find the edges in a forest's dense regions that comparing neighbours may have missed.

A region is usually dense for one of two reasons. Near-duplicates of one text already form a single
component and need no more work. Texts that only share a passage have too little overlap, and are
pruned by shingle counts. The remainder form candidate groups (the `crowd` column), such as pages
built from one template. Large groups are split around hubs for as long as that reduces the number
of pairs. The rest are compared exactly, in bounded tiles that emit only edges between components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from frostbay.llm.components import EDGE_SCHEMA, build_star_edges
from frostbay.llm.hubs import (
    JaccardThreshold,
    compare_with_hubs,
    split_candidate_groups,
)
from frostbay.llm.lookups import join_lookup
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.scratch import ScratchSpace
from frostbay.llm.shingles import meets_threshold
from frostbay.llm.tasks import Columns, map_groups
from frostbay.operators.reshape import union_all
from frostbay.workspace import materialize

# Target number of deviations per block. Each member counts as at least `_MIN_WEIGHT`.
_BLOCK_SHINGLES = 1 << 18
_MIN_WEIGHT = 512
_MATRIX_COLUMNS = 4096
# A group with at most this many members outside its largest side takes linear work unsplit.
_FEW_OUTSIDERS = 64
# A split is accepted only if it leaves at most this fraction of the large groups' pairs.
_PAYING_SHARE = 0.75


@dataclass(frozen=True)
class _CandidateGroups:
    """The `members` of multi-side groups, their `links` to hubs, and the large groups' pair count."""

    members: DataFrame
    links: DataFrame
    n_pairs: float


def find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return edges connecting the components of any two similar sets that share a region.

    `members` has `region`, `node` and `component`; `shingle_sets` has `node` and `shingles`.
    """
    unresolved = materialize(_filter_multi_component_regions(members).drop("crowd"))
    if unresolved.isEmpty():
        return unresolved.select("node", col("component").alias("parent"))
    nodes = unresolved.select("node", "component").distinct().join(shingle_sets, "node")
    linkable = join_lookup(
        unresolved, _filter_linkable_nodes(nodes, threshold), ["node"], row_bytes=32
    )
    candidates = scratch.store(
        _filter_multi_component_regions(linkable).drop("region").distinct()
    ).rows
    if candidates.isEmpty():
        return candidates.select("node", col("component").alias("parent"))

    tolerance = JaccardThreshold.of(threshold)
    hubs = candidates.groupBy("crowd").agg(
        F.min(struct("size", "node"))["node"].alias("hub")
    )
    hub_members = join_lookup(candidates, hubs, ["crowd"], row_bytes=32).select(
        "hub", "node", "component"
    )
    groups = _build_candidate_groups(hub_members.distinct(), shingle_sets, tolerance)
    edges, small_groups = [groups.links], []
    while groups.n_pairs:
        split = scratch.store(
            split_candidate_groups(groups.members.where("is_large"), tolerance)
        )
        subgroups = _build_candidate_groups(split.rows, shingle_sets, tolerance)
        if subgroups.n_pairs > _PAYING_SHARE * groups.n_pairs:
            break
        small_groups.append(groups.members.where("NOT is_large"))
        edges.append(subgroups.links)
        groups = subgroups
    tiles = union_all(
        _build_tiles(df, step)
        for step, df in enumerate([*small_groups, groups.members])
    )
    tile_keys = ["step", "hub", "row", "column"]
    return union_all(
        [
            *edges,
            map_groups(
                tiles, tile_keys, partial(_find_tile_edges, tolerance), EDGE_SCHEMA
            ),
        ]
    )


def _filter_multi_component_regions(members: DataFrame) -> DataFrame:
    """Keep members of multi-component regions, adding the region's largest component as `crowd`.

    Different trees produce largely the same group. Keying on `crowd` ensures it is compared once.
    """
    region_groups = (
        members.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(
            F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
        )
        .where("n > 1")
        .selectExpr("region", "largest.component AS crowd")
    )
    return join_lookup(members, region_groups, ["region"], row_bytes=32)


def _filter_linkable_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return `node` and `size` where the component shares enough shingles with all others combined."""
    component_shingles = nodes.select(
        "component", explode("shingles").alias("shingle")
    ).distinct()
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(F.min("component").alias("component"), count("*").alias("n"))
        .where("n = 1")
    )
    shared_counts = (
        component_shingles.selectExpr("component", "1 AS n")
        .union(exclusive_shingles.selectExpr("component", "-1"))
        .groupBy("component")
        .agg(F.sum("n").alias("shared"))
    )
    node_sizes = nodes.select(
        "node", "component", size("shingles").cast("long").alias("size")
    )
    node_stats = join_lookup(node_sizes, shared_counts, ["component"], row_bytes=32)
    return node_stats.where(
        meets_threshold(col("shared"), col("size"), threshold)
    ).select("node", "size")


def _build_candidate_groups(
    members: DataFrame, shingle_sets: DataFrame, tolerance: JaccardThreshold
) -> _CandidateGroups:
    """Compare members with their hubs and compute statistics for groups with multiple sides left.

    `insiders` is the side with the highest weight. Its members need no comparison with each other.
    """
    compared = compare_with_hubs(members, shingle_sets, tolerance)
    weight = greatest(size("deviations"), lit(_MIN_WEIGHT))
    aggregations = [F.sum("n").alias("n"), F.sum("weight").alias("weight")]
    aggregations.append(F.min("least_excess").alias("least_excess"))
    n_outside_largest = col("n") - col("heaviest.n")
    group_stats = materialize(
        compared.withColumns(
            {"n": lit(1), "weight": weight, "least_excess": col("excess")}
        )
        .groupBy("hub", "side")
        .agg(*aggregations)
        .groupBy("hub")
        .agg(*aggregations, F.max(struct("weight", "side", "n")).alias("heaviest"))
        .where(n_outside_largest > 0)
        .select(
            "hub",
            "least_excess",
            col("heaviest.side").alias("insiders"),
            expr(f"ceil((weight - heaviest.weight) / {_BLOCK_SHINGLES}) AS n_outer"),
            expr(f"ceil(heaviest.weight / {_BLOCK_SHINGLES}) AS n_inner"),
            (n_outside_largest > _FEW_OUTSIDERS).alias("is_large"),
            (n_outside_largest.cast("double") * col("n")).alias("n_pairs"),
        )
    )
    return _CandidateGroups(
        members=join_lookup(compared, group_stats, ["hub"], row_bytes=80),
        links=compared.where("side != component").selectExpr(
            "component AS node", "side AS parent"
        ),
        n_pairs=group_stats.where("is_large").agg(F.sum("n_pairs")).first()[0] or 0,
    )


def _build_tiles(members: DataFrame, step: int) -> DataFrame:
    """Hash-partition members into blocks and pair the blocks into comparison tiles.

    Blocks outside the largest side are numbered first, and each is paired with itself and all
    later blocks. `step` distinguishes groups from different split iterations.
    """
    is_outside_largest = col("side") != col("insiders")
    node_hash = xxhash64("node")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = when(is_outside_largest, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    n_paired_blocks = when(is_outside_largest, n_outer + n_inner).otherwise(n_outer)
    paired_block = explode(sequence(lit(0).cast("long"), n_paired_blocks - 1))
    return members.withColumn("partner", paired_block).select(
        lit(step).alias("step"),
        "hub",
        least(block, "partner").alias("row"),
        greatest(block, "partner").alias("column"),
        block.alias("block"),
        "side",
        "excess",
        "deviations",
    )


def _find_tile_edges(tolerance: JaccardThreshold, tile: pa.RecordBatch) -> Columns:
    block, side, excess = (
        tile[name].to_numpy() for name in ("block", "side", "excess")
    )
    left_mask = block == tile["row"][0].as_py()
    right_mask = block == tile["column"][0].as_py()
    overlaps = _compute_intersection_sizes(
        RaggedArray.of_lists(tile["deviations"]), left_mask, right_mask
    )
    rows, columns = np.nonzero(
        tolerance.links(overlaps, excess[left_mask][:, None], excess[right_mask])
    )
    return build_star_edges(side[left_mask][rows], side[right_mask][columns])


def _compute_intersection_sizes(
    sets: RaggedArray, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices. Not valid for self-pairs."""
    _, shingle_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = sets.owners[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    for start in range(0, np.count_nonzero(frequencies > 1), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        matrix = np.zeros((len(sets), columns[in_chunk].max() - start + 1), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix[left_mask] @ matrix[right_mask].T).astype(np.int64)
    return overlaps
