"""An LSH forest over MinHash signatures, based on Bawa, Condie and Ganesan (2005).

Each tree assigns a set a path of MinHash labels. Sorting by path flattens the tree, making paths
with the longest common prefixes adjacent. Sets that share the first `min_depth` labels form a
region. In a sparse region, all pairs are candidates. In a dense region, the required prefix grows
until at most `leaf_size` sets share it, which bounds the candidates however many sets are similar.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, substring, xxhash64

from frostbay.llm.ragged import RaggedArray, label_runs
from frostbay.llm.relations import sort_across_partitions
from frostbay.llm.tasks import Columns, map_batches

_LABEL_DTYPE = np.dtype(np.uint16)
_NEIGHBOURS_SCHEMA = "node long, tree int, neighbours array<long>, open_region binary"


@dataclass(frozen=True)
class LshForest:
    """An LSH forest defined by its tree count, depth range and leaf split threshold."""

    trees: int
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 6

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float = 1e-6) -> LshForest:
        """Size a forest so a pair at `similarity` shares no region with probability <= `miss_rate`."""
        tree_miss_rate = max(1 - similarity**cls.min_depth, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(tree_miss_rate)))

    def signatures(self, sets: RaggedArray) -> pa.Array:
        """Return each set's MinHash signature: its paths in all trees, concatenated as bytes."""
        n_labels = self.trees * self.max_depth
        multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=n_labels, dtype=np.uint32)
            | 1
        )
        values = sets.values.astype(np.uint32)
        is_nonempty = sets.lengths > 0
        starts = sets.offsets[:-1][is_nonempty]
        minhashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        labels = np.zeros((len(sets), n_labels), _LABEL_DTYPE)
        # Multiplying mixes the minimum hash's entropy into the high bits, which form the label.
        labels[is_nonempty] = (np.transpose(minhashes) * multipliers) >> 16
        return RaggedArray(
            labels.ravel(), np.arange(len(sets) + 1) * n_labels
        ).to_bytes()

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return each node's candidate neighbours per tree, given rows of `node` and `signature`.

        Each pair is listed under only one of its nodes. `open_region` identifies the node's region
        if some pairs may be missing, because the region is dense or may cross a batch boundary.
        """
        width = self.max_depth * _LABEL_DTYPE.itemsize
        tree = explode(sequence(lit(0), lit(self.trees - 1)))
        entries = signatures.withColumn("tree", tree).select(
            "tree",
            substring("signature", col("tree") * width + 1, lit(width)).alias("path"),
            xxhash64("node", "tree").alias("tie"),
            "node",
        )
        sorted_entries = sort_across_partitions(entries, "tree", "path", "tie")
        return map_batches(sorted_entries, partial(_scan, self), _NEIGHBOURS_SCHEMA)


def _scan(forest: LshForest, entries: pa.RecordBatch) -> Columns:
    nodes = entries["node"].to_numpy()
    lcp = _common_prefix_lengths(entries, forest.leaf_size)
    depth = np.maximum(
        _leaf_overflow_depths(lcp[:, -1], forest.leaf_size) + 1, forest.min_depth
    )
    is_candidate = lcp >= depth[:, None]
    is_candidate[:, 0] = lcp[:, 0] >= forest.min_depth
    region = label_runs(~is_candidate[:-1, 0])
    is_open = (depth > forest.min_depth) | (region == 0) | (region == region[-1])

    should_emit = is_open | is_candidate[:, 0]
    rows, offsets = np.nonzero(is_candidate)
    neighbours = RaggedArray.of_lengths(
        nodes[rows + offsets + 1], is_candidate.sum(axis=1)[should_emit]
    )
    prefixes = pc.binary_slice(
        entries["path"], 0, forest.min_depth * _LABEL_DTYPE.itemsize
    )
    return {
        "node": nodes[should_emit],
        "tree": entries["tree"].filter(should_emit),
        "neighbours": neighbours.to_lists(),
        "open_region": pc.if_else(is_open, prefixes, None).filter(should_emit),
    }


def _common_prefix_lengths(entries: pa.RecordBatch, lookahead: int) -> np.ndarray:
    """Return each entry's longest common prefix (LCP) lengths with the next `lookahead` entries."""
    trees = entries["tree"].to_numpy()
    labels = (
        RaggedArray.of_bytes(entries["path"])
        .values.view(_LABEL_DTYPE)
        .reshape(len(trees), -1)
    )
    is_equal = (labels[:-1] == labels[1:]) & (trees[:-1] == trees[1:])[:, None]
    lcp = np.append(
        np.logical_and.accumulate(is_equal, axis=1).sum(axis=1), [0] * lookahead
    )
    return np.minimum.accumulate(
        np.lib.stride_tricks.sliding_window_view(lcp, lookahead), axis=1
    )


def _leaf_overflow_depths(farthest_lcp: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the length of each entry's longest prefix shared by more than `leaf_size` entries."""
    padded = np.append([0] * leaf_size, farthest_lcp)
    return np.lib.stride_tricks.sliding_window_view(padded, leaf_size + 1).max(axis=1)
