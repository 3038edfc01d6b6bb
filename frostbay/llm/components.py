"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from frostbay.llm.lookups import LookupTable
from frostbay.llm.scratch import scratch_folder
from frostbay.llm.tasks import Batches, Columns, map_partitions
from frostbay.workspace import materialize

EDGE_SCHEMA = "node long, parent long"

_MAX_LINKS_AT_ONCE = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given (`node`, `parent`) edges.

    The smallest node itself has no output row. Each task contracts its edges into stars, and a
    join then points every node at its grandparent (pointer jumping), until only stars remain. Each
    iteration halves the parent chains, and no step needs a whole component in one task.
    """
    links = materialize(links.select("node", "parent"))
    # Larger partitions let more edges be contracted locally before the shuffle.
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        links.count() // _MAX_LINKS_AT_ONCE,
    )
    with scratch_folder(links.sparkSession) as scratch:
        while True:
            contracted = map_partitions(
                links.coalesce(n_partitions), _contract_edges, EDGE_SCHEMA
            )
            by_node = contracted.repartition("node").sortWithinPartitions("node")
            checkpoint = scratch.store(
                map_partitions(by_node, _contract_edges, EDGE_SCHEMA).coalesce(
                    n_partitions
                )
            )
            unconverged = LookupTable.measured(
                _find_unconverged_nodes(checkpoint.rows).coalesce(n_partitions),
                row_bytes=32,
            )
            if not unconverged.n_bytes:
                return materialize(checkpoint.rows)
            links = unconverged.joined_to(checkpoint.rows, ["parent"], "left").select(
                "node", coalesce("onward", "parent").alias("parent")
            )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Return an edge from each non-root node to the smallest node connected to it."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        endpoints = root[endpoints]
    has_parent = nodes != nodes[root]
    return {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    """Contract edges into stars in bounded chunks, carrying a chunk's last node into the next."""
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack([edges, [column.to_numpy() for column in batch.columns]])
        if edges.shape[1] >= _MAX_LINKS_AT_ONCE:
            contracted = np.array(list(build_star_edges(*edges).values()))
            carry_mask = contracted[0] == edges[0, -1]
            yield dict(zip(("node", "parent"), contracted[:, ~carry_mask]))
            edges = contracted[:, carry_mask]
    yield build_star_edges(*edges)


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return the smallest parent of each node that also has another parent or children.

    The result is empty once the graph consists only of stars.
    """
    endpoints = links.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (parent, onward)"
    )
    node_stats = endpoints.groupBy("parent").agg(
        F.min("onward").alias("onward"), count("*").alias("n")
    )
    return node_stats.where("onward IS NOT NULL AND n > 1").drop("n")
