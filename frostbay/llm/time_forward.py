"""Subtree aggregation using time-forward processing (Chiang et al., 1995).

Nodes are sorted in reverse level order, so children precede their parents, and are read in a single
pass. For each node, a task pops its messages from a priority queue, adds them to the node's own
values, and enqueues the totals for the parent, which is visited later. Both the sort and the queue
spill to disk, so neither the depth nor the width of a tree is limited by memory, and the number of
Spark stages does not depend on either.

A node table has `node`, `parent`, `depth` and `shard` (the root of a connected part of the tree).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from frostbay.llm.archive_files import SharedFolder
from frostbay.llm.spilling_queue import SpillingQueue
from frostbay.llm.tasks import Batches, Columns, map_partitions, iter_rows

_LINK_COLUMNS = ("depth", "node", "parent", "shard")


@dataclass(frozen=True)
class Sweep:
    """Sums the integer columns `totals` bottom-up and counts received messages in `n_children`."""

    totals: Sequence[str]
    spill_folder: SharedFolder
    queue_capacity: int

    def within_shards(self, nodes: DataFrame) -> DataFrame:
        """Compute each node's subtree totals, restricted to its own shard."""
        sorted_nodes = nodes.repartition("shard").sortWithinPartitions(
            "shard", desc("depth"), "node"
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
        return map_partitions(sorted_nodes, self._visit_all, schema)

    def credit(self, nodes: DataFrame, roots: DataFrame) -> DataFrame:
        """Add the totals of completed shard roots to their parents in `nodes`.

        A parent may have any number of such roots, so they are pre-aggregated before the shuffle.
        """
        child_totals = roots.groupBy(col("parent").alias("node")).agg(
            count("*").alias("_n_children"),
            *[F.sum(name).alias(f"_{name}") for name in self.totals],
        )
        sums = {
            name: expr(f"{name} + nvl(_{name}, 0)")
            for name in ("n_children", *self.totals)
        }
        return (
            nodes.join(child_totals, "node", "left")
            .withColumns(sums)
            .select(*nodes.columns)
        )

    def _visit_all(self, batches: Batches) -> Iterator[Columns]:
        agg_columns = ("n_children", *self.totals)
        with SpillingQueue(self.spill_folder, self.queue_capacity) as queue:
            for batch in batches:
                rows = iter_rows([batch.select([*_LINK_COLUMNS, *agg_columns])])
                results = [_visit_node(queue, *row) for row in rows]
                columns = dict(zip(batch.column_names, batch.columns))
                yield columns | dict(zip(agg_columns, zip(*results)))


def _visit_node(
    queue: SpillingQueue,
    depth: int,
    node: bytes,
    parent: bytes | None,
    shard: bytes,
    n_children: int,
    *totals: int,
) -> tuple[int, ...]:
    """Add a node's queued messages to its totals and forward them to its parent within the shard.

    A message's priority is the position of its target node in reverse level order.
    """
    while (message := queue.peek()) and message[:2] == (-depth, node):
        totals = tuple(map(add, totals, queue.pop()[2:]))
        n_children += 1
    if node != shard:
        queue.push((1 - depth, parent, *totals))
    return n_children, *totals
