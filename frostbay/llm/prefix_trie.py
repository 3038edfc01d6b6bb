"""A prefix trie over conversations, used to find shared turns and the savings from sharing them.

A node id is a 120-bit prefix hash: the XOR of its turns' hashes, each of which includes the turn's
depth. Prefixes are therefore never copied, and any number of equal ones can be grouped by id.

Subtree totals are propagated from the leaves to the root by time-forward processing, for which the
trie is partitioned as follows:

- Each maximal subtree of at most `shard_turns` turns is a shard. These hold nearly all nodes.
- The nodes above them form the *upper trie*. It is split into bands of `shard_turns` levels, so
  even a single very long conversation is distributed across many tasks. A sweep over the roots of
  these shards gives each one the totals of its descendants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    first,
    inline,
    lit,
    lpad,
    min_by,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from frostbay.llm.archive_files import SharedFolder
from frostbay.llm.digests import compute_ordered_digests
from frostbay.llm.lookups import LookupTable
from frostbay.llm.relations import get_shuffle_partitions, text_or_empty
from frostbay.llm.time_forward import Sweep
from frostbay.llm.turns import with_turn_positions
from frostbay.operators.windows import preceding_window, cumulative_window
from frostbay.workspace import materialize, shared_folder

TURN_ORDER = ("turn", "role", "text")
SUBTREE_TOTALS = ("n_leaves", "saved_tokens")
NODE_STATS_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    *SUBTREE_TOTALS,
)
ROOT_NODE_ID = bytes(15)

_HASH_HALVES = ("high", "low")
_SHARDS_PER_TASK = 4
_MIN_SHARD_TURNS = 64
_IDS_PER_PIECE_BITS = 12


@dataclass(frozen=True)
class Trie:
    """`nodes` has one row per distinct prefix, and `ends` maps each `conv_id` to its final `node`.

    Besides `node`, `parent` and `depth`, each node has the minimum `conv_id` sharing its prefix,
    the same for its parent, its conversation count `n_convs` and its child count. `n_leaves` and
    `saved_tokens` are subtree totals; the latter is the cost of all turns that would be duplicated
    without prefix sharing.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn (null for the root)."""
        numbered_turns = with_turn_positions(_normalize_turns(turns), TURN_ORDER)
        turn_content = numbered_turns.select(
            "conv_id", col("place").alias("depth"), "role", "text"
        )
        return self.nodes.join(turn_content, ["conv_id", "depth"], "left")

    def with_end_digests(self) -> DataFrame:
        """Add `ends_sha256`, the hash of the sorted, comma-separated ids that end at each node."""
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        chunk_id = shiftright("conv_id", _IDS_PER_PIECE_BITS).alias("piece")
        separator = when(
            count("*").over(preceding_window(["node"], "piece")) > 0, ","
        ).otherwise("")
        chunks = self.ends.groupBy("node", chunk_id).agg(joined_ids.alias("ids"))
        delimited_chunks = chunks.withColumn("ends_sha256", concat(separator, "ids"))
        digests = compute_ordered_digests(
            delimited_chunks, "node", "piece", "ends_sha256"
        )
        digest_or_default = coalesce("ends_sha256", sha2(lit(""), 256))
        return self.nodes.join(digests, "node", "left").withColumn(
            "ends_sha256", digest_or_default
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    cost: Column | None = None,
    shard_turns: int | None = None,
    queue_capacity: int = 200_000,
) -> Trie:
    """Build a prefix trie from rows with `conv_id`, `turn`, `role` and `text`.

    `conversations` may list additional ids that have no turns; these end at the root. `cost` is the
    per-turn cost and defaults to the text's UTF-8 byte length. `shard_turns` defaults to a fraction
    of the rows per shuffle partition. Neither it nor `queue_capacity` affects the result.

    Turns are ordered by `turn` (nulls first), then by role and text. A null role or text is treated
    as empty, a null cost as 0, and duplicate rows count as separate turns. Rows with a null
    `conv_id` and extra columns are ignored. With no conversations, the trie has no nodes, not even
    a root.
    """
    cost = octet_length("text") if cost is None else cost
    steps = materialize(_build_path_steps(turns, conversations, cost))
    if shard_turns is None:
        target_shard_turns = steps.count() // (
            _SHARDS_PER_TASK * get_shuffle_partitions(steps)
        )
        shard_turns = max(target_shard_turns, _MIN_SHARD_TURNS)
    if shard_turns < 1 or queue_capacity < 1:
        raise ValueError("shards and queues must have room for at least one entry")

    paths = materialize(_paths(steps, shard_turns))
    nodes = materialize(_aggregate_nodes(paths))
    in_upper_trie = (col("depth") == 0) | (col("weight") > shard_turns)
    upper_lookup = LookupTable.measured(
        _select_as_parents(nodes.where(in_upper_trie)), row_bytes=48
    )
    spill_folder = SharedFolder.of(
        turns.sparkSession, shared_folder(turns.sparkSession)
    )
    sweep = Sweep(SUBTREE_TOTALS, spill_folder, queue_capacity)

    lower_nodes = (
        nodes.where(~in_upper_trie)
        .drop("shard")
        .join(_find_exit_shards(paths, upper_lookup), "conv_id")
    )
    lower_totals = materialize(sweep.within_shards(lower_nodes))
    shard_roots = lower_totals.where("node = shard")
    non_root_nodes = lower_totals.where("node != shard")
    upper_nodes = materialize(sweep.credit(nodes.where(in_upper_trie), shard_roots))
    upper_totals = _sweep_across_bands(upper_nodes, sweep, shard_turns)

    # Only parents in the upper trie can have more children than fit in one shard.
    with_parents = upper_lookup.joined_to(
        upper_totals.unionByName(shard_roots), ["parent"], "left"
    )
    with_parents = with_parents.unionByName(
        non_root_nodes.join(_select_as_parents(lower_totals), "parent")
    )
    end_nodes = paths.where("to_come = 0").select("conv_id", "node")
    return Trie(with_parents.select("node", "parent", *NODE_STATS_COLUMNS), end_nodes)


def _normalize_turns(turns: DataFrame, *extra_columns: Column) -> DataFrame:
    content_columns = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return turns.select(
        col("conv_id").cast("long"), "turn", *content_columns, *extra_columns
    )


def _build_path_steps(
    turns: DataFrame, conversations: DataFrame | None, cost: Column
) -> DataFrame:
    """Return one step per turn, with its hash and the number of remaining turns (`to_come`).

    Each conversation also gets a root step at depth 0.
    """
    turns_with_cost = _normalize_turns(
        turns, coalesce(cost, lit(0)).cast("long").alias("cost")
    )
    digest = sha2(concat_ws(":", "place", octet_length("role"), "role", "text"), 256)
    hash_halves = [
        conv(substring("digest", 1 + 15 * i, 15), 16, 10).cast("long").alias(name)
        for i, name in enumerate(_HASH_HALVES)
    ]
    turn_step = struct(col("place").alias("depth"), "cost", *hash_halves)
    root_step = struct(
        *[lit(0).cast("long").alias(name) for name in ("depth", "cost", *_HASH_HALVES)]
    )
    step_array = when(col("place") == 1, array(root_step, turn_step)).otherwise(
        array(turn_step)
    )
    numbered_turns = with_turn_positions(turns_with_cost, TURN_ORDER).withColumn(
        "digest", digest
    )
    steps = numbered_turns.select("conv_id", "n_turns", inline(step_array))
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).dropna()
        empty_conversations = conv_ids.distinct().join(
            turns.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        steps = steps.union(
            empty_conversations.select("conv_id", lit(0), inline(array(root_step)))
        )
    return steps.withColumn("to_come", col("n_turns") - col("depth"))


def _paths(steps: DataFrame, band_levels: int) -> DataFrame:
    """Compute each step's `node`, `parent` and `shard` (its path's first node in the same band)."""
    banded_steps = steps.withColumn("band", expr(f"depth DIV {band_levels}"))
    preceding_band_hashes = (
        banded_steps.where(col("n_turns") >= band_levels)
        .groupBy("conv_id", "band")
        .agg(*[bit_xor(half).alias(half) for half in _HASH_HALVES])
        .select(
            "conv_id",
            "band",
            *[
                bit_xor(half)
                .over(preceding_window(["conv_id"], "band"))
                .alias(f"_{half}")
                for half in _HASH_HALVES
            ],
        )
    )
    band_window = cumulative_window(["conv_id", "band"], "depth")
    prefix_hashes = [
        bit_xor(half).over(band_window).bitwiseXOR(expr(f"nvl(_{half}, 0)"))
        for half in _HASH_HALVES
    ]
    parent_id = _name(
        [
            prefix.bitwiseXOR(col(half))
            for prefix, half in zip(prefix_hashes, _HASH_HALVES)
        ]
    )
    return (
        banded_steps.join(preceding_band_hashes, ["conv_id", "band"], "left")
        .withColumns(
            {"node": _name(prefix_hashes), "parent": when(col("depth") > 0, parent_id)}
        )
        .withColumn("shard", first("node").over(band_window))
        .select("conv_id", "depth", "node", "parent", "shard", "cost", "to_come")
    )


def _name(hash_halves: list[Column]) -> Column:
    return unhex(concat(*[lpad(F.hex(half), 15, "0") for half in hash_halves]))


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    """Aggregate paths into one row per node, with its own contribution to the subtree totals.

    `weight` is the number of path steps in the node's subtree.
    """
    return paths.groupBy("node", "parent", "depth", "shard").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.sum(col("to_come") + 1).alias("weight"),
        lit(0).cast("long").alias("n_children"),
        (F.max("to_come") == 0).cast("long").alias("n_leaves"),
        ((count("*") - 1) * F.max("cost")).alias("saved_tokens"),
    )


def _select_as_parents(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")


def _find_exit_shards(paths: DataFrame, upper_lookup: LookupTable) -> DataFrame:
    """Return each conversation's first node below the upper trie, if any, as `shard`."""
    steps = paths.where("depth > 0").selectExpr("conv_id", "depth", "node AS parent")
    lower_steps = upper_lookup.joined_to(steps, ["parent"], "left").where(
        "parent_conv_id IS NULL"
    )
    return lower_steps.groupBy("conv_id").agg(min_by("parent", "depth").alias("shard"))


def _sweep_across_bands(
    upper_nodes: DataFrame, sweep: Sweep, band_levels: int
) -> DataFrame:
    """Compute subtree totals for the upper trie in three passes.

    Sweep each shard, then the contracted tree of shard roots, then each shard again with the
    totals of its child shards added.
    """
    parent_shards = upper_nodes.selectExpr("node AS parent", "shard AS above")
    shard_roots = (
        sweep.within_shards(upper_nodes)
        .where("node = shard")
        .join(parent_shards, "parent", "left")
    )
    contracted_tree = shard_roots.withColumns(
        {
            "attached_to": col("parent"),
            "parent": col("above"),
            "depth": expr(f"depth DIV {band_levels}"),
            "shard": lit(ROOT_NODE_ID),
        }
    )
    root_totals = sweep.within_shards(contracted_tree).withColumn(
        "parent", col("attached_to")
    )
    return sweep.within_shards(sweep.credit(upper_nodes, root_totals))
