"""Test the prefix trie against a brute-force reference. All test conversations are synthetic."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, size, split

from frostbay.llm import queries
from frostbay.llm.archive_files import SharedFolder
from frostbay.llm.prefix_trie import NODE_STATS_COLUMNS, build_trie
from frostbay.llm.spilling_queue import SpillingQueue
from frostbay.llm.tables import SCHEMAS
from frostbay.llm.turns import with_turn_positions_distributed
from frostbay.sources.files import Location
from frostbay.workspace import shared_folder
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import make_df, sort_rows, generate_text, run_reference_sql

TURNS_SCHEMA = SCHEMAS["conversations"]


def brute_force_prefixes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = {
        prefix: [node for node in ids_by_prefix if node and node[:-1] == prefix]
        for prefix in ids_by_prefix
    }
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        saved_bytes = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            saved_bytes,
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                ids[0],
                len(prefix),
                parent,
                *stats,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sort_rows(rows)


def to_turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [
        (conv_id, 7 * i - 9, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def test_small_trie_matches_hand_computed_stats(spark):
    hello = ("user", "héllo")
    left = ("assistant", "a")
    right = ("assistant", "bb")
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        to_turn_rows({3: [hello], 2: [hello, left], 1: [hello, right]}),
    )
    trie = build_trie(turns_df)
    assert rows_of(trie.with_last_turns(turns_df), "text", *NODE_STATS_COLUMNS) == [
        (None, 1, 0, None, 3, 1, 2, 12),
        ("a", 2, 2, 1, 1, 0, 1, 0),
        ("bb", 1, 2, 1, 1, 0, 1, 0),
        ("héllo", 1, 1, 1, 3, 2, 2, 12),
    ]
    end_nodes_df = trie.ends.join(trie.nodes.drop("conv_id"), "node")
    assert rows_of(end_nodes_df, "conv_id", "depth") == [(1, 2), (2, 2), (3, 1)]


@pytest.mark.parametrize(
    "shard_turns, queue_capacity", [(None, 1000), (3, 2), (10_000, 1)]
)
def test_trie_matches_brute_force_across_shard_and_queue_sizes(
    spark, monkeypatch, shard_turns, queue_capacity
):
    monkeypatch.setattr("frostbay.llm.turns.MAX_TASK_TURNS", shard_turns or 1000)
    rng = random.Random(3)
    turn_pool = [("user", "a"), ("user", "ä😀"), ("usera", ""), ("", "user:a")]
    conversations = {
        n * n * 11 - 900: rng.choices(turn_pool, k=rng.randint(0, 6))
        for n in range(150)
    }
    long_conversation = rng.choices(turn_pool, k=70)
    conversations |= {
        1: long_conversation,
        2: long_conversation[:41] + turn_pool,
        3: long_conversation,
        10**15: long_conversation[:9],
    }
    ids_df = make_df(spark, "conv_id long", [(n,) for n in [*conversations, None, 1]])

    trie = build_trie(
        make_df(spark, TURNS_SCHEMA, to_turn_rows(conversations)),
        ids_df,
        None,
        shard_turns,
        queue_capacity,
    )
    assert rows_of(
        trie.with_end_digests(), *NODE_STATS_COLUMNS, "ends_sha256"
    ) == brute_force_prefixes(conversations)
    assert Location.of(spark, shared_folder(spark)).find("frostbay-spill-*") == []


def test_trie_matches_brute_force_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("frostbay.llm.lookups.MAX_BROADCAST_BYTES", 0)
    conversations = {
        n: [("system", "be brief"), ("user", str(n % 70))][: n % 7]
        for n in range(1, 200)
    }
    ids_df = make_df(spark, "conv_id long", [(n,) for n in conversations])
    trie = build_trie(
        make_df(spark, TURNS_SCHEMA, to_turn_rows(conversations)), ids_df, shard_turns=8
    )
    assert rows_of(
        trie.with_end_digests(), *NODE_STATS_COLUMNS, "ends_sha256"
    ) == brute_force_prefixes(conversations)


def test_prefix_report_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text("long", 200_000)
    rows = [(1, 5, "b", "y"), (1, 5, "a", "z"), (1, 5, "b", "y"), (1, None, None, None)]
    rows += [
        (2, -3, "", ""),
        (3, 0, "user", long_text),
        (4, 0, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "depth", "place", "cost", "n_turns", "a.b"], lit("extra")
    )
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(conflicting_columns)
    conversations = {1: [("", ""), ("a", "z"), ("b", "y"), ("b", "y")], 2: [("", "")]}
    conversations |= dict.fromkeys([3, 4], [("user", long_text)])
    assert rows_of(queries.build_prefix_report(turns_df), "*") == brute_force_prefixes(
        conversations
    )
    assert queries.build_prefix_report(turns_df.limit(0)).collect() == []


def test_savings_use_custom_cost_expression(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        to_turn_rows(dict.fromkeys(range(4), [("user", "one two three")])),
    )
    trie = build_trie(turns_df, cost=size(split("text", " ")))
    assert rows_of(trie.nodes, "depth", "saved_tokens") == [(0, 9), (1, 9)]


def test_duplicate_turns_get_consecutive_positions_across_tasks(spark):
    positions_df = with_turn_positions_distributed(
        make_df(spark, TURNS_SCHEMA, [(1, None, "user", "again")] * 900), ["turn"]
    )
    assert rows_of(positions_df, "place", "n_turns") == [
        (n + 1, 900) for n in range(900)
    ]


def test_spilling_queue_matches_heapq_across_spills_and_merges(tmp_path):
    rng, heap = random.Random(1), []
    with SpillingQueue(SharedFolder(str(tmp_path)), capacity=5) as queue:
        for step in range(3000):
            if rng.random() < (0.8 if step < 1200 else 0.1):
                item = (rng.randrange(-40, 0), rng.randbytes(1), 2**60)
                queue.push(item)
                heapq.heappush(heap, item)
            elif heap:
                assert queue.pop() == heapq.heappop(heap)
            assert queue.peek() == min(heap, default=None)
        assert queue.n_spills > 100 and list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir())


def test_sample_conversations_match_reference_sql(spark, sample_dir):
    report_df = queries.conversation_prefixes(spark, sample_dir)
    assert_same_rows(report_df, run_reference_sql(sample_dir, "conversation_prefixes"))
