"""Tests for connected components on a skewed graph, where one node is the parent of most others."""

from __future__ import annotations

import random

from frostbay.llm import lookups
from frostbay.llm.components import EDGE_SCHEMA, connected_components
from frostbay.workspace import default_setting
from tests.comparing import rows_of
from tests.llm.corpus import make_df


def test_skewed_parent_uses_salted_join_when_broadcast_is_disabled(spark, monkeypatch):
    join_calls = []
    original_join = lookups.sieved_join

    def spy_join(*args):
        join_calls.append(args)
        return original_join(*args)

    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "sieved_join", spy_join)
    chain = random.Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(n, 39) for n in range(40, 300)], (501, 500)]
    # AQE would coalesce so few edges into one partition, which is resolved without a join.
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        components_df = connected_components(
            make_df(spark, EDGE_SCHEMA, edges).repartition(8, "node")
        )
    assert rows_of(components_df, "node", "parent") == [
        (n, 0) for n in range(1, 300)
    ] + [(501, 500)]
    assert join_calls
