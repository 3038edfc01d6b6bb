"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from frostbay.llm import components, crowds, queries
from frostbay.llm.components import EDGE_SCHEMA, connected_components
from frostbay.llm.lsh_forest import LshForest
from frostbay.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.tasks import map_groups
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_df,
    sort_rows,
    generate_text,
    run_reference_sql,
    with_edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b]) if labels[a] != labels[b] else 0
        )
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = []
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        ]
        result.append(
            (doc_id, len(shingles), min_id := min(ids, default=None), doc_id == min_id)
        )
    return sort_rows(result)


def make_edge_case_corpus() -> list[tuple]:
    words = generate_text("tie", 104).split()
    long_text = generate_text("long", 150_000)
    chain = generate_text("chain", 400).split()
    texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 200, 5)]
    texts += [
        "A B c",
        "a\tb  C",
        "a b",
        "É",
        "é",
        None,
        "",
        long_text,
        replace_words(long_text, 1, 9),
        "la " * 40,
    ]
    return [
        *with_edge_case_rows([*texts, "la " * 5]),
        (None, texts[0]),
        (900, texts[3]),
    ]


def test_clusters_match_brute_force_for_edge_cases_ties_and_chains(spark):
    rows = make_edge_case_corpus()
    clusters_df = find_near_duplicates(make_documents_df(spark, rows), threshold=0.85)
    actual = rows_of(clusters_df, *RESULT_COLUMNS)
    assert actual == brute_force_near_duplicates(rows, 85)
    assert {(1, 85, 0, False), (2, 84, 2, True)} <= {*actual}
    assert clusters_df.where("node != 'extra' OR digest != 'extra'").isEmpty()


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_edge_case_corpus()
    corpus_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    expected = [
        (doc_id, "extra")
        for doc_id, _, _, is_kept in brute_force_near_duplicates(rows, 80)
        if is_kept
    ]
    expected.remove((0, "extra"))
    assert deduplicated_df.columns == corpus_df.columns
    assert rows_of(deduplicated_df, "doc_id", "kept") == expected


def test_no_matches_are_missed_in_large_buckets_or_with_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "_BLOCK_SHINGLES", 50_000)
    base = generate_text("base", 140)
    passage = generate_text("passage", 100)
    # A copy with two edits matches only the original; one with three edits matches nothing.
    texts = [
        replace_words(base, n, (2, 2, 3, 1)[n % 4 if n < 40 else n % 3])
        for n in range(400)
    ]
    texts += [base, *[f"{passage} {generate_text(n, 6 + n % 40)}" for n in range(300)]]
    texts += [replace_words(text, "twin", 1) for text in texts[-20:]]
    rows = list(enumerate(random.Random(3).sample(texts, len(texts))))
    assert rows_of(
        find_near_duplicates(make_documents_df(spark, rows), 0.85), *RESULT_COLUMNS
    ) == brute_force_near_duplicates(rows, 85)


def make_near_threshold_texts(pattern: str, n_texts: int) -> list[str]:
    """Generate texts near the similarity threshold, where comparing neighbours is insufficient."""
    template = generate_text(pattern, 200)
    rng = random.Random(pattern)
    parts = [generate_text(("part", n), 9) for n in range(n_texts // 10)]
    generators = {
        "template": lambda n: f"{template} {generate_text(n, 25)}",
        "uneven": lambda n: f"{template} {generate_text(n, 20 + n % 20 if n else 5)}",
        "catalogue": lambda n: f"{template} {' '.join(rng.sample(parts, 3))}",
        "edits": lambda n: replace_words(template, n, 3),
    }
    return [generators[pattern](n) for n in range(n_texts)]


@pytest.mark.parametrize("paying_share", [0, 0.75])
def test_clusters_match_brute_force_with_or_without_bucket_splitting(
    spark, monkeypatch, paying_share
):
    monkeypatch.setattr(crowds, "_BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(crowds, "_FEW_OUTSIDERS", 8)
    monkeypatch.setattr(crowds, "_PAYING_SHARE", paying_share)
    patterns = ("template", "uneven", "catalogue", "edits")
    rows = list(
        enumerate(
            text
            for pattern in patterns
            for text in make_near_threshold_texts(pattern, 180)
        )
    )
    expected = brute_force_near_duplicates(rows, 85)
    assert 50 < sum(not is_kept for *_, is_kept in expected) < 400
    assert (
        rows_of(
            find_near_duplicates(make_documents_df(spark, rows), 0.85), *RESULT_COLUMNS
        )
        == expected
    )


def test_templated_corpus_sends_fewer_shingle_sets_to_tiles_than_documents(
    spark, monkeypatch
):
    tile_row_counts = []

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(crowds, "map_groups", spy_map_groups)
    rows = enumerate(
        make_near_threshold_texts("template", 1500)
        + make_near_threshold_texts("uneven", 1500)
    )
    clusters_df = find_near_duplicates(make_documents_df(spark, rows), 0.85)
    # Half of the "uneven" documents add only 20 to 29 words, so they match the shortest one.
    assert clusters_df.where("NOT kept").count() == 749
    assert sum(tile_row_counts) < 3000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_no_near_duplicates(spark, rows):
    assert rows_of(
        find_near_duplicates(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_near_duplicates(rows, 80)


def test_minhash_collision_rate_matches_jaccard_similarity():
    values = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, (500, 200))
    pairs = RaggedArray.of_rows(
        [part for row in values for part in (row[:185], row[15:])]
    )
    forest = LshForest.for_threshold(0.85)
    minhashes = RaggedArray.of_bytes(forest.signatures(pairs)).values.view(np.uint16)
    paths = minhashes.reshape(500, 2, forest.trees, forest.max_depth)
    collisions = paths[:, 0] == paths[:, 1]
    shared_buckets = collisions[:, :, : forest.min_depth].all(axis=2).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.85, abs=0.01)
    assert shared_buckets.mean() == pytest.approx(forest.trees * 0.85**4, rel=0.03)
    assert shared_buckets.var() == pytest.approx(
        forest.trees * 0.85**4 * (1 - 0.85**4), rel=0.2
    )


def test_large_bucket_yields_few_candidates_per_node_and_stays_unresolved(spark):
    forest = LshForest(trees=1)
    paths = [
        bytes(8) + bytes([n % 5, 0, n % 7, 0, n % 11, 0, 0, 0]) for n in range(1000)
    ]
    neighbours_df = forest.neighbours(
        make_df(spark, "node long, signature binary", enumerate(paths))
    )
    n_pairs, n_unresolved = neighbours_df.agg(
        F.sum(size("neighbours")), count("open_region")
    ).first()
    assert 900 < n_pairs < 2000
    assert n_unresolved == 1000


def test_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(1).sample(range(20_000), 20_000)
    edges = [
        *zip(path, path[1:]),
        *[(99_999, n) for n in range(30_000, 40_000)],
        (7, 7),
    ]
    expected = [(n, 0) for n in range(1, 20_000)]
    expected += [(n, 30_000) for n in [*range(30_001, 40_000), 99_999]]
    assert (
        rows_of(connected_components(make_df(spark, EDGE_SCHEMA, edges)), "*")
        == expected
    )


def test_parents_are_merged_when_node_edges_span_two_batches(monkeypatch):
    monkeypatch.setattr(components, "_MAX_LINKS_AT_ONCE", 2)
    batches = [{"node": [5, 9], "parent": [4, 2]}, {"node": [9], "parent": [1]}]
    contracted = components._contract_edges(map(pa.record_batch, batches))
    edges = [
        edge for batch in contracted for edge in zip(batch["node"], batch["parent"])
    ]
    assert sorted(edges) == [(2, 1), (5, 4), (9, 1)]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    clusters_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_same_rows(
        clusters_df, run_reference_sql(sample_dir, "near_duplicate_groups")
    )
