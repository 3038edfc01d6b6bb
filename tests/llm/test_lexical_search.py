"""Tests for block-max BM25 search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from frostbay.llm import queries
from frostbay.llm.lexical_search import Bm25Params, search, write_search_index
from frostbay.llm.postings import (
    ShardSearcher,
    build_posting_lists,
    compute_tf_saturation,
    split_terms,
)
from frostbay.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    sort_rows,
    generate_text,
    run_reference_sql,
    with_edge_case_rows,
)

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    rows: list[tuple], items: list[tuple], k: int, bm25: Bm25Params = Bm25Params()
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_query, result = defaultdict(set), []
    for item_id, text in items:
        terms_by_query[item_id].update(extract_terms(text))
    for item_id, query_terms in terms_by_query.items():
        hits = []
        for doc_id, counts in doc_term_counts:
            norm = (
                100
                - bm25.b_percent
                + bm25.b_percent * counts.total() * n_docs // total_length
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * counts[term]
                    // (1000 * counts[term] + bm25.k1_tenths * norm)
                )
                for term in query_terms & counts.keys()
            )
            hits += [(-score, doc_id is None, doc_id)] * (score > 0)
        result += [
            (item_id, i + 1, hit[2], -hit[0]) for i, hit in enumerate(sorted(hits)[:k])
        ]
    return sort_rows(result)


def generate_topic_text(seed: int, n_words: int) -> str:
    """Generate Zipf-distributed text from two stop words and one of eight topic vocabularies."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", *[f"t{seed % 8}w{n}" for n in range(150)]]
    return " ".join(
        rng.choices(vocabulary, [1 / (n + 1) for n in range(152)], k=n_words)
    )


@pytest.mark.parametrize(
    "bm25, block_size, shard_bytes, k, per_lot",
    [
        (Bm25Params(), 32, 10**6, 10, 99),
        (Bm25Params(12, 75), 2, 9000, 3, 7),
        (Bm25Params(0, 0), 5, 10**6, 1, 99),
    ],
)
def test_top_k_matches_brute_force_across_block_and_shard_sizes(
    spark, out, bm25, block_size, shard_bytes, k, per_lot
):
    texts = [generate_topic_text(n, 1 + n % 90) for n in range(900)] + [
        generate_topic_text(5, 12)
    ] * 40
    rows = with_edge_case_rows(
        [*texts, f"{generate_text('long', 150_000)} the {'x' * 50_000}"]
    )
    items = [(n, generate_topic_text(n, n % 13)) for n in range(40)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    items += [
        (200, "THE"),
        (201, "unknown"),
        (202, generate_topic_text(5, 12)),
        (203, "x" * 50_000),
    ]
    items += [
        (7, "école"),
        items[8],
        (None, generate_text("no id", 9)),
        (None, generate_text("same id", 9)),
    ]

    write_search_index(
        make_documents_df(spark, rows), out, bm25, block_size, shard_bytes
    )
    queries_df = make_df(spark, BENCHMARK_SCHEMA, items).selectExpr(
        "*", "1 AS term", "2 AS lot"
    )
    assert rows_of(search(queries_df, out, k, per_lot), "*") == brute_force_search(
        rows, items, k, bm25
    )


def test_term_in_every_document_has_zero_weight_and_no_hits(spark, out, monkeypatch):
    monkeypatch.setattr("frostbay.workspace.MAX_BROADCAST_BYTES", 0)
    rows = [(n, "same" if n else "same other") for n in range(5000)]
    write_search_index(
        make_df(spark, "doc_id long, text string", rows).coalesce(1), out
    )
    items = [(1, "same"), (2, "same other")]
    assert rows_of(
        search(make_df(spark, BENCHMARK_SCHEMA, items), out), "item_id", "doc_id"
    ) == [(2, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], [(1, "word")]])
def test_empty_corpus_or_query_set_returns_no_hits(spark, out, rows):
    write_search_index(make_documents_df(spark, rows), out)
    items = [] if rows == [(1, "word")] else [(1, "word")]
    assert search(make_df(spark, BENCHMARK_SCHEMA, items), out).collect() == []


def test_blocks_cluster_similar_documents_and_block_max_pruning_skips_most():
    texts = [generate_topic_text(n, 60) for n in range(2000)]
    length_norms = np.full(len(texts), 800)
    posting_lists = build_posting_lists(
        split_terms(pa.array(texts, pa.binary())), length_norms, block_size=16
    )
    vocabulary = posting_lists["term"].to_pylist()

    for rank in (0, 40):
        doc_indices = np.frombuffer(posting_lists["documents"][rank].as_py(), "<u2")
        blocks = np.split(
            doc_indices,
            np.cumsum(np.frombuffer(posting_lists["block_sizes"][rank], "<u2"))[:-1],
        )
        summaries = np.frombuffer(posting_lists["summaries"][rank], "u1").reshape(
            len(blocks), rank + 1
        )
        for block, summary in zip(blocks, summaries):
            counts = [
                [extract_terms(texts[n]).count(term) for term in vocabulary[: rank + 1]]
                for n in block
            ]
            maxima = compute_tf_saturation(np.max(counts, axis=0), 800)
            assert (np.ceil(maxima / 3922) == summary).all()
        assert sum(np.bincount(block % 8).max() for block in blocks) > 0.7 * len(
            doc_indices
        )

    weighted_postings = pa.record_batch(
        posting_lists | {"weight": 2000 * 1000 // posting_lists["n_documents"]}
    )
    searcher = ShardSearcher(weighted_postings, length_norms)
    searcher.best(
        sorted(map(vocabulary.index, [b"the", b"of", b"t3w0", b"t3w9", b"t3w12"])), k=5
    )
    assert searcher.blocks_skipped > 10 * searcher.blocks_opened > 0
    assert searcher.documents_scored < len(texts) / 8


def test_rejects_invalid_parameters(spark, out):
    with pytest.raises(ValueError, match="percent"):
        Bm25Params(b_percent=101)
    with pytest.raises(ValueError, match="ask for a document"):
        search(make_df(spark, BENCHMARK_SCHEMA, []), out, k=0)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_neighbours(spark, sample_dir)
    assert_same_rows(result_df, run_reference_sql(sample_dir, "benchmark_neighbours"))
