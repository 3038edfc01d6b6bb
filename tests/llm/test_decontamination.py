"""Tests for benchmark contamination detection against a brute-force containment search."""

from __future__ import annotations

import pytest
import regex

from frostbay.llm import decontamination, queries
from frostbay.llm.decontamination import drop_contaminated, find_contamination
from frostbay.llm.tables import SCHEMAS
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

RESULT_COLUMNS = ("doc_id", "contaminated", "n_items", "containment", "item_id")
# Synthetic items of varying length, followed by short, duplicate, null-ID and unsegmented ones.
BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size))
    for n, size in enumerate([14, 5, 6, 20, 37, 70, 300, 2000])
]
BENCHMARK_ITEMS += [
    (20, "one"),
    (21, None),
    (22, ""),
    BENCHMARK_ITEMS[3],
    (23, BENCHMARK_ITEMS[4][1]),
    (None, generate_text("?", 30)),
]
BENCHMARK_ITEMS += [
    (30, generate_text("short", 4)),
    (31, generate_text("pair", 2)),
    (32, "下列哪一种水果最适合放在冷库里保存？"),
]


def extract_terms(text: str | None) -> list[str]:
    segmented = regex.sub(r"(?=\p{L})\p{Han}", r" \g<0> ", text or "")
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", segmented.lower())


def shingles(terms: list[str], width: int) -> set[tuple]:
    return set(zip(*[terms[offset:] for offset in range(width)]))


def brute_force_contamination(rows: list[tuple]) -> list[tuple]:
    tokenized_items = [
        (item_id, extract_terms(text))
        for item_id, text in {*BENCHMARK_ITEMS}
        if extract_terms(text)
    ]
    items = [
        (n, width := min(len(terms), 5), shingles(terms, width))
        for n, terms in tokenized_items
    ]
    result = []
    for doc_id, text in rows:
        terms = extract_terms(text)
        doc_shingles = {width: shingles(terms, width) for width in range(1, 6)}
        overlaps = [
            (len(item_shingles & doc_shingles[width]), len(item_shingles), n)
            for n, width, item_shingles in items
        ]
        matches = [
            (overlap / size, n)
            for overlap, size, n in overlaps
            if 5 * overlap >= 4 * size
        ]
        best_match = min(
            matches,
            key=lambda match: (-match[0], match[1] is None, match[1]),
            default=(0.0, None),
        )
        result.append((doc_id, bool(matches), len(matches), *best_match))
    return sort_rows(result)


def make_contaminated_corpus() -> list[tuple]:
    passages = [text for _, text in BENCHMARK_ITEMS if text]
    passages += [" ".join(BENCHMARK_ITEMS[0][1].split()[:n]) for n in (11, 12)]
    passages += [
        BENCHMARK_ITEMS[3][1].upper().replace(" ", ",\n"),
        f"{BENCHMARK_ITEMS[1][1]}. {BENCHMARK_ITEMS[2][1]}",
    ]
    passages += [replace_words(BENCHMARK_ITEMS[6][1], n, 10 + n % 8) for n in range(60)]
    passages += [replace_words(BENCHMARK_ITEMS[5][1], n, 1 + n % 4) for n in range(60)]
    texts = [
        f"{generate_text(n, n * 7)} ({passage}) {generate_text(-n, 30)}"
        for n, passage in enumerate(passages)
    ]
    return with_edge_case_rows(
        [
            *texts,
            f"{generate_text('long', 200_000)} {BENCHMARK_ITEMS[1][1]}",
            BENCHMARK_ITEMS[2][1],
        ]
    )


@pytest.mark.parametrize("fits_a_broadcast", [True, False])
def test_find_contamination_matches_brute_force(spark, monkeypatch, fits_a_broadcast):
    if not fits_a_broadcast:
        monkeypatch.setattr(decontamination, "MAX_SIEVE_HASHES", 0)
        monkeypatch.setattr("frostbay.workspace.MAX_BROADCAST_BYTES", 0)
    rows = make_contaminated_corpus()
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS),
    )
    expected = brute_force_contamination(rows)
    assert rows_of(result_df, *RESULT_COLUMNS, "digest") == [
        (*row, "extra") for row in expected
    ]
    assert 0.8 in [row[3] for row in expected]


def test_detects_short_and_unsegmented_items_but_not_their_fragments(spark):
    (_, short_text), (_, unsegmented_text) = BENCHMARK_ITEMS[-3], BENCHMARK_ITEMS[-1]
    rows = [(1, short_text), (2, short_text.rpartition(" ")[0])]
    rows += [(3, f"请问{unsegmented_text[:-1]}呢"), (4, unsegmented_text[:9])]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS),
    )
    assert rows_of(result_df, "doc_id", "item_id") == [
        (1, 30),
        (2, None),
        (3, 32),
        (4, None),
    ]


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    rows = make_contaminated_corpus()
    corpus_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(
        corpus_df, make_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    )
    assert clean_df.columns == corpus_df.columns
    assert rows_of(clean_df, "doc_id", "item_id") == [
        (row[0], "extra") for row in brute_force_contamination(rows) if not row[1]
    ]


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    empty_benchmark_df, benchmark_df = (
        make_df(spark, SCHEMAS["benchmark"], rows) for rows in ([], BENCHMARK_ITEMS)
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[0][1])]), empty_benchmark_df
    )
    assert rows_of(result_df, *RESULT_COLUMNS) == [(1, False, 0, 0.0, None)]
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(
        result_df, run_reference_sql(sample_dir, "benchmark_contamination")
    )
