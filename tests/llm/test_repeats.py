"""Test repeated substring detection against a brute-force count of sliding byte windows."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import pyarrow as pa
import pytest

from frostbay.llm import queries
from frostbay.llm.anchors import ANCHORS_SCHEMA, SamplingConfig
from frostbay.llm.repeats import RepeatIndex, find_repeats, remove_repeats
from frostbay.llm.scratch import scratch_folder
from frostbay.llm.suffix_index import SuffixIndex
from frostbay.sources.files import Location
from frostbay.workspace import shared_folder
from tests.comparing import rows_of
from tests.failures import stopped_at
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    sample_rows,
    with_edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "spans.start", "spans.end", "kept")


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                keep_mask[i : i + length] = bytes(length)
        spans = list(re.finditer(b"\0+", keep_mask))
        starts = [span.start() for span in spans]
        ends = [span.end() for span in spans]
        result.append((doc_id, starts, ends, bytes(compress(text, keep_mask))))
    return sort_rows(result)


def test_find_repeats_matches_brute_force_on_edge_cases(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=1000))
    long_text = generate_text("long", 60_000)
    passage = generate_text("passage", 55)
    texts = [
        generate_text("repeated row", 60),
        f"<{letters[:199]}>",
        f"[{letters[:199]}]",
    ]
    texts += [
        f"<{letters[200:400]}>",
        letters[200:400],
        letters[500:650],
        letters[650:800],
    ]
    texts += [letters[500:800], "a" * 200, "b" * 201, "x" + "la " * 3000 + "y"]
    texts += ["\0" * 150 + "z" * 90]
    texts += [
        long_text,
        replace_words(long_text, 1, 300),
        f"{generate_text(1, 40)} | {generate_text(2, 40)} - {generate_text(1, 40)}",
    ]
    texts += [
        f"{generate_text(n, n % 30)} {passage} {generate_text(-n, n % 23)}"
        for n in range(3, 300)
    ]
    rows = with_edge_case_rows(texts)
    repeats_df = find_repeats(make_documents_df(spark, rows))
    assert rows_of(repeats_df, *RESULT_COLUMNS, "data") == [
        (*row, "extra") for row in brute_force_repeats(rows, 200)
    ]


@pytest.mark.parametrize(
    "sampling, n_batches, segment_bytes",
    [(SamplingConfig(18, 8), 3, 50), (SamplingConfig(21, 21), 1, 999)],
)
def test_find_repeats_matches_brute_force_on_binary_alphabet_across_configs(
    spark, monkeypatch, sampling, n_batches, segment_bytes
):
    monkeypatch.setattr("frostbay.workspace.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(n_batches)

    def generate_fragment() -> str:
        return "".join(rng.choices("a\0", k=rng.randint(1, 9))) * rng.choice(
            [1, 1, 1, 6]
        )

    rows = [
        (n, "".join(generate_fragment() for _ in range(n % 25))) for n in range(100)
    ]
    repeats_df = find_repeats(
        make_documents_df(spark, rows), sampling, n_batches, segment_bytes
    )
    assert rows_of(repeats_df, *RESULT_COLUMNS) == brute_force_repeats(
        rows, sampling.length
    )


def test_remove_repeats_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=300))
    # The characters next to the passage share one of their two UTF-8 bytes across documents.
    rows = [
        (1, f"one é{passage}é two"),
        (2, f"three ©{passage}è four"),
        (3, f"\n{passage}\n"),
    ]
    rows += [(4, None), (5, ""), (6, generate_text(6, 90))]
    corpus_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(corpus_df, n_batches=2)
    assert deduplicated_df.columns == corpus_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (1, "one  two"),
        (2, "three  four"),
        *rows[3:],
    ]


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(spark):
    assert find_repeats(make_documents_df(spark, []), n_batches=2).collect() == []
    assert Location.of(spark, shared_folder(spark)).find("frostbay-scratch-*") == []


def test_suffix_index_merges_equal_size_levels_and_matches_across_levels(spark):
    def make_batch(batch_id: int) -> list[tuple]:
        texts = [f"{n:03} of batch {batch_id}" for n in range(40)]
        texts += ["020 is shared!"] * (batch_id in (0, 4))
        return [
            (100 * batch_id + n, text.encode(), [(0, 0, 14)])
            for n, text in enumerate(texts)
        ]

    with scratch_folder(spark) as scratch:
        index = SuffixIndex(scratch, depth=14, n_buckets=3)
        level_sizes = []
        match_paths = []
        for batch_id in range(5):
            segments_df = make_df(
                spark,
                f"segment long, data binary, {ANCHORS_SCHEMA}",
                make_batch(batch_id),
            )
            match_paths.append(index.add(segments_df))
            level_sizes.append([level.n_batches for level in index.levels])
        assert rows_of(spark.read.parquet(*match_paths), "segment") == [(40,), (440,)]
        assert "Exchange" not in get_physical_plan(
            index._merge_scan(*index.levels, "full")
        )
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]


def test_incremental_index_updates_match_full_recompute(spark, out):
    sampling = SamplingConfig(30, 8)
    passage = generate_text("passage", 9)
    duplicate_text = generate_text("copied", 20)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {replace_words(passage, n, n % 3)} {generate_text(-n, 5)}",
        )
        for n in range(30)
    ]
    batches = [
        rows[:20] + [(40, duplicate_text), (41, generate_text(41, 9))],
        [],
        rows[20:] + [(42, duplicate_text)],
    ]
    batches[-1].append((43, f"{generate_text(41, 7)}!"))

    RepeatIndex(spark, out, sampling, n_buckets=2).add(
        make_documents_df(spark, batches[0])
    )
    with stopped_at(
        Location, "move_to", lambda source, _: source.name == "contents.json"
    ):
        RepeatIndex(spark, out, sampling).add(make_documents_df(spark, batches[2]))
    for batch in batches[1:]:
        RepeatIndex(spark, out, sampling).add(make_documents_df(spark, batch))
    repeats_df = RepeatIndex(spark, out, sampling).find(
        make_documents_df(spark, sum(batches, []))
    )
    assert rows_of(repeats_df, *RESULT_COLUMNS) == brute_force_repeats(
        sum(batches, []), sampling.length
    )
    with pytest.raises(ValueError, match="was built with"):
        RepeatIndex(spark, out).spans()


def test_periodic_text_gets_few_anchors():
    annotations = (
        SamplingConfig().mark(pa.array([b"a" * 20_000, b"la di " * 3000])).to_pylist()
    )
    assert [row["echoes"][0]["end"] for row in annotations] == [20_000, 18_000]
    assert max(len(row["anchors"]) for row in annotations) <= 2


def test_sample_corpus_repeats_match_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert rows_of(queries.repeated_passages(spark, sample_dir), "*") == [
        (
            doc_id,
            len(retained) + (n_removed := sum(ends) - sum(starts)),
            n_removed,
            len(ends),
            sha256(retained).hexdigest(),
        )
        for doc_id, starts, ends, retained in brute_force_repeats(rows, 200)
    ]
