"""Test round-tripping token IDs through ORC files."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from frostbay.llm import queries
from frostbay.llm.tables import tokenizer_file
from frostbay.llm.token_store import StripeLayout, read_tokens, write_tokens
from frostbay.llm.word_cache import WordCache
from tests.comparing import rows_of
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    sample_rows,
    with_edge_case_rows,
)

WORD_TOKENIZER_PATH = tokenizer_file(queries.WORD_TOKENIZER_FILE)


def reference_token_ids(
    tokenizer_path: Path, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_id_order_with_contiguous_offsets(
    spark, out, name
):
    rows = with_edge_case_rows(
        [*[generate_text(n, 30) for n in range(300)], generate_text("long", 150_000)]
    )
    write_tokens(make_documents_df(spark, rows), out, tokenizer_file(name), end_id=2)
    stored_rows = rows_of(read_tokens(spark, out), "start", "n_tokens", "doc_id", "ids")
    offsets, token_counts, doc_ids, token_ids = zip(*stored_rows)
    expected = reference_token_ids(tokenizer_file(name), [text for _, text in rows])
    assert sort_rows(zip(doc_ids, token_ids)) == sort_rows(
        zip([row[0] for row in rows], expected)
    )
    assert list(doc_ids) == sorted(doc_ids[:-1]) + [None]
    assert token_counts == tuple(map(len, token_ids))
    assert offsets == tuple(accumulate(token_counts[:-1], initial=0))


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, out):
    write_tokens(make_documents_df(spark, []), out, WORD_TOKENIZER_PATH, end_id=2)
    assert read_tokens(spark, out).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(
            make_documents_df(spark, [(1, "a")]), out, WORD_TOKENIZER_PATH, end_id=2
        )


def test_row_indexes_and_bloom_filters_skip_most_rows(spark, out):
    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = (
            spark.read.orc(f"{out}/tokens").where(f"doc_id = {doc_id}").select("doc_id")
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    corpus_df = spark.range(0, 200_000, 2).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    write_tokens(
        corpus_df,
        out,
        WORD_TOKENIZER_PATH,
        2,
        StripeLayout(20_000, bloom_false_positives=1e-4),
    )

    files = [orc.ORCFile(file) for file in Path(out, "tokens").glob("*.orc")]
    assert sum(file.nstripes for file in files) > 2 * len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    assert 0 < count_scanned_rows(4444) <= 1000
    assert count_scanned_rows(4445) == 0
    filtered_df = read_tokens(spark, out, doc_ids=[4444, 4445])
    assert rows_of(filtered_df, "ids") == [
        tuple(reference_token_ids(WORD_TOKENIZER_PATH, ["4444"]))
    ]
    assert "In(doc_id, [4444,4445])" in get_physical_plan(filtered_df)


def test_word_cache_returns_correct_ids_after_eviction():
    def encode_as_bytes(words: pa.Array) -> pa.Array:
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, limit=2000)
    for seed in range(5):
        words = generate_text(seed, 300).encode().split()
        first, second = cache.encode(pa.array(words), np.array([0, 100, 300]))
        assert bytes(first.tolist()) == b"".join(words[:100])
        assert bytes(second.tolist()) == b"".join(words[100:])


def test_sample_corpus_checksums_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_ids = reference_token_ids(WORD_TOKENIZER_PATH, texts)
    token_counts = list(map(len, token_ids))
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    expected = list(
        zip(doc_ids, accumulate(token_counts, initial=0), token_counts, checksums)
    )
    assert rows_of(queries.stored_token_ids(spark, sample_dir), "*") == expected
