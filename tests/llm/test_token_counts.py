"""Test chunked token counts against tokenizing each full text in a single call."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from frostbay.llm import queries
from frostbay.llm.tables import tokenizer_file
from frostbay.llm.token_counts import count_tokens
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    sample_rows,
    with_edge_case_rows,
)

PIECE_MODEL_PATH = tokenizer_file(queries.PIECE_MODEL_FILE)


def make_token_counter(name: str) -> Callable[[str | None], int]:
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [queries.PIECE_MODEL_FILE, queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def test_counts_with_small_chunks_match_full_text_counts(spark, name):
    edge_case_text = "".join(filter(None, EDGE_CASE_TEXTS))
    adversarial_texts = [
        "a" * 1501,
        " " * 1203,
        "汉字没有空格" * 90,
        "😀𓀀" * 150,
        edge_case_text * 9,
        "the<|endoftext|> " * 70,
    ]
    rows = with_edge_case_rows(
        [
            generate_text(1, 900),
            generate_text(2, 50) + "=" * 700 + generate_text(3, 50),
            *adversarial_texts,
        ]
    )
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_file(name), 101, 23
    )
    reference_count = make_token_counter(name)
    assert rows_of(counts_df, "doc_id", "n_tokens", "data") == sort_rows(
        (doc_id, reference_count(text), "extra") for doc_id, text in rows
    )


def test_overlap_widens_only_at_misaligned_chunk_boundary(spark):
    aligned_text = generate_text(1, 2000).encode()[:12_000].decode(errors="ignore")
    misaligned_text = aligned_text[:5000] + "=" * 150 + aligned_text[5150:]
    counts_df = count_tokens(
        make_documents_df(spark, [(1, aligned_text), (2, misaligned_text)]),
        PIECE_MODEL_PATH,
        100,
        40,
    )
    reference_count = make_token_counter(queries.PIECE_MODEL_FILE)
    assert rows_of(counts_df, "doc_id", "n_tokens", "n_chunks") == [
        (1, reference_count(aligned_text), 120),
        (2, reference_count(misaligned_text), 119),
    ]


def test_large_document_is_split_into_many_chunks(spark):
    text = generate_text("huge", 400_000)
    [(n_tokens, n_chunks)] = rows_of(
        count_tokens(make_documents_df(spark, [(1, text)]), PIECE_MODEL_PATH),
        "n_tokens",
        "n_chunks",
    )
    assert n_tokens == make_token_counter(queries.PIECE_MODEL_FILE)(text)
    assert n_chunks > 200


def test_long_unsplittable_run_does_not_affect_other_chunks(spark):
    text = generate_text(1, 60_000) + " " * 100_000 + generate_text(2, 60_000)
    [row] = count_tokens(
        make_documents_df(spark, [(1, text)]), PIECE_MODEL_PATH
    ).collect()
    assert row.n_tokens == make_token_counter(queries.PIECE_MODEL_FILE)(text)
    assert row.n_chunks >= (len(text.encode()) - 100_000) // 16_384 - 1


def test_empty_input_returns_no_rows_and_invalid_arguments_raise(spark):
    assert count_tokens(make_documents_df(spark, []), PIECE_MODEL_PATH).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(make_documents_df(spark, []), PIECE_MODEL_PATH, overlap_bytes=0)
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")


def test_sample_corpus_counts_match_reference_tokenizer(spark, sample_dir):
    reference_count = make_token_counter(queries.PIECE_MODEL_FILE)
    counts_df = queries.document_token_counts(spark, sample_dir)
    assert rows_of(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == sort_rows(
        (doc_id, len(text.encode()), n_tokens := reference_count(text), n_tokens > 4096)
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    )
