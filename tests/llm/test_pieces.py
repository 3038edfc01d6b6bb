"""Tests for tokenization with byte offsets against the SentencePiece library."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from frostbay.llm import queries
from frostbay.llm.piece_model import PieceModel
from frostbay.llm.pieces import decode_pieces, encode_pieces
from frostbay.llm.tables import tokenizer_file
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    sort_rows,
    generate_text,
    sample_rows,
    with_edge_case_rows,
)

MODEL = tokenizer_file(queries.PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL))
FRAGMENTS = sorted(
    {*"".join(filter(None, EDGE_CASE_TEXTS)), " the", "  ", "\x01", "​", "ｶﾞ", "Ａb"}
)


def build_model_variant(name: str) -> bytes:
    """Build a serialized model with a precompiled character map by appending override fields."""
    if name == "plain":
        return MODEL.read_bytes()
    rule, *options = name.split()
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix="bare" not in options,
        remove_extra_whitespaces="squeezing" in options,
        escape_whitespaces=True,
    )
    symbol = (
        b"\x0a\x08\x0a\x04" + "Ａb".encode() + b"\x18\x04"
        if "symbol" in options
        else b""
    )
    return MODEL.read_bytes() + symbol + normalizer.serialized_model_proto()


@pytest.fixture(
    scope="module",
    params=[
        "plain",
        "nfkc",
        "nmt_nfkc squeezing",
        "nmt_nfkc_cf bare squeezing",
        "nmt_nfkc symbol",
    ],
)
def models(request: pytest.FixtureRequest) -> tuple[PieceModel, SentencePieceProcessor]:
    serialized = build_model_variant(request.param)
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_ids_and_spans_match_sentencepiece_across_normalizers(models, texts):
    model, reference_tokenizer = models
    encoded = model.encode_with_spans(pa.array([text.encode() for text in texts]))
    for text, ids, starts, ends in zip(texts, *encoded):
        expected = reference_tokenizer.encode_as_offset_mapping(text.encode())
        assert ids.tolist() == expected["ids"]
        assert list(zip(starts.tolist(), ends.tolist())) == expected["offsets"]


def test_spans_map_normalized_characters_to_source_text():
    source = "  ｔｈｅ   ﬁrst".encode()
    ids, starts, ends = PieceModel(
        build_model_variant("nmt_nfkc squeezing")
    ).encode_with_spans(pa.array([source]))
    assert REFERENCE_TOKENIZER.id_to_piece(ids.values.tolist()) == ["▁the", "▁first"]
    spans = [
        source[start:end].decode() for start, end in zip(starts.values, ends.values)
    ]
    assert spans == ["ｔｈｅ", "   ﬁrst"]


def test_edge_case_and_long_rows_encode_fully_and_decode_like_sentencepiece(spark):
    rows = with_edge_case_rows([generate_text(1, 40), generate_text("long", 400_000)])
    encoded_df = encode_pieces(make_documents_df(spark, rows), MODEL)
    assert rows_of(
        decode_pieces(encoded_df, MODEL), "doc_id", "ids", "decoded", "digest"
    ) == sort_rows(
        (
            doc_id,
            ids := REFERENCE_TOKENIZER.encode(text or ""),
            REFERENCE_TOKENIZER.decode(ids) or "",
            "extra",
        )
        for doc_id, text in rows
    )
    for n_bytes, starts, ends in rows_of(
        encoded_df, "octet_length(nvl(text, ''))", "starts", "ends"
    ):
        assert [*starts, n_bytes] == [0, *ends]


def test_handles_null_ids_and_empty_input(spark):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        [(1, None), (2, [None, *REFERENCE_TOKENIZER.encode("ok")])],
    )
    assert rows_of(decode_pieces(ids_df, MODEL), "n", "decoded") == [(1, ""), (2, "ok")]
    assert (
        encode_pieces(make_documents_df(spark, []), MODEL).select(size("ids")).collect()
        == []
    )


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir):
    def compute_digests(text: str) -> tuple:
        ids = REFERENCE_TOKENIZER.encode(text)
        serialized_ids = ",".join(map(str, ids)).encode()
        decoded = REFERENCE_TOKENIZER.decode(ids).encode()
        return (
            len(ids),
            sha256(serialized_ids).hexdigest(),
            sha256(decoded).hexdigest(),
            len(text.encode()),
        )

    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = sort_rows((doc_id, *compute_digests(text)) for doc_id, text in rows)
    assert rows_of(queries.piece_round_trip(spark, sample_dir), "*") == expected
