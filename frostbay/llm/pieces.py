"""SentencePiece encoding and decoding for DataFrames, with byte offsets into the source text."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from frostbay.llm.piece_model import load_piece_model
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.relations import valid_text_bytes, with_struct_fields
from frostbay.llm.tasks import sliced_udf


def encode_pieces(
    documents: DataFrame, model_file: str | Path, decode: bool = False
) -> DataFrame:
    """Add piece `ids`, plus `starts` and `ends` giving each piece's half-open byte span in `text`.

    Normalisation applies the model's character map by longest-prefix matching and tracks each
    byte's source offset, so spans stay correct when characters are expanded, merged or dropped.
    If one character produces several pieces, the last gets its span and the others get empty spans.
    If `decode` is set, the same pass also decodes the ids into a `decoded` column.

    Null or empty text produces no pieces. Texts are encoded whole regardless of length, and there
    is no shuffle, so document ids, duplicate rows and other columns do not affect the encoding.
    """
    serialized = Path(model_file).read_bytes()
    field_types = dict.fromkeys(("ids", "starts", "ends"), "array<int>")
    if decode:
        field_types["decoded"] = "string"

    def encode_batch(texts: pa.Array) -> pa.Array:
        model = load_piece_model(serialized)
        ids, starts, ends = model.encode_with_spans(texts)
        columns = [ids.to_lists(), starts.to_lists(), ends.to_lists()]
        if decode:
            columns.append(model.decode(ids))
        return pa.StructArray.from_arrays(columns, list(field_types))

    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in field_types.items()
    )
    encode_udf = sliced_udf(documents.sparkSession, encode_batch, return_schema)
    return with_struct_fields(documents, encode_udf(valid_text_bytes()))


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode `ids` into a `decoded` column, treating null arrays as empty and skipping null ids."""
    serialized = Path(model_file).read_bytes()

    def decode_batch(ids: pa.Array) -> pa.Array:
        return load_piece_model(serialized).decode(RaggedArray.of_lists(ids))

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    return encoded.withColumn(
        "decoded", sliced_udf(encoded.sparkSession, decode_batch, "string")(ids)
    )
