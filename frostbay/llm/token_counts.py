"""Exact token counting that distributes very large documents across tasks.

A long text is split into overlapping chunks, which are encoded with offsets in separate tasks.
Tokens near a chunk's edges may be wrong because the surrounding context is missing. Adjacent chunks
are therefore merged at a stable boundary: a token boundary they share, where the tokenizer can
guarantee that neither side affects the other. Only chunks whose overlap has no such boundary are
retried, with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    explode,
    expr,
    lead,
    length,
    lit,
    map_keys,
)

from frostbay.llm.lookups import join_by_text_digest
from frostbay.llm.relations import text_bytes, text_digest, valid_text_bytes
from frostbay.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    sliced_udf,
    slice_by_bytes,
)
from frostbay.llm.tokenizer import Model, make_model_loader
from frostbay.workspace import materialize

_WIDENING_FACTOR = 8
_ENCODED_CHUNK_SCHEMA = (
    "digest binary, origin int, start int, end int, n_tokens long, "
    "head map<long, long>, tail map<long, long>"
)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    chunk_bytes: int = 16_384,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, excluding special tokens.

    Also adds `n_chunks`, the number of chunks whose counts were merged. Chunks grow with their
    overlaps, so a span without a stable boundary ends up as one chunk and is still counted exactly.
    Texts that fit in one chunk are not shuffled, and duplicate long texts are encoded once. A null
    or empty text has no tokens. Document ids are not used.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    load = make_model_loader(tokenizer_file)
    count_udf = sliced_udf(
        documents.sparkSession,
        lambda texts: pa.array(load().encode(texts).lengths),
        "long",
    )
    is_long = length(text_bytes()) > chunk_bytes + overlap_bytes
    should_chunk = is_long & lit(load().has_stable_boundaries)
    unchunked_docs = documents.where(~should_chunk).withColumns(
        {"n_tokens": count_udf(valid_text_bytes()), "n_chunks": lit(1).cast("long")}
    )
    long_docs = documents.where(should_chunk)
    texts = long_docs.select(
        text_digest().alias("digest"), valid_text_bytes().alias("data")
    )
    merged_counts = _count_tokens_in_chunks(texts, load, chunk_bytes, overlap_bytes)
    return unchunked_docs.unionByName(
        join_by_text_digest(long_docs, merged_counts, complete=True)
    )


def _count_tokens_in_chunks(
    texts: DataFrame, load: Callable[[], Model], stride: int, overlap: int
) -> DataFrame:
    """Count tokens per text, retrying each span from `origin` to `end` until its chunks align."""
    pending = texts.selectExpr("*", "0 AS origin", "length(data) AS end")
    results = []
    while True:
        encode = partial(_encode_chunks, load, stride, overlap)
        chunks = map_partitions(
            _split_into_chunks(pending, stride, overlap), encode, _ENCODED_CHUNK_SCHEMA
        )
        results.append(spans := materialize(_merge_chunk_counts(chunks)))
        failed = spans.where("n_chunks = 0").select("digest", "origin", "end")
        if failed.isEmpty():
            totals = [F.sum(name).alias(name) for name in ("n_tokens", "n_chunks")]
            return reduce(DataFrame.unionByName, results).groupBy("digest").agg(*totals)
        pending = texts.join(failed, "digest")
        overlap *= _WIDENING_FACTOR
        stride = max(stride, 2 * overlap)


def _split_into_chunks(spans: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Return one row per distinct chunk. The deduplication shuffle also spreads them over tasks."""
    starts = expr(f"sequence(origin, greatest(end - {overlap} - 1, origin), {stride})")
    return (
        spans.withColumn("start", explode(starts))
        .withColumn("end", expr(f"start + int(least({stride + overlap}, end - start))"))
        .withColumn("data", expr("substring(data, start + 1, end - start)"))
        .distinct()
    )


def _encode_chunks(
    load: Callable[[], Model], stride: int, overlap: int, batches: Batches
) -> Iterator[Columns]:
    """Count each chunk's tokens, in total and before each stable boundary in its two overlaps."""
    model = load()
    for chunks in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
    ):
        trim_offsets, texts = zip(
            *map(_trim_partial_characters, chunks["data"].to_pylist())
        )
        ids, _, ends = model.encode_with_spans(pa.array(texts, pa.binary()))
        heads, tails = [], []
        for start, trim_offset, text, token_ends in zip(
            chunks["start"].to_pylist(), trim_offsets, texts, ends
        ):
            find_boundaries = partial(
                _find_stable_boundaries, model, text, token_ends, start + trim_offset
            )
            heads.append(find_boundaries(start, start + overlap))
            tails.append(find_boundaries(start + stride, start + stride + overlap))
        yield {
            **{name: chunks[name] for name in ("digest", "origin", "start", "end")},
            "n_tokens": ids.lengths,
            "head": heads,
            "tail": tails,
        }


def _trim_partial_characters(chunk: bytes) -> tuple[int, bytes]:
    """Trim partial UTF-8 characters from both ends. Return the start offset and trimmed bytes."""
    text = chunk.decode(errors="ignore").encode()
    return chunk.index(text), text


def _find_stable_boundaries(
    model: Model, text: bytes, token_ends: np.ndarray, offset: int, low: int, high: int
) -> list[tuple[int, int]]:
    """Return (offset, preceding token count) for stable boundaries between two document offsets."""
    in_range = (token_ends > max(low - offset, 0)) & (
        token_ends < min(high - offset, len(text))
    )
    tokens_before = dict(
        zip(token_ends[in_range].tolist(), (np.flatnonzero(in_range) + 1).tolist())
    )
    return [
        (offset + pos, count)
        for pos, count in tokens_before.items()
        if model.is_stable_boundary(
            text[max(pos - 4, 0) : pos].decode(errors="ignore")[-1],
            text[pos : pos + 4].decode(errors="ignore")[0],
        )
    ]


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return one row per span between shared boundaries, with its contribution to the token count.

    At a shared stable boundary, the tokens either chunk has on the other's side are subtracted.
    Adjacent chunks without one contribute no tokens of their own, and their span is retried.
    """
    chunk_window = Window.partitionBy("digest", "origin").orderBy("start")
    shared_boundary = array_min(
        array_intersect(map_keys("tail"), map_keys("following"))
    )
    overlap_tokens = expr(
        "n_tokens - try_element_at(tail, seam) + try_element_at(following, seam)"
    )
    span_id = F.count("surplus").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunks.withColumn("following", lead("head").over(chunk_window))
        .withColumn("seam", shared_boundary)
        .withColumn("surplus", overlap_tokens)
        .withColumn("stretch", span_id)
        .groupBy("digest", "origin", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            expr(
                "if(count(*) = 1, sum(n_tokens), 0) - nvl(sum(surplus), 0) AS n_tokens"
            ),
            expr("if(count(*) = 1, 1, 0) AS n_chunks"),
        )
        .withColumn("origin", col("start"))
    )
