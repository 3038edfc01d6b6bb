"""Detect documents that contain benchmark items.

An item is far smaller than the document containing it, so Jaccard similarity is uninformative.
The metric is containment: the fraction of the item's shingles found in the document. Items are
therefore partitioned by size, and each partition gets its own MinHash parameters:

- Its sketches keep an item's smallest hashes, more than a document can miss from the largest item
  while still meeting the threshold. A containing document thus always matches enough of them.
- Its ceiling is the largest hash in those sketches. A document's sketch for the partition is all
  its hashes up to the ceiling, so it grows with the document and length does not reduce recall.

An item shorter than a shingle is treated as one shingle of its own width, in a separate partition.
Candidates are then verified against the actual shingle text.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
)

from frostbay.llm.lookups import sieved_join, join_by_text_digest
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.relations import bind_once, text_digest, text_or_empty
from frostbay.llm.shingles import (
    SHINGLE_WORDS,
    threshold_to_fraction,
    meets_threshold,
    build_shingle_sets,
    hash_words,
)
from frostbay.llm.tasks import sliced_udf, use_small_arrow_batches
from frostbay.llm.text_statistics import build_ngrams, extract_terms
from frostbay.workspace import broadcast_if_small, materialize

MAX_SIEVE_HASHES = 2_000_000

_ITEMS_PER_CHECK = 256
_PARTITION_COLUMNS = ("width", "partition")

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
)


class ShinglePrefilter(NamedTuple):
    """A size partition's shingle width, maximum hash and, for a small index, sorted hashes."""

    width: int
    ceiling: int
    known: np.ndarray | None


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add `contaminated`: whether `text` contains at least `threshold` of any item's shingles.

    `n_items` counts the matching items. `item_id` and `containment` describe the best match, with
    ties broken by lowest id; they are null and 0 for a clean document. Case and punctuation are
    ignored, and in scripts without spaces each character is a word. An item of fewer than `width`
    words must match in full. Null texts and texts without words never match. Duplicate benchmark
    rows count once.
    """
    matches = _find_contaminated_texts(documents, benchmark, threshold, width)
    return join_by_text_digest(documents, matches).withColumns(
        {
            "contaminated": isnotnull("n_items"),
            "n_items": coalesce("n_items", lit(0)),
            "containment": coalesce("containment", lit(0.0)),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the others unchanged."""
    matches = _find_contaminated_texts(documents, benchmark, threshold, width)
    keyed_df = documents.select(
        text_digest().alias("digest"), struct("*").alias("document")
    )
    joined_df = sieved_join(keyed_df, matches, ["digest"], "left")
    return joined_df.where("n_items IS NULL").select("document.*")


def _find_contaminated_texts(
    documents: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return one row per distinct text that contains a benchmark item."""
    items = materialize(_sketch_benchmark_items(benchmark, threshold, width))
    index = items.select(
        *_PARTITION_COLUMNS, "item", "needed", explode("sketch").alias("hash")
    )
    with use_small_arrow_batches(documents.sparkSession):
        candidate_texts = materialize(
            _find_candidate_texts(documents, _build_prefilters(index), width)
        )
    candidate_pairs = (
        candidate_texts.select("digest", explode("sketch").alias("hash"))
        .join(broadcast_if_small(index, row_bytes=48), "hash")
        .groupBy("digest", "item", "needed")
        .count()
        .where("count >= needed")
    )
    overlaps = _compute_containment(candidate_pairs, candidate_texts, items)
    sort_key = struct(-col("containment"), isnull("item_id"), "item_id")
    matches = (
        overlaps.where(meets_threshold(col("common"), col("size"), threshold))
        .withColumn("containment", col("common") / col("size"))
        .groupBy("digest")
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            F.min(sort_key)["item_id"].alias("item_id"),
        )
    )
    return materialize(matches)


def _words() -> Column:
    return extract_terms(
        regexp_replace(text_or_empty(), _UNSPACED_SCRIPT_PATTERN, " $0 ")
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compute each item's `phrases`, size `partition`, `sketch` and the sketch matches `needed`."""
    fraction = threshold_to_fraction(threshold)

    def max_missing_shingles(size_sql: str) -> Column:
        return expr(
            f"bigint({size_sql}) * {(1 - fraction).numerator} DIV {(1 - fraction).denominator}"
        )

    shingle_udf = sliced_udf(
        benchmark.sparkSession,
        lambda words: build_shingle_sets(words, width).to_lists(),
        "array<long>",
    )
    terms = col("terms")
    return (
        benchmark.select("item_id", _words().alias("terms"))
        .where(size(terms) > 0)
        .distinct()
        .withColumn("width", least(size(terms), lit(width)))
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            "width",
            array_distinct(build_ngrams(terms, col("width"))).alias("phrases"),
            shingle_udf(hash_words(terms)).alias("hashes"),
        )
        .withColumn("partition", length(F.bin(size("hashes"))))
        .withColumn(
            "sketch",
            F.slice(
                "hashes", 1, max_missing_shingles("pow(2, partition)").cast("int") + 2
            ),
        )
        .withColumn("needed", size("sketch") - max_missing_shingles("size(hashes)"))
        .drop("hashes")
    )


def _build_prefilters(index: DataFrame) -> list[ShinglePrefilter]:
    """Build one prefilter per size partition, including its hashes if the index is small enough.

    With the hashes, tasks emit only exact hash matches. Otherwise the join drops false positives.
    """
    hash_set = collect_set("hash") if index.count() <= MAX_SIEVE_HASHES else lit(None)
    sorted_hashes = sort_array(hash_set.cast("array<long>"))
    rows = (
        index.groupBy(*_PARTITION_COLUMNS)
        .agg(F.max("hash"), sorted_hashes)
        .drop("partition")
        .collect()
    )
    return [
        ShinglePrefilter(width, max_hash, hashes and np.array(hashes))
        for width, max_hash, hashes in rows
    ]


def _find_candidate_texts(
    documents: DataFrame, sieves: list[ShinglePrefilter], width: int
) -> DataFrame:
    """Return the distinct texts that pass a prefilter, with the passing hashes as `sketch`."""
    prefilter_udf = sliced_udf(
        documents.sparkSession,
        partial(_prefilter_shingles, sieves, width),
        "array<long>",
    )
    # Mark as nondeterministic so Spark does not run the UDF for both the filter and the projection.
    sketch = prefilter_udf.asNondeterministic()(hash_words(_words()))
    return (
        documents.select("text", sketch.alias("sketch"))
        .where(size("sketch") > 0)
        .withColumn("digest", text_digest())
        .dropDuplicates(["digest"])
    )


def _prefilter_shingles(
    sieves: list[ShinglePrefilter], full_width: int, hashed_words: pa.Array
) -> pa.Array:
    hash_chunks = [np.zeros(0, np.int64)]
    row_index_chunks = [np.zeros(0, np.int64)]
    for width in {prefilter.width for prefilter in sieves}:
        shingle_sets = build_shingle_sets(hashed_words, width, full_width)
        filtered = shingle_sets.where(
            _passes_prefilters(
                shingle_sets.values, [p for p in sieves if p.width == width]
            )
        )
        hash_chunks.append(filtered.values)
        row_index_chunks.append(filtered.owners)
    row_indices = np.concatenate(row_index_chunks)
    hashes_by_row = np.concatenate(hash_chunks)[np.argsort(row_indices, kind="stable")]
    return RaggedArray.of_lengths(
        hashes_by_row, np.bincount(row_indices, minlength=len(hashed_words))
    ).to_lists()


def _passes_prefilters(
    shingles: np.ndarray, sieves: list[ShinglePrefilter]
) -> np.ndarray:
    mask = np.zeros(len(shingles), bool)
    for _, max_hash, known_hashes in sieves:
        indices = np.flatnonzero(shingles <= max_hash)
        if known_hashes is not None:
            hashes = shingles[indices]
            indices = indices[
                known_hashes[np.searchsorted(known_hashes, hashes)] == hashes
            ]
        mask[indices] = True
    return mask


def _compute_containment(
    candidate_pairs: DataFrame, candidate_texts: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute each candidate pair's exact overlap, shingling a text once per batch of items."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("item"))
    item_batches = (
        candidate_pairs.join(
            items.select("item", "item_id", "width", "phrases"), "item"
        )
        .withColumn("lot", ceil(row_number / _ITEMS_PER_CHECK))
        .groupBy("digest", "lot")
        .agg(collect_list(struct("item_id", "width", "phrases")).alias("items"))
    )

    def compute_overlaps(matched_ngrams: Column) -> Column:
        return transform(
            "items",
            lambda item: struct(
                item["item_id"].alias("item_id"),
                size(array_intersect(item["phrases"], matched_ngrams))
                .cast("long")
                .alias("common"),
                size(item["phrases"]).cast("long").alias("size"),
            ),
        )

    def build_text_ngrams(words: Column) -> Column:
        widths = array_distinct("items.width")
        return flatten(transform(widths, lambda width: build_ngrams(words, width)))

    matched_ngrams = array_intersect(
        bind_once(_words(), build_text_ngrams), flatten("items.phrases")
    )
    return item_batches.join(candidate_texts, "digest").select(
        "digest", inline(bind_once(matched_ngrams, compute_overlaps))
    )
