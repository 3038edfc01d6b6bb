"""Extend suffix matches to find exactly the windows that occur more than once.

Two windows that start `n` bytes before their anchors are equal if their suffixes share the first
`length - n` bytes and the preceding `n` bytes also match. Suffixes are sorted to that full depth,
so a task checks both conditions with two longest common prefix (LCP) arrays. Only runs of matching
suffixes that may cross a batch boundary have their distinct windows shuffled, as fingerprints.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, inline

from frostbay.llm.anchors import SamplingConfig
from frostbay.llm.lookups import sieved_join
from frostbay.llm.ragged import RaggedArray, label_runs
from frostbay.llm.relations import sort_across_partitions, get_shuffle_partitions
from frostbay.llm.scratch import ScratchSpace
from frostbay.llm.tasks import Columns, map_batches, map_groups

_SPANS_SCHEMA = "spans array<struct<segment: long, start: int, end: int>>"
# Bucket -1 holds confirmed repeats. Other buckets hold candidate windows and their fingerprints.
_COMPARISON_SCHEMA = f"bucket int, {_SPANS_SCHEMA}, fingerprints binary"
_REPEATED_BUCKET = -1
_FINGERPRINT_DTYPE = np.dtype("S16")
_WINDOWS_PER_BUCKET = 1 << 20


def find_repeated_windows(
    segments: DataFrame,
    matches: DataFrame,
    sampling: SamplingConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return spans (`segment`, `start`, `end`) covering all repeated windows of matched anchors."""
    max_windows = matches.count() * (sampling.length - sampling.depth + 1)
    n_buckets = max(
        get_shuffle_partitions(segments), max_windows // _WINDOWS_PER_BUCKET
    )

    contexts = sort_across_partitions(
        _extract_anchor_contexts(segments, matches), "suffix", "segment", "position"
    )
    compare = partial(_compare_contexts, sampling, n_buckets)
    results = scratch.store(map_batches(contexts, compare, _COMPARISON_SCHEMA)).rows
    is_confirmed = col("bucket") == _REPEATED_BUCKET
    cross_batch = map_groups(
        results.where(~is_confirmed),
        ["bucket"],
        _find_duplicate_fingerprints,
        _SPANS_SCHEMA,
    )
    return (
        results.where(is_confirmed)
        .select("spans")
        .union(cross_batch)
        .select(inline("spans"))
    )


def _extract_anchor_contexts(segments: DataFrame, matches: DataFrame) -> DataFrame:
    """Extract each matched anchor's window bytes, split at the anchor into `lead` and `suffix`."""
    by_segment = matches.groupBy("segment").agg(
        collect_set("position").alias("matches")
    )
    matched = F.filter(
        "anchors", lambda anchor: array_contains("matches", anchor["position"])
    )
    return (
        sieved_join(segments, by_segment, ["segment"])
        .select("segment", "data", inline(matched))
        .selectExpr(
            "substring(data, position + 1, end - position) AS suffix",
            "substring(data, start + 1, position - start) AS lead",
            "segment",
            "position",
        )
    )


def _compare_contexts(
    sampling: SamplingConfig, n_buckets: int, contexts: pa.RecordBatch
) -> Columns:
    length = sampling.length
    is_repeated, is_boundary = _classify_windows(
        contexts["lead"], contexts["suffix"], sampling
    )
    segment = contexts["segment"].to_numpy()
    position = contexts["position"].to_numpy()

    # All windows of an anchor overlap, so the repeated ones merge into a single span.
    rows = np.flatnonzero(is_repeated.any(axis=1))
    min_lookback = is_repeated[rows].argmax(axis=1)
    max_lookback = is_repeated.shape[1] - 1 - is_repeated[rows, ::-1].argmax(axis=1)
    confirmed = _build_span_array(
        segment[rows],
        position[rows] - max_lookback,
        position[rows] - min_lookback + length,
    )

    rows, lookbacks = np.nonzero(is_boundary)
    fingerprints = _fingerprint_windows(contexts, rows, lookbacks, length)
    buckets = fingerprints.view(np.uint32)[::4] % n_buckets
    order = np.argsort(buckets)
    starts = (position[rows] - lookbacks)[order]
    unique_buckets, counts = np.unique(buckets, return_counts=True)
    spans = pa.concat_arrays(
        [confirmed, _build_span_array(segment[rows][order], starts, starts + length)]
    )
    offsets = np.cumsum([0, len(confirmed), *counts], dtype=np.int32)
    return {
        "bucket": [_REPEATED_BUCKET, *unique_buckets.tolist()],
        "spans": pa.ListArray.from_arrays(offsets, spans),
        "fingerprints": RaggedArray.of_lengths(
            fingerprints[order], [0, *counts]
        ).to_bytes(),
    }


def _classify_windows(
    leads: pa.Array, suffixes: pa.Array, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the windows that repeat within this batch and those that need a cross-batch check.

    Both masks are indexed by context and lookback, the number of window bytes before the anchor.
    """
    reversed_leads = pc.binary_reverse(leads)
    lead_order = pc.sort_indices(reversed_leads).to_numpy()
    lead_rank = np.argsort(lead_order)
    suffix_lcp = _common_prefix_lengths(suffixes, sampling.length)
    lead_lcp = _common_prefix_lengths(reversed_leads.take(lead_order), sampling.length)
    max_lookback = pc.binary_length(leads).to_numpy()
    min_lookback = sampling.length - pc.binary_length(suffixes).to_numpy()

    shape = len(suffixes), sampling.length - sampling.depth + 1
    is_repeated = np.zeros(shape, bool)
    is_boundary = np.zeros(shape, bool)
    for lookback in range(shape[1]):
        rows = np.flatnonzero((min_lookback <= lookback) & (lookback <= max_lookback))
        suffix_run = label_runs(suffix_lcp < sampling.length - lookback)
        lead_run = label_runs(lead_lcp < lookback)[lead_rank[rows]]
        window_keys = suffix_run[rows] * len(suffixes) + lead_run
        _, first_indices, inverse, counts = np.unique(window_keys, True, True, True)
        is_repeated[rows, lookback] = counts[inverse] > 1
        runs = suffix_run[rows[first_indices]]
        is_boundary[rows[first_indices], lookback] = (runs == 0) | (
            runs == suffix_run[-1]
        )
    return is_repeated, is_boundary


def _common_prefix_lengths(strings: pa.Array, max_length: int) -> np.ndarray:
    """Return the LCP length of each adjacent pair of strings of at most `max_length` bytes."""
    rows = RaggedArray.of_bytes(strings)
    in_bounds = np.arange(max_length + 1) < rows.lengths[:, None]
    padded = np.zeros(in_bounds.shape, np.uint8)
    padded[in_bounds] = rows.values
    return ((padded[:-1] == padded[1:]) & in_bounds[:-1] & in_bounds[1:]).argmin(axis=1)


def _fingerprint_windows(
    contexts: pa.RecordBatch, rows: np.ndarray, lookbacks: np.ndarray, length: int
) -> np.ndarray:
    concatenated = pc.binary_join_element_wise(
        contexts["lead"], contexts["suffix"], b""
    )
    texts = RaggedArray.of_bytes(concatenated)
    starts = (
        texts.offsets[rows]
        + pc.binary_length(contexts["lead"]).to_numpy()[rows]
        - lookbacks
    )
    data = texts.values.tobytes()
    digests = (
        xxhash.xxh3_128_digest(data[start : start + length])
        for start in starts.tolist()
    )
    return np.fromiter(digests, _FINGERPRINT_DTYPE, len(starts))


def _find_duplicate_fingerprints(bucket: pa.RecordBatch) -> Columns:
    fingerprints = RaggedArray.of_bytes(bucket["fingerprints"]).values.view(
        _FINGERPRINT_DTYPE
    )
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    repeated = bucket["spans"].flatten().filter(counts[inverse] > 1)
    return {"spans": pa.ListArray.from_arrays([0, len(repeated)], repeated)}


def _build_span_array(
    segments: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    columns = [segments, starts.astype(np.int32), ends.astype(np.int32)]
    return pa.StructArray.from_arrays(columns, ["segment", "start", "end"])
