"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

Distinct texts are split into segments and added in batches to a `SuffixIndex`. Matching suffixes
are extended to exact repeats, which are merged into spans and removed from the texts. Use
`find_repeats` and `remove_repeats` for a single table, or `RepeatIndex` for incremental processing.
"""

from __future__ import annotations

import json
from dataclasses import asdict, astuple, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from frostbay.llm.anchors import (
    ANCHORS_SCHEMA,
    MAX_SEGMENT_BYTES,
    SPANS_TYPE,
    SamplingConfig,
)
from frostbay.llm.long_matches import find_repeated_windows
from frostbay.llm.lookups import sieved_join, join_by_text_digest
from frostbay.llm.relations import (
    bind_once,
    get_shuffle_partitions,
    text_bytes,
    text_digest,
)
from frostbay.llm.scratch import ScratchSpace, scratch_folder, eager_shuffle_cleanup
from frostbay.llm.suffix_index import Level, SuffixIndex
from frostbay.llm.tasks import sliced_udf
from frostbay.llm.text_statistics import WORD_PATTERN
from frostbay.sources.files import Location
from frostbay.workspace import materialize

_SEGMENT_SCHEMA = (
    f"segment long, digest binary, offset int, data binary, {ANCHORS_SCHEMA}"
)
_MATCH_SCHEMA = "key long, segment long, position int"
_SPAN_FRAGMENT_SCHEMA = "digest binary, start int, end int"


@dataclass
class _IndexManifest:
    """An index's settings, its levels, and the paths written by each `add` call."""

    sampling: list[int]
    n_buckets: int
    levels: list[Level] = field(default_factory=list)
    segments: list[str] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class RepeatIndex:
    """An incremental index of repeated substrings, stored at `path`. Supports one writer at a time.

    `n_buckets` is the number of tasks that scan a level. It is fixed by the first `add` call and
    defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    path: str
    sampling: SamplingConfig = SamplingConfig()
    n_buckets: int | None = None

    def add(
        self, documents: DataFrame, n_batches: int = 1, segment_bytes: int = 1 << 15
    ) -> None:
        """Index the `text` of all rows. Previously indexed texts are compared only if they match.

        Changes are committed only on completion, so an interrupted call is safe to retry.
        """
        if n_batches < 1 or not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
            raise ValueError(
                f"it takes a batch, and segments of 1 to {MAX_SEGMENT_BYTES} bytes"
            )
        root = Location.of(self.spark, self.path)
        manifest = self._contents()
        store = ScratchSpace(self.spark, (root / "addition").uri)
        segments_df = _split_into_segments(
            documents, self.sampling, segment_bytes, self._next_segment(manifest)
        )
        batch_id = pmod(xxhash64("digest", "offset"), lit(n_batches))
        with eager_shuffle_cleanup(self.spark):
            segments = store.store(segments_df.withColumn("batch", batch_id), "batch")
            index = SuffixIndex(
                store, self.sampling.depth, manifest.n_buckets, manifest.levels
            )
            match_paths = [
                index.add(segments.rows.where(f"batch = {i}")) for i in range(n_batches)
            ]
            with scratch_folder(self.spark) as scratch:
                fragments = store.store(
                    self._pieces(segments.rows, match_paths, manifest, scratch)
                )

        manifest.levels = index.levels
        manifest.segments.append(segments.path)
        manifest.matches.extend(match_paths)
        manifest.pieces.append(fragments.path)
        staged_manifest = root.resolve(f"{store.folder}/contents.json")
        staged_manifest.create(json.dumps(asdict(manifest)).encode())
        staged_manifest.move_to(root / f"contents-{len(manifest.pieces):06}.json")

    def find(self, documents: DataFrame) -> DataFrame:
        """Like `find_repeats`, but match already indexed rows against the entire index."""
        return _annotate_repeats(documents, self.spans())

    def remove(self, documents: DataFrame) -> DataFrame:
        """Like `remove_repeats`, but match already indexed rows against the entire index."""
        return _remove_document_spans(documents, self.spans())

    def spans(self) -> DataFrame:
        """Return the `spans` of each distinct text that has repeats, keyed by `digest`."""
        return materialize(
            _merge_spans(self._read(_SPAN_FRAGMENT_SCHEMA, self._contents().pieces))
        )

    def _contents(self) -> _IndexManifest:
        root = Location.of(self.spark, self.path)
        sampling = list(astuple(self.sampling))
        if not (manifest_files := root.find("contents-*.json")):
            return _IndexManifest(
                sampling, self.n_buckets or get_shuffle_partitions(self.spark.range(0))
            )
        manifest = _IndexManifest(**json.loads((root / manifest_files[-1]).read()))
        if manifest.sampling != sampling:
            raise ValueError(
                f"{self.path} was built with {SamplingConfig(*manifest.sampling)}"
            )
        manifest.levels = [Level(*level) for level in manifest.levels]
        return manifest

    def _next_segment(self, manifest: _IndexManifest) -> int:
        for path in reversed(manifest.segments):
            if (
                max_id := self._read(_SEGMENT_SCHEMA, [path])
                .agg(F.max("segment"))
                .first()[0]
            ) is not None:
                return max_id + 1
        return 0

    def _pieces(
        self,
        segments: DataFrame,
        match_paths: list[str],
        manifest: _IndexManifest,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return span fragments covering repeats in new segments and their matches elsewhere."""
        precomputed_spans = segments.select(
            "segment", "digest", "offset", inline("evident")
        )
        matches = self._read(_MATCH_SCHEMA, match_paths)
        if manifest.segments:
            prior_matches = _semi_join(
                self._read(_MATCH_SCHEMA, manifest.matches), "key", matches
            )
            matches = matches.unionByName(prior_matches)
            prior_segments = _semi_join(
                self._read(_SEGMENT_SCHEMA, manifest.segments), "segment", matches
            )
            segments = segments.select(*prior_segments.columns).union(prior_segments)
        windows = find_repeated_windows(segments, matches, self.sampling, scratch)
        matched_spans = windows.join(
            segments.select("segment", "digest", "offset"), "segment"
        )
        return matched_spans.unionByName(precomputed_spans).selectExpr(
            "digest", "offset + start AS start", "offset + end AS end"
        )

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def find_repeats(
    documents: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    n_batches: int = 4,
    segment_bytes: int = 1 << 15,
) -> DataFrame:
    """Add `spans`, the maximal ranges of repeated bytes in `text`, and `kept`, the remaining bytes.

    A byte is repeated if it lies in a substring of `sampling.length` bytes that also occurs at
    another position in any text, even an overlapping one. All occurrences are marked, so a text
    that appears in two rows is marked in full, regardless of their ids. Null, empty and shorter
    texts have no spans. The result is independent of `n_batches`, `segment_bytes` and sampling depth.
    """
    return _annotate_repeats(
        documents, _find_spans_by_text(documents, sampling, n_batches, segment_bytes)
    )


def remove_repeats(
    documents: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    n_batches: int = 4,
    segment_bytes: int = 1 << 15,
) -> DataFrame:
    """Remove the `find_repeats` spans from `text`, expanding them to UTF-8 character boundaries.

    Rows left with no words after removal are dropped. Rows without repeats are unchanged.
    """
    return _remove_document_spans(
        documents, _find_spans_by_text(documents, sampling, n_batches, segment_bytes)
    )


def _annotate_repeats(documents: DataFrame, spans: DataFrame) -> DataFrame:
    joined_df = join_by_text_digest(documents, spans).withColumn(
        "spans", coalesce("spans", array())
    )
    return joined_df.withColumn(
        "kept", _bytes_outside_spans(text_bytes(), whole_characters=False)
    )


def _remove_document_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    nested_df = documents.select(
        text_digest().alias("digest"), struct("*").alias("document")
    )
    has_repeats = isnotnull("spans")
    remaining_bytes = _bytes_outside_spans(
        text_bytes("document.text"), whole_characters=True
    )
    text = when(has_repeats, remaining_bytes.cast("string")).otherwise(
        col("document.text")
    )
    return (
        sieved_join(nested_df, spans, ["digest"], "left")
        .withColumn("document", col("document").withField("text", text))
        .where(~has_repeats | col("document.text").rlike(WORD_PATTERN))
        .select("document.*")
    )


def _find_spans_by_text(
    documents: DataFrame, sampling: SamplingConfig, n_batches: int, segment_bytes: int
) -> DataFrame:
    with scratch_folder(documents.sparkSession) as scratch:
        index = RepeatIndex(documents.sparkSession, scratch.folder, sampling)
        index.add(documents, n_batches, segment_bytes)
        return index.spans()


def _semi_join(left_df: DataFrame, join_key: str, right_df: DataFrame) -> DataFrame:
    return sieved_join(
        left_df, materialize(right_df.select(join_key).distinct()), [join_key]
    )


def _split_into_segments(
    documents: DataFrame, sampling: SamplingConfig, segment_bytes: int, start_id: int
) -> DataFrame:
    """Split distinct texts into overlapping segments so that each window fits in exactly one.

    `evident` holds spans found without the index: local repeats, or all of a duplicated text.
    """
    texts = (
        documents.select(text_bytes().alias("text"))
        .where(length("text") >= sampling.length)
        .groupBy(text_digest().alias("digest"))
        .agg(any_value("text").alias("text"), (count("*") > 1).alias("has_copy"))
    )
    offsets = sequence(lit(0), length("text") - sampling.length, lit(segment_bytes))
    size = lit(segment_bytes + sampling.length - 1)
    anchor_udf = sliced_udf(
        documents.sparkSession, sampling.mark, f"{ANCHORS_SCHEMA}, echoes {SPANS_TYPE}"
    )
    full_span = array(struct(lit(0).alias("start"), length("data").alias("end")))
    return (
        texts.withColumn("offset", explode(offsets))
        .withColumn("data", substring("text", col("offset") + 1, size))
        .select((monotonically_increasing_id() + start_id).alias("segment"), "*")
        .drop("text")
        .withColumn("marks", anchor_udf("data"))
        .withColumn(
            "evident", when(col("has_copy"), full_span).otherwise(col("marks.echoes"))
        )
        .select("segment", "digest", "offset", "data", "marks.anchors", "evident")
    )


def _merge_spans(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    text_window = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(text_window))
        .groupBy("digest", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("digest")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _bytes_outside_spans(data: Column, whole_characters: bool) -> Column:
    """Return the bytes of `data` not covered by the `spans` column."""

    def remove_spans(text: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            """Align to the nearest character boundary in direction `step`, if `whole_characters`."""
            if not whole_characters:
                return offset
            candidates = [offset + step * distance for distance in range(4)]
            continuation_flags = [
                substring(text, pos + 1, 1).between(b"\x80", b"\xbf")
                for pos in candidates
            ]
            return coalesce(
                *[
                    when(~flag, pos)
                    for flag, pos in zip(continuation_flags, candidates)
                ],
                offset,
            )

        starts = array_prepend(
            transform("spans.end", lambda pos: align_offset(pos, 1)), 0
        )
        ends = array_append(
            transform("spans.start", lambda pos: align_offset(pos, -1)), length(text)
        )
        parts = zip_with(
            starts, ends, lambda start, end: substring(text, start + 1, end - start)
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    return bind_once(data, remove_spans)
