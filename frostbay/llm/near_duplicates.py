"""Near-duplicate document clustering based on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. An LSH forest then generates a few candidate neighbours for
each distinct text, and candidate pairs are verified on the full shingle sets. Open regions, where
the forest did not generate every pair, are resolved by exact comparison. A pair is missed only if
it shares no region in any tree. For the default forest, the false negative rate at the threshold
is below one in a million.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from frostbay.llm.components import connected_components
from frostbay.llm.crowds import find_remaining_edges
from frostbay.llm.lookups import join_lookup, join_by_text_digest
from frostbay.llm.lsh_forest import LshForest
from frostbay.llm.relations import text_digest, text_or_empty
from frostbay.llm.scratch import scratch_folder
from frostbay.llm.shingles import (
    SHINGLE_WORDS,
    meets_threshold,
    build_shingle_sets,
    hash_words,
)
from frostbay.llm.tasks import sliced_udf, use_small_arrow_batches
from frostbay.llm.text_statistics import WORD_PATTERN, extract_words
from frostbay.workspace import broadcast_if_small, materialize

# Enough candidates per node to connect a dense cluster of near duplicates. Nodes that remain
# disconnected are compared exactly.
_OPEN_REGION_CANDIDATES = 6


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = SHINGLE_WORDS,
    forest: LshForest | None = None,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's minimum `doc_id`) and `kept`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words forms a single shingle. A text that is null or has no words has no shingles
    and matches nothing, not even its exact duplicates. Null ids sort last. A row is `kept` if its
    id equals `component_id`, so duplicate rows get the same flag.
    """
    clusters = _cluster_texts(
        documents, threshold, shingle_size, forest or LshForest.for_threshold(threshold)
    )
    joined = join_by_text_digest(
        documents, materialize(clusters.drop("leads")), complete=True
    )
    component_id = when(col("n_shingles") == 0, col("doc_id")).otherwise(
        col("component_id")
    )
    return joined.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(joined.doc_id)}
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = SHINGLE_WORDS,
    forest: LshForest | None = None,
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_duplicates` cluster, even if ids repeat."""

    def build_dedup_key(digest: Column, id_column: str) -> Column:
        return concat(digest, concat_ws("", id_column).cast("binary")).alias("identity")

    clusters = _cluster_texts(
        documents, threshold, shingle_size, forest or LshForest.for_threshold(threshold)
    )
    representatives = clusters.where("leads").select(
        build_dedup_key(col("digest"), "component_id"), "leads"
    )
    return (
        documents.select(
            build_dedup_key(text_digest(), "doc_id"), struct("*").alias("document")
        )
        .dropDuplicates(["identity"])
        .join(representatives, "identity", "left")
        .where(isnotnull("leads") | ~text_or_empty("document.text").rlike(WORD_PATTERN))
        .select("document.*")
    )


def _cluster_texts(
    documents: DataFrame, threshold: float, shingle_size: int, forest: LshForest
) -> DataFrame:
    """Return `digest`, `n_shingles`, `component_id` and `leads` for each distinct text.

    `leads` marks the representative text of each cluster.
    """
    with use_small_arrow_batches(documents.sparkSession):
        texts = materialize(_compute_text_signatures(documents, shingle_size, forest))
    neighbours = materialize(forest.neighbours(texts.where("n_shingles > 0")))
    shingle_sets = materialize(
        _build_shingle_sets(documents, texts, neighbours, shingle_size)
    )

    roots = _compute_component_roots(
        _verify_pairs(_generate_candidate_pairs(neighbours), shingle_sets, threshold)
    )
    open_region_nodes = neighbours.where("open_region IS NOT NULL").select(
        "node", xxhash64("tree", "open_region").alias("region")
    )
    with scratch_folder(documents.sparkSession) as scratch:
        unresolved_nodes = _with_component(open_region_nodes, roots)
        remaining_edges = scratch.store(
            find_remaining_edges(unresolved_nodes, shingle_sets, threshold, scratch)
        ).rows
        if not remaining_edges.isEmpty():
            roots = _compute_component_roots(roots.union(remaining_edges))

    members = _with_component(texts.drop("signature"), roots)
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "digest")
    components = members.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias("n")
    )
    joined = join_lookup(
        members, components.where("n > 1"), ["component"], row_bytes=112, how="left"
    )
    return joined.withColumn("leader", coalesce("leader", sort_key)).selectExpr(
        "digest",
        "n_shingles",
        "leader.doc_id AS component_id",
        "digest = leader.digest AS leads",
    )


def _hash_lowercase_words() -> Column:
    return hash_words(
        extract_words(translate(text_or_empty(), ascii_uppercase, ascii_lowercase))
    )


def _compute_text_signatures(
    documents: DataFrame, shingle_size: int, forest: LshForest
) -> DataFrame:
    """Return one `node` per distinct text, with its LSH signature and minimum `doc_id`.

    Signatures are computed before the aggregation so that the texts are never shuffled.
    """

    def compute_signatures(hashed_words: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(hashed_words, shingle_size)
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths, forest.signatures(shingle_sets)], ["n", "labels"]
        )

    signature = sliced_udf(
        documents.sparkSession, compute_signatures, "n long, labels binary"
    )(_hash_lowercase_words())
    return (
        documents.select(
            text_digest().alias("digest"), "doc_id", signature.alias("signed")
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            any_value("signed.n").alias("n_shingles"),
            any_value("signed.labels").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_shingle_sets(
    documents: DataFrame, texts: DataFrame, neighbours: DataFrame, shingle_size: int
) -> DataFrame:
    """Compute `shingles` for each `node` that appears in the LSH forest's output."""
    candidate_nodes = neighbours.select(
        explode(array_append("neighbours", col("node"))).alias("node")
    )
    node_lookup = texts.join(candidate_nodes.distinct(), "node").select(
        "digest", "node"
    )
    shingles_udf = sliced_udf(
        documents.sparkSession,
        lambda words: build_shingle_sets(words, shingle_size).to_lists(),
        "array<long>",
    )
    return (
        join_lookup(
            documents.select(text_digest().alias("digest"), "text"),
            node_lookup,
            ["digest"],
            64,
        )
        .dropDuplicates(["node"])
        .select("node", shingles_udf(_hash_lowercase_words()).alias("shingles"))
    )


def _generate_candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Return all pairs from closed regions, plus each node's first few pairs from open regions."""
    candidates = neighbours.select(
        "node",
        "tree",
        isnotnull("open_region").alias("is_open"),
        posexplode("neighbours").alias("step", "other"),
    )
    candidate_rank = row_number().over(
        Window.partitionBy("node", "is_open").orderBy("tree", "step")
    )
    return (
        candidates.withColumn("turn", candidate_rank)
        .where(~col("is_open") | (col("turn") <= _OPEN_REGION_CANDIDATES))
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS parent")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    intersection_size = size(array_intersect("shingles", "others")).cast("long")
    union_size = size("shingles") - intersection_size + size("others")
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("parent", "others"), "parent"
    )
    return joined.where(meets_threshold(intersection_size, union_size, threshold))


def _compute_component_roots(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(connected_components(edges), row_bytes=32)


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("parent", "node")).drop("parent")
