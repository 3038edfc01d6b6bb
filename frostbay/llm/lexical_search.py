"""Exact, batched BM25 top-k search over a persisted inverted index.

The index is partitioned by document: each task splits its input into bounded-size shards and
writes their blocked posting lists without a shuffle. A frequent term therefore has a short posting
list per shard instead of one unbounded list. A search joins the posting lists with the query terms,
runs each query batch (the `lot` column) against each shard, and merges the per-shard top-k results.

Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from frostbay.llm.postings import (
    POSTING_LIST_SCHEMA,
    MAX_SHARD_DOCUMENTS,
    ShardSearcher,
    build_posting_lists,
    split_terms,
)
from frostbay.llm.relations import get_shuffle_partitions, text_bytes
from frostbay.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    sliced_udf,
    use_small_arrow_batches,
)
from frostbay.workspace import broadcast_if_small

# Each shard has one extra row, keyed by the empty term, that holds its document table (`roster`).
_INDEX_SCHEMA = f"shard long, {POSTING_LIST_SCHEMA}, roster array<struct<doc_id: long, damping: long>>"
_DOC_TABLE_TERM = b""
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, with `k1` in tenths and `b` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def dampings(
        self, lengths: list[int], n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return `k1 * (1 - b + b * length / mean length)` in thousandths for each document.

        Length ratios are computed with Python integers to avoid overflow.
        """
        length_ratios = [
            self.b_percent * length * n_documents // n_terms for length in lengths
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(length_ratios, np.int64)
        )


def write_search_index(
    documents: DataFrame,
    path: str,
    bm25: Bm25Params = Bm25Params(),
    block_size: int = 32,
    shard_bytes: int = 12 << 20,
) -> None:
    """Index the full `text` of each document by `doc_id` and write it to the new directory `path`.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts
    that are null or have no terms are excluded from both the index and the corpus statistics.
    Every other row is indexed, even if its id is null or duplicated. Other columns are ignored.
    Neither the mean `block_size` nor `shard_bytes` (text bytes per shard) affects search results.
    """
    if block_size < 1:
        raise ValueError("a block must have room for a document")
    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    count_terms = sliced_udf(
        texts.sparkSession, lambda x: split_terms(x).value_lengths(), "int"
    )
    with use_small_arrow_batches(texts.sparkSession):
        lengths = texts.select(count_terms("text").alias("n"))
        n_documents, n_terms = lengths.selectExpr("count_if(n > 0)", "sum(n)").first()
        compute_norms = partial(bm25.dampings, n_documents=n_documents, n_terms=n_terms)

        def index_partition(batches: Batches) -> Iterator[Columns]:
            first_shard = TaskContext.get().partitionId() << 32
            for shard, rows in enumerate(
                _iter_shards(batches, shard_bytes), first_shard
            ):
                terms = split_terms(rows["text"])
                has_terms = pc.greater(terms.value_lengths(), 0)
                if len(terms := terms.filter(has_terms)):
                    norms = compute_norms(terms.value_lengths().to_pylist())
                    postings = build_posting_lists(terms, norms, block_size)
                    yield from _stored(
                        shard, postings, rows["doc_id"].filter(has_terms), norms
                    )

        writer = map_partitions(texts, index_partition, _INDEX_SCHEMA).write
        writer.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")


def search(
    queries: DataFrame, path: str, k: int = 10, queries_per_lot: int = 2000
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the top `k` documents for each `item_id`'s `text`.

    A score is the sum, over the query's distinct terms, of IDF weight (in thousandths) times term
    frequency saturation (in millionths). Only positive scores are returned, and ties are broken by
    ascending id, nulls last. Rows with the same `item_id`, including null, form one query with all
    their terms. A query with no indexed terms returns no rows. Each shard is searched in batches
    of about `queries_per_lot` queries.
    """
    if k < 1 or queries_per_lot < 1:
        raise ValueError(
            "a search must ask for a document, and a lot must have room for a query"
        )
    index = queries.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path)
    query_terms = _group_query_terms(
        queries, max(math.ceil(queries.count() / queries_per_lot), 1)
    )
    row_bytes = F.length("term") + 32 * size("items") + 64
    weighted = broadcast_if_small(
        query_terms.join(_weights(index, query_terms), "term"), row_bytes
    )
    postings = _repartition_round_robin(index.join(weighted, "term"))
    hits = map_groups(
        postings, ["task", "shard", "lot"], partial(_search_shard, k), _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _iter_shards(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield shards bounded by document count and size, each sorted by `doc_id` for tie-breaking."""
    parts, n_documents, n_bytes = [], 0, 0
    for batch in batches:
        start = 0
        for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            n_documents = n_documents + 1
            n_bytes = n_bytes + length
            if n_documents == MAX_SHARD_DOCUMENTS or n_bytes >= max_bytes:
                yield pa.concat_batches([*parts, batch[start:end]]).sort_by("doc_id")
                parts, n_documents, n_bytes, start = [], 0, 0, end
        parts.append(batch[start:])
    if n_documents:
        yield pa.concat_batches(parts).sort_by("doc_id")


def _stored(
    shard: int, postings: Columns, ids: pa.Array, norms: np.ndarray
) -> Iterator[Columns]:
    """Yield a shard's index rows: the document table, then the posting lists."""
    doc_table = pa.StructArray.from_arrays(
        [ids, pa.array(norms)], ["doc_id", "damping"]
    )
    yield {name: [None] for name in postings} | {
        "shard": [shard],
        "term": [_DOC_TABLE_TERM],
        "rank": [-1],
        "n_documents": [len(ids)],
        "roster": pa.ListArray.from_arrays([0, len(ids)], doc_table),
    }
    n_lists = len(postings["term"])
    null_doc_tables = pa.nulls(n_lists, pa.list_(doc_table.type))
    yield postings | {"shard": np.full(n_lists, shard), "roster": null_doc_tables}


def _group_query_terms(queries: DataFrame, n_batches: int) -> DataFrame:
    """Collect query ids into `items`, grouped by `term` and query batch (`lot`).

    The empty term is added to every query so that each batch also joins to the document tables.
    """
    terms = sliced_udf(queries.sparkSession, split_terms, "array<binary>")(text_bytes())
    item_id = col("item_id").cast("long")
    exploded = queries.select(
        struct(item_id.alias("item_id")).alias("item"),
        pmod(xxhash64(item_id), lit(n_batches)).alias("lot"),
        explode(array_append(terms, lit(_DOC_TABLE_TERM))).alias("term"),
    )
    return exploded.groupBy("term", "lot").agg(
        collect_set("item")["item_id"].alias("items")
    )


def _weights(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Compute the inverse document frequency of each query term across all shards."""
    terms = broadcast_if_small(
        query_terms.select("term").distinct(), F.length("term") + 32
    )
    doc_freqs = (
        index.join(terms, "term")
        .groupBy("term")
        .agg(F.sum("n_documents").alias("holders"))
    )
    doc_tables = index.where("rank < 0")
    n_documents = doc_tables.agg(F.sum("n_documents")).first()[0] or 0
    idf = floor(1000 * ln((2 * n_documents + 2) / (2 * col("holders") + 1)))
    return doc_freqs.select("term", idf.alias("weight"))


def _repartition_round_robin(postings: DataFrame) -> DataFrame:
    """Assign shards to tasks round-robin by source partition. Hash partitioning would add skew."""
    n_tasks = get_shuffle_partitions(postings)
    task_expr = (
        f"int(pmod((shard >> 32) + hash(shard & {(1 << 32) - 1}, lot), {n_tasks}))"
    )
    return postings.withColumn("task", expr(task_expr)).repartitionById(n_tasks, "task")


def _search_shard(k: int, rows: pa.RecordBatch) -> Columns:
    rows = rows.sort_by("rank")
    doc_table = rows["roster"][0].values
    postings = rows[1:]
    queries = defaultdict(list)
    for term_index, item_ids in enumerate(postings["items"].to_pylist()):
        for item_id in item_ids:
            queries[item_id].append(term_index)

    searcher = ShardSearcher(postings, doc_table.field("damping").to_numpy())
    hits = {"item_id": [], "doc_id": [], "score": []}
    for item_id, query in queries.items():
        doc_indices, scores = searcher.best(query, k)
        hits["item_id"] += [item_id] * len(doc_indices)
        hits["doc_id"] += doc_table.field("doc_id").take(doc_indices).to_pylist()
        hits["score"] += scores.tolist()
    return hits
