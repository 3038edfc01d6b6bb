"""Jobs that run each operator on a full table in a data directory and return auditable results.

The operators produce texts, spans, ids and files. These jobs reduce them to counts and digests, so
that two runs, or a run and an independent implementation, can be compared row by row. Output files
are written under `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, lit, sha2, size

from frostbay.llm.chat import audit_conversations, format_conversations
from frostbay.llm.decontamination import find_contamination
from frostbay.llm.lexical_search import search, write_search_index
from frostbay.llm.near_duplicates import find_near_duplicates
from frostbay.llm.pieces import encode_pieces
from frostbay.llm.prefix_trie import NODE_STATS_COLUMNS, build_trie
from frostbay.llm.quality import apply_quality_rules, learn_quality_rules
from frostbay.llm.ragged import RaggedArray
from frostbay.llm.relations import text_bytes
from frostbay.llm.repeats import find_repeats
from frostbay.llm.sharding import read_shards, write_shards
from frostbay.llm.tables import read_table, tokenizer_file
from frostbay.llm.tasks import sliced_udf
from frostbay.llm.token_counts import count_tokens
from frostbay.llm.token_store import read_tokens, write_tokens
from frostbay.llm.toxicity import learn_lexicon, score_toxicity
from frostbay.llm.warc import read_urls, write_archive
from frostbay.workspace import output_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOXICITY_THRESHOLD = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and its best-matching item."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id", "contaminated", "n_items", "containment", "item_id"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, then parse its turns and training text back from the output."""
    return audit_conversations(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's counts and rule results."""
    documents = _read_document_texts(spark, data_dir)
    rules = learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    classified = apply_quality_rules(documents, rules)
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "rule", "toxic"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC records, then read each one back through the capture index."""
    pages = read_table(spark, data_dir, "pages")
    path = f"{output_folder(spark, out_dir)}/archive"
    write_archive(pages, path)
    records = read_urls(pages.select("url"), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    groups = find_near_duplicates(_read_document_texts(spark, data_dir), threshold)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as ORC, then read back each document's offset and checksum."""
    path = f"{output_folder(spark, out_dir)}/token_ids"
    tokenizer = tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_tokens(_read_document_texts(spark, data_dir), path, tokenizer, EOS_TOKEN_ID)
    checksum = sliced_udf(spark, _compute_checksums, "long")("ids").alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    removed_bytes = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return find_repeats(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    token_counts = count_tokens(
        _read_document_texts(spark, data_dir),
        tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        over_limit,
        "n_chunks",
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Write all documents to shards balanced by row count, then read back their assignments.

    The `law` column names the sharding strategy. Assignment is by row count rather than by key, so
    `grown_shard`, a row's key-based destination if one more shard were added, is always null.
    """
    path = f"{output_folder(spark, out_dir)}/shards"
    write_shards(
        read_table(spark, data_dir, "documents"), path, SHARD_DIMENSIONS, n_shards
    )
    return read_shards(spark, path).select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report how many of its bytes the pieces span."""
    model = tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    return encode_pieces(
        _read_document_texts(spark, data_dir), model, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        expr("bigint(nvl(try_element_at(ends, -1) - get(starts, 0), 0))").alias(
            "spanned_bytes"
        ),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with statistics on sharing and the resulting savings."""
    return build_prefix_report(read_table(spark, data_dir, "conversations"))


def build_prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return statistics for each `build_trie` node and a digest of the ids that end there."""
    return (
        build_trie(turns, conversations)
        .with_end_digests()
        .select(*NODE_STATS_COLUMNS, "ends_sha256")
    )


def benchmark_neighbours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Index all documents and return the top `k` BM25 matches for each benchmark item."""
    path = f"{output_folder(spark, out_dir)}/search_index"
    write_search_index(_read_document_texts(spark, data_dir), path)
    return search(read_table(spark, data_dir, "benchmark"), path, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from two thirds of the labels, and score every document with it.

    The `held_out` third is excluded from training so its labels can be used for evaluation.
    """
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    documents = _read_document_texts(spark, data_dir)
    lexicon = learn_lexicon(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _text_byte_length() -> Column:
    return length(text_bytes()).cast("long")


def _compute_checksums(ids: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(row.astype("<u4")) for row in RaggedArray.of_lists(ids)], pa.int64()
    )
