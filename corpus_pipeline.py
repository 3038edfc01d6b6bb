"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

Each stage reads the previous stage's output and checkpoints its result as Parquet in shared
storage, so a lost executor or an interrupted run only recomputes part of one stage. All stages but
the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from frostbay import __version__
from frostbay.llm.decontamination import drop_contaminated
from frostbay.llm.near_duplicates import drop_near_duplicates
from frostbay.llm.pieces import encode_pieces
from frostbay.llm.quality import drop_rejected, learn_quality_rules
from frostbay.llm.queries import PIECE_MODEL_FILE
from frostbay.llm.repeats import remove_repeats
from frostbay.llm.tables import read_table, tokenizer_file
from frostbay.sources.files import list_files
from frostbay.sources.inputs import table_path
from frostbay.sources.tables import Table
from frostbay.workspace import output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and short texts, and apply quality and toxicity rules learned from `labels`."""
    return drop_rejected(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop documents with no words left, and recompute `n_chars`."""
    deduped_df = remove_repeats(docs)
    n_chars = length("text").cast("long")
    return (
        deduped_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, their byte spans, and whether the round trip is lossless."""
    encoded_df = encode_pieces(
        docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL_FILE), decode=True
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id", "ids", "starts", "ends", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to a directory under `out_dir`.

    A rerun resumes from the first stage that has not completed for the same input files,
    tokenizer, stages and library version.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_folder(spark, out_dir)
    fingerprint = _compute_input_fingerprint(spark, sf_dir)
    signature = f"{__version__} {tokenizer_file(PIECE_MODEL_FILE)}"
    for name, stage in STAGES:
        signature += f" {stage.__name__}"
        path = f"{output_dir}/{name}"
        metadata = {"inputs": fingerprint, "recipe": zlib.crc32(signature.encode())}
        if Table(spark, path, docs.schema).marks() != metadata:
            result_df = stage(spark, docs, sf_dir)
            table = Table(spark, path, result_df.schema)
            table.publish(table.draft_replacement(result_df), **metadata)
        docs = spark.read.parquet(path)
    return docs


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> int:
    """Hash the name, size and modification time of every input file."""
    table_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    return (
        list_files(spark, table_paths)
        .selectExpr("nvl(bit_xor(xxhash64(*)), 0)")
        .first()[0]
    )
