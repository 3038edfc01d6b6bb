"""ORC storage for token ids, in document order.

`tokens/` holds one file per run (a sorted partition of documents) and one row per document. ORC
stores all ids of a stripe as one run-length encoded integer stream, so stripes are read in
parallel, and its row indexes and Bloom filters on `doc_id` let readers skip irrelevant stripes and
row groups. `runs/` has one row per file and is written last: a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from frostbay.llm.ragged import RaggedArray
from frostbay.llm.relations import (
    sort_across_partitions,
    sum_preceding_partitions,
    valid_text_bytes,
)
from frostbay.llm.tasks import Batches, Columns, map_partitions, slice_by_bytes
from frostbay.llm.tokenizer import Model, make_model_loader

_TOKENS_SCHEMA = "doc_id long, run int, offset long, n_tokens long, ids array<int>"
_RUNS_SCHEMA = "run int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class StripeLayout:
    """ORC settings for parallel reads and data skipping. ORC's minimum index stride is 1000 rows."""

    stripe_bytes: int = 16 << 20
    documents_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            # This file version supports RLE v2, which adds bit packing.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.documents_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.documents_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    layout: StripeLayout = StripeLayout(),
) -> None:
    """Encode each `text` in full, append `end_id`, and write the ids to a new directory `path`.

    Documents are sorted by ascending `doc_id`, with nulls last and ties broken by text hash.
    A null or empty text encodes to just `end_id`. Duplicate rows are kept, other columns are
    ignored, and empty input produces an empty store.
    """
    texts = documents.select("doc_id", valid_text_bytes().alias("data"))
    sorted_texts = sort_across_partitions(
        texts.withColumn("tie", xxhash64("data")), col("doc_id").asc_nulls_last(), "tie"
    )
    encode = partial(_encode_run, make_model_loader(tokenizer_file), end_id)
    map_partitions(sorted_texts, encode, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")
    runs = (
        _read_stored_tokens(documents.sparkSession, path)
        .groupBy("run")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    runs.withColumn("start", sum_preceding_partitions("n_tokens", "run")).write.orc(
        f"{path}/runs"
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids` from a token store.

    `doc_ids`, like any filter on `doc_id`, is pushed down and checked against file metadata first.
    """
    tokens = _read_stored_tokens(spark, path)
    if doc_ids is not None:
        tokens = tokens.where(col("doc_id").isin(list(doc_ids)))
    # Small enough to broadcast: there is one run per partition of the write job.
    run_starts = broadcast(
        spark.read.schema(_RUNS_SCHEMA).orc(f"{path}/runs").select("run", "start")
    )
    return tokens.join(run_starts, "run").select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_run(
    load: Callable[[], Model], end_id: int, batches: Batches
) -> Iterator[Columns]:
    model, tokens_written = load(), 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"], _SLICE_BYTES):
            ids = model.encode(batch["data"][row_slice])
            ids = RaggedArray.of_lengths(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
            )
            yield {
                "doc_id": batch["doc_id"][row_slice],
                "run": np.full(len(ids), TaskContext.get().partitionId()),
                "offset": tokens_written + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_lists(),
            }
            tokens_written += len(ids.values)
