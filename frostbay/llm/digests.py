"""Incremental digests of texts that are too long for one row and are stored in chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from frostbay.llm.tasks import Batches, Columns, map_partitions, iter_rows

_ROWS_PER_BATCH = 10_000


def compute_ordered_digests(
    df: DataFrame, key_col: str, order_col: str, *text_cols: str
) -> DataFrame:
    """Compute the hex SHA-256 of each text column per key, concatenating chunks by `order_col`.

    SHA-256 is sequential, so one task reads all chunks of a key, holding one batch at a time.
    """
    columns = (key_col, *text_cols)

    def digest_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            _digest_group(*group, len(text_cols))
            for group in groupby(iter_rows(batches), itemgetter(0))
        )
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield dict(zip(columns, zip(*batch)))

    output_fields = [
        f"{name} {df.schema[name].dataType.simpleString()}" for name in columns
    ]
    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col, order_col)
    return map_partitions(
        sorted_df.select(*columns), digest_partition, ", ".join(output_fields)
    )


def _digest_group(key: object, rows: Iterator[tuple], n_text_cols: int) -> tuple:
    hashers = [hashlib.sha256() for _ in range(n_text_cols)]
    for _, *chunks in rows:
        for hasher, chunk in zip(hashers, chunks):
            hasher.update(chunk.encode())
    return key, *[hasher.hexdigest() for hasher in hashers]
