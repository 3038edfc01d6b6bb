"""Diff two large, mostly identical tables without shuffling the groups that match.

Rows are weighted -1 on one side and +1 on the other. If a group matches on both sides, its signed
row hashes sum to zero, and these sums are partially aggregated before the shuffle. Only groups with
a non-zero checksum are compared row by row. A difference is missed with probability about 2**-63.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnull,
    lit,
    shiftright,
    xxhash64,
)

from frostbay.workspace import MAX_BROADCAST_BYTES, materialize

# Split each hash into parts small enough to sum over trillions of rows without overflow.
_PARTS, _PART_BITS = 3, 21
_MAX_LISTED_GROUPS = MAX_BROADCAST_BYTES // 16


def diff_rows(
    expected: DataFrame, actual: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    """Return rows whose counts differ, with `surplus` as the `actual` minus the `expected` count.

    Null equals null and NaN equals NaN, but they differ from each other. `group_by` only affects
    performance. If there are too many mismatched groups to broadcast, all rows are compared.
    """
    columns = expected.columns
    group_hash = xxhash64(*group_by)
    signed_df = expected.withColumn("_sign", lit(-1)).union(
        actual.select(*columns, lit(1))
    )
    # Spark's hashes skip nulls, so add null flags to detect a value moving into a null column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    mask = (1 << _PART_BITS) - 1
    hash_parts = [
        shiftright(row_hash, _PART_BITS * i).bitwiseAND(mask) for i in range(_PARTS)
    ]
    checksum = greatest(
        *[F.abs(F.sum(col("_sign") * part)) for part in (lit(1), *hash_parts)]
    )
    checksums_df = signed_df.groupBy(group_hash.alias("_group")).agg(
        checksum.alias("remainder")
    )
    mismatched_df = materialize(checksums_df.where("remainder > 0").select("_group"))

    num_mismatched = mismatched_df.count()
    if num_mismatched == 0:
        signed_df = signed_df.limit(0)
    elif num_mismatched <= _MAX_LISTED_GROUPS:
        signed_df = signed_df.join(
            broadcast(mismatched_df), group_hash == col("_group"), "left_semi"
        )
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum("_sign").alias("surplus"))
        .where("surplus != 0")
    )
