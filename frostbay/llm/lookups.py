"""Skew-tolerant lookup joins, for inputs where one hot key may account for a third of the rows.

The lookup table (`facts`) has one row per key and is broadcast if its measured size is small.
Otherwise only a bounded-size blocked Bloom filter (Putze et al., 2007) is broadcast, in which each
key sets a few bits of one 64-bit block. Rows that fail the filter have no match and skip the
shuffle. Each block is also salted in proportion to its row count, and its lookup rows are
replicated for each salt. With many millions of keys more false positives reach the shuffle, but
the salted partitions stay balanced and the result stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from frostbay.llm.relations import (
    get_shuffle_partitions,
    text_digest,
    unique_column_name,
    with_struct_fields,
)
from frostbay.workspace import MAX_BROADCAST_BYTES, materialize

_SIEVE_WORDS = MAX_BROADCAST_BYTES // 32
_BITS_PER_KEY = 3
_SALTS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 16


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of known size with one row per key, reusable across joins."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def measured(cls, rows: DataFrame, row_bytes: Column | int) -> LookupTable:
        """Materialize `rows` and compute their total size from the per-row size `row_bytes`."""
        rows = materialize(rows)
        return cls(rows, rows.agg(F.sum(lit(row_bytes))).first()[0] or 0)

    def joined_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to this lookup table with an `inner` or `left` join."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(self.rows), list(keys), how)
        return sieved_join(rows, self.rows, keys, how)


def join_lookup(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_bytes: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Materialize `facts`, sized at `row_bytes` per row, and run an `inner` or `left` join."""
    return LookupTable.measured(facts, row_bytes).joined_to(rows, keys, how)


def sieved_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted `inner` or `left` join, prefiltering `rows` with a Bloom filter.

    Both sides are read more than once, and their join keys must have the same types. As in any
    join, null keys never match.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a sieve cannot serve a join of kind {how}")
    block_col, (index, mask) = unique_column_name(
        rows, "sieve_word"
    ), _bloom_index_and_mask(keys)
    bloom_filter = broadcast(
        _build_bloom_filter(rows, facts, keys).select(struct("*").alias(block_col))
    )
    same_block = col(block_col)["place"] == index
    might_match = col(block_col)["bits"].bitwiseAND(mask).eqNullSafe(mask)
    candidates = rows.join(bloom_filter, same_block).where(might_match)
    joined = _salted_join(
        candidates, facts.join(bloom_filter, same_block), keys, block_col, how
    )
    if how == "inner":
        return joined
    unmatched = (
        rows.join(bloom_filter, same_block, "left").where(~might_match).drop(block_col)
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def spread_join(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join for inputs where a Bloom filter would reject no rows.

    Only hot blocks, those with more than one salt, are broadcast.
    """
    block_col, (index, _) = unique_column_name(
        rows, "sieve_word"
    ), _bloom_index_and_mask(keys)
    hot_blocks = (
        _build_bloom_filter(rows, facts, keys)
        .where("lanes > 1")
        .select(struct("*").alias(block_col))
    )
    same_block = col(block_col)["place"] == index
    sides = [
        side.join(broadcast(hot_blocks), same_block, "left") for side in (rows, facts)
    ]
    return _salted_join(*sides, keys, block_col, "inner")


def join_by_text_digest(
    rows: DataFrame, facts: DataFrame, complete: bool = False
) -> DataFrame:
    """Add the columns of `facts` to `rows` by text digest, with nulls for unmatched rows.

    `facts` must be materialized and have one row per `digest`. Set `complete` if it has a row for
    every text. The added columns overwrite existing columns of the same name.
    """
    key_col = unique_column_name(rows, "digest")
    struct_col = unique_column_name(rows, "facts")
    value_cols = [name for name in facts.columns if name != "digest"]
    lookup = facts.select(
        col("digest").alias(key_col), struct(*value_cols).alias(struct_col)
    )
    join_fn = spread_join if complete else partial(sieved_join, how="left")
    joined = join_fn(rows.withColumn(key_col, text_digest()), lookup, [key_col])
    return with_struct_fields(joined, col(struct_col)).drop(key_col, struct_col)


def _salted_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], block_col: str, how: str
) -> DataFrame:
    """Join on `keys` and a salt taken from the partition id, since rows may be exact duplicates."""
    salt_col = unique_column_name(rows, "sieve_lane")
    n_salts = coalesce(col(block_col)["lanes"], lit(1))
    salted = rows.withColumn(salt_col, pmod(spark_partition_id(), n_salts))
    replicated = facts.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return (
        salted.drop(block_col)
        .join(replicated.drop(block_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def _bloom_index_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's block index and bit mask. Each bit position uses six bits of its hash."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(_SIEVE_WORDS))
    return index, reduce(Column.bitwiseOR, bits)


def _build_bloom_filter(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the index (`place`), `bits` and salt count (`lanes`) of each non-empty block."""
    if rows.select(*keys).dtypes != facts.select(*keys).dtypes:
        raise TypeError("keys of different types would not meet in the sieve")
    index, mask = _bloom_index_and_mask(keys)
    key_masks = facts.select(
        index.alias("place"), mask.alias("bits"), lit(0).alias("n_rows")
    )
    blocks = (
        key_masks.union(rows.select(index, lit(0), lit(1)))
        .groupBy("place")
        .agg(bit_or("bits").alias("bits"), F.sum("n_rows").alias("n_rows"))
    )
    blocks = materialize(blocks.where("bits != 0"))
    n_rows = blocks.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_salt = max(
        n_rows // (_SALTS_PER_TASK * get_shuffle_partitions(rows)), _MIN_ROWS_PER_SALT
    )
    return blocks.selectExpr(
        "place", "bits", f"int(n_rows DIV {rows_per_salt} + 1) AS lanes"
    )
