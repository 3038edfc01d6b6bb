"""Running inventory balance floored at zero, computed without row-by-row iteration.

The floored balance is the cumulative sum of the changes, measured from that sum's running minimum.
A sequence of changes can therefore be summarised by its net change (`_net`) and minimum prefix sum
(`_low`), which together with the opening balance (`_opening`) determine the closing balance.

The `change_kg` column holds the changes as decimals: the threshold for an empty room is one
microgram, and sums of doubles lose that precision beyond a few thousand tonnes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from frostbay.operators.reshape import with_sql_columns
from frostbay.operators.scans import BLOCK, partition_by_block_for_reuse
from frostbay.operators.windows import PRECEDING_FRAME, CUMULATIVE_FRAME, window_sql


def to_decimal_sql(mass: str) -> str:
    """Return SQL that casts a mass to a decimal with a double's precision and headroom for sums."""
    return f"CAST({mass} AS DECIMAL(32, 18))"


def decimal_sum_sql(mass: str, window: str) -> str:
    """Return SQL that sums decimal masses over a window, giving 0 for an empty window."""
    return to_decimal_sql(f"coalesce(sum({mass}) OVER ({window}), 0)")


# Closing balance of the changes summarised by `_opening`, `_net` and `_low`. On a row from
# `with_net_change`, this is the balance before that row.
BALANCE = to_decimal_sql("_net + greatest(_opening, -_low)")
BALANCE_AFTER_ROW = to_decimal_sql(f"greatest({BALANCE} + change_kg, 0)")


def compute_floored_balance(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add `balance_before` and `balance_after` to each row, computed over the key's full history."""
    block_keys = [*keys, BLOCK]
    rows = with_net_change(
        partition_by_block_for_reuse(df, keys, time_col),
        window_sql(block_keys, time_col),
    )
    blocks = with_opening_balance(
        rows.groupBy(*block_keys).agg(*block_net_change_aggs()), keys
    )
    joined = rows.join(blocks.select(*block_keys, "_opening"), block_keys, "left")
    balances = with_sql_columns(
        joined, balance_before=BALANCE, balance_after=BALANCE_AFTER_ROW
    )
    return balances.drop("_net", "_low", "_opening")


def with_net_change(
    df: DataFrame, block_window: str, **extra_columns: str
) -> DataFrame:
    """Add `_net` and `_low` over the block's preceding rows, and `extra_columns` in the same pass."""
    net = to_decimal_sql(
        f"{decimal_sum_sql('change_kg', f'{block_window} {CUMULATIVE_FRAME}')} - change_kg"
    )
    return with_sql_columns(
        with_sql_columns(df, _net=net, **extra_columns),
        _low=f"min(_net) OVER ({block_window} {CUMULATIVE_FRAME})",
    )


def block_net_change_aggs() -> list[Column]:
    """Return aggregates that reduce `with_net_change` rows to a block's `_net` and `_low`."""
    return [
        expr(f"{to_decimal_sql('sum(change_kg)')} AS _net"),
        expr(f"{to_decimal_sql('min(_net + change_kg)')} AS _low"),
    ]


def with_opening_balance(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_opening`, the opening balance of each block aggregated by `block_net_change_aggs`."""
    prior_blocks_window = f"{window_sql(keys, BLOCK)} {PRECEDING_FRAME}"
    prefix_sums = with_sql_columns(
        blocks, _start=decimal_sum_sql("_net", prior_blocks_window)
    )
    opening_balance = to_decimal_sql(
        f"_start - least(min(_start + _low) OVER ({prior_blocks_window}), 0)"
    )
    return with_sql_columns(prefix_sums, _opening=opening_balance).drop("_start")
