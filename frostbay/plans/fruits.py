"""Look up settings by fruit type."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_fruit_settings(
    df: DataFrame, fruits: DataFrame, *setting_cols: str, keep_unknown: bool = False
) -> DataFrame:
    """Join `setting_cols` from `fruits`, dropping unmatched rows unless `keep_unknown` is set."""
    lookup_df = fruits.select("fruit_type", *setting_cols)
    return df.join(lookup_df, "fruit_type", "left" if keep_unknown else "inner")
