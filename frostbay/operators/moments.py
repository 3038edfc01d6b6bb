"""Models based only on means and cross products, so each is fitted in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_samp, octet_length, var_samp

from frostbay.operators.reshape import with_sql_columns
from frostbay.workspace import broadcast_if_small


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit `target` on `features` by linear least squares and return the prediction expression.

    Requires at least one row. Constant or collinear features are supported.
    """
    products = [
        f"avg({left} * {right})" for left in features for right in (*features, target)
    ]
    equations = np.array(df.selectExpr(*products).first()).reshape(len(features), -1)
    weights, *_ = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)
    return sum(col(name) * weight for name, weight in zip(features, weights.tolist()))


def with_mahalanobis_distance(
    df: DataFrame, key: str, features: Sequence[str], tolerance: float
) -> DataFrame:
    """Add `group_size` and `distance`, each row's squared Mahalanobis distance within its key.

    The distance is null where a feature's standard deviation, or the determinant of the features'
    correlation matrix, is below `tolerance`. Instead of inverting the covariance matrix, each
    feature is residualized against the preceding ones, which needs only column arithmetic.
    """
    indices = range(len(features))
    model_df = _triangularize_covariance(df, key, features, tolerance)
    scored_df = with_sql_columns(
        df.join(
            broadcast_if_small(model_df, octet_length(key) + 8 * len(model_df.columns)),
            key,
        ),
        **{f"_rest{i}": f"{name} - _mean{i}" for i, name in enumerate(features)},
    )
    for pivot in indices[:-1]:
        residuals = {
            f"_rest{i}": f"_rest{i} - {_elimination_factor_sql(pivot, i)} * _rest{pivot}"
            for i in indices[pivot + 1 :]
        }
        scored_df = with_sql_columns(scored_df, **residuals)
    distance = " + ".join(
        f"try_divide(_rest{i} * _rest{i}, {_cov_column_name(i, i)})" for i in indices
    )
    return scored_df.selectExpr(
        *df.columns, "group_size", f"if(_is_regular, {distance}, NULL) AS distance"
    )


def _triangularize_covariance(
    df: DataFrame, key: str, features: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute each key's means and covariance matrix, triangularized by Gaussian elimination."""
    indices = range(len(features))
    pairs = list(combinations_with_replacement(indices, 2))
    model_df = df.groupBy(key).agg(
        count("*").alias("group_size"),
        *[avg(name).alias(f"_mean{i}") for i, name in enumerate(features)],
        *[var_samp(name).alias(f"_var{i}") for i, name in enumerate(features)],
        *[
            covar_samp(features[i], features[j]).alias(_cov_column_name(i, j))
            for i, j in pairs
        ],
    )
    for pivot in indices[:-1]:
        reduced = {
            _cov_column_name(
                i, j
            ): f"{_cov_column_name(i, j)} - {_elimination_factor_sql(pivot, i)} * {_cov_column_name(pivot, j)}"
            for i, j in pairs
            if i > pivot
        }
        model_df = with_sql_columns(model_df, **reduced)
    determinant = " * ".join(
        f"try_divide({_cov_column_name(i, i)}, _var{i})" for i in indices
    )
    stddevs = [f"sqrt(_var{i})" for i in indices]
    is_nonsingular = " AND ".join(
        f"{expr} >= {tolerance}" for expr in (determinant, *stddevs)
    )
    return with_sql_columns(model_df, _is_regular=is_nonsingular)


def _cov_column_name(row: int, column: int) -> str:
    return f"_cov{row}_{column}"


def _elimination_factor_sql(pivot: int, row: int) -> str:
    return (
        f"try_divide({_cov_column_name(pivot, row)}, {_cov_column_name(pivot, pivot)})"
    )
