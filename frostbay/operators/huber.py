"""Per-key Huber regression, fitted by aggregation so no task needs all of a key's points."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    regr_intercept,
    regr_slope,
)

from frostbay.operators.reshape import with_sql_columns, union_all
from frostbay.workspace import broadcast_if_small, materialize

# Scale factors for the outliers' Hessian weights, one per trial step. At 1 this is an iteratively
# reweighted least squares step, which never overshoots; near 0 it is a Newton step, which is exact
# close to the optimum.
_DAMPINGS = [1.0, 0.3, 0.1, 0.03, 0.003, 1e-6]
_LINE_COLUMNS = ("points", "intercept", "slope", "loss")

# A fit has converged when a Newton step would reduce its loss by a negligible amount.
_CONVERGED = "intercept_step * pull_0 + slope_step * pull_1 <= 1e-7 * loss + 1e-24"

# At a few dozen bytes per trial line, a broadcast of this many keys stays under 10 MB.
_MAX_BROADCAST_KEYS = 20_000


def fit_huber_lines(
    points: DataFrame, key: str, x: str, y: str, threshold: float, max_passes: int = 100
) -> DataFrame:
    """Fit a line per key by minimising Huber loss; return `points`, `intercept`, `slope` and `loss`.

    Starting from least squares, each pass scores several trial lines per key in one aggregate and
    keeps the best. Keys drop out as they converge, usually all within five passes. Keys that have
    not converged after `max_passes` keep their best fit so far and are reported in a warning.
    """
    points = materialize(points.selectExpr(key, f"{x} AS x", f"{y} AS y"))
    trials = points.groupBy(key).agg(
        lit(1.0).alias("damping"),
        coalesce(regr_intercept("y", "x"), avg("y")).alias("intercept"),
        coalesce(regr_slope("y", "x"), lit(0.0)).alias("slope"),
    )
    trials = broadcast_if_small(trials, octet_length(key) + 64)
    converged = []
    for _ in range(max_passes):
        scored = _select_best_trials(points.join(trials, key), key, threshold)
        best = materialize(
            _with_newton_step(scored.withColumn("damping", lit(min(_DAMPINGS))))
        )
        converged.append(best.where(_CONVERGED).select(key, *_LINE_COLUMNS))
        unconverged = best.where(f"NOT ({_CONVERGED})")
        num_unconverged = unconverged.count()
        if not num_unconverged:
            return union_all(converged)
        steps = _with_newton_step(
            unconverged.withColumn("damping", explode(lit(_DAMPINGS)))
        )
        trials = steps.selectExpr(
            key,
            "damping",
            "intercept + intercept_step AS intercept",
            "slope + slope_step AS slope",
        )
        if num_unconverged <= _MAX_BROADCAST_KEYS:
            trials = broadcast(trials)
    sample_keys = ", ".join(str(row[key]) for row in unconverged.orderBy(key).take(10))
    warnings.warn(
        f"{num_unconverged} fits did not converge, such as: {sample_keys}",
        RuntimeWarning,
        2,
    )
    return union_all([*converged, unconverged.select(key, *_LINE_COLUMNS)])


def _select_best_trials(points: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return each key's lowest-loss trial, with the moments in x for its gradient and Hessian."""
    residuals = with_sql_columns(points, residual="y - intercept - slope * x")
    clipped_residuals = with_sql_columns(
        residuals, pull=f"greatest(least(residual, {threshold}), -{threshold})"
    )
    terms = with_sql_columns(
        clipped_residuals,
        loss="pull * (residual - pull / 2)",
        inlier="if(pull = residual, 1D, 0)",
        outlier="if(pull = residual, 0, pull / residual)",
    )
    moments = ", ".join(
        f"avg({name}{' * x' * power}) AS {name}_{power}"
        for name in ("pull", "inlier", "outlier")
        for power in range(3)
    )
    summary = (
        f"struct(avg(loss) AS loss, intercept, slope, count(*) AS points, {moments})"
    )
    return (
        terms.groupBy(key, "damping", "intercept", "slope")
        .agg(expr(summary).alias("summary"))
        .groupBy(key)
        .agg(F.min("summary").alias("best"))
        .select(key, "best.*")
    )


def _with_newton_step(fits: DataFrame) -> DataFrame:
    """Add the steps that solve the 2 x 2 Newton system at each row's `damping`."""
    hessian = {f"curve_{n}": f"inlier_{n} + damping * outlier_{n}" for n in range(3)}
    centred = with_sql_columns(
        with_sql_columns(fits, **hessian),
        centre="curve_1 / curve_0",
        spread="curve_2 - curve_1 * curve_1 / curve_0",
    )
    with_slope_step = with_sql_columns(
        centred,
        slope_step="if(spread > 1e-13 * curve_2, (pull_1 - centre * pull_0) / spread, 0)",
    )
    return with_sql_columns(
        with_slope_step, intercept_step="pull_0 / curve_0 - centre * slope_step"
    )
