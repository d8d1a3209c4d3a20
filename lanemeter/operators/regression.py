"""Low-dimensional regression models, fitted from aggregates over any number of rows."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pandas_udf, try_divide, when

# Singular values below this fraction of the largest are floating-point noise from the sums.
_RANK_CUTOFF = 1e-12

_MAX_NEWTON_STEPS = 200
_NEWTON_TOLERANCE = 1e-7


def least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalties: Sequence[float] = (0.0,),
) -> DataFrame:
    """Compute each group's `training_rows` and least-squares `coefficients` in one aggregation.

    Rank-deficient systems get the minimum-norm solution. Each group's ridge penalty is selected
    from `penalties` by generalised cross-validation (GCV). To fit an intercept, pass a constant
    feature.
    """
    columns = [*features, target]
    upper_triangle = np.triu_indices(len(columns))

    @pandas_udf("array<double>")
    def solve(group_sums: pd.Series, row_counts: pd.Series) -> pd.Series:
        def fit_group(cross_products: np.ndarray, n_rows: int) -> np.ndarray:
            gram = np.zeros((len(columns), len(columns)))
            gram[upper_triangle] = gram.T[upper_triangle] = cross_products
            return min(
                (_ridge_fit(gram, n_rows, p) for p in penalties), key=lambda fit: fit[0]
            )[1]

        return pd.Series(map(fit_group, group_sums, row_counts))

    sums = (f"sum(`{a}` * `{b}`)" for a, b in combinations_with_replacement(columns, 2))
    return (
        df.groupBy(*keys)
        .agg(
            count("*").alias("training_rows"),
            expr(f"array({', '.join(sums)})").alias("sums"),
        )
        .select(
            *keys, "training_rows", solve("sums", "training_rows").alias("coefficients")
        )
    )


def _ridge_fit(
    gram: np.ndarray, n_rows: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the GCV error and coefficients, given the Gram matrix of the features and target."""
    xtx, xty = gram[:-1, :-1], gram[:-1, -1]
    regularized = xtx + penalty * np.eye(len(xty))
    inverse = np.linalg.pinv(regularized, _RANK_CUTOFF, hermitian=True)
    weights = np.append(inverse @ xty, -1)
    residual_dof = max(n_rows - np.trace(inverse @ xtx), _RANK_CUTOFF)
    return weights @ gram @ weights / residual_dof**2, weights[:-1]


def linear_score(features: Sequence[str]) -> Column:
    """Return the dot product of the features and the `coefficients` column."""
    return sum(col(name) * col("coefficients")[i] for i, name in enumerate(features))


def logistic_curve(
    counts: DataFrame, x: str, trials: str, successes: str
) -> tuple[float, float] | None:
    """Fit a logistic regression on `x` and return the maximum-likelihood intercept and slope.

    Returns None if successes and failures do not overlap in `x`, as there is then no unique finite
    fit. Each Newton step runs one aggregation, so `counts` should be materialized.
    """
    feature, n, k = (col(name).cast("double") for name in (x, trials, successes))
    success_x = when(k > 0, feature)
    failure_x = when(k < n, feature)
    has_overlap, base_rate, x_mean, x_range = counts.agg(
        (F.min(success_x) < F.max(failure_x)) & (F.min(failure_x) < F.max(success_x)),
        try_divide(F.sum(k), F.sum(n)),
        try_divide(F.sum(n * feature), F.sum(n)),
        F.max(feature) - F.min(feature),
    ).first()
    if not has_overlap:
        return None

    scaled = counts.select(
        ((feature - x_mean) / x_range).alias("z"), n.alias("n"), k.alias("k")
    )
    params = np.array([np.log(base_rate / (1 - base_rate)), 0.0])
    best_loss = np.inf
    step = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        loss, gradient, hessian = _logistic_loss(scaled, *(params + step))
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        params, best_loss = params + step, loss
        step = np.linalg.solve(hessian, -gradient)
        if np.abs(step).max() <= _NEWTON_TOLERANCE * max(1.0, np.abs(params).max()):
            z_intercept, z_slope = params + step
            return float(z_intercept - z_slope * x_mean / x_range), float(
                z_slope / x_range
            )
    raise ArithmeticError(
        f"The logistic fit has not converged after {_MAX_NEWTON_STEPS} steps."
    )


def _logistic_loss(
    scaled: DataFrame, intercept: float, slope: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood, its gradient and its Hessian."""
    loss, grad_intercept, grad_slope, h00, h01, h11 = (
        scaled.withColumn("logit", float(intercept) + float(slope) * col("z"))
        .selectExpr("*", "1 / (1 + exp(-logit)) AS p", "1 / (1 + exp(logit)) AS q")
        .selectExpr(
            "sum(n * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - k * logit)",
            "sum(n * p - k)",
            "sum((n * p - k) * z)",
            "sum(n * p * q)",
            "sum(n * p * q * z)",
            "sum(n * p * q * z * z)",
        )
        .first()
    )
    return (
        loss,
        np.array([grad_intercept, grad_slope]),
        np.array([[h00, h01], [h01, h11]]),
    )
