"""Market factors and risk parity weights for all currently traded coins, in time linear in the coin count."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, exp, lit

from wickline.models.shapes import (
    WINDOW_DAYS,
    dot_with_return_vector,
    build_return_vectors,
    sum_over_coins,
)

# Eigenvalues below this fraction of the largest are treated as rounding error.
_VARIANCE_EPSILON = 1e-12

# Newton's method converges quadratically, so a step this small leaves the result at full precision.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 500


def _compute_moment_matrix(shapes: np.ndarray) -> np.ndarray:
    """Return the days-by-days Gram matrix, augmented with the sum and count of the return vectors."""
    augmented = np.column_stack([shapes, np.ones(len(shapes))])
    return augmented.T @ augmented


def market_factors(prices: DataFrame, factors: int = 3) -> DataFrame:
    """Compute each currently traded coin's correlation with the leading market factors.

    Uses PCA with days as observations, so the factors are the eigenvectors of a 60 by 60 matrix.
    """
    shapes = build_return_vectors(prices)
    moments = sum_over_coins(shapes, _compute_moment_matrix)
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:WINDOW_DAYS, :WINDOW_DAYS])
    loadings = {}
    for rank in range(1, factors + 1):
        eigenvector = eigenvectors[:, -rank]
        sign = -1 if eigenvector @ moments[WINDOW_DAYS, :WINDOW_DAYS] < 0 else 1
        has_variance = eigenvalues[-rank] > eigenvalues[-1] * _VARIANCE_EPSILON
        loadings[f"loading_{rank}"] = (
            dot_with_return_vector(eigenvector * sign) if has_variance else lit(0.0)
        )
    explained_sql = " + ".join(f"{name} * {name}" for name in loadings)
    return shapes.withColumns(loadings).selectExpr(
        "coin_id", *loadings, f"least({explained_sql}, 1D) AS explained_share"
    )


def _compute_risk_parity_terms(shapes: np.ndarray, portfolio: np.ndarray) -> np.ndarray:
    """Return these coins' Jacobian contribution, with their exposure-weighted vector sum as the last row."""
    projection = shapes @ portfolio
    exposure = np.exp(-np.arcsinh(projection / 2))
    slope = exposure / np.hypot(projection, 2)
    return np.vstack([shapes.T @ (shapes * slope[:, None]), exposure @ shapes])


def _solve_risk_parity(shapes: DataFrame) -> np.ndarray:
    """Solve for the fixed-point portfolio vector by damped Newton iteration, with one pass over the coins per step."""
    moments = sum_over_coins(shapes, _compute_moment_matrix)
    vector_sum = moments[WINDOW_DAYS, :WINDOW_DAYS]
    count = moments[WINDOW_DAYS, WINDOW_DAYS]
    portfolio = vector_sum * np.sqrt(count / max(count + vector_sum @ vector_sum, 1))
    step, best_norm = np.zeros(WINDOW_DAYS), np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = portfolio + step
        terms = sum_over_coins(
            shapes, partial(_compute_risk_parity_terms, portfolio=candidate)
        )
        residual = terms[WINDOW_DAYS] - candidate
        if (residual_norm := np.linalg.norm(residual)) < best_norm:
            portfolio, best_norm = candidate, residual_norm
            step = np.linalg.solve(np.eye(WINDOW_DAYS) + terms[:WINDOW_DAYS], residual)
        else:
            step = step / 2
        if np.linalg.norm(step) < _CONVERGENCE_TOLERANCE:
            return portfolio + step
    raise RuntimeError("The risk parity weights did not converge.")


def risk_parity_weights(prices: DataFrame) -> DataFrame:
    """Compute equal risk contribution weights, with off-diagonal covariances shrunk by half.

    Let a coin's exposure ``y`` be its weight times its standard deviation, and ``p`` the exposure-weighted
    sum of all return vectors. Up to scale, contributions are equal when ``y * (y + shape . p) = 1`` for
    every coin. Each ``y`` follows from ``p``, which leaves only the 60 elements of ``p`` to solve for.
    """
    shapes = build_return_vectors(prices)
    exposure = exp(-asinh(dot_with_return_vector(_solve_risk_parity(shapes)) / 2))
    positions = shapes.withColumn("size", exposure / col("deviation"))
    return positions.select(
        "coin_id",
        (col("deviation") * 100).alias("daily_volatility_pct"),
        (col("size") / positions.agg(F.sum("size")).scalar()).alias("weight"),
    )
