"""Per-coin risk metrics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    covar_samp,
    expr,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    var_samp,
    when,
    zeroifnull,
)

from wickline.functions.numbers import relative_change
from wickline.functions.statistics import (
    ROUNDING_TOLERANCE,
    annualised_volatility_pct,
    correlation,
    deviation,
    sharpe,
    denoise_stddev,
)
from wickline.operators import series
from wickline.operators.per_coin import get_coin_indices, map_coin_batches
from wickline.operators.ranking import with_descending_rank
from wickline.session import materialize

# Minimum sample size for meaningful return statistics.
MIN_RETURNS = 30


def compute_coin_statistics(prices: DataFrame) -> DataFrame:
    """Compute counts, first and last close, return moments and maximum drawdown for each coin with prices."""
    valid_close_date = expr("IF(close_price IS NOT NULL, price_date, NULL)")
    return (
        series.with_drawdown(series.with_returns(prices))
        .groupBy("coin_id")
        .agg(
            count("*").alias("days_of_data"),
            count("daily_return").alias("return_count"),
            expr("count_if(daily_return > 0) AS rising_count"),
            min_by("close_price", valid_close_date).alias("first_close"),
            max_by("close_price", valid_close_date).alias("last_close"),
            avg("daily_return").alias("mean"),
            deviation("daily_return").alias("deviation"),
            expr("min(drawdown) * 100 AS max_drawdown_pct"),
        )
    )


def coin_scorecard(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Return metrics for every tracked coin, ranked by Sharpe ratio within its category (matched exactly)."""
    scorecards = materialize(
        coins.join(compute_coin_statistics(prices), "coin_id", "left").select(
            "coin_id",
            "category",
            zeroifnull("days_of_data").alias("days_of_data"),
            (relative_change("last_close", "first_close") * 100).alias(
                "total_return_pct"
            ),
            annualised_volatility_pct(col("deviation")).alias(
                "annualised_volatility_pct"
            ),
            sharpe(col("mean"), col("deviation")).alias("sharpe_ratio"),
            "max_drawdown_pct",
        )
    )
    rankable = scorecards.where("sharpe_ratio IS NOT NULL")
    ranked = with_descending_rank(
        rankable, "category_rank", "sharpe_ratio", group="category", identity="coin_id"
    )
    return ranked.unionByName(
        scorecards.where("sharpe_ratio IS NULL"), allowMissingColumns=True
    )


def rolling_risk(prices: DataFrame, span: int = 30) -> DataFrame:
    """Compute each row's volatility and Sharpe ratio over the last ``span`` returns, or null if any is missing.

    Each window is recomputed from scratch, since an extreme return would leave permanent
    floating-point error in a running total.
    """
    window = series.trailing_window(span)
    moments = series.with_returns(prices).select(
        "coin_id",
        "price_date",
        count("daily_return").over(window).alias("return_count"),
        avg("daily_return").over(window).alias("mean"),
        stddev_samp("daily_return").over(window).alias("deviation"),
    )
    full_window_stddev = when(
        col("return_count") == span, denoise_stddev(col("deviation"), col("mean"))
    )
    return moments.select(
        "coin_id",
        "price_date",
        "return_count",
        F.round(annualised_volatility_pct(full_window_stddev), 2).alias(
            "annualised_volatility_pct"
        ),
        sharpe(col("mean"), full_window_stddev).alias("sharpe_ratio"),
    )


def tail_risk(prices: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute historical value at risk and expected shortfall for coins with at least ``tail_divisor`` returns.

    The tail is a coin's worst ``ceil(return_count / tail_divisor)`` returns, with no interpolation.
    """
    window = Window.partitionBy("coin_id")
    return (
        series.with_returns(prices)
        .select(
            "coin_id",
            "daily_return",
            count("daily_return").over(window).alias("return_count"),
            row_number()
            .over(window.orderBy(asc_nulls_last("daily_return")))
            .alias("place"),
        )
        .where(
            f"return_count >= {tail_divisor} AND place <= ceil(return_count / {tail_divisor})"
        )
        .groupBy("coin_id", "return_count")
        .agg(
            count("*").alias("tail_count"),
            expr("max(daily_return) * 100 AS value_at_risk_pct"),
            expr(
                "least(avg(daily_return), max(daily_return)) * 100 AS expected_shortfall_pct"
            ),
        )
    )


def benchmark_beta(prices: DataFrame, benchmark: str) -> DataFrame:
    """Regress each coin's one-day returns on the benchmark's, using the dates where both are non-null."""
    # Safe to broadcast: a single coin has at most one row per calendar day.
    market_returns = series.with_one_day_returns(series.filter_coins(prices, benchmark))
    market_returns = broadcast(
        market_returns.selectExpr("price_date", "daily_return AS market_return")
    )
    covariance = when(
        deviation("daily_return") > 0, covar_samp("daily_return", "market_return")
    )
    market_variance = when(deviation("market_return") > 0, var_samp("market_return"))
    return (
        series.with_one_day_returns(prices)
        .join(market_returns, "price_date")
        .where("daily_return IS NOT NULL AND market_return IS NOT NULL")
        .groupBy("coin_id")
        .agg(
            count("*").alias("shared_days"),
            (covariance.otherwise(0.0) / market_variance).alias("beta"),
            avg("daily_return").alias("mean"),
            avg("market_return").alias("market_mean"),
            correlation("daily_return", "market_return").alias("correlation"),
        )
        .where(col("shared_days") >= MIN_RETURNS)
        .selectExpr(
            "coin_id",
            "shared_days",
            "beta",
            "round(mean - beta * market_mean, 8) AS alpha",
            "correlation",
        )
    )


def _remove_outliers(table: pa.Table, z_threshold: float) -> pa.Table:
    """Apply iterative sigma clipping to all coins at once, skipping coins that have converged."""
    coin_idx = get_coin_indices(table)
    returns = table["daily_return"].to_numpy()
    counts = np.bincount(coin_idx)
    kept_counts = counts.copy()
    iterations = np.zeros(len(counts), np.int32)
    final_stddev = np.zeros(len(counts))
    while len(coin_idx):
        mean = np.bincount(coin_idx, returns, len(counts)) / kept_counts
        abs_deviation = np.abs(returns - mean[coin_idx])
        stddev = np.sqrt(
            np.bincount(coin_idx, abs_deviation**2, len(counts))
            / np.maximum(kept_counts - 1, 1)
        )
        stddev[stddev <= np.abs(mean) * ROUNDING_TOLERANCE * kept_counts] = 0
        final_stddev[coin_idx] = stddev[coin_idx]
        is_outlier = (
            abs_deviation > z_threshold * stddev[coin_idx] * (1 + ROUNDING_TOLERANCE)
        ) & (stddev[coin_idx] > 0)
        outlier_counts = np.bincount(coin_idx[is_outlier], minlength=len(counts))
        kept_counts -= outlier_counts
        iterations += outlier_counts > 0
        is_active = ~is_outlier & (outlier_counts[coin_idx] > 0)
        coin_idx = coin_idx[is_active]
        returns = returns[is_active]
    coin_ids = table["coin_id"].take(np.cumsum(counts) - 1)
    return pa.table(
        {
            "coin_id": coin_ids,
            "return_count": counts,
            "kept_count": kept_counts,
            "rounds": iterations,
            "deviation": final_stddev,
        }
    )


def robust_volatility(prices: DataFrame, z_threshold: float = 4.0) -> DataFrame:
    """Compute annualised volatility excluding outliers, for coins with at least ``MIN_RETURNS`` returns.

    Returns more than ``z_threshold`` standard deviations from the mean are removed iteratively until none remain.
    """
    if z_threshold < 1:
        raise ValueError("A limit below one deviation could drop every return.")
    returns = (
        series.with_returns(prices)
        .select("coin_id", "price_date", "daily_return")
        .dropna()
    )
    schema = "coin_id string, return_count bigint, kept_count bigint, rounds int, deviation double"
    return (
        map_coin_batches(
            returns, lambda table: _remove_outliers(table, z_threshold), schema
        )
        .where(col("return_count") >= MIN_RETURNS)
        .withColumn(
            "annualised_volatility_pct", annualised_volatility_pct(col("deviation"))
        )
        .drop("deviation")
    )
