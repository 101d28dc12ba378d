"""Queries for per-coin risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import risk
from wickline.schemas import BENCHMARK_COIN, COINS, DAILY_PRICES
from wickline.sources.tables import read_table, read_tables


def coin_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each coin's return, volatility, Sharpe ratio, drawdown and category rank."""
    return risk.coin_scorecard(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's volatility and Sharpe ratio over a rolling window of 30 returns."""
    return risk.rolling_risk(read_table(spark, data_dir, DAILY_PRICES))


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's historical one-day value at risk and expected shortfall at 95% confidence."""
    return risk.tail_risk(read_table(spark, data_dir, DAILY_PRICES))


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_COIN
) -> DataFrame:
    """Compute each coin's beta, alpha and correlation against the benchmark coin."""
    return risk.benchmark_beta(read_table(spark, data_dir, DAILY_PRICES), benchmark)


def robust_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's volatility, excluding outlier returns caused by bad ticks."""
    return risk.robust_volatility(read_table(spark, data_dir, DAILY_PRICES))
