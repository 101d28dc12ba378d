"""Model-based and iterative queries: similarity, portfolios, forecasts, risk profiles, bad ticks and regimes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickline.models import (
    bad_ticks,
    forecasts,
    neighbours,
    portfolio,
    profiles,
    regimes,
)
from wickline.schemas import CANDLES, COINS, DAILY_PRICES, MARKET_EVENTS, MARKET_POINTS
from wickline.sources.tables import open_output_warehouse, read_table, read_tables
from wickline.sources.warehouse import replace

logger = logging.getLogger(__name__)


def comoving_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group coins with highly correlated recent returns, such as wrapped and bridged versions of an asset."""
    return neighbours.comoving_groups(
        read_table(spark, data_dir, DAILY_PRICES), threshold
    )


def similar_coins(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find the ``peers`` nearest neighbours of each currently traded coin, based on its last 60 returns."""
    return neighbours.similar_coins(read_table(spark, data_dir, DAILY_PRICES), peers)


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio weights that give every currently traded coin an equal risk contribution."""
    return portfolio.risk_parity_weights(read_table(spark, data_dir, DAILY_PRICES))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors from recent returns, with each coin's factor exposures."""
    return portfolio.market_factors(read_table(spark, data_dir, DAILY_PRICES))


def _publish(
    spark: SparkSession,
    name: str,
    forecast: forecasts.ForecastResult,
    output_dir: str | None,
) -> DataFrame:
    """Write the predictions to the table ``name`` and the evaluation metrics to ``<name>_quality``."""
    written_tables = open_output_warehouse(spark, output_dir).commit(
        replace(name, forecast.rows), replace(f"{name}_quality", forecast.quality)
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Tested %s: %s", name, written_tables[f"{name}_quality"].first().asDict()
        )
    return written_tables[name]


def volatility_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each coin's volatility over its next seven rows and evaluate the model on the last 60 days."""
    forecast = forecasts.volatility_forecast(read_table(spark, data_dir, DAILY_PRICES))
    return _publish(spark, "volatility_forecast", forecast, output_dir)


def large_drop_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that a coin's next return is -5% or worse and evaluate on the last 60 days."""
    forecast = forecasts.large_drop_forecast(read_table(spark, data_dir, DAILY_PRICES))
    return _publish(spark, "large_drop_forecast", forecast, output_dir)


def coin_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five risk profiles by volatility, drawdown and share of up days."""
    return profiles.coin_risk_clusters(read_table(spark, data_dir, DAILY_PRICES))


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each coin's category from its price behaviour, without using its own label."""
    return profiles.category_prediction(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS)
    )


def bad_tick_detection(spark: SparkSession, data_dir: str, reach: int = 5) -> DataFrame:
    """Model each coin's normal intraday price moves and flag the candles that are bad ticks from the source."""
    return bad_ticks.bad_tick_detection(
        *read_tables(spark, data_dir, CANDLES, MARKET_POINTS), reach=reach
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day as calm, stressed or rally, and attach the nearest event to each regime change."""
    return regimes.market_regimes(
        *read_tables(spark, data_dir, DAILY_PRICES, MARKET_EVENTS)
    )
