"""Queries for per-coin price trends."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import trends
from wickline.schemas import DAILY_PRICES
from wickline.sources.tables import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's price change and return relative to the coin's previous row."""
    return trends.daily_returns(read_table(spark, data_dir, DAILY_PRICES))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak and drawdown for each price row."""
    return trends.drawdown_series(read_table(spark, data_dir, DAILY_PRICES))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into monthly bars with month-on-month returns."""
    return trends.monthly_bars(read_table(spark, data_dir, DAILY_PRICES))


def filled_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each coin's close over every calendar day of its history."""
    return trends.filled_calendar(read_table(spark, data_dir, DAILY_PRICES))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a coin's 7-row moving average crosses its 30-row moving average."""
    return trends.moving_average_crossovers(read_table(spark, data_dir, DAILY_PRICES))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each coin's drawdown periods with their peak, trough and recovery."""
    return trends.drawdown_episodes(read_table(spark, data_dir, DAILY_PRICES))


def return_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's longest streak of up days and of down days."""
    return trends.return_streaks(read_table(spark, data_dir, DAILY_PRICES))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a coin's volume exceeded three times its trailing median."""
    return trends.volume_spikes(read_table(spark, data_dir, DAILY_PRICES))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's exponential moving averages with spans of 7 and 30 rows."""
    return trends.exponential_averages(read_table(spark, data_dir, DAILY_PRICES))


def bull_bear_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each coin's history into bull and bear phases using a 20% reversal threshold."""
    return trends.bull_bear_phases(read_table(spark, data_dir, DAILY_PRICES))
