"""Market-wide queries: daily statistics, category aggregates and event studies."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import events, market
from wickline.schemas import COINS, DAILY_PRICES, MARKET_EVENTS
from wickline.sources.tables import read_table, read_tables


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts, the median return and the cumulative advance-decline line."""
    return market.market_breadth(read_table(spark, data_dir, DAILY_PRICES))


def top_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """List each day's top gainers and losers (ten of each by default)."""
    return market.top_movers(*read_tables(spark, data_dir, DAILY_PRICES, COINS), places)


def market_cap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by market cap for each day, with their market share and rank change."""
    return market.market_cap_ranks(read_table(spark, data_dir, DAILY_PRICES))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price index for each category, weighted by market cap."""
    return market.category_index(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def top_coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations for the 100 largest coins."""
    return market.top_coin_correlations(read_table(spark, data_dir, DAILY_PRICES))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per category and month."""
    return market.approx_return_quantiles(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS)
    )


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return across all coins by event type and day offset, within 30 days of each event."""
    return events.event_study(
        *read_tables(spark, data_dir, MARKET_EVENTS, DAILY_PRICES)
    )


def worst_event_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event with the worst one-day return for each coin."""
    return events.worst_event_per_coin(
        *read_tables(spark, data_dir, MARKET_EVENTS, DAILY_PRICES)
    )


def event_window_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each coin's closes within 30 days of each event, tolerating missing days."""
    return events.event_window_range(
        *read_tables(spark, data_dir, MARKET_EVENTS, DAILY_PRICES)
    )
