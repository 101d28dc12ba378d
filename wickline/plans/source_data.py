"""Queries on raw source data: landed API responses and the intraday feeds."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import feeds, responses
from wickline.schemas import CANDLES, MARKET_POINTS, PAYLOADS
from wickline.sources.tables import read_table, read_tables


def decode_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid OHLC responses into one row per candle."""
    return responses.decode_ohlc(read_table(spark, data_dir, PAYLOADS))


def decode_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid market chart responses into volumes and market caps matched by timestamp."""
    return responses.decode_market_chart(read_table(spark, data_dir, PAYLOADS))


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fetches that cannot be loaded, with the failure reason and whether a later run succeeded."""
    return responses.failed_fetches(read_table(spark, data_dir, PAYLOADS))


def merge_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the feeds to daily rows as the loader does, keeping the first candle, volume and market cap."""
    return feeds.merge_feed_days(*read_tables(spark, data_dir, CANDLES, MARKET_POINTS))


def candles_with_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each current candle to the coin's latest market cap within the preceding 24 hours."""
    return feeds.candles_with_market_cap(
        *read_tables(spark, data_dir, CANDLES, MARKET_POINTS)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of coins and candles in the feed, per day and per month."""
    return feeds.approx_feed_coverage(read_table(spark, data_dir, CANDLES))


def loader_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed fetches per loader run, to surface source outages and rate limiting."""
    return responses.loader_run_summary(read_table(spark, data_dir, PAYLOADS))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise candle arrival latency per day, which shows how long the day's bars stayed provisional."""
    return feeds.feed_latency(read_table(spark, data_dir, CANDLES))
