"""The fifteen standard analyses, as individual queries and as a job that writes the full report."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.numbers import LARGE_DROP_PCT
from wickline.functions.statistics import DAYS_PER_YEAR
from wickline.operators import analyses, events, reports, series
from wickline.schemas import BENCHMARK_COIN, COINS, DAILY_PRICES, MARKET_EVENTS
from wickline.session import cached
from wickline.sources.tables import open_output_warehouse, read_table, read_tables
from wickline.sources.warehouse import replace


def coin_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracked coins by name."""
    return analyses.coin_catalog(read_table(spark, data_dir, COINS))


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days with price data and the date range per coin name."""
    return analyses.data_coverage(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's close on the latest date in the whole table, highest price first."""
    return analyses.latest_snapshot(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, highest and lowest close per coin name."""
    return analyses.price_summary(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def best_worst_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best and worst daily return per coin name."""
    return analyses.best_worst_day(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def up_down_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the up days and down days per coin name."""
    return analyses.up_down_days(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def large_drop_days(
    spark: SparkSession, data_dir: str, threshold_pct: float = LARGE_DROP_PCT
) -> DataFrame:
    """Count the days with a large price drop (5% or more by default) per coin name."""
    return analyses.large_drop_days(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS), threshold_pct
    )


def monthly_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily return per coin name and calendar month."""
    return analyses.monthly_avg_return(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS)
    )


def volatility(
    spark: SparkSession, data_dir: str, periods: int = DAYS_PER_YEAR
) -> DataFrame:
    """Rank coin names by daily and annualised volatility."""
    return analyses.volatility(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS), periods
    )


def sharpe_ratio(
    spark: SparkSession, data_dir: str, periods: int = DAYS_PER_YEAR
) -> DataFrame:
    """Rank coin names by annualised Sharpe ratio."""
    return analyses.sharpe_ratio(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS), periods
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum drawdown from the running peak per coin name, largest drawdown first."""
    return analyses.max_drawdown(*read_tables(spark, data_dir, DAILY_PRICES, COINS))


def moving_averages(
    spark: SparkSession,
    data_dir: str,
    coin_id: str | None = None,
    spans: Sequence[int] = (7, 30),
) -> DataFrame:
    """Compute moving averages of the close (7 and 30 rows by default) for one coin or, if omitted, all coins."""
    return analyses.moving_averages(
        series.filter_coins(read_table(spark, data_dir, DAILY_PRICES), coin_id), spans
    )


def week_over_week(spark: SparkSession, data_dir: str, rows_back: int = 7) -> DataFrame:
    """Compare each close with the coin's close ``rows_back`` rows earlier."""
    return analyses.week_over_week(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS), rows_back
    )


def event_window(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_COIN, days: int = 30
) -> DataFrame:
    """Return the benchmark coin's close on each event date and ``days`` days before and after it."""
    return events.event_window(
        *read_tables(spark, data_dir, MARKET_EVENTS, DAILY_PRICES), benchmark, days
    )


def event_day_move(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_COIN
) -> DataFrame:
    """Rank events by the benchmark coin's return on the event date, largest drop first."""
    return events.event_day_move(
        *read_tables(spark, data_dir, MARKET_EVENTS, DAILY_PRICES), benchmark
    )


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK_COIN,
) -> DataFrame:
    """Write all fifteen analyses from one snapshot of the tables in a single commit; return their row counts."""
    stored_prices, coins, market_events = read_tables(
        spark, data_dir, DAILY_PRICES, COINS, MARKET_EVENTS
    )
    with cached(series.partition_closes_by_coin(stored_prices)) as prices:
        results = reports.build_all_analyses(prices, coins, market_events, benchmark)
        written_tables = open_output_warehouse(spark, output_dir).commit(
            *map(replace, results, results.values())
        )
    row_counts = [
        df.selectExpr(
            f"'{name}' AS analysis", f"{ordinal} AS ordinal", "count(*) AS row_count"
        )
        for ordinal, (name, df) in enumerate(written_tables.items(), start=1)
    ]
    return reduce(DataFrame.union, row_counts)
