"""Dashboard datasets, as individual queries and as a refresh job that publishes them together."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import dashboard, reports, series
from wickline.schemas import COINS, DAILY_PRICES, MARKET_EVENTS
from wickline.session import cached
from wickline.sources.tables import open_output_warehouse, read_table, read_tables
from wickline.sources.warehouse import replace

# Maps each published dataset to a SQL expression for the array of dates in one row.
_DATES = {
    "latest_price_change": "array(price_date)",
    "price_history": "price_dates",
    "moving_average_panel": "array(price_date)",
    "event_listing": "array(Date)",
}


def _read_enriched_prices(
    spark: SparkSession, data_dir: str, coin_ids: str | Sequence[str] | None = None
) -> DataFrame:
    return series.filter_coins(
        dashboard.enrich(*read_tables(spark, data_dir, DAILY_PRICES, COINS)), coin_ids
    )


def enriched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each coin's name and symbol to its closes, ordered by date."""
    return _read_enriched_prices(spark, data_dir).orderBy("price_date", "coin_id")


def latest_price_change(
    spark: SparkSession, data_dir: str, coin_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return each selected coin's latest close and change, with display strings for its dashboard tile."""
    return dashboard.latest_price_change(
        _read_enriched_prices(spark, data_dir, coin_ids)
    )


def price_history(
    spark: SparkSession, data_dir: str, coin_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return each selected coin's full close price series for charting."""
    return dashboard.price_history(_read_enriched_prices(spark, data_dir, coin_ids))


def moving_average_panel(
    spark: SparkSession, data_dir: str, coin_id: str | None = None
) -> DataFrame:
    """Return closes for one coin or all coins, with 7-row and 30-row moving averages over full windows only."""
    return dashboard.moving_average_panel(
        _read_enriched_prices(spark, data_dir, coin_id)
    )


def event_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the market events by date, with columns renamed for display."""
    return dashboard.event_listing(read_table(spark, data_dir, MARKET_EVENTS))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all four datasets from one snapshot in a single commit; return their row counts and date ranges."""
    prices, coins, events = read_tables(
        spark, data_dir, DAILY_PRICES, COINS, MARKET_EVENTS
    )
    with cached(series.partition_closes_by_coin(prices)) as closes:
        datasets = reports.build_dashboard_datasets(closes, coins, events)
        written_tables = open_output_warehouse(spark, output_dir).commit(
            *map(replace, datasets, datasets.values())
        )
    summaries = [
        df.selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"min(array_min({_DATES[name]})) AS first_date",
            f"max(array_max({_DATES[name]})) AS last_date",
        )
        for name, df in written_tables.items()
    ]
    return reduce(DataFrame.union, summaries)
