"""Window and partitioning helpers for per-coin daily time series.

A coin has at most one row per date, so a window partition is bounded by the number of dates
regardless of table size. Windows, joins and aggregates by ``coin_id`` share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, zeroifnull

from wickline.functions.numbers import percent_change, relative_change


def coin_window() -> WindowSpec:
    return Window.partitionBy("coin_id").orderBy("price_date")


def cumulative_window() -> WindowSpec:
    return coin_window().rowsBetween(Window.unboundedPreceding, 0)


def trailing_window(num_rows: int) -> WindowSpec:
    return coin_window().rowsBetween(1 - num_rows, 0)


def latest_date(prices: DataFrame) -> Column:
    """Return the table's maximum date as a scalar subquery that Spark can push down into a scan."""
    return prices.agg(F.max("price_date")).scalar()


def filter_coins(df: DataFrame, coin_ids: str | Sequence[str] | None) -> DataFrame:
    """Filter to one or more coins, or return all rows if ``coin_ids`` is ``None``."""
    if coin_ids is None:
        return df
    return df.where(
        col("coin_id").isin([coin_ids] if isinstance(coin_ids, str) else list(coin_ids))
    )


def partition_closes_by_coin(prices: DataFrame, *extra_columns: Column) -> DataFrame:
    """Partition and sort closes for coin windows. Caching the result lets several analyses share one shuffle."""
    closes = prices.select("coin_id", "price_date", "close_price", *extra_columns)
    return closes.repartition("coin_id").sortWithinPartitions("coin_id", "price_date")


def partition_coins_by_id(coins: DataFrame) -> DataFrame:
    """Co-partition coins with ``partition_closes_by_coin``. With both cached, a join needs no shuffle or broadcast."""
    return coins.repartition("coin_id").sortWithinPartitions("coin_id").hint("merge")


def range_partition_by_coin(prices: DataFrame) -> DataFrame:
    """Range-partition by coin so that one shuffle serves both the coin windows and a final sort by coin and date."""
    return prices.repartitionByRange("coin_id")


def _with_price_changes(prices: DataFrame) -> DataFrame:
    return prices.withColumns(
        {
            "price_change": expr("close_price - previous_close"),
            "daily_return": relative_change("close_price", "previous_close"),
            "daily_return_pct": percent_change("close_price", "previous_close"),
        }
    )


def _with_previous_row(prices: DataFrame) -> DataFrame:
    window = coin_window()
    return prices.withColumns(
        {
            "previous_date": lag("price_date").over(window),
            "previous_close": lag("close_price").over(window),
        }
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Compute returns against the coin's previous row, regardless of date gaps.

    Adds ``previous_date``, ``previous_close``, ``price_change``, the unrounded ``daily_return`` and
    the rounded ``daily_return_pct``. A null close makes both its own return and the next one null.
    """
    return _with_price_changes(_with_previous_row(prices))


def with_one_day_returns(prices: DataFrame) -> DataFrame:
    """Like ``with_returns``, but returns are null unless the previous row is exactly one day earlier."""
    previous_day_close = expr(
        "IF(datediff(price_date, previous_date) = 1, previous_close, NULL)"
    )
    return _with_price_changes(
        _with_previous_row(prices).withColumn("previous_close", previous_day_close)
    )


def with_drawdown(prices: DataFrame) -> DataFrame:
    """Add the running maximum close as ``peak_price``, plus ``drawdown`` and the rounded ``drawdown_pct``."""
    return prices.withColumn(
        "peak_price", F.max("close_price").over(cumulative_window())
    ).withColumns(
        {
            "drawdown": relative_change("close_price", "peak_price"),
            "drawdown_pct": percent_change("close_price", "peak_price"),
        }
    )


def with_trailing_closes(prices: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Add ``sum_<n>`` and ``count_<n>`` of the non-null closes in the last ``n`` rows, for each span.

    Uses differences of running totals, which are exact for decimals, so the cost does not grow with the span.
    """
    running_window = cumulative_window()
    window = coin_window()
    running_totals = prices.withColumns(
        {
            "_sum": F.sum("close_price").over(running_window),
            "_count": count("close_price").over(running_window),
        }
    )
    trailing_totals = {
        f"{agg_name}_{span}": col(f"_{agg_name}")
        - zeroifnull(lag(f"_{agg_name}", span).over(window))
        for span in spans
        for agg_name in ("sum", "count")
    }
    return running_totals.withColumns(trailing_totals).drop("_sum", "_count")


def complete_mean(span: int) -> Column:
    """Return the unrounded moving average, or null unless all ``span`` closes exist.

    Requires the columns added by ``with_trailing_closes``.
    """
    return expr(
        f"IF(count_{span} = {span}, double(sum_{span}) / {span}, NULL) AS ma{span}"
    )
