"""Standard analyses of stored prices: coverage, returns, risk and trends per coin name.

Returns and peaks are always computed per coin. Coins that share a name are then combined with partial
aggregation, so a name shared by many coins does not cause skew. The coin table grows with the data,
so Spark decides from its size whether to broadcast it. Every sort ends with a unique tie-breaker
column, because tied rows would all go to one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    lag,
)

from wickline.functions.dates import format_year_month
from wickline.functions.numbers import LARGE_DROP_PCT, percent_change, rounded_mean
from wickline.functions.statistics import (
    DAYS_PER_YEAR,
    annualised_volatility_pct,
    deviation,
    sharpe,
)
from wickline.operators import series
from wickline.schemas import AMOUNT_TYPE


def _with_coin_name(df: DataFrame, coins: DataFrame) -> DataFrame:
    return df.join(coins.select("coin_id", "name"), "coin_id")


def coin_catalog(coins: DataFrame) -> DataFrame:
    """List all coins, with or without prices, ordered by name."""
    return coins.select("coin_id", "name", "symbol", "category").orderBy(
        "name", "coin_id"
    )


def data_coverage(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the price row count and date range for each coin name.

    Rows with a null close are counted; names without prices are excluded.
    """
    per_coin = prices.groupBy("coin_id").agg(
        count("*").alias("days"),
        F.min("price_date").alias("first"),
        F.max("price_date").alias("last"),
    )
    return (
        _with_coin_name(per_coin, coins)
        .groupBy("name")
        .agg(
            F.sum("days").alias("days_of_data"),
            F.min("first").alias("earliest_date"),
            F.max("last").alias("latest_date"),
        )
        .orderBy(desc("days_of_data"), "name")
    )


def latest_snapshot(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the closing prices on the table's latest date.

    Coins whose prices end before that date are excluded.
    """
    return (
        prices.where(col("price_date") == series.latest_date(prices))
        .join(coins, "coin_id")
        .orderBy(desc_nulls_first("close_price"), "coin_id")
        .select("name", "symbol", "price_date", "close_price")
    )


def price_summary(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Return the mean, highest and lowest close for each coin name.

    All three metrics use closing prices, not the daily highs and lows.
    """
    per_coin = prices.groupBy("coin_id").agg(
        F.sum("close_price").alias("total"),
        count("close_price").alias("closes"),
        F.max("close_price").alias("highest"),
        F.min("close_price").alias("lowest"),
    )
    return (
        _with_coin_name(per_coin, coins)
        .groupBy("name")
        .agg(
            rounded_mean("sum(total)", "sum(closes)").alias("avg_price"),
            F.max("highest").cast(AMOUNT_TYPE).alias("highest_price"),
            F.min("lowest").cast(AMOUNT_TYPE).alias("lowest_price"),
        )
        .orderBy(desc_nulls_first("avg_price"), "name")
    )


def compute_return_metrics(
    prices: DataFrame, coins: DataFrame, threshold_pct: float = LARGE_DROP_PCT
) -> DataFrame:
    """Aggregate return and drawdown metrics to one row per coin name.

    Column pruning means a single analysis computes only the metrics it uses. To share one scan of the prices
    across several analyses, materialize this result and pass it as ``figures``.
    """
    return (
        _with_coin_name(series.with_drawdown(series.with_returns(prices)), coins)
        .groupBy("name")
        .agg(
            F.max("daily_return_pct").alias("best_day_pct"),
            F.min("daily_return_pct").alias("worst_day_pct"),
            count("price_change").alias("compared_days"),
            expr("count_if(price_change > 0) AS positive_days"),
            expr("count_if(price_change < 0) AS negative_days"),
            count_if(col("daily_return_pct") <= threshold_pct).alias(
                "days_dropped_5pct_or_more"
            ),
            F.min("drawdown_pct").alias("max_drawdown_pct"),
            *_return_moments(),
        )
    )


def _return_moments() -> tuple[Column, Column]:
    return avg("daily_return").alias("mean"), deviation("daily_return").alias(
        "deviation"
    )


def best_worst_day(
    prices: DataFrame, coins: DataFrame, *, figures: DataFrame | None = None
) -> DataFrame:
    """Return the highest and lowest rounded daily return for each coin name with at least one return."""
    return (
        (figures or compute_return_metrics(prices, coins))
        .where("best_day_pct IS NOT NULL")
        .select("name", "best_day_pct", "worst_day_pct")
        .orderBy(desc("best_day_pct"), "name")
    )


def up_down_days(
    prices: DataFrame, coins: DataFrame, *, figures: DataFrame | None = None
) -> DataFrame:
    """Return the positive and negative day counts, and the percentage of positive days, for each coin name.

    Flat days are included in the denominator.
    """
    positive_pct = rounded_mean("100 * positive_days", "compared_days", places=1)
    return (
        (figures or compute_return_metrics(prices, coins))
        .where("compared_days > 0")
        .select(
            "name",
            "positive_days",
            "negative_days",
            positive_pct.cast("decimal(4,1)").alias("positive_day_pct"),
        )
        .orderBy(desc("positive_day_pct"), "name")
    )


def large_drop_days(
    prices: DataFrame,
    coins: DataFrame,
    threshold_pct: float = LARGE_DROP_PCT,
    *,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Count the days with a return at or below ``threshold_pct``, for each coin name that has any.

    Returns are rounded first, so -4.995% counts as -5%. ``threshold_pct`` is ignored if ``figures`` is given.
    """
    return (
        (figures or compute_return_metrics(prices, coins, threshold_pct))
        .where("days_dropped_5pct_or_more > 0")
        .select("name", "days_dropped_5pct_or_more")
        .orderBy(desc("days_dropped_5pct_or_more"), "name")
    )


def monthly_avg_return(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Compute the mean daily return for each coin name and month.

    A month's first return is relative to the last close before that month. Returns are not compounded. They are
    summed as decimals, so a mean exactly halfway between two hundredths rounds away from zero.
    """
    returns = series.with_returns(prices).selectExpr(
        "coin_id",
        "trunc(price_date, 'month') AS month_start",
        "try_divide(price_change * 100, previous_close) AS percent",
    )
    mean_return = expr("try_divide(sum(percent), count(percent))").cast(AMOUNT_TYPE)
    return (
        _with_coin_name(returns, coins)
        .groupBy("name", "month_start")
        .agg(mean_return.alias("avg_monthly_return_pct"))
        .select(
            "name",
            format_year_month("month_start").alias("month"),
            "avg_monthly_return_pct",
        )
        .orderBy("name", "month")
    )


def volatility(
    prices: DataFrame,
    coins: DataFrame,
    periods: int = DAYS_PER_YEAR,
    *,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Compute the daily and annualised volatility for each coin name, in percent.

    Uses the sample standard deviation of daily returns, which is null for a name with a single return.
    """
    daily_stddev = col("deviation")
    return (
        (figures or compute_return_metrics(prices, coins))
        .where("mean IS NOT NULL")
        .select(
            "name",
            F.round(daily_stddev * 100, 4).alias("daily_volatility_pct"),
            F.round(annualised_volatility_pct(daily_stddev, periods), 2).alias(
                "annualised_volatility_pct"
            ),
        )
        .orderBy(desc_nulls_first("annualised_volatility_pct"), "name")
    )


def sharpe_ratio(
    prices: DataFrame,
    coins: DataFrame,
    periods: int = DAYS_PER_YEAR,
    *,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Compute the annualised Sharpe ratio (mean return over standard deviation) for each coin name.

    The ratio is null for a name with a single return, or whose returns are all equal.
    """
    return (
        (figures or compute_return_metrics(prices, coins))
        .where("mean IS NOT NULL")
        .select(
            "name", sharpe(col("mean"), col("deviation"), periods).alias("sharpe_ratio")
        )
        .orderBy(desc_nulls_first("sharpe_ratio"), "name")
    )


def max_drawdown(
    prices: DataFrame, coins: DataFrame, *, figures: DataFrame | None = None
) -> DataFrame:
    """Compute the maximum drawdown from a running peak for each coin name.

    The result is a negative percentage: 0 if the price never fell, null if there is no usable close.
    """
    return (
        (figures or compute_return_metrics(prices, coins))
        .select("name", "max_drawdown_pct")
        .orderBy(asc_nulls_last("max_drawdown_pct"), "name")
    )


def moving_averages(prices: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Return every price row with a rounded trailing moving average of the close for each span.

    Spans count rows, not calendar days, and a coin's first rows use a partial window.
    """
    average_cols = [
        rounded_mean(f"sum_{span}", f"count_{span}").alias(f"ma_{span}day")
        for span in spans
    ]
    return (
        series.with_trailing_closes(series.range_partition_by_coin(prices), spans)
        .select("coin_id", "price_date", "close_price", *average_cols)
        .orderBy("coin_id", "price_date")
    )


def week_over_week(
    prices: DataFrame, coins: DataFrame, rows_back: int = 7
) -> DataFrame:
    """Return every price row with its percentage change from the coin's close ``rows_back`` rows earlier.

    The lag counts rows, not calendar days, and the change is computed from the unrounded base price.
    """
    return (
        series.range_partition_by_coin(_with_coin_name(prices, coins))
        .withColumn("base", lag("close_price", rows_back).over(series.coin_window()))
        .orderBy("coin_id", "price_date")
        .select(
            "name",
            "price_date",
            "close_price",
            col("base").cast(AMOUNT_TYPE).alias(f"price_{rows_back}days_ago"),
            percent_change("close_price", "base").alias("wow_pct_change"),
        )
    )
