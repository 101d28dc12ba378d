"""Market-wide analytics: breadth, top movers, rankings, indices and correlations.

The number of coins per date or category is unbounded, so they are never sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    lag,
    percentile_approx,
    product,
    row_number,
    trunc,
    when,
)

from wickline.functions.dates import format_year_month
from wickline.functions.numbers import LARGE_DROP_PCT
from wickline.functions.statistics import correlation
from wickline.operators import series
from wickline.operators.ranking import exact_median, with_descending_rank
from wickline.operators.risk import MIN_RETURNS
from wickline.session import materialize, shuffle_partitions

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def market_breadth(prices: DataFrame) -> DataFrame:
    """Summarise the distribution of one-day returns across coins for each date.

    Null returns are excluded from the rising, falling and flat counts.
    """
    is_large_drop = (col("daily_return_pct") <= LARGE_DROP_PCT).alias("is_large_drop")
    returns = materialize(
        series.with_one_day_returns(prices).select(
            "price_date", "daily_return", is_large_drop
        )
    )
    counts = returns.groupBy("price_date").agg(
        count("*").alias("coin_count"),
        expr("count_if(daily_return > 0) AS rising"),
        expr("count_if(daily_return < 0) AS falling"),
        expr("count_if(daily_return = 0) AS flat"),
        count_if("is_large_drop").alias("large_drops"),
    )
    medians = exact_median(returns, "price_date", "daily_return", "median")
    return counts.join(medians, "price_date", "left").selectExpr(
        *counts.columns,
        "median * 100 AS median_return_pct",
        "sum(rising - falling) OVER (ORDER BY price_date) AS running_balance",
    )


def top_movers(prices: DataFrame, coins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers by one-day return for each date.

    Ties are broken by ``coin_id``. Each task shuffles only its local top rows for each date.
    """
    # Sort by the double first: it resolves nearly every comparison and is much cheaper than the decimal.
    sort_keys = [
        expr(magnitude).desc()
        for magnitude in ("abs(double(return_pct))", "abs(return_pct)")
    ]
    rank_window = Window.partitionBy("price_date", "gains").orderBy(
        *sort_keys, "coin_id"
    )
    return (
        series.with_one_day_returns(prices)
        .withColumnRenamed("daily_return_pct", "return_pct")
        .join(coins, "coin_id")
        .withColumn("gains", col("return_pct") > 0)
        .withColumn("place", row_number().over(rank_window))
        .where(f"place <= {top_n} AND return_pct <> 0")
        .withColumn("side", expr("IF(gains, 'gainer', 'loser')"))
        .select(
            "price_date",
            "side",
            "place",
            "coin_id",
            "name",
            "close_price",
            "return_pct",
        )
    )


def market_cap_ranks(prices: DataFrame) -> DataFrame:
    """Compute each coin's market cap rank and market share for every date.

    Only positive caps are ranked and ties share a rank. A positive ``rank_change`` means the coin moved up.
    """
    caps = prices.where("market_cap > 0").select("coin_id", "price_date", "market_cap")
    # Safe to broadcast: there is only one row per calendar day.
    daily_totals = broadcast(
        caps.groupBy("price_date").agg(expr("double(sum(market_cap)) AS total"))
    )
    window = series.coin_window()
    ranked_previous_day = lag("price_date").over(window) == date_sub("price_date", 1)
    return (
        with_descending_rank(
            caps,
            "cap_rank",
            "market_cap",
            group="price_date",
            identity="coin_id",
            by_range=True,
        )
        # Fix the partition count: AQE coalesces by compressed size, which would put more rows into each sort.
        .repartition(shuffle_partitions(prices.sparkSession), "coin_id")
        .withColumn(
            "rank_change",
            when(ranked_previous_day, lag("cap_rank").over(window) - col("cap_rank")),
        )
        .join(daily_totals, "price_date")
        .selectExpr(
            *caps.columns,
            "cap_rank",
            "double(market_cap) * 100 / total AS share_pct",
            "rank_change",
        )
    )


def category_index(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Compute a daily price index for each category.

    Constituents are weighted by the previous day's market cap, and the index compounds from a base of 100.
    """
    constituents = (
        series.with_one_day_returns(
            prices.withColumn("cap", col("market_cap").cast("double"))
        )
        .withColumn("weight", lag("cap").over(series.coin_window()))
        .where("close_price > 0 AND previous_close > 0 AND weight > 0")
    )
    category_window = Window.partitionBy("category").orderBy("price_date")
    return (
        constituents.join(coins, "coin_id")
        .groupBy("category", "price_date")
        .agg(
            count("*").alias("member_count"),
            expr("sum(weight * daily_return) / sum(weight) * 100 AS return_pct"),
            expr(
                "sum(weight * double(close_price) / double(previous_close)) / sum(weight) AS growth"
            ),
        )
        .withColumn("index_level", product("growth").over(category_window) * 100)
        .drop("growth")
    )


def top_coin_correlations(prices: DataFrame, top_n: int = 100) -> DataFrame:
    """Compute pairwise return correlations for the ``top_n`` coins by market cap on the latest date.

    All of them have a row on that date, so the self-join yields every pair, even with no overlapping returns.
    """
    top_coins = (
        prices.where(
            (col("price_date") == series.latest_date(prices)) & (col("market_cap") > 0)
        )
        .orderBy(desc("market_cap"), "coin_id")
        .limit(top_n)
        .select("coin_id")
    )
    returns = (
        series.with_one_day_returns(prices.join(broadcast(top_coins), "coin_id"))
        .select("price_date", "coin_id", "daily_return")
        .repartition(shuffle_partitions(prices.sparkSession), "price_date")
    )
    pairs = (
        returns.toDF("price_date", "coin_a", "return_a")
        .join(returns.toDF("price_date", "coin_b", "return_b"), "price_date")
        .where("coin_a < coin_b")
        .selectExpr(
            "coin_a",
            "coin_b",
            "nvl2(return_b, return_a, NULL) AS a",
            "nvl2(return_a, return_b, NULL) AS b",
        )
    )
    return pairs.groupBy("coin_a", "coin_b").agg(
        count("a").alias("shared_days"),
        when(count("a") >= MIN_RETURNS, correlation("a", "b")).alias("correlation"),
    )


def approx_return_quantiles(
    prices: DataFrame, coins: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute five approximate quantiles of daily returns per category and month.

    Uses mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("daily_return", list(_QUANTILES.values()), accuracy)
    return (
        series.with_returns(prices)
        .join(coins, "coin_id")
        .groupBy("category", trunc("price_date", "month").alias("month"))
        .agg(count("daily_return").alias("return_count"), quantiles.alias("quantiles"))
        .where("return_count > 0")
        .select(
            "category",
            format_year_month("month").alias("month"),
            "return_count",
            *(
                expr(f"quantiles[{index}] AS {name}")
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )
