"""Data quality checks on stored prices that go beyond the table constraints."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    date_sub,
    datediff,
    expr,
    greatest,
    lead,
    least,
    lit,
)

from wickline.operators import feeds, series
from wickline.schemas import PRICE_KEY

_PRICE_RULES = {
    "no_close": "close_price IS NULL",
    "price_not_positive": "least(open_price, close_price, high_price, low_price) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": (
        "greatest(open_price, close_price) > high_price OR least(open_price, close_price) < low_price"
    ),
    "negative_amount": "volume < 0 OR market_cap < 0",
}


def price_quality_audit(prices: DataFrame) -> DataFrame:
    """Return one row per price row and violated rule. A comparison with null is not a violation."""
    any_violation_sql = " OR ".join(
        f"({condition})" for condition in _PRICE_RULES.values()
    )
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in _PRICE_RULES.items()
    )
    return (
        prices.where(any_violation_sql)
        .selectExpr("price_id", f"explode(array({violations_sql})) AS rule", *PRICE_KEY)
        .where("rule IS NOT NULL")
    )


def coverage_gaps(prices: DataFrame, until: Column | None = None) -> DataFrame:
    """Return one row per range of consecutive days on which a coin has no price row.

    Daily rows are expected from each coin's first date through ``until``, by default the table's latest date.
    """
    day_before_next = date_sub(lead("price_date").over(series.coin_window()), 1)
    return (
        prices.withColumn("closed_on", day_before_next)
        .withColumn(
            "gap_end",
            coalesce(
                "closed_on", series.latest_date(prices) if until is None else until
            ),
        )
        .where("gap_end > price_date")
        .selectExpr(
            "coin_id",
            "date_add(price_date, 1) AS gap_start",
            "gap_end",
            "datediff(gap_end, price_date) AS missing_days",
            "closed_on IS NULL AS still_open",
        )
    )


def refetch_plan(
    prices: DataFrame,
    coins: DataFrame,
    max_days: int = 365,
    as_of: datetime.date | str | None = None,
) -> DataFrame:
    """Compute the lookback needed to backfill each tracked coin that has missing days.

    The lookback counts from the run date, ``as_of``, which defaults to the day after the table's latest
    date. The source only serves the preceding ``max_days`` days, so older gaps cannot be backfilled and
    are excluded. A coin without prices needs the full ``max_days``.
    """
    end_date = (
        series.latest_date(prices)
        if as_of is None
        else date_sub(lit(as_of).cast("date"), 1)
    )
    recoverable_gaps = (
        coverage_gaps(prices, until=end_date)
        .join(coins, "coin_id")
        .withColumn(
            "gap_start", greatest("gap_start", date_sub(end_date, max_days - 1))
        )
        .withColumn("gap_end", least("gap_end", end_date))
        .where("gap_start <= gap_end")
        .select(
            "coin_id",
            expr("datediff(gap_end, gap_start) + 1 AS days"),
            (datediff(end_date, "gap_start") + 1).alias("reach"),
        )
    )
    unpriced_coins = coins.join(
        prices.select("coin_id").distinct(), "coin_id", "left_anti"
    )
    return (
        recoverable_gaps.union(
            unpriced_coins.select("coin_id", lit(max_days), lit(max_days))
        )
        .groupBy("coin_id")
        .agg(
            F.sum("days").alias("missing_days"), F.max("reach").alias("days_to_request")
        )
    )


def feed_reconciliation(
    prices: DataFrame, candles: DataFrame, tolerance_pct: int = 1
) -> DataFrame:
    """Reconcile the stored close with the feed's last close for each coin and day.

    Only dates present in both the stored prices and the feed, for any coin, are compared.
    """
    # Safe to broadcast: one row per calendar day.
    shared_dates = broadcast(
        prices.select("price_date")
        .distinct()
        .join(
            feeds.with_price_date(candles).select("price_date").distinct(), "price_date"
        )
    )
    stored_closes = prices.join(shared_dates, "price_date").selectExpr(
        *PRICE_KEY, "close_price AS stored_close", "true AS is_stored"
    )
    feed_closes = (
        feeds.get_closing_candles(candles)
        .join(shared_dates, "price_date")
        .selectExpr(*PRICE_KEY, "close_price AS feed_close", "true AS is_fed")
    )
    status_sql = f"""CASE WHEN is_stored IS NULL THEN 'feed_only'
                      WHEN is_fed IS NULL THEN 'stored_only'
                      WHEN stored_close IS NULL OR feed_close IS NULL THEN 'no_close'
                      WHEN abs(feed_close - stored_close) * 100 <= abs(stored_close) * {tolerance_pct}
                      THEN 'match'
                      ELSE 'mismatch' END AS status"""
    return stored_closes.join(feed_closes, PRICE_KEY, "full").selectExpr(
        *PRICE_KEY, "stored_close", "feed_close", status_sql
    )
