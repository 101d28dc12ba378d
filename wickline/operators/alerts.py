"""Price drop alerts for newly ingested prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag

from wickline.operators import series
from wickline.schemas import DROP_ALERTS, PRICE_KEY


def get_adjacent_days(prices: DataFrame) -> DataFrame:
    return prices.selectExpr(
        "coin_id", "explode(array(price_date - 1, price_date + 1)) AS price_date"
    )


def detect_new_drops(
    new_prices: DataFrame,
    existing_prices: DataFrame,
    coins: DataFrame,
    threshold_pct: float,
) -> DataFrame:
    """Find tracked coins' one-day returns at or below ``threshold_pct`` where either day is in ``new_prices``.

    A backfilled row can therefore trigger an alert for the following day, and no drop is reported twice.
    """
    closes = new_prices.selectExpr(*PRICE_KEY, "close_price", "true AS is_fresh").union(
        existing_prices.join(
            get_adjacent_days(new_prices), PRICE_KEY, "left_semi"
        ).selectExpr(*PRICE_KEY, "close_price", "false")
    )
    return (
        series.with_one_day_returns(closes)
        .withColumn(
            "is_news", col("is_fresh") | lag("is_fresh").over(series.coin_window())
        )
        .withColumnRenamed("daily_return_pct", "drop_pct")
        .where(col("is_news") & (col("drop_pct") <= threshold_pct))
        .join(coins, "coin_id")
        .select(*DROP_ALERTS.columns)
    )
