"""Transformations for the intraday candle and market point feeds.

Feeds contain duplicate and revised messages. Deduplication always uses aggregates, which combine on
the map side, so a heavily duplicated message cannot overload a task. Messages with a null timestamp
are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    min_by,
    xxhash64,
)

from wickline.functions.dates import (
    DAY_MS,
    HOUR_MS,
    format_year_month,
    epoch_ms_to_utc_date,
)
from wickline.operators.timeline import as_of_join, bucket_hot_coins
from wickline.schemas import CANDLE_PRICE_COLUMNS, MEASURE_COLUMNS, PRICE_KEY

VOLUME_SERIES = "total_volumes"
MARKET_CAP_SERIES = "market_caps"

# 2**14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def with_price_date(messages: DataFrame) -> DataFrame:
    """Drop messages with a null timestamp and add the UTC date as ``price_date``."""
    return messages.where("ts_ms IS NOT NULL").withColumn(
        "price_date", epoch_ms_to_utc_date("ts_ms")
    )


def current_candles(candles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest revision for each coin and timestamp, including any null prices it has."""
    price_aggs = [
        max_by(column, "candle_id").alias(column) for column in CANDLE_PRICE_COLUMNS
    ]
    return (
        candles.where("ts_ms IS NOT NULL")
        .groupBy("coin_id", "ts_ms")
        .agg(F.max("candle_id").alias("candle_id"), *price_aggs, *extra_aggs)
    )


def get_closing_candles(candles: DataFrame) -> DataFrame:
    """Return the timestamp, id and close of each coin's last candle per day, using its latest revision."""
    return (
        with_price_date(candles)
        .groupBy(*PRICE_KEY)
        .agg(expr("max(struct(ts_ms, candle_id, close_price)) AS closing"))
        .select(*PRICE_KEY, "closing.*")
    )


def daily_bars(deduplicated_candles: DataFrame) -> DataFrame:
    """Aggregate deduplicated candles into daily OHLC bars, ignoring nulls in each price column."""
    return (
        with_price_date(deduplicated_candles)
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("candle_count"),
            expr("min_by(open_price, nvl2(open_price, ts_ms, NULL)) AS open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            expr("max_by(close_price, nvl2(close_price, ts_ms, NULL)) AS close_price"),
        )
    )


def merge_sessions(intervals: DataFrame, gap_ms: int) -> DataFrame:
    """Merge a coin's intervals (``start_ms``, ``end_ms``, ``candle_count``) at most ``gap_ms`` apart."""
    window = Window.partitionBy("coin_id").orderBy("start_ms")
    previous_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("start_ms") - previous_max_end > gap_ms)
        .withColumn("session", count_if("opens").over(window))
        .groupBy("coin_id", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("candle_count").alias("candle_count"),
        )
        .drop("session")
    )


def join_volumes_and_caps(volumes: DataFrame, caps: DataFrame) -> DataFrame:
    """Join volume messages in ``volumes`` to market cap messages in ``caps`` on coin and timestamp."""
    left = with_price_date(volumes.where(col("series") == VOLUME_SERIES)).selectExpr(
        "coin_id",
        "ts_ms",
        "price_date",
        "point_id AS volume_point_id",
        "amount AS volume",
    )
    right = caps.where(col("series") == MARKET_CAP_SERIES).selectExpr(
        "coin_id", "ts_ms", "point_id AS cap_point_id", "amount AS market_cap"
    )
    return left.join(right, ["coin_id", "ts_ms"])


def merge_feed_days(candles: DataFrame, points: DataFrame) -> DataFrame:
    """Join the first candle of each coin and day to its first volume and market cap pair.

    "First" refers to arrival order. Each timestamp is reduced to its first pair to avoid join fan-out.
    """
    first_candles = (
        with_price_date(candles)
        .groupBy(*PRICE_KEY)
        .agg(
            F.min("candle_id").alias("candle_id"),
            *(
                min_by(column, "candle_id").alias(column)
                for column in CANDLE_PRICE_COLUMNS
            ),
        )
    )
    volume_id, cap_id = (
        f"IF(series = '{name}', point_id, NULL)"
        for name in (VOLUME_SERIES, MARKET_CAP_SERIES)
    )
    first_pairs = (
        with_price_date(points)
        .where(col("series").isin(VOLUME_SERIES, MARKET_CAP_SERIES))
        .groupBy(*PRICE_KEY, "ts_ms")
        .agg(
            expr(f"min({volume_id}) AS volume_id"),
            expr(f"min({cap_id}) AS cap_id"),
            expr(f"min_by(amount, {volume_id}) AS volume"),
            expr(f"min_by(amount, {cap_id}) AS market_cap"),
        )
        .where("volume_id IS NOT NULL AND cap_id IS NOT NULL")
        .groupBy(*PRICE_KEY)
        .agg(
            *(
                min_by(column, "volume_id").alias(column)
                for column in ("volume", "market_cap")
            )
        )
    )
    return first_candles.join(first_pairs, PRICE_KEY, "left").select(
        *PRICE_KEY, "candle_id", *MEASURE_COLUMNS
    )


def get_latest_market_caps(points: DataFrame) -> DataFrame:
    """Return the latest non-null ``market_cap`` for each coin and timestamp."""
    return (
        points.where(
            f"series = '{MARKET_CAP_SERIES}' AND amount IS NOT NULL AND ts_ms IS NOT NULL"
        )
        .groupBy("coin_id", "ts_ms")
        .agg(max_by("amount", "point_id").alias("market_cap"))
    )


def candles_with_market_cap(
    candles: DataFrame, points: DataFrame, max_age_ms: int = DAY_MS
) -> DataFrame:
    """As-of join each deduplicated candle to the coin's latest market cap within ``max_age_ms``.

    A market cap timestamped after the candle is never used, even if it is the nearest one.
    """
    closes = current_candles(candles).select("coin_id", "ts_ms", "close_price")
    joined = as_of_join(
        closes,
        get_latest_market_caps(points),
        max_age_ms,
        bucket_hot_coins(candles, points),
    )
    return joined.selectExpr(
        *closes.columns, "matched_ts_ms AS cap_ts_ms", "market_cap"
    )


def approx_feed_coverage(candles: DataFrame) -> DataFrame:
    """Return message counts and approximate distinct coin and candle counts per day and month.

    The feed is scanned once to build daily HyperLogLog sketches, which are then merged by month.
    """
    daily_sketches = (
        with_price_date(candles)
        .groupBy("price_date")
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("coin_id"), _SKETCH_BITS).alias("coins"),
            hll_sketch_agg(xxhash64("coin_id", "ts_ms"), _SKETCH_BITS).alias("candles"),
        )
    )
    periods = array(col("price_date").cast("string"), format_year_month("price_date"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("messages").alias("message_count"),
            hll_sketch_estimate(hll_union_agg("coins")).alias("coin_estimate"),
            hll_sketch_estimate(hll_union_agg("candles")).alias("candle_estimate"),
        )
    )


def feed_latency(candles: DataFrame) -> DataFrame:
    """Count early and late candle arrivals per day.

    Latency is measured from the candle's timestamp to the message's first arrival; duplicates count once.
    """
    return (
        with_price_date(candles)
        .selectExpr(
            "candle_id", "price_date", "unix_millis(received_at) - ts_ms AS delay_ms"
        )
        .distinct()
        .groupBy("price_date")
        .agg(
            count("*").alias("message_count"),
            expr("count_if(delay_ms < 0) AS early"),
            expr("count_if(delay_ms > 60000) AS over_a_minute"),
            expr(f"count_if(delay_ms > {HOUR_MS}) AS over_an_hour"),
            expr(f"count_if(delay_ms > {DAY_MS}) AS over_a_day"),
            F.max("delay_ms").alias("longest_delay_ms"),
        )
    )
