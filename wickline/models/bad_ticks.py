"""Detect bad ticks in candle data and distinguish them from real price moves.

A real move persists and is reflected in the coin's market cap. A candle is therefore an outlier if it
deviates too far from the centred rolling median, relative to the coin's volatility, unless a market cap
from about the same time confirms it. An error that lasts long enough to shift the median is detected
by its divergence from the market cap.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    log,
    nullifzero,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wickline.functions.dates import HOUR_MS
from wickline.functions.statistics import NORMAL_MAD_FACTOR
from wickline.operators import feeds
from wickline.operators.skew import lookup_join
from wickline.operators.timeline import (
    TimeBuckets,
    as_of_join,
    bucket_hot_coins,
    with_neighbours,
)
from wickline.session import materialize

# Supply drifts and market caps lag, so a close must differ from the cap-implied price by more than this factor.
_MARKET_CAP_FACTOR = 2
_MEDIAN_ACCURACY = 200
# Shrink each coin's median step towards the market's, which is weighted as this many pseudo-observations.
_MARKET_PRIOR_WEIGHT = 5
# Floor on the time between candles: quote noise does not shrink with shorter intervals.
_MIN_GAP_HOURS = 1 / 60
_MIN_PRICE_STEP = 1e-8


def _to_gap_hours(milliseconds: Column) -> Column:
    return greatest(milliseconds / HOUR_MS, lit(_MIN_GAP_HOURS))


def _log_distance(price: Column, other: Column) -> Column:
    return F.abs(log(price / other))


def _with_window_stats(
    candles: DataFrame, buckets: TimeBuckets, reach: int
) -> DataFrame:
    """Keep candles with a positive close and add ``expected_close``, ``step`` and the window's maximum ``gap_hours``."""
    close = col("close")
    timestamps = col("ts_ms_around")
    gaps = [timestamps[i + 1] - timestamps[i] for i in range(2 * reach)]
    # With two middle values, use the one nearer the close so the last candles of a real move are not flagged.
    median = expr(
        "least(greatest(close, closes[(size(closes) - 1) div 2]), closes[size(closes) div 2])"
    )
    step = _log_distance(close, col("close_around")[reach - 1]) / sqrt(
        _to_gap_hours(gaps[reach - 1])
    )
    positive_closes = candles.where("close_price > 0").withColumn(
        "close", col("close_price").cast("double")
    )
    return (
        with_neighbours(positive_closes, ["close", "ts_ms"], reach, buckets)
        .withColumn("closes", sort_array(array_compact("close_around")))
        .select(
            *positive_closes.columns,
            when(size("closes") > 2, median).alias("expected_close"),
            step.alias("step"),
            _to_gap_hours(greatest(*gaps)).alias("gap_hours"),
        )
    )


def _compute_coin_baselines(candles: DataFrame) -> DataFrame:
    """Return each coin's log-price ``hourly_deviation``, median close (``usual_close``) and cap-implied ``supply``."""
    implied_supply = nullifzero("market_cap") / col("expected_close")
    coin_stats = materialize(
        candles.groupBy("coin_id").agg(
            count("step").alias("steps"),
            percentile_approx("step", 0.5, _MEDIAN_ACCURACY).alias("own_step"),
            percentile_approx(implied_supply, 0.5, _MEDIAN_ACCURACY).alias("supply"),
            percentile_approx("close", 0.5, _MEDIAN_ACCURACY).alias("usual_close"),
        )
    )
    market_step = coin_stats.agg(percentile_approx("own_step", 0.5)).scalar()
    coin_weight = col("steps") / (col("steps") + _MARKET_PRIOR_WEIGHT)
    blended_step = zeroifnull("own_step") * coin_weight + market_step * (
        1 - coin_weight
    )
    return coin_stats.select(
        "coin_id",
        "supply",
        "usual_close",
        (blended_step / NORMAL_MAD_FACTOR).alias("hourly_deviation"),
    )


def bad_tick_detection(
    candles: DataFrame,
    points: DataFrame,
    max_deviations: float = 8.0,
    min_relative_error: float = 0.05,
    reach: int = 5,
) -> DataFrame:
    """Classify every current candle. ``score`` is its distance from ``expected_close`` in standard deviations.

    The expected close is the median over the candle and ``reach`` candles on either side. A bad tick's
    ``verdict`` is ``not_positive``, ``spike`` or ``contradicted_by_cap``. Other candles are ``confirmed_by_cap``
    if the market cap shows the same spike, ``unrated`` without a close or two neighbours, and otherwise ``normal``.
    A close within ``min_relative_error`` of the expected close is never a spike.
    """
    closes = feeds.current_candles(candles).select(
        "coin_id", "ts_ms", "candle_id", "close_price"
    )
    buckets = bucket_hot_coins(candles, points)
    closes_with_caps = materialize(
        as_of_join(closes, feeds.get_latest_market_caps(points), HOUR_MS, buckets).drop(
            "matched_ts_ms"
        )
    )
    window_stats = materialize(_with_window_stats(closes_with_caps, buckets, reach))

    close = col("close")
    expected = col("expected_close")
    error = _log_distance(close, expected)
    tolerance = col("hourly_deviation") * sqrt("gap_hours") + _MIN_PRICE_STEP / expected
    implied_price = try_divide("market_cap", "supply")
    median_close = col("usual_close")
    cap_error = _log_distance(implied_price, close)
    diverges_from_cap = (
        cap_error
        > greatest(
            col("hourly_deviation") * max_deviations, log(lit(_MARKET_CAP_FACTOR))
        )
    ) & (
        _log_distance(close, median_close) > _log_distance(implied_price, median_close)
    )
    is_inlier = (col("score") <= max_deviations) | (
        error <= math.log1p(min_relative_error)
    )
    verdict = (
        when(col("close_price") <= 0, "not_positive")
        .when(isnull("score"), "unrated")
        .when(is_inlier & diverges_from_cap, "contradicted_by_cap")
        .when(is_inlier, "normal")
        .when(cap_error < error / 4, "confirmed_by_cap")
        .otherwise("spike")
    )
    return (
        lookup_join(
            window_stats,
            _compute_coin_baselines(window_stats),
            "coin_id",
            spread_by="ts_ms",
        )
        .withColumn("score", error / tolerance)
        .unionByName(
            closes_with_caps.where("close_price IS NULL OR close_price <= 0"),
            allowMissingColumns=True,
        )
        .select(*closes.columns, "expected_close", "score", verdict.alias("verdict"))
        .withColumn(
            "is_bad_tick",
            col("verdict").isin("not_positive", "spike", "contradicted_by_cap"),
        )
    )
