"""Test recurrences and approximate aggregations against brute-force references."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows, settings
from wickline.plans import market, risk, source_data, trends
from wickline.schemas import CANDLES, COINS


@pytest.fixture
def tiny_arrow_batches(spark):
    """Reduce the Arrow batch size so that most coins span several batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 47}):
        yield


def test_exponential_averages(spark, data_dir, tiny_arrow_batches):
    expected = []
    for coin_id, rows in brute_force.read_price_series(data_dir).items():
        closes = [row.close_price for row in rows]
        averages = zip(
            *(brute_force.exponential_averages(closes, span) for span in (7, 30))
        )
        expected += [
            (coin_id, row.price_date, row.close_price, *pair)
            for row, pair in zip(rows, averages)
        ]
    assert_same_rows(trends.exponential_averages(spark, data_dir), expected)


def test_bull_bear_phases(spark, data_dir):
    series = brute_force.read_price_series(data_dir)
    expected = [
        (coin_id, *phase)
        for coin_id, rows in series.items()
        for phase in brute_force.compute_market_phases(rows)
    ]
    assert_same_rows(trends.bull_bear_phases(spark, data_dir), expected)


def test_robust_volatility(spark, data_dir, tiny_arrow_batches):
    expected = []
    for coin_id, rows in brute_force.read_price_series(data_dir).items():
        returns = [
            float(value)
            for value in brute_force.compute_returns(rows)
            if value is not None
        ]
        if len(returns) >= 30:
            inliers, iterations = brute_force.sigma_clip_returns(returns)
            expected.append(
                (
                    coin_id,
                    len(returns),
                    len(inliers),
                    iterations,
                    statistics.stdev(inliers) * 100 * 365**0.5,
                )
            )
    assert_same_rows(risk.robust_volatility(spark, data_dir), expected)


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    category_by_coin = {
        coin.coin_id: coin.category for coin in read_rows(data_dir, COINS)
    }
    groups = defaultdict(list)
    for coin_id, rows in brute_force.read_price_series(data_dir).items():
        for row, value in zip(rows, brute_force.compute_returns(rows)):
            if value is not None and coin_id in category_by_coin:
                groups[category_by_coin[coin_id], f"{row.price_date:%Y-%m}"].append(
                    float(value)
                )

    result = collect_rows(market.approx_return_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*group, len(values)) for group, values in groups.items()],
    )
    for category, month, count, *estimates in result:
        sorted_returns = sorted(groups[category, month])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            lower_bound = sorted_returns[
                max(math.floor((quantile - 0.002) * count), 1) - 1
            ]
            upper_bound = sorted_returns[
                min(math.ceil((quantile + 0.002) * count + 1), count) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_feed_coverage_is_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for candle in read_rows(data_dir, CANDLES):
        if candle.ts_ms is not None:
            day = str(date(1970, 1, 1) + timedelta(milliseconds=candle.ts_ms))
            keys_by_period[day].append((candle.coin_id, candle.ts_ms))
            keys_by_period[day[:7]].append((candle.coin_id, candle.ts_ms))

    result = collect_rows(source_data.approx_feed_coverage(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(period, len(keys)) for period, keys in keys_by_period.items()],
    )
    for period, _, coin_count, candle_count in result:
        assert coin_count == pytest.approx(
            len(dict(keys_by_period[period])), rel=0.05, abs=2
        )
        assert candle_count == pytest.approx(
            len(set(keys_by_period[period])), rel=0.05, abs=2
        )
