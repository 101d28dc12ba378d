"""Test the analyses that share a single scan of the prices when published together."""

import pytest

from tests.support import make_df, make_price_rows, collect_rows
from wickline.catalog import QUERIES
from wickline.operators import reports
from wickline.schemas import BENCHMARK_COIN, COINS, DAILY_PRICES, MARKET_EVENTS
from wickline.sources.tables import read_tables

SHARED_INPUT_REPORTS = [
    "best_worst_day",
    "up_down_days",
    "large_drop_days",
    "volatility",
    "sharpe_ratio",
    "max_drawdown",
]


@pytest.fixture(scope="module")
def together(spark, odd_dir):
    return reports.build_all_analyses(
        *read_tables(spark, odd_dir, DAILY_PRICES, COINS, MARKET_EVENTS), BENCHMARK_COIN
    )


@pytest.mark.parametrize("name", SHARED_INPUT_REPORTS)
def test_shared_analysis_matches_standalone_query_without_rescanning(
    spark, odd_dir, together, name
):
    assert together[name].inputFiles() == []
    assert collect_rows(together[name]) == collect_rows(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize("name", SHARED_INPUT_REPORTS)
def test_standalone_analysis_computes_only_required_metrics(
    spark, odd_dir, capsys, name
):
    QUERIES[name](spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert ("peak_price" in plan) == (name == "max_drawdown")
    assert ("previous_close" in plan) == (name != "max_drawdown")
    assert ("stddev" in plan) == (name in ("volatility", "sharpe_ratio"))


def test_handles_null_names_duplicate_coins_and_missing_returns(spark):
    closes = {
        "twice": [10, 5],
        "nameless": [10, 11],
        "single": [10],
        "blank": [None, None],
        None: [10, 1],
    }
    coins = [
        ("twice", "T"),
        ("twice", "T"),
        ("nameless", None),
        ("single", "S"),
        ("blank", "B"),
        (None, "N"),
    ]
    prices_df = make_df(spark, DAILY_PRICES, make_price_rows(closes))
    events_df = make_df(spark, MARKET_EVENTS, [])
    results = reports.build_all_analyses(
        prices_df, make_df(spark, COINS, coins), events_df, BENCHMARK_COIN
    )
    assert {name: collect_rows(results[name]) for name in SHARED_INPUT_REPORTS} == {
        "best_worst_day": [(None, 10, 10), ("T", -50, -50)],
        "up_down_days": [(None, 1, 0, 100), ("T", 0, 2, 0)],
        "large_drop_days": [("T", 2)],
        "volatility": [(None, None, None), ("T", 0, 0)],
        "sharpe_ratio": [(None, None), ("T", None)],
        "max_drawdown": [("T", -50), (None, 0), ("S", 0), ("B", None)],
    }
