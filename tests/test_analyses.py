"""Tests for the standard analyses and dashboard datasets, using data small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_rows, write_tables
from wickline.catalog import QUERIES
from wickline.plans import analysis, dashboard
from wickline.schemas import COINS, DAILY_PRICES, MARKET_EVENTS

CLOSES = {
    "alpha": {
        "2023-12-11": "100",
        "2024-01-08": "95.005",
        "2024-01-09": "120",
        "2024-01-10": "90",
        "2024-01-11": "90",
        "2024-01-31": "99",
        "2024-02-01": "108.9",
        "2024-02-08": "130",
        "2024-02-09": "125",
    },
    "beta": {
        "2024-01-08": "50",
        "2024-01-09": None,
        "2024-01-10": "40",
        "2024-01-11": "44",
    },
    "flat": {"2024-02-07": "1", "2024-02-08": "1", "2024-02-09": "1"},
    "solo": {"2024-02-09": "7"},
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    closes = [
        (coin, day, close)
        for coin, closes_by_day in CLOSES.items()
        for day, close in closes_by_day.items()
    ]
    tables = {
        COINS: [
            (coin, coin.title(), coin[:3].upper(), None) for coin in [*CLOSES, "empty"]
        ],
        DAILY_PRICES: [
            (price_id, coin, date.fromisoformat(day), None, close and Decimal(close))
            for price_id, (coin, day, close) in enumerate(reversed(closes))
        ],
        MARKET_EVENTS: [
            (1, date(2024, 2, 1), "Rally", "ath"),
            (2, date(2022, 5, 9), "Collapse", "crash"),
            (3, date(2024, 1, 10), "Approval", "regulation"),
            (4, date(2024, 1, 31), "Gap", None),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("small"), tables)


def format_rows(result) -> list[str]:
    def format_value(value) -> str:
        return (
            f"{float(value):.10g}" if isinstance(value, Decimal | float) else str(value)
        )

    return [" ".join(map(format_value, row)) for row in collect_rows(result)]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            analysis.latest_snapshot,
            [
                "Alpha ALP 2024-02-09 125",
                "Solo SOL 2024-02-09 7",
                "Flat FLA 2024-02-09 1",
            ],
        ),
        (
            analysis.price_summary,
            ["Alpha 106.43 130 90", "Beta 44.67 50 40", "Solo 7 7 7", "Flat 1 1 1"],
        ),
        (analysis.best_worst_day, ["Alpha 26.31 -25", "Beta 10 10", "Flat 0 0"]),
        (analysis.up_down_days, ["Beta 1 0 100", "Alpha 4 3 50", "Flat 0 0 0"]),
        (analysis.large_drop_days, ["Alpha 2"]),
        (analysis.volatility, ["Beta None None", "Alpha 16.0605 306.84", "Flat 0 0"]),
    ],
)
def test_results_match_hand_computed_rows_in_order(spark, small_dir, query, expected):
    assert format_rows(query(spark, small_dir)) == expected


def test_sharpe_ratio_is_null_without_return_variance(spark, small_dir):
    assert sorted(format_rows(analysis.sharpe_ratio(spark, small_dir))) == [
        "Alpha 4.735",
        "Beta None",
        "Flat None",
    ]


def test_max_drawdown_carries_peak_across_null_close(spark, small_dir):
    assert format_rows(analysis.max_drawdown(spark, small_dir))[:2] == [
        "Alpha -25",
        "Beta -20",
    ]


def test_monthly_return_uses_last_close_of_previous_month(spark, small_dir):
    monthly_returns = format_rows(analysis.monthly_avg_return(spark, small_dir))
    assert monthly_returns[:3] == [
        "Alpha 2023-12 None",
        "Alpha 2024-01 1.26",
        "Alpha 2024-02 8.51",
    ]


def test_analysis_and_dashboard_moving_averages_differ_only_for_partial_windows(
    spark, small_dir
):
    partial_window_avgs = format_rows(
        analysis.moving_averages(spark, small_dir, "alpha").select("ma_7day")
    )
    full_window_avgs = format_rows(
        dashboard.moving_average_panel(spark, small_dir, "alpha").select("ma7")
    )
    assert partial_window_avgs == [
        "100",
        "97.5",
        "105",
        "101.25",
        "99",
        "99",
        "100.42",
        "104.7",
        "108.99",
    ]
    assert full_window_avgs == ["None"] * 6 + ["100.415", "104.7007143", "108.9857143"]


def test_week_over_week_lags_by_seven_rows(spark, small_dir):
    weekly_changes = format_rows(analysis.week_over_week(spark, small_dir))
    assert weekly_changes[6:10] == [
        "Alpha 2024-02-01 108.9 None None",
        "Alpha 2024-02-08 130 100 30",
        "Alpha 2024-02-09 125 95.01 31.57",
        "Beta 2024-01-08 50 None None",
    ]


def test_events_use_exact_calendar_days(spark, small_dir):
    assert format_rows(analysis.event_window(spark, small_dir, "alpha")) == [
        "Collapse crash 2022-05-09 None None None None",
        "Approval regulation 2024-01-10 100 90 125 25",
        "Gap None 2024-01-31 None 99 None None",
        "Rally ath 2024-02-01 None 108.9 None None",
    ]
    assert format_rows(analysis.event_day_move(spark, small_dir, "alpha")) == [
        "Approval 2024-01-10 90 120 -25",
        "Rally 2024-02-01 108.9 99 10",
        "Gap 2024-01-31 99 None None",
    ]


def test_tiles_show_latest_close_per_selected_coin(spark, small_dir):
    tiles = dashboard.latest_price_change(
        spark, small_dir, ["alpha", "beta", "solo", "empty"]
    )
    assert sorted(format_rows(tiles.select("label", "value", "delta"))) == [
        "Alpha (ALP) $125.00 -3.85% today",
        "Beta (BET) $44.00 +10.00% today",
        "Solo (SOL) $7.00 None",
    ]


def test_price_history_preserves_null_closes(spark, small_dir):
    (history,) = dashboard.price_history(spark, small_dir, ["beta"]).collect()
    assert history.close_prices == [50, None, 40, 44]


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("coin_catalog", ["name"], False),
        ("data_coverage", ["days_of_data"], True),
        ("latest_snapshot", ["close_price"], True),
        ("price_summary", ["avg_price"], True),
        ("best_worst_day", ["best_day_pct"], True),
        ("up_down_days", ["positive_day_pct"], True),
        ("large_drop_days", ["days_dropped_5pct_or_more"], True),
        ("monthly_avg_return", ["name", "month"], False),
        ("volatility", ["annualised_volatility_pct"], True),
        ("sharpe_ratio", ["sharpe_ratio"], True),
        ("max_drawdown", ["max_drawdown_pct"], False),
        ("moving_averages", ["coin_id", "price_date"], False),
        ("event_window", ["event_date"], False),
        ("event_day_move", ["single_day_drop_pct"], False),
        ("enriched_prices", ["price_date"], False),
        ("moving_average_panel", ["coin_id", "price_date"], False),
        ("event_listing", ["Date"], False),
    ],
)
def test_results_are_sorted_with_nulls_as_the_greatest_value(
    spark, odd_dir, name, columns, descending
):
    rows = QUERIES[name](spark, odd_dir).collect()
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns] for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
