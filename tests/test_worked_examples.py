"""Query tests on small synthetic inputs with hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal as D

import pytest

from tests.odd_market import LANDED_AT
from tests.support import ALL_TABLES, assert_same_rows, make_price_rows, write_tables
from wickline.catalog import QUERIES
from wickline.functions.dates import DAY_MS, HOUR_MS

EPOCH = date(1970, 1, 1)
EMPTY_MARKET_CHART_JSON = '{"total_volumes": [], "market_caps": []}'
# Close prices whose 30 returns alternate between +100% and -50%, with mean 0.25 and the standard deviation below.
ALTERNATING_CLOSES = [1, 2] * 15 + [1]
ALTERNATING_RETURN_STDDEV = 0.75 * (30 / 29) ** 0.5


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def closes(**series: list) -> list[dict]:
    """Build daily price rows from each coin's close prices, starting on day 1. An ellipsis skips that day's row."""
    rows = make_price_rows(
        {
            coin: [-1 if close is ... else close for close in values]
            for coin, values in series.items()
        }
    )
    return [row for row in rows if row["close_price"] != -1]


def with_column_values(rows: list[dict], **columns: list) -> list[dict]:
    return [
        row | dict(zip(columns, values))
        for row, *values in zip(rows, *columns.values(), strict=True)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **table_rows: list):
        return QUERIES[name](
            spark,
            write_tables(
                tmp_path,
                {table: table_rows.get(table.name, []) for table in ALL_TABLES},
            ),
        )

    return run_query


def test_decode_ohlc(run):
    valid = (
        1,
        "a",
        "ohlc",
        200,
        "[[86399999, 1, 4, 0.5, 2], [86400000, 2e0, 3, 1, null]]",
        LANDED_AT,
    )
    invalid = [
        (2, "a", "ohlc", 200, "[[0, 1, 1, 1, 1], [0, 1]]", LANDED_AT),
        (3, "a", "ohlc", 500, valid[4], LANDED_AT),
    ]
    assert_same_rows(
        run("decode_ohlc", payloads=[valid, valid, *invalid]),
        [
            (1, "a", 0, DAY_MS - 1, EPOCH, 1, 4, 0.5, 2),
            (1, "a", 1, DAY_MS, date(1970, 1, 2), 2, 3, 1, None),
        ],
    )


def test_decode_market_chart(run):
    body = '{"total_volumes": [[7, 1], [5, 2], [7, 3], [8, 4]], "market_caps": [[5, null], [7, 10], [9, 20], [7, 30]]}'
    pairs = [
        (0, 1, 7, 1, 10),
        (0, 3, 7, 1, 30),
        (1, 0, 5, 2, None),
        (2, 1, 7, 3, 10),
        (2, 3, 7, 3, 30),
    ]
    assert_same_rows(
        run(
            "decode_market_chart",
            payloads=[(1, "a", "market_chart", 200, body, LANDED_AT)] * 2,
        ),
        [(1, "a", *pair[:3], EPOCH, *pair[3:]) for pair in pairs],
    )


def test_merge_feed_days(run):
    candles = [
        (2, "a", 5, 9, 9, 9, 9),
        (1, "a", 8, 1, 4, 0, 2),
        (3, "a", DAY_MS, 7, 7, 7, 7),
    ]
    volumes = [
        (1, "a", 1, "total_volumes", 10),
        (2, "a", 3, "total_volumes", 20),
        (3, "a", 2, "total_volumes", 30),
    ]
    caps = [
        (4, "a", 2, "market_caps", 300),
        (5, "a", 3, "market_caps", 200),
        (6, "a", 3, "market_caps", 250),
    ]
    assert_same_rows(
        run("merge_feed_days", candles=candles, market_points=volumes + caps),
        [
            ("a", EPOCH, 1, 1, 2, 4, 0, 20, 200),
            ("a", date(1970, 1, 2), 3, 7, 7, 7, 7, None, None),
        ],
    )


def test_candles_with_market_cap(run):
    timestamps = [9, 10, 10 + DAY_MS, 11 + DAY_MS]
    candles = [
        (candle_id, "a", ts_ms, 0, 0, 0, 1)
        for candle_id, ts_ms in enumerate(timestamps)
    ]
    caps = [
        (1, "a", 10, "market_caps", 5),
        (2, "a", 10, "market_caps", 6),
        (3, "a", 11, "market_caps", None),
    ]
    matches = [(None, None), (10, 6), (10, 6), (None, None)]
    assert_same_rows(
        run("candles_with_market_cap", candles=candles, market_points=caps),
        [("a", ts_ms, 1, *match) for ts_ms, match in zip(timestamps, matches)],
    )


def test_loader_run_summary(run):
    responses = {
        "good": (200, "[]"),
        "limited": (429, ""),
        "silent": (None, None),
        "cut": (200, "[[1,"),
    }
    payloads = [
        (1, coin, "ohlc", *response, LANDED_AT) for coin, response in responses.items()
    ]
    payloads += [
        (1, coin, "market_chart", 200, EMPTY_MARKET_CHART_JSON, LANDED_AT)
        for coin in ("good", "half")
    ]
    assert_same_rows(
        run("loader_run_summary", payloads=payloads), [(1, 5, 1, 1, 1, 1, 1, 1)]
    )


def test_feed_latency(run):
    delays = [-1000, 60_000, 61_000, 2 * HOUR_MS, 2 * DAY_MS]
    candles = [
        {
            "candle_id": delay,
            "coin_id": "a",
            "ts_ms": 0,
            "received_at": datetime.fromtimestamp(delay / 1000, UTC),
        }
        for delay in delays
    ]
    assert_same_rows(
        run("feed_latency", candles=candles * 2), [(EPOCH, 5, 1, 3, 2, 1, 2 * DAY_MS)]
    )


def test_conform_price_types(run):
    record = (
        1,
        1,
        "a",
        day(1),
        -0.000000015,
        float("nan"),
        1e10,
        1e-9,
        100.005,
        float("inf"),
    )
    assert_same_rows(
        run("conform_price_types", price_records=[record]),
        [
            (
                1,
                D("-0.00000002"),
                None,
                None,
                0,
                D("100.01"),
                None,
                ["high_price", "market_cap"],
            )
        ],
    )


def test_record_violations(run):
    assert_same_rows(
        run(
            "record_violations",
            coin_records=[(1, 7, "", None, "ten chars  "), (2, 7, "a", "A", "🪙" * 10)],
            event_records=[(3, 8, "2023-02-29", "Halt"), (4, 8, "2024-02-29", "Halt")],
            price_records=[(5, 9, "a", None)],
        ),
        [
            ("coin_records", 1, "name", 7, "required", None),
            ("coin_records", 1, "symbol", 7, "too_long", 11),
            ("event_records", 3, "event_date", 8, "bad_date", 10),
            ("price_records", 5, "price_date", 9, "required", None),
        ],
    )


def test_duplicate_price_keys(run):
    records = [
        (1, 1, "a", day(1)),
        (2, 1, "a", day(2)),
        (3, 1, "a", day(2)),
        (4, 2, "a", day(2)),
        (5, 2, "A", day(1)),
    ]
    assert_same_rows(
        run(
            "duplicate_price_keys",
            price_records=records + [(6, 2, "a"), (7, 2, "a")],
            daily_prices=closes(a=[1]),
        ),
        [("a", day(1), 1, 1, 1, 1, 1), ("a", day(2), 3, 2, 2, 4, None)],
    )


def test_orphan_coin_ids(run):
    candles = [(1, "a "), (1, "a "), (2, "a")]
    records = [(1, 1, "A"), (2, 1, None)]
    assert_same_rows(
        run(
            "orphan_coin_ids",
            coins=[("a", "A", "A")],
            candles=candles,
            price_records=records,
        ),
        [("candles", "a ", 2), ("price_records", "A", 1)],
    )


def test_assign_price_ids(run):
    records = [
        (9, 1, "a", day(2)),
        (5, 1, "b", day(3)),
        (7, 1, "a", day(2)),
        (1, 1, "a", day(1)),
    ]
    assert_same_rows(
        run(
            "assign_price_ids", price_records=records, daily_prices=[(40, "a", day(1))]
        ),
        [("b", day(3), 5, 41), ("a", day(2), 7, 42)],
    )


def test_price_quality_audit(run):
    prices = [
        (1, "a", day(1), 2, 2, 3, 1, 0),
        (2, "a", day(2), 0, None, 1, 2),
        (3, "a", day(3), 1, 1, None, None, -1),
    ]
    violations = [
        (2, "no_close"),
        (2, "price_not_positive"),
        (2, "high_below_low"),
        (2, "outside_range"),
    ]
    assert_same_rows(
        run("price_quality_audit", daily_prices=prices),
        [
            (price_id, rule, "a", day(price_id))
            for price_id, rule in [*violations, (3, "negative_amount")]
        ],
    )


def test_coverage_gaps(run):
    assert_same_rows(
        run(
            "coverage_gaps",
            daily_prices=closes(a=[1, ..., ..., None, 1], b=[..., 1, 1, 1]),
        ),
        [("a", day(2), day(3), 2, False), ("b", day(5), day(5), 1, True)],
    )


def test_feed_reconciliation(run):
    noon = (day(1) - EPOCH).days * DAY_MS + 12 * HOUR_MS
    feed_rows = [
        ("near", noon - 1, 5),
        ("near", noon, 101),
        ("far", noon, 102),
        ("blank", noon, 1),
        ("new", noon, 1),
    ]
    candles = [
        (candle_id, coin, ts_ms, 0, 0, 0, close)
        for candle_id, (coin, ts_ms, close) in enumerate(feed_rows)
    ]
    prices = closes(near=[100, 9], far=[100], blank=[None], old=[3])
    assert_same_rows(
        run("feed_reconciliation", candles=candles, daily_prices=prices).drop(
            "price_date"
        ),
        [
            ("near", 100, 101, "match"),
            ("far", 100, 102, "mismatch"),
            ("blank", None, 1, "no_close"),
            ("new", None, 1, "feed_only"),
            ("old", 3, None, "stored_only"),
        ],
    )


def test_daily_returns(run):
    assert_same_rows(
        run(
            "daily_returns", daily_prices=closes(a=[0, 200, ..., 190.01, None, 5])
        ).drop("coin_id", "close_price"),
        [
            (day(1), None, None, None, None, None),
            (day(2), day(1), 0, 200, None, None),
            (day(4), day(2), 200, D("-9.99"), -0.04995, -5),
            (day(5), day(4), D("190.01"), None, None, None),
            (day(6), day(5), None, None, None, None),
        ],
    )


def test_drawdown_series(run):
    expected = [(None, None), (3, 0), (3, D("-33.33")), (3, None), (4, 0)]
    assert_same_rows(
        run("drawdown_series", daily_prices=closes(a=[None, 3, 2, None, 4])).drop(
            "coin_id", "close_price"
        ),
        [
            (day(day_number), *values)
            for day_number, values in enumerate(expected, start=1)
        ],
    )


def test_monthly_bars(run):
    january = [
        (1, "a", day(1), None, 7, 9, 2, 10, 70),
        (2, "a", day(2), 3, 8, 8, 1, 5, 80),
        (3, "a", day(31), 4),
    ]
    assert_same_rows(
        run(
            "monthly_bars",
            daily_prices=[
                *january,
                (4, "a", day(32), 1, 10),
                (5, "a", day(100), 1, 20),
            ],
        ),
        [
            ("a", "2024-01", 3, 3, 8, 9, 1, 15, 80, None),
            ("a", "2024-02", 1, 1, 10, None, None, None, None, 25),
            ("a", "2024-04", 1, 1, 20, None, None, None, None, None),
        ],
    )


def test_filled_calendar(run):
    expected = [
        (True, None, None),
        (True, 5, day(2)),
        (False, 5, day(2)),
        (True, 5, day(2)),
        (True, 0, day(5)),
    ]
    assert_same_rows(
        run("filled_calendar", daily_prices=closes(a=[None, 5, ..., None, 0])),
        [
            ("a", day(day_number), *values)
            for day_number, values in enumerate(expected, start=1)
        ],
    )


def test_moving_average_crossovers(run):
    assert_same_rows(
        run(
            "moving_average_crossovers",
            daily_prices=closes(a=[10] * 30 + [11, 9, 8, 15]),
        ),
        [
            ("a", day(33), "below", 8, 68 / 7, 298 / 30),
            ("a", day(34), "above", 15, 73 / 7, 303 / 30),
        ],
    )


def test_drawdown_episodes(run):
    assert_same_rows(
        run(
            "drawdown_episodes",
            daily_prices=closes(a=[10, 10, 8, None, 9, 8, 10, 5], rising=[1, 2]),
        ),
        [
            ("a", day(2), 10, day(3), 8, 3, day(7), -20),
            ("a", day(7), 10, day(8), 5, 1, None, -50),
        ],
    )


def test_return_streaks(run):
    assert_same_rows(
        run(
            "return_streaks", daily_prices=closes(a=[1, 2, ..., 3, 3, 4, 5, 4, None, 3])
        ),
        [("a", "up", 2, day(2), day(4), 2), ("a", "down", 1, day(8), day(8), 1)],
    )


def test_volume_spikes(run):
    baseline_volumes = [10, 20] * 15
    prices = with_column_values(
        closes(a=[1] * 32, b=[1] * 31),
        volume=[*baseline_volumes, 0, 60, *baseline_volumes, 45],
    )
    assert_same_rows(
        run("volume_spikes", daily_prices=prices), [("a", day(32), 60, 15, 4.0)]
    )


def test_coin_scorecard(run):
    coins = [(coin, "", "", "x") for coin in ("a", "b", "unpriced")]
    assert_same_rows(
        run(
            "coin_scorecard", coins=coins, daily_prices=closes(a=[1, 2, 1], b=[4, 2, 2])
        ).drop("category"),
        [
            ("a", 3, 0.0, 75 * 730**0.5, 4.5031, -50.0, 1),
            ("b", 3, -50.0, 25 * 730**0.5, -13.5093, -50.0, 2),
            ("unpriced", 0, None, None, None, None, None),
        ],
    )


def test_rolling_risk(run):
    full_window_metrics = round(100 * ALTERNATING_RETURN_STDDEV * 365**0.5, 2), round(
        0.25 / ALTERNATING_RETURN_STDDEV * 365**0.5, 4
    )
    assert_same_rows(
        run(
            "rolling_risk", daily_prices=closes(a=ALTERNATING_CLOSES, flat=[1] * 31)
        ).where("return_count >= 29"),
        [
            ("a", day(30), 29, None, None),
            ("a", day(31), 30, *full_window_metrics),
            ("flat", day(30), 29, None, None),
            ("flat", day(31), 30, 0.0, None),
        ],
    )


def test_tail_risk(run):
    prices = closes(a=[100, 50] + [45] * 20, too_short=[1] * 20)
    assert_same_rows(
        run("tail_risk", daily_prices=prices), [("a", 21, 2, -10.0, -30.0)]
    )


def test_benchmark_beta(run):
    prices = closes(
        veltrium=ALTERNATING_CLOSES,
        opposite=[3 - close for close in ALTERNATING_CLOSES],
        flat=[1] * 31,
        too_short=ALTERNATING_CLOSES[:30],
    )
    assert_same_rows(
        run("benchmark_beta", daily_prices=prices),
        [
            ("veltrium", 30, 1.0, 0.0, 1.0),
            ("opposite", 30, -1.0, 0.5, -1.0),
            ("flat", 30, 0.0, 0.0, None),
        ],
    )


def test_market_breadth(run):
    assert_same_rows(
        run(
            "market_breadth",
            daily_prices=closes(
                a=[10, 12, 15], b=[10, 9], c=[10, 10], d=[10, 9.9], e=[10, ..., 1]
            ),
        ),
        [
            (day(1), 5, 0, 0, 0, 0, None, 0),
            (day(2), 4, 1, 2, 1, 1, -0.5, -1),
            (day(3), 2, 1, 0, 0, 0, 25.0, 0),
        ],
    )


def test_top_movers(run):
    coin_closes = {coin: [10, 11] for coin in "abcdefghij"} | {
        "k": [10, 12],
        "l": [10, 9],
        "m": [10, 10],
    }
    result = run(
        "top_movers",
        coins=[(coin, "", "") for coin in coin_closes],
        daily_prices=closes(**coin_closes, unlisted=[1, 9]),
    )
    tied_gainers = [
        ("gainer", rank, coin, 10) for rank, coin in enumerate("abcdefghi", start=2)
    ]
    assert_same_rows(
        result.select("side", "place", "coin_id", "return_pct"),
        [("gainer", 1, "k", 20), *tied_gainers, ("loser", 1, "l", -10)],
    )


def test_market_cap_ranks(run):
    prices = with_column_values(
        closes(a=[1, 1], b=[1, 1], c=[1, 1]), market_cap=[40, 25, 40, 0, 20, 75]
    )
    assert_same_rows(
        run("market_cap_ranks", daily_prices=prices).drop("market_cap"),
        [
            ("a", day(1), 1, 40.0, None),
            ("b", day(1), 1, 40.0, None),
            ("c", day(1), 3, 20.0, None),
            ("a", day(2), 2, 25.0, -1),
            ("c", day(2), 1, 75.0, 2),
        ],
    )


def test_market_cap_ranks_with_duplicate_rows_and_null_keys(run):
    prices = with_column_values(
        closes(a=[1], b=[1, 1], c=[1], d=[1]), market_cap=[40, 20, 5, 70, None]
    )
    prices = [
        row
        | {"b": {"coin_id": None}, "c": {"price_date": None}}.get(row["coin_id"], {})
        for row in prices
    ]
    assert_same_rows(
        run("market_cap_ranks", daily_prices=[*prices, prices[0]]).drop("market_cap"),
        [
            *[("a", day(1), 1, 40.0, None)] * 2,
            (None, day(1), 3, 20.0, None),
            (None, day(2), 1, 100.0, 2),
        ],
    )


def test_category_index(run):
    prices = with_column_values(
        closes(a=[10, 12, 6], b=[10, 8]), market_cap=[3, 1, 1, 1, 1]
    )
    assert_same_rows(
        run(
            "category_index", coins=[("a", "", ""), ("b", "", "")], daily_prices=prices
        ),
        [(None, day(2), 2, 10.0, 110.0), (None, day(3), 1, -50.0, 55.0)],
    )


def test_top_coin_correlations(run):
    prices = closes(
        a=ALTERNATING_CLOSES,
        b=[3 - close for close in ALTERNATING_CLOSES],
        c=[...] * 30 + [1],
        stale=ALTERNATING_CLOSES[:30],
    )
    assert_same_rows(
        run(
            "top_coin_correlations",
            daily_prices=with_column_values(prices, market_cap=[1] * len(prices)),
        ),
        [("a", "b", 30, -1.0), ("a", "c", 0, None), ("b", "c", 0, None)],
    )


def test_event_study(run):
    events = [(1, day(2), "Halt", "crash"), (2, day(3), "Halt", "crash")]
    result = run(
        "event_study", market_events=events, daily_prices=closes(a=[10, 11, 7.7])
    )
    assert result.count() == 61
    assert_same_rows(
        result.where("day_offset BETWEEN -2 AND 2").drop("event_type"),
        [
            (-2, 0, None, 0.0),
            (-1, 1, 10.0, 10.0),
            (0, 2, -10.0, 0.0),
            (1, 1, -30.0, -30.0),
            (2, 0, None, -30.0),
        ],
    )


def test_worst_event_per_coin(run):
    events = [
        (1, day(3), "Later"),
        (3, day(2), "Twin"),
        (2, day(2), "Earlier"),
        (4, day(1), "Too early"),
    ]
    assert_same_rows(
        run(
            "worst_event_per_coin",
            market_events=events,
            daily_prices=closes(a=[4, 2, 1], b=[..., 1, 2], c=[1]),
        ),
        [("a", 3, 2, "Earlier", day(2), -50), ("b", 1, 1, "Later", day(3), 100)],
    )


def test_event_window_range(run):
    prices = closes(a=[99, 4, 9, *[...] * 57, 1, 5, 99], b=[*[...] * 40, 7])
    assert_same_rows(
        run(
            "event_window_range",
            market_events=[(1, day(32), "Halt")],
            daily_prices=prices,
        ),
        [(1, "a", 4, 4, 9, 5, 1, 9, 25), (1, "b", 1, 7, None, 7, 7, 7, None)],
    )
