"""A small synthetic market dataset with a high density of the edge cases that the schemas allow.

It deliberately includes unusual strings and some malformed response bodies.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from wickline import schemas
from wickline.functions.dates import DAY_MS, HOUR_MS
from wickline.schemas import (
    BENCHMARK_COIN,
    CANDLE_PRICE_COLUMNS,
    MEASURE_COLUMNS,
    Table,
)

START_DATE = date(2023, 11, 20)
NUM_DAYS = 130
FEED_START_MS = (START_DATE - date(1970, 1, 1)).days * DAY_MS + (NUM_DAYS - 4) * DAY_MS
LANDED_AT = datetime(2024, 3, 27, 5, tzinfo=UTC)
MULTIBYTE_COIN_ID = "🪙" * 50
FEED_COINS = [BENCHMARK_COIN] * 4 + [
    "gappy",
    "stepped",
    "Veltrium",
    "veltrium ",
    "",
    MULTIBYTE_COIN_ID,
]


def _generate_random_walk(
    rng: random.Random, start: float, volatility: float
) -> list[float]:
    closes = [start]
    while len(closes) < NUM_DAYS:
        closes.append(closes[-1] * (1 + rng.gauss(0, volatility)))
    return closes


def _generate_closes(rng: random.Random) -> dict[str, dict[int, object]]:
    """Generate each coin's closing prices, keyed by day offset."""
    benchmark_closes = _generate_random_walk(rng, 20_000, 0.03)
    spiked_closes = _generate_random_walk(rng, 3, 0.02)
    spiked_closes[40] *= 100
    spiked_closes[75] *= 10
    spiked_closes[99] *= 1.3
    series = {
        BENCHMARK_COIN: benchmark_closes,
        "wrapped": [
            close / 1000 * (1 + rng.gauss(0, 0.002)) for close in benchmark_closes
        ],
        "twin": benchmark_closes,
        "ab-3x-long": spiked_closes,
        "éclair_COIN": _generate_random_walk(rng, 0.000002, 0.08),
        MULTIBYTE_COIN_ID: _generate_random_walk(rng, 40, 0.06),
        "￮": _generate_random_walk(rng, 7, 0.01),
        "": _generate_random_walk(rng, 900, 0.04)[:100],
        "constant": [1] * NUM_DAYS,
        "doubling": [Decimal("0.00000003") * 2**day for day in range(45)],
        "tenth-up": [Decimal("0.7") * Decimal("1.1") ** day for day in range(8)],
        "stepped": [
            rng.choice([80, 96, 100, 100, 120, "95.005", "95.006"])
            for _ in range(NUM_DAYS)
        ],
        "signed": [
            rng.choice([-3, -1, 0, 0, 2, "0.125", None]) for _ in range(NUM_DAYS)
        ],
        "halves": [200, "200.01", 200, "199.99", "2.675"],
        "huge": [
            "9999999999.99999999",
            "9999999999.995",
            "-9999999999.99999999",
            "1234567.125",
        ],
        "closeless": [None] * 35,
        "single": [7],
    }
    closes = {coin_id: dict(enumerate(values)) for coin_id, values in series.items()}
    closes[BENCHMARK_COIN] |= {10: None, 20: 0}
    del closes[BENCHMARK_COIN][30]
    closes["gappy"] = {
        day: None if rng.random() < 0.1 else close
        for day, close in enumerate(_generate_random_walk(rng, 5, 0.07))
        if rng.random() < 0.7 and not 40 <= day < 75
    }
    closes["sparse"] = dict(list(enumerate(_generate_random_walk(rng, 60, 0.03)))[1::4])
    return closes


def _to_decimal_price(value) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 8)


def _generate_amount(rng: random.Random) -> Decimal | None:
    typical = Decimal(rng.randrange(1, 40_000)) / 100
    return rng.choice(
        [
            None,
            Decimal(0),
            Decimal(-5),
            Decimal(100),
            Decimal(300),
            typical,
            typical,
            typical * 10**9,
        ]
    )


def _generate_daily_prices(rng: random.Random, closes: dict) -> list[dict]:
    rows = [
        {
            "coin_id": coin_id,
            "price_date": START_DATE + timedelta(day),
            **{
                name: _to_decimal_price(rng.choice([close, close, close, None, 0, 50]))
                for name in CANDLE_PRICE_COLUMNS
            },
            "close_price": _to_decimal_price(close),
            "volume": _generate_amount(rng),
            "market_cap": _generate_amount(rng),
        }
        for coin_id, closes_by_day in closes.items()
        for day, close in closes_by_day.items()
    ]
    rng.shuffle(rows)
    return [{"price_id": 3 * i + 2, **row} for i, row in enumerate(rows)]


def _generate_coins(rng: random.Random, coin_ids: list[str]) -> list[tuple]:
    names = {
        "wrapped": "Pooled",
        "twin": "Pooled",
        "gappy": "Pooled",
        "sparse": "Pooled ",
        MULTIBYTE_COIN_ID: "🪙" * 100,
    }
    categories = [None, "", "DeFi", "DeFi", "defi ", "Meme"]
    return [
        (
            coin_id,
            names.get(coin_id, coin_id.title()),
            coin_id[:10],
            rng.choice(categories),
        )
        for coin_id in [*coin_ids, "priceless"]
    ]


def _generate_market_events(rng: random.Random) -> list[tuple]:
    day_offsets = [
        -400,
        -30,
        0,
        10,
        11,
        20,
        21,
        30,
        31,
        40,
        50,
        50,
        50,
        60,
        76,
        99,
        129,
        140,
    ]
    dates = [
        date(1, 3, 1),
        date(9999, 11, 1),
        *(START_DATE + timedelta(day) for day in day_offsets),
    ]
    event_ids = rng.sample(range(1, 99), len(dates))
    return [
        (
            event_id,
            event_date,
            rng.choice(["Halt", "", "Two\nlines"]),
            rng.choice([None, "", "crash", "Crash "]),
        )
        for event_id, event_date in zip(event_ids, dates)
    ]


def _generate_batch_records(
    rng: random.Random, num_batches: int, make_fields
) -> list[dict]:
    """Generate batched records, shuffled so that record IDs are not contiguous within a batch."""
    batch_ids = [
        7 * batch
        for batch in range(num_batches)
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    rng.shuffle(batch_ids)
    return [
        {"record_id": 2**55 + i, "batch_id": batch_id, **make_fields()}
        for i, batch_id in enumerate(batch_ids)
    ]


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_coin_records(rng: random.Random, coins: list[tuple]) -> list[dict]:
    def make_fields() -> dict:
        return {
            "coin_id": _maybe_edge_case(
                rng, f"new-{rng.randrange(70)}", [None, "x" * 51, "twin"]
            ),
            "name": _maybe_edge_case(
                rng, rng.choice(["New", "new "]), [None, "", "🪙" * 100, "é" * 51]
            ),
            "symbol": _maybe_edge_case(rng, "NEW", [None, "🪙" * 10, "0123456789 "]),
            "category": _maybe_edge_case(
                rng, rng.choice([None, "DeFi"]), ["", "c" * 51]
            ),
        }

    existing_coin_records = [
        (i, 900 + i // 2, *coin) for i, coin in enumerate(coins[:12])
    ]
    return _generate_batch_records(rng, 90, make_fields) + existing_coin_records


def _generate_event_records(rng: random.Random) -> list[dict]:
    dates = ["0001-01-01", "1582-10-10", "9999-12-31", "2024-02-29"] + [
        "2024-01-15"
    ] * 24
    dates += [
        None,
        "",
        "0000-01-01",
        "2023-02-29",
        "2024-1-05",
        "2024-01-05\n",
        " 2024-01-05",
        "２０２４-01-05",
    ]

    def make_fields() -> dict:
        return {
            "event_date": rng.choice(dates),
            "event_name": _maybe_edge_case(
                rng, "Halt", [None, "", "🪙" * 200, "n\n" * 101]
            ),
            "event_type": _maybe_edge_case(rng, "crash", [None, "", "t" * 51]),
        }

    return _generate_batch_records(rng, 80, make_fields)


def _generate_price_records(rng: random.Random) -> list[dict]:
    edge_cases = [
        None,
        float("nan"),
        float("-inf"),
        1e10,
        9999999999.999998,
        1e22,
        2.82879384806159e17,
        -4e-9,
        5e-9,
    ]

    def make_fields() -> dict:
        measures = {
            name: rng.choice([100.005, 1.000000005, -2.5, None])
            for name in MEASURE_COLUMNS
        }
        if rng.random() < 0.25:
            measures[rng.choice(MEASURE_COLUMNS)] = rng.choice(edge_cases)
        return {
            "coin_id": _maybe_edge_case(
                rng, rng.choice(["single", "gappy", ""]), [None, "Single", "y" * 51]
            ),
            "price_date": _maybe_edge_case(
                rng, START_DATE + timedelta(rng.randrange(90, 170, 2)), [None]
            ),
            **measures,
        }

    return _generate_batch_records(rng, 160, make_fields)


def _body(rng: random.Random, endpoint: str) -> str | None:
    def generate_points(num_values: int) -> list:
        values = [None, 1.000000005, 100.005, 3, 2.5e-7, -4, 12.5, 12.5, 880, 7.25e12]
        return [
            [FEED_START_MS + rng.randrange(12) * 12 * HOUR_MS - (rng.random() < 0.15)]
            + [rng.choice(values) for _ in range(num_values)]
            for _ in range(rng.choice([0, 3, 9, 15]))
        ]

    unrelated_field = {"text": 'a "quoted" [1,2] \\', "market_caps": [[0, 1]]}
    market_chart = {
        "notice": unrelated_field,
        "total_volumes": generate_points(1),
        "market_caps": generate_points(1),
    }
    body = json.dumps(
        generate_points(4) if endpoint == "ohlc" else market_chart,
        indent=rng.choice([None, 2]),
    )
    return _maybe_edge_case(
        rng,
        body,
        [None, "", body[:-1], body + body, "<html>", "[[1,2]]", '{"market_caps":[]}'],
    )


def _generate_payloads(rng: random.Random) -> list[tuple]:
    rows = [
        (
            load_id,
            coin_id,
            endpoint,
            _maybe_edge_case(rng, 200, [None, 399, 400, 503]),
            _body(rng, endpoint),
            LANDED_AT,
        )
        for load_id in range(1, 40, 4)
        for coin_id in sorted(set(FEED_COINS))
        for endpoint in ("ohlc", "market_chart", "OHLC")
        if rng.random() < (0.1 if endpoint == "OHLC" else 0.92)
    ]
    rows += [(99, "gappy", "profile", 200, "{}", LANDED_AT), *rng.choices(rows, k=30)]
    return rng.sample(rows, len(rows))


def _generate_messages(
    rng: random.Random, count: int, id_column: str, make_fields
) -> list[dict]:
    """Generate messages from a few timestamps at or near hour and day boundaries, so that ties are common."""
    offsets = [
        day * DAY_MS + hour * HOUR_MS
        for day in (0, 1, 2, 4, 5, 8)
        for hour in (0, 1, 13)
    ]
    rows = [
        {
            id_column: i,
            "coin_id": rng.choice(FEED_COINS),
            "ts_ms": _maybe_edge_case(
                rng,
                FEED_START_MS + rng.choice(offsets) + rng.choice([0, 0, 0, 1, -1]),
                [None, None, 0, 253_402_300_799_999],
            ),
            "received_at": LANDED_AT + timedelta(minutes=i),
            **make_fields(),
        }
        for i in range(count)
    ]
    rows += rng.choices(rows, k=count // 4)
    return rng.sample(rows, len(rows))


def tables(seed: int = 7) -> dict[Table, list]:
    rng = random.Random(seed)
    closes = _generate_closes(rng)
    coins = _generate_coins(rng, list(closes))
    closes["delisted"] = dict(
        list(enumerate(_generate_random_walk(rng, 9, 0.2)))[-60:-1]
    )

    def make_candle_fields() -> dict:
        return {
            name: _to_decimal_price(rng.choice([None, 0, 99, 100, 101, 1000]))
            for name in CANDLE_PRICE_COLUMNS
        }

    def make_point_fields() -> dict:
        series = _maybe_edge_case(
            rng, rng.choice(["total_volumes", "market_caps"]), [None, "prices"]
        )
        return {"series": series, "amount": _generate_amount(rng)}

    return {
        schemas.COINS: coins,
        schemas.DAILY_PRICES: _generate_daily_prices(rng, closes),
        schemas.MARKET_EVENTS: _generate_market_events(rng),
        schemas.COIN_RECORDS: _generate_coin_records(rng, coins),
        schemas.EVENT_RECORDS: _generate_event_records(rng),
        schemas.PRICE_RECORDS: _generate_price_records(rng),
        schemas.PAYLOADS: _generate_payloads(rng),
        schemas.CANDLES: _generate_messages(rng, 260, "candle_id", make_candle_fields),
        schemas.MARKET_POINTS: _generate_messages(
            rng, 400, "point_id", make_point_fields
        ),
    }
