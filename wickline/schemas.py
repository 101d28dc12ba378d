"""Table schemas: columns, types, not-null constraints and length limits."""

from __future__ import annotations

from dataclasses import dataclass, replace

PRICE_TYPE = "decimal(18,8)"
AMOUNT_TYPE = "decimal(24,2)"


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    refers_to: str | None = None
    indexed: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. Each entry in ``keys`` lists the columns of a unique key.

    The warehouse partitions the table by the SQL expression ``partition``, and sorts the rows of
    each partition, across its files, by the expressions in ``cluster_by``.
    """

    name: str
    fields: tuple[Field, ...]
    partition: str | None = None
    cluster_by: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def traced_by(self, column: str) -> Table:
        """Return a copy of this table with an added lineage column, which is null in older rows."""
        return replace(self, fields=(*self.fields, Field(column, "bigint")))


def fields(**types: str) -> tuple[Field, ...]:
    """Build fields without constraints, in the order given."""
    return tuple(Field(name, type_) for name, type_ in types.items())


MONTH_PARTITION = "year(price_date) * 100 + month(price_date)"

PRICE_KEY = ["coin_id", "price_date"]

# Feeds use open, high, low, close order, but the close is stored second, so always write by column name.
CANDLE_PRICE_FIELDS = fields(
    open_price=PRICE_TYPE,
    high_price=PRICE_TYPE,
    low_price=PRICE_TYPE,
    close_price=PRICE_TYPE,
)
MEASURE_FIELDS = fields(
    open_price=PRICE_TYPE,
    close_price=PRICE_TYPE,
    high_price=PRICE_TYPE,
    low_price=PRICE_TYPE,
    volume=AMOUNT_TYPE,
    market_cap=AMOUNT_TYPE,
)
CANDLE_PRICE_COLUMNS = [field.name for field in CANDLE_PRICE_FIELDS]
MEASURE_COLUMNS = [field.name for field in MEASURE_FIELDS]

COINS = Table(
    "coins",
    (
        Field("coin_id", "string", required=True, max_length=50),
        Field("name", "string", required=True, max_length=100),
        Field("symbol", "string", required=True, max_length=10),
        Field("category", "string", max_length=50),
    ),
    keys=(("coin_id",),),
)

DAILY_PRICES = Table(
    "daily_prices",
    (
        Field("price_id", "bigint", required=True),
        Field(
            "coin_id",
            "string",
            required=True,
            max_length=50,
            refers_to=COINS.name,
            indexed=True,
        ),
        Field("price_date", "date", required=True, indexed=True),
        *MEASURE_FIELDS,
    ),
    partition=MONTH_PARTITION,
    keys=(("price_id",), ("coin_id", "price_date")),
)

MARKET_EVENTS = Table(
    "market_events",
    (
        Field("event_id", "bigint", required=True),
        Field("event_date", "date", required=True, indexed=True),
        Field("event_name", "string", required=True, max_length=200),
        Field("event_type", "string", max_length=50),
    ),
    keys=(("event_id",),),
)

STORED_TABLES = (COINS, DAILY_PRICES, MARKET_EVENTS)

COINS_WITH_BATCH_ID = COINS.traced_by("batch_id")
EVENTS_WITH_RECORD_ID = MARKET_EVENTS.traced_by("record_id")
PRICES_WITH_BATCH_ID = DAILY_PRICES.traced_by("batch_id")
PRICES_WITH_LOAD_ID = DAILY_PRICES.traced_by("load_id")
PRICES_WITH_LINEAGE = PRICES_WITH_BATCH_ID.traced_by("load_id")

FAILED_FETCHES = Table(
    "failed_fetches",
    fields(
        load_id="bigint",
        coin_id="string",
        endpoint="string",
        reason="string",
        status="int",
    ),
    keys=(("load_id", "coin_id"),),
)

DROP_ALERTS = Table(
    "drop_alerts",
    fields(coin_id="string", price_date="date", name="string")
    + fields(
        close_price=PRICE_TYPE, previous_close=PRICE_TYPE, drop_pct="decimal(24,2)"
    ),
    MONTH_PARTITION,
)

_RECORD_FIELDS = fields(record_id="bigint", batch_id="bigint")

COIN_RECORDS = Table(
    "coin_records",
    _RECORD_FIELDS
    + fields(coin_id="string", name="string", symbol="string", category="string"),
)

EVENT_RECORDS = Table(
    "event_records",
    _RECORD_FIELDS
    + fields(event_date="string", event_name="string", event_type="string"),
)

PRICE_RECORDS = Table(
    "price_records",
    _RECORD_FIELDS
    + fields(
        coin_id="string", price_date="date", **dict.fromkeys(MEASURE_COLUMNS, "double")
    ),
)

PAYLOADS = Table(
    "payloads",
    fields(
        load_id="bigint",
        coin_id="string",
        endpoint="string",
        status="int",
        body="string",
        fetched_at="timestamp",
    ),
)

CANDLES = Table(
    "candles",
    fields(candle_id="bigint", coin_id="string", ts_ms="bigint")
    + CANDLE_PRICE_FIELDS
    + fields(received_at="timestamp"),
)

MARKET_POINTS = Table(
    "market_points",
    fields(
        point_id="bigint",
        coin_id="string",
        ts_ms="bigint",
        series="string",
        amount=AMOUNT_TYPE,
        received_at="timestamp",
    ),
)

# Default benchmark coin, used as a proxy for the whole market.
BENCHMARK_COIN = "veltrium"
