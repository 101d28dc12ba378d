"""DuckDB SQL reference implementations of the data quality queries."""

from wickline.plans.common_sql import (
    COIN_WINDOW,
    CURRENT_CANDLES_CTE,
    IS_VALID_EVENT_DATE,
    cast_to_stored_types,
    to_scaled_integer,
)

CONFORM_PRICE_TYPES = f"""
SELECT record_id, open_price, close_price, high_price, low_price, volume, market_cap, overflow_columns
FROM ({cast_to_stored_types("price_records")})"""

# Column constraints as (table, column, required, max_length).
_CHECKED_COLUMNS = [
    ("coin_records", "coin_id", True, 50),
    ("coin_records", "name", True, 100),
    ("coin_records", "symbol", True, 10),
    ("coin_records", "category", False, 50),
    ("event_records", "event_date", True, "NULL"),
    ("event_records", "event_name", True, 200),
    ("event_records", "event_type", False, 50),
    ("price_records", "coin_id", True, 50),
    ("price_records", "price_date", True, "NULL"),
]

_MISSING_OR_TOO_LONG = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, record_id, '{column}' AS column_name, batch_id,
               if({column} IS NULL, 'required', 'too_long') AS rule,
               CAST(length(CAST({column} AS VARCHAR)) AS INTEGER) AS value_length
        FROM {table} WHERE ({column} IS NULL AND {required}) OR value_length > {max_length}"""
    for table, column, required, max_length in _CHECKED_COLUMNS
)

RECORD_VIOLATIONS = f"""
{_MISSING_OR_TOO_LONG}
UNION ALL
SELECT 'event_records', record_id, 'event_date', batch_id, 'bad_date', CAST(length(event_date) AS INTEGER)
FROM event_records WHERE event_date IS NOT NULL AND NOT {IS_VALID_EVENT_DATE}"""

DUPLICATE_PRICE_KEYS = """
SELECT coin_id, price_date, count(*) AS record_count, count(DISTINCT batch_id) AS batch_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id, min(price_id) AS stored_price_id
FROM price_records LEFT JOIN daily_prices USING (coin_id, price_date)
WHERE coin_id IS NOT NULL AND price_date IS NOT NULL
GROUP BY coin_id, price_date HAVING count(*) + count(price_id) > 1"""

ORPHAN_COIN_IDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, coin_id, count(*) AS row_count
        FROM {table} ANTI JOIN coins USING (coin_id) WHERE coin_id IS NOT NULL GROUP BY coin_id"""
    for table in ("price_records", "payloads", "candles", "market_points")
)

ASSIGN_PRICE_IDS = """
SELECT coin_id, price_date, min(record_id) AS first_record_id,
       (SELECT coalesce(max(price_id), 0) FROM daily_prices)
           + row_number() OVER (ORDER BY min(record_id)) AS price_id
FROM price_records ANTI JOIN daily_prices USING (coin_id, price_date)
WHERE coin_id IS NOT NULL AND price_date IS NOT NULL GROUP BY coin_id, price_date"""

_PRICE_RULES = {
    "no_close": "close_price IS NULL",
    "price_not_positive": "open_price <= 0 OR close_price <= 0 OR high_price <= 0 OR low_price <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": """open_price > high_price OR close_price > high_price
                        OR open_price < low_price OR close_price < low_price""",
    "negative_amount": "volume < 0 OR market_cap < 0",
}

PRICE_QUALITY_AUDIT = " UNION ALL ".join(
    f"SELECT price_id, '{rule}' AS rule, coin_id, price_date FROM daily_prices WHERE {condition}"
    for rule, condition in _PRICE_RULES.items()
)

COVERAGE_GAPS = f"""
WITH spans AS (
    SELECT coin_id, min(price_date) AS first_day, max(max(price_date)) OVER () AS last_day
    FROM daily_prices GROUP BY coin_id),
expected AS (
    SELECT *, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS price_date FROM spans),
missing AS (
    SELECT *, price_date - CAST(row_number() OVER ({COIN_WINDOW}) AS INTEGER) AS run
    FROM expected ANTI JOIN daily_prices USING (coin_id, price_date))
SELECT coin_id, min(price_date) AS gap_start, max(price_date) AS gap_end,
       CAST(count(*) AS INTEGER) AS missing_days, bool_or(price_date = last_day) AS still_open
FROM missing GROUP BY coin_id, run"""

FEED_RECONCILIATION = f"""
WITH {CURRENT_CANDLES_CTE},
fed AS (SELECT * FROM current_candles QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY coin_id, price_date))
SELECT coin_id, price_date, kept.close_price AS stored_close, fed.close_price AS feed_close,
       CASE WHEN price_id IS NULL THEN 'feed_only'
            WHEN candle_id IS NULL THEN 'stored_only'
            WHEN stored_close IS NULL OR feed_close IS NULL THEN 'no_close'
            WHEN abs({to_scaled_integer("feed_close")} - {to_scaled_integer("stored_close")}) * 100 <= abs({to_scaled_integer("stored_close")})
            THEN 'match'
            ELSE 'mismatch' END AS status
FROM daily_prices kept FULL JOIN fed USING (coin_id, price_date)
WHERE price_date IN (SELECT price_date FROM daily_prices INTERSECT SELECT price_date FROM fed)"""

REFETCH_PLAN = """
WITH starts AS (
    SELECT coin_id, min(price_date) AS first_day FROM coins LEFT JOIN daily_prices USING (coin_id) GROUP BY ALL),
served AS (
    SELECT *, (SELECT max(price_date) FROM daily_prices) - age AS price_date
    FROM (SELECT *, CAST(unnest(range(365)) AS INTEGER) AS age FROM starts))
SELECT coin_id, count(*) AS missing_days, max(age) + 1 AS days_to_request
FROM served ANTI JOIN daily_prices USING (coin_id, price_date)
WHERE first_day IS NULL OR price_date >= first_day GROUP BY coin_id"""
