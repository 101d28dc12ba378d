"""DuckDB reference queries for the load jobs that do not depend on batch order."""

from wickline.plans.common_sql import (
    FETCHED_PRICES_CTE,
    IS_VALID_EVENT_DATE,
    IS_VALID_COIN,
    cast_to_stored_types,
)
from wickline.schemas import MEASURE_COLUMNS

LOAD_EVENTS = f"""
SELECT *, CAST(NULL AS BIGINT) AS record_id FROM market_events
UNION ALL
SELECT (SELECT coalesce(max(event_id), 0) FROM market_events)
           + row_number() OVER (ORDER BY batch_id, record_id),
       try_cast(event_date AS DATE), event_name, event_type, record_id
FROM event_records
WHERE batch_id NOT IN (
    SELECT batch_id FROM event_records
    WHERE ({IS_VALID_EVENT_DATE} AND length(event_name) <= 200 AND coalesce(length(event_type), 0) <= 50) IS NOT TRUE)"""

INGEST_PRICES = f"""
WITH {FETCHED_PRICES_CTE}
SELECT * FROM fetched_prices QUALIFY load_id = min(load_id) OVER (PARTITION BY coin_id, price_date)"""

INCREMENTAL_PRICE_LOAD = f"SELECT * FROM ({INGEST_PRICES}) ANTI JOIN daily_prices USING (coin_id, price_date)"

UPSERT_COINS = f"""
WITH latest AS (
    SELECT coin_id, name, symbol, category FROM coin_records WHERE {IS_VALID_COIN}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY coin_id)),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM coins)
SELECT *, if(coin_id IN (SELECT coin_id FROM coins), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM coins ANTI JOIN changed USING (coin_id)"""

_PRICE_COLUMNS = f"coin_id, price_date, {', '.join(MEASURE_COLUMNS)}"

UPSERT_PRICES = f"""
WITH latest AS (
    SELECT * FROM ({cast_to_stored_types("price_records")})
    WHERE price_date IS NOT NULL AND len(overflow_columns) = 0 AND coin_id IN (SELECT coin_id FROM coins)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY coin_id, price_date)),
changed AS (SELECT {_PRICE_COLUMNS} FROM latest EXCEPT SELECT {_PRICE_COLUMNS} FROM daily_prices)
SELECT *, 'unchanged' AS action FROM daily_prices ANTI JOIN changed USING (coin_id, price_date)
UNION ALL SELECT price_id, changed.*, 'updated' FROM changed JOIN daily_prices USING (coin_id, price_date)
UNION ALL
SELECT (SELECT coalesce(max(price_id), 0) FROM daily_prices) + row_number() OVER (ORDER BY record_id),
       {_PRICE_COLUMNS}, 'inserted'
FROM latest ANTI JOIN daily_prices USING (coin_id, price_date)"""

ORGANIZE_FOR_LOOKUP = "SELECT * FROM daily_prices"
