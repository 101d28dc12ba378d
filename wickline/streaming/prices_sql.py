"""DuckDB reference queries for the expected output of the price streams after all rows are processed."""

from wickline.plans.common_sql import FETCHED_PRICES_CTE, ONE_DAY_RETURNS_CTE

STREAM_INGEST_PRICES = f"""
WITH {FETCHED_PRICES_CTE}
SELECT * FROM fetched_prices QUALIFY load_id = max(load_id) OVER (PARTITION BY coin_id, price_date)"""

STREAM_DROP_ALERTS = f"""
WITH {ONE_DAY_RETURNS_CTE}
SELECT coin_id, price_date, name, close_price, previous_close, pct AS drop_pct
FROM returns JOIN coins USING (coin_id) WHERE pct <= -5"""

STREAM_MOVING_AVERAGE = """
SELECT coin_id, last_day, count(*) AS days_of_data, avg(close_price) AS avg_close, sum(volume) AS total_volume
FROM (SELECT *, price_date + CAST(unnest(range(7)) AS INTEGER) AS last_day FROM daily_prices) GROUP BY ALL"""
