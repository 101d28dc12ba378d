"""DuckDB reference queries for the dashboard datasets."""

from wickline.plans.common_sql import COIN_WINDOW, RETURNS_CTE

ENRICHED_PRICES = """
SELECT coin_id, price_date, close_price, name, symbol FROM daily_prices JOIN coins USING (coin_id)"""

LATEST_PRICE_CHANGE = f"""
WITH {RETURNS_CTE},
latest AS (
    SELECT *, CAST(CAST(close_price AS VARCHAR) AS DOUBLE) AS close,
           CAST(CAST(previous_close AS VARCHAR) AS DOUBLE) AS previous
    FROM returns QUALIFY price_date = max(price_date) OVER (PARTITION BY coin_id))
SELECT coin_id, price_date, close_price, (close - previous) / nullif(previous, 0) * 100 AS change_pct,
       name || ' (' || symbol || ')' AS label, '$' || format('{{:,.2f}}', close) AS value,
       printf('%+.2f%% today', change_pct) AS delta
FROM latest JOIN coins USING (coin_id)"""

PRICE_HISTORY = r"""
SELECT coin_id, name,
       array_to_string(list_transform(regexp_extract_all(coin_id, '(?s)[\p{Ll}\p{Lu}\p{Lt}]+|.'),
                                      lambda run: upper(run[1]) || lower(run[2:])), '') AS selector_label,
       list(price_date ORDER BY price_date) AS price_dates,
       list(close_price ORDER BY price_date) AS close_prices
FROM daily_prices JOIN coins USING (coin_id) GROUP BY coin_id, name"""

MOVING_AVERAGE_PANEL = f"""
SELECT coin_id, price_date, close_price,
       if(count(close_price) OVER last_7 = 7, avg(close_price) OVER last_7, NULL) AS ma7,
       if(count(close_price) OVER last_30 = 30, avg(close_price) OVER last_30, NULL) AS ma30
FROM daily_prices JOIN coins USING (coin_id)
WINDOW last_7 AS ({COIN_WINDOW} ROWS 6 PRECEDING), last_30 AS ({COIN_WINDOW} ROWS 29 PRECEDING)"""

EVENT_LISTING = 'SELECT event_date AS "Date", event_name AS "Event", event_type AS "Type" FROM market_events'

DASHBOARD_REFRESH = f"""
WITH enriched AS ({ENRICHED_PRICES})
SELECT 'latest_price_change' AS dataset, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM (SELECT max(price_date) AS day FROM enriched GROUP BY coin_id)
UNION ALL SELECT 'price_history', count(DISTINCT coin_id), min(price_date), max(price_date) FROM enriched
UNION ALL SELECT 'moving_average_panel', count(*), min(price_date), max(price_date) FROM enriched
UNION ALL SELECT 'event_listing', count(*), min(event_date), max(event_date) FROM market_events"""
