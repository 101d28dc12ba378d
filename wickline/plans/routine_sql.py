"""DuckDB SQL reference implementation of the daily pipeline's result."""

from wickline.plans.common_sql import COIN_WINDOW, percent_change, ratio
from wickline.plans.loads_sql import INCREMENTAL_PRICE_LOAD

DAILY_UPDATE = f"""
WITH topped_up AS (
    SELECT coin_id, price_date, close_price, false AS added FROM daily_prices
    UNION ALL SELECT coin_id, price_date, close_price, true FROM ({INCREMENTAL_PRICE_LOAD})),
paired AS (
    SELECT *, lag(close_price) OVER coin AS previous_close, lead(price_date) OVER coin IS NULL AS is_last,
           lag(price_date) OVER coin = price_date - 1 AND (added OR lag(added) OVER coin) AS is_news
    FROM topped_up SEMI JOIN coins USING (coin_id) WINDOW coin AS ({COIN_WINDOW})),
changes AS (SELECT *, {percent_change("close_price", "previous_close")} AS pct FROM paired)
SELECT coin_id, count(*) FILTER (added) AS rows_added,
       count(*) FILTER (is_news AND pct <= -5) AS alert_count,
       min(pct) FILTER (is_news AND pct <= -5) AS worst_drop_pct,
       max(price_date) AS price_date, max(close_price) FILTER (is_last) AS close_price,
       max({ratio("close_price", "previous_close")} * 100) FILTER (is_last) AS change_pct
FROM changes GROUP BY coin_id"""
