"""DuckDB reference queries for the expected output of the feed streams after all messages are processed."""

from wickline.plans.common_sql import CURRENT_CANDLES_CTE, percent_change, utc_day

STREAM_CURRENT_CANDLES = f"""
WITH {CURRENT_CANDLES_CTE},
versions AS (SELECT coin_id, ts_ms, count(DISTINCT candle_id) AS version_count FROM candles GROUP BY ALL)
SELECT coin_id, ts_ms, candle_id, open_price, high_price, low_price, close_price, version_count
FROM current_candles JOIN versions USING (coin_id, ts_ms)"""

STREAM_DAILY_BARS = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT coin_id, price_date, count(*) AS candle_count, arg_min(open_price, ts_ms) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, ts_ms) AS close_price
FROM current_candles GROUP BY ALL"""

STREAM_LATEST_CHANGE = f"""
WITH {CURRENT_CANDLES_CTE},
latest AS (SELECT * FROM current_candles QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY coin_id))
SELECT latest.coin_id, name, latest.ts_ms, latest.close_price, earlier.close_price AS previous_close,
       {percent_change("latest.close_price", "earlier.close_price")} AS change_pct
FROM latest
JOIN coins USING (coin_id)
LEFT JOIN current_candles earlier
  ON earlier.coin_id = latest.coin_id AND earlier.price_date < latest.price_date
QUALIFY row_number() OVER (PARTITION BY latest.coin_id ORDER BY earlier.ts_ms DESC) = 1"""

STREAM_FEED_SESSIONS = """
WITH instants AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY coin_id ORDER BY ts_ms) AS silence
    FROM (SELECT DISTINCT coin_id, ts_ms FROM candles WHERE ts_ms IS NOT NULL))
SELECT coin_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS candle_count
FROM (SELECT *, count(*) FILTER (silence > 86400000) OVER (PARTITION BY coin_id ORDER BY ts_ms) AS run
      FROM instants)
GROUP BY coin_id, run"""

STREAM_PAIR_MARKET_POINTS = f"""
SELECT DISTINCT volumes.point_id AS volume_point_id, caps.point_id AS cap_point_id, coin_id, ts_ms,
       {utc_day("ts_ms")} AS price_date, volumes.amount AS volume, caps.amount AS market_cap
FROM market_points volumes JOIN market_points caps USING (coin_id, ts_ms)
WHERE volumes.series = 'total_volumes' AND caps.series = 'market_caps'"""
