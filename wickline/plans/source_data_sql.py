"""DuckDB SQL reference implementations of the queries on API responses and feeds."""

from wickline.plans.common_sql import (
    CURRENT_CANDLES_CTE,
    DECODED_CTE,
    RESPONSES_CTE,
    utc_day,
)

DECODE_OHLC = f"WITH {DECODED_CTE} SELECT * FROM decoded_candles"

DECODE_MARKET_CHART = f"WITH {DECODED_CTE} SELECT * FROM decoded_points"

_FETCHES_CTE = f"""{RESPONSES_CTE},
fetches AS (SELECT DISTINCT load_id, coin_id FROM payloads),
failed AS (
    SELECT load_id, coin_id, endpoint, coalesce(reason, 'missing') AS reason, status
    FROM (SELECT *, unnest(['ohlc', 'market_chart']) AS endpoint FROM fetches)
    LEFT JOIN (SELECT *, true AS landed FROM responses) USING (load_id, coin_id, endpoint)
    WHERE landed IS NULL OR reason IS NOT NULL
    QUALIFY endpoint = max(endpoint) OVER (PARTITION BY load_id, coin_id))"""

FAILED_FETCHES = f"""
WITH {_FETCHES_CTE},
good AS (SELECT * FROM fetches ANTI JOIN failed USING (load_id, coin_id))
SELECT *, EXISTS (FROM good WHERE coin_id = failed.coin_id AND load_id > failed.load_id) AS recovered
FROM failed"""

MERGE_FEED_DAYS = f"""
WITH first_candles AS (
    SELECT *, {utc_day("ts_ms")} AS price_date FROM candles WHERE ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, price_date ORDER BY candle_id) = 1),
first_pairs AS (
    SELECT coin_id, {utc_day("ts_ms")} AS price_date, volumes.amount AS volume, caps.amount AS market_cap
    FROM market_points volumes JOIN market_points caps USING (coin_id, ts_ms)
    WHERE volumes.series = 'total_volumes' AND caps.series = 'market_caps'
    QUALIFY row_number() OVER (PARTITION BY coin_id, price_date ORDER BY volumes.point_id, caps.point_id) = 1)
SELECT coin_id, price_date, candle_id, open_price, close_price, high_price, low_price, volume, market_cap
FROM first_candles LEFT JOIN first_pairs USING (coin_id, price_date)"""

CANDLES_WITH_MARKET_CAP = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT candle.coin_id, candle.ts_ms, close_price, cap.ts_ms AS cap_ts_ms, amount AS market_cap
FROM current_candles candle
LEFT JOIN (SELECT * FROM market_points WHERE series = 'market_caps' AND amount IS NOT NULL) cap
  ON cap.coin_id = candle.coin_id AND cap.ts_ms BETWEEN candle.ts_ms - 86400000 AND candle.ts_ms
QUALIFY row_number() OVER (PARTITION BY candle_id ORDER BY cap.ts_ms DESC, point_id DESC) = 1"""

LOADER_RUN_SUMMARY = f"""
WITH {_FETCHES_CTE},
limited AS (SELECT DISTINCT load_id, coin_id, true AS was_limited FROM responses
            WHERE status = 429 AND endpoint IN ('ohlc', 'market_chart'))
SELECT load_id, count(*) AS fetches, count(*) - count(reason) AS good,
       count(*) FILTER (reason = 'missing') AS missing, count(*) FILTER (reason = 'no_answer') AS no_answer,
       count(*) FILTER (reason = 'http_error') AS http_error, count(*) FILTER (reason = 'bad_body') AS bad_body,
       count(was_limited) AS rate_limited
FROM fetches LEFT JOIN failed USING (load_id, coin_id) LEFT JOIN limited USING (load_id, coin_id)
GROUP BY load_id"""

FEED_LATENCY = f"""
SELECT {utc_day("ts_ms")} AS price_date, count(DISTINCT candle_id) AS message_count,
       count(DISTINCT candle_id) FILTER (delay < 0) AS early,
       count(DISTINCT candle_id) FILTER (delay > 60000) AS over_a_minute,
       count(DISTINCT candle_id) FILTER (delay > 3600000) AS over_an_hour,
       count(DISTINCT candle_id) FILTER (delay > 86400000) AS over_a_day, max(delay) AS longest_delay_ms
FROM (SELECT *, epoch_us(received_at) // 1000 - ts_ms AS delay FROM candles WHERE ts_ms IS NOT NULL)
GROUP BY ALL"""
