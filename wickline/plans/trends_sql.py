"""DuckDB SQL reference implementations of the non-recursive trend queries."""

from wickline.plans.common_sql import (
    COIN_WINDOW,
    PEAKS_CTE,
    RETURNS_CTE,
    percent_change,
)

DAILY_RETURNS = f"""
WITH {RETURNS_CTE}
SELECT coin_id, price_date, close_price, previous_date, previous_close,
       CAST(close_price AS DECIMAL(20, 8)) - previous_close AS price_change,
       r AS daily_return, pct AS daily_return_pct
FROM returns"""

DRAWDOWN_SERIES = f"""
WITH {PEAKS_CTE}
SELECT coin_id, price_date, close_price, peak_price, {percent_change("close_price", "peak_price")} AS drawdown_pct
FROM peaks"""

MONTHLY_BARS = f"""
WITH bars AS (
    SELECT coin_id, date_trunc('month', price_date) AS month, count(*) AS days_of_data,
           arg_min(open_price, price_date) AS open_price, arg_max(close_price, price_date) AS close_price,
           max(high_price) AS high_price, min(low_price) AS low_price, sum(volume) AS volume,
           arg_max(market_cap, price_date) AS market_cap
    FROM daily_prices GROUP BY ALL)
SELECT bar.* REPLACE (strftime(bar.month, '%Y-%m') AS month),
       {percent_change("bar.close_price", "base.close_price")} AS return_pct
FROM bars bar LEFT JOIN bars base ON base.coin_id = bar.coin_id AND base.month + INTERVAL 1 MONTH = bar.month"""

FILLED_CALENDAR = """
WITH spans AS (
    SELECT coin_id, min(price_date) AS first_day, max(price_date) AS last_day FROM daily_prices GROUP BY ALL),
calendar AS (
    SELECT coin_id, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS day FROM spans)
SELECT calendar.coin_id, day AS price_date,
       EXISTS (FROM daily_prices WHERE coin_id = calendar.coin_id AND price_date = day) AS stored,
       close_price, known.price_date AS source_date
FROM calendar
ASOF LEFT JOIN (SELECT * FROM daily_prices WHERE close_price IS NOT NULL) known
  ON known.coin_id = calendar.coin_id AND day >= known.price_date"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH sides AS (
    SELECT coin_id, price_date,
           CASE sign(sum(close_price) OVER last_7 * 30 - sum(close_price) OVER last_30 * 7)
                WHEN 1 THEN 'above' WHEN -1 THEN 'below' END AS side,
           close_price, avg(close_price) OVER last_7 AS ma7, avg(close_price) OVER last_30 AS ma30
    FROM daily_prices
    WINDOW last_7 AS ({COIN_WINDOW} ROWS 6 PRECEDING), last_30 AS ({COIN_WINDOW} ROWS 29 PRECEDING)
    QUALIFY count(close_price) OVER last_30 = 30)
SELECT * FROM sides WHERE side IS NOT NULL QUALIFY side <> lag(side) OVER ({COIN_WINDOW})"""

DRAWDOWN_EPISODES = f"""
WITH {PEAKS_CTE},
runs AS (
    SELECT *, count(*) FILTER (close_price = peak_price) OVER ({COIN_WINDOW}) AS run,
           lag(price_date) OVER ({COIN_WINDOW}) AS day_before, lead(price_date) OVER ({COIN_WINDOW}) AS day_after
    FROM peaks WHERE close_price IS NOT NULL)
SELECT coin_id, min(day_before) AS peak_date, peak_price,
       first(price_date ORDER BY close_price, price_date) AS trough_date, min(close_price) AS trough_price,
       count(*) AS rows_below, last(day_after ORDER BY price_date) AS recovery_date,
       {percent_change("trough_price", "peak_price")} AS depth_pct
FROM runs WHERE close_price < peak_price GROUP BY coin_id, run, peak_price"""

RETURN_STREAKS = f"""
WITH {RETURNS_CTE},
moves AS (
    SELECT coin_id, price_date, row_number() OVER ({COIN_WINDOW}) AS place,
           CASE WHEN close_price > previous_close THEN 'up'
                WHEN close_price < previous_close THEN 'down' END AS direction
    FROM returns),
streaks AS (
    SELECT coin_id, direction, count(*) AS streak_length, min(price_date) AS start_date,
           max(price_date) AS end_date
    FROM (SELECT *, place - row_number() OVER (PARTITION BY coin_id, direction ORDER BY place) AS run
          FROM moves WHERE direction IS NOT NULL)
    GROUP BY coin_id, direction, run)
SELECT *, count(*) OVER (PARTITION BY coin_id, direction) AS streak_count FROM streaks
QUALIFY row_number() OVER (PARTITION BY coin_id, direction ORDER BY streak_length DESC, start_date) = 1"""

VOLUME_SPIKES = f"""
SELECT coin_id, price_date, volume, (earlier[15] + earlier[16]) * 0.5 AS usual_volume,
       volume / usual_volume AS ratio
FROM (SELECT *, list_sort(list(volume) OVER ({COIN_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS earlier
      FROM daily_prices WHERE volume > 0)
WHERE len(earlier) = 30 AND volume > 3 * usual_volume"""
