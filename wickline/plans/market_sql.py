"""DuckDB SQL reference implementations of the market-wide queries."""

from wickline.plans.common_sql import ONE_DAY_RETURNS_CTE, percent_change

MARKET_BREADTH = f"""
WITH {ONE_DAY_RETURNS_CTE}
SELECT *, CAST(sum(rising - falling) OVER (ORDER BY price_date) AS BIGINT) AS running_balance
FROM (SELECT price_date, count(*) AS coin_count, count(*) FILTER (r > 0) AS rising,
             count(*) FILTER (r < 0) AS falling, count(*) FILTER (r = 0) AS flat,
             count(*) FILTER (pct <= -5) AS large_drops, median(r) * 100 AS median_return_pct
      FROM returns GROUP BY price_date)"""

TOP_MOVERS = f"""
WITH {ONE_DAY_RETURNS_CTE}
SELECT price_date, if(pct > 0, 'gainer', 'loser') AS side,
       CAST(row_number() OVER (PARTITION BY price_date, side ORDER BY abs(pct) DESC, coin_id) AS INTEGER)
           AS place,
       coin_id, name, close_price, pct AS return_pct
FROM returns JOIN coins USING (coin_id) WHERE pct <> 0 QUALIFY place <= 10"""

MARKET_CAP_RANKS = """
WITH ranks AS (
    SELECT coin_id, price_date, market_cap,
           rank() OVER (PARTITION BY price_date ORDER BY market_cap DESC) AS cap_rank,
           CAST(market_cap AS DOUBLE) * 100 / sum(market_cap) OVER (PARTITION BY price_date) AS share_pct
    FROM daily_prices WHERE market_cap > 0)
SELECT today.*, eve.cap_rank - today.cap_rank AS rank_change
FROM ranks today LEFT JOIN ranks eve ON eve.coin_id = today.coin_id AND eve.price_date = today.price_date - 1"""

CATEGORY_INDEX = f"""
WITH {ONE_DAY_RETURNS_CTE},
days AS (
    SELECT category, price_date, count(*) AS member_count,
           sum(r * previous_cap) / sum(previous_cap) * 100 AS return_pct,
           sum(close_price / previous_close * previous_cap) / sum(previous_cap) AS growth
    FROM returns JOIN coins USING (coin_id)
    WHERE close_price > 0 AND previous_close > 0 AND previous_cap > 0 GROUP BY ALL)
SELECT * EXCLUDE (growth),
       100 * product(growth) OVER (PARTITION BY category ORDER BY price_date) AS index_level
FROM days"""

TOP_COIN_CORRELATIONS = f"""
WITH {ONE_DAY_RETURNS_CTE},
largest AS (
    SELECT coin_id FROM daily_prices
    WHERE market_cap > 0 AND price_date = (SELECT max(price_date) FROM daily_prices)
    ORDER BY market_cap DESC, coin_id LIMIT 100),
defined AS (SELECT coin_id, price_date, r FROM returns JOIN largest USING (coin_id) WHERE r IS NOT NULL),
pairs AS (SELECT a.coin_id AS coin_a, b.coin_id AS coin_b FROM largest a JOIN largest b ON a.coin_id < b.coin_id),
shared AS (
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS days,
           if(days >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM defined a JOIN defined b USING (price_date) GROUP BY coin_a, coin_b)
SELECT coin_a, coin_b, coalesce(days, 0) AS shared_days, correlation
FROM pairs LEFT JOIN shared USING (coin_a, coin_b)"""

EVENT_STUDY = f"""
WITH {ONE_DAY_RETURNS_CTE},
days AS (SELECT *, CAST(unnest(range(-30, 31)) AS INTEGER) AS day_offset FROM market_events)
SELECT *, sum(coalesce(mean_return_pct, 0)) OVER (PARTITION BY event_type ORDER BY day_offset)
              AS cumulative_pct
FROM (SELECT event_type, day_offset, count(r) AS observations, avg(r) * 100 AS mean_return_pct
      FROM days LEFT JOIN returns ON price_date = event_date + day_offset GROUP BY ALL)"""

WORST_EVENT_PER_COIN = f"""
WITH {ONE_DAY_RETURNS_CTE}
SELECT coin_id, count(*) OVER (PARTITION BY coin_id) AS event_count, event_id, event_name, event_date,
       pct AS single_day_drop_pct
FROM returns JOIN market_events ON event_date = price_date WHERE pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY pct, event_date, event_id) = 1"""

EVENT_WINDOW_RANGE = f"""
SELECT event_id, coin_id, count(*) AS close_count, arg_min(close_price, price_date) AS first_close,
       arg_max(close_price, price_date) FILTER (price_date <= event_date) AS close_at_event,
       arg_max(close_price, price_date) AS last_close, min(close_price) AS lowest_close,
       max(close_price) AS highest_close,
       if(close_count > 1, {percent_change("last_close", "first_close")}, NULL) AS pct_change_over_window
FROM market_events JOIN daily_prices ON price_date BETWEEN event_date - 30 AND event_date + 30
WHERE close_price IS NOT NULL GROUP BY event_id, coin_id"""
