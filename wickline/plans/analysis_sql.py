"""DuckDB reference queries for the standard analyses."""

from wickline.plans.common_sql import (
    COIN_WINDOW,
    PEAKS_CTE,
    RETURNS_CTE,
    mean_price,
    percent_change,
    rounded_ratio,
    sample_stddev,
)
from wickline.schemas import BENCHMARK_COIN

COIN_CATALOG = "SELECT * FROM coins"

DATA_COVERAGE = """
SELECT name, count(*) AS days_of_data, min(price_date) AS earliest_date, max(price_date) AS latest_date
FROM daily_prices JOIN coins USING (coin_id) GROUP BY name"""

LATEST_SNAPSHOT = """
SELECT name, symbol, price_date, close_price
FROM (SELECT * FROM daily_prices QUALIFY price_date = max(price_date) OVER ()) JOIN coins USING (coin_id)"""

PRICE_SUMMARY = f"""
SELECT name, {mean_price("sum(close_price)", "count(close_price)")} AS avg_price,
       CAST(max(close_price) AS DECIMAL(24, 2)) AS highest_price,
       CAST(min(close_price) AS DECIMAL(24, 2)) AS lowest_price
FROM daily_prices JOIN coins USING (coin_id) GROUP BY name"""

BEST_WORST_DAY = f"""
WITH {RETURNS_CTE}
SELECT name, max(pct) AS best_day_pct, min(pct) AS worst_day_pct
FROM returns JOIN coins USING (coin_id) GROUP BY name HAVING count(pct) > 0"""

UP_DOWN_DAYS = f"""
WITH {RETURNS_CTE}
SELECT name, count(*) FILTER (close_price > previous_close) AS positive_days,
       count(*) FILTER (close_price < previous_close) AS negative_days,
       {rounded_ratio("positive_days * 1000", "count(*)", step="0.1")} AS positive_day_pct
FROM returns JOIN coins USING (coin_id)
WHERE close_price IS NOT NULL AND previous_close IS NOT NULL GROUP BY name"""

LARGE_DROP_DAYS = f"""
WITH {RETURNS_CTE}
SELECT name, count(*) AS days_dropped_5pct_or_more
FROM returns JOIN coins USING (coin_id) WHERE pct <= -5 GROUP BY name"""

MONTHLY_AVG_RETURN = f"""
WITH {RETURNS_CTE}
SELECT name, strftime(price_date, '%Y-%m') AS month,
       CAST(CAST(avg(r) * 100 AS DECIMAL(38, 12)) AS DECIMAL(24, 2)) AS avg_monthly_return_pct
FROM returns JOIN coins USING (coin_id) GROUP BY ALL"""

VOLATILITY = f"""
WITH {RETURNS_CTE}
SELECT name, round({sample_stddev("r")} * 100, 4) AS daily_volatility_pct,
       round({sample_stddev("r")} * 100 * sqrt(365), 2) AS annualised_volatility_pct
FROM returns JOIN coins USING (coin_id) GROUP BY name HAVING count(r) > 0"""

SHARPE_RATIO = f"""
WITH {RETURNS_CTE}
SELECT name, round(avg(r) / nullif({sample_stddev("r")}, 0) * sqrt(365), 4) AS sharpe_ratio
FROM returns JOIN coins USING (coin_id) GROUP BY name HAVING count(r) > 0"""

MAX_DRAWDOWN = f"""
WITH {PEAKS_CTE}
SELECT name, min({percent_change("close_price", "peak_price")}) AS max_drawdown_pct
FROM peaks JOIN coins USING (coin_id) GROUP BY name"""

MOVING_AVERAGES = f"""
SELECT coin_id, price_date, close_price,
       {mean_price("sum(close_price) OVER last_7", "count(close_price) OVER last_7")} AS ma_7day,
       {mean_price("sum(close_price) OVER last_30", "count(close_price) OVER last_30")} AS ma_30day
FROM daily_prices
WINDOW last_7 AS ({COIN_WINDOW} ROWS 6 PRECEDING), last_30 AS ({COIN_WINDOW} ROWS 29 PRECEDING)"""

WEEK_OVER_WEEK = f"""
SELECT name, price_date, close_price, CAST(base AS DECIMAL(24, 2)) AS price_7days_ago,
       {percent_change("close_price", "base")} AS wow_pct_change
FROM (SELECT *, lag(close_price, 7) OVER ({COIN_WINDOW}) AS base FROM daily_prices) JOIN coins USING (coin_id)"""


def _benchmark_close_sql(offset_days: int) -> str:
    return f"""(SELECT close_price FROM daily_prices
                WHERE coin_id = '{BENCHMARK_COIN}' AND price_date = event_date + {offset_days})"""


EVENT_WINDOW = f"""
SELECT *, {percent_change("price_30d_after", "price_30d_before")} AS pct_change_over_window
FROM (SELECT event_name, event_type, event_date, {_benchmark_close_sql(-30)} AS price_30d_before,
             {_benchmark_close_sql(0)} AS price_on_event, {_benchmark_close_sql(30)} AS price_30d_after
      FROM market_events)"""

EVENT_DAY_MOVE = f"""
SELECT *, {percent_change("price_on_event", "price_day_before")} AS single_day_drop_pct
FROM (SELECT event_name, event_date, {_benchmark_close_sql(0)} AS price_on_event,
             {_benchmark_close_sql(-1)} AS price_day_before
      FROM market_events)
WHERE price_on_event IS NOT NULL"""

_REPORT_QUERIES = {
    "coin_catalog": COIN_CATALOG,
    "data_coverage": DATA_COVERAGE,
    "latest_snapshot": LATEST_SNAPSHOT,
    "price_summary": PRICE_SUMMARY,
    "best_worst_day": BEST_WORST_DAY,
    "up_down_days": UP_DOWN_DAYS,
    "large_drop_days": LARGE_DROP_DAYS,
    "monthly_avg_return": MONTHLY_AVG_RETURN,
    "volatility": VOLATILITY,
    "sharpe_ratio": SHARPE_RATIO,
    "max_drawdown": MAX_DRAWDOWN,
    "moving_averages": MOVING_AVERAGES,
    "week_over_week": WEEK_OVER_WEEK,
    "event_window": EVENT_WINDOW,
    "event_day_move": EVENT_DAY_MOVE,
}

ANALYSIS_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, {ordinal} AS ordinal, count(*) AS row_count FROM ({query})"
    for ordinal, (name, query) in enumerate(_REPORT_QUERIES.items(), start=1)
)
