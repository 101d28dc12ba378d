"""DuckDB SQL reference implementations of the non-iterative risk queries."""

from wickline.plans.common_sql import (
    COIN_WINDOW,
    ONE_DAY_RETURNS_CTE,
    PEAKS_CTE,
    RETURNS_CTE,
    ratio,
    sample_stddev,
)
from wickline.schemas import BENCHMARK_COIN

COIN_SCORECARD = f"""
WITH {RETURNS_CTE}, {PEAKS_CTE},
cards AS (
    SELECT coin_id, category, count(price_id) AS days_of_data,
           {ratio("arg_max(close_price, price_date)", "arg_min(close_price, price_date)")} * 100
               AS total_return_pct,
           {sample_stddev("r")} * 100 * sqrt(365) AS annualised_volatility_pct,
           round(avg(r) / nullif({sample_stddev("r")}, 0) * sqrt(365), 4) AS sharpe_ratio,
           min({ratio("close_price", "peak_price")}) * 100 AS max_drawdown_pct
    FROM coins
    LEFT JOIN returns USING (coin_id)
    LEFT JOIN (SELECT price_id, peak_price FROM peaks) USING (price_id)
    GROUP BY coin_id, category)
SELECT *, if(sharpe_ratio IS NULL, NULL,
             rank() OVER (PARTITION BY category ORDER BY sharpe_ratio DESC NULLS LAST)) AS category_rank
FROM cards"""

ROLLING_RISK = f"""
WITH {RETURNS_CTE},
moments AS (
    SELECT coin_id, price_date, count(r) OVER last_30 AS return_count, avg(r) OVER last_30 AS mean,
           if(return_count = 30, {sample_stddev("r", "OVER last_30")}, NULL) AS deviation
    FROM returns WINDOW last_30 AS ({COIN_WINDOW} ROWS 29 PRECEDING))
SELECT coin_id, price_date, return_count, round(deviation * 100 * sqrt(365), 2) AS annualised_volatility_pct,
       round(mean / nullif(deviation, 0) * sqrt(365), 4) AS sharpe_ratio
FROM moments"""

TAIL_RISK = f"""
WITH {RETURNS_CTE},
sorted AS (
    SELECT coin_id, count(*) AS return_count, (count(*) + 19) // 20 AS tail_count, list(r ORDER BY r) AS rs
    FROM returns WHERE r IS NOT NULL GROUP BY coin_id HAVING count(*) >= 20)
SELECT coin_id, return_count, tail_count, rs[tail_count] * 100 AS value_at_risk_pct,
       list_avg(rs[:tail_count]) * 100 AS expected_shortfall_pct
FROM sorted"""

BENCHMARK_BETA = f"""
WITH {ONE_DAY_RETURNS_CTE},
market AS (SELECT price_date, r AS m FROM returns WHERE coin_id = '{BENCHMARK_COIN}' AND r IS NOT NULL)
SELECT coin_id, count(*) AS shared_days,
       CASE WHEN min(m) = max(m) THEN NULL WHEN min(r) = max(r) THEN 0 ELSE regr_slope(r, m) END AS beta,
       if(min(m) = max(m), NULL, round(regr_intercept(r, m), 8)) AS alpha,
       if(min(m) = max(m) OR min(r) = max(r), NULL, corr(r, m)) AS correlation
FROM returns JOIN market USING (price_date) WHERE r IS NOT NULL GROUP BY coin_id HAVING count(*) >= 30"""
