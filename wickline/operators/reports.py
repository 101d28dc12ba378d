"""Builders for result sets that are published together, keyed by query name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators import analyses, dashboard, events
from wickline.session import materialize


def build_all_analyses(
    prices: DataFrame, coins: DataFrame, event_calendar: DataFrame, benchmark: str
) -> dict[str, DataFrame]:
    metrics = materialize(analyses.compute_return_metrics(prices, coins))
    return {
        "coin_catalog": analyses.coin_catalog(coins),
        "data_coverage": analyses.data_coverage(prices, coins),
        "latest_snapshot": analyses.latest_snapshot(prices, coins),
        "price_summary": analyses.price_summary(prices, coins),
        "best_worst_day": analyses.best_worst_day(prices, coins, figures=metrics),
        "up_down_days": analyses.up_down_days(prices, coins, figures=metrics),
        "large_drop_days": analyses.large_drop_days(prices, coins, figures=metrics),
        "monthly_avg_return": analyses.monthly_avg_return(prices, coins),
        "volatility": analyses.volatility(prices, coins, figures=metrics),
        "sharpe_ratio": analyses.sharpe_ratio(prices, coins, figures=metrics),
        "max_drawdown": analyses.max_drawdown(prices, coins, figures=metrics),
        "moving_averages": analyses.moving_averages(prices),
        "week_over_week": analyses.week_over_week(prices, coins),
        "event_window": events.event_window(event_calendar, prices, benchmark),
        "event_day_move": events.event_day_move(event_calendar, prices, benchmark),
    }


def build_dashboard_datasets(
    prices: DataFrame, coins: DataFrame, event_calendar: DataFrame
) -> dict[str, DataFrame]:
    enriched = dashboard.enrich(prices, coins)
    return {
        "latest_price_change": dashboard.latest_price_change(enriched),
        "price_history": dashboard.price_history(enriched),
        "moving_average_panel": dashboard.moving_average_panel(enriched),
        "event_listing": dashboard.event_listing(event_calendar),
    }


def compute_control_totals(results: dict[str, DataFrame]) -> DataFrame:
    """Return each result's ``row_count`` and exact ``decimal_sum``, which is null if it has no decimal values."""

    def sum_decimal_columns(name: str, df: DataFrame) -> DataFrame:
        sum_exprs = [
            f"sum(`{column}`)"
            for column, dtype in df.dtypes
            if dtype.startswith("decimal")
        ]
        sums_sql = ", ".join(
            f"CAST({sum_expr} AS DECIMAL(38, 8))" for sum_expr in sum_exprs or ["NULL"]
        )
        return df.selectExpr(
            f"'{name}' AS result_name",
            "count(*) AS row_count",
            f"explode(array({sums_sql})) AS total",
        )

    totals = reduce(
        DataFrame.union, map(sum_decimal_columns, results, results.values())
    )
    return totals.groupBy("result_name", "row_count").agg(
        F.sum("total").alias("decimal_sum")
    )
