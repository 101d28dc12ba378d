"""Daily pipeline for a single warehouse: load new prices, alert on drops, and publish the reports."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wickline import loading
from wickline.functions.numbers import LARGE_DROP_PCT
from wickline.operators import alerts, reports, series
from wickline.schemas import (
    BENCHMARK_COIN,
    COINS,
    DAILY_PRICES,
    DROP_ALERTS,
    PAYLOADS,
    STORED_TABLES,
)
from wickline.session import cached
from wickline.sources.tables import open_output_warehouse, read_table, open_working_copy
from wickline.sources.warehouse import Warehouse, append, replace

DAILY_ALERTS = dataclasses.replace(DROP_ALERTS, name="daily_drop_alerts")

_PROGRESS = "daily_update"


def _get_progress(warehouse: Warehouse, max_price_id: int) -> dict:
    """Return the pipeline's progress, starting over if the tables were reset. ``began`` is the initial max price id."""
    progress = warehouse.marks.get(_PROGRESS, {})
    generation = loading.generation(warehouse)
    if progress.get("generation") == generation:
        return progress
    return {"generation": generation, "began": max_price_id}


def _write_drop_alerts(
    warehouse: Warehouse,
    progress: dict,
    closes: DataFrame,
    coins: DataFrame,
    threshold_pct: float,
) -> None:
    """Commit new drop alerts with the ``alerted`` price id high-water mark, so a restart resumes from there."""
    # The closes are already partitioned by coin, so rows that no alert needs are filtered out before any shuffle.
    adjacent_days_window = "PARTITION BY coin_id ORDER BY price_date RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    is_near_new_price = expr(f"bool_or(is_fresh) OVER ({adjacent_days_window})")
    existing_closes = closes.withColumn("near_fresh", is_near_new_price).where(
        "near_fresh AND NOT is_fresh"
    )
    drops = alerts.detect_new_drops(
        closes.where("is_fresh"), existing_closes, coins, threshold_pct
    )
    write_op = append if "alerted" in progress else replace
    warehouse.commit(
        write_op(DAILY_ALERTS, drops),
        marks={_PROGRESS: progress | {"alerted": loading.highest_price_id(warehouse)}},
    )


def daily_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK_COIN,
    threshold_pct: float = LARGE_DROP_PCT,
) -> DataFrame:
    """Load new prices, alert on newly detected drops, and publish all analyses and dashboard datasets.

    Prices and alerts are written to the warehouse at ``store_dir``, after seeding any missing stored tables
    from ``data_dir``. Reports are written to ``output_dir``, which defaults to the same warehouse. Returns the
    latest price change of each coin with prices, plus the counts of prices and alerts added across all runs.
    """
    warehouse = open_working_copy(spark, data_dir, store_dir, *STORED_TABLES)
    max_price_id = loading.highest_price_id(warehouse)
    progress = _get_progress(warehouse, max_price_id)
    loading.append_fetches(
        warehouse,
        read_table(spark, data_dir, PAYLOADS),
        {_PROGRESS: progress},
        after=max_price_id,
    )

    coins, prices, events = map(warehouse.read, STORED_TABLES)
    is_fresh = (col("price_id") > progress.get("alerted", progress["began"])).alias(
        "is_fresh"
    )
    with cached(series.partition_closes_by_coin(prices, is_fresh)) as closes, cached(
        series.partition_coins_by_id(coins)
    ) as coins:
        _write_drop_alerts(warehouse, progress, closes, coins, threshold_pct)
        results = reports.build_all_analyses(closes, coins, events, benchmark)
        results |= reports.build_dashboard_datasets(closes, coins, events)
        published = open_output_warehouse(spark, output_dir or warehouse.root).commit(
            *map(replace, results, results.values())
        )

    added_counts = (
        prices.where(col("price_id") > progress["began"])
        .groupBy("coin_id")
        .agg(count("*").alias("rows_added"))
    )
    alert_stats = warehouse.read(DAILY_ALERTS).groupBy("coin_id")
    alert_stats = alert_stats.agg(
        count("*").alias("alert_count"), F.min("drop_pct").alias("worst_drop_pct")
    )
    return (
        published["latest_price_change"]
        .join(added_counts, "coin_id", "left")
        .join(alert_stats, "coin_id", "left")
        .fillna({"rows_added": 0, "alert_count": 0})
        .select(
            "coin_id",
            "rows_added",
            "alert_count",
            "worst_drop_pct",
            "price_date",
            "close_price",
            "change_pct",
        )
    )
