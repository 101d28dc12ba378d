"""Streaming jobs for API responses and daily prices. Results are independent of arrival order and batching."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wickline.functions.bodies import ENDPOINTS
from wickline.functions.numbers import LARGE_DROP_PCT
from wickline.operators import alerts, responses
from wickline.operators.merging import latest_per_key
from wickline.schemas import (
    MONTH_PARTITION,
    COINS,
    DAILY_PRICES,
    DROP_ALERTS,
    FAILED_FETCHES,
    MEASURE_COLUMNS,
    MEASURE_FIELDS,
    PAYLOADS,
    PRICE_TYPE,
    PRICE_KEY,
    Table,
    fields,
)
from wickline.session import materialize
from wickline.sources.tables import read_table
from wickline.sources.warehouse import (
    Warehouse,
    TableWrite,
    build_delta_write,
    append,
    get_partitions,
)
from wickline.streaming.runner import TriggerConfig, run_stream, read_matching_rows

_COIN_DAY = fields(coin_id="string", price_date="date")

# A micro-batch usually contains responses from only a few loader runs, so it touches few of these partitions.
_BY_RUN = "pmod(load_id, 16)"

LIVE_PRICES = Table(
    "live_prices",
    _COIN_DAY + MEASURE_FIELDS + fields(load_id="bigint"),
    MONTH_PARTITION,
    keys=(("coin_id", "price_date"),),
)
LIVE_FAILURES = dataclasses.replace(
    FAILED_FETCHES, name="live_failed_fetches", partition=_BY_RUN
)
_FETCHES = Table(
    "live_fetches",
    fields(
        load_id="bigint",
        coin_id="string",
        ohlc_state="string",
        ohlc_status="int",
        ohlc_body="string",
        market_chart_state="string",
        market_chart_status="int",
        market_chart_body="string",
        settled="boolean",
    ),
    partition=_BY_RUN,
    keys=FAILED_FETCHES.keys,
)

_SEEN_CLOSES = Table(
    "seen_closes", _COIN_DAY + fields(close_price=PRICE_TYPE), MONTH_PARTITION
)

WEEK_WINDOWS = Table(
    "week_windows",
    fields(
        coin_id="string",
        last_day="date",
        days_of_data="bigint",
        avg_close="double",
        total_volume="decimal(34,2)",
        close_count="bigint",
        close_sum="decimal(28,8)",
    ),
    partition="year(last_day) * 100 + month(last_day)",
    keys=(("coin_id", "last_day"),),
)


def stream_ingest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert daily prices as responses arrive, keeping the latest loader run for each coin and date."""

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
        """Buffer each response body until the fetch's other response arrives, then mark the fetch ``settled``."""
        stored_df = read_matching_rows(warehouse, _FETCHES, batch)
        parts_df = responses.fetch_parts(batch).unionByName(
            stored_df, allowMissingColumns=True
        )
        fetches_df = materialize(
            responses.with_verdicts(responses.assemble_fetches(parts_df))
        )
        new_valid_df = fetches_df.where("reason IS NULL AND settled IS NULL")
        daily_df = materialize(responses.fetch_days(new_valid_df))
        candidates_df = responses.storable(daily_df).unionByName(
            read_matching_rows(warehouse, LIVE_PRICES, daily_df)
        )

        is_complete = " AND ".join(
            f"{endpoint}_state IS NOT NULL" for endpoint in ENDPOINTS
        )
        pending_bodies = {
            f"{endpoint}_body": expr(f"IF({is_complete}, NULL, {endpoint}_body)")
            for endpoint in ENDPOINTS
        }
        state_df = fetches_df.withColumns(
            {"settled": expr(f"IF({is_complete}, true, NULL)"), **pending_bodies}
        )
        return [
            build_delta_write(
                LIVE_PRICES,
                latest_per_key(candidates_df, PRICE_KEY, "load_id", MEASURE_COLUMNS),
            ),
            build_delta_write(_FETCHES, state_df),
            build_delta_write(
                LIVE_FAILURES,
                responses.failures(fetches_df),
                deleted=read_matching_rows(warehouse, LIVE_FAILURES, new_valid_df),
            ),
            append("live_overflowing_prices", responses.overflowing(daily_df)),
        ]

    return run_stream(
        spark,
        data_dir,
        PAYLOADS,
        process_batch,
        LIVE_PRICES,
        output_dir,
        pace,
        tracked_only=True,
    )


def stream_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    threshold_pct: float = LARGE_DROP_PCT,
) -> DataFrame:
    """Emit one alert whenever a tracked coin's close drops day over day by at least the threshold (5% by default)."""

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
        """Emit each alert in the micro-batch where the second of its two closing prices arrives."""
        new_df = batch.where("close_price IS NOT NULL").select(*_SEEN_CLOSES.columns)
        seen_df = warehouse.read(
            _SEEN_CLOSES, get_partitions(_SEEN_CLOSES, alerts.get_adjacent_days(new_df))
        )
        drops_df = alerts.detect_new_drops(
            new_df, seen_df, read_table(spark, data_dir, COINS), threshold_pct
        )
        return [append(_SEEN_CLOSES, new_df), append(DROP_ALERTS, drops_df)]

    return run_stream(
        spark,
        data_dir,
        DAILY_PRICES,
        process_batch,
        DROP_ALERTS,
        output_dir,
        pace,
        tracked_only=True,
    )


def _update_week_windows(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
    """Update the 7-day windows, storing exact sums and counts so that late rows can be added incrementally."""
    increments_df = batch.repartition("coin_id").selectExpr(
        "coin_id",
        "explode(sequence(price_date, price_date + 6)) AS last_day",
        "1L AS days_of_data",
        "volume AS total_volume",
        "bigint(close_price IS NOT NULL) AS close_count",
        "close_price AS close_sum",
    )
    sum_exprs = [
        expr(f"CAST(sum({field.name}) AS {field.type}) AS {field.name}")
        for field in WEEK_WINDOWS.fields
        if field.name in ("days_of_data", "total_volume", "close_count", "close_sum")
    ]
    windows_df = (
        increments_df.unionByName(
            read_matching_rows(warehouse, WEEK_WINDOWS, increments_df).drop("avg_close")
        )
        .groupBy("coin_id", "last_day")
        .agg(*sum_exprs)
        .withColumn("avg_close", expr("try_divide(double(close_sum), close_count)"))
    )
    return [build_delta_write(WEEK_WINDOWS, windows_df)]


def stream_moving_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each coin's average close and total volume over sliding windows of seven calendar days."""
    windows_df = run_stream(
        spark,
        data_dir,
        DAILY_PRICES,
        _update_week_windows,
        WEEK_WINDOWS,
        output_dir,
        pace,
    )
    return windows_df.drop("close_count", "close_sum")
