"""Tests that streams match their batch results despite out-of-order input, failures and restarts."""

import os
import random
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_market import LANDED_AT
from tests.support import (
    assert_same_rows,
    append_table_file,
    make_price_rows,
    read_rows,
    collect_rows,
    count_parquet_rows,
    run_duckdb,
    get_reference_sql,
    stop_at_commit,
    write_tables,
)
from wickline.catalog import QUERIES
from wickline.functions.dates import DAY_MS
from wickline.plans import loads
from wickline.schemas import (
    CANDLES,
    COINS,
    DAILY_PRICES,
    MARKET_POINTS,
    PAYLOADS,
    PRICES_WITH_LINEAGE,
    Table,
)
from wickline.sources.warehouse import Warehouse
from wickline.streaming import feeds, prices
from wickline.streaming.runner import TriggerConfig


def run_stream_with_restarts(
    spark, name: str, source: Table, data_dir: str, landing_dir: Path, output_dir: str
):
    """Stream shuffled rows as four single-file micro-batches, failing once before and once just after a commit."""
    write_tables(landing_dir, {COINS: list(map(vars, read_rows(data_dir, COINS)))})
    rows = list(map(vars, read_rows(data_dir, source)))
    random.Random(3).shuffle(rows)
    batches = [rows[5::2], rows[:5], rows[6::4], rows[8::4]]

    def run_batches(*batch_ids: int):
        for batch_id in batch_ids:
            append_table_file(landing_dir, source, batch_id, batches[batch_id])
        return QUERIES[name](
            spark,
            str(landing_dir),
            output_dir,
            TriggerConfig(files_per_batch=1, folders_per_partition=2),
        )

    with pytest.raises(StreamingQueryException), stop_at_commit(2):
        run_batches(0, 1)
    with pytest.raises(StreamingQueryException), stop_at_commit(2, published=True):
        run_batches(2)
    return run_batches(3)


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_daily_bars", CANDLES),
        ("stream_latest_change", CANDLES),
        ("stream_feed_sessions", CANDLES),
        ("stream_pair_market_points", MARKET_POINTS),
        ("stream_drop_alerts", DAILY_PRICES),
        ("stream_moving_average", DAILY_PRICES),
    ],
)
def test_result_is_independent_of_batching_and_restarts(
    spark, odd_dir, tmp_path, output_dir, name, source
):
    result = run_stream_with_restarts(
        spark, name, source, odd_dir, tmp_path / "landing", output_dir
    )
    assert_same_rows(result, run_duckdb(odd_dir, get_reference_sql(name)))


def test_current_candles_quarantines_null_timestamps_exactly_once(
    spark, odd_dir, tmp_path, output_dir
):
    result = run_stream_with_restarts(
        spark,
        "stream_current_candles",
        CANDLES,
        odd_dir,
        tmp_path / "landing",
        output_dir,
    )
    assert_same_rows(
        result, run_duckdb(odd_dir, get_reference_sql("stream_current_candles"))
    )
    null_ts_ids = {
        (candle.candle_id,)
        for candle in read_rows(odd_dir, CANDLES)
        if candle.ts_ms is None
    }
    assert_same_rows(
        Warehouse(spark, output_dir)
        .read(feeds.QUARANTINED_CANDLES)
        .select("candle_id"),
        null_ts_ids,
    )


def test_streaming_ingestion_reports_same_errors_as_batch_load(
    spark, odd_dir, tmp_path, output_dir
):
    result = run_stream_with_restarts(
        spark,
        "stream_ingest_prices",
        PAYLOADS,
        odd_dir,
        tmp_path / "landing",
        output_dir,
    )
    assert_same_rows(
        result, run_duckdb(odd_dir, get_reference_sql("stream_ingest_prices"))
    )
    loads.ingest_prices(spark, odd_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert_same_rows(
        warehouse.read(prices.LIVE_FAILURES), warehouse.read("failed_fetches")
    )
    assert_same_rows(
        warehouse.read("live_overflowing_prices"),
        warehouse.read("overflowing_prices").drop("generation"),
    )


def test_late_candle_merges_two_sessions(spark, tmp_path, output_dir):
    def run_batch(batch_id: int, *timestamps: int) -> list[tuple]:
        candles = [(ts_ms, "a", ts_ms) for ts_ms in timestamps]
        append_table_file(tmp_path, CANDLES, batch_id, candles)
        return sorted(
            collect_rows(feeds.stream_feed_sessions(spark, str(tmp_path), output_dir))
        )

    start_ms = 14 * DAY_MS - 1
    end_ms = 16 * DAY_MS - 1
    assert len(run_batch(1, 0, start_ms, end_ms)) == 3
    assert run_batch(2, start_ms + DAY_MS) == [
        ("a", 0, 0, 1),
        ("a", start_ms, end_ms, 3),
    ]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, output_dir):
    append_table_file(tmp_path, CANDLES, 1, [(1, "a", 0)])
    feeds.stream_daily_bars(spark, str(tmp_path), output_dir)
    append_table_file(tmp_path, CANDLES, 2, [(2, "a", 1)])
    os.utime(tmp_path / "candles.parquet" / "2.parquet", (1e9, 1e9))
    assert (
        feeds.stream_daily_bars(spark, str(tmp_path), output_dir).first().candle_count
        == 2
    )


def test_stream_fails_when_tables_exist_without_checkpoint(
    spark, odd_dir, tmp_path, output_dir
):
    prices.stream_moving_average(spark, odd_dir, output_dir)
    restored_dir = shutil.copytree(
        output_dir, tmp_path / "restored", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(
        StreamingQueryException, match="checkpoint of week_windows is gone"
    ):
        prices.stream_moving_average(spark, odd_dir, str(restored_dir))


# Synthetic API payloads for a single-day fetch.
FETCH_PAYLOADS = [
    (10**9, "veltrium", "ohlc", 200, "[[1741996800000, 1, 2, 1, 2]]", LANDED_AT),
    (
        10**9,
        "veltrium",
        "market_chart",
        200,
        '{"total_volumes": [], "market_caps": []}',
        LANDED_AT,
    ),
]
LATE_CANDLE = [
    (10**12, "veltrium", 1741000000001, Decimal(1), Decimal(1), Decimal(1), Decimal(1))
]


@pytest.mark.parametrize(
    ("name", "source", "late"),
    [
        ("stream_current_candles", CANDLES, LATE_CANDLE),
        ("stream_daily_bars", CANDLES, LATE_CANDLE),
        ("stream_latest_change", CANDLES, LATE_CANDLE),
        ("stream_feed_sessions", CANDLES, LATE_CANDLE),
        ("stream_ingest_prices", PAYLOADS, FETCH_PAYLOADS),
        (
            "stream_moving_average",
            DAILY_PRICES,
            [(10**12, "newcomer", date(2025, 2, 27))],
        ),
    ],
)
def test_late_row_has_bounded_write_amplification(
    spark, sample_dir, tmp_path, output_dir, name, source, late
):
    landing_dir = tmp_path / "landing"
    write_tables(landing_dir, {COINS: list(map(vars, read_rows(sample_dir, COINS)))})
    row_counts = []
    for batch_id, rows in enumerate(
        [list(map(vars, read_rows(sample_dir, source))), late]
    ):
        append_table_file(landing_dir, source, batch_id, rows)
        QUERIES[name](spark, str(landing_dir), output_dir)
        row_counts.append(count_parquet_rows(output_dir))
    assert 0 < row_counts[1] - row_counts[0] <= 7


def test_price_streams_consume_batch_loads_from_same_warehouse(
    spark, odd_dir, tmp_path, output_dir
):
    def assert_streams_are_current() -> None:
        snapshot = {
            table: collect_rows(Warehouse(spark, output_dir).read(table))
            for table in (COINS, DAILY_PRICES)
        }
        for name in ("stream_drop_alerts", "stream_moving_average"):
            expected = run_duckdb(
                write_tables(tmp_path / "copy", snapshot), get_reference_sql(name)
            )
            assert_same_rows(QUERIES[name](spark, output_dir, output_dir), expected)

    loads.append_prices(spark, odd_dir, output_dir)
    assert_streams_are_current()
    assert not loads.incremental_price_load(spark, odd_dir, output_dir).isEmpty()
    Warehouse(spark, output_dir).compact(PRICES_WITH_LINEAGE, max_folders=0)
    assert_streams_are_current()

    loads.reset_tables(spark, odd_dir, output_dir)
    with pytest.raises(StreamingQueryException, match="were reset"):
        prices.stream_drop_alerts(spark, output_dir, output_dir)


def test_missing_source_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="candles.parquet"):
        feeds.stream_daily_bars(spark, str(tmp_path / "mistyped"))


def test_rows_are_deferred_until_coin_is_tracked(spark, tmp_path, output_dir):
    landing_dir = tmp_path / "landing"
    write_tables(
        landing_dir, {COINS: [], DAILY_PRICES: make_price_rows({"veltrium": [100, 90]})}
    )
    append_table_file(landing_dir, PAYLOADS, 1, FETCH_PAYLOADS[:1])
    assert prices.stream_ingest_prices(spark, str(landing_dir), output_dir).isEmpty()
    assert prices.stream_drop_alerts(spark, str(landing_dir), output_dir).isEmpty()

    write_tables(landing_dir, {COINS: [("veltrium", "Veltrium", "VLT")]})
    append_table_file(landing_dir, PAYLOADS, 2, FETCH_PAYLOADS[1:])
    assert [
        row.close_price
        for row in prices.stream_ingest_prices(
            spark, str(landing_dir), output_dir
        ).collect()
    ] == [2]
    assert Warehouse(spark, output_dir).read(prices.LIVE_FAILURES).isEmpty()
    assert [
        row.drop_pct
        for row in prices.stream_drop_alerts(
            spark, str(landing_dir), output_dir
        ).collect()
    ] == [-10]
