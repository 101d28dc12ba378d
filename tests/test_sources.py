"""Tests for the warehouse, report publishing and the lookup-optimised table layout."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_price_df,
    read_rows,
    collect_rows,
    stop_at_commit,
)
from wickline.catalog import QUERIES
from wickline.plans import analysis, dashboard, loads
from wickline.schemas import COINS, DAILY_PRICES, MARKET_EVENTS
from wickline.sources import lookup
from wickline.sources.tables import read_tables
from wickline.sources.warehouse import Warehouse, build_delta_write, append, replace


def test_failed_write_aborts_entire_commit(spark, output_dir):
    Warehouse(spark, output_dir).commit(replace("numbers", spark.range(3)))
    failing_df = spark.range(3).selectExpr(
        "IF(id = 2, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        Warehouse(spark, output_dir).commit(
            append("numbers", spark.range(5)), replace("other", failing_df)
        )
    reopened = Warehouse(spark, output_dir)
    assert (reopened.table_names, reopened.read("numbers").count()) == (["numbers"], 3)


def test_reader_keeps_snapshot_and_conflicting_commit_fails(spark, output_dir):
    writer = Warehouse(spark, output_dir)
    writer.commit(replace("numbers", spark.range(3)))
    stale_warehouse = Warehouse(spark, output_dir)
    writer.commit(replace("numbers", spark.range(5)))
    assert stale_warehouse.read("numbers").count() == 3
    with pytest.raises(FileExistsError):
        stale_warehouse.commit(append("numbers", spark.range(1)))


def test_write_matches_columns_by_name_and_enforces_types(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    prices_df = make_price_df(spark, {"a": [1, 2]})
    warehouse.commit(
        append(DAILY_PRICES, prices_df.select(*reversed(prices_df.columns)))
    )
    assert_same_rows(warehouse.read(DAILY_PRICES), prices_df)
    with pytest.raises(ValueError, match="volume"):
        warehouse.commit(
            append(
                DAILY_PRICES,
                prices_df.withColumn("volume", prices_df.volume.cast("double")),
            )
        )


def test_compaction_merges_fragmented_partitions_and_orphans_old_folders(
    spark, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    prices_df = make_price_df(spark, {"a": range(33)})
    for condition in ("price_id < 10", "price_id BETWEEN 10 AND 20", "price_id > 20"):
        warehouse.commit(append(DAILY_PRICES, prices_df.where(condition)))
    february_folders = warehouse.partitions(DAILY_PRICES)["202402"]
    warehouse.compact(DAILY_PRICES, max_folders=2)
    assert len(warehouse.partitions(DAILY_PRICES)["202401"]) == 1
    assert warehouse.partitions(DAILY_PRICES)["202402"] == february_folders
    assert_same_rows(warehouse.read(DAILY_PRICES), prices_df)

    all_files = set(Path(output_dir).rglob("*.parquet"))
    orphaned_files = {
        file
        for folder in warehouse.leftovers()
        for file in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(urlparse(file).path) for file in warehouse.read(DAILY_PRICES).inputFiles()
    }
    assert len(orphaned_files) == 3 and all_files - orphaned_files == active_files


def test_delta_writes_are_merged_on_read_until_compacted(spark, output_dir):
    def read_close_prices() -> list:
        return [
            row[4]
            for row in sorted(
                collect_rows(Warehouse(spark, output_dir).read("daily_prices"))
            )
        ]

    warehouse = Warehouse(spark, output_dir)
    v1_df, v2_df, v3_df = (
        make_price_df(spark, {"a": [close] * 4}) for close in (1, 2, 3)
    )
    warehouse.commit(build_delta_write(DAILY_PRICES, v1_df.where("price_id < 4")))
    warehouse.commit(
        build_delta_write(
            DAILY_PRICES,
            v2_df.where("price_id > 2"),
            deleted=v1_df.where("price_id = 2"),
        )
    )
    warehouse.commit(build_delta_write(DAILY_PRICES, v3_df.where("price_id = 4")))
    assert (read_close_prices(), warehouse.leftovers()) == ([1, 2, 3], [])
    warehouse.compact(DAILY_PRICES, max_folders=2)
    assert (read_close_prices(), len(warehouse.leftovers())) == ([1, 2, 3], 3)


def test_cleanup_deletes_only_superseded_files_from_same_run(spark, output_dir):
    def count_folders() -> int:
        return len(list(Path(output_dir, "numbers").iterdir()))

    Warehouse(spark, output_dir).commit(replace("numbers", spark.range(1)))
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(replace("numbers", spark.range(2)))
    warehouse.commit(replace("numbers", spark.range(3)))
    warehouse.discard_superseded(grace_seconds=600)
    assert count_folders() == 3
    warehouse.discard_superseded()
    assert (count_folders(), warehouse.read("numbers").count()) == (2, 3)


@pytest.mark.parametrize(
    "publish", [analysis.analysis_report, dashboard.dashboard_refresh]
)
def test_reports_are_replaced_atomically(
    spark, sample_dir, odd_dir, output_dir, publish
):
    initial_counts = {
        row[0]: row.row_count
        for row in publish(spark, sample_dir, output_dir).collect()
    }
    with pytest.raises(SimulatedJobFailure), stop_at_commit(1):
        publish(spark, odd_dir, output_dir)
    assert {
        name: Warehouse(spark, output_dir).read(name).count() for name in initial_counts
    } == initial_counts

    publish(spark, odd_dir, output_dir)
    for name in initial_counts:
        assert_same_rows(
            Warehouse(spark, output_dir).read(name), QUERIES[name](spark, odd_dir)
        )


def test_lookups_prune_files_and_return_all_matching_rows(
    spark, sample_dir, output_dir
):
    prices_df, events_df = read_tables(spark, sample_dir, DAILY_PRICES, MARKET_EVENTS)
    loads.organize_for_lookup(spark, sample_dir, output_dir)
    full_df = loads.organize_for_lookup(spark, sample_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    start = date(2024, 12, 30)
    end = date(2025, 1, 20)

    date_range_df = lookup.read_prices_between(warehouse, start, end)
    assert_same_rows(
        date_range_df, prices_df.where(prices_df.price_date.between(start, end))
    )
    assert len(date_range_df.inputFiles()) < len(full_df.inputFiles()) / 4
    coin_ids = [coin.coin_id for coin in read_rows(sample_dir, COINS)[:3]]
    assert_same_rows(
        lookup.read_coin_prices(warehouse, coin_ids),
        prices_df.where(prices_df.coin_id.isin(coin_ids)),
    )
    expected_events_df = events_df.where(events_df.event_date.between(start, end))
    assert_same_rows(
        lookup.read_events_between(warehouse, start, end), expected_events_df
    )

    for path in Path(output_dir, "daily_prices").rglob("*.parquet"):
        rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            (row["price_date"].isocalendar()[:2], row["coin_id"], row["price_date"])
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
