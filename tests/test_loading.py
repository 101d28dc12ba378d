"""Test load jobs against brute-force references, including idempotency and failure recovery."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.odd_market import LANDED_AT
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    count_parquet_rows,
    run_duckdb,
    stop_at_commit,
    write_tables,
)
from wickline import loading
from wickline.plans import analysis, loads, loads_sql, source_data
from wickline.schemas import (
    COIN_RECORDS,
    COINS,
    DAILY_PRICES,
    EVENT_RECORDS,
    MARKET_EVENTS,
    MEASURE_COLUMNS,
    PAYLOADS,
    PRICE_RECORDS,
    PRICES_WITH_BATCH_ID,
    STORED_TABLES,
    PRICES_WITH_LINEAGE,
)
from wickline.sources.warehouse import Warehouse, replace


def assert_ids_preserved_and_increasing(spark, data_dir: str, output_dir: str) -> None:
    """Assert that existing rows keep their IDs and new rows get unique IDs above the previous maximum."""
    ids_before = {
        (row.coin_id, row.price_date): row.price_id
        for row in read_rows(data_dir, DAILY_PRICES)
    }
    rows_after = collect_rows(Warehouse(spark, output_dir).read(DAILY_PRICES))
    ids_after = {row[1:3]: row[0] for row in rows_after}
    assert len(set(ids_after.values())) == len(rows_after)
    assert ids_before.items() <= ids_after.items()
    max_id = max(ids_before.values(), default=0)
    assert all(ids_after[key] > max_id for key in ids_after.keys() - ids_before.keys())


def test_load_coins(spark, data_dir, output_dir):
    existing = read_rows(data_dir, COINS)
    records = read_rows(data_dir, COIN_RECORDS)
    loaded = brute_force.get_loaded_coin_records(
        records, {coin.coin_id for coin in existing}
    )
    expected = [
        (c.coin_id, c.name, c.symbol, c.category, getattr(c, "batch_id", None))
        for c in existing + loaded
    ]
    assert_same_rows(loads.load_coins(spark, data_dir, output_dir), expected)
    rejected_ids = {
        row.batch_id
        for row in Warehouse(spark, output_dir).read("refused_coin_batches").collect()
    }
    assert rejected_ids == {record.batch_id for record in records} - {
        record.batch_id for record in loaded
    }


def test_append_prices(spark, data_dir, output_dir):
    records = read_rows(data_dir, PRICE_RECORDS)
    tracked_ids = {c.coin_id for c in read_rows(data_dir, COINS)}

    def get_key(row) -> tuple:
        return row.coin_id, row.price_date

    def get_measures(row) -> list:
        return [
            brute_force.stored_value(name, getattr(row, name))
            for name in MEASURE_COLUMNS
        ]

    checks = {
        "missing_key": lambda row: None in get_key(row),
        "overflow": lambda row: brute_force.OVERFLOW_SENTINEL in get_measures(row),
        "unknown_coin": lambda row: row.coin_id not in tracked_ids,
    }
    outcomes = brute_force.classify_batches(
        records, set(map(get_key, read_rows(data_dir, DAILY_PRICES))), get_key, checks
    )
    expected_report, expected_inserts = [], []
    for batch_id, batch in brute_force.group_rows_by(records, "batch_id").items():
        rows = [
            (*get_key(row), *get_measures(row), batch_id)
            for row in batch
            if outcomes[batch_id] == "loaded"
        ]
        closes = [row[3] for row in rows if row[3] is not None]
        expected_report.append(
            (
                batch_id,
                len(batch),
                outcomes[batch_id],
                len(rows),
                sum(closes) if closes else None,
            )
        )
        expected_inserts += rows

    assert_same_rows(loads.append_prices(spark, data_dir, output_dir), expected_report)
    written_df = Warehouse(spark, output_dir).read(PRICES_WITH_BATCH_ID)
    assert_same_rows(
        written_df.where("batch_id IS NOT NULL").drop("price_id"), expected_inserts
    )
    assert_ids_preserved_and_increasing(spark, data_dir, output_dir)


def expected_full_load(data_dir: str) -> list[tuple]:
    coin_ids = {
        coin.coin_id
        for coin in brute_force.get_loaded_coin_records(
            read_rows(data_dir, COIN_RECORDS), set()
        )
    }
    event_dates = [
        row[1]
        for row in collect_rows(run_duckdb(data_dir, loads_sql.LOAD_EVENTS))
        if row[-1] is not None
    ]
    prices = brute_force.expected_ingested_prices(
        read_rows(data_dir, PAYLOADS), coin_ids
    )
    closes = [row[3] for row in prices if row[3] is not None]

    def get_date_range(dates: list) -> tuple:
        return min(dates, default=None), max(dates, default=None)

    priced_coin_count = len({row[0] for row in prices})
    close_sum = sum(closes) if closes else None
    return [
        ("coins", len(coin_ids), len(coin_ids), None, None, None),
        ("market_events", len(event_dates), None, *get_date_range(event_dates), None),
        (
            "daily_prices",
            len(prices),
            priced_coin_count,
            *get_date_range([row[1] for row in prices]),
            close_sum,
        ),
    ]


def test_full_load(spark, data_dir):
    assert_same_rows(loads.full_load(spark, data_dir), expected_full_load(data_dir))


def test_full_load_recovers_from_failure_at_each_step(spark, sample_dir, output_dir):
    for _ in range(3):
        with pytest.raises(SimulatedJobFailure), stop_at_commit(2):
            loads.full_load(spark, sample_dir, output_dir)
    expected = expected_full_load(sample_dir)
    with stop_at_commit(2):
        assert_same_rows(loads.full_load(spark, sample_dir, output_dir), expected)
    assert_same_rows(loads.full_load(spark, sample_dir, output_dir), expected)

    for table in (MARKET_EVENTS, DAILY_PRICES):
        ids = [row[0] for row in collect_rows(Warehouse(spark, output_dir).read(table))]
        assert sorted(ids) == list(range(1, len(ids) + 1))
    assert (
        sum(
            row.days_of_data
            for row in analysis.data_coverage(spark, output_dir).collect()
        )
        == expected[2][1]
    )


def test_ingestion_reports_failed_fetches_and_overflowing_prices(
    spark, odd_dir, output_dir
):
    tracked_ids = {coin.coin_id for coin in read_rows(odd_dir, COINS)}
    expected = brute_force.expected_ingested_prices(
        read_rows(odd_dir, PAYLOADS), tracked_ids
    )
    assert_same_rows(loads.ingest_prices(spark, odd_dir, output_dir), expected)

    warehouse = Warehouse(spark, output_dir)
    failures = [
        row[:-1]
        for row in collect_rows(source_data.failed_fetches(spark, odd_dir))
        if row[1] in tracked_ids
    ]
    assert_same_rows(warehouse.read("failed_fetches"), failures)
    overflow_rows = warehouse.read("overflowing_prices").collect()
    assert overflow_rows and all(
        "7250000000000.0" in row.as_sent for row in overflow_rows
    )


# Synthetic API responses for one fetch.
CANDLES_JSON = """[[1704067200000,10,12,9,11], [1704153599999,11,15,8,14],
              [1704153600000,14,14,13.123456784999999999999,13.123456785], [1704240000000,13,13,12,null]]"""
MARKET_CHART_JSON = """{"total_volumes": [[1704067200000,100.005], [1704196800000,250], [1704153600000,200],
                               [1704240000000,300], [1704326400000,400]],
             "market_caps": [[1704067200000,1234567890123456789012.345], [1704153600000,2e3],
                             [1.7041968e12,2500], [1704240000001,3000], [1704326400000,4000]]}"""


def test_fetch_loads_once_when_complete_and_reloads_after_reset(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    payloads = [
        (1, "a", "ohlc", 200, CANDLES_JSON, LANDED_AT),
        (1, "a", "market_chart", 200, MARKET_CHART_JSON, LANDED_AT),
    ]

    def load(responses: list) -> list[tuple]:
        warehouse.commit(replace(COINS, make_df(spark, COINS, [("a", "A", "A")])))
        return sorted(
            collect_rows(
                loading.append_fetches(warehouse, make_df(spark, PAYLOADS, responses))
            )
        )

    expected = [
        (
            1,
            "a",
            date(2024, 1, 1),
            10,
            11,
            12,
            9,
            Decimal("100.01"),
            Decimal("1234567890123456789012.35"),
            1,
        ),
        (
            2,
            "a",
            date(2024, 1, 2),
            14,
            Decimal("13.12345679"),
            14,
            Decimal("13.12345678"),
            250,
            2500,
            1,
        ),
        (3, "a", date(2024, 1, 3), 13, None, 13, 12, None, None, 1),
    ]
    assert load(payloads[:1]) == []
    assert collect_rows(warehouse.read("failed_fetches")) == [
        (1, "a", "market_chart", "missing", None)
    ]
    assert load(payloads) == expected
    assert load(payloads) == []
    assert warehouse.read("failed_fetches").isEmpty()
    assert warehouse.read(loading.LOADED_FETCHES).count() == 1
    loading.reset(warehouse)
    assert load(payloads) == expected


def test_incremental_load_reads_only_pending_response_bodies(
    spark, tmp_path, output_dir, capsys
):
    def make_fetch(load_id: int, status: int = 200) -> list[tuple]:
        return [
            (load_id, "a", "ohlc", status, CANDLES_JSON, LANDED_AT),
            (load_id, "a", "market_chart", 200, MARKET_CHART_JSON, LANDED_AT),
        ]

    payloads = (
        make_fetch(1)
        + make_fetch(2, status=500)
        + make_fetch(3)[:1]
        + make_fetch(4)[:1]
    )
    landing_dir = write_tables(
        tmp_path / "landing",
        {COINS: [("a", "A", "A")], DAILY_PRICES: [], PAYLOADS: payloads},
    )
    loads.incremental_price_load(spark, landing_dir, output_dir)
    write_tables(
        tmp_path / "landing", {PAYLOADS: payloads + make_fetch(4)[1:] + make_fetch(5)}
    )
    payloads_df = spark.read.parquet(f"{landing_dir}/payloads.parquet")
    loading.get_pending_responses(Warehouse(spark, output_dir), payloads_df).explain(
        "formatted"
    )
    assert "PushedFilters: [In(load_id, [4,5])" in capsys.readouterr().out

    loads.incremental_price_load(spark, landing_dir, output_dir)
    failures_df = (
        Warehouse(spark, output_dir).read("failed_fetches").select("load_id", "reason")
    )
    assert_same_rows(failures_df, [(2, "http_error"), (3, "missing")])


def test_ingestion_is_idempotent_but_rejects_prices_written_by_other_jobs(
    spark, odd_dir, tmp_path, output_dir
):
    first_result = collect_rows(loads.ingest_prices(spark, odd_dir, output_dir))
    assert_same_rows(loads.ingest_prices(spark, odd_dir, output_dir), first_result)
    loads.organize_for_lookup(spark, odd_dir, str(tmp_path / "used"))
    with pytest.raises(ValueError, match="incremental_price_load"):
        loads.ingest_prices(spark, odd_dir, str(tmp_path / "used"))


def test_organize_preserves_lineage_and_later_loads_preserve_sort_order(
    spark, sample_dir, output_dir
):
    loads.upsert_prices(spark, sample_dir, output_dir)
    events = collect_rows(loads.load_events(spark, sample_dir, output_dir))
    loads.organize_for_lookup(spark, output_dir, output_dir)
    assert_same_rows(loads.load_events(spark, sample_dir, output_dir), events)

    new_files = loads.incremental_price_load(spark, sample_dir, output_dir).inputFiles()
    assert new_files
    for path in new_files:
        rows = pq.read_table(path, partitioning=None).to_pylist()
        sort_keys = [
            (row["price_date"].isocalendar()[:2], row["coin_id"], row["price_date"])
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_warehouse_is_built_and_updated_from_landing_data_only(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    write_tables(
        landing_dir,
        {COIN_RECORDS: [(1, 1, "a", "A", "A")], EVENT_RECORDS: [], PAYLOADS: []},
    )
    loads.full_load(spark, str(landing_dir), output_dir)
    payloads = [
        (7, "a", "ohlc", 200, CANDLES_JSON, LANDED_AT),
        (7, "a", "market_chart", 200, MARKET_CHART_JSON, LANDED_AT),
    ]
    write_tables(
        landing_dir,
        {
            PAYLOADS: payloads,
            PRICE_RECORDS: [(1, 1, "a", date(2024, 1, 3), 13.0, 12.5)],
        },
    )
    loads.incremental_price_load(spark, str(landing_dir), output_dir)
    loads.upsert_prices(spark, str(landing_dir), output_dir)

    assert collect_rows(analysis.latest_snapshot(spark, output_dir)) == [
        ("A", "A", date(2024, 1, 3), Decimal("12.5"))
    ]
    lineage_df = (
        Warehouse(spark, output_dir)
        .read(PRICES_WITH_LINEAGE)
        .select("price_id", "load_id")
    )
    assert_same_rows(lineage_df, [(1, 7), (2, 7), (3, None)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_coins, COINS),
        (loads.load_events, MARKET_EVENTS),
        (loads.append_prices, DAILY_PRICES),
        (loads.incremental_price_load, DAILY_PRICES),
        (loads.upsert_coins, COINS),
        (loads.upsert_prices, DAILY_PRICES),
    ],
)
def test_load_is_atomic_and_idempotent(spark, odd_dir, output_dir, job, table):
    def read_stored_rows() -> list[tuple]:
        return collect_rows(Warehouse(spark, output_dir).read(table))

    original_rows = [tuple(vars(row).values()) for row in read_rows(odd_dir, table)]
    with pytest.raises(SimulatedJobFailure), stop_at_commit(2):
        job(spark, odd_dir, output_dir)
    assert_same_rows(read_stored_rows(), original_rows)

    job(spark, odd_dir, output_dir)
    loaded_rows = read_stored_rows()
    assert len(loaded_rows) > len(original_rows)
    job(spark, odd_dir, output_dir)
    assert_same_rows(read_stored_rows(), loaded_rows)
    if table is DAILY_PRICES:
        assert_ids_preserved_and_increasing(spark, odd_dir, output_dir)


def test_merge_writes_only_changed_rows_and_quarantines_invalid_records(
    spark, output_dir
):
    january = date(2024, 1, 5)
    february = date(2024, 2, 5)
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(
        replace(COINS, make_df(spark, COINS, [("a", "A", "A")])),
        replace(
            DAILY_PRICES,
            make_df(spark, DAILY_PRICES, [(4, "a", january), (9, "a", february)]),
        ),
    )
    records = [
        (1, 1, "a", february, 2.0),
        (2, 1, "a", february, 1e10),
        (3, 1, "A", february, 3.0),
        (4, 1, "a", None, 3.0),
        (5, 1, "a", january, float("nan")),
    ]
    loading.merge_prices(warehouse, make_df(spark, PRICE_RECORDS, records))

    assert_same_rows(
        warehouse.read(DAILY_PRICES).select("price_id", "open_price"),
        [(4, None), (9, Decimal(2))],
    )
    assert count_parquet_rows(Path(output_dir, DAILY_PRICES.name)) == 3
    quarantined_df = warehouse.read("quarantined_price_records").select(
        "record_id", "reason"
    )
    assert_same_rows(
        quarantined_df, [(2, "overflow"), (3, "unknown_coin"), (4, "missing_key")]
    )


def test_reset_truncates_only_stored_tables(spark, odd_dir, output_dir):
    Warehouse(spark, output_dir).commit(replace("notes", spark.range(3)))
    column_report = collect_rows(loads.reset_tables(spark, odd_dir, output_dir))

    assert len(column_report) == 17
    price_count = len(read_rows(odd_dir, DAILY_PRICES))
    assert (
        "daily_prices",
        "coin_id",
        2,
        "string",
        True,
        50,
        price_count,
        0,
    ) in column_report
    assert (
        "daily_prices",
        "close_price",
        5,
        "decimal(18,8)",
        False,
        None,
        price_count,
        0,
    ) in column_report
    assert not [
        path
        for table in STORED_TABLES
        for path in Path(output_dir, table.name).rglob("*.parquet")
    ]
    assert {
        row[-2:] for row in collect_rows(loads.reset_tables(spark, odd_dir, output_dir))
    } == {(0, 0)}
    assert Warehouse(spark, output_dir).read("notes").count() == 3


def test_reset_lists_files_from_previous_runs_as_orphaned(spark, odd_dir, output_dir):
    loads.load_events(spark, odd_dir, output_dir)
    previous_files = set(Path(output_dir, MARKET_EVENTS.name).rglob("*.parquet"))
    loads.reset_tables(spark, odd_dir, output_dir)
    orphaned_dirs = Warehouse(spark, output_dir).leftovers()
    assert {
        file
        for directory in orphaned_dirs
        for file in Path(directory).rglob("*.parquet")
    } == previous_files
