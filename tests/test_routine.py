from datetime import date
from unittest.mock import patch

import pytest

from tests.odd_market import LANDED_AT
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_price_rows,
    collect_rows,
    run_duckdb,
    stop_at_commit,
    write_tables,
)
from wickline.functions.dates import DAY_MS
from wickline.operators import constraints
from wickline.plans import analysis, loads, routine, routine_sql
from wickline.schemas import (
    COIN_RECORDS,
    COINS,
    DAILY_PRICES,
    EVENT_RECORDS,
    MARKET_EVENTS,
    PAYLOADS,
)
from wickline.sources.warehouse import Warehouse


@pytest.fixture
def gap_dir(tmp_path) -> str:
    """Write synthetic prices with a gap on 3 January 1970 and payloads that backfill it with a close of 50."""
    prior_closes = {
        "both": [200, 100],
        "blank": [200, None],
        "zero": [200, 0],
        "far": [200],
        "twice": [200, 100],
    }
    prior_closes |= {"untracked": [200, 100], None: [200, 100]}
    prices = make_price_rows(prior_closes, date(1970, 1, 1)) + make_price_rows(
        dict.fromkeys(prior_closes, [40, 20]), date(1970, 1, 4)
    )
    prices += [row for row in prices if row["coin_id"] == "twice"]
    bodies = {
        "ohlc": f"[[{2 * DAY_MS}, 1, 1, 1, 50]]",
        "market_chart": '{"total_volumes": [], "market_caps": []}',
    }
    payloads = [
        (1, coin, endpoint, 200, body, LANDED_AT)
        for coin in prior_closes
        for endpoint, body in bodies.items()
    ]
    coins = [(coin, "Name", "N") for coin in prior_closes if coin != "untracked"]
    tables = {COINS: coins, DAILY_PRICES: prices, MARKET_EVENTS: [], PAYLOADS: payloads}
    return write_tables(tmp_path / "landing", tables)


def test_daily_update_recovers_from_failure_after_each_step(spark, odd_dir, tmp_path):
    warehouse_dir = str(tmp_path / "store")
    reports_dir = str(tmp_path / "reports")
    for commit_number in (2, 2, 3):
        with pytest.raises(SimulatedJobFailure), stop_at_commit(commit_number):
            routine.daily_update(spark, odd_dir, warehouse_dir, reports_dir)
    expected = run_duckdb(odd_dir, routine_sql.DAILY_UPDATE)
    assert_same_rows(
        routine.daily_update(spark, odd_dir, warehouse_dir, reports_dir), expected
    )

    reports_warehouse = Warehouse(spark, reports_dir)
    assert len(reports_warehouse.table_names) == 19
    assert_same_rows(
        reports_warehouse.read("data_coverage"),
        analysis.data_coverage(spark, warehouse_dir),
    )
    assert not Warehouse(spark, warehouse_dir).read("failed_fetches").isEmpty()


def test_alerts_are_raised_again_after_warehouse_rebuild(spark, tmp_path, output_dir):
    # Synthetic two-day fetch with a 10% drop on the second day.
    payloads = [
        (1, "a", "ohlc", 200, "[[0, 1, 1, 1, 10], [86400000, 1, 1, 1, 9]]", LANDED_AT),
        (
            1,
            "a",
            "market_chart",
            200,
            '{"total_volumes": [], "market_caps": []}',
            LANDED_AT,
        ),
    ]
    for _ in range(2):
        landing_dir = write_tables(
            tmp_path,
            {COIN_RECORDS: [(1, 1, "a", "A", "A")], EVENT_RECORDS: [], PAYLOADS: []},
        )
        loads.full_load(spark, landing_dir, output_dir)
        write_tables(tmp_path, {PAYLOADS: payloads})
        assert [
            row[:4]
            for row in collect_rows(
                routine.daily_update(spark, landing_dir, output_dir)
            )
        ] == [("a", 2, 1, -10)]


def test_backfill_alerts_once_for_backfilled_day_and_next_day(
    spark, gap_dir, output_dir
):
    expected = [(coin, date(1970, 1, 3), -50) for coin in ("both", "twice")]
    expected += [
        (coin, date(1970, 1, 4), -20)
        for coin in ("both", "blank", "zero", "far", "twice")
    ]
    for _ in range(2):
        routine.daily_update(spark, gap_dir, output_dir)
        alerts_df = Warehouse(spark, output_dir).read(routine.DAILY_ALERTS)
        assert_same_rows(
            alerts_df.select("coin_id", "price_date", "drop_pct"), expected
        )


def test_alerts_and_reports_do_not_rescan_prices_or_coins(spark, gap_dir, output_dir):
    original_commit = Warehouse.commit
    input_files = {}

    def spy_commit(warehouse, *writes, **options):
        input_files.update(
            {write.table.name: write.rows.inputFiles() for write in writes}
        )
        return original_commit(warehouse, *writes, **options)

    with (
        patch.object(Warehouse, "commit", spy_commit),
        patch.object(
            constraints, "highest_id", wraps=constraints.highest_id
        ) as highest_id_spy,
    ):
        routine.daily_update(spark, gap_dir, output_dir)
    assert {routine.DAILY_ALERTS.name, "volatility", "price_history"} <= set(
        input_files
    )
    for table in (DAILY_PRICES, COINS):
        assert not [
            name
            for name, files in input_files.items()
            if any(f"/{table.name}/" in file for file in files)
        ]
    assert highest_id_spy.call_count == 1
