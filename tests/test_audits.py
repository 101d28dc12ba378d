from datetime import date

from tests.support import make_df, make_price_rows, read_rows, collect_rows
from wickline.operators import audits, constraints
from wickline.plans import quality
from wickline.schemas import COINS, DAILY_PRICES, MARKET_EVENTS


def test_only_delisted_coin_violates_constraints_in_input_tables(spark, data_dir):
    audit = collect_rows(quality.constraint_audit(spark, data_dir))
    delisted_count = sum(
        row.coin_id == "delisted" for row in read_rows(data_dir, DAILY_PRICES)
    )
    assert len(audit) == 21
    assert all(
        count == (delisted_count if rule == "coin_id_unknown" else 0)
        for _, rule, count in audit
    )


def test_counts_violations_per_constraint(spark):
    day = date(2024, 1, 1)
    audit = constraints.constraint_audit(
        make_df(spark, COINS, [("a", "A", "A"), ("a", None, "ELEVENCHARS")]),
        make_df(
            spark,
            DAILY_PRICES,
            [
                (1, "a", day),
                (2, "a", day),
                (2, "A", day),
                (3, None, day),
                (4, None, day),
            ],
        ),
        make_df(spark, MARKET_EVENTS, [(1, None, "Halt")]),
    )
    assert {
        (table, rule): count for table, rule, count in collect_rows(audit) if count
    } == {
        ("coins", "coin_id_unique"): 2,
        ("coins", "name_required"): 1,
        ("coins", "symbol_too_long"): 1,
        ("daily_prices", "price_id_unique"): 2,
        ("daily_prices", "coin_id_price_date_unique"): 2,
        ("daily_prices", "coin_id_required"): 2,
        ("daily_prices", "coin_id_unknown"): 1,
        ("market_events", "event_date_required"): 1,
    }


def test_refetch_plan_backfills_from_oldest_gap_in_lookback_window(spark):
    closes = {
        "whole": [1] * 8,
        "old-gap": [1, None, None, 1, 1, 1, 1, 1],
        "long-gap": [1, None, None, None, 1, 1, None, 1],
        "stale": [1] * 6,
    }
    prices = make_df(
        spark,
        DAILY_PRICES,
        [row for row in make_price_rows(closes) if row["close_price"]],
    )
    coins = make_df(spark, COINS, [(coin_id, "", "") for coin_id in [*closes, "new"]])
    plan = audits.refetch_plan(prices, coins, max_days=5)
    assert sorted(collect_rows(plan)) == [
        ("long-gap", 2, 5),
        ("new", 5, 5),
        ("stale", 2, 2),
    ]

    plan_two_days_later = audits.refetch_plan(
        prices, coins, max_days=5, as_of=date(2024, 1, 11)
    )
    expected = [
        ("long-gap", 3, 4),
        ("new", 5, 5),
        ("old-gap", 2, 2),
        ("stale", 4, 4),
        ("whole", 2, 2),
    ]
    assert sorted(collect_rows(plan_two_days_later)) == expected
