"""Test the physical plans that Spark would use for tables too large to broadcast."""

import re
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, make_price_rows, settings, write_tables
from wickline import session
from wickline.catalog import QUERIES
from wickline.operators import trends
from wickline.schemas import COINS, DAILY_PRICES
from wickline.sources import lookup
from wickline.sources.database import Database
from wickline.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str, **parameters) -> str:
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
        with settings(spark, large_table_conf):
            QUERIES[name](spark, sample_dir, **parameters).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "moving_averages",
        "daily_returns",
        "drawdown_series",
        "drawdown_episodes",
        "return_streaks",
        "moving_average_crossovers",
        "filled_calendar",
        "volume_spikes",
        "exponential_averages",
        "bull_bear_phases",
        "rolling_risk",
        "tail_risk",
        "robust_volatility",
        "decode_ohlc",
        "decode_market_chart",
    ],
)
def test_query_uses_single_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


@pytest.mark.parametrize(
    "name", ["conform_price_types", "record_violations", "price_quality_audit"]
)
def test_row_checks_do_not_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 0


@pytest.mark.parametrize(
    "name",
    ["best_worst_day", "up_down_days", "volatility", "sharpe_ratio", "max_drawdown"],
)
def test_window_and_coin_join_share_one_shuffle_of_pruned_columns(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning(coin_id") == 2
    assert (
        "ReadSchema: struct<coin_id:string,price_date:date,close_price:decimal(18,8)>"
        in plan
    )
    assert "Broadcast" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["moving_averages", "moving_average_panel"])
def test_coin_filter_is_pushed_down_to_scan(plan_of, name):
    assert "EqualTo(coin_id,twin)" in plan_of(name, coin_id="twin")


@pytest.mark.parametrize("name", ["top_movers", "latest_price_change"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert "WindowGroupLimit" in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "event_window",
        "event_study",
        "event_window_range",
        "top_coin_correlations",
        "candles_with_market_cap",
    ],
)
def test_range_and_pairwise_queries_avoid_cross_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    ("name", "parses"),
    [("decode_ohlc", 1), ("decode_market_chart", 1), ("loader_run_summary", 2)],
)
def test_each_payload_type_is_parsed_once(plan_of, name, parses):
    assert plan_of(name).count("from_json") == parses


@pytest.mark.parametrize("name", ["enriched_prices", "coin_catalog", "latest_snapshot"])
def test_rows_with_tied_sort_keys_are_spread_across_partitions(spark, tmp_path, name):
    closes = {f"coin-{index}": [1] for index in range(100)}
    data_dir = write_tables(
        tmp_path,
        {
            COINS: [(coin, "Same", "S") for coin in closes],
            DAILY_PRICES: make_price_rows(closes),
        },
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            len(
                set(
                    QUERIES[name](spark, data_dir)
                    .selectExpr("spark_partition_id()")
                    .collect()
                )
            )
            == 8
        )


def test_ranking_shuffles_do_not_duplicate_market_cap_column(spark, sample_dir, capsys):
    QUERIES["market_cap_ranks"](spark, sample_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*: \[(.*coin_id.*)\]", capsys.readouterr().out
    )
    assert [re.sub(r"#\w+", "", columns) for columns in shuffle_inputs] == [
        "coin_id, price_date, market_cap, _slot, _shard, _offset",
        "coin_id, price_date, market_cap, cap_rank",
    ]


def test_bucketed_prices_need_no_shuffle(spark, odd_dir, tmp_path, capsys):
    prices_df = read_table(spark, odd_dir, DAILY_PRICES)
    returns_df = trends.daily_returns(
        lookup.bucket_by_coin(prices_df, "prices_by_coin", str(tmp_path / "buckets"), 4)
    )
    returns_df.explain()
    assert count_shuffles(capsys.readouterr().out) == 0
    assert_same_rows(returns_df, trends.daily_returns(prices_df))
    with pytest.raises(FileExistsError):
        lookup.bucket_by_coin(prices_df, "another", str(tmp_path / "buckets"), 4)


def test_cluster_session_never_falls_back_to_local_directory_or_database():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)
    with pytest.raises(RuntimeError, match="spark.wickline.jdbc.url"):
        Database.from_settings(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert session.resolve_output_dir(cluster_session, None).startswith(
        "hdfs:///shared/wickline-"
    )
