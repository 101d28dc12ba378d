"""Tests for the JDBC source and sink, run against an embedded database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from tests.support import assert_same_rows, make_df, make_price_df, collect_rows
from wickline.catalog import QUERIES
from wickline.plans import analysis
from wickline.schemas import (
    COIN_RECORDS,
    COINS,
    DAILY_PRICES,
    MARKET_EVENTS,
    PAYLOADS,
    STORED_TABLES,
)
from wickline.sources.database import Database
from wickline.sources.tables import read_table


def test_round_trips_edge_case_events_and_rejects_export_to_non_empty_table(
    spark, odd_dir
):
    database = Database.from_settings(spark)
    events = read_table(spark, odd_dir, MARKET_EVENTS)
    database.fill(MARKET_EVENTS, events)
    with pytest.raises(ValueError, match="not empty"):
        database.fill(MARKET_EVENTS, events)
    assert_same_rows(database.read(MARKET_EVENTS), events)


def test_reloads_table_when_task_retry_inserts_duplicates(spark, odd_dir, monkeypatch):
    database = Database.from_settings(spark)
    coins = read_table(spark, odd_dir, COINS)
    original_save = DataFrameWriter.save
    append_counts = [1, 2]

    def duplicate_first_append(writer: DataFrameWriter, mode: str) -> None:
        for _ in range(append_counts.pop() if mode == "append" else 1):
            original_save(writer, mode=mode)

    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_append)
    database.fill(COINS, coins)
    assert not append_counts
    assert_same_rows(database.read(COINS), coins)


def test_appends_new_days_and_rejects_entire_batch_on_duplicate_key(spark):
    database = Database.from_settings(spark)
    prices = make_price_df(spark, {"a": [1, 2, 3]})
    database.fill(COINS, make_df(spark, COINS, [("a", "A", "A")]), text_keys=True)
    database.fill(DAILY_PRICES, prices.where("price_id = 1"), text_keys=True)
    assert database.append(DAILY_PRICES, prices.where("price_id = 2")) == 1
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append(
            DAILY_PRICES,
            prices.where("price_id > 1").withColumn("price_id", prices.price_id + 10),
        )
    assert_same_rows(database.read(DAILY_PRICES), prices.where("price_id < 3"))


def test_analyses_read_from_jdbc_url_and_compare_strings_exactly(spark):
    url = "jdbc:derby:memory:analysed;create=true"
    prices = make_price_df(spark, {"a": [4, 3], "a ": [1]})
    Database(spark, url).fill(
        COINS, make_df(spark, COINS, [("a", "A", "A"), ("a ", "A ", "A")])
    )
    Database(spark, url).fill(DAILY_PRICES, prices)
    assert collect_rows(analysis.max_drawdown(spark, url)) == [("A", -25), ("A ", 0)]
    assert analysis.moving_averages(spark, url, coin_id="a").count() == 2
