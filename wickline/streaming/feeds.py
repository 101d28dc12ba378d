"""Streaming jobs for the intraday feeds. Results are independent of message order and micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lead, lit, row_number

from wickline.functions.dates import DAY_MS
from wickline.functions.numbers import percent_change
from wickline.operators import feeds
from wickline.operators.merging import filter_to_incoming_keys
from wickline.schemas import (
    AMOUNT_TYPE,
    CANDLE_PRICE_FIELDS,
    CANDLES,
    COINS,
    MARKET_POINTS,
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
from wickline.streaming.runner import (
    UTC_DAY_PARTITION,
    TriggerConfig,
    run_stream,
    read_matching_rows,
    filter_new_rows,
)

_INSTANT = fields(coin_id="string", ts_ms="bigint")
_VERSION = _INSTANT + fields(candle_id="bigint")

CURRENT_CANDLES = Table(
    "current_candles",
    _VERSION + CANDLE_PRICE_FIELDS + fields(version_count="bigint"),
    partition=UTC_DAY_PARTITION,
    keys=(("coin_id", "ts_ms"),),
)
QUARANTINED_CANDLES = Table("quarantined_candles", CANDLES.fields)
_SEEN_VERSIONS = Table(
    "seen_candle_versions",
    fields(ts_ms="bigint", candle_id="bigint"),
    UTC_DAY_PARTITION,
)

DAILY_BARS = Table(
    "daily_bars",
    fields(coin_id="string", price_date="date", candle_count="bigint")
    + CANDLE_PRICE_FIELDS,
    partition="price_date",
    keys=(("coin_id", "price_date"),),
)
_BAR_CANDLES = Table(
    "daily_bar_candles", _VERSION + CANDLE_PRICE_FIELDS, UTC_DAY_PARTITION
)

LATEST_CHANGES = Table(
    "latest_changes",
    fields(
        coin_id="string",
        name="string",
        ts_ms="bigint",
        close_price=PRICE_TYPE,
        previous_close=PRICE_TYPE,
        change_pct="decimal(24,2)",
    ),
    keys=(("coin_id",),),
)
_LAST_CLOSINGS = Table(
    "last_closing_candles",
    _VERSION + fields(close_price=PRICE_TYPE, age="int"),
    keys=(("coin_id", "age"),),
)

FEED_SESSIONS = Table(
    "feed_sessions",
    fields(coin_id="string", start_ms="bigint", end_ms="bigint", candle_count="bigint"),
    partition=f"end_ms div {7 * DAY_MS}",
    keys=(("coin_id", "end_ms"),),
)
_SEEN_INSTANTS = Table("seen_candle_instants", _INSTANT, UTC_DAY_PARTITION)

MARKET_PAIRS = Table(
    "market_pairs",
    fields(volume_point_id="bigint", cap_point_id="bigint")
    + _INSTANT
    + fields(price_date="date", volume=AMOUNT_TYPE, market_cap=AMOUNT_TYPE),
    partition="price_date",
)
_SEEN_POINTS = Table(
    "seen_market_points",
    _INSTANT + fields(point_id="bigint", series="string", amount=AMOUNT_TYPE),
    UTC_DAY_PARTITION,
)


def _update_current_candles(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
    """Upsert the latest candle versions, tracking seen IDs so that late duplicates are not counted again."""
    partitions = get_partitions(CURRENT_CANDLES, batch)
    seen_df = warehouse.read(_SEEN_VERSIONS, partitions)
    valid_df = batch.where("ts_ms IS NOT NULL")
    new_df = (
        valid_df.drop("received_at").distinct().join(seen_df, "candle_id", "left_anti")
    )
    versions_df = new_df.withColumn("version_count", lit(1)).unionByName(
        read_matching_rows(warehouse, CURRENT_CANDLES, valid_df)
    )
    current_df = feeds.current_candles(
        versions_df, F.sum("version_count").alias("version_count")
    )
    quarantined_df = filter_new_rows(
        batch.where("ts_ms IS NULL"), warehouse.read(QUARANTINED_CANDLES), ["candle_id"]
    )
    return [
        build_delta_write(CURRENT_CANDLES, current_df),
        append(_SEEN_VERSIONS, filter_new_rows(valid_df, seen_df, ["candle_id"])),
        append(QUARANTINED_CANDLES, quarantined_df),
    ]


def stream_current_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest revision of each candle and quarantine messages with a null timestamp."""
    return run_stream(
        spark,
        data_dir,
        CANDLES,
        _update_current_candles,
        CURRENT_CANDLES,
        output_dir,
        pace,
    )


def _update_daily_bars(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
    """Recompute the affected bars from their candles, since a revision can invalidate a day's high or low."""
    stored_df = feeds.with_price_date(
        warehouse.read(_BAR_CANDLES, get_partitions(_BAR_CANDLES, batch))
    )
    affected_df = filter_to_incoming_keys(
        stored_df, feeds.with_price_date(batch), PRICE_KEY
    ).drop("price_date")
    bars_df = feeds.daily_bars(
        feeds.current_candles(
            batch.select(*_BAR_CANDLES.columns).unionByName(affected_df)
        )
    )
    return [
        append(_BAR_CANDLES, feeds.current_candles(batch)),
        build_delta_write(DAILY_BARS, bars_df),
    ]


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate the candle feed into daily bars, updating days that receive late or revised candles."""
    return run_stream(
        spark, data_dir, CANDLES, _update_daily_bars, DAILY_BARS, output_dir, pace
    )


def stream_latest_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each tracked coin's latest close and its percent change from the last close on an earlier day."""

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
        """Upsert the latest changes. State only needs the closing candles of each coin's two most recent days."""
        stored_df = filter_to_incoming_keys(
            warehouse.read(_LAST_CLOSINGS), batch, ["coin_id"]
        ).drop("age")
        candles_df = batch.select(*stored_df.columns).union(stored_df)
        recency_window = Window.partitionBy("coin_id").orderBy(desc("ts_ms"))
        closing_df = feeds.get_closing_candles(candles_df).withColumn(
            "age", row_number().over(recency_window)
        )
        last_two_df = materialize(closing_df.where("age <= 2"))
        latest_df = (
            last_two_df.withColumn(
                "previous_close", lead("close_price").over(recency_window)
            )
            .where("age = 1")
            .withColumn("change_pct", percent_change("close_price", "previous_close"))
            .join(read_table(spark, data_dir, COINS), "coin_id")
        )
        return [
            build_delta_write(_LAST_CLOSINGS, last_two_df),
            build_delta_write(LATEST_CHANGES, latest_df),
        ]

    return run_stream(
        spark,
        data_dir,
        CANDLES,
        process_batch,
        LATEST_CHANGES,
        output_dir,
        pace,
        tracked_only=True,
    )


def _update_sessions(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
    """Merge the batch's new timestamps into the stored sessions.

    A coin's timestamps within one UTC day always share a session, so each day is first aggregated to
    one interval. Sessions are partitioned by the week in which they end; those that ended more than a
    day before the batch's earliest timestamp cannot change.
    """
    partitions = get_partitions(_SEEN_INSTANTS, batch)
    new_df = filter_new_rows(
        batch.where("ts_ms IS NOT NULL"),
        warehouse.read(_SEEN_INSTANTS, partitions),
        ["coin_id", "ts_ms"],
    )
    intervals_df = (
        feeds.with_price_date(new_df)
        .groupBy("coin_id", "price_date")
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            count("*").alias("candle_count"),
        )
        .drop("price_date")
    )
    cutoff_weeks = get_partitions(
        FEED_SESSIONS, batch.selectExpr(f"min(ts_ms) - {DAY_MS} AS end_ms")
    )
    weeks = [
        week
        for week in warehouse.partitions(FEED_SESSIONS)
        if cutoff_weeks and int(week) >= int(cutoff_weeks[0])
    ]
    stored_df = filter_to_incoming_keys(
        warehouse.read(FEED_SESSIONS, weeks), batch, ["coin_id"]
    )
    merged_df = materialize(
        feeds.merge_sessions(intervals_df.unionByName(stored_df), DAY_MS)
    )
    changed_df = merged_df.join(stored_df, FEED_SESSIONS.columns, "left_anti")
    superseded_df = stored_df.join(merged_df, ["coin_id", "end_ms"], "left_anti")
    return [
        append(_SEEN_INSTANTS, new_df),
        build_delta_write(FEED_SESSIONS, changed_df, deleted=superseded_df),
    ]


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each coin's feed, splitting on gaps longer than 24 hours to expose outages."""
    return run_stream(
        spark, data_dir, CANDLES, _update_sessions, FEED_SESSIONS, output_dir, pace
    )


def _update_market_pairs(batch: DataFrame, warehouse: Warehouse) -> list[TableWrite]:
    """Append each volume and market cap pair in the micro-batch where its second message arrives."""
    seen_df = warehouse.read(_SEEN_POINTS, get_partitions(_SEEN_POINTS, batch))
    valid_df = batch.where(
        isnotnull("ts_ms")
        & col("series").isin(feeds.VOLUME_SERIES, feeds.MARKET_CAP_SERIES)
    )
    new_df = filter_new_rows(valid_df, seen_df, ["point_id"])
    pairs_df = feeds.join_volumes_and_caps(
        new_df, new_df.unionByName(seen_df)
    ).unionByName(feeds.join_volumes_and_caps(seen_df, new_df))
    return [append(_SEEN_POINTS, new_df), append(MARKET_PAIRS, pairs_df)]


def stream_pair_market_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join volume and market cap messages on coin and timestamp, regardless of how far apart they arrive."""
    return run_stream(
        spark,
        data_dir,
        MARKET_POINTS,
        _update_market_pairs,
        MARKET_PAIRS,
        output_dir,
        pace,
    )
