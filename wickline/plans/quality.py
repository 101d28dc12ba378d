"""Data quality queries on staged records and stored prices."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import audits, constraints
from wickline.schemas import (
    CANDLES,
    COIN_RECORDS,
    COINS,
    DAILY_PRICES,
    EVENT_RECORDS,
    MARKET_EVENTS,
    MARKET_POINTS,
    MEASURE_COLUMNS,
    PAYLOADS,
    PRICE_RECORDS,
    STORED_TABLES,
)
from wickline.sources.tables import read_table, read_tables


def conform_price_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming measures to the stored decimal types and list the columns that overflow."""
    conformed = constraints.conform_measures(read_table(spark, data_dir, PRICE_RECORDS))
    return conformed.select("record_id", *MEASURE_COLUMNS, "overflow_columns")


def record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged values that violate a not-null, maximum length or date format constraint."""
    target_by_source = {
        COIN_RECORDS: COINS,
        EVENT_RECORDS: MARKET_EVENTS,
        PRICE_RECORDS: DAILY_PRICES,
    }
    return constraints.union_with_source(
        (source, constraints.find_violations(records, target_by_source[source]))
        for source, records in zip(
            target_by_source, read_tables(spark, data_dir, *target_by_source)
        )
    )


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (coin, date) keys that are duplicated among incoming prices or already stored."""
    return constraints.duplicate_price_keys(
        *read_tables(spark, data_dir, PRICE_RECORDS, DAILY_PRICES)
    )


def orphan_coin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows for each coin id that is missing from the coins table."""
    sources = (PRICE_RECORDS, PAYLOADS, CANDLES, MARKET_POINTS)
    coins, *source_dfs = read_tables(spark, data_dir, COINS, *sources)
    return constraints.count_orphan_rows(zip(sources, source_dfs), coins)


def assign_price_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to new (coin, date) keys, starting after the highest stored id."""
    return constraints.assign_price_ids(
        *read_tables(spark, data_dir, PRICE_RECORDS, DAILY_PRICES)
    )


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that satisfy the constraints but are implausible and would distort the analyses."""
    return audits.price_quality_audit(read_table(spark, data_dir, DAILY_PRICES))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing date ranges in each coin's price history, for backfilling."""
    return audits.coverage_gaps(read_table(spark, data_dir, DAILY_PRICES))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored close against the day's last close in the candle feed."""
    return audits.feed_reconciliation(
        *read_tables(spark, data_dir, DAILY_PRICES, CANDLES)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each constraint, since other tools may write invalid rows to Parquet."""
    return constraints.constraint_audit(*read_tables(spark, data_dir, *STORED_TABLES))


def refetch_plan(
    spark: SparkSession, data_dir: str, max_days: int = 365, as_of: str | None = None
) -> DataFrame:
    """Return the coins to backfill in a loader run on ``as_of``, with the lookback in days for each."""
    return audits.refetch_plan(
        *read_tables(spark, data_dir, DAILY_PRICES, COINS), max_days, as_of
    )
