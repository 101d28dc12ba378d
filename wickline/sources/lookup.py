"""Partitioned and clustered copies of the price and event tables, used in place of database indexes.

Prices are partitioned by month and sorted by week, coin and date. Date lookups use partition pruning
to select months and Parquet statistics to skip the other weeks. Each coin's rows are contiguous within
a week, so coin lookups benefit from the same data skipping.
"""

import dataclasses
import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.operators.series import filter_coins
from wickline.schemas import (
    DAILY_PRICES,
    EVENTS_WITH_RECORD_ID,
    MARKET_EVENTS,
    PRICES_WITH_LINEAGE,
)
from wickline.sources.files import Folder
from wickline.sources.warehouse import Warehouse, replace

_CLUSTERED_PRICES = dataclasses.replace(
    PRICES_WITH_LINEAGE,
    cluster_by=("trunc(price_date, 'week')", "coin_id", "price_date"),
)
_CLUSTERED_EVENTS = dataclasses.replace(
    EVENTS_WITH_RECORD_ID,
    partition="year(event_date)",
    cluster_by=("event_date", "event_id"),
)


def write_clustered_tables(
    warehouse: Warehouse, prices_df: DataFrame, events_df: DataFrame
) -> None:
    """Overwrite the warehouse's price and event tables with the given rows, clustered for lookups.

    Lineage columns are preserved, and subsequent loads keep the same layout.
    """
    warehouse.commit(
        replace(_CLUSTERED_PRICES, prices_df), replace(_CLUSTERED_EVENTS, events_df)
    )


def read_prices_between(
    warehouse: Warehouse, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Read prices from ``start_date`` to ``end_date``, inclusive."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    partitions = [str(month // 12 * 100 + month % 12 + 1) for month in months]
    return warehouse.read(DAILY_PRICES, partitions).where(
        col("price_date").between(start_date, end_date)
    )


def read_coin_prices(warehouse: Warehouse, coin_ids: str | Sequence[str]) -> DataFrame:
    """Read prices for one or more coins."""
    return filter_coins(warehouse.read(DAILY_PRICES), coin_ids)


def read_events_between(
    warehouse: Warehouse, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Read events from ``start_date`` to ``end_date``, inclusive."""
    return warehouse.read(MARKET_EVENTS).where(
        col("event_date").between(start_date, end_date)
    )


def bucket_by_coin(
    df: DataFrame, table_name: str, path: str, num_buckets: int
) -> DataFrame:
    """Save ``df`` as a catalog table bucketed by coin. ``path`` must not already exist.

    Bucketing avoids a shuffle for windows and aggregations by coin, and for joins between tables
    with the same number of buckets. It is worthwhile when the same prices are analysed repeatedly.
    """
    if Folder(df.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists already, and Spark would overwrite it")
    df.repartition(num_buckets, "coin_id").write.bucketBy(
        num_buckets, "coin_id"
    ).saveAsTable(table_name, "parquet", path=path)
    return df.sparkSession.table(table_name)
