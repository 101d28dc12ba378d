"""Jobs that load and update the stored tables.

Each job runs against the warehouse at ``output_dir``, first copying any required tables that are missing
there from ``data_dir``. Pass the same directory again to continue from its current state; if omitted,
a new directory is created under ``spark.checkpoint.dir``. Input files are never modified.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wickline import loading
from wickline.operators.merging import with_merge_action
from wickline.operators.responses import FETCH_KEY
from wickline.schemas import (
    COIN_RECORDS,
    COINS,
    COINS_WITH_BATCH_ID,
    DAILY_PRICES,
    EVENT_RECORDS,
    EVENTS_WITH_RECORD_ID,
    MARKET_EVENTS,
    PAYLOADS,
    PRICE_KEY,
    PRICE_RECORDS,
    PRICES_WITH_LOAD_ID,
    STORED_TABLES,
    PRICES_WITH_LINEAGE,
    Table,
)
from wickline.sources import lookup
from wickline.sources.tables import (
    open_output_warehouse,
    read_table,
    read_tables,
    open_working_copy,
)


def full_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load coins, events and fetched prices into empty tables; return summary statistics per table."""
    warehouse = open_output_warehouse(spark, output_dir)
    loading.run_full_load(
        warehouse, *read_tables(spark, data_dir, COIN_RECORDS, EVENT_RECORDS, PAYLOADS)
    )

    def summarize_table(table: Table, *agg_exprs: str) -> DataFrame:
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count", *agg_exprs
        )

    coins = summarize_table(COINS, "count(DISTINCT coin_id) AS coin_count")
    events = summarize_table(
        MARKET_EVENTS, "min(event_date) AS first_date", "max(event_date) AS last_date"
    )
    prices = summarize_table(
        DAILY_PRICES,
        "count(DISTINCT coin_id) AS coin_count",
        "min(price_date) AS first_date",
        "max(price_date) AS last_date",
        "CAST(sum(close_price) AS DECIMAL(38, 8)) AS close_sum",
    )
    return coins.unionByName(events, allowMissingColumns=True).unionByName(
        prices, allowMissingColumns=True
    )


def reset_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the three stored tables; return their schemas and row counts before and after."""
    warehouse = open_working_copy(spark, data_dir, output_dir, *STORED_TABLES)
    rows_before = {table: warehouse.read(table).count() for table in STORED_TABLES}
    loading.reset(warehouse)

    def describe_table(table: Table) -> DataFrame:
        table_df = warehouse.read(table.name)
        column_structs = ", ".join(
            f"struct('{name}', {ordinal}, '{data_type}', {field.required}, int({field.max_length or 'NULL'}))"
            for ordinal, ((name, data_type), field) in enumerate(
                zip(table_df.dtypes, table.fields), start=1
            )
        )
        return table_df.selectExpr("count(*) AS rows_after").selectExpr(
            f"'{table.name}' AS table_name",
            f"inline(array({column_structs})) AS (column_name, ordinal, data_type, required, max_length)",
            f"bigint({rows_before[table]}) AS rows_before",
            "rows_after",
        )

    return reduce(DataFrame.union, map(describe_table, STORED_TABLES))


def load_coins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each batch of coin records atomically; return the coins with their batch IDs."""
    warehouse = open_working_copy(spark, data_dir, output_dir, COINS)
    loading.append_coins(warehouse, read_table(spark, data_dir, COIN_RECORDS))
    return warehouse.read(COINS_WITH_BATCH_ID)


def load_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append batches of event records with new sequential IDs; return the events with their source record IDs."""
    warehouse = open_working_copy(spark, data_dir, output_dir, MARKET_EVENTS)
    loading.append_events(warehouse, read_table(spark, data_dir, EVENT_RECORDS))
    return warehouse.read(EVENTS_WITH_RECORD_ID)


def ingest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the price table from raw API responses only; return its rows with their load IDs.

    Raises ``ValueError`` if the warehouse already contains prices from another source.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir, COINS)
    payloads = read_table(spark, data_dir, PAYLOADS)
    if warehouse.partitions(DAILY_PRICES):
        if (
            not warehouse.read(PRICES_WITH_LOAD_ID)
            .join(payloads, FETCH_KEY, "left_anti")
            .isEmpty()
        ):
            raise ValueError(
                f"{warehouse.root} holds other prices. Top them up with incremental_price_load."
            )
    loading.append_fetches(warehouse, payloads)
    return warehouse.read(PRICES_WITH_LOAD_ID).drop("price_id")


def incremental_price_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append prices from fetches that have not been loaded yet; return the inserted rows."""
    warehouse = open_working_copy(spark, data_dir, output_dir, COINS, DAILY_PRICES)
    return loading.append_fetches(
        warehouse, read_table(spark, data_dir, PAYLOADS)
    ).drop("price_id")


def append_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each batch of price records atomically; return the outcome of each batch."""
    warehouse = open_working_copy(spark, data_dir, output_dir, COINS, DAILY_PRICES)
    batch_stats = (
        loading.append_prices(warehouse, read_table(spark, data_dir, PRICE_RECORDS))
        .groupBy("batch_id")
        .agg(
            count("*").alias("rows_added"),
            F.sum("close_price").cast("decimal(38,8)").alias("close_sum"),
        )
    )
    return (
        warehouse.read("price_batch_outcomes")
        .join(batch_stats, "batch_id", "left")
        .fillna({"rows_added": 0})
    )


def upsert_coins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert coin records into the coins table; return every coin with its merge action."""
    warehouse = open_working_copy(spark, data_dir, output_dir, COINS)
    loading.merge_coins(warehouse, read_table(spark, data_dir, COIN_RECORDS))
    return with_merge_action(
        warehouse.read(COINS), warehouse.read("coin_changes"), ["coin_id"]
    )


def upsert_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected price records; return every price row with its merge action."""
    warehouse = open_working_copy(spark, data_dir, output_dir, COINS, DAILY_PRICES)
    loading.merge_prices(warehouse, read_table(spark, data_dir, PRICE_RECORDS))
    return with_merge_action(
        warehouse.read(DAILY_PRICES), warehouse.read("price_changes"), PRICE_KEY
    )


def organize_for_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster prices and events for the lookups in ``sources.lookup``; return the rewritten prices."""
    warehouse = open_output_warehouse(spark, output_dir)
    lookup.write_clustered_tables(
        warehouse,
        *read_tables(spark, data_dir, PRICES_WITH_LINEAGE, EVENTS_WITH_RECORD_ID),
    )
    return warehouse.read(DAILY_PRICES)
