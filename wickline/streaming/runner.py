"""Stream Parquet files from a landing directory and merge each micro-batch into a warehouse.

These jobs accept arbitrarily late data, so no watermark could expire their state. State is therefore
stored in partitioned tables rather than on the executors: a batch reads only the affected partitions
and writes only new or updated rows. The rows and the stream's progress are committed atomically, so a
batch that Spark replays after a restart is applied exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from wickline import loading
from wickline.functions.dates import DAY_MS
from wickline.operators.merging import filter_to_incoming_keys
from wickline.operators.skew import lookup_join
from wickline.schemas import COINS, DAILY_PRICES, Table
from wickline.sources.files import Folder
from wickline.sources.tables import open_output_warehouse, read_table
from wickline.sources.warehouse import (
    Warehouse,
    TableWrite,
    append,
    get_partitions,
    replace,
)

UTC_DAY_PARTITION = f"date_from_unix_date(int(ts_ms div {DAY_MS}))"

# Retain superseded versions for this long so that in-flight reads can finish.
_GRACE_PERIOD_SECONDS = 3600
# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

BatchHandler = Callable[[DataFrame, Warehouse], list[TableWrite]]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and compaction settings. By default, a stream processes all available files and stops.

    With an ``interval`` such as ``"5 minutes"``, it keeps running and polls for new files at that interval.
    A partition is compacted once batches have appended to it more than ``folders_per_partition`` times.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    folders_per_partition: int = 32


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    if not Folder(spark, data_dir).exists(f"{table.name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no {table.name}.parquet to follow")
    reader = spark.readStream.schema(table.ddl).options(
        maxFilesPerTrigger=files_per_batch, **_MAX_FILE_AGE_OPTIONS
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def run_stream(
    spark: SparkSession,
    data_dir: str,
    source: Table,
    batch_handler: BatchHandler,
    target: Table,
    output_dir: str | None,
    trigger_config: TriggerConfig,
    tracked_only: bool = False,
) -> DataFrame:
    """Apply ``batch_handler`` to each unprocessed batch of ``source``, commit its writes and return ``target``.

    If the source is a warehouse's daily prices table, each batch contains the rows loaded since the
    previous batch. With ``tracked_only``, a coin's rows are buffered until it appears in the coins table
    in ``data_dir``.
    """
    warehouse = open_output_warehouse(spark, output_dir)
    target_name = target.name
    source_warehouse = Warehouse(spark, data_dir)
    pending_table = Table(f"waiting_for_{target_name}", source.fields)

    def commit_batch(batch_df: DataFrame, marks: dict) -> None:
        ready_df, pending_writes = (
            _split_tracked_rows(batch_df, pending_table, warehouse, data_dir)
            if tracked_only
            else (batch_df, [])
        )
        writes = batch_handler(ready_df, warehouse) + pending_writes
        warehouse.commit(*writes, marks=marks)
        for write in writes:
            warehouse.compact(write.table, trigger_config.folders_per_partition)
        warehouse.discard_superseded(_GRACE_PERIOD_SECONDS)

    def process_file_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_query_id, last_batch_id = warehouse.marks.get(target_name, (query_id, -1))
        if last_query_id != query_id:
            raise RuntimeError(
                f"The checkpoint of {target_name} is gone; build its tables in a new folder."
            )
        if batch_id > last_batch_id:
            commit_batch(batch_df, {target_name: (query_id, batch_id)})

    def process_warehouse_batch(_commits_df: DataFrame, _batch_id: int) -> None:
        """Process new prices by ID. Loads assign increasing IDs, so this works even if files were rewritten."""
        warehouse.refresh()
        source_warehouse.refresh()
        generation = loading.generation(source_warehouse)
        max_price_id = loading.highest_price_id(source_warehouse)
        last_generation, last_price_id = warehouse.marks.get(
            target_name, (generation, None)
        )
        if last_generation != generation:
            raise RuntimeError(
                f"The prices behind {target_name} were reset; build its tables in a new folder."
            )
        if max_price_id != last_price_id:
            prices_df = source_warehouse.read(source)
            commit_batch(
                (
                    prices_df
                    if last_price_id is None
                    else prices_df.where(f"price_id > {last_price_id}")
                ),
                {target_name: (generation, max_price_id)},
            )

    if source is DAILY_PRICES and source.name in source_warehouse.table_names:
        stream_df = spark.readStream.options(**_MAX_FILE_AGE_OPTIONS).text(
            source_warehouse.version_files
        )
        process_batch = process_warehouse_batch
    else:
        stream_df = read_stream(spark, data_dir, source, trigger_config.files_per_batch)
        process_batch = process_file_batch
    if tracked_only and _has_tracked_coins(pending_table, warehouse, data_dir):
        commit_batch(warehouse.read(pending_table).limit(0), marks={})

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{target_name}"
    )
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.read(target)


def _has_tracked_coins(
    pending_table: Table, warehouse: Warehouse, data_dir: str
) -> bool:
    if not warehouse.partitions(pending_table):
        return False
    coins_df = read_table(warehouse.spark, data_dir, COINS)
    return (
        not warehouse.read(pending_table)
        .select("coin_id")
        .distinct()
        .join(coins_df, "coin_id")
        .isEmpty()
    )


def _split_tracked_rows(
    batch_df: DataFrame, pending_table: Table, warehouse: Warehouse, data_dir: str
) -> tuple[DataFrame, list[TableWrite]]:
    """Return the new and pending rows for tracked coins, and a write that buffers the remaining rows."""
    has_ready_rows = _has_tracked_coins(pending_table, warehouse, data_dir)
    candidates_df = (
        batch_df.unionByName(warehouse.read(pending_table))
        if has_ready_rows
        else batch_df
    )
    tracked_coins_df = read_table(warehouse.spark, data_dir, COINS).selectExpr(
        "coin_id", "true AS is_tracked"
    )
    flagged_df = lookup_join(
        candidates_df,
        tracked_coins_df,
        "coin_id",
        spread_by=pending_table.columns[0],
        how="left",
    )
    pending_write = (replace if has_ready_rows else append)(
        pending_table, flagged_df.where(isnull("is_tracked"))
    )
    return flagged_df.where("is_tracked").select(*pending_table.columns), [
        pending_write
    ]


def read_matching_rows(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read stored rows that match ``incoming_df`` on the table's first key, scanning only the affected partitions."""
    if not warehouse.partitions(table):
        return warehouse.read(table)
    return filter_to_incoming_keys(
        warehouse.read(table, get_partitions(table, incoming_df)),
        incoming_df,
        list(table.keys[0]),
    )


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Project the batch to the columns of ``existing_df``, deduplicate it and drop rows whose key already exists."""
    return (
        batch_df.select(*existing_df.columns)
        .distinct()
        .join(existing_df, key_columns, "left_anti")
    )
