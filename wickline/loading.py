"""Load records and API responses into the warehouse tables, enforcing table constraints.

Each load validates its input and then writes the rows and the rejection reports in one atomic
commit. An interrupted load changes nothing and is safe to retry.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, size

from wickline.functions.dates import parse_iso_date
from wickline.operators import batches, constraints, merging, responses
from wickline.operators.ranking import with_serial, with_serial_as_stored
from wickline.operators.responses import FETCH_KEY
from wickline.operators.skew import broadcast_if_small, lookup_join
from wickline.schemas import (
    COINS,
    COINS_WITH_BATCH_ID,
    DAILY_PRICES,
    EVENTS_WITH_RECORD_ID,
    FAILED_FETCHES,
    MARKET_EVENTS,
    MEASURE_COLUMNS,
    PRICE_KEY,
    PRICES_WITH_BATCH_ID,
    PRICES_WITH_LOAD_ID,
    STORED_TABLES,
    PRICES_WITH_LINEAGE,
    Table,
    fields,
)
from wickline.session import materialize
from wickline.sources.warehouse import (
    Warehouse,
    TableWrite,
    build_delta_write,
    append,
    get_partitions,
    recreate,
    replace,
)

LOADED_FETCHES = Table(
    "loaded_fetches",
    fields(load_id="bigint", coin_id="string", rows_added="bigint", generation="int"),
)

_GENERATION_KEY = "generation"
_FETCH_LOG_GENERATION_KEY = "fetches_noted_in_generation"
_MAX_PRICE_ID_KEY = "highest_price_id"
_COMPLETED_STEPS_KEY = "full_load_steps_done"
_FOLDERS_PER_MONTH = 32
_RUNS_PER_FILTER = 1000


def generation(warehouse: Warehouse) -> int:
    """Return the number of table resets. Fetch log entries record it, so a reset invalidates them all."""
    return warehouse.marks.get(_GENERATION_KEY, 0)


def highest_price_id(warehouse: Warehouse) -> int:
    """Return the maximum ``price_id`` cached by the last fetch load, scanning only if the table has changed since."""
    cached_version, max_id = warehouse.marks.get(_MAX_PRICE_ID_KEY, (0, 0))
    if cached_version == warehouse.last_changed(DAILY_PRICES):
        return max_id
    return (
        constraints.highest_id(warehouse.read(DAILY_PRICES), "price_id")
        if warehouse.partitions(DAILY_PRICES)
        else 0
    )


def reset(warehouse: Warehouse, marks: dict | None = None) -> None:
    """Drop the three stored tables if they exist and recreate them empty. Other tables are unaffected.

    Their files are deleted if this run wrote them. Older files are added to the warehouse's ``leftovers``.
    """
    reset_marks = {_GENERATION_KEY: generation(warehouse) + 1, _COMPLETED_STEPS_KEY: 0}
    warehouse.commit(*map(recreate, STORED_TABLES), marks=reset_marks | (marks or {}))
    warehouse.discard_superseded()


def select_new_coins(
    records: DataFrame, existing_coins: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the records from batches of valid coins not in ``existing_coins``, and the rejected batches."""
    outcomes = batches.decide_batches(
        records,
        constraints.build_violation_checks(records, COINS),
        existing_coins.select("coin_id"),
    )
    return batches.accepted(records, outcomes), batches.refused(outcomes)


def append_coins(
    warehouse: Warehouse, records: DataFrame, marks: dict | None = None
) -> None:
    """Append batches of valid, new coins and report rejected batches in ``refused_coin_batches``."""
    new_coins, rejected = select_new_coins(records, warehouse.read(COINS))
    warehouse.commit(
        append(COINS_WITH_BATCH_ID, new_coins),
        replace("refused_coin_batches", rejected),
        marks=marks,
    )


def select_new_events(
    records: DataFrame, existing_events: DataFrame, after: int
) -> tuple[DataFrame, DataFrame]:
    """Return the events from valid batches whose ``record_id`` is new, with ids assigned, and the rejected batches."""
    outcomes = batches.screen_batches(
        records, constraints.build_violation_checks(records, MARKET_EVENTS)
    )
    events = materialize(
        batches.accepted(records, outcomes)
        .join(existing_events, "record_id", "left_anti")
        .withColumn("event_date", parse_iso_date("event_date"))
    )
    return with_serial(
        events, "event_id", "batch_id", "record_id", after=after
    ), batches.refused(outcomes)


def append_events(
    warehouse: Warehouse, records: DataFrame, marks: dict | None = None
) -> None:
    """Append batches of valid events and report rejected batches in ``refused_event_batches``.

    Events have no natural key, so identical events are all loaded, but a loaded ``record_id`` is never reloaded.
    """
    existing = warehouse.read(EVENTS_WITH_RECORD_ID)
    new_events, rejected = select_new_events(
        records, existing, constraints.highest_id(existing, "event_id")
    )
    warehouse.commit(
        append(EVENTS_WITH_RECORD_ID, new_events),
        replace("refused_event_batches", rejected),
        marks=marks,
    )


def _prepare_price_checks(
    warehouse: Warehouse, records: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the price records cast to the table's types, and the row-level violation checks."""
    tracked_coins = warehouse.read(COINS).selectExpr("coin_id", "true AS is_tracked")
    joined = lookup_join(
        records, tracked_coins, "coin_id", spread_by="record_id", how="left"
    )
    return materialize(constraints.conform_measures(joined)), {
        "missing_key": expr("coin_id IS NULL OR price_date IS NULL"),
        "overflow": size("overflow_columns") > 0,
        "unknown_coin": isnull("is_tracked"),
    }


def _with_price_ids(warehouse: Warehouse, df: DataFrame, order_col: str) -> DataFrame:
    return with_serial(
        df,
        "price_id",
        order_col,
        order_col,
        then=PRICE_KEY,
        after=highest_price_id(warehouse),
    )


def _read_matching_prices(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Read the stored prices matching the keys of ``incoming``, pruning to the relevant month partitions."""
    if not warehouse.partitions(DAILY_PRICES):
        return warehouse.read(DAILY_PRICES)
    return merging.filter_to_incoming_keys(
        warehouse.read(DAILY_PRICES, get_partitions(DAILY_PRICES, incoming)),
        incoming,
        PRICE_KEY,
    )


def append_prices(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Append batches of valid, new prices and return the rows written.

    The outcome of every batch is recorded in ``price_batch_outcomes``.
    """
    conformed, checks = _prepare_price_checks(warehouse, records)
    outcomes = batches.decide_batches(
        conformed, checks, _read_matching_prices(warehouse, records).select(*PRICE_KEY)
    )
    new_prices = _with_price_ids(
        warehouse, materialize(batches.accepted(conformed, outcomes)), "record_id"
    )
    written = warehouse.commit(
        append(PRICES_WITH_BATCH_ID, new_prices),
        replace("price_batch_outcomes", outcomes),
    )
    return written[DAILY_PRICES.name]


def get_pending_responses(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Return the responses for tracked coins' fetches that are new or whose missing response has arrived.

    Pending fetches are identified from the key columns alone, so response bodies are read only for their runs.
    """
    loaded = warehouse.read(LOADED_FETCHES).where(
        col("generation") == generation(warehouse)
    )
    failed = warehouse.read(FAILED_FETCHES).selectExpr(
        *FETCH_KEY, "reason", "endpoint AS awaited"
    )
    unprocessed = (
        payloads.groupBy(*FETCH_KEY)
        .agg(collect_set("endpoint").alias("landed"))
        .join(loaded, FETCH_KEY, "left_anti")
        .join(failed, FETCH_KEY, "left")
        .where(
            "reason IS NULL OR reason = 'missing' AND array_contains(landed, awaited)"
        )
        .select(*FETCH_KEY)
    )
    pending = materialize(
        lookup_join(
            unprocessed,
            warehouse.read(COINS).select("coin_id"),
            "coin_id",
            spread_by="load_id",
        )
    )
    load_ids = [
        load_id
        for (load_id,) in pending.select("load_id")
        .distinct()
        .orderBy("load_id")
        .take(_RUNS_PER_FILTER)
    ]
    load_filter = (
        col("load_id").isin(load_ids)
        if len(load_ids) < _RUNS_PER_FILTER
        else col("load_id") >= load_ids[0]
    )
    return payloads.where(load_filter).join(
        broadcast_if_small(pending), FETCH_KEY, "left_semi"
    )


def fetched_days(payloads: DataFrame, coins: DataFrame) -> DataFrame:
    """Parse the fetches of ``coins`` into daily rows with ``responses.fetch_days`` and materialize the result."""
    tracked_payloads = lookup_join(
        payloads, coins.select("coin_id"), "coin_id", spread_by="load_id"
    )
    fetches = responses.assemble_fetches(responses.fetch_parts(tracked_payloads))
    return materialize(responses.fetch_days(responses.with_verdicts(fetches)))


def select_new_prices(
    daily_rows: DataFrame, existing_prices: DataFrame, after: int
) -> tuple[DataFrame, int]:
    """Return the earliest run's row for each key not in ``existing_prices``, with ids assigned, and the last id."""
    earliest = merging.earliest_per_key(
        responses.storable(daily_rows), PRICE_KEY, "load_id", MEASURE_COLUMNS
    )
    new_prices = materialize(
        earliest.join(existing_prices, PRICE_KEY, "left_anti").sortWithinPartitions(
            *PRICE_KEY
        )
    )
    return with_serial_as_stored(new_prices, "price_id", after)


def _build_failed_fetches_write(
    warehouse: Warehouse, daily_rows: DataFrame
) -> TableWrite:
    recovered = merging.filter_to_incoming_keys(
        warehouse.read(FAILED_FETCHES), daily_rows.where("reason IS NULL"), FETCH_KEY
    )
    return build_delta_write(
        FAILED_FETCHES, responses.failures(daily_rows), deleted=recovered
    )


def _build_loaded_fetch_entries(
    daily_rows: DataFrame, new_prices: DataFrame
) -> DataFrame:
    """Build the ``loaded_fetches`` entries, including successful fetches that added no rows."""
    return (
        daily_rows.where("reason IS NULL")
        .selectExpr(*FETCH_KEY, "0 AS added")
        .union(new_prices.selectExpr(*FETCH_KEY, "1 AS added"))
        .groupBy(*FETCH_KEY)
        .agg(F.sum("added").alias("rows_added"))
    )


def append_fetches(
    warehouse: Warehouse,
    payloads: DataFrame,
    marks: dict | None = None,
    after: int | None = None,
) -> DataFrame:
    """Append new daily prices from successful fetches of tracked coins and return the rows written.

    If several runs cover a day, the earliest takes precedence. Successful fetches are logged in
    ``loaded_fetches`` with the number of rows added, and failures in ``failed_fetches``. Neither is parsed
    again unless a missing response arrives. Rows that overflow the column types go to ``overflowing_prices``.
    Pass ``highest_price_id`` as ``after`` if it is already known, which can save a scan.
    """
    current_generation = generation(warehouse)
    has_fetch_log = warehouse.marks.get(_FETCH_LOG_GENERATION_KEY) == current_generation
    daily_rows = fetched_days(
        get_pending_responses(warehouse, payloads) if has_fetch_log else payloads,
        warehouse.read(COINS),
    )
    after = highest_price_id(warehouse) if after is None else after
    new_prices, max_id = select_new_prices(
        daily_rows, _read_matching_prices(warehouse, daily_rows), after
    )
    written = warehouse.commit(
        append(PRICES_WITH_LOAD_ID, new_prices),
        append(
            LOADED_FETCHES,
            _build_loaded_fetch_entries(daily_rows, new_prices).withColumn(
                "generation", lit(current_generation)
            ),
        ),
        append(
            "overflowing_prices",
            responses.overflowing(daily_rows).withColumn(
                "generation", lit(current_generation)
            ),
        ),
        (
            _build_failed_fetches_write(warehouse, daily_rows)
            if has_fetch_log
            else replace(FAILED_FETCHES, responses.failures(daily_rows))
        ),
        marks={
            _FETCH_LOG_GENERATION_KEY: current_generation,
            _MAX_PRICE_ID_KEY: (warehouse.version + 1, max_id),
        }
        | (marks or {}),
    )
    return written[DAILY_PRICES.name]


def run_full_load(
    warehouse: Warehouse,
    coin_records: DataFrame,
    event_records: DataFrame,
    payloads: DataFrame,
) -> None:
    """Truncate the stored tables, then load coins, events and the prices of those coins.

    Each step commits the number of completed steps, so an interrupted run resumes where it stopped.
    After a complete run, the next one starts from the beginning.
    """
    steps = [
        partial(reset, warehouse),
        partial(append_coins, warehouse, coin_records),
        partial(append_events, warehouse, event_records),
        partial(append_fetches, warehouse, payloads),
    ]
    for step_idx in range(warehouse.marks.get(_COMPLETED_STEPS_KEY, 0), len(steps)):
        steps[step_idx]({_COMPLETED_STEPS_KEY: (step_idx + 1) % len(steps)})


def merge_coins(warehouse: Warehouse, records: DataFrame) -> None:
    """Merge each coin's latest valid record. See ``coin_changes`` and ``quarantined_coin_records``."""
    key_cols = ["coin_id"]
    value_cols = ["name", "symbol", "category"]
    existing = warehouse.read(COINS_WITH_BATCH_ID)
    validated = records.withColumn(
        "reason",
        constraints.first_violation(constraints.build_violation_checks(records, COINS)),
    )
    latest = merging.latest_per_key(
        validated.where("reason IS NULL"), key_cols, "record_id", value_cols
    )
    changes = materialize(
        merging.detect_changes(latest, existing, key_cols, value_cols)
    )
    warehouse.commit(
        replace(
            COINS_WITH_BATCH_ID, merging.apply_changes(existing, changes, key_cols)
        ),
        replace("coin_changes", changes),
        replace("quarantined_coin_records", validated.where("reason IS NOT NULL")),
    )


def merge_prices(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert the latest valid record per key. See ``price_changes`` and ``quarantined_price_records``.

    Only changed rows are written. A month partition is compacted once it has accumulated many writes.
    """
    conformed, checks = _prepare_price_checks(warehouse, records)
    validated = conformed.withColumn(
        "reason", constraints.first_violation(checks)
    ).drop("is_tracked")
    latest = merging.latest_per_key(
        validated.where("reason IS NULL"), PRICE_KEY, "record_id", MEASURE_COLUMNS
    )
    changes = materialize(
        merging.detect_changes(
            latest,
            _read_matching_prices(warehouse, records),
            PRICE_KEY,
            MEASURE_COLUMNS,
        )
    )
    updates = changes.where("action = 'updated'")
    inserts = _with_price_ids(
        warehouse, changes.where("action = 'inserted'").drop("price_id"), "record_id"
    )
    warehouse.commit(
        append(DAILY_PRICES, inserts),
        build_delta_write(DAILY_PRICES, updates),
        replace("price_changes", changes.drop("price_id")),
        replace("quarantined_price_records", validated.where("reason IS NOT NULL")),
    )
    warehouse.compact(PRICES_WITH_LINEAGE, _FOLDERS_PER_MONTH)
