"""The stored tables' rules, checked as jobs, because Parquet enforces none of them."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wickline.functions.dates import parse_iso_date
from wickline.functions.numbers import decimal_from_double
from wickline.operators.merging import filter_to_incoming_keys
from wickline.operators.ranking import with_serial
from wickline.schemas import (
    DAILY_PRICES,
    MEASURE_COLUMNS,
    MEASURE_FIELDS,
    PRICE_KEY,
    STORED_TABLES,
    Table,
)
from wickline.session import materialize


def _rule_checks(records: DataFrame, table: Table) -> Iterator[tuple[str, str, Column]]:
    """The column, rule and test for a breach of each rule on a column that the records supply."""
    supplied = dict(records.dtypes)
    for field in table.fields:
        if field.name not in supplied:
            continue
        if field.required:
            yield field.name, "required", isnull(field.name)
        if field.max_length:
            yield field.name, "too_long", expr(
                f"length({field.name}) > {field.max_length}"
            )
        if field.type == "date" and supplied[field.name] == "string":
            yield field.name, "bad_date", isnotnull(field.name) & isnull(
                parse_iso_date(field.name)
            )


def build_violation_checks(records: DataFrame, table: Table) -> dict[str, Column]:
    """Tests for what keeps a record out of ``table``, under names like ``symbol_too_long``."""
    return {
        f"{column}_{rule}": broken
        for column, rule, broken in _rule_checks(records, table)
    }


def first_violation(faults: dict[str, Column]) -> Column:
    """The name of the first fault that a record has; null if it has none."""
    return coalesce(*(when(applies, name) for name, applies in faults.items()))


def find_violations(records: DataFrame, table: Table) -> DataFrame:
    """One row per record and column that is missing, too long or not a date."""
    findings = [
        when(broken, expr(f"struct('{column}', '{rule}', length(string({column})))"))
        for column, rule, broken in _rule_checks(records, table)
    ]
    finding = inline(array(*findings)).alias("column_name", "rule", "value_length")
    return (
        records.select("record_id", "batch_id", finding)
        .where("rule IS NOT NULL")
        .select("record_id", "column_name", "batch_id", "rule", "value_length")
    )


def union_with_source(frames: Iterable[tuple[Table, DataFrame]]) -> DataFrame:
    """Stack frames with equal columns, each behind its table's name as ``source_table``."""
    labelled = [
        frame.select(lit(table.name).alias("source_table"), "*")
        for table, frame in frames
    ]
    return reduce(DataFrame.unionByName, labelled)


def convert_measures(
    rows: DataFrame, convert: Callable[[str, str], Column]
) -> DataFrame:
    """Convert the measures to their stored types; those that do not fit become null.

    Adds their names as ``overflow_columns`` and, for such rows only, all six values ``as_sent``.
    """
    lost = ", ".join(
        f"IF({name} IS NULL AND sent.{name} IS NOT NULL, '{name}', NULL)"
        for name in sorted(MEASURE_COLUMNS)
    )
    return (
        rows.withColumn("sent", expr(f"struct({', '.join(MEASURE_COLUMNS)})"))
        .withColumns(
            {field.name: convert(field.name, field.type) for field in MEASURE_FIELDS}
        )
        .withColumn("overflow_columns", expr(f"array_compact(array({lost}))"))
        .withColumn(
            "as_sent", expr("IF(size(overflow_columns) > 0, to_json(sent), NULL)")
        )
        .drop("sent")
    )


def conform_measures(records: DataFrame) -> DataFrame:
    """``convert_measures`` for records that carry doubles, in which NaN means null."""
    numbers = records.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in MEASURE_COLUMNS}
    )
    return convert_measures(numbers, decimal_from_double)


def count_orphan_rows(
    sources: Iterable[tuple[Table, DataFrame]], coins: DataFrame
) -> DataFrame:
    """The number of each table's rows for every coin id that is not in ``coins``.

    Rows are counted per coin before the join, so a busy coin is looked up once.
    """
    counts = (
        union_with_source((table, rows.select("coin_id")) for table, rows in sources)
        .where("coin_id IS NOT NULL")
        .groupBy("source_table", "coin_id")
        .agg(count("*").alias("row_count"))
    )
    return counts.join(coins, "coin_id", "left_anti").select(*counts.columns)


def duplicate_price_keys(records: DataFrame, prices: DataFrame) -> DataFrame:
    """The keys that several records have, or one record and a stored price.

    Records that lack a coin or a date have no key and are ignored.
    """
    stored = filter_to_incoming_keys(prices, records, PRICE_KEY).selectExpr(
        *PRICE_KEY, "price_id AS stored_price_id"
    )
    return (
        records.dropna(subset=PRICE_KEY)
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("record_count"),
            count_distinct("batch_id").alias("batch_count"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
        .join(stored, PRICE_KEY, "left")
        .where("record_count > 1 OR stored_price_id IS NOT NULL")
    )


def _count_constraint_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Each of the table's own constraints, with the number of its rows that break it."""
    by_column = [
        struct(lit(name).alias("rule"), count_if(broken).alias("broken_rows"))
        for name, broken in build_violation_checks(rows, table).items()
    ]
    by_key = [
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .count()
        .selectExpr(
            f"'{'_'.join(key)}_unique'", "coalesce(sum(IF(count > 1, count, 0)), 0)"
        )
        for key in table.keys
    ]
    return reduce(DataFrame.union, by_key, rows.select(inline(array(*by_column))))


def constraint_audit(
    coins: DataFrame, prices: DataFrame, events: DataFrame
) -> DataFrame:
    """One row per constraint of the stored tables, kept or not. Every row of a repeated key counts."""
    unknown = count_orphan_rows([(DAILY_PRICES, prices)], coins).selectExpr(
        "'coin_id_unknown' AS rule", "coalesce(sum(row_count), 0) AS broken_rows"
    )
    own = [
        (table, _count_constraint_violations(rows, table))
        for table, rows in zip(STORED_TABLES, (coins, prices, events))
    ]
    return union_with_source([*own, (DAILY_PRICES, unknown)])


def highest_id(rows: DataFrame, column: str) -> int:
    """The id after which new ones continue: the highest stored, or 0 in an empty table."""
    return rows.agg(F.max(column)).first()[0] or 0


def assign_price_ids(records: DataFrame, prices: DataFrame) -> DataFrame:
    """A consecutive ``price_id`` for each key of the records that is not stored yet.

    Ids follow each new key's first record, so they do not depend on how the input is split.
    """
    new_keys = materialize(
        records.dropna(subset=PRICE_KEY)
        .groupBy(*PRICE_KEY)
        .agg(F.min("record_id").alias("first_record_id"))
        .join(
            filter_to_incoming_keys(prices, records, PRICE_KEY), PRICE_KEY, "left_anti"
        )
    )
    after = highest_id(prices, "price_id")
    return with_serial(
        new_keys, "price_id", "first_record_id", "first_record_id", after=after
    )
