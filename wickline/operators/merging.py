"""Deduplication, change detection and upsert helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wickline.operators.skew import broadcast_if_small


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    value_columns: Sequence[str],
    agg_name: str,
) -> DataFrame:
    value_aggs = [
        expr(f"{agg_name}_by({column}, {order_by}) AS {column}")
        for column in value_columns
    ]
    return df.groupBy(*key).agg(
        *value_aggs, expr(f"{agg_name}({order_by}) AS {order_by}")
    )


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, value_columns: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, including null values. Tied rows must be identical."""
    return _deduplicate_by_key(df, key, order_by, value_columns, "min")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, value_columns: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, including null values. Tied rows must be identical."""
    return _deduplicate_by_key(df, key, order_by, value_columns, "max")


def filter_to_incoming_keys(
    target: DataFrame, incoming: DataFrame, key: list[str]
) -> DataFrame:
    """Pre-filter a large table to the incoming keys with a semi join, ahead of a lookup.

    An outer or anti join cannot broadcast its preserved side, so it would shuffle the whole table
    for a handful of records. The semi join can broadcast the keys whenever Spark finds them small enough.
    """
    return target.join(incoming.select(*key).distinct(), key, "left_semi")


def detect_changes(
    incoming: DataFrame, target: DataFrame, key: list[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return new and changed incoming rows, with ``action`` set to ``inserted`` or ``updated``.

    Updated rows retain the target columns that are not in ``value_columns``, such as the id.
    """
    values_struct = f"struct({', '.join(value_columns)})"
    existing = target.withColumn("_before", expr(values_struct)).drop(*value_columns)
    return (
        incoming.join(existing, key, "left")
        .where(f"NOT _before <=> {values_struct}")
        .withColumn("action", expr("IF(_before IS NULL, 'inserted', 'updated')"))
        .drop("_before")
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Upsert materialized ``changes`` into ``target``. A small change set is broadcast to avoid a shuffle."""
    unchanged = target.join(broadcast_if_small(changes.select(*key)), key, "left_anti")
    return unchanged.unionByName(changes, allowMissingColumns=True).select(
        *target.columns
    )


def with_merge_action(
    merged: DataFrame, changes: DataFrame, key: list[str]
) -> DataFrame:
    """Label every row of the merged table as ``inserted``, ``updated`` or ``unchanged``."""
    joined = merged.join(changes.select(*key, "action"), key, "left")
    return joined.selectExpr(*merged.columns, "coalesce(action, 'unchanged') AS action")
