"""Joins on skewed keys, where one hot coin or large batch may account for a large share of all rows.

Adaptive query execution does not split a skewed join whose other side comes directly from an aggregate,
nor by default one that feeds an aggregate. Rows are therefore salted explicitly, using a ``spread_by``
column that varies within a key. The salt is a hash, which keeps task retries deterministic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, pmod, xxhash64

from wickline.session import shuffle_partitions

_BROADCAST_ROWS_KEY = "spark.wickline.broadcastRows"


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast row limit. Unlike a count, this stops early on a large table."""
    return df.offset(
        int(df.sparkSession.conf.get(_BROADCAST_ROWS_KEY, "250000"))
    ).isEmpty()


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), shuffle_partitions(rows.sparkSession))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has few rows.

    The size check triggers an action, so ``df`` should be materialized.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow, materialized ``lookup`` table that has one row per key.

    A small table is broadcast. Otherwise the join is salted, and each lookup row is replicated only
    for the salt values that occur with its key.
    """
    if _is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, how)
    salted = _with_salt(rows, spread_by)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    key: list[str],
    spread_by: str,
    **aggregations: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add group aggregates to each row, like a window over the non-null ``key`` but salted across tasks.

    Each aggregation is a ``(function, column)`` pair. The function must be able to merge its own
    partial results, as ``F.sum`` does.
    """
    salted = _with_salt(rows, spread_by)
    key_window = Window.partitionBy(*key)
    group_totals = (
        salted.groupBy(*key, "_salt")
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(key_window)
                for name, (agg_func, _) in aggregations.items()
            }
        )
    )
    return salted.join(group_totals, [*key, "_salt"]).select(
        *rows.columns, *aggregations
    )
