"""Order-dependent operations on intraday data that may be heavily skewed by coin.

Hot coins are split into hourly buckets, and a few boundary rows per bucket keep results exact across
buckets. All other coins are too small to overload a task and stay in a single bucket each.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    expr,
    last,
    lead,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from wickline.functions.dates import HOUR_MS
from wickline.session import shuffle_partitions


@dataclass(frozen=True)
class TimeBuckets:
    busy_coins: Sequence[str]
    width_ms: int = HOUR_MS

    def is_busy(self) -> Column:
        return col("coin_id").isin(list(self.busy_coins))

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_bucket", when(self.is_busy(), expr(f"ts_ms div {self.width_ms}"))
        )


def bucket_hot_coins(*feeds: DataFrame) -> TimeBuckets:
    """Return time buckets for coins large enough to fill a shuffle partition.

    The number of such coins cannot exceed the number of partitions.
    """
    num_partitions = shuffle_partitions(feeds[0].sparkSession)
    counts = (
        reduce(DataFrame.union, (feed.select("coin_id") for feed in feeds))
        .groupBy("coin_id")
        .count()
    )
    top_counts = dict(counts.orderBy(desc("count")).take(num_partitions))
    skew_threshold = sum(top_counts.values()) / num_partitions
    return TimeBuckets(
        [coin_id for coin_id, count in top_counts.items() if count >= skew_threshold]
    )


def as_of_join(
    left: DataFrame, right: DataFrame, max_age_ms: int, buckets: TimeBuckets
) -> DataFrame:
    """Join each left row to the coin's latest right row at or before its timestamp, within ``max_age_ms``.

    Both sides must be unique on ``coin_id`` and ``ts_ms``, and the right side must have no nulls. The
    right row's timestamp is added as ``matched_ts_ms``.
    """
    right = buckets.assign(right.withColumn("matched_ts_ms", col("ts_ms")))
    value_columns = [
        column
        for column in right.columns
        if column not in ("coin_id", "ts_ms", "_bucket")
    ]
    # Carry each bucket's last right row into later buckets within max_age_ms, up to the next with a right row.
    last_carry_bucket = least(
        lead("_bucket").over(Window.partitionBy("coin_id").orderBy("_bucket")),
        expr(f"(ts_ms + {max_age_ms}) div {buckets.width_ms}"),
    )
    carried_rows = (
        right.where(buckets.is_busy())
        .groupBy("coin_id", "_bucket")
        .agg(
            *(
                max_by(column, "ts_ms").alias(column)
                for column in ("ts_ms", *value_columns)
            )
        )
        .withColumn("_last", last_carry_bucket)
        .where("_last > _bucket")
        .withColumn("_bucket", expr("explode(sequence(_bucket + 1, _last))"))
        .drop("_last")
    )
    forward_fill_window = (
        Window.partitionBy("coin_id", "_bucket")
        .orderBy("ts_ms", asc_nulls_last("matched_ts_ms"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_recent = expr(f"ts_ms - matched_ts_ms <= {max_age_ms}")
    return (
        buckets.assign(left)
        .withColumn("_is_left", lit(True))
        .unionByName(right.unionByName(carried_rows), allowMissingColumns=True)
        .withColumns(
            {
                column: last(column, ignorenulls=True).over(forward_fill_window)
                for column in value_columns
            }
        )
        .where("_is_left")
        .select(
            *left.columns,
            *(when(is_recent, col(column)).alias(column) for column in value_columns),
        )
    )


def with_neighbours(
    df: DataFrame, columns: Sequence[str], radius: int, buckets: TimeBuckets
) -> DataFrame:
    """Add ``<column>_around``: an array of the values from ``radius`` rows before to ``radius`` rows after each row.

    ``df`` must be unique on ``coin_id`` and ``ts_ms``. Offsets outside a coin's series are null.
    Rows near a bucket boundary are computed in a second pass over all of the coin's boundary rows.
    """

    def build_neighbour_arrays(window: WindowSpec) -> dict[str, Column]:
        offsets = range(-radius, radius + 1)
        return {
            f"{column}_around": array(
                *(lead(column, offset).over(window) for offset in offsets)
            )
            for column in columns
        }

    bucket_window = Window.partitionBy("coin_id", "_bucket").orderBy("ts_ms")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = (
        buckets.assign(df)
        .withColumns(
            {
                "_place": row_number().over(bucket_window),
                "_size": F.count("*").over(full_bucket_window),
            }
        )
        .withColumn("_depth", expr("least(_place, _size - _place + 1)"))
    )
    interior_rows = numbered.withColumns(build_neighbour_arrays(bucket_window)).where(
        f"_depth > {radius}"
    )
    boundary_rows = (
        numbered.where(f"_depth <= {2 * radius}")
        .withColumns(
            build_neighbour_arrays(Window.partitionBy("coin_id").orderBy("ts_ms"))
        )
        .where(f"_depth <= {radius}")
    )
    return interior_rows.unionByName(boundary_rows).drop(
        "_bucket", "_place", "_size", "_depth"
    )
