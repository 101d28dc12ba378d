"""Normalised return vectors for currently traded coins.

A coin's return vector (the ``shape`` column) is its recent returns, centred and scaled to unit length.
The dot product of two vectors is the coins' correlation, so all-pairs computations can run in the
low-dimensional space of days without building a coin-by-coin matrix.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, date_sub, expr

from wickline.functions.statistics import deviation
from wickline.operators import series
from wickline.session import materialize

WINDOW_DAYS = 60


def build_return_vectors(prices: DataFrame) -> DataFrame:
    """Compute the standard deviation and normalised vector (``shape``) of each coin's last 60 returns.

    A coin needs a positive close on each of the table's last 61 days, and non-constant returns.
    """
    is_recent = col("price_date") >= date_sub(series.latest_date(prices), WINDOW_DAYS)
    vector_sql = f"transform(days.daily_return, value -> (value - mean) / deviation / sqrt({WINDOW_DAYS - 1}))"
    return materialize(
        series.with_returns(prices.where(is_recent & (col("close_price") > 0)))
        .where("previous_close IS NOT NULL")
        .groupBy("coin_id")
        .agg(
            expr("sort_array(collect_list(struct(price_date, daily_return))) AS days"),
            avg("daily_return").alias("mean"),
            deviation("daily_return").alias("deviation"),
        )
        .where(f"size(days) = {WINDOW_DAYS} AND deviation > 0")
        .selectExpr("coin_id", "deviation", f"{vector_sql} AS shape")
    )


def to_return_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["shape"]).to_numpy().reshape(-1, WINDOW_DAYS)


def dot_with_return_vector(vector: np.ndarray) -> Column:
    weights_sql = ", ".join(f"{weight!r}D" for weight in vector.tolist())
    return expr(
        f"aggregate(zip_with(shape, array({weights_sql}), (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
    )


def sum_over_coins(
    return_vectors: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``statistic`` to each batch of return vectors (one per row) and sum the resulting arrays."""
    total = statistic(np.empty((0, WINDOW_DAYS)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (statistic(to_return_matrix(batch)) for batch in batches),
            np.zeros(total.shape),
        )
        yield pa.record_batch(
            {"place": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    partial_sums = return_vectors.select("shape").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    flat_indices, sums = partial_sums.groupBy("place").sum("value").toArrow().columns
    total.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return total
