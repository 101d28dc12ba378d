"""Vectorised Arrow processing of complete coin series, for recurrences that window functions cannot express."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def get_coin_indices(table: pa.Table) -> np.ndarray:
    """Return the zero-based index of each row's coin. Each coin's rows must be contiguous."""
    coin_ids = table["coin_id"]
    is_new_coin = pc.not_equal(coin_ids[1:], coin_ids[:-1]).to_numpy()
    return np.concatenate([[0], np.cumsum(is_new_coin)]).astype(np.int64)


def map_coin_batches(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables that each contain the complete series of many coins, in date order.

    ``df`` must be partitioned by ``coin_id``. A grouped map would call Python once per coin; this
    calls it once per Arrow batch, buffering the batch's last coin until all its rows have been read.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            last_coin_start = pc.index(table["coin_id"], table["coin_id"][-1]).as_py()
            buffered = table.slice(last_coin_start).to_batches()
            if last_coin_start:
                yield from func(table.slice(0, last_coin_start)).to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered)).to_batches()

    return df.sortWithinPartitions("coin_id", "price_date").mapInArrow(
        process_partition, schema
    )
