"""Find candidate pairs of coins with similar return vectors (``shape``) without a full cross join.

The unit sphere is partitioned into small cells around k-means centroids, as in an inverted file (IVF) index.
Each coin is a member of its nearest cell (``home``) and, as a query, probes the cells that could contain
matches (``visits``). Cells are grouped into districts, so a query is shuffled once per district rather than
once per cell. Each task compares a cell's queries with its members by matrix multiplication and emits only
the results. Skewed districts are split into tiles of bounded size, so that a large cluster of
near-duplicates is spread over many tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from wickline.models.shapes import WINDOW_DAYS, to_return_matrix, sum_over_coins
from wickline.session import materialize

# Caps the size of the centroids sent to every task (8 MB). Beyond this, cells grow and need more tiles.
_MAX_CELLS = 16_384
# Fewer cells would prune too few pairs to justify fitting them, so a single cell is used instead.
_MIN_CELLS = 32
_KMEANS_ITERATIONS = 3
_MEMBER_PARTITIONS_PER_TILE = 2
_QUERY_PARTITIONS_PER_TILE = 4
_ROWS_PER_MATMUL = 256
_PAIRS_PER_MATMUL = 1 << 20

CellSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Query row indices, member row indices and their correlation matrix, for one block of a tile.
CandidateBlock = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GridConfig:
    """Cell and district sizes. Smaller cells reduce computation, and larger districts reduce shuffling."""

    coins_per_cell: int = 32
    cells_per_district: int = 512


def blocks(num_rows: int) -> Iterator[slice]:
    """Yield row slices small enough for their matrix products to fit in the CPU cache."""
    return (
        slice(start, start + _ROWS_PER_MATMUL)
        for start in range(0, num_rows, _ROWS_PER_MATMUL)
    )


def _sum_vectors_by_cell(shapes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sums = np.zeros(centres.shape)
    for block in blocks(len(shapes)):
        np.add.at(sums, (shapes[block] @ centres.T).argmax(axis=1), shapes[block])
    return sums


def sample_coins(shapes: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Return a deterministic, hash-based sample of at most ``sample_size`` coins."""
    sample_key = xxhash64("coin_id", lit(seed)) / 2.0**64 + 0.5
    # Filter first to keep the final single-task sort small.
    return (
        shapes.where(sample_key <= (2 * sample_size + 100) / shapes.count())
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )


def fit_centroids(shapes: DataFrame, coins_per_cell: int) -> np.ndarray:
    """Fit one unit-length centroid per cell. Centroids only affect partitioning, so a rough fit is enough."""
    num_cells = min(math.ceil(shapes.count() / coins_per_cell), _MAX_CELLS)
    if num_cells < _MIN_CELLS:
        return np.eye(1, WINDOW_DAYS)
    centres = to_return_matrix(sample_coins(shapes, num_cells, seed=1))
    for _ in range(_KMEANS_ITERATIONS):
        sums = sum_over_coins(shapes, partial(_sum_vectors_by_cell, centres=centres))
        sums = sums[sums.any(axis=1)] if sums.any() else centres
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def assign_cells(
    shapes: DataFrame, centres: np.ndarray, cell_selector: CellSelector | None = None
) -> DataFrame:
    """Assign each coin its nearest cell (``home``) and the cells to probe (``visits``), which include ``home``.

    ``cell_selector`` takes the coin-to-centroid similarities and the home cells, and returns a mask of cells to probe.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch[block] for batch in batches for block in blocks(len(batch))):
            similarities = to_return_matrix(rows) @ centres.T
            home_cells = similarities.argmax(axis=1)
            probe_mask = (
                cell_selector(similarities, home_cells)
                if cell_selector
                else np.zeros(similarities.shape, bool)
            )
            probe_mask[np.arange(len(rows)), home_cells] = True
            offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()])
            probes = pa.ListArray.from_arrays(
                offsets, probe_mask.nonzero()[1].astype(np.int32)
            )
            yield rows.append_column(
                "home", pa.array(home_cells, pa.int32())
            ).append_column("visits", probes)

    schema = "coin_id string, shape array<double>, home int, visits array<int>"
    return materialize(
        shapes.select("coin_id", "shape").mapInArrow(assign_batches, schema)
    )


def iter_candidate_blocks(
    queries: pa.Table, members: pa.Table
) -> Iterator[CandidateBlock]:
    """Yield blocks of correlations between a tile's queries and the members of the cells they probe."""
    query_vectors = to_return_matrix(queries)
    member_vectors = to_return_matrix(members)
    home_cells = members["home"].to_numpy()
    probes = queries["visits"].combine_chunks()
    order = np.argsort(probes.flatten().to_numpy(), kind="stable")
    probe_cells = probes.flatten().to_numpy()[order]
    probe_queries = probes.value_parent_indices().to_numpy()[order]
    for cell in np.unique(home_cells):
        member_idx = np.flatnonzero(home_cells == cell)
        query_idx = probe_queries[
            slice(*np.searchsorted(probe_cells, [cell, cell + 1]))
        ]
        for query_chunk in np.array_split(
            query_idx, len(query_idx) * len(member_idx) // _PAIRS_PER_MATMUL + 1
        ):
            yield query_chunk, member_idx, query_vectors[query_chunk] @ member_vectors[
                member_idx
            ].T


def compare_in_tiles(
    assignments: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    grid: GridConfig,
) -> DataFrame:
    """Call ``compare(queries, members)`` per tile, covering each query-member pair of a district exactly once."""
    cells_per_district = grid.cells_per_district
    coins_per_district = grid.cells_per_district * grid.coins_per_cell
    district_probes = assignments.selectExpr(
        "*",
        f"explode(array_distinct(transform(visits, cell -> cell div {cells_per_district}))) AS district",
    )
    shard_counts = district_probes.groupBy("district").agg(
        expr(
            f"ceil(count(*) / {coins_per_district * _QUERY_PARTITIONS_PER_TILE}) AS guest_shards"
        ),
        expr(
            f"ceil(count_if(district = home div {cells_per_district}) / {coins_per_district * _MEMBER_PARTITIONS_PER_TILE}) AS member_shards"
        ),
    )
    # Safe to broadcast: there is only one row per district.
    shard_counts = broadcast(shard_counts.where("member_shards > 0"))
    queries = district_probes.join(shard_counts, "district").selectExpr(
        "district",
        "pmod(xxhash64(coin_id), guest_shards) AS guest_shard",
        "explode(sequence(0, member_shards - 1)) AS member_shard",
        "true AS is_guest",
        "coin_id",
        "shape",
        "home",
        f"filter(visits, cell -> cell div {cells_per_district} = district) AS visits",
    )
    members = (
        assignments.withColumn("district", expr(f"home div {cells_per_district}"))
        .join(shard_counts, "district")
        .selectExpr(
            "district",
            "explode(sequence(0, guest_shards - 1)) AS guest_shard",
            "pmod(xxhash64(coin_id), member_shards) AS member_shard",
            "false AS is_guest",
            *assignments.columns,
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_guest"].to_numpy()
        return compare(tile.filter(is_query), tile.filter(~is_query))

    return (
        queries.unionByName(members)
        .groupBy("district", "guest_shard", "member_shard")
        .applyInArrow(compare_tile, schema)
    )
