"""Correlation search: exact groups of highly correlated coins, and each coin's nearest neighbours."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from wickline.models import cells
from wickline.models.shapes import build_return_vectors, to_return_matrix
from wickline.operators.components import connected_components, union_edges
from wickline.operators.skew import with_group_totals
from wickline.session import materialize

_ROUNDING_TOLERANCE = 1e-7
_CALIBRATION_SAMPLE_SIZE = 512
_CANDIDATES_SCHEMA = "coin_id string, similar_coin_id string, correlation double"


def _is_cell_unprobed(probe_lists: pa.ListArray, cell_ids: np.ndarray) -> np.ndarray:
    """Return a cells-by-lists mask that is true where a cell is absent from a probe list."""
    cell_ids, inverse_idx = np.unique(cell_ids, return_inverse=True)
    list_idx = probe_lists.value_parent_indices().to_numpy()
    probed_cells = probe_lists.flatten().to_numpy()
    is_requested = np.isin(probed_cells, cell_ids)
    is_unprobed = np.ones((len(cell_ids), len(probe_lists)), bool)
    is_unprobed[
        np.searchsorted(cell_ids, probed_cells[is_requested]), list_idx[is_requested]
    ] = False
    return is_unprobed[inverse_idx]


def _find_tile_links(
    queries: pa.Table, members: pa.Table, threshold: float
) -> pa.Table:
    """Return the link count and union-find root of each linked coin in a tile.

    A query coin counts all of its links. To avoid double counting, a cell member counts a link only
    if it does not probe the query's home cell. Members are indexed first, then queries.
    """
    query_cells = queries["home"].to_numpy()
    member_probes = members["visits"].combine_chunks()
    num_nodes = len(members) + len(queries)
    roots = np.arange(num_nodes)
    link_counts = np.zeros(num_nodes, np.int64)
    for query_idx, member_idx, correlations in cells.iter_candidate_blocks(
        queries, members
    ):
        is_linked = correlations >= threshold
        has_links = is_linked.any(axis=1)
        is_linked = is_linked[has_links]
        query_nodes = len(members) + query_idx[has_links]
        is_unprobed = _is_cell_unprobed(
            member_probes.take(member_idx), query_cells[query_idx[has_links]]
        )
        link_counts[query_nodes] += is_linked.sum(axis=1)
        link_counts[member_idx] += (is_linked & is_unprobed).sum(axis=0)
        # Union each query's first link up front: in a dense group, most remaining links are then redundant.
        union_edges(roots, query_nodes, member_idx[is_linked.argmax(axis=1)])
        row_idx, col_idx = np.nonzero(
            is_linked & (roots[query_nodes, None] != roots[member_idx])
        )
        union_edges(roots, query_nodes[row_idx], member_idx[col_idx])

    coin_ids = pa.chunked_array(
        [*members["coin_id"].chunks, *queries["coin_id"].chunks], pa.string()
    )
    result = pa.table(
        {"coin_id": coin_ids, "root_id": coin_ids.take(roots), "links": link_counts}
    )
    return result.filter((link_counts > 0) | (roots != np.arange(num_nodes)))


def comoving_groups(
    prices: DataFrame,
    threshold: float = 0.95,
    grid: cells.GridConfig = cells.GridConfig(),
) -> DataFrame:
    """Group coins connected by correlations of at least ``threshold``. The search is exact.

    Linked return vectors lie within a fixed distance. If their home cells differ, one of them is within
    half that distance of the hyperplane between the two centroids, so it probes the other's home cell.
    """
    return_vectors = build_return_vectors(prices)
    centres = cells.fit_centroids(return_vectors, grid.coins_per_cell)
    half_distance = math.sqrt(2 - 2 * threshold) / 2

    def select_boundary_cells(
        similarities: np.ndarray, home_cells: np.ndarray
    ) -> np.ndarray:
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centres[home_cells] @ centres.T, 0)
        )
        margins = similarities.max(axis=1, keepdims=True) - similarities
        return margins <= half_distance * centroid_distances + _ROUNDING_TOLERANCE

    tile_links = materialize(
        cells.compare_in_tiles(
            cells.assign_cells(return_vectors, centres, select_boundary_cells),
            lambda queries, members: _find_tile_links(queries, members, threshold),
            "coin_id string, root_id string, links bigint",
            grid,
        )
    )
    components = connected_components(
        tile_links.selectExpr("coin_id AS a", "root_id AS b")
    )
    # Subtract the one self-match that every coin has in its home cell.
    group_members = materialize(
        tile_links.groupBy("coin_id")
        .agg(expr("sum(links) - 1 AS link_count"))
        .join(components.withColumnRenamed("node", "coin_id"), "coin_id", "left")
        .withColumn("component", coalesce("component", "coin_id"))
    )
    aggs = {"group_id": (F.min, "coin_id"), "group_size": (F.sum, lit(1))}
    return with_group_totals(group_members, ["component"], "coin_id", **aggs).select(
        "coin_id", *aggs, "link_count"
    )


def _find_nearest_members(
    queries: pa.Table,
    members: pa.Table,
    blocks: Iterable[cells.CandidateBlock],
    peers: int,
) -> pa.Table:
    """Return the top ``peers + 1`` candidate members for each query. The extra one allows for a self-match."""
    top_idx = np.zeros((len(queries), peers + 1), np.int64)
    top_scores = np.full((len(queries), peers + 1), -np.inf)
    for query_idx, member_idx, scores in blocks:
        while len(query_idx):
            best_col = scores.argmax(axis=1)
            min_slot = top_scores[query_idx].argmin(axis=1)
            improves = (
                scores[np.arange(len(query_idx)), best_col]
                > top_scores[query_idx, min_slot]
            )
            query_idx = query_idx[improves]
            scores = scores[improves]
            best_col = best_col[improves]
            min_slot = min_slot[improves]
            row_idx = np.arange(len(query_idx))
            top_idx[query_idx, min_slot], top_scores[query_idx, min_slot] = (
                member_idx[best_col],
                scores[row_idx, best_col],
            )
            scores[row_idx, best_col] = -np.inf
    is_filled = np.isfinite(top_scores)
    return pa.table(
        {
            "coin_id": queries["coin_id"].take(is_filled.nonzero()[0]),
            "similar_coin_id": members["coin_id"].take(top_idx[is_filled]),
            "correlation": top_scores[is_filled].clip(-1, 1),
        }
    )


def _select_top_candidates(candidates: DataFrame, peers: int) -> DataFrame:
    rank_window = Window.partitionBy("coin_id").orderBy(
        desc("correlation"), "similar_coin_id"
    )
    return (
        candidates.where("coin_id <> similar_coin_id")
        .select(
            "coin_id",
            row_number().over(rank_window).alias("place"),
            "similar_coin_id",
            "correlation",
        )
        .where(col("place") <= peers)
    )


def _calibrate_cell_selector(
    return_vectors: DataFrame, centres: np.ndarray, peers: int, recall: float
) -> cells.CellSelector:
    """Build a cell selector whose probe depth reaches ``recall``, measured by an exact search on a sample."""
    assignments = cells.assign_cells(return_vectors, centres)
    cell_sizes = np.zeros(len(centres), np.int64)
    for cell_id, count in assignments.groupBy("home").count().collect():
        cell_sizes[cell_id] = count

    sample = cells.sample_coins(return_vectors, _CALIBRATION_SAMPLE_SIZE, seed=2)

    def search_exhaustively(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = (
                np.arange(len(sample)),
                np.arange(len(batch)),
                to_return_matrix(sample) @ to_return_matrix(batch).T,
            )
            yield from _find_nearest_members(
                sample, pa.Table.from_batches([batch]), [all_pairs], peers
            ).to_batches()

    true_peers = _select_top_candidates(
        return_vectors.mapInArrow(search_exhaustively, _CANDIDATES_SCHEMA), peers
    )
    peer_cells = assignments.selectExpr("coin_id AS similar_coin_id", "home").join(
        true_peers, "similar_coin_id"
    )
    similarities = dict(
        zip(sample["coin_id"].to_pylist(), to_return_matrix(sample) @ centres.T)
    )
    cell_ranks = [
        (similarities[row.coin_id] > similarities[row.coin_id][row.home]).sum()
        for row in peer_cells.collect()
    ]
    probe_depth = np.quantile(cell_ranks, recall, method="higher")

    def select_nearest_cells(
        similarities: np.ndarray, _home_cells: np.ndarray
    ) -> np.ndarray:
        """Select the calibrated number of nearest cells, plus more if they contain too few coins."""
        order = np.argsort(-similarities, axis=1)
        preceding_counts = cell_sizes[order].cumsum(axis=1) - cell_sizes[order]
        selected = np.empty(similarities.shape, bool)
        np.put_along_axis(
            selected,
            order,
            (np.arange(len(centres)) <= probe_depth) | (preceding_counts <= peers),
            axis=1,
        )
        return selected

    return select_nearest_cells


def similar_coins(
    prices: DataFrame,
    peers: int = 5,
    recall: float = 0.95,
    grid: cells.GridConfig = cells.GridConfig(),
) -> DataFrame:
    """Find the most correlated ``peers`` of each currently traded coin by approximate nearest neighbour search.

    Each coin probes enough of its nearest cells to find about ``recall`` of its true neighbours.
    """
    return_vectors = build_return_vectors(prices)
    centres = cells.fit_centroids(return_vectors, grid.coins_per_cell)
    cell_selector = (
        _calibrate_cell_selector(return_vectors, centres, peers, recall)
        if len(centres) > 1
        else None
    )
    candidates = cells.compare_in_tiles(
        cells.assign_cells(return_vectors, centres, cell_selector),
        lambda queries, members: _find_nearest_members(
            queries, members, cells.iter_candidate_blocks(queries, members), peers
        ),
        _CANDIDATES_SCHEMA,
        grid,
    )
    return _select_top_candidates(candidates, peers)
