"""Nearest-neighbour search by multi-index hashing of binary codes (Norouzi, Punjani and Fleet, 2012)."""

import math
from dataclasses import dataclass

import numpy as np

from wickline.llm import arrays

_PAIRS_PER_STEP = 1 << 21
_VALUES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as the sign bits of its centred projections onto learned directions."""

    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, bits: int, iterations: int = 20, seed: int = 0
    ) -> "BinaryEncoder":
        """Fit by iterative quantization (ITQ), rotating the principal axes to minimize quantization error.

        If there are more bits than dimensions, rotations from several random initializations are concatenated.
        """
        centre = sample.mean(axis=0)
        rng = np.random.default_rng(seed)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        projected = centred @ axes
        num_axes = axes.shape[1]
        rotated_axes = []
        for _ in range(math.ceil(bits / num_axes)):
            rotation = np.linalg.qr(rng.standard_normal((num_axes, num_axes))).Q
            for _ in range(iterations):
                u, _, vh = np.linalg.svd(
                    projected.T @ np.sign(projected @ rotation) + 1e-9 * rotation
                )
                rotation = u @ vh
            rotated_axes.append(axes @ rotation)
        return cls(centre, np.hstack(rotated_axes)[:, :bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.directions > 0, axis=1).view(
            np.uint64
        )


class MultiIndex:
    """Indexes n binary codes by splitting them into substrings of about log2(n) bits, with one table per substring."""

    def __init__(self, codes: np.ndarray):
        self.bits = 64 * codes.shape[1]
        num_tables = math.ceil(self.bits / min(max(len(codes).bit_length(), 4), 16))
        self._substrings = np.array_split(np.arange(self.bits), num_tables)
        self._tables = [
            (
                np.argsort(values, kind="stable"),
                arrays.counts_to_offsets(np.bincount(values, minlength=1 << len(bits))),
            )
            for bits, values in zip(self._substrings, self.split(codes).T)
        ]

    def split(self, codes: np.ndarray) -> np.ndarray:
        """Return the substring values, with one row per code and one column per substring."""
        unpacked = np.unpackbits(codes.view(np.uint8), axis=1)
        return np.column_stack(
            [
                unpacked[:, bits] @ (1 << np.arange(len(bits)))
                for bits in self._substrings
            ]
        )

    def probe(
        self, query_substrings: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the candidate pairs found at ``step``, given queries from ``split``.

        Steps cycle through the tables, flipping one more substring bit on each cycle. A code missed by
        steps 0 to r differs in more than r bits, so those steps retrieve every code within Hamming radius r.
        """
        num_flips, table_idx = divmod(step, len(self._tables))
        rows, offsets = self._tables[table_idx]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1, dtype=np.uint16)) == num_flips
        )
        buckets = query_substrings[:, table_idx, None] ^ flip_masks
        counts = offsets[buckets + 1] - offsets[buckets]
        return (
            arrays.counts_to_group_ids(counts.sum(axis=1)),
            rows[arrays.concat_ranges(offsets[buckets].ravel(), counts.ravel())],
        )


@dataclass(frozen=True)
class Points:
    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray

    def __getitem__(self, rows: slice) -> "Points":
        return Points(self.ids[rows], self.vectors[rows], self.codes[rows])


class ShardSearch:
    """Approximate k-NN search within a shard, expanding the Hamming radius and reranking by exact distance.

    A query stops at the radius that, with high probability, contains any point closer than its current k-th
    neighbour. That radius is the expected Hamming distance at the widest angle such a point can have, plus
    ``margin`` standard deviations, so it is small when neighbours are close.
    """

    def __init__(self, points: Points, centre: np.ndarray, k: int, margin: float):
        self._points = points
        self._index = MultiIndex(points.codes)
        self._centre = centre
        self._k = k
        self._margin = margin
        norms = np.linalg.norm(points.vectors - centre, axis=1)
        self._lengths = norms.min(), norms.max()

    def search(self, queries: Points, max_distances: np.ndarray) -> list[np.ndarray]:
        """Return the query ids, point ids and distances of up to k nearest neighbours per query.

        Points with the query's own id, or farther than its entry in ``max_distances``, are excluded.
        """
        batch_size = max(1, _PAIRS_PER_STEP // len(self._points.ids))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(queries.ids), batch_size)
        )
        results = [
            self._search_few(queries[batch], max_distances[batch].copy())
            for batch in batches
        ]
        return [np.concatenate(column) for column in zip(*results)]

    def _search_few(
        self, queries: Points, max_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = self._points
        query_substrings = self._index.split(queries.codes)
        query_norms = np.linalg.norm(queries.vectors - self._centre, axis=1)
        is_seen = queries.ids[:, None] == points.ids
        radius = self._radius(query_norms, max_distances)
        top_k = np.empty(0, int), np.empty(0, int), np.empty(0)
        for step in range(self._index.bits + 1):
            if not len(active := np.flatnonzero(radius >= step)):
                break
            query_idx, point_idx = self._index.probe(query_substrings[active], step)
            query_idx = active[query_idx]
            hamming = np.zeros(len(point_idx), np.int32)
            for query_words, point_words in zip(queries.codes.T, points.codes.T):
                hamming += np.bitwise_count(
                    query_words[query_idx] ^ point_words[point_idx]
                )
            candidates = np.flatnonzero(hamming <= radius[query_idx])
            candidates = candidates[
                ~is_seen[query_idx[candidates], point_idx[candidates]]
            ]
            query_idx, point_idx = query_idx[candidates], point_idx[candidates]
            is_seen[query_idx, point_idx] = True

            distance = _compute_pair_distances(
                queries.vectors, points.vectors, query_idx, point_idx
            )
            in_range = distance <= max_distances[query_idx]
            query_idx, point_idx, distance = (
                np.append(old, new[in_range])
                for old, new in zip(top_k, (query_idx, point_idx, distance))
            )
            order = np.lexsort((points.ids[point_idx], distance, query_idx))
            rank = arrays.concat_ranges(1, np.bincount(query_idx))
            top_k = tuple(
                column[order[rank <= self._k]]
                for column in (query_idx, point_idx, distance)
            )
            kth = order[rank == self._k]
            max_distances[query_idx[kth]], radius[query_idx[kth]] = distance[
                kth
            ], self._radius(query_norms[query_idx[kth]], distance[kth])
        return queries.ids[top_k[0]], points.ids[top_k[1]], top_k[2]

    def _radius(self, query_norms: np.ndarray, max_distances: np.ndarray) -> np.ndarray:
        point_norms = np.sqrt(
            np.maximum(query_norms**2 - max_distances**2, 0)
        ).clip(*self._lengths)
        denominator = 2 * query_norms * point_norms
        cosine = np.divide(
            query_norms**2 + point_norms**2 - max_distances**2,
            denominator,
            out=-np.ones(len(max_distances)),
            where=denominator > 0,
        )
        flip_prob = np.arccos(cosine.clip(-1, 1)) / np.pi
        bits = self._index.bits
        return (
            bits * flip_prob
            + self._margin * np.sqrt(bits * flip_prob * (1 - flip_prob))
            + 1
        )


def _compute_pair_distances(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    num_chunks = len(left_rows) * left.shape[1] // _VALUES_PER_STEP + 1
    chunks = zip(
        np.array_split(left_rows, num_chunks), np.array_split(right_rows, num_chunks)
    )
    return np.concatenate(
        [
            np.linalg.norm(left[left_idx] - right[right_idx], axis=1)
            for left_idx, right_idx in chunks
        ]
    )
