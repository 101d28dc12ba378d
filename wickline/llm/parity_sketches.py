"""Word shingle sets, and parity sketches that give a lower bound on the difference between two sets.

A parity sketch XORs each shingle's hash into one position. Shingles common to two sets cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm import arrays

_MIN_BAND_RATIO = Fraction(3, 2)
# These prevent the few shingles of a short text from hashing into too few segments.
_EXTRA_SEGMENTS = 16
_BITS_PER_DIFFERENCE = 16


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``shingle_size`` words. A shorter text yields one, unless it has no words."""
        data, offsets = arrays.byte_view(pc.ascii_lower(texts))
        starts, lengths, word_counts = arrays.find_word_spans(data, offsets)
        # Zero padding after each text completes a short text's shingle and stops shingles from spanning texts.
        padded_offsets = arrays.counts_to_offsets(word_counts + shingle_size - 1)
        word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
        word_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
            arrays.hash_spans(data, starts, lengths)
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(shingle_size):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        hashes, text_ids, _ = arrays.value_counts_by_group(
            rolling_hashes[arrays.concat_ranges(padded_offsets[:-1], shingle_counts)],
            shingle_counts,
        )
        return cls(hashes, np.searchsorted(text_ids, np.arange(len(offsets))))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return ShingleSets(
            self.hashes[arrays.concat_ranges(self.offsets[indices], sizes)],
            arrays.counts_to_offsets(sizes),
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the probe set with each candidate. All sets must be non-empty."""
        probe_hashes = self.hashes[self.offsets[probe] : self.offsets[probe + 1]]
        candidate_sets = self.take(candidates)
        is_common = (
            probe_hashes.take(
                np.searchsorted(probe_hashes, candidate_sets.hashes), mode="clip"
            )
            == candidate_sets.hashes
        )
        return np.add.reduceat(is_common, candidate_sets.offsets[:-1], dtype=np.int64)


class JaccardBound:
    """Bounds that a Jaccard similarity threshold puts on the sizes and sketches of two sets, in exact arithmetic."""

    def __init__(self, threshold: float):
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < self._threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        edges = [1]
        while edges[-1] < 2**31:
            edges.append(
                math.ceil(edges[-1] * max(_MIN_BAND_RATIO, 1 / self._threshold))
            )
        self._band_edges = np.array(edges)

    def most_different(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given the size of the smaller one."""
        return (
            smaller_sizes
            * (self._threshold.denominator - self._threshold.numerator)
            // self._threshold.numerator
        )

    def allows(self, size_sums: np.ndarray, differences: np.ndarray) -> np.ndarray:
        """Return whether pairs of sets with these size sums and symmetric differences meet the threshold."""
        twice_intersection = size_sums - differences
        twice_union = size_sums + differences
        return (
            twice_intersection * self._threshold.denominator
            >= twice_union * self._threshold.numerator
        )

    def segments(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sketch segments as join keys: the set index, key and sketch tag of each segment.

        A set is sketched for its own size band, and for the band below if it could be similar to a set there.
        The number of 64-bit segments exceeds the band's maximum symmetric difference by more than a quarter.
        Each shingle is XORed into one segment, so by the pigeonhole principle similar sets agree in at least
        ``slack + 1`` segments. Empty segments would match unrelated sets, so up to ``slack`` of them are
        dropped. The tag is twice the remaining ``slack``, plus 1 in the lower band.
        """
        sizes = sets.sizes
        min_partner_sizes = -(
            -sizes * self._threshold.numerator // self._threshold.denominator
        )
        own_band, lowest_band = (
            np.searchsorted(self._band_edges, values, "right")
            for values in (sizes, min_partner_sizes)
        )
        own_band_ids = np.flatnonzero(sizes)
        lower_band_ids = np.flatnonzero(lowest_band < own_band)
        set_ids = np.append(own_band_ids, lower_band_ids)
        band = np.append(own_band[own_band_ids], lowest_band[lower_band_ids])

        max_sizes = self._band_edges[band] - 1
        segment_counts = self.most_different(max_sizes) * 5 // 4 + _EXTRA_SEGMENTS
        slack = (
            segment_counts
            - 1
            - self.most_different(np.minimum(sizes[set_ids], max_sizes))
        )
        shingles = sets.take(set_ids)
        sketch_ids = arrays.counts_to_group_ids(sizes[set_ids])
        segment_ids = (shingles.hashes >> np.uint64(33)).view(
            np.int64
        ) * segment_counts[sketch_ids] >> 31
        offsets = arrays.counts_to_offsets(segment_counts)
        parities = np.zeros(segment_counts.sum(), np.uint64)
        np.bitwise_xor.at(
            parities,
            offsets[sketch_ids] + segment_ids,
            arrays.splitmix64(shingles.hashes),
        )

        empty_segments = np.flatnonzero(parities == 0)
        empty_offsets = np.searchsorted(empty_segments, offsets)
        drop_counts = np.minimum(np.diff(empty_offsets), slack)
        keys = parities ^ arrays.splitmix64(
            arrays.concat_ranges(band << 32, segment_counts)
        )
        keys = np.delete(
            keys, empty_segments[arrays.concat_ranges(empty_offsets[:-1], drop_counts)]
        )
        tags = 2 * (slack - drop_counts) + (band < own_band[set_ids])
        return (
            np.repeat(set_ids, segment_counts - drop_counts),
            keys,
            np.repeat(tags, segment_counts - drop_counts),
        )

    def candidates(
        self, sets: ShingleSets, probes: int, first_partner: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of the first ``probes`` sets with its candidates among later sets, from ``first_partner`` on."""
        sizes = sets.sizes
        num_words = (
            int(self.most_different(sizes.sum() // len(sizes)))
            * _BITS_PER_DIFFERENCE
            // 64
            + 1
        )
        word_index, bit_index = np.divmod(
            sets.hashes % np.uint64(64 * num_words), np.uint64(64)
        )
        sketches = np.zeros((len(sizes), num_words), np.uint64)
        np.bitwise_xor.at(
            sketches.ravel(),
            arrays.counts_to_group_ids(sizes) * num_words + word_index.view(np.int64),
            np.uint64(1) << bit_index,
        )
        for probe in range(probes):
            start = max(first_partner, probe + 1)
            distances = np.bitwise_count(sketches[start:] ^ sketches[probe]).sum(
                axis=1, dtype=np.int64
            )
            yield probe, start + np.flatnonzero(
                self.allows(sizes[start:] + sizes[probe], distances)
            )
