"""Minimizer-based text fragmentation, so that identical byte windows fall in fragments with the same anchor.

A window's anchor is its minimizer: the minimum hash over its substrings of about half its length.
Adjacent windows usually share an anchor, and a fragment is the byte range covered by one run of such windows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickline.llm import arrays

MAX_WINDOWS = 32
_WINDOWS_PER_PASS = 1 << 15


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, start offset within that text, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def where(self, indexer: np.ndarray) -> "Fragments":
        return Fragments(*(column[indexer] for column in self))

    def split(self, max_windows: int) -> "Fragments":
        """Split the fragments so that each has at most ``max_windows`` windows."""
        counts = -(-self.windows // max_windows)
        parents = self.where(arrays.counts_to_group_ids(counts))
        offsets = arrays.concat_ranges(0, counts) * max_windows
        return parents._replace(
            start=parents.start + offsets,
            windows=np.minimum(parents.windows - offsets, max_windows),
        )


@dataclass(frozen=True)
class Fragmenter:
    window_bytes: int

    @property
    def most_windows(self) -> int:
        """The maximum number of windows per fragment, which is also the number of substrings hashed per window."""
        return min(MAX_WINDOWS, self.window_bytes // 2 + 2, self.window_bytes)

    @property
    def most_bytes(self) -> int:
        return self.window_bytes + self.most_windows - 1

    def cut(self, texts: pa.Array) -> Fragments:
        """Split texts into fragments that cover every window exactly once. Windows never cross text boundaries."""
        data, offsets = arrays.byte_view(texts)
        stops = np.maximum(offsets[1:] - self.window_bytes + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[stops] = True
        num_windows = max(len(data) - self.window_bytes + 1, 0)
        starts = []
        minimizers = [np.empty(0, np.uint64)]
        for pos in range(0, num_windows, _WINDOWS_PER_PASS):
            hashes = self._minimizers(
                data[pos : pos + _WINDOWS_PER_PASS + self.window_bytes - 1]
            )
            run_starts = np.flatnonzero(
                np.append(True, hashes[1:] != hashes[:-1])
                | is_boundary[pos : pos + len(hashes)]
            )
            starts.append(pos + run_starts)
            minimizers.append(hashes[run_starts])
        boundaries = np.concatenate([*starts, [num_windows]])
        text_indices = arrays.counts_to_group_ids(
            np.diff(np.searchsorted(boundaries[:-1], offsets))
        )
        anchors = arrays.splitmix64(np.concatenate(minimizers)).view(np.int64)
        fragments = Fragments(
            text_indices,
            boundaries[:-1] - offsets[text_indices],
            np.diff(boundaries),
            anchors,
        )
        return fragments.where(boundaries[:-1] < stops[text_indices])

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        ngram_bytes = self.window_bytes - self.most_windows + 1
        blocks = arrays.uint64_windows(data) << np.uint64(8 * max(8 - ngram_bytes, 0))
        hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
        for offset in [*range(0, ngram_bytes - 8, 8), max(ngram_bytes - 8, 0)]:
            hashes ^= hashes >> np.uint64(32)
            hashes += blocks[offset : offset + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        width = 1
        while step := min(width, self.most_windows - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes
