"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) construction for string collections.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). The strings are the rows of a byte
matrix, and each iteration inserts one column, from right to left. Between iterations, the arrays describe
all suffixes inserted so far in sorted order, so the state can be checkpointed and resumed at any column.
"""

from dataclasses import dataclass

import numpy as np

# Never occurs in UTF-8. Used as string padding, and as the BWT placeholder for suffixes with no preceding byte yet.
BLANK_BYTE = 0xFF
STATE_SCHEMA = "pending binary, transform binary, common binary, cursors binary"


@dataclass
class CollectionBwt:
    """BWT state over a collection's sorted suffixes. The first rows are the empty suffixes, one per string.

    ``transform`` is the BWT (the byte before each suffix), ``common`` the LCP with the previous row, and
    ``cursors`` the row of each string's longest suffix. ``pending`` holds the columns not yet inserted.
    """

    pending: np.ndarray
    transform: np.ndarray
    common: np.ndarray
    cursors: np.ndarray

    @classmethod
    def begin(cls, strings: np.ndarray) -> "CollectionBwt":
        """Create the initial state for one or more strings, each right-padded with ``BLANK_BYTE``."""
        count = len(strings)
        lcp_dtype = np.min_scalar_type(strings.shape[1])
        return cls(
            strings,
            np.full(count, BLANK_BYTE, np.uint8),
            np.zeros(count, lcp_dtype),
            np.arange(count),
        )

    @classmethod
    def from_stored(cls, state: dict[str, bytes]) -> "CollectionBwt":
        cursors = np.frombuffer(state["cursors"], np.int64).copy()
        pending = np.frombuffer(state["pending"], np.uint8).reshape(len(cursors), -1)
        bwt = np.frombuffer(state["transform"], np.uint8).copy()
        lcp = np.frombuffer(state["common"], f"u{len(state['common']) // len(bwt)}")
        return cls(pending, bwt, lcp, cursors)

    def stored(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def advance(self, max_columns: int) -> "CollectionBwt":
        """Insert up to ``max_columns`` pending columns."""
        for _ in range(min(max_columns, self.pending.shape[1])):
            self._insert(self.pending[:, -1])
            self.pending = self.pending[:, :-1]
        return self

    def suffix_rows(self, num_offsets: int) -> np.ndarray:
        """Return the rows of each fully inserted string's first ``num_offsets`` suffixes, undefined past its end."""
        next_suffix_row = np.concatenate(
            [self.cursors, np.argsort(self.transform, kind="stable")]
        )
        rows = [self.cursors]
        for _ in range(num_offsets - 1):
            rows.append(next_suffix_row[rows[-1]])
        return np.column_stack(rows)

    def _insert(self, column: np.ndarray) -> None:
        active_ids = np.flatnonzero(column != BLANK_BYTE)
        rows = self.cursors[active_ids]
        num_rows = len(self.transform)
        num_strings = len(self.cursors)
        self.transform[rows] = column[active_ids]
        is_extended = np.ones(num_rows, bool)
        row_to_string = np.empty(num_rows, np.min_scalar_type(num_strings))
        is_extended[rows], row_to_string[rows] = False, active_ids

        # Last-to-first (LF) mapping: a stable sort by BWT byte gives the sort order of the extended suffixes.
        lf_order = np.argsort(self.transform, kind="stable")[
            : num_rows + len(active_ids) - num_strings
        ]
        is_existing = np.ones(num_rows + len(active_ids), bool)
        ranks = np.flatnonzero(
            ~is_extended.take(lf_order, out=is_existing[num_strings:], mode="clip")
        )
        self.cursors[row_to_string.take(lf_order.take(ranks))] = num_strings + ranks

        # Only each new suffix and its successor get a new predecessor, so only their LCP values need updating.
        changed_ranks = np.append(ranks, np.minimum(ranks + 1, len(lf_order) - 1))[::-1]
        updated_lcp = self._extended_prefixes(
            lf_order.take(changed_ranks - 1), lf_order.take(changed_ranks)
        )
        bwt = np.full(len(is_existing), BLANK_BYTE, np.uint8)
        lcp = np.empty(len(is_existing), self.common.dtype)
        bwt[is_existing], lcp[is_existing] = self.transform, self.common
        lcp[num_strings + changed_ranks] = updated_lcp
        self.transform, self.common = bwt, lcp

    def _extended_prefixes(self, prev_rows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the LCP of each pair of suffixes after prepending their BWT bytes.

        Pass the rows in mostly descending order, or ``reduceat`` also scans the gaps between pairs.
        """
        is_match = (self.transform.take(prev_rows) == self.transform.take(rows)) & (
            prev_rows < rows
        )
        bounds = np.empty(2 * len(prev_rows), np.int64)
        bounds[::2], bounds[1::2] = prev_rows, rows
        return (
            np.minimum.reduceat(
                np.concatenate([self.common[1:], self.common[:1]]), bounds
            )[::2]
            + 1
        ) * is_match
