"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Construction starts from a single state with an arc for every base symbol. Each merge of ``left`` and
``right`` is then applied in order (Berglund, Martens and van der Merwe, 2024):

- every state with a ``left`` arc gains an arc for the merged token, with the same target as ``right``;
- the ``left`` arcs are redirected to a new copy of their target state that has no ``right`` arc.

As a result, all arcs with the same label share a target, and a state is defined by its outgoing labels.
Every word matches exactly one path from the start state, and the labels on that path are its tokens.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wickline.llm import arrays

_START_STATE = 0
_NO_TOKEN = -1
_PAGE_BITS = 512
_STARTS_PER_BLOCK = 1 << 16


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


@dataclass(frozen=True)
class Automaton:
    """The DFA transition table. Each row is a bitset, split into pages that are shared between copies of a state."""

    target: np.ndarray
    column: np.ndarray
    rows: np.ndarray
    pages: np.ndarray

    def has_arc(self, states: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        page, bit = np.divmod(self.column[tokens], _PAGE_BITS)
        return (self.pages[self.rows[states, page], bit >> 3] >> (bit & 7) & 1).astype(
            bool
        )


def compile_merges(vocab_size: int, merges: Sequence[Merge]) -> Automaton:
    """Build the DFA for token ids below ``vocab_size``. A merged token must be created only once, before it is used."""
    _validate_merge_order(merges)
    columns, widths = _assign_token_columns(vocab_size, merges)
    # Column ``vocab_size`` is a sentinel, unset in every row, for tokens that an earlier merge makes unreachable.
    start_row = _clear_bit_range(
        ((1 << _PAGE_BITS) - 1,) * (vocab_size // _PAGE_BITS + 1),
        vocab_size,
        vocab_size + 1,
    )
    target_rows = [start_row] * vocab_size
    for (left, right, merged), width in zip(merges, widths):
        page, bit = divmod(columns[right], _PAGE_BITS)
        if columns[left] == vocab_size or not target_rows[left][page] >> bit & 1:
            columns[merged] = vocab_size
            continue
        target_rows[merged] = target_rows[right]
        target_rows[left] = _clear_bit_range(
            target_rows[left], columns[right], columns[right] + width
        )

    state_ids = {
        row: index for index, row in enumerate(dict.fromkeys([start_row, *target_rows]))
    }
    page_ids = {
        page: index
        for index, page in enumerate({page for row in state_ids for page in row})
    }
    page_bytes = b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in page_ids)
    return Automaton(
        target=np.array([state_ids[row] for row in target_rows], np.int32),
        column=np.array(columns, np.int32),
        rows=np.array(
            [[page_ids[page] for page in row] for row in state_ids],
            np.min_scalar_type(len(page_ids)),
        ),
        pages=np.frombuffer(page_bytes, np.uint8).reshape(len(page_ids), -1),
    )


def _validate_merge_order(merges: Sequence[Merge]) -> None:
    pending = {merge.merged for merge in merges}
    for merge in merges:
        if (
            merge.left in pending
            or merge.right in pending
            or merge.merged not in pending
        ):
            raise ValueError(
                f"{merge} uses a token before it is made, or makes one a second time"
            )
        pending.remove(merge.merged)


def _assign_token_columns(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column index and, for each merge, the number of columns to clear in its new state.

    Each token is followed by all tokens that extend it to the right, latest merge first. A state that loses
    ``right`` must also lose the arcs later derived from it, and this order makes them a contiguous range.
    """
    subtree_sizes = [1] * vocab_size
    columns = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(merges):
        columns[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    next_column = 0
    for base_token in sorted(
        set(range(vocab_size)) - {merge.merged for merge in merges}
    ):
        columns[base_token], next_column = (
            next_column,
            next_column + subtree_sizes[base_token],
        )
    for left, _, merged in merges:
        columns[merged] += columns[left]
    return columns, widths[::-1]


def _clear_bit_range(row: tuple[int, ...], start: int, stop: int) -> tuple[int, ...]:
    pages = list(row)
    for page in range(start // _PAGE_BITS, (stop - 1) // _PAGE_BITS + 1):
        start_bit = max(start - page * _PAGE_BITS, 0)
        stop_bit = min(stop - page * _PAGE_BITS, _PAGE_BITS)
        pages[page] &= ~((1 << stop_bit) - (1 << start_bit))
    return tuple(pages)


class LabelTrie:
    """A trie that maps token strings to ids, with separate ids for word-internal and word-final matches."""

    def __init__(self, inner_ids: Mapping[str, int], final_ids: Mapping[str, int]):
        nodes = {"": 0}
        for token in (*inner_ids, *final_ids):
            for length in range(1, len(token) + 1):
                nodes.setdefault(token[:length], len(nodes))
        self._labels = np.array(
            [
                [inner_ids.get(node, _NO_TOKEN), final_ids.get(node, _NO_TOKEN)]
                for node in nodes
            ],
            np.int32,
        )
        self._parent = np.array(
            [nodes[node[:-1]] if node else -1 for node in nodes], np.int32
        )

        # Double-array layout: a child is stored at base + symbol, and lookups are validated against its parent.
        parents = self._parent[1:]
        symbols = np.array([ord(node[-1]) for node in nodes if node])
        min_symbol = np.full(len(nodes), symbols.max() + 1)
        max_symbol = np.zeros(len(nodes), int)
        np.minimum.at(min_symbol, parents, symbols)
        np.maximum.at(max_symbol, parents, symbols)
        slot_offsets = arrays.counts_to_offsets(
            np.maximum(max_symbol + 1 - min_symbol, 0)
        )
        self._base = (slot_offsets[:-1] - min_symbol).astype(np.int32)
        self._children = np.zeros(slot_offsets[-1], np.int32)
        self._children[self._base[parents] + symbols] = np.arange(1, len(nodes))

    def matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, stop and id of every token that is a prefix of ``symbols[start:end]``, in input order."""
        results = []
        query_ids = np.arange(len(starts))
        node = np.zeros(len(starts), np.int32)
        pos = starts
        while len(query_ids):
            child = self._children.take(self._base[node] + symbols[pos], mode="clip")
            exists, pos = self._parent[child] == node, pos + 1
            is_last = pos == ends[query_ids]
            tokens = self._labels.take(2 * child + is_last)
            matched = np.flatnonzero(exists & (tokens != _NO_TOKEN))
            active = np.flatnonzero(exists & ~is_last)
            results.append((query_ids[matched], pos[matched], tokens[matched]))
            query_ids = query_ids[active]
            node = child[active]
            pos = pos[active]
        query_ids, stops, tokens = map(np.concatenate, zip(*results))
        order = np.argsort(query_ids, kind="stable")
        return [starts[query_ids[order]], stops[order], tokens[order]]


def encode_words(
    automaton: Automaton, trie: LabelTrie, words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize non-empty ``words`` and return the concatenated token ids and per-word offsets.

    Processing is vectorized across words, one symbol position at a time. Each prefix also matches exactly one
    path, so only one token ending at a given position has an arc. The path is recovered by backtracking.
    """
    symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    offsets = arrays.counts_to_offsets(lengths)
    depth = arrays.concat_ranges(0, lengths)
    ends = np.repeat(offsets[1:], lengths)
    depth_order = np.argsort(depth, kind="stable")

    labels = np.zeros(len(symbols) + 1, np.int32)
    backpointers = np.zeros(len(symbols) + 1, np.int64)
    for block_start in range(0, len(symbols), _STARTS_PER_BLOCK):
        block = depth_order[block_start : block_start + _STARTS_PER_BLOCK]
        matches = trie.matches(symbols, block, ends[block])
        for run_start, run_stop in pairwise(
            arrays.find_run_offsets(depth[matches[0]]).tolist()
        ):
            starts, stops, tokens = (column[run_start:run_stop] for column in matches)
            valid = automaton.has_arc(
                automaton.target[labels[starts]] if depth[starts[0]] else _START_STATE,
                tokens,
            )
            labels[stops[valid]], backpointers[stops[valid]] = (
                tokens[valid],
                starts[valid],
            )

    on_path = np.zeros(len(labels), bool)
    pos = offsets[1:]
    while len(pos):
        on_path[pos] = True
        pos = backpointers[pos]
        pos = pos[depth[pos] > 0]
    stops = np.flatnonzero(on_path)
    return labels[stops], np.searchsorted(stops, offsets, "right")
