"""Brute-force reference implementations of the corpus operators, working on (doc_id, text) pairs."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

Documents = list[tuple[int | None, str | None]]


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def _nulls_first_key(doc_id: int | None) -> float:
    return -math.inf if doc_id is None else doc_id


def copies(docs: Documents) -> list[tuple]:
    """Group exact duplicates and return (doc_id, retained id, group size, is retained) for each row."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[encode_utf8(text).lower()].append(doc_id)
    ranked = [
        sorted(ids, key=_nulls_first_key, reverse=True) for ids in groups.values()
    ]
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked
        for rank, doc_id in enumerate(ids)
    ]


def remove_common_lines(
    docs: Documents, min_documents: int = 3, min_length: int = 20
) -> list[tuple]:
    """Deduplicate common lines and return (doc_id, remaining text, line count, dropped line count) for each row."""
    ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in encode_utf8(text).split(b"\n"):
            ids_by_line[line.strip().lower()].add(_nulls_first_key(doc_id))
    keep_id_by_line = {
        key: max(ids)
        for key, ids in ids_by_line.items()
        if len(ids) >= min_documents and len(key.decode()) >= min_length
    }
    result = []
    for doc_id, text in docs:
        doc_key, lines = _nulls_first_key(doc_id), encode_utf8(text).split(b"\n")
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(line.strip().lower(), doc_key) == doc_key
        ]
        result.append(
            (
                doc_id,
                b"\n".join(kept_lines).decode(),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def without_repeated_substrings(docs: Documents, window_size: int = 50) -> list[tuple]:
    """Deduplicate substrings and return (doc_id, byte count, removed spans, remaining bytes) for each row."""
    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: row[0]
    ):
        data = encode_utf8(text)
        for start in range(len(data) - window_size + 1):
            min_id_by_window.setdefault(data[start : start + window_size], doc_id)
    result = []
    for doc_id, text in docs:
        data = encode_utf8(text)
        mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window_size + 1):
            if min_id_by_window[data[start : start + window_size]] < doc_id:
                mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return result


def build_shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = encode_utf8(text).lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def links(sets: list[set], threshold: float) -> list[tuple[int, int, float]]:
    """Return the indexes and Jaccard similarity of every pair of sets at or above the threshold."""
    exact_threshold = Fraction(str(threshold))
    pairs = []
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if min(len(left), len(right)) >= (threshold - 0.01) * max(
            len(left), len(right), 1
        ):
            overlap = len(left & right)
            if (
                overlap
                and (similarity := Fraction(overlap, len(left) + len(right) - overlap))
                >= exact_threshold
            ):
                pairs.append((i, j, float(similarity)))
    return pairs


def find_near_duplicate_groups(
    docs: Documents, shingle_size: int, threshold: float
) -> list[tuple]:
    """Cluster near-duplicates and return (doc_id, shingle count, smallest id in the cluster) for each row."""
    sets = [build_shingles(text, shingle_size) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j, _ in links(sets, threshold):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, docs):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc[0], len(shingles), min(ids_by_label[label], default=None))
        for doc, shingles, label in zip(docs, sets, labels)
    ]


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Byte-pair encode a word by applying each merge in order, from left to right."""
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


def allocate_sainte_lague(votes: dict[str, float], seats: int) -> list[str]:
    """Return the winning party for each seat under the Sainte-Laguë method, breaking ties by ascending name."""
    winners = []
    for _ in range(seats):
        winners.append(
            max(
                sorted(votes),
                key=lambda party: votes[party] / (2 * winners.count(party) + 1),
            )
        )
    return winners
