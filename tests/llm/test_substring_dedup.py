import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wickline.llm import queries
from wickline.llm.collection_bwt import BLANK_BYTE, CollectionBwt
from wickline.llm.fragments import Fragmenter
from wickline.llm.substring_dedup import remove_repeated_substrings

RESULT_COLUMNS = ["doc_id", "n_bytes", "spans", "kept"]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\0", max_size=12).map(str.encode), min_size=1, max_size=8),
    st.integers(0, 12),
)
def test_bwt_and_lcp_arrays_match_sorted_suffixes_when_resumed_at_any_step(
    strings, resume_step
):
    matrix = np.array(
        [list(string.ljust(12, bytes([BLANK_BYTE]))) for string in strings], np.uint8
    )
    index = CollectionBwt.from_stored(
        CollectionBwt.begin(matrix).advance(resume_step).stored()
    ).advance(12)

    suffixes = sorted(
        (text[offset:], text_idx, offset)
        for text_idx, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    assert index.transform.tolist() == [
        strings[text_idx][offset - 1] if offset else BLANK_BYTE
        for _, text_idx, offset in suffixes
    ]
    assert index.common.tolist() == [0] + [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
    ]
    suffix_ranks = index.suffix_rows(13)
    assert [suffix_ranks[text_idx, offset] for _, text_idx, offset in suffixes] == list(
        range(len(suffixes))
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60)), st.integers(1, 25))
def test_each_window_is_in_one_fragment_and_identical_windows_share_an_anchor(
    texts, window_size
):
    windows, anchors = [], {}
    for text_idx, start, count, anchor in zip(
        *Fragmenter(window_size).cut(pa.array(texts, pa.string())).split(3)
    ):
        for offset in range(start, start + count):
            windows.append((text_idx, offset))
            assert (
                anchors.setdefault(
                    texts[text_idx][offset : offset + window_size], anchor
                )
                == anchor
            )
    assert windows == [
        (text_idx, offset)
        for text_idx, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_matches_use_original_text_and_never_span_document_boundaries(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh efgh"),
        (3, "cdef|abcdXY"),
        (4, "cdXY"),
        (5, "abcé"),
        (6, "abcè!"),
        (7, "abcdefgh"),
    ]
    assert_same_rows(
        remove_repeated_substrings(documents(spark, rows), min_bytes=4).selectExpr(
            "doc_id", "text", "size(spans)"
        ),
        [
            (*rows[0], 0),
            (*rows[1], 0),
            (3, "cdef|XY", 1),
            (4, "", 1),
            (*rows[4], 0),
            (6, "�!", 1),
            (7, "", 1),
        ],
    )


def test_handles_edge_case_documents(spark):
    result = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS),
        brute_force.without_repeated_substrings(make_edge_case_documents()),
    )
    assert_columns_preserved(result, "kept")


@pytest.mark.parametrize(
    ("size", "collection_size", "columns_per_pass"),
    [(1, 50, 1), (14, 20, 8), (70, 10, 200)],
)
def test_result_is_unaffected_by_anchor_skew_and_collection_count(
    spark, size, collection_size, columns_per_pass
):
    rng = random.Random(size)
    passage = generate_text("passage", 40)
    noise = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(200)]
    rows = [
        (n * 7 % 90, noise[n] + passage[rng.randrange(60) :] * (n % 3 == 0) + noise[-n])
        for n in range(100)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), size, collection_size, columns_per_pass
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS),
        brute_force.without_repeated_substrings(rows, size),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, generate_text(2, 50))]])
def test_handles_corpus_without_repeated_substrings(spark, rows):
    result = remove_repeated_substrings(documents(spark, rows))
    assert_same_rows(
        result.select(*RESULT_COLUMNS), brute_force.without_repeated_substrings(rows)
    )


def test_report_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.without_repeated_substrings(
            read_sample_documents(sample_dir)
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)
