from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb
from wickline.llm import queries, queries_sql
from wickline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from wickline.llm.parity_sketches import JaccardBound, ShingleSets


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def make_overlapping_documents() -> brute_force.Documents:
    """Return a cluster near the threshold, a long transitive chain, texts sharing boilerplate and many short texts."""
    cluster = [
        replace_random_words(generate_text("crowd", 80), n, n % 5) for n in range(120)
    ]
    chain = [make_numbered_words(3 * n, 3 * n + 50 + n) for n in range(40)]
    boilerplate_texts = [
        f"{generate_text('boilerplate', 50)} {generate_text(n, n)}" for n in range(60)
    ]
    short_texts = [generate_text(n, 1 + n % 7, "a") for n in range(80)]
    return [
        (n * 101 % 307, text)
        for n, text in enumerate(
            dict.fromkeys(cluster + chain + boilerplate_texts + short_texts)
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\x00\xa0", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingle_overlaps_match_brute_force(texts, shingle_size):
    sets = ShingleSets.of(pa.array(texts), shingle_size)
    expected = [brute_force.build_shingles(text, shingle_size) for text in texts]
    assert sets.sizes.tolist() == list(map(len, expected))
    non_empty = np.flatnonzero(sets.sizes)
    for i in non_empty:
        assert sets.overlaps(i, non_empty).tolist() == [
            len(expected[i] & expected[j]) for j in non_empty
        ]


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 400), st.floats(0, 1), st.sampled_from([30, 50, 80, 85, 100]))
def test_pairs_at_threshold_share_enough_segments_to_be_candidates(
    overlap, split_ratio, threshold_pct
):
    num_different = overlap * 100 // threshold_pct - overlap
    left_only = round(num_different * split_ratio)
    sets = ShingleSets.of(
        pa.array(
            [
                make_numbered_words(0, left_only + overlap),
                make_numbered_words(left_only, overlap + num_different),
            ]
        ),
        1,
    )
    bound = JaccardBound(threshold_pct / 100)
    text_index, keys, tags = bound.segments(sets)
    is_shared = np.isin(
        keys, np.intersect1d(keys[text_index == 0], keys[text_index == 1])
    )
    band_counts = Counter(
        zip(
            tags[is_shared & (text_index == 0)],
            tags[is_shared & (text_index == 1)],
            strict=True,
        )
    )
    assert any(
        num_shared > max(tag_pair) // 2 for tag_pair, num_shared in band_counts.items()
    )
    assert [
        candidates.tolist()
        for _, candidates in bound.candidates(sets, probes=2, first_partner=0)
    ] == [[1], []]


def test_threshold_is_inclusive_and_exact(spark):
    spans = [(0, 20), (0, 17), (100, 119), (100, 116)]
    docs = documents(
        spark, [(n, make_numbered_words(*span)) for n, span in enumerate(spans)]
    )
    assert_same_rows(
        find_similar_pairs(docs, SimilarityConfig(words=1, threshold=0.85)),
        [(0, 1, 0.85)],
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85, block_bytes=20_000), SimilarityConfig(2, 0.6)],
)
def test_groups_and_pairs_match_brute_force(spark, similarity):
    rows = make_overlapping_documents()
    expected_groups = brute_force.find_near_duplicate_groups(
        rows, similarity.words, similarity.threshold
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), similarity).drop("original_id"),
        expected_groups,
    )

    sets = [brute_force.build_shingles(text, similarity.words) for _, text in rows]
    edges = brute_force.links(sets, similarity.threshold)
    expected_pairs = [
        (*sorted([rows[i][0], rows[j][0]]), jaccard) for i, j, jaccard in edges
    ]
    assert_same_rows(
        find_similar_pairs(documents(spark, rows), similarity), expected_pairs
    )


def test_handles_edge_case_rows(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert_same_rows(
        groups_df.drop("original_id"),
        brute_force.find_near_duplicate_groups(make_edge_case_documents(), 5, 0.8),
    )
    duplicates_df = groups_df.where("NOT doc_id <=> original_id").select(
        "doc_id", "original_id"
    )
    assert_same_rows(duplicates_df, [(None, 20), (2**63 - 1, -(2**62))])


def test_keeps_one_row_per_group(spark):
    base_text = generate_text("story", 100)
    other_text = generate_text("other", 100)
    rows = [
        (None, base_text),
        (3, base_text),
        (2, replace_random_words(base_text, 1, 1)),
        (2, replace_random_words(base_text, 1, 1)),
        (3, other_text),
        (4, ""),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "nameless")]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [*rows[3:], (None, "nameless")]
    )
    assert_columns_preserved(deduped_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        [(doc_id, 0, doc_id, doc_id) for doc_id, _ in rows],
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_duckdb(sample_dir, queries_sql.NEAR_DUPLICATES_SQL),
    )
