import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from tests.brute_force import group_rows_by
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, settings
from wickline.llm import mixing, queries


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(weights.items(), "source string, weight long")


@pytest.mark.parametrize(
    ("votes", "blocks", "shards"),
    [
        ({"a": 53.0, "b": 24.0, "c": 23.0}, 7, 7),
        ({"a": 1.0, "b": 1.0, "c": 3.0, "none": 0.0}, 101, 9),
        ({"large": 1000.0} | {f"small-{n}": 4.0 + n / 10 for n in range(20)}, 200, 3),
        ({"a": 2.0, "b": 1.0}, 2, 5),
    ],
)
def test_quotas_match_sequential_sainte_lague_allocation(spark, votes, blocks, shards):
    block_sources = brute_force.allocate_sainte_lague(votes, blocks)
    expected = [
        (
            source,
            shard,
            block_sources[
                blocks * shard // shards : blocks * (shard + 1) // shards
            ].count(source),
        )
        for source in votes
        for shard in range(shards)
        if votes[source]
    ]
    sources_df = spark.createDataFrame(votes.items(), "source string, target double")
    assert_same_rows(
        mixing.apportion_blocks(sources_df, blocks, shards).drop("dealt"), expected
    )


def test_redistributes_shortfall_until_no_source_exceeds_its_cap(spark):
    counts = {"tiny": 1, "small": 10, "large": 80, None: 8, "unwanted": 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        "source",
    )
    mixed_rows = mixing.mix_sources(
        docs, make_weights_df(spark, {"tiny": 1, "small": 1, "large": 1, None: 1})
    ).collect()

    targets = {"tiny": 30, None: 240, "small": 300, "large": 430, "unwanted": 0}
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in mixed_rows if row.source == source)
        for source in targets
    } == targets
    assert {row.taken for row in mixed_rows if row.source == "large"} == {0, 10}


def test_shards_have_equal_size_and_preserve_source_proportions(spark):
    docs = documents(
        spark,
        [(n, generate_text(n, 20 + 8 * (n % 2)), "aab"[n % 3]) for n in range(60)],
        "source",
    )
    mixed_df = mixing.mix_sources(
        docs, make_weights_df(spark, {"a": 1, "b": 2}), shards=4, blocks_per_shard=9
    )
    pieces = mixed_df.selectExpr("source", "size", "inline(pieces)").collect()
    assert all(
        0 <= piece.first < piece.first + piece.tokens <= piece.size for piece in pieces
    )
    token_counts = Counter(
        key for piece in pieces for key in [(piece.source, piece.shard)] * piece.tokens
    )
    assert token_counts == {
        (source, shard): quota * 40
        for source, quota in (("a", 3), ("b", 6))
        for shard in range(4)
    }


@pytest.mark.parametrize("small_size", [1, 7, 12_345])
def test_small_source_meets_target_under_extreme_skew(spark, small_size):
    rows = [
        (0, "small", small_size),
        *[(n, "ab"[n % 2], 10**12 + n) for n in range(1, 21)],
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    mixed_df = mixing.mix_sources(
        docs, make_weights_df(spark, {"small": 1, "a": 2, "b": 3}), size=col("tokens")
    )
    for source_rows in group_rows_by(mixed_df.collect(), "source").values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(
        spark, [(n, generate_text(n, 1 + n % 9), "a") for n in range(300)], "source"
    )

    def collect_sample(seed: int, partitions: int) -> list[tuple]:
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            mixed_df = mixing.mix_sources(
                docs.repartition(partitions),
                make_weights_df(spark, {"a": 1}),
                share=0.5,
                seed=seed,
            )
            return sorted(collect_rows(mixed_df.select("doc_id", "taken")))

    assert (
        collect_sample(seed=1, partitions=1)
        == collect_sample(seed=1, partitions=7)
        != collect_sample(seed=2, partitions=7)
    )


def test_handles_edge_case_rows_without_python_udfs(spark, capsys):
    rows = [
        (*row, [None, "", "null", "É"][i % 4])
        for i, row in enumerate(make_edge_case_documents())
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (99, None, "wordless")], "source")
    )
    mixed_df = mixing.mix_sources(docs, queries.assign_cyclic_weights(docs))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(mixed_df, capsys))
    assert_columns_preserved(mixed_df, "size")
    result = mixed_df.drop("text").collect()
    expected_sizes = [
        (doc_id, len(brute_force.encode_utf8(text).split())) for doc_id, text, _ in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size) for row in result], [*expected_sizes, (99, 0)]
    )
    assert all(0 <= row.taken <= 3 * row.size for row in result)
    assert sum(row.taken for row in result) == sum(row.size for row in result)


def test_resampling_rounds_repeat_count_to_nearest_integer(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "one", "a"), (2, "x " * 9, "b"), (3, None, "a")], "source"
        )
    )
    resampled_df = mixing.resample_documents(
        docs, make_weights_df(spark, {"a": 1, "b": 1})
    )
    assert resampled_df.columns == docs.columns
    assert sorted(row.doc_id for row in resampled_df.collect()) == [1, 1, 1, 2]


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_yields_no_tokens(spark, rows):
    mixed_df = mixing.mix_sources(
        documents(spark, rows, "source"), make_weights_df(spark, {"a": 1})
    )
    assert collect_rows(mixed_df.select("target", "taken", size("pieces"))) == [
        (0, 0, 0)
    ] * len(rows)


def test_report_meets_every_source_target(spark, sample_dir):
    rows_by_source = group_rows_by(
        queries.source_mix(spark, sample_dir).collect(), "source"
    )
    weights = [i % 3 + 1 for i in range(len(rows_by_source))]
    total_size = sum(row.size for rows in rows_by_source.values() for row in rows)
    for weight, rows in zip(weights, rows_by_source.values()):
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert rows[0].target == pytest.approx(total_size * weight / sum(weights))
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, abs=1)
