import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.brute_force import encode_utf8
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_query_plan,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from wickline.llm import queries, sharding


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    positions = sorted(collect_rows(sharded_df.select("shard", "slot")))
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert np.ptp([shard_sizes[shard] for shard in range(num_shards)]) <= 1


def test_fisher_yates_positions_match_in_place_shuffle(spark):
    buckets = spark.createDataFrame(
        enumerate([*range(1, 9)] * 25 + [1000]), "bucket int, size int"
    )
    swap_indices_expr = "transform(sequence(0, size - 1), step -> pmod(xxhash64(7L, bucket, step), step + 1))"
    for positions, swap_indices in (
        sharding.with_fisher_yates(buckets, seed=7)
        .selectExpr("places", swap_indices_expr)
        .collect()
    ):
        items = list(range(len(swap_indices)))
        for step in reversed(range(len(swap_indices))):
            items[step], items[swap_indices[step]] = (
                items[swap_indices[step]],
                items[step],
            )
        assert [items[position] for position in positions] == sorted(items)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, capsys):
    docs = documents(spark, [(n, "same text") for n in range(3000)])

    def get_shuffled_ids(df, seed: int) -> list[int]:
        sharded_df = sharding.shuffle_into_shards(
            df, shards=7, seed=seed, bucket_bytes=100_000
        )
        return [
            doc_id
            for *_, doc_id in sorted(
                collect_rows(sharded_df.select("shard", "slot", "doc_id"))
            )
        ]

    first_order = get_shuffled_ids(docs, seed=1)
    second_order = get_shuffled_ids(docs, seed=2)
    assert (
        get_shuffled_ids(docs.orderBy(-docs.doc_id).repartition(5), seed=1)
        == first_order
    )
    assert (
        np.abs(np.corrcoef([first_order, second_order, range(3000)]) - np.eye(3)).max()
        < 0.06
    )
    plan = get_query_plan(
        sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=100_000), capsys
    )
    assert not re.search("Python|Pandas|Arrow|Broadcast", plan)


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_edge_case_rows_are_written_exactly_once_in_slot_order(spark, tmp_path, shards):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    written_df = sharding.write_shards(
        docs, str(tmp_path / "shards"), shards, bucket_bytes=200_000
    )
    assert_same_rows(written_df.drop("shard", "slot"), docs.drop("slot"))
    assert_balanced_and_contiguous(written_df, shards)
    for path in Path(tmp_path).rglob("*.parquet"):
        assert set(np.diff(pq.ParquetFile(path).read(["slot"])["slot"])) <= {1}


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs = spark.range(45_000).selectExpr(
        "greatest(id, 15000) AS doc_id", "'' AS text", "id % 2 AS kind"
    )
    sharded_df = sharding.shuffle_into_shards(docs, shards=10, bucket_bytes=1_000_000)
    assert_balanced_and_contiguous(sharded_df, 10)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs)
    duplicates_per_shard = [
        count
        for _, count in sharded_df.where("doc_id = 15000")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert duplicates_per_shard == pytest.approx([1500] * 10, rel=0.1)


def test_empty_corpus_writes_no_rows_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert sharding.write_shards(
        documents(spark, []), str(tmp_path / "shards"), 3
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(documents(spark, []), str(tmp_path / "shards"), 3)


def test_report_matches_document_sizes_and_checksums(spark, sample_dir):
    report = queries.shuffled_shards(spark, sample_dir)
    expected = [
        (doc_id, len(encode_utf8(text)) + 16, zlib.crc32(encode_utf8(text)))
        for doc_id, text in read_sample_documents(sample_dir)
    ]
    assert_same_rows(report.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_contiguous(report, 40)
