"""Exact deduplication that handles heavy hitters separately to avoid data skew.

Misra-Gries summaries find candidate frequent digests, and an exact count verifies them and selects
the row to keep (the ``winner``) for each. This small table is broadcast, so large duplicate groups are
resolved map-side. Only the remaining rows, whose groups are known to be small, are shuffled by digest.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    translate,
    unhex,
)

from wickline.llm import columns
from wickline.session import materialize


def find_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, num_counters: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` for each row of ``docs``.

    Texts are duplicates if identical, after lowercasing A-Z when ``fold_case`` is set. Each group keeps its largest
    id, with nulls sorting lowest. Repeated rows all count towards ``group_size``, and exactly one is kept.
    At most ``num_counters`` rows are broadcast, and no shuffled group exceeds ``1 / num_counters`` of all rows.
    """
    digests_df = _compute_row_digests(docs, fold_case)
    joined_df = digests_df.join(
        broadcast(find_heavy_hitters(digests_df, num_counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    small_groups_df = joined_df.where("winner IS NULL").withColumns(
        {
            "group_size": count("*").over(digest_window),
            "winner": F.max("entry").over(digest_window),
        }
    )
    return (
        joined_df.where("winner IS NOT NULL")
        .unionByName(small_groups_df)
        .selectExpr(
            "entry.doc_id",
            "winner.doc_id AS keep_id",
            "group_size",
            "entry = winner AS kept",
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, num_counters: int = 4096
) -> DataFrame:
    """Return the full rows that ``find_exact_duplicates`` keeps. Large groups are filtered before the shuffle."""
    heavy_hitters_df = find_heavy_hitters(
        _compute_row_digests(docs, fold_case), num_counters
    )
    dedup_window = Window.partitionBy("digest").orderBy(
        desc_nulls_last("doc_id"), "text_key"
    )
    deduplicated_df = (
        columns.pack_columns(
            docs,
            digest=_hash_text(fold_case),
            doc_id=col("doc_id"),
            text_key=columns.text_key(),
        )
        .join(broadcast(heavy_hitters_df), "digest", "left")
        .where("winner IS NULL OR doc_id <=> winner.doc_id")
        .withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
    )
    return columns.unpack_columns(deduplicated_df)


def find_heavy_hitters(digests_df: DataFrame, num_counters: int) -> DataFrame:
    """Return ``group_size`` and ``winner`` for each duplicated digest in over ``1 / (num_counters + 1)`` of all rows.

    Per-partition summaries are merged by summing their counts and keeping the largest, which loses no heavy hitter.
    """
    summaries_df = digests_df.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, num_counters), "digest binary, count long"
    )
    candidates_df = (
        summaries_df.groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "digest")
    )
    return materialize(
        digests_df.join(
            broadcast(candidates_df.limit(num_counters)), "digest", "left_semi"
        )
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.max("entry").alias("winner"))
        .where(col("group_size") > max(1, digests_df.count() // (num_counters + 1)))
    )


def misra_gries(
    batches: Iterator[pa.RecordBatch], num_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``num_counters`` digests, each undercounted by at most ``1 / (num_counters + 1)`` of the rows."""
    summary = None
    for batch in batches:
        batch_counts = pa.table(
            {"digest": batch["digest"], "count": np.ones(len(batch), np.int64)}
        )
        merged = pa.concat_tables(
            [summary, batch_counts] if summary else [batch_counts]
        )
        merged = merged.group_by("digest", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > num_counters:
            counts = counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
        summary = pa.table({"digest": merged["digest"], "count": counts}).filter(
            counts > 0
        )
    if summary:
        yield from summary.to_batches()


def _hash_text(fold_case: bool) -> Column:
    text = (
        translate(columns.text(), string.ascii_uppercase, string.ascii_lowercase)
        if fold_case
        else columns.text()
    )
    return unhex(sha2(text, 256))


def _compute_row_digests(docs: DataFrame, fold_case: bool) -> DataFrame:
    """Return each row's ``digest`` and ``entry``, a key that sorts by id and is unique even for repeated rows."""
    row_key = struct("doc_id", monotonically_increasing_id().alias("serial"))
    return materialize(
        docs.select(_hash_text(fold_case).alias("digest"), row_key.alias("entry"))
    )
