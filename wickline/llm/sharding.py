"""Shuffle a corpus into shards with a two-pass external shuffle, using only DataFrame functions.

The first pass partitions the rows by a seeded hash into buckets that fit in a task's memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenated, the buckets form a uniformly random permutation
of the corpus, which is split into shards balanced by row count. The texts cross the network only once.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    to_json,
    xxhash64,
    zeroifnull,
)

from wickline.llm import columns
from wickline.operators.skew import broadcast_if_small
from wickline.session import materialize

# Per-row memory overhead in a bucket, excluding the text. Most of it is used to compute the row's position.
_ROW_BYTES = 256
_COPIES_PER_ROW = 10_000


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` as Parquet to ``shard=N`` in a new ``output_dir``, and read it back.

    Each file holds consecutive slots in order. An empty shard has no partition directory.
    """
    sharded_docs = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(output_dir)


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its ``slot`` within that shard, numbered consecutively from 0.

    Shard row counts differ by at most one. Every row gets a unique position, including duplicates and rows
    with a null id or text. The order depends only on the ids, texts and parameters. There is one task
    per ``bucket_bytes`` of data, so on a large corpus increase it in line with executor memory.
    """
    if min(shards, bucket_bytes) < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    hashed_rows = columns.pack_columns(
        docs, ticket=xxhash64(lit(seed), "doc_id", "text")
    )
    row_bytes = zeroifnull(octet_length("row.text")) + _ROW_BYTES
    hash_stats = materialize(
        hashed_rows.groupBy("ticket").agg(
            count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        )
    )
    total_rows, total_bytes, max_copies = (
        value or 0
        for value in hash_stats.agg(
            F.sum("copies"), F.sum("bytes"), F.max("copies")
        ).first()
    )
    num_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    bucket = pmod(xxhash64("ticket", "copy"), num_buckets).cast("int").alias("bucket")

    bucket_layout = (
        _explode_copies(hash_stats.withColumn("first", lit(0).cast("long")), max_copies)
        .groupBy(bucket)
        .count()
        .selectExpr(
            "bucket",
            "int(count) AS size",
            "sum(count) OVER (ORDER BY bucket) - count AS start",
        )
        .repartitionById(num_buckets, "bucket")
    )
    sharded_rows = (
        _with_copy_index(hashed_rows, hash_stats, max_copies)
        .withColumn("bucket", bucket)
        .repartitionById(num_buckets, "bucket")
        .withColumn(
            "item",
            row_number().over(Window.partitionBy("bucket").orderBy("ticket", "copy")),
        )
        .join(with_fisher_yates(bucket_layout, seed).hint("merge"), "bucket")
        .selectExpr("row", "start + element_at(places, item) AS position")
        .withColumn("shard", expr(f"int(position * {shards} div {max(total_rows, 1)})"))
        .withColumn(
            "slot",
            expr(f"position - (shard * {total_rows}L + {shards - 1}) div {shards}"),
        )
    )
    return columns.unpack_columns(sharded_rows, "shard", "slot")


def with_fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``: the final position of each of a ``bucket``'s ``size`` items after a Fisher-Yates shuffle.

    Step ``i``, counting down, swaps position ``i`` with a seeded random position from 0 to ``i``. SQL would copy
    the array on every swap, so each item is traced by pointer jumping instead, which gives the same permutation
    in O(n log n). An item visits a position at the start, or when a step swaps it there. If a later step draws
    that position, the item ends at that step's position. Otherwise the position's own step moves it to its next visit.
    """
    random_index_sql = f"int(pmod(xxhash64({seed}L, bucket, visit), visit + 1))"
    visit_lambda = f"visit -> struct(IF(visit < size, {random_index_sql}, visit - size) AS place, visit)"
    # A link is either the item's next visit or the bitwise complement of its final position.
    link_sql = "IF(get(visits, at - 1).place = each.place, ~get(visits, at - 1).visit, each.place)"
    link_lambda = f"(each, at) -> struct(each.visit AS visit, {link_sql} AS link)"
    pointer_jump_lambda = (
        "(chain, doubling) -> transform(chain, link -> IF(link < 0, link, chain[link]))"
    )
    return (
        buckets.withColumn(
            "visits",
            expr(f"sort_array(transform(sequence(0, 2 * size - 1), {visit_lambda}))"),
        )
        .withColumn("links", expr(f"sort_array(transform(visits, {link_lambda})).link"))
        .withColumn(
            "links",
            expr(
                f"aggregate(sequence(0, ceil(log2(size))), links, {pointer_jump_lambda})"
            ),
        )
        .withColumn(
            "places", expr("transform(slice(links, size + 1, size), link -> ~link)")
        )
        .drop("visits", "links")
    )


def _with_copy_index(
    hashed_rows: DataFrame, hash_stats: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``copy``, an index among rows with the same hash (``ticket``), so duplicates are bucketed independently."""
    zero_indexed_rows = hashed_rows.withColumn("copy", lit(0).cast("long"))
    if max_copies <= 1:
        return zero_indexed_rows
    duplicate_hashes = broadcast_if_small(
        hash_stats.where("copies > 1").select("ticket")
    )
    preceding_window = (
        Window.partitionBy("ticket")
        .orderBy(to_json("row"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicate_counts = (
        hashed_rows.join(duplicate_hashes, "ticket", "left_semi")
        .groupBy("ticket", "row")
        .agg(count("*").alias("copies"))
        .withColumn("first", zeroifnull(F.sum("copies").over(preceding_window)))
    )
    return zero_indexed_rows.join(duplicate_hashes, "ticket", "left_anti").unionByName(
        _explode_copies(duplicate_counts, max_copies)
    )


def _explode_copies(row_counts: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from ``first``. Large counts are split across tasks to avoid skew."""
    chunks = row_counts.withColumn(
        "run", expr(f"explode(sequence(first, first + copies - 1, {_COPIES_PER_ROW}))")
    )
    if max_copies > _COPIES_PER_ROW:
        chunks = chunks.repartition(
            math.ceil(max_copies / _COPIES_PER_ROW), "ticket", "run"
        )
    copy_index = expr(
        f"explode(sequence(run, least(run + {_COPIES_PER_ROW}, first + copies) - 1))"
    )
    return chunks.withColumn("copy", copy_index).drop("first", "copies", "run")
