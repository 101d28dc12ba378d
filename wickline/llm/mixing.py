"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame functions.

The mix consists of blocks with equal token counts. Each successive block is allocated to the source with
the highest quotient ``target / (2 * blocks allocated + 1)``. Shards are filled in that order, so every
shard has integer quotas that follow the weights.

Each source's documents are concatenated in a seeded random order and split into blocks, and each shard
takes its quota of the next blocks. An exhausted source starts a new epoch, so no document is repeated
until all of that source's documents have been sampled.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wickline.llm import columns
from wickline.session import materialize, shuffle_partitions

# The block size shrinks until the smallest target spans this many blocks, limiting its rounding error to about 1%.
_MIN_BLOCKS_PER_SOURCE = 100


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int = 64,
    blocks_per_shard: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Select the token ranges of each document to include in the mix.

    ``docs`` and ``weights`` both have a ``source`` column, where null is a valid source, and ``weights`` has
    a ``weight`` column. Sources without a positive weight are not sampled. ``size`` is a document's token
    count and defaults to its word count. The mix contains the fraction ``share`` of all tokens, with each
    source capped at ``max_repeats`` epochs; any shortfall is redistributed to the other sources by weight.
    A shard has about ``blocks_per_shard`` blocks, or more and smaller ones if a small source would otherwise
    be lost to rounding.

    Adds ``size``, the source's ``source_size`` and ``target``, ``taken`` (tokens sampled, including repeats),
    and ``pieces``: structs of ``shard``, ``first`` token and number of ``tokens``. Duplicate rows count
    separately, and documents without tokens are not sampled. The result is independent of input partitioning.
    """
    if share < 0 or min(max_repeats, shards, blocks_per_shard) < 1:
        raise ValueError(
            "share must not be negative, and max_repeats, shards and blocks_per_shard must be positive"
        )
    # A cell is a range bucket of a source's seeded order. Bucketing keeps a large source from landing in one task.
    cell_bits = (8 * shuffle_partitions(docs.sparkSession)).bit_length()
    token_count = greatest(
        (columns.word_count() if size is None else size).cast("long"), lit(0)
    )
    packed_docs = (
        columns.pack_columns(docs, source=_source_join_key(), size=token_count)
        .withColumn("ticket", xxhash64(lit(seed), "row.doc_id", "size"))
        .withColumn("cell", shiftright("ticket", 64 - cell_bits))
    )
    cells = materialize(
        packed_docs.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    )

    weights_by_source = weights.where("weight > 0").groupBy(
        _source_join_key().alias("source")
    )
    sources = materialize(
        cells.groupBy("source")
        .agg(F.sum("cell_size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
        .withColumns(
            {"weight": zeroifnull("weight"), "cap": col("source_size") * max_repeats}
        )
    )
    sources = sources.withColumn(
        "target", least("cap", col("weight") * _solve_tokens_per_weight(sources, share))
    )
    source_ranges = sources.join(
        _compute_shard_token_ranges(sources, shards, blocks_per_shard), "source", "left"
    )

    cells = (
        cells.withColumn(
            "cell_start",
            _exclusive_running_sum(
                "cell_size", Window.partitionBy("source").orderBy("cell")
            ),
        )
        .join(source_ranges, "source")
        .withColumn("stretches", _filter_overlapping_ranges("cell_start", "cell_size"))
    )
    cell_window = Window.partitionBy("source", "cell").orderBy("ticket")
    assigned_docs = (
        packed_docs.join(cells.hint("merge"), ["source", "cell"])
        .withColumn(
            "start", col("cell_start") + _exclusive_running_sum("size", cell_window)
        )
        .withColumn(
            "pieces",
            transform(
                _filter_overlapping_ranges("start", "size"), _intersect_token_range
            ),
        )
        .withColumn(
            "taken",
            expr("aggregate(pieces, 0L, (total, piece) -> total + piece.tokens)"),
        )
    )
    return columns.unpack_columns(
        assigned_docs, "size", "source_size", "target", "taken", "pieces"
    )


def resample_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row of ``docs`` as often as ``mix_sources`` samples its words, rounded to the nearest integer."""
    packed_docs = columns.pack_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=columns.word_count()
    )
    num_copies = expr("IF(size > 0, int((2 * taken + size) div (2 * size)), 0)")
    mixed = mix_sources(packed_docs, weights, col("size"), **options)
    return columns.unpack_columns(
        mixed.select("row", explode(array_repeat(lit(0), num_copies)))
    )


def apportion_blocks(sources: DataFrame, num_blocks: int, shards: int) -> DataFrame:
    """Allocate ``num_blocks`` blocks to the ``source`` rows with a positive ``target``, shard by shard.

    Returns each ``source`` and ``shard`` with the shard's ``quota`` and the cumulative block count ``dealt``.
    Ties go to the source that sorts first. Rounding each source's share of a slightly smaller total gives a
    lower bound on its allocation, so only about three quotients per source are ranked, regardless of ``num_blocks``.
    """
    active_sources = sources.where("target > 0").select("source", "target")
    num_sources, total_target = active_sources.agg(
        count("*"), zeroifnull(F.sum("target"))
    ).first()

    def round_share(margin: float) -> Column:
        return greatest(
            floor(col("target") / total_target * (col("house") + margin) + 0.5), lit(0)
        )

    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        expr("target / (2 * seat - 1)").desc(), "source"
    )
    return (
        active_sources.withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
        .withColumn("house", expr(f"{num_blocks}L * (shard + 1) div {shards}"))
        .withColumn("sure", round_share(-num_sources / 2 - 1))
        .withColumn("open", col("house") - F.sum("sure").over(shard_window))
        .withColumn(
            "seat",
            explode(sequence(col("sure") + 1, round_share(num_sources / 2 + 1) + 1)),
        )
        .withColumn("won", row_number().over(quotient_window) <= col("open"))
        .groupBy("shard", "source")
        .agg((F.max("sure") + count_if("won")).alias("dealt"))
        .withColumn(
            "quota",
            expr("dealt - lag(dealt, 1, 0) OVER (PARTITION BY source ORDER BY shard)"),
        )
        .select("source", "shard", "quota", "dealt")
    )


def _source_join_key() -> Column:
    """Return ``source`` as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("null"))


def _solve_tokens_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the tokens per unit of weight by water-filling, stopping when no more sources hit their cap.

    Each iteration caps every source that the current value saturates, so few iterations are needed.
    """
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * tokens_per_weight >= col("cap")
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, col("cap")))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(
            tokens_per_weight, (total_tokens * share - capped_tokens) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_shard_token_ranges(
    sources: DataFrame, shards: int, blocks_per_shard: int
) -> DataFrame:
    """For each source, return the token range [``low``, ``high``) assigned to each shard in each epoch."""
    target_stats = (
        sources.where("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    total_target, min_target = (round(value or 0) for value in target_stats)
    block_size = max(
        1,
        min(
            math.ceil(total_target / (shards * blocks_per_shard)),
            min_target // _MIN_BLOCKS_PER_SOURCE,
        ),
    )
    range_expr = "struct(shard, greatest(low - passed, 0) AS low, least(high - passed, source_size) AS high)"
    return (
        apportion_blocks(sources, round(total_target / block_size), shards)
        .join(sources, "source")
        .selectExpr(
            "*",
            f"(dealt - quota) * {block_size} AS low",
            f"least(dealt * {block_size}, cap) AS high",
        )
        .where("low < high")
        .withColumn(
            "passed",
            expr("explode(sequence(low - low % source_size, high - 1, source_size))"),
        )
        .groupBy("source")
        .agg(sort_array(collect_list(expr(range_expr))).alias("stretches"))
    )


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)


def _filter_overlapping_ranges(start: str, size: str) -> Column:
    overlaps = (
        f"each -> greatest(each.low, {start}) < least(each.high, {start} + {size})"
    )
    return expr(f"coalesce(filter(stretches, {overlaps}), array())")


def _intersect_token_range(stretch: Column) -> Column:
    first_token = greatest(stretch["low"] - col("start"), lit(0))
    token_count = least(stretch["high"] - col("start"), col("size")) - first_token
    return struct(
        stretch["shard"].alias("shard"),
        first_token.alias("first"),
        token_count.alias("tokens"),
    )
