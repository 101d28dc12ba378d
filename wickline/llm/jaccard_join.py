"""Exact self-join on the Jaccard similarity of word shingles, using parity sketches.

Similar texts match in more than ``max_skipped`` sketch segments for some size band. Each text can therefore
skip its ``max_skipped`` most frequent segments, which limits skew from boilerplate, and still share a
segment bucket with every match. Buckets with the same minimum text key are merged into one candidate group
(``neighbourhood``). Within a group, the Hamming distance between sketches prunes most pairs, and the
remaining pairs are verified on their shingles.

Candidate pairs are never materialized as rows: each group is compared in tiles of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
)

from wickline.llm import arrays, columns
from wickline.llm.parity_sketches import JaccardBound, ShingleSets
from wickline.llm.shared_keys import find_shared_keys
from wickline.llm.steps import settle
from wickline.operators.components import connected_components, union_edges
from wickline.operators.skew import lookup_join, with_group_totals

_LINKS_SCHEMA = "a binary, b binary, similarity double"
_SLICE_BYTES = 2 << 20
_INITIAL_CANDIDATES = 8
# Minimum size assigned to a text, which bounds the number of pairs in a tile.
_MIN_TEXT_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``words`` words is a
    single shingle, and a text without words never matches. A tile has two blocks of about ``block_bytes``.
    """

    words: int = 5
    threshold: float = 0.8
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if min(self.words, self.block_bytes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words and block_bytes must be positive, and threshold above 0 and at most 1"
            )

    def shingle_count(self, text: Column) -> Column:
        return arrays.make_text_udf(
            lambda texts: pa.array(ShingleSets.of(texts, self.words).sizes), "long"
        )(text)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    ``original_id`` is the minimum id among its matching exact duplicates, which represents it in
    ``find_similar_pairs``. Duplicate rows are preserved. Rows with null ids match like any others, but null
    is the ``component_id`` only if the group has no other id.
    """
    doc_keys = settle(
        _select_document_keys(
            docs, config.shingle_count(columns.text()).alias("n_shingles")
        )
    )
    return _with_group_leaders(doc_keys, docs, config).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "coalesce(original_id, doc_id) AS original_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``: a row whose id is the ``component_id``."""
    leaders = _with_group_leaders(
        settle(_select_document_keys(docs)), docs, config
    ).select("leader.doc_id", "leader.digest")
    packed_docs = columns.pack_columns(
        docs, doc_id=columns.null_safe_doc_id(), digest=columns.text_digest()
    )
    return columns.unpack_columns(
        packed_docs.withColumn(
            "repeat",
            row_number().over(Window.partitionBy("doc_id", "digest").orderBy("doc_id")),
        )
        .where("repeat = 1")
        .join(
            leaders.withColumn("doc_id", columns.null_safe_doc_id()).distinct(),
            ["doc_id", "digest"],
            "left_semi",
        )
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair of distinct texts as ``doc_id`` <= ``other_id``, with their ``similarity``.

    Exact duplicates are represented by their minimum id. A dense group has quadratically many pairs, which
    ``near_duplicate_groups`` avoids materializing.
    """
    texts = _deduplicate_texts(_select_document_keys(docs))
    members, member_texts = _build_candidate_groups(docs, texts, config)
    edges = _compare_candidates(
        members.withColumn("is_settled", lit(False)),
        member_texts,
        config,
        spanning_only=False,
    )
    edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
    ).distinct()
    for endpoint in ("a", "b"):
        edges = edges.join(
            texts.selectExpr(f"digest AS {endpoint}", f"doc_id AS {endpoint}_id"),
            endpoint,
        )
    return edges.selectExpr(
        "least(a_id, b_id) AS doc_id", "greatest(a_id, b_id) AS other_id", "similarity"
    )


def _select_document_keys(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    keys = [columns.text_digest().alias("digest"), columns.text_key().alias("text_key")]
    weight = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("weight")
    return docs.select(
        "doc_id", *keys, weight, columns.has_words().alias("has_words"), *extra_cols
    )


def _deduplicate_texts(doc_keys: DataFrame) -> DataFrame:
    by_text = doc_keys.where("has_words").groupBy("digest", "text_key", "weight")
    return settle(
        by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _with_group_leaders(
    doc_keys: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add ``leader`` (the ``doc_id`` and ``digest`` of the group's first row) and a nullable ``original_id``."""
    texts = _deduplicate_texts(doc_keys)
    components = _find_connected_components(
        *_build_candidate_groups(docs, texts, config), config
    )
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "digest")
    texts = texts.join(components, "digest", "left").withColumn(
        "component", coalesce("component", "digest")
    )
    leaders = with_group_totals(
        texts, ["component"], "digest", leader=(F.min, sort_key), size=(F.sum, "copies")
    )
    leaders = settle(
        leaders.where("size > 1").selectExpr(
            "digest", "leader", "doc_id AS original_id"
        )
    )
    return lookup_join(doc_keys, leaders, "digest", "doc_id", "left").withColumn(
        "leader", coalesce("leader", sort_key)
    )


def _build_candidate_groups(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each ``neighbourhood`` and their texts. A group's ``pivot`` is its minimum ``digest``."""
    bound = JaccardBound(config.threshold)
    shingle_size = config.words
    keys_per_byte = (1 - config.threshold) / config.threshold / 3
    segments = find_shared_keys(
        docs,
        lambda batch: bound.segments(ShingleSets.of(batch, shingle_size)),
        keys_per_byte,
    )

    sketch_window = Window.partitionBy("text_key", "tag")
    max_skipped = shiftright("tag", 1)
    candidates = settle(
        segments.withColumn("shared", count("*").over(sketch_window)).where(
            col("shared") > max_skipped
        )
    )
    members = (
        with_group_totals(
            candidates,
            ["key"],
            "text_key",
            texts=(F.sum, lit(1)),
            neighbourhood=(F.min, "text_key"),
        )
        .withColumn(
            "place", dense_rank().over(sketch_window.orderBy(desc("texts"), "key"))
        )
        .where((col("place") > max_skipped) & (col("texts") > 1))
        .select("text_key", "neighbourhood")
        .distinct()
        .join(texts, "text_key")
    )
    aggregations = {"size": (F.sum, lit(1)), "pivot": (F.min, "digest")}
    members = settle(
        with_group_totals(
            settle(members), ["neighbourhood"], "digest", **aggregations
        ).where("size > 1")
    )

    member_keys = members.select(
        columns.null_safe_doc_id().alias("doc_id"), "text_key", "digest"
    ).distinct()
    member_texts = (
        docs.select(columns.null_safe_doc_id(), columns.text_key(), columns.text())
        .toDF("doc_id", "text_key", "text")
        .join(member_keys.hint("merge"), ["doc_id", "text_key"])
        .dropDuplicates(["doc_id", "text_key", "digest"])
    )
    return members.select("neighbourhood", "digest", "weight", "pivot"), settle(
        member_texts.select("digest", "text")
    )


def _find_connected_components(
    members: DataFrame, member_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``digest`` that has a match.

    Every member is first compared with its pivot, which connects a group of near-duplicates in linear time.
    Comparisons within each candidate group's largest component can then be skipped.
    """
    pivot_edges = _compare_candidates(
        members.withColumn("is_settled", expr("digest <> pivot")), member_texts, config
    )
    labels = settle(connected_components(pivot_edges)).toDF("digest", "component")
    non_pivots = members.where("digest <> pivot").join(labels, "digest", "left")
    non_pivots = settle(
        non_pivots.withColumn("component", coalesce("component", "digest"))
    )
    largest = settle(
        non_pivots.groupBy("neighbourhood", "component")
        .count()
        .groupBy("neighbourhood")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            count("*").alias("components"),
        )
        .where("components > 1")
    )
    non_pivots = lookup_join(non_pivots, largest, "neighbourhood", "digest").withColumn(
        "is_settled", expr("component = largest")
    )
    return settle(
        connected_components(
            pivot_edges.union(_compare_candidates(non_pivots, member_texts, config))
        )
    ).toDF("digest", "component")


def _compare_candidates(
    members: DataFrame,
    member_texts: DataFrame,
    config: SimilarityConfig,
    spanning_only: bool = True,
) -> DataFrame:
    """Return the similarity edges within each candidate group, skipping pairs where both are ``is_settled``.

    Unsettled (``open``) members are hash-partitioned into blocks, and settled members into subsequent blocks.
    A tile pairs an open block with itself or with a later block.
    """
    members_with_sizes = with_group_totals(
        members,
        ["neighbourhood"],
        "digest",
        open=(F.sum, expr("IF(is_settled, 0, weight)")),
        settled=(F.sum, expr("IF(is_settled, weight, 0)")),
    )
    tiles = (
        members_with_sizes.withColumns(
            {name: ceil(col(name) / config.block_bytes) for name in ("open", "settled")}
        )
        .withColumn(
            "block",
            expr(
                "IF(is_settled, open + pmod(hash(digest), settled), pmod(hash(digest), open))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, IF(is_settled, open, open + settled) - 1))"),
        )
        .join(member_texts.hint("merge"), "digest")
        .selectExpr(
            "xxhash64(neighbourhood, least(block, other), greatest(block, other)) AS tile",
            "int(sign(block - other)) AS side",
            "digest",
            "text",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_tile_links(batch, config, spanning_only)
            for batch in _rebatch_by_tile(batches)
        )

    return settle(
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(find_edges, _LINKS_SCHEMA)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile into small batches without splitting any tile."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_starts = arrays.find_run_offsets(batch["tile"].to_numpy())[:-1]
        for chunk in arrays.iter_slices(
            arrays.byte_view(batch["text"])[1][tile_starts], _SLICE_BYTES
        ):
            yield batch[tile_starts[chunk.start] : tile_starts[chunk.stop]]
        pending = [batch[tile_starts[-1] :]]
    yield from pending


def _find_tile_links(
    batch: pa.RecordBatch, config: SimilarityConfig, spanning_only: bool
) -> pa.RecordBatch:
    bound = JaccardBound(config.threshold)
    shingle_sets = ShingleSets.of(batch["text"], config.words)
    sides = batch["side"].to_numpy()
    edges = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start, stop in pairwise(
        arrays.find_run_offsets(batch["tile"].to_numpy()).tolist()
    ):
        tile = shingle_sets.take(np.arange(start, stop))
        for probe, matches, similarities in _verify_candidates(
            tile, sides[start:stop], bound, spanning_only
        ):
            edges.append(
                (np.full(len(matches), start + probe), start + matches, similarities)
            )
    left, right, similarities = map(np.concatenate, zip(*edges))
    digests = batch["digest"]
    return pa.record_batch(
        {"a": digests.take(left), "b": digests.take(right), "similarity": similarities}
    )


def _verify_candidates(
    shingle_sets: ShingleSets,
    sides: np.ndarray,
    bound: JaccardBound,
    spanning_only: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield a tile's edges in chunks of (probe index, matching indices, similarities).

    With ``spanning_only`` the edges form a spanning forest: sets that are already connected are not verified,
    and a set gets one edge to each component. Candidates are verified in chunks that start small and double,
    since a single edge may make most of the remaining checks unnecessary.
    """
    sizes = shingle_sets.sizes
    roots = np.arange(len(sides))
    first_candidate, num_probes = np.searchsorted(sides, [0, 1])
    for probe, candidates in bound.candidates(
        shingle_sets, num_probes, first_candidate
    ):
        chunk_size = _INITIAL_CANDIDATES
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            chunk = candidates[:chunk_size]
            candidates = candidates[chunk_size:]
            chunk_size = 2 * chunk_size
            overlaps = shingle_sets.overlaps(probe, chunk)
            size_sums = sizes[probe] + sizes[chunk]
            matched = np.flatnonzero(bound.allows(size_sums, size_sums - 2 * overlaps))
            if spanning_only:
                matched = matched[
                    np.unique(roots[chunk[matched]], return_index=True)[1]
                ]
                union_edges(roots, np.full(len(matched), probe), chunk[matched])
            yield probe, chunk[matched], (overlaps / (size_sums - overlaps))[matched]
