"""Approximate nearest neighbours by Euclidean distance, with multi-index hashing of learned binary codes.

Vector tables have an integer ``vec_id`` and an array ``embedding``. Every row is indexed, in shards
of bounded size, and every query is run against every shard, in blocks of bounded size.

Shards are searched in rounds of increasing size. Each query carries a distance bound (``reach``) into the
next round: the distance to its k-th nearest match so far. A single shard rarely holds k close neighbours,
so this bound is what limits the Hamming radius, and with it the buckets probed and the candidates shuffled.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from wickline.llm import arrays, columns
from wickline.llm.multi_index import BinaryEncoder, Points, ShardSearch
from wickline.llm.steps import settle

# Takes a shard, queries and their distance bounds, and returns the columns of ``_MATCHES_SCHEMA``.
SearchFunction = Callable[[Points, Points, np.ndarray], list[np.ndarray]]

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_ROUND_GROWTH_FACTOR = 4
_VALID_VECTOR_PREDICATE = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


class VectorIndex:
    """An index of the valid rows of ``vectors``, with ``bits``-bit codes learned on a seeded sample of ``sample_rows``.

    A row is excluded from both indexing and querying if its id or vector is null, if the vector is zero or has
    a null or non-finite component, or if its dimension is not the most common one among the indexed vectors.
    """

    def __init__(
        self,
        vectors: DataFrame,
        bits: int = 128,
        sample_rows: int = 10_000,
        shard_rows: int = 16_384,
        seed: int = 0,
    ):
        if bits % 64 or min(bits, sample_rows, shard_rows) < 1:
            raise ValueError("bits must be a multiple of 64, and all sizes positive")
        dimension_counts = (
            vectors.where(_VALID_VECTOR_PREDICATE)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        self._dimensions, num_rows = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        self._shard_rows = shard_rows
        self._shards = max(1, math.ceil(num_rows / shard_rows))
        sample = columns.bounded_sample(
            self._usable(vectors), sample_rows, lit(seed), "vec_id", "embedding"
        )
        matrix = (
            _embeddings_to_matrix(sample.toArrow()["embedding"])
            if num_rows
            else np.zeros((1, 1))
        )
        self._encoder = BinaryEncoder.fit(matrix, bits, seed=seed)
        # Shard by row position, which also spreads duplicate rows, and materialize to keep the assignment stable.
        shard = pmod(xxhash64(monotonically_increasing_id()), self._shards).cast("int")
        self._points = settle(
            self._coded(self._usable(vectors)).withColumn("shard", shard)
        )

    def search(self, queries: DataFrame, k: int = 10, margin: float = 1.5) -> DataFrame:
        """Return each query's ``k`` approximate nearest rows with a different id, or all of them if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go to the
        smaller id. Duplicate indexed rows are separate candidates, but queries are deduplicated by id, keeping
        the minimum vector. A larger ``margin`` widens the Hamming radius, which improves recall.
        """
        centre = self._encoder.centre
        return self._nearest(
            queries,
            k,
            lambda points, *args: ShardSearch(points, centre, k, margin).search(*args),
        )

    def recall(self, queries: DataFrame, k: int = 10, margin: float = 1.5) -> float:
        """Return the fraction of the true nearest neighbours, found by brute force, that ``search`` also returns."""
        exact = self._nearest(
            queries,
            k,
            lambda points, query_points, _bounds: _brute_force_search(
                points, query_points, k
            ),
        )
        approximate = (
            self.search(queries, k, margin)
            .select("query_id", "vec_id", lit(1).alias("hit"))
            .distinct()
        )
        hit_rate = (
            exact.join(approximate, ["query_id", "vec_id"], "left")
            .agg(avg(zeroifnull("hit")))
            .first()[0]
        )
        return 1.0 if hit_rate is None else hit_rate

    def _usable(self, vectors: DataFrame) -> DataFrame:
        valid_vectors = vectors.where(_VALID_VECTOR_PREDICATE).where(
            size("embedding") == self._dimensions
        )
        return valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")

    def _coded(self, vectors: DataFrame) -> DataFrame:
        encoder = self._encoder

        @arrow_udf("binary")
        def encode_embeddings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in batches:
                codes = encoder.encode(_embeddings_to_matrix(embeddings))
                yield arrays.make_binary_array(
                    codes, np.arange(len(codes) + 1) * codes[0].nbytes
                )

        return vectors.withColumn("code", encode_embeddings("embedding"))

    def _nearest(
        self, queries: DataFrame, k: int, search_fn: SearchFunction
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be positive")
        queries = (
            self._usable(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        queries = settle(self._coded(queries))
        top_k = queries.selectExpr(
            "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
        ).limit(0)
        num_queries, shards_searched = queries.count(), 0
        while shards_searched < self._shards:
            shard_offsets = range(
                shards_searched,
                min(max(1, _ROUND_GROWTH_FACTOR * shards_searched), self._shards),
            )
            distance_bounds = top_k.where(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS reach"
            )
            bounded_queries = queries.join(distance_bounds, "vec_id", "left").fillna(
                {"reach": math.inf}
            )
            matches = self._visit(
                bounded_queries, num_queries, shard_offsets, search_fn
            )
            top_k = settle(_rank_top_k(top_k.drop("rank").union(matches), k))
            shards_searched = shard_offsets.stop
        return top_k

    def _visit(
        self,
        queries: DataFrame,
        num_queries: int,
        shard_offsets: range,
        search_fn: SearchFunction,
    ) -> DataFrame:
        """Return each query's matches in the shards at ``shard_offsets`` from its starting shard.

        The starting shard is a hash of the query id, so even a small round spreads the load over all shards.
        """
        num_blocks = max(
            1,
            math.ceil(
                num_queries * len(shard_offsets) / (self._shards * self._shard_rows)
            ),
        )
        routed_queries = queries.selectExpr(
            "*", f"explode(sequence({shard_offsets[0]}L, {shard_offsets[-1]}L)) AS step"
        ).withColumns(
            {
                "shard": pmod(F.hash("vec_id") + col("step"), self._shards).cast("int"),
                "block": pmod(xxhash64("vec_id"), num_blocks).cast("int"),
            }
        )
        points = self._points.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            matches = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
            if len(shard) and len(query_block):
                matches = search_fn(
                    _points(shard),
                    _points(query_block),
                    query_block["reach"].to_numpy(),
                )
            return pa.table(matches, ["query_id", "vec_id", "score"])

        return (
            points.groupBy("shard", "block")
            .cogroup(routed_queries.groupBy("shard", "block"))
            .applyInArrow(search_shard, _MATCHES_SCHEMA)
        )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _points(table: pa.Table) -> Points:
    codes = arrays.deserialize_records(
        table["code"].combine_chunks(), np.dtype(np.uint64)
    ).reshape(len(table), -1)
    return Points(
        table["vec_id"].to_numpy(), _embeddings_to_matrix(table["embedding"]), codes
    )


def _brute_force_search(points: Points, queries: Points, k: int) -> list[np.ndarray]:
    matches = []
    for query_id, vector in zip(queries.ids, queries.vectors):
        distances = np.linalg.norm(points.vectors - vector, axis=1)
        order = np.lexsort((points.ids, distances))
        nearest = order[points.ids[order] != query_id][:k]
        matches.append(
            (np.full(len(nearest), query_id), points.ids[nearest], distances[nearest])
        )
    return [np.concatenate(column) for column in zip(*matches)]
