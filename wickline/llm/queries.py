"""Reports that run the corpus operators on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Reports return digests instead of texts, so that two runs are
cheap to compare. A fifth of the documents are excluded from classifier training and marked ``held_out``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from wickline.llm import (
    bpe,
    columns,
    exact_dedup,
    jaccard_join,
    language,
    line_dedup,
    mixing,
    neighbours,
    quality,
    sharding,
    substring_dedup,
)
from wickline.session import materialize, resolve_output_dir

QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have a non-null id and are not held out."""
    return df.where(_fold_id() != 0)


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources in sorted order, with the null source last."""
    weight = "(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight"
    return docs.select("source").distinct().selectExpr("source", weight)


def load_word_codec(tokenizer_dir: str | None = None) -> bpe.Codec:
    """The vocabulary ``word_bpe_49k.json`` of a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.Codec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with at most three epochs per source."""
    docs = read_corpus_table(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", columns.word_count().alias("size"))
    )
    mixed = mixing.mix_sources(sizes, assign_cyclic_weights(sizes), size=col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and of the decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), load_word_codec(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 40 shuffled shards balanced by row count, and report each document's shard and slot."""
    sharded_docs = sharding.write_shards(
        read_corpus_table(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        shards=40,
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    return substring_dedup.remove_repeated_substrings(
        _read_texts(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.VectorIndex(vectors).search(
        vectors.where("vec_id % 100 = 0"), k=10
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_corpus_table(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.train_language_model(filter_training_rows(docs))
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with the same text, ignoring ASCII case."""
    duplicates = exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by a Jaccard similarity of at least 0.85 on four-word shingles."""
    config = jaccard_join.SimilarityConfig(words=4, threshold=0.85)
    return jaccard_join.near_duplicate_groups(
        _read_texts(spark, data_dir), config
    ).drop("original_id")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines of 20 or more characters found in at least three documents."""
    cleaned = line_dedup.remove_common_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text, and flag whether it meets ``QUALITY_THRESHOLD``."""
    docs = _read_texts(spark, data_dir)
    model = quality.train_quality_model(
        docs, filter_training_rows(read_corpus_table(spark, data_dir, "labels"))
    )
    scored = docs.select(
        "doc_id", _is_held_out(), quality.quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _fold_id() -> Column:
    return crc32(col("doc_id").cast("string")) % 5


def _is_held_out() -> Column:
    return _fold_id().eqNullSafe(0).alias("held_out")
