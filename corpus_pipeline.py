"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work FOLDER]

The data folder must contain ``documents.parquet`` and ``labels.parquet``, and ``TOKENIZER_DIR`` must point to
the vocabulary directory. Every stage except the last preserves its input schema.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from wickline.llm import bpe, exact_dedup, jaccard_join, mixing, quality, queries
from wickline.llm.steps import releasing_shuffles
from wickline.session import build_session, resolve_output_dir
from wickline.sources.files import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents that score below the threshold."""
    labels = queries.filter_training_rows(
        queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.where(
        quality.quality_score(quality.train_quality_model(docs, labels))
        >= queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, to match the cyclic source weights 1, 2, 3, 1, ..."""
    return mixing.resample_documents(docs, queries.assign_cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count and the SHA-256 digest of the decoded text."""
    encoded_df = bpe.round_trip(docs, queries.load_word_codec())
    summary_columns = {
        "n_tokens": size("ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, checkpointing each stage's output as a Parquet table.

    With a ``work_dir``, all tables are kept there and an interrupted run resumes after its last committed stage.
    Otherwise they go to a new subdirectory of the shared directory, and each is deleted once the next is committed.
    """
    folder = Folder(spark, resolve_output_dir(spark, work_dir))
    previous_table = None
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        table = _get_committed_table(folder, name, sf_dir) or _write_table(
            stage(spark, docs, sf_dir), folder, name, sf_dir
        )
        if previous_table and not work_dir:
            folder.remove(previous_table)
        docs = spark.read.parquet(folder.location(table))
        previous_table = table
    return docs


def _get_committed_table(folder: Folder, name: str, sf_dir: str) -> str | None:
    if not folder.exists(f"{name}.json"):
        return None
    manifest = json.loads(folder.read_text(f"{name}.json"))
    if manifest["data"] != sf_dir:
        raise ValueError(
            f"{folder.root} holds the stages of other data, {manifest['data']}"
        )
    return manifest["table"]


def _write_table(df: DataFrame, folder: Folder, name: str, sf_dir: str) -> str:
    """Write a new table on each attempt. It is committed only once the manifest ``<name>.json`` points to it."""
    spark = df.sparkSession
    table = f"{name}-{uuid.uuid4().hex}"
    with releasing_shuffles(spark):
        df.write.parquet(folder.location(table))
    row_count = spark.read.parquet(folder.location(table)).count()
    folder.publish_text(
        f"{name}.json", json.dumps({"data": sf_dir, "table": table, "rows": row_count})
    )
    return table


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the tokens")
    parser.add_argument(
        "--work",
        metavar="FOLDER",
        help="keep each stage's table here, and resume from those",
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.work).write.parquet(options.output)
