"""Line-level deduplication across documents, using an LSM-style index of sorted runs.

A line's key is the line with surrounding ASCII whitespace stripped and A to Z lowercased. The index maps
the 128-bit hash of each key to the largest few ids of the documents that contain it, which is enough to
determine whether the line is common and which document keeps it.

A run is a Parquet table, bucketed and sorted by hash, so it can be joined without a shuffle. Each batch
of documents is sort-merge anti-joined with the existing runs, and the unresolved lines are written as a
new run. When a level is full, its runs are compacted into one run at the next level.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    size,
    sort_array,
)

from wickline.llm import arrays, columns
from wickline.llm.steps import releasing_shuffles, settle
from wickline.operators.skew import lookup_join
from wickline.session import resolve_output_dir, shuffle_partitions
from wickline.sources.files import Folder

_RUN_SCHEMA = "line binary, holders array<long>"
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_SLICE_BYTES = 4 << 20


def remove_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20, batches: int = 4
) -> DataFrame:
    """Load ``docs`` into a temporary index in ``batches``, and return the result of ``LineIndex.clean``.

    Batches are added in descending id order, so that common lines resolved by early runs need no later updates.
    """
    temp_dir = Folder(docs.sparkSession, resolve_output_dir(docs.sparkSession, None))
    index = LineIndex(docs.sparkSession, temp_dir.root, min_documents, min_length)
    occurrences = index.sightings(docs)
    quantiles = [batch / batches for batch in range(batches)]
    boundaries = (
        occurrences.agg(approx_percentile("doc_id", quantiles)).first()[0] or []
    )
    for high, low in pairwise(
        [2**63, *sorted({columns.MIN_DOC_ID, *boundaries[1:]}, reverse=True)]
    ):
        index.add(occurrences.where(col("doc_id").between(low, high - 1)))
    cleaned = index.clean(docs, occurrences)
    temp_dir.remove("")
    return cleaned


class LineIndex:
    """An incremental index of line hashes, persisted in ``folder`` so that later jobs can reopen it.

    A line is common if its key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. Rows with the same id count as one document, and a null id sorts first. Batches can be added in
    any order, and adding is idempotent, so an interrupted job can be rerun. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 3,
        min_length: int = 20,
        runs_per_level: int = 3,
    ):
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "min_documents must be at least 1, and runs_per_level at least 2"
            )
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._runs_per_level = runs_per_level
        self._min_documents = min_documents
        self._min_length = min_length
        self._made_here: set[str] = set()
        thresholds = {"min_documents": min_documents, "min_length": min_length}
        self._state = {
            "version": 0,
            "rule": thresholds,
            "buckets": shuffle_partitions(spark),
            "levels": {},
        }
        if versions := [
            path
            for path in self._folder.children("_versions")
            if path.endswith(".json")
        ]:
            self._state = json.loads(self._folder.read_text(versions[-1]))
        if self._state["rule"] != thresholds:
            raise ValueError(
                f"The index in {folder} was built with {self._state['rule']}"
            )

    @property
    def levels(self) -> dict[str, int]:
        """Mapping from run name to compaction level."""
        return dict(self._state["levels"])

    def sightings(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``line`` hashes per ``doc_id`` and ``text_key``, for ``add`` and ``clean``.

        Lines whose key is shorter than ``min_length`` are skipped.
        """
        hash_lines_udf = arrays.make_text_udf(
            partial(_compute_distinct_line_hashes, min_length=self._min_length),
            "array<binary>",
        )
        occurrences = docs.select(
            explode(hash_lines_udf(columns.text())).alias("line"),
            columns.null_safe_doc_id().alias("doc_id"),
            columns.text_key().alias("text_key"),
        )
        return settle(occurrences.distinct())

    def add(self, occurrences: DataFrame) -> None:
        """Add a batch as a new run, and compact any levels that become full."""
        self._publish(self.unsettled(occurrences), level=0, replaced=[])
        level = 0
        while (
            len(
                runs := [
                    run for run, run_level in self.levels.items() if run_level == level
                ]
            )
            >= self._runs_per_level
        ):
            level += 1
            self._publish(self._merged(runs), level, replaced=runs)

    def unsettled(self, occurrences: DataFrame) -> DataFrame:
        """Return the batch's unresolved lines with their largest document ids (``holders``).

        A line is resolved if an existing run records it as common and kept by an equal or larger id.
        """
        lines = (
            occurrences.withColumn(
                "place",
                dense_rank().over(Window.partitionBy("line").orderBy(desc("doc_id"))),
            )
            .where(col("place") <= self._min_documents)
            .groupBy("line")
            .agg(sort_array(collect_set("doc_id"), asc=False).alias("holders"))
            .repartition(self._state["buckets"], "line")
        )
        for run in self.levels:
            common_lines = (
                self._common(self._read(run))
                .withColumnRenamed("line", "settled")
                .hint("merge")
            )
            lines = lines.join(
                common_lines,
                expr("line = settled AND holders[0] <= keeper"),
                "left_anti",
            )
        return lines

    def clean(self, docs: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Remove each common line from ``text``. The document with the largest id containing it keeps all its copies.

        Adds ``n_lines``, counted before removal, and ``n_dropped``. A null or empty text counts as one empty line.
        """
        common_lines = settle(self._common(self._merged(list(self.levels))))
        removals = settle(
            lookup_join(occurrences, common_lines, "line", spread_by="doc_id")
            .where("doc_id < keeper")
            .groupBy("doc_id", "text_key")
            .agg(collect_list("line").alias("lines"))
        )
        min_length = self._min_length

        @arrow_udf(_CLEANED_SCHEMA)
        def remove_lines_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, line_hashes in batches:
                for chunk in arrays.iter_slices(
                    arrays.byte_view(texts)[1], _SLICE_BYTES
                ):
                    yield _remove_lines(texts[chunk], line_hashes[chunk], min_length)

        cleaned = (
            columns.pack_non_text_columns(
                docs, doc_id=columns.null_safe_doc_id(), text_key=columns.text_key()
            )
            .join(removals.hint("merge"), ["doc_id", "text_key"], "left")
            .select("row", remove_lines_udf("text", "lines").alias("cleaned"))
        )
        return columns.unpack_columns(
            cleaned.select("row", "cleaned.*"), "text", "n_lines", "n_dropped"
        )

    def _common(self, entries: DataFrame) -> DataFrame:
        return entries.where(size("holders") >= self._min_documents).selectExpr(
            "line", "holders[0] AS keeper"
        )

    def _merged(self, runs: list[str]) -> DataFrame:
        """Sort-merge join the runs, lowest level first. Spark 4.1 infers the wrong partitioning for their union."""
        top_doc_ids = sort_array(
            expr("array_union(ifnull(holders, array()), ifnull(others, array()))"),
            asc=False,
        )

        def merge(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = left.join(
                right.toDF("line", "others").hint("merge"), "line", "full"
            )
            return joined.select(
                "line", F.slice(top_doc_ids, 1, self._min_documents).alias("holders")
            )

        tables = [self._read(run) for run in sorted(runs, key=self.levels.get)]
        return (
            reduce(merge, tables)
            if tables
            else self._spark.createDataFrame([], _RUN_SCHEMA)
        )

    def _read(self, run: str) -> DataFrame:
        """Read a run by temporarily registering it as a table, since Spark only gets bucketing from the catalog."""
        table = f"run_{uuid.uuid4().hex}"
        bucket_spec = f"CLUSTERED BY (line) SORTED BY (line) INTO {self._state['buckets']} BUCKETS"
        location = self._folder.location(run).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            return self._spark.table(table).select("line", "holders")
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _publish(self, entries: DataFrame, level: int, replaced: list[str]) -> None:
        run = f"run_{uuid.uuid4().hex}"
        with releasing_shuffles(self._spark):
            writer = entries.write.bucketBy(self._state["buckets"], "line").sortBy(
                "line"
            )
            writer.saveAsTable(run, format="parquet", path=self._folder.location(run))
        self._spark.sql(f"DROP TABLE {run}")

        levels = {
            name: run_level
            for name, run_level in self.levels.items()
            if name not in replaced
        } | {run: level}
        state = self._state | {"version": self._state["version"] + 1, "levels": levels}
        self._folder.publish_text(
            f"_versions/{state['version']:012d}.json", json.dumps(state)
        )
        self._state = state
        self._made_here.add(run)
        for old_run in self._made_here.intersection(replaced):
            self._folder.remove(old_run)


def _hash_line(line: bytes, min_length: int) -> bytes | None:
    key = line.strip().lower()
    return xxhash.xxh3_128_digest(key) if len(key.decode()) >= min_length else None


def _split_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist())


def _compute_distinct_line_hashes(texts: pa.Array, min_length: int) -> pa.Array:
    hashes = [
        sorted({_hash_line(line, min_length) for line in lines} - {None})
        for lines in _split_lines(texts)
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _remove_lines(texts: pa.Array, removals: pa.Array, min_length: int) -> pa.Array:
    cleaned = []
    for lines, hashes in zip(_split_lines(texts), removals.to_pylist()):
        drop_hashes = set(hashes or ())
        kept_lines = (
            [line for line in lines if _hash_line(line, min_length) not in drop_hashes]
            if drop_hashes
            else lines
        )
        cleaned.append(
            (b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return pa.array(
        cleaned,
        pa.struct(
            {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        ),
    )
