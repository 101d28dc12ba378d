"""Spark session setup, plus checkpointing and caching helpers for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimise skewed joins even when that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window stages cost far more per byte than Spark assumes when it coalesces small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Loads and streaming jobs run more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("wickline").config(
        map=_SPARK_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/wickline-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so the result survives executor loss."""
    sc = frame.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(frame.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist().count()
    try:
        yield frame
    finally:
        frame.unpersist()
