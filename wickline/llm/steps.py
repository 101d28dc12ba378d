"""Checkpoint a step of a long job, so that its result survives executor loss and its shuffle files are cleaned up."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickline.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete an action's shuffle files when it finishes, rather than at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete the shuffle files used to compute it."""
    with releasing_shuffles(df.sparkSession):
        # A DataFrame captures this setting when it is created, so build a new one.
        return materialize(df.select("*"))
