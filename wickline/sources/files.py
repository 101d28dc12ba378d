"""Hadoop file system operations that Spark's reader and writer do not provide."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def location(self, path: str) -> str:
        return f"{self.root}/{path}"

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._path(path))

    def children(self, path: str = "") -> list[str]:
        """List the files and directories directly under ``path``, or return an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else []
        )
        return sorted(
            posixpath.join(path, status.getPath().getName()) for status in statuses
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file by renaming a temporary file. Fail if the target already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location(path)} was written by another job")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def _path(self, path: str):
        return self._path_class(self.location(path))
