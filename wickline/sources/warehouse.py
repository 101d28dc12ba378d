"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but readers must never see a partial load. Each write therefore goes
to a new directory, and a commit publishes a small JSON manifest listing the directories of each table.
A job that fails before committing leaves the tables unchanged. Only one writer at a time is supported.
A concurrent writer fails on commit, unless both commit simultaneously on a store whose renames overwrite.
"""

from __future__ import annotations

import bisect
import copy
import dataclasses
import json
import logging
import posixpath
import time
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wickline.operators.merging import latest_per_key
from wickline.schemas import Table, fields
from wickline.sources.files import Folder

logger = logging.getLogger(__name__)

_VERSION_FILE_TEMPLATE = "_versions/{:012d}.json"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_MAX_CONCURRENT_WRITES = 8
_DELTA_FIELDS = fields(_version="bigint", _deleted="boolean")
# Lookups on clustered tables read whole Parquet pages, so limit pages to a tenth of the default row count.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


@dataclass(frozen=True)
class TableWrite:
    """A pending write: the rows for a table and the partitions they overwrite (``None`` for all)."""

    table: Table
    rows: DataFrame | None
    replaces: Collection[str] | None
    amends: bool = False


def append(table: Table | str, rows: DataFrame) -> TableWrite:
    """Build a write that appends rows to a table, creating the table if it does not exist."""
    return replace(table, rows, partitions=())


def build_delta_write(
    table: Table, rows: DataFrame, deleted: DataFrame | None = None
) -> TableWrite:
    """Build a write that upserts ``rows`` on the table's primary key and deletes the stored rows in ``deleted``.

    Only the changed rows are written. They are merged on read until the partition is compacted.
    """
    rows = _select_table_columns(rows, table).withColumn("_deleted", lit(False))
    if deleted is not None:
        rows = rows.union(
            _select_table_columns(deleted, table).withColumn("_deleted", lit(True))
        )
    return TableWrite(table, rows, replaces=(), amends=True)


def replace(
    table: Table | str, rows: DataFrame, partitions: Collection[str] | None = None
) -> TableWrite:
    """Build a write that overwrites a table or selected partitions.

    If ``table`` is a name, the schema is taken from ``rows``.
    """
    if isinstance(table, str):
        table = Table(table, fields(**dict(rows.dtypes)))
    return TableWrite(table, rows, partitions)


def recreate(table: Table) -> TableWrite:
    """Build a write that drops the table if it exists and recreates it empty with its declared schema."""
    return TableWrite(table, None, None)


def get_partitions(table: Table, rows: DataFrame) -> list[str]:
    """Return the distinct non-null partition values of ``rows`` under the table's partitioning."""
    partitions_df = (
        rows.selectExpr(f"{table.partition} AS label")
        .distinct()
        .selectExpr("string(label)")
    )
    return [
        partition for (partition,) in partitions_df.collect() if partition is not None
    ]


class Warehouse:
    """A snapshot of the tables under ``root``, taken when opened and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = Folder(spark, root)
        self._state = {"version": 0, "tables": {}, "marks": {}}
        self._made_here: set[str] = set()
        self._superseded_at: dict[str, float] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        if (version := _latest_version(self._folder)) > self.version:
            self._state = json.loads(
                self._folder.read_text(_VERSION_FILE_TEMPLATE.format(version))
            )

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def version_files(self) -> str:
        """Glob pattern matching the manifest files, one per commit."""
        return self._folder.location(
            posixpath.join(posixpath.dirname(_VERSION_FILE_TEMPLATE), "*.json")
        )

    def last_changed(self, table: Table) -> int | None:
        """Return the version of the last commit that wrote to the table."""
        return self._entry(table).get("changed")

    @property
    def table_names(self) -> list[str]:
        return list(self._state["tables"])

    @property
    def marks(self) -> dict:
        """Checkpoint metadata committed atomically with the data, used to resume a restarted job."""
        return dict(self._state["marks"])

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Map each of the table's partition values to its data directories."""
        return self._entry(table).get("parts", {})

    def read(
        self, table: Table | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions, merging any deltas. A declared but unwritten table reads as empty."""
        if isinstance(table, str):
            table = Table(table, fields(**self._state["tables"][table]["columns"]))
        entry = self._entry(table)
        partition_values = self.partitions(table) if partitions is None else partitions
        base_df = self._scan(
            table, _get_partition_paths(entry, partition_values, "parts")
        )
        if not (
            delta_paths := _get_partition_paths(entry, partition_values, "amendments")
        ):
            return base_df
        delta_df = self._scan(_with_delta_columns(table), delta_paths)
        key = entry["key"]
        value_columns = [
            column for column in delta_df.columns if column not in (*key, "_version")
        ]
        latest_df = (
            latest_per_key(delta_df, key, "_version", value_columns)
            .where("NOT _deleted")
            .select(*table.columns)
        )
        return (
            base_df.join(delta_df.select(*key), key, "left_anti")
            .select(*table.columns)
            .union(latest_df)
        )

    def commit(
        self, *writes: TableWrite, marks: dict | None = None
    ) -> dict[str, DataFrame]:
        """Atomically commit the writes and checkpoint ``marks``. Return the written rows by table name."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._save), write)
                for write in writes
            ]
        staged_writes = [
            (write, future.result()) for write, future in zip(writes, futures)
        ]

        manifest = copy.deepcopy(self._state)
        manifest["version"] += 1
        manifest["marks"].update(marks or {})
        superseded_paths = [
            path
            for write, paths in staged_writes
            for path in _register_write(manifest, write, paths)
        ]
        self._folder.publish_text(
            _VERSION_FILE_TEMPLATE.format(manifest["version"]), json.dumps(manifest)
        )

        self._state = manifest
        self._superseded_at.update(
            dict.fromkeys(
                self._made_here.intersection(superseded_paths), time.monotonic()
            )
        )
        self._made_here.update(
            path for _, paths in staged_writes for path in paths.values()
        )
        written_dfs = {
            write.table.name: self._scan(write.table, paths.values())
            for write, paths in staged_writes
        }
        if logger.isEnabledFor(logging.INFO):
            counts = ", ".join(
                f"{df.count()} rows to {name}" for name, df in written_dfs.items()
            )
            logger.info(
                "Committed version %d of %s: %s", manifest["version"], self.root, counts
            )
        return written_dfs

    def compact(self, table: Table, max_folders: int) -> None:
        """Rewrite partitions that appends and deltas have fragmented across more than ``max_folders`` directories."""
        entry = self._entry(table)
        paths_by_partition = {
            p: _get_partition_paths(entry, [p], "parts", "amendments")
            for p in self.partitions(table)
        }
        if fragmented := [
            p for p, paths in paths_by_partition.items() if len(paths) > max_folders
        ]:
            self.commit(replace(table, self.read(table, fragmented), fragmented))

    def discard_superseded(self, grace_seconds: float = 0) -> None:
        """Delete directories that this instance wrote and then superseded at least ``grace_seconds`` ago.

        Files from earlier runs are never deleted; use ``leftovers`` to list them for manual cleanup.
        """
        for path, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= grace_seconds:
                self._folder.remove(path)
                self._made_here.remove(path)
                del self._superseded_at[path]

    def leftovers(self) -> list[str]:
        """List unreferenced data directories: superseded data and uncommitted output of failed or running jobs."""
        unreferenced = []
        for name, entry in self._state["tables"].items():
            referenced = set(
                _get_partition_paths(entry, entry["parts"], "parts", "amendments")
            )
            referenced_parents = {posixpath.dirname(path) for path in referenced}
            for path in self._folder.children(name):
                if path in referenced_parents:
                    unreferenced += [
                        child
                        for child in self._partition_paths(path).values()
                        if child not in referenced
                    ]
                elif path not in referenced:
                    unreferenced.append(path)
        return list(map(self._folder.location, unreferenced))

    def _entry(self, table: Table) -> dict:
        return self._state["tables"].get(table.name, {})

    def _partition_paths(self, path: str) -> dict[str, str]:
        prefix = f"{path}/{_PARTITION_COLUMN}="
        return {
            child.removeprefix(prefix): child
            for child in self._folder.children(path)
            if child.startswith(prefix)
        }

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            return _empty_dataframe(self.spark, table)
        reader = self.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder.location, paths))

    def _save(self, write: TableWrite) -> dict[str, str]:
        """Write the rows to a new directory and return the path of each partition written.

        A clustered table keeps its layout even if a later job's table definition specifies no clustering.
        """
        if write.rows is None:
            return {}
        table = write.table
        rows = write.rows
        path = f"{write.table.name}/{uuid.uuid4().hex}"
        if not table.cluster_by:
            table = dataclasses.replace(table, **self._entry(table).get("layout", {}))
        if write.amends:
            table = _with_delta_columns(table)
            rows = rows.withColumn("_version", expr(f"{self.version + 1}L"))
        rows = _repartition_for_write(_select_table_columns(rows, table), table)
        writer = rows.write.options(**(_SMALL_PAGE_OPTIONS if table.cluster_by else {}))
        writer.parquet(
            self._folder.location(path),
            partitionBy=_PARTITION_COLUMN if table.partition else None,
        )
        return (
            self._partition_paths(path)
            if table.partition
            else {_DEFAULT_PARTITION: path}
        )


def _latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search, which avoids listing a long commit history.

    This relies on versions being consecutive, starting at 1.
    """

    def is_missing(version: int) -> bool:
        return not folder.exists(_VERSION_FILE_TEMPLATE.format(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)


def _get_partition_paths(
    entry: dict, partitions: Collection[str], *kinds: str
) -> list[str]:
    return [
        path
        for kind in kinds
        for partition in partitions
        for path in entry.get(kind, {}).get(partition, [])
    ]


def _with_delta_columns(table: Table) -> Table:
    return dataclasses.replace(table, fields=table.fields + _DELTA_FIELDS)


def _empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in table.fields
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _select_table_columns(rows: DataFrame, table: Table) -> DataFrame:
    actual_types = dict(rows.dtypes)
    mismatched = [
        f"{field.name} {field.type}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatched:
        raise ValueError(
            f"Rows for {table.name} lack the columns: {', '.join(mismatched)}"
        )
    return rows.selectExpr(*(f"`{column}`" for column in table.columns))


def _repartition_for_write(rows: DataFrame, table: Table) -> DataFrame:
    """Repartition to avoid small files while still splitting large partitions across tasks."""
    if not table.partition:
        return rows
    rows = rows.withColumn(_PARTITION_COLUMN, expr(table.partition))
    if not table.cluster_by:
        return rows.hint("rebalance", _PARTITION_COLUMN)
    sort_keys = [
        expr(expression) for expression in (_PARTITION_COLUMN, *table.cluster_by)
    ]
    return rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _register_write(
    manifest: dict, write: TableWrite, paths: dict[str, str]
) -> list[str]:
    """Add newly written directories to ``manifest`` and return the paths they supersede."""
    entry = manifest["tables"].setdefault(write.table.name, {"parts": {}})
    if write.replaces is None or "columns" not in entry:
        entry["columns"] = {field.name: field.type for field in write.table.fields}
    if write.table.cluster_by:
        entry["layout"] = {
            "partition": write.table.partition,
            "cluster_by": write.table.cluster_by,
        }
    if write.amends:
        entry["key"] = list(write.table.keys[0])
    entry["changed"] = manifest["version"]
    base_paths = entry["parts"]
    delta_paths = entry.setdefault("amendments", {})
    replaced_partitions = list(base_paths) if write.replaces is None else write.replaces
    superseded_paths = [
        path
        for p in replaced_partitions
        for path in base_paths.pop(p, []) + delta_paths.pop(p, [])
    ]
    for partition, path in paths.items():
        (
            delta_paths if write.amends and partition in base_paths else base_paths
        ).setdefault(partition, []).append(path)
    return superseded_paths
