"""JDBC source and sink for the stored tables.

Executors read and write the data directly. The driver's own connection only issues SQL statements, so
the JDBC library must be on the driver's classpath as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from wickline.schemas import Field, Table
from wickline.session import is_local_mode

_JDBC_CONFIG_PREFIX = "spark.wickline.jdbc"
_EMBEDDED_URL_PREFIX = "jdbc:derby:"
_JDBC_BATCH_SIZE = 10_000
_MAX_WRITE_ATTEMPTS = 3


class Database:
    """Client for the database at a JDBC ``url``, using at most ``max_connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        max_connections: int = 8,
        **credentials: str,
    ):
        """If no URL is given, create an in-process embedded database (local mode only)."""
        self.is_new = not url
        self._spark = spark
        self._connections = max_connections
        self._url = url or _embedded_url(spark)
        self._credentials = credentials
        if self._url.startswith(_EMBEDDED_URL_PREFIX):
            # Prevent Derby from leaving a log file in the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Connect as ``spark.wickline.jdbc.url``, ``.user``, ``.password`` and ``.connections`` say."""
        keys = ("url", "user", "password", "connections")
        settings = {
            key: value
            for key in keys
            if (value := spark.conf.get(f"{_JDBC_CONFIG_PREFIX}.{key}", None))
        }
        configured_url = settings.pop("url", None)
        max_connections = int(settings.pop("connections", 8))
        return cls(spark, url or configured_url, max_connections, **settings)

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection, rolling back any uncommitted changes on exit."""
        properties = self._spark._jvm.java.util.Properties()
        for name, value in self._credentials.items():
            properties.setProperty(name, value)
        connection = self._spark._jvm.java.sql.DriverManager.getConnection(
            self._url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def catalog(
        self, method_name: str, table: Table, *args: object, columns: Iterable[str]
    ) -> list[tuple]:
        """Call a JDBC ``DatabaseMetaData`` method for the table and return the selected result columns."""
        with self.transaction() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            result_set = getattr(metadata, method_name)(
                connection.getCatalog(), connection.getSchema(), name, *args
            )
            return [
                tuple(map(result_set.getObject, columns))
                for _ in iter(result_set.next, False)
            ]

    def quoted(self, *columns: str) -> str:
        return ", ".join(f"{self._quote}{column}{self._quote}" for column in columns)

    def create(self, table: Table, text_keys: bool | None = None) -> None:
        """Create the table if it does not exist, with its NOT NULL constraints, keys and indexes.

        Derby ignores trailing spaces when comparing strings, so on Derby, primary, unique and foreign
        keys that include string columns are only declared if ``text_keys`` is true.
        """
        if self.catalog("getTables", table, None, columns=["TABLE_NAME"]):
            return
        if text_keys is None:
            text_keys = not self._url.startswith(_EMBEDDED_URL_PREFIX)
        eligible_columns = {
            field.name for field in table.fields if text_keys or field.type != "string"
        }
        clauses = [
            f"{self.quoted(f.name)} {_sql_type(f)}{' NOT NULL' * f.required}"
            for f in table.fields
        ]
        for key in filter(eligible_columns.issuperset, table.keys):
            clauses.append(
                f"{'PRIMARY KEY' if key == table.keys[0] else 'UNIQUE'} ({self.quoted(*key)})"
            )
        index_statements = []
        for field, column in zip(table.fields, map(self.quoted, table.columns)):
            if field.refers_to and field.name in eligible_columns:
                clauses.append(
                    f"FOREIGN KEY ({column}) REFERENCES {field.refers_to} ({column})"
                )
            if field.indexed:
                index_statements.append(
                    f"CREATE INDEX {table.name}_by_{field.name} ON {table.name} ({column})"
                )
        self.execute(
            f"CREATE TABLE {table.name} ({', '.join(clauses)})", *index_statements
        )

    def fill(self, table: Table, df: DataFrame, text_keys: bool | None = None) -> None:
        """Load ``df`` into an empty table, creating the table if it does not exist."""
        self.create(table, text_keys)
        if self.count(table.name):
            raise ValueError(f"The database table {table.name} is not empty.")
        self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> int:
        """Atomically append ``df``, matching columns by name, and return the number of rows inserted.

        Tasks write to a staging table, and a single INSERT copies the rows to the target. Each task
        commits independently, so a task retried after executor loss can insert duplicates. A row count
        check detects this, and the write is retried with a new staging table.
        """
        df = df.select(*table.columns)
        expected_count = df.count()
        db_columns = self._column_names(table)
        target_columns = self.quoted(*(db_columns[column] for column in table.columns))
        casts = ", ".join(
            f"CAST({self.quoted(field.name)} AS {_sql_type(field)})"
            for field in table.fields
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            with self._staged(table, df) as staging_table:
                if self.count(staging_table) == expected_count:
                    self.execute(
                        f"INSERT INTO {table.name} ({target_columns}) SELECT {casts} FROM {staging_table}"
                    )
                    return expected_count
        raise RuntimeError(
            f"The database did not receive the {expected_count} rows for {table.name} exactly once."
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, partitioning the read on the first column if it is a bigint."""
        reader = self._reader().options(dbtable=table.name, fetchsize=_JDBC_BATCH_SIZE)
        if table.fields[0].type == "bigint":
            min_id, max_id = self.id_range(table)
            partition_options = {
                "lowerBound": min_id,
                "upperBound": max_id,
                "numPartitions": self._connections,
            }
            reader = reader.options(
                partitionColumn=table.columns[0], **partition_options
            )
        # ``concat`` blocks predicate pushdown, so strings are never compared using the database's collation.
        string_exprs = {
            field.name: f"concat({field.name}, '')"
            for field in table.fields
            if field.type == "string"
        }
        casts = [
            f"CAST({string_exprs.get(f.name, f.name)} AS {f.type}) AS {f.name}"
            for f in table.fields
        ]
        return reader.load().selectExpr(*casts)

    def id_range(self, table: Table) -> tuple[int, int]:
        """Return the min and max of the table's first column, or ``(0, 0)`` if the table is empty."""
        column = self.quoted(self._column_names(table)[table.columns[0]])
        min_id, max_id = self.query(
            f"SELECT min({column}) AS low, max({column}) AS high FROM {table.name}"
        ).first()
        return min_id or 0, max_id or 0

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._reader().option("query", sql).load()

    def count(self, table_name: str) -> int:
        return self.query(f"SELECT count(*) AS total FROM {table_name}").first()[0]

    @cached_property
    def _quote(self) -> str:
        with self.transaction() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            url=self._url, **self._credentials
        )

    def _column_names(self, table: Table) -> dict[str, str]:
        """Map lowercase column names to the database's casing, since other tools may create them in uppercase."""
        return {
            name.lower(): name
            for name in self._reader().option("dbtable", table.name).load().columns
        }

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[str]:
        staging_table = f"staged_{uuid.uuid4().hex}"
        # Nullable string columns keep the database's default type, because Spark binds their nulls as that type.
        varchar_fields = [
            field for field in table.fields if field.max_length and field.required
        ]
        column_types = ", ".join(
            f"{field.name} {_sql_type(field)}" for field in varchar_fields
        )
        options = {
            "url": self._url,
            "dbtable": staging_table,
            "batchsize": _JDBC_BATCH_SIZE,
            **self._credentials,
        }
        df.limit(0).write.format("jdbc").options(
            **options, createTableColumnTypes=column_types
        ).save(mode="error")
        try:
            repartitioned_df = df.repartition(self._connections, table.columns[0])
            repartitioned_df.write.format("jdbc").options(**options).save(mode="append")
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")


def _sql_type(field: Field) -> str:
    """Return the field's SQL type.

    VARCHAR lengths are doubled because some databases count UTF-16 code units, up to two per code point.
    """
    return (
        f"VARCHAR({2 * field.max_length})" if field.max_length else field.type.upper()
    )


def _embedded_url(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors cannot see an embedded database. Set {_JDBC_CONFIG_PREFIX}.url."
        )
    return f"{_EMBEDDED_URL_PREFIX}memory:wickline_{uuid.uuid4().hex};create=true"
