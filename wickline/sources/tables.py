"""Input table readers. A data directory holds a warehouse, one ``<table>.parquet`` per table, or both.

Queries that read only the three stored tables also accept a JDBC URL in place of the directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import STORED_TABLES, Table
from wickline.session import resolve_output_dir
from wickline.sources.database import Database
from wickline.sources.files import Folder
from wickline.sources.warehouse import Warehouse, replace


def _is_jdbc_url(data_dir: str) -> bool:
    return data_dir.startswith("jdbc:")


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. Warehouse tables all come from the same snapshot."""
    if _is_jdbc_url(data_dir):
        return list(map(Database.from_settings(spark, data_dir).read, tables))
    warehouse = Warehouse(spark, data_dir)
    return [
        (
            warehouse.read(table)
            if table.name in warehouse.table_names
            else spark.read.schema(table.ddl).parquet(
                f"{data_dir}/{table.name}.parquet"
            )
        )
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register every table in ``data_dir`` as a temporary view of the same name."""
    if _is_jdbc_url(data_dir):
        for table in STORED_TABLES:
            read_table(spark, data_dir, table).createOrReplaceTempView(table.name)
        return
    for name in Folder(spark, data_dir).children():
        if name.endswith(".parquet"):
            spark.read.parquet(f"{data_dir}/{name}").createOrReplaceTempView(
                name.removesuffix(".parquet")
            )
    warehouse = Warehouse(spark, data_dir)
    for name in warehouse.table_names:
        warehouse.read(name).createOrReplaceTempView(name)


def open_output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse at ``output_dir``, or a new one in the shared directory if none is given."""
    return Warehouse(spark, resolve_output_dir(spark, output_dir))


def open_working_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: Table
) -> Warehouse:
    """Open the output warehouse and copy any missing ``tables`` into it from ``data_dir``."""
    warehouse = open_output_warehouse(spark, output_dir)
    missing_tables = [
        table for table in tables if table.name not in warehouse.table_names
    ]
    if missing_tables:
        warehouse.commit(
            *map(replace, missing_tables, read_tables(spark, data_dir, *missing_tables))
        )
    return warehouse
