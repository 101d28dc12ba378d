"""Test helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.catalog import QUERIES
from wickline.schemas import DAILY_PRICES, Table
from wickline.sources.files import Folder

ALL_TABLES = [
    *schemas.STORED_TABLES,
    schemas.COIN_RECORDS,
    schemas.EVENT_RECORDS,
    schemas.PRICE_RECORDS,
    schemas.PAYLOADS,
    schemas.CANDLES,
    schemas.MARKET_POINTS,
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.PRICE_TYPE: pa.decimal128(18, 8),
    schemas.AMOUNT_TYPE: pa.decimal128(24, 2),
}


def make_arrow_table(table: Table, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in column order. Omitted columns are null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(data_dir: Path, tables: dict[Table, Sequence[dict | tuple]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def append_table_file(
    data_dir: Path, table: Table, number: int, rows: Sequence[dict | tuple]
) -> None:
    """Add a Parquet part file to a table stored as a directory."""
    (data_dir / f"{table.name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        data_dir / f"{table.name}.parquet" / f"{number}.parquet",
    )


def read_rows(data_dir: str, table: Table) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    ]


def count_parquet_rows(directory: Path | str) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


def make_price_rows(
    closes: dict[str, Iterable], first_day: date = date(2024, 1, 1)
) -> list[dict]:
    """Build price rows on consecutive days from each coin's closing prices."""
    rows = [
        {
            "coin_id": coin_id,
            "price_date": first_day + timedelta(day),
            "close_price": None if close is None else round(Decimal(str(close)), 8),
        }
        for coin_id, series in closes.items()
        for day, close in enumerate(series)
    ]
    return [{"price_id": price_id, **row} for price_id, row in enumerate(rows, start=1)]


def make_price_df(spark: SparkSession, closes: dict[str, Iterable]) -> DataFrame:
    return make_df(spark, DAILY_PRICES, make_price_rows(closes))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_reference_sql(query_name: str) -> str | None:
    """Return the query's DuckDB reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so floating-point error cannot change the order."""
    exact_values = [
        repr(value.normalize() + 0 if isinstance(value, Decimal) else value)
        for value in row
    ]
    exact_values = [
        "" if isinstance(value, float) else text
        for value, text in zip(row, exact_values)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing doubles with a tolerance and other values exactly."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(side)
                if isinstance(side, DataFrame | pa.Table)
                else map(tuple, side)
            ),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Fail a job once its ``number``-th commit's files are written: before publishing, or after if ``published``."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_fail(folder: Folder, path: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_publish(folder, path, text)
        if should_fail:
            raise SimulatedJobFailure

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield
