"""Test helpers for building small shop datasets and comparing DataFrames with expected rows."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.definitions import get_sql_definition
from tillhouse.schema import TABLES
from tillhouse.sources.files import StorageDirectory

NEW_YEAR = datetime(2025, 1, 1)


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after the start of 2025."""
    return NEW_YEAR + timedelta(hours=hours)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with the schema of ``table``. Missing columns are null; decimals may be plain numbers."""
    schema = TABLES[table].schema
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_cols and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    unknown_cols = {name for row in typed_rows for name in row} - set(schema.names)
    assert not unknown_cols, f"{table} has no columns {unknown_cols}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, to_arrow_schema(schema)), path)


def write_shop(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every shop table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {name: read_table(folder, name) for name in TABLES}


def values(rows: Iterable[Mapping]) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in rows)


def items_of(baskets: Mapping[str, Iterable[str]], **overrides) -> list[dict]:
    """Build order items for each order's products. Price defaults to 10 and freight to 1."""
    common_values = {"seller_id": "s", "price": 10, "freight_value": 1, **overrides}
    return [
        {
            "order_id": order_id,
            "order_item_id": item_id,
            "product_id": product_id,
            **common_values,
        }
        for order_id, product_ids in baskets.items()
        for item_id, product_id in enumerate(product_ids, 1)
    ]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def crash_when_publishing(call: int) -> Iterator[None]:
    """Inject and expect a crash on publish number ``call``, after the data is written but before it is visible."""
    create_text = StorageDirectory.create_text
    call_counter = itertools.count(1)

    def create_text_or_fail(folder: StorageDirectory, name: str, text: str) -> None:
        if next(call_counter) == call:
            raise OSError("simulated crash")
        create_text(folder, name, text)

    with mock.patch.object(
        StorageDirectory, "create_text", create_text_or_fail
    ), pytest.raises(Exception, match="simulated crash"):
        yield


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return values((df.select(*columns) if columns else df).toArrow().to_pylist())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return (
            [isinstance(value, float) for value in row],
            non_floats,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str, statement: str
) -> None:
    """Assert that ``result`` has the columns, types and rows that ``statement`` returns on the same tables."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(folder, statement)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(values(actual.to_pylist()), values(expected.to_pylist()))


def assert_matches_definition(
    result: DataFrame | pa.Table, folder: str, name: str
) -> None:
    assert_matches_sql(result, folder, get_sql_definition(name))
