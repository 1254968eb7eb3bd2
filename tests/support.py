"""Test helpers for building small tables and comparing results with reference SQL."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from scoopmart import schemas
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.queries import Query
from scoopmart.schemas import Table

INPUT_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.HOLIDAY_RULES,
    schemas.TICKET_FEED,
    schemas.CSV_RECORDS,
    schemas.CSV_LOOKUPS,
)

_LITERAL_CONVERTERS = {
    "decimal": lambda value: Decimal(str(value)).quantize(Decimal("0.01")),
    "date": lambda value: date.fromisoformat(str(value)),
    "timestamp_ntz": lambda value: datetime.fromisoformat(str(value)),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def cast_rows(table: Table, rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Cast rows of literals to the table's types, padding missing trailing values with nulls."""
    converters = [
        _LITERAL_CONVERTERS.get(f.data_type.typeName(), lambda value: value)
        for f in table.fields
    ]
    padded_rows = ([*row, *[None] * (len(converters) - len(row))] for row in rows)
    return [
        tuple(
            None if v is None else convert(v)
            for convert, v in zip(converters, row, strict=True)
        )
        for row in padded_rows
    ]


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    return create_local_dataframe(spark, cast_rows(table, rows), table.schema)


def write_table(path: Path, table: Table, rows: Iterable[Sequence[Any]]) -> None:
    records = [dict(zip(table.columns, row)) for row in cast_rows(table, rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_input_tables(
    folder: Path, rows_by_table: Mapping[str, Iterable[Sequence[Any]]]
) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with decimals as floats."""
    rows = df.select(*columns).collect() if columns else df.collect()
    normalized_rows = (
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    )
    return in_order(normalized_rows)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the folder's input tables."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(folder, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
    return connection.sql(statement)


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_rows_equal(
    actual: Sequence[tuple], expected: Sequence[tuple], tolerance: float = 1e-13
) -> None:
    """Assert that rows match in order, with floats within a relative or absolute tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result.

    Row order is checked only if the statement's last line starts with ORDER BY.
    """
    relation = run_sql(folder, statement)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(
        zip(relation.columns, expected_types)
    ), f"{df.dtypes} is not {expected_types}"
    is_ordered = statement.strip().splitlines()[-1].startswith("ORDER BY")
    normalize = list if is_ordered else in_order
    assert_rows_equal(
        normalize(map(tuple, df.collect())), normalize(relation.fetchall())
    )
