"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str = "kind") -> DataFrame:
    """Union DataFrames with different schemas, adding each one's name in a leading ``tag_col``."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Lowercase all column names, then apply ``renames``, matching its keys case-insensitively."""
    rename_map = {old.lower(): new for old, new in (renames or {}).items()}
    names = [rename_map.get(name.lower(), name.lower()) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns {df.columns} would no longer be distinct: {names}")
    return df.toDF(*names)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame through Arrow so reads need no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def format_timestamps(df: DataFrame) -> DataFrame:
    """Cast ``timestamp_ntz`` columns to strings, with fractional seconds only when nonzero."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns({name: col(name).cast("string") for name in timestamp_cols})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double for use in charts and notebooks."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{name}` AS DOUBLE) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
