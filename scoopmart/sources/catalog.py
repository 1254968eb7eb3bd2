"""Register the source tables in the Spark catalog for SQL access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoopmart import files, schemas
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.operators.quality import row_count_report
from scoopmart.sources.tables import ShopTables
from scoopmart.workspace import new_work_folder


def register_tables(shop: ShopTables, namespace: str, location: str) -> None:
    """Register the six source tables and a ``refunds`` view over tickets in a namespace.

    The tables are external, so no data is copied. ``location`` is the directory of the namespace
    itself. Existing tables and views are left unchanged.
    """
    if not namespace.isidentifier():
        raise ValueError(f"{namespace!r} cannot name a namespace")
    spark = shop.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{folder}}",
        folder=location,
    )
    for table in schemas.SOURCE_TABLES:
        qualified_name = f"{namespace}.{table.name}"
        if not spark.catalog.tableExists(qualified_name):
            path = files.qualify_path(spark, shop.path(table))
            spark.catalog.createTable(qualified_name, path, "parquet", table.schema)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {namespace}.refunds"
        f" AS SELECT * FROM {namespace}.tickets WHERE total < 0"
    )


@contextmanager
def passing_namespace(shop: ShopTables) -> Iterator[str]:
    """Yield a temporary namespace of the source tables. Drop it on exit, keeping the data files."""
    namespace = f"shop_{uuid.uuid4().hex}"
    try:
        register_tables(shop, namespace, new_work_folder(shop.spark, "catalog"))
        yield namespace
    finally:
        shop.spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted names of a namespace's base tables, excluding views."""
    tables = spark.catalog.listTables(namespace)
    return sorted(
        t.name.lower() for t in tables if not t.isTemporary and t.tableType != "VIEW"
    )


def table_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """Return column and row counts for each base table in a namespace, plus a total row."""
    tables = {
        name: spark.table(f"{namespace}.`{name}`")
        for name in list_tables(spark, namespace)
    }
    if not tables:
        schema = "table_name string, column_count int, row_count bigint"
        return create_local_dataframe(spark, [("total", 0, 0)], schema)
    return row_count_report(tables)
