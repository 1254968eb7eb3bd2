"""Read the Parquet input tables from a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoopmart import files, schemas
from scoopmart.schemas import Table
from scoopmart.sources.datasets import IncompleteDatasetError


@dataclass(frozen=True)
class ShopTables:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with the table's declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def require(self, table: Table) -> None:
        """Raise if a table is partially written or is missing columns, which would read as null."""
        path = self.path(table)
        if files.exists(self.spark, f"{path}/_temporary"):
            raise IncompleteDatasetError(f"{path} has not been written completely")
        actual_cols = {name.lower() for name in self.spark.read.parquet(path).columns}
        if missing_cols := [name for name in table.columns if name not in actual_cols]:
            raise ValueError(f"{path} lacks the columns {missing_cols}")

    def source_tables(self) -> dict[str, DataFrame]:
        """Return the six source tables, keyed by name."""
        return {table.name: self.read(table) for table in schemas.SOURCE_TABLES}

    def staged_lines(self) -> dict[str, DataFrame]:
        """Return the staging tables of raw CSV lines, keyed by source table name."""
        return {
            table.name: self.read(staging)
            for table, staging in schemas.STAGING_TABLE_BY_SOURCE.items()
        }

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @property
    def customers(self) -> DataFrame:
        return self.read(schemas.CUSTOMERS)

    @property
    def tickets(self) -> DataFrame:
        return self.read(schemas.TICKETS)

    @property
    def lines(self) -> DataFrame:
        return self.read(schemas.TICKET_LINES)

    @property
    def shifts(self) -> DataFrame:
        return self.read(schemas.SHIFTS)

    @property
    def daily_context(self) -> DataFrame:
        return self.read(schemas.DAILY_CONTEXT)

    @property
    def holiday_rules(self) -> DataFrame:
        return self.read(schemas.HOLIDAY_RULES)

    @property
    def feed(self) -> DataFrame:
        return self.read(schemas.TICKET_FEED)

    @property
    def csv_records(self) -> DataFrame:
        return self.read(schemas.CSV_RECORDS)
