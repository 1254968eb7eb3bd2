"""Read and write the source tables in a relational database over JDBC."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, when

from scoopmart import schemas
from scoopmart.functions.frames import normalize_columns, format_timestamps
from scoopmart.schemas import Field, Table

log = logging.getLogger(__name__)

URL_SETTING = "spark.scoopmart.jdbc.url"

_LOAD_ATTEMPTS = 3
_TRANSFER_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client with optional table and column name mappings.

    ``properties`` are JDBC connection properties, such as ``user`` and ``password``. ``readers``
    and ``writers`` limit the connections per table. ``table_names`` and ``column_names`` map
    declared names to database names where they differ by more than case. Disabling ``foreign_keys``
    creates tables without foreign key constraints, which makes loads several times faster.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8
    foreign_keys: bool = True
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        """Read a full table in parallel by key range, applying its declared names and types."""
        db_table = self._table_name(table.name)
        partition_col = self._column_name(table.key[0])
        min_key, max_key = self._fetch_row(
            f"SELECT MIN({partition_col}), MAX({partition_col}) FROM {db_table}"
        )
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        if min_key != max_key:
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=min_key,
                upperBound=max_key,
                numPartitions=self.readers,
            )
        # Read timestamps as strings; for most databases, Spark would shift them by the JVM zone.
        timestamp_cols = [
            column.name
            for column in table.fields
            if column.data_type == schemas.LOCAL_TIMESTAMP
        ]
        custom_schema = ", ".join(
            f"`{self._column_name(name)}` STRING" for name in timestamp_cols
        )
        column_mapping = {self._column_name(name): name for name in table.columns}
        df = normalize_columns(reader.load(customSchema=custom_schema), column_mapping)
        return df.select(
            *(col(column.name).cast(column.data_type) for column in table.fields)
        )

    def count(self, table: Table) -> int:
        """Return a table's row count, computed in the database."""
        return int(
            self._fetch_row(f"SELECT COUNT(*) FROM {self._table_name(table.name)}")[0]
        )

    def create_missing(self, tables: Sequence[Table]) -> None:
        """Create any tables that do not exist yet, with their declared types and keys."""
        with self._connect() as connection:
            result = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            existing = set()
            while result.next():
                existing.add(result.getString("TABLE_NAME").lower())
        missing = [
            table
            for table in tables
            if self._table_name(table.name).lower() not in existing
        ]
        self.execute([self.table_definition(table) for table in missing])

    def table_definition(self, table: Table) -> str:
        """Build the ``CREATE TABLE`` statement for a table."""
        clauses = [
            f"{self._column_name(column.name)} {self._column_type(column)}"
            + (" NOT NULL" if column.name in table.key else "")
            for column in table.fields
        ]
        # Derby ignores trailing spaces in comparisons, so distinct string keys could collide.
        if not (self._is_derby and set(table.key) & set(table.text_columns)):
            clauses.append(
                f"PRIMARY KEY ({', '.join(map(self._column_name, table.key))})"
            )
        clauses += [
            f"FOREIGN KEY ({self._column_name(foreign_key.column)})"
            f" REFERENCES {self._table_name(foreign_key.parent)}"
            for foreign_key in table.foreign_keys
            if self.foreign_keys
        ]
        return f"CREATE TABLE {self._table_name(table.name)} ({', '.join(clauses)})"

    def empty(self, tables: Sequence[Table]) -> None:
        """Delete all rows from the tables in one transaction. List parent tables first."""
        self.execute(self.emptying_statements(tables))

    def emptying_statements(self, tables: Sequence[Table]) -> list[str]:
        """Build the ``TRUNCATE`` or ``DELETE`` statements, with child tables before parents."""
        names = [self._table_name(table.name) for table in reversed(tables)]
        if self.url.startswith("jdbc:postgresql:"):
            # PostgreSQL can truncate related tables together, avoiding per-row foreign key checks.
            return [f"TRUNCATE TABLE {', '.join(names)}"]
        return [f"DELETE FROM {name}" for name in names]

    def load(self, table: Table, df: DataFrame) -> None:
        """Load each row into an empty table exactly once. Keys must be unique.

        A task retried after executor loss may have already committed. If the retry violates the
        primary key, the load resumes with the missing rows. If the table has no primary key and
        accepts the duplicates, it is emptied and reloaded.
        """
        if self.count(table):
            raise ValueError(f"{table.name} must be emptied before it is loaded")
        self._require_storable_times(table, df)
        expected_count, pending_df = df.count(), df
        for attempt in range(1, _LOAD_ATTEMPTS + 1):
            try:
                self._append(table, pending_df)
            except (Py4JJavaError, PySparkException):
                if attempt == _LOAD_ATTEMPTS:
                    raise
                log.warning(
                    "loading %s failed; going on with its missing rows", table.name
                )
                pending_df = df.join(self.read(table), list(table.key), "left_anti")
                continue
            if self.count(table) == expected_count:
                return
            log.warning(
                "%s does not hold its %d rows; loading it again",
                table.name,
                expected_count,
            )
            self.empty([table])
            pending_df = df
        raise RuntimeError(
            f"{table.name} could not be loaded in {_LOAD_ATTEMPTS} attempts"
        )

    def execute(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _require_storable_times(self, table: Table, df: DataFrame) -> None:
        """Reject timestamps in a DST gap of the JVM time zone if Derby would shift them an hour."""
        zone = self.spark._jvm.java.time.ZoneId.systemDefault()
        if not self._is_derby or zone.getRules().isFixedOffset():
            return
        for name in (
            f.name for f in table.fields if f.data_type == schemas.LOCAL_TIMESTAMP
        ):
            round_trip_expr = f"convert_timezone('UTC', '{zone}', convert_timezone('{zone}', 'UTC', {name}))"
            if invalid_row := df.filter(f"{round_trip_expr} <> {name}").first():
                raise ValueError(
                    f"Derby cannot store {invalid_row[name]} in {zone}; run the JVM in UTC"
                )

    def _append(self, table: Table, df: DataFrame) -> None:
        df = df.select(*table.columns)
        for group_df in (
            _split_by_null_text_columns(format_timestamps(df))
            if self._is_derby
            else [df]
        ):
            # Partition and sort by key so each connection writes its own primary index range.
            sorted_df = group_df.repartitionByRange(self.writers, *table.key)
            sorted_df = sorted_df.sortWithinPartitions(*table.key)
            renamed_df = sorted_df.toDF(*map(self._column_name, sorted_df.columns))
            renamed_df.write.format("jdbc").options(**self._options(table)).mode(
                "append"
            ).save()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _table_name(self, declared_name: str) -> str:
        return self.table_names.get(declared_name, declared_name)

    def _column_name(self, declared_name: str) -> str:
        return self.column_names.get(declared_name, declared_name)

    def _column_type(self, column: Field) -> str:
        if column.data_type == schemas.LOCAL_TIMESTAMP:
            return "TIMESTAMP"
        if column.data_type != schemas.TEXT:
            return column.data_type.simpleString().upper()
        length = column.max_length
        if self._is_derby:
            # Derby measures length in UTF-16 code units, and a code point may need two.
            return f"VARCHAR({2 * length})" if length else "CLOB"
        return f"VARCHAR({length})" if length else "TEXT"

    def _options(self, table: Table) -> dict[str, str]:
        table_options = {"url": self.url, "dbtable": self._table_name(table.name)}
        return {**_TRANSFER_OPTIONS, **self.properties, **table_options}

    def _connect(self) -> closing[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _fetch_row(self, query: str) -> list[str | None]:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for testing, and drop it on exit. Local mode only."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"executors cannot reach an in-process database; set {URL_SETTING}"
        )
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        # Derby serializes writes to a table, so additional writers only slow it down.
        yield Database(spark, url, writers=1, foreign_keys=False)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``URL_SETTING``, falling back to an embedded one."""
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
    else:
        with embedded_database(spark) as database:
            yield database


def _split_by_null_text_columns(df: DataFrame) -> list[DataFrame]:
    """Split rows by which string columns are null, and drop those columns from each group.

    Spark sends null strings as CLOBs, which Derby rejects for VARCHAR columns. Omitting the column
    from the insert also stores a null.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    null_pattern = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in string_cols)
    )
    patterns = df.agg(collect_set(null_pattern)).first()[0]
    return [
        df.filter(null_pattern == names).drop(*names.split(","))
        for names in sorted(patterns)
    ]
