"""Read and write trusted CSV with a header, using a dialect that round-trips arbitrary text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoopmart import files
from scoopmart.functions.frames import format_timestamps

# RFC 4180 quoting. By default, Spark escapes with backslashes and trims whitespace on write.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
_RECORDS_PER_FILE = 2_000_000


def write_csv_table(rows: DataFrame, path: str, *, append: bool = False) -> None:
    """Overwrite or append to a CSV directory. Nulls and empty strings both become empty fields."""
    if not append:
        files.require_safe_to_overwrite(rows.sparkSession, path)
    writer = format_timestamps(rows).write.mode("append" if append else "overwrite")
    writer.options(**DIALECT, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record."""
    return (
        spark.read.schema(schema)
        .options(
            **DIALECT,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        )
        .csv(path)
    )


def list_csv_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each CSV file in a directory without reading it."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    )
    return files_df.select("path", "length")
