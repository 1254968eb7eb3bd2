"""Parquet streaming sources that read a landing folder or replay a stored table."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoopmart.schemas import Table
from scoopmart.sources.tables import ShopTables
from scoopmart.workspace import scratch_folder

# By default Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(folder)


def write_to_landing(df: DataFrame, folder: str, min_files: int = 1) -> None:
    """Append rows to a landing folder, e.g. to backfill a streaming job with historical sales."""
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_files))
    writer.mode("append").parquet(folder)


@contextmanager
def replay(shop: ShopTables, table: Table, batches: int = 3) -> Iterator[DataFrame]:
    """Replay a stored table as a stream of roughly ``batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into temporary
    files, which are deleted on exit. Spark ties a job to its original source path, so a job that
    will go on to process live files must be backfilled with ``write_to_landing`` instead.
    """
    spark, df = shop.spark, shop.read(table)

    def read_stream(folder: str) -> DataFrame:
        file_count = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
        return read_folder_stream(
            spark, folder, table.schema, math.ceil(file_count / batches)
        )

    if len(df.inputFiles()) > batches:
        yield read_stream(shop.path(table))
    else:
        with scratch_folder(spark, "replay") as temp_folder:
            write_to_landing(df, temp_folder, batches)
            yield read_stream(temp_folder)
