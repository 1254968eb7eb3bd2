"""Working data, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoopmart import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    It must be configured except in local mode, which defaults to a temp folder deleted at exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="scoopmart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Partitions lost by an executor are recomputed.

    After the first action Spark knows its actual size, and broadcasts it only if it is small.
    """
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path for results that the caller will read later."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder and delete it when the context exits."""
    folder = new_work_folder(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def parquet_checkpoints(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a Parquet-backed ``checkpoint`` for large DataFrames. Files are deleted on exit.

    Parquet keeps the data compressed and allows column pruning on later reads.
    """
    with scratch_folder(spark, purpose) as folder:

        def materialize(frame: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield materialize
