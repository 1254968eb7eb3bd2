"""Directory and metadata file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        not file_system.exists(hadoop_path)
        or len(file_system.listStatus(hadoop_path)) == 0
    )


def find_first_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the first path in a directory that matches a glob such as ``/*/part-*``, or None."""
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
    file_system, glob_path = resolve_hadoop_path(spark, escaped_dir + pattern)
    matches = file_system.globStatus(glob_path)
    return matches[0].getPath().toString() if matches else None


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless the path is missing, empty or contains only Spark output.

    Overwrite mode clears the target, so a mistyped path would otherwise delete unrelated files.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return

    def count_entries(pattern: str) -> int:
        glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(file_system.listStatus(hadoop_path, glob_filter))

    if count_entries("{part-*,v[01],*=*,_*,.*.crc,.spark-staging-*}") < count_entries(
        "*"
    ):
        raise FileExistsError(
            f"{path} holds files that Spark did not write; choose another target"
        )


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write or overwrite a small JSON metadata file.

    A backup copy is written first in case an interrupted write corrupts the primary file.
    """
    for metadata_path in reversed(_get_metadata_paths(path)):
        file_system, hadoop_path = resolve_hadoop_path(spark, metadata_path)
        with closing(file_system.create(hadoop_path, True)) as stream:
            stream.write(json.dumps(content).encode())


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the JSON value written by ``write_note``, or None if there is none."""
    for metadata_path in _get_metadata_paths(path):
        file_system, hadoop_path = resolve_hadoop_path(spark, metadata_path)
        if not file_system.exists(hadoop_path):
            break
        with closing(file_system.open(hadoop_path)) as stream, suppress(
            json.JSONDecodeError
        ):
            return json.loads(stream.readAllBytes())
    return None


def _get_metadata_paths(path: str) -> tuple[str, str]:
    return path, f"{path}.next"
