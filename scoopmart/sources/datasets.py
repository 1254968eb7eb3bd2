"""Parquet output datasets that use a manifest to prevent reads of partial writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from scoopmart import files

Manifest = dict[str, Any]
Validator = Callable[[DataFrame], None]


class IncompleteDatasetError(RuntimeError):
    """Raised when a dataset was never written or its write did not complete."""


@dataclass(frozen=True)
class Dataset:
    """A Parquet directory that is committed by writing a manifest after the data files.

    The manifest also stores the schema, so empty datasets are readable and partition columns keep
    their position and type. ``partition_by`` enables partition pruning, and ``sort_by`` enables
    row group skipping. Rows are not shuffled before writing, so each task writes a file to every
    partition it has rows for: use low-cardinality partition columns.

    Files are overwritten in place, so any Parquet reader can load the directory directly.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/_MANIFEST.json"

    def manifest(self) -> Manifest | None:
        """Return the dataset's schema and metadata, or None if it is not committed."""
        return files.read_metadata(self.spark, self.manifest_path)

    def complete_manifest(self) -> Manifest:
        """Return the manifest, raising ``IncompleteDatasetError`` if there is none."""
        manifest = self.manifest()
        if manifest is None:
            raise IncompleteDatasetError(f"{self.path} has not been stored completely")
        return manifest

    def is_stored(self) -> bool:
        return self.manifest() is not None

    def was_begun(self) -> bool:
        """Return whether a write was ever started, even if it did not complete."""
        return files.exists(self.spark, self.path)

    def replace(
        self, rows: DataFrame, validator: Validator | None = None, **metadata: Any
    ) -> None:
        """Overwrite the dataset with ``rows`` and add ``metadata`` to the manifest.

        ``validator`` is called with the written data. If it raises, the write is not committed.
        """
        files.require_safe_to_overwrite(self.spark, self.path)
        metadata |= self._make_room()
        self.writer(rows, "static").mode("overwrite").parquet(self.folder(metadata))
        if validator:
            validator(self._scan(self.folder(metadata), rows.schema))
        self.mark_stored(rows.schema, **metadata)

    def writer(self, rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        """Return a writer that applies the dataset's partitioning and sort order."""
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
        return writer.partitionBy(*self.partition_by)

    def mark_stored(self, schema: StructType, **metadata: Any) -> None:
        """Commit the files currently in the directory, if any, as the complete dataset."""
        self._switch({**metadata, "schema": schema.jsonValue()})

    def annotate(self, **metadata: Any) -> None:
        """Atomically merge ``metadata`` into the manifest."""
        self._switch(self.complete_manifest() | metadata)

    def withdraw(self) -> None:
        """Mark the dataset as uncommitted. Its data files remain until it is overwritten."""
        if self.is_stored():
            self._switch(None)

    def folder(self, manifest: Manifest) -> str:
        """Return the data directory for a manifest."""
        return self.path

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read the dataset using a previously loaded manifest, or the current one by default."""
        manifest = manifest or self.complete_manifest()
        return self._scan(
            self.folder(manifest), StructType.fromJson(manifest["schema"])
        )

    def _make_room(self) -> Manifest:
        self.withdraw()
        return {}

    def _switch(self, manifest: Manifest | None) -> None:
        files.write_note(self.spark, self.manifest_path, manifest)

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)


@dataclass(frozen=True)
class VersionedDataset(Dataset):
    """A dataset whose last committed version stays readable during an overwrite, even if it fails.

    Writes alternate between two subdirectories, ``v0`` and ``v1``. New data goes to the inactive
    one, and the manifest is then updated to point to it. If ``held_back`` is set, new manifests are
    staged there instead of written to storage, so the caller can commit several datasets together.
    """

    held_back: dict[str, Manifest | None] | None = field(default=None, compare=False)

    def manifest(self) -> Manifest | None:
        if self.manifest_path in (self.held_back or {}):
            return self.held_back[self.manifest_path]
        return super().manifest()

    def folder(self, manifest: Manifest) -> str:
        return f"{self.path}/v{manifest.get('version', 0)}"

    def _make_room(self) -> Manifest:
        committed_manifest = super().manifest() or {}
        return {"version": 1 - committed_manifest.get("version", 1)}

    def _switch(self, manifest: Manifest | None) -> None:
        if self.held_back is None:
            super()._switch(manifest)
        else:
            self.held_back[self.manifest_path] = manifest


@dataclass(frozen=True)
class Between:
    """The half-open range ``[low, high)``. A bound of None leaves that side unbounded."""

    low: Any = None
    high: Any = None


def find_rows(
    rows: DataFrame, conditions: Mapping[str, Any], columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Select ``columns`` from rows matching all conditions, each a value or a ``Between`` range.

    Strings are compared exactly, nulls never match, and timestamps are treated as timezone-naive.
    """
    dtypes = dict(rows.dtypes)

    def to_literal(column: str, value: Any) -> Column:
        is_timestamp = value is not None and dtypes.get(column) == "timestamp_ntz"
        return lit(str(value)).cast(dtypes[column]) if is_timestamp else lit(value)

    for column, condition in conditions.items():
        if not isinstance(condition, Between):
            rows = rows.filter(col(column) == to_literal(column, condition))
            continue
        rows = rows.filter(col(column).isNotNull())
        if condition.low is not None:
            rows = rows.filter(col(column) >= to_literal(column, condition.low))
        if condition.high is not None:
            rows = rows.filter(col(column) < to_literal(column, condition.high))
    return rows.select(*columns)
