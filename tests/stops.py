"""Fault injection helpers for testing that jobs recover from worst-case interruptions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from scoopmart.sources.datasets import Manifest
from scoopmart.sources.keyed_table import KeyedTable


@contextmanager
def stop_while_overwriting(table: KeyedTable) -> Iterator[None]:
    """Inject and expect a failure after a write to ``table``, corrupting any overwritten data."""
    original_write = KeyedTable._write

    def corrupt_and_fail(
        self: KeyedTable, df: DataFrame, manifest: Manifest, mode: str
    ) -> None:
        if self.path != table.path:
            return original_write(self, df, manifest, mode)
        files_before = list_data_files(self.path)
        original_write(self, df, manifest, mode)
        for file in (
            list_data_files(self.path) - files_before if mode == "overwrite" else ()
        ):
            file.write_bytes(b"ruined")
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(KeyedTable, "_write", corrupt_and_fail)
        yield


def list_data_files(path: str) -> set[Path]:
    """Return the Parquet files under ``path``. Their names change whenever they are rewritten."""
    return set(Path(path).rglob("part-*.parquet"))


def find_rewritten_folders(files_before: set[Path], path: str) -> set[str]:
    """Return the subfolders of ``path`` that contain data files not in ``files_before``."""
    return {
        file.relative_to(path).parts[0] for file in list_data_files(path) - files_before
    }
