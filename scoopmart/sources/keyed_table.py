"""Upsert into a partitioned Parquet table, rewriting only the affected partitions in one write."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from scoopmart import files
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.operators.joins import filter_by_ids
from scoopmart.sources.datasets import (
    Validator,
    IncompleteDatasetError,
    Manifest,
    VersionedDataset,
)
from scoopmart.workspace import cached

IDS_PER_BLOCK = 100_000
MAX_BLOCKS = 8192
_CUSTOMER_NARROWING = 16

_PARTITION_COLUMNS = ("slot", "block")


def build_id_block_expr(column: str, ids_per_block: int = IDS_PER_BLOCK) -> str:
    """Build a SQL expression that maps contiguous ID ranges to at most ``MAX_BLOCKS`` blocks.

    IDs follow booking order and most updates affect recent IDs, so they touch few blocks. Customer
    updates lack this locality, so customer IDs use narrower ranges and spread over more blocks as
    the number of customers grows.
    """
    block_size = (
        ids_per_block // _CUSTOMER_NARROWING
        if column == "customer_id"
        else ids_per_block
    )
    return f"pmod({column} div {max(block_size, 1)}, {MAX_BLOCKS})"


@dataclass(frozen=True)
class KeyedTable:
    """A dataset with one row per key, partitioned into blocks by a SQL expression over the key.

    Each block has two slots. Changes are written to the inactive slots and committed by updating
    the manifest, so an interrupted write leaves the table unchanged. Concurrent writers are not
    supported.

    ``block_rule`` is the partition expression for a new table; an existing table keeps the one in
    its manifest. The other fields match ``VersionedDataset`` and apply within each block. The
    ``partition_by`` columns have one value per block and are used only for partition pruning.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    block_rule: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    held_back: dict[str, Manifest | None] | None = field(default=None, compare=False)

    @property
    def _data(self) -> VersionedDataset:
        layout = [*_PARTITION_COLUMNS, *self.partition_by], self.sort_by or self.key
        return VersionedDataset(self.spark, self.path, *layout, self.held_back)

    def manifest(self) -> Manifest | None:
        return self._data.manifest()

    def is_stored(self) -> bool:
        return self._data.is_stored()

    def was_begun(self) -> bool:
        return self._data.was_begun()

    def annotate(self, **metadata: Any) -> None:
        self._data.annotate(**metadata)

    def withdraw(self) -> None:
        self._data.withdraw()

    def replace(
        self, rows: DataFrame, validator: Validator | None = None, **metadata: Any
    ) -> None:
        """Overwrite the entire table with ``rows``. See ``Dataset.replace``."""
        self._data.replace(
            _rebalance_by_block(rows, self._new_layout()),
            validator,
            **self._new_layout(),
            **metadata,
        )

    def open(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like``, unless one is already committed."""
        if self.is_stored():
            return
        folder = self._data.folder({"version": 0})
        if not files.is_missing_or_empty(self.spark, folder):
            raise IncompleteDatasetError(f"{self.path} has rows but no manifest")
        files.ensure_directory(self.spark, folder)
        layout = self._new_layout()
        self._data.mark_stored(
            _rebalance_by_block(like, layout).schema, version=0, **layout
        )

    def read(self) -> DataFrame:
        manifest = self._data.complete_manifest()
        is_active = f"slot = {_active_slot_expr(manifest)} AND NOT {_build_block_filter(manifest['emptied'])}"
        return self._data.read(manifest).filter(is_active).drop(*_PARTITION_COLUMNS)

    def blocks_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct blocks for the keys in ``rows``. The block rule bounds the count."""
        block_expr = self._data.complete_manifest()["block_rule"]
        return sorted(rows.selectExpr(f"collect_set(int({block_expr}))").first()[0])

    def read_blocks(self, blocks: Sequence[int]) -> DataFrame:
        """Read the given blocks without listing files in any other block."""
        manifest = self._data.complete_manifest()
        schema = StructType.fromJson(manifest["schema"]).toNullable()
        paths = [
            self._block_path(manifest, b)
            for b in blocks
            if b not in manifest["emptied"]
        ]
        if existing_paths := [path for path in paths if files.exists(self.spark, path)]:
            reader = self.spark.read.schema(schema).option(
                "basePath", self._data.folder(manifest)
            )
            return (
                reader.parquet(*existing_paths)
                .select(*schema.names)
                .drop(*_PARTITION_COLUMNS)
            )
        return create_local_dataframe(self.spark, [], schema).drop(*_PARTITION_COLUMNS)

    def rows_for(self, ids_df: DataFrame) -> DataFrame:
        """Return rows whose ID (the first key column) is in the already materialized ``ids_df``."""
        return filter_by_ids(
            self.read_blocks(self.blocks_of(ids_df)), ids_df, self.key[0]
        )

    def replace_blocks(
        self, blocks: Sequence[int], rows: DataFrame, **metadata: Any
    ) -> None:
        """Overwrite ``blocks`` with ``rows``, which may be derived from this table."""
        if not blocks:
            return
        manifest = self._data.complete_manifest()
        manifest = manifest | {"moved": sorted(set(manifest["moved"]) ^ set(blocks))}
        # Dynamic partition overwrite skips blocks with no rows, leaving their stale files in place.
        stale_files = {block: self._first_file(manifest, block) for block in blocks}
        self._write(rows, manifest, "overwrite")
        empty_blocks = [
            block for block in manifest["emptied"] if block not in stale_files
        ]
        empty_blocks += [
            block
            for block in blocks
            if self._first_file(manifest, block) == stale_files[block]
        ]
        self.annotate(moved=manifest["moved"], emptied=empty_blocks, **metadata)

    def append(self, rows: DataFrame) -> None:
        """Append rows to a table whose blocks are never overwritten. Not idempotent."""
        self._write(rows, self._data.complete_manifest(), "append")

    def upsert(self, rows: DataFrame, in_place_of: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key, using null-safe equality.

        If given, ``in_place_of`` holds the keys to replace and must include every key in ``rows``.
        Keys with no replacement row are deleted.
        """
        with cached(
            rows if in_place_of is None else in_place_of.select(*self.key)
        ) as keys_df:
            blocks = self.blocks_of(keys_df)
            unchanged_df = _anti_join_keys(self.read_blocks(blocks), keys_df, self.key)
            self.replace_blocks(blocks, unchanged_df.unionByName(rows))

    def includes(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return self._data.complete_manifest().get("batch_id", -1) >= batch_id

    def accumulate(
        self, batch_df: DataFrame, measures: Mapping[str, str], batch_id: int
    ) -> None:
        """Merge a micro-batch into the running aggregates exactly once.

        ``measures`` maps each column to its aggregate function, such as ``sum`` or ``max``.
        """
        if self.includes(batch_id):
            return
        agg_exprs = [
            expr(f"{agg_func}({name}) AS {name}") for name, agg_func in measures.items()
        ]
        with cached(batch_df.groupBy(*self.key).agg(*agg_exprs)) as batch_agg_df:
            blocks = self.blocks_of(batch_agg_df)
            combined_df = self.read_blocks(blocks).unionByName(batch_agg_df)
            self.replace_blocks(
                blocks,
                combined_df.groupBy(*self.key).agg(*agg_exprs),
                batch_id=batch_id,
            )

    def _new_layout(self) -> Manifest:
        """Return the initial layout. ``moved`` lists blocks in slot 1, ``emptied`` empty blocks."""
        return {"block_rule": self.block_rule, "moved": [], "emptied": []}

    def _block_path(self, manifest: Manifest, block: int) -> str:
        return f"{self._data.folder(manifest)}/slot={int(block in manifest['moved'])}/block={block}"

    def _first_file(self, manifest: Manifest, block: int) -> str | None:
        partition_glob = "/*" * len(self.partition_by)
        return files.find_first_match(
            self.spark, self._block_path(manifest, block), f"{partition_glob}/part-*"
        )

    def _write(self, rows: DataFrame, manifest: Manifest, mode: str) -> None:
        table_schema = StructType.fromJson(manifest["schema"]).toNullable()
        rows = rows.to(
            StructType(
                [
                    column
                    for column in table_schema
                    if column.name not in _PARTITION_COLUMNS
                ]
            )
        )
        writer = self._data.writer(_rebalance_by_block(rows, manifest), "dynamic")
        writer.mode(mode).parquet(self._data.folder(manifest))


def _anti_join_keys(
    rows: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``keys_df``, using null-safe equality."""
    join_condition = " AND ".join(f"kept.{name} <=> gone.{name}" for name in key_cols)
    return rows.alias("kept").join(
        keys_df.alias("gone"), expr(join_condition), "left_anti"
    )


def _build_block_filter(blocks: Collection[int]) -> str:
    return f"block IN ({', '.join(map(str, blocks))})" if blocks else "false"


def _active_slot_expr(manifest: Manifest) -> str:
    return f"int({_build_block_filter(manifest['moved'])})"


def _rebalance_by_block(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``block`` and ``slot``, rebalancing to limit files per block and split skewed blocks."""
    with_block_df = rows.selectExpr("*", f"int({manifest['block_rule']}) AS block")
    return with_block_df.hint("rebalance", "block").selectExpr(
        "*", f"{_active_slot_expr(manifest)} AS slot"
    )
