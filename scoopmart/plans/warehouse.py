"""Layers, keys and storage layout of the thirteen warehouse datasets."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scoopmart import files, schemas
from scoopmart.functions.exact import sum_or_zero
from scoopmart.functions.frames import create_local_dataframe, union_with_tag
from scoopmart.operators.baskets import BASKET_REPORT_COLUMNS
from scoopmart.operators.forecast import FORECAST_SCHEMA
from scoopmart.operators.production import PLAN_SCHEMA
from scoopmart.operators.sales import PERIOD_REPORT_COLUMNS
from scoopmart.operators.wholesale import WHOLESALE_COLUMNS_BY_KIND
from scoopmart.schemas import Table
from scoopmart.session import run_concurrently, run_steps_concurrently
from scoopmart.sources.datasets import Manifest, VersionedDataset
from scoopmart.sources.keyed_table import IDS_PER_BLOCK, KeyedTable, build_id_block_expr

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when a dataset has more than one row for the same key."""


@dataclass(frozen=True)
class DatasetSpec:
    """Static metadata for a dataset.

    ``control`` is the column that audits sum. ``shapes`` lists a tagged dataset's columns per kind.
    ``schema_if_absent`` marks an optional dataset, which reads as empty when it is missing.
    """

    layer: str
    key: Sequence[str]
    control: str = "revenue"
    shapes: Mapping[str, Sequence[str]] | None = None
    schema_if_absent: str | None = None


# Listed in build order.
DATASETS = {
    "enrich_tickets": DatasetSpec("silver", ["ticket_id"], "total"),
    "product_catalog": DatasetSpec("silver", ["product_id"], "unit_margin"),
    "customer_profiles": DatasetSpec("silver", ["customer_id"], "summary.total_spent"),
    "period_sales": DatasetSpec(
        "gold", ["kind", "period"], shapes=PERIOD_REPORT_COLUMNS
    ),
    "hourly_traffic": DatasetSpec("gold", ["hour", "weekday"]),
    "product_performance": DatasetSpec("gold", ["product_id"]),
    "segment_performance": DatasetSpec("gold", ["segment"]),
    "payment_mix": DatasetSpec("gold", ["payment_method"]),
    "wholesale_report": DatasetSpec(
        "gold", ["kind", "product_id", "customer_id"], shapes=WHOLESALE_COLUMNS_BY_KIND
    ),
    "shift_load": DatasetSpec("gold", ["day", "shift"], "shift_cost"),
    "basket_report": DatasetSpec(
        "gold",
        ["kind", "line_count", "segment"],
        "tickets",
        shapes=BASKET_REPORT_COLUMNS,
    ),
    "forecast_sales": DatasetSpec(
        "forecast", ["period"], schema_if_absent=FORECAST_SCHEMA
    ),
    "production_plan": DatasetSpec(
        "forecast", ["product_id"], "daily_units", schema_if_absent=PLAN_SCHEMA
    ),
}


def list_datasets(*layers: str) -> list[str]:
    """Return the names of the datasets in the given layers."""
    return [name for name, spec in DATASETS.items() if spec.layer in layers]


@dataclass(frozen=True)
class Warehouse:
    """A folder with one Parquet dataset per name in ``DATASETS``.

    Between refreshes it also maintains *ledgers* (copies of the source tables with all later
    batches merged in) and their *running aggregates*; see ``maintenance``. ``ids_per_block`` sets
    the partition size of the incrementally updated tables.
    """

    spark: SparkSession
    folder: str
    ids_per_block: int = IDS_PER_BLOCK
    held_back: dict[str, Manifest | None] | None = field(default=None, compare=False)

    def dataset(self, name: str) -> VersionedDataset | KeyedTable:
        """Return a dataset's storage handle, with a layout suited to its query or update pattern."""
        if name == "enrich_tickets":
            partition_columns = ["year", "month"]
            sort_columns = ["customer_segment", "payment_method"]
            # Put the id first: upserts sort by the key, which is slow if its first column has many ties.
            table = self._table(
                name,
                ["ticket_id", *partition_columns],
                "coalesce(100 * year + month, 0)",
            )
            return replace(table, partition_by=partition_columns, sort_by=sort_columns)
        if name == "customer_profiles":
            return self._table_by_id(name, ["customer_id"])
        if name == "period_sales":
            return self._table(name, DATASETS[name].key, "left(period, 4)")
        return self._whole(name)

    def book(self, table: Table) -> VersionedDataset | KeyedTable:
        """Return a source table's ledger, partitioned by id range if the table grows with sales."""
        if table in schemas.APPENDABLE_TABLES:
            return self._table_by_id(f"books/{table.name}", table.key)
        return self._whole(f"books/{table.name}")

    @property
    def ledger(self) -> KeyedTable:
        """The ticket ledger.

        ``day`` is a ticket's date; ``sent_at`` and ``message_id`` identify its current message.
        ``change`` records whether feeds have ``inserted`` it, ``updated`` it or left it ``unchanged``,
        and ``booked`` holds its original values from before its first message.
        """
        return self.book(schemas.TICKETS)

    @property
    def accounts(self) -> KeyedTable:
        """Running aggregates per customer."""
        return self._table_by_id("tallies/accounts", ["customer_id"])

    @property
    def sales_tallies(self) -> VersionedDataset:
        """Running aggregates per clock hour, payment method, ticket total and line count."""
        return self._whole("tallies/sales")

    @property
    def product_tallies(self) -> VersionedDataset:
        """Running aggregates per product, for all lines and for wholesale lines."""
        return self._whole("tallies/products")

    @property
    def unaddressed_messages(self) -> KeyedTable:
        """Dead-letter table of feed messages that could not be applied because they lack a ticket id."""
        return self._table_by_id("unaddressed_messages", ["message_id"])

    @contextmanager
    def changing(self) -> Iterator[Warehouse]:
        """Start a transaction and yield a staged warehouse whose writes commit when the block exits.

        Other readers see the previous state until then, or if the block fails. Each table may be
        written only once per transaction.
        """
        self.settle()
        staged = replace(self, held_back={})
        yield staged
        journal = {
            path.removeprefix(self.folder): manifest
            for path, manifest in staged.held_back.items()
        }
        files.write_note(self.spark, self._journal_path, journal)
        self.settle()

    def settle(self) -> None:
        """Apply the journal's pending manifests, completing a new or interrupted commit."""
        if pending := self._pending():
            manifest_writes = (
                partial(files.write_note, self.spark, *entry)
                for entry in pending.items()
            )
            run_steps_concurrently(self.spark, *manifest_writes)
            files.write_note(self.spark, self._journal_path, {})

    def store(self, name: str, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite a dataset, provided it has no duplicate keys.

        In ``metadata``, ``inputs`` is a fingerprint of the source tables and rules that produced the
        rows, and ``deliveries`` lists the batches applied on top of them.
        """
        key_columns = DATASETS[name].key

        def require_unique_key(written_df: DataFrame) -> None:
            if (
                duplicate := written_df.groupBy(*key_columns)
                .count()
                .filter("count > 1")
                .first()
            ):
                raise DuplicateKeyError(f"{name} is not unique: {duplicate.asDict()}")

        self.dataset(name).replace(rows, require_unique_key, **metadata)
        log.info("stored %s", name)

    def origin_of(self, name: str) -> dict[str, Any]:
        """Return a dataset's lineage: ``inputs`` and ``deliveries`` (None and [] if incomplete)."""
        manifest = self.dataset(name).manifest() or {}
        return {
            "inputs": manifest.get("inputs"),
            "deliveries": manifest.get("deliveries", []),
        }

    def inputs_of(self, name: str) -> str | None:
        """Return a dataset's input fingerprint, or None if the dataset is incomplete."""
        return self.origin_of(name)["inputs"]

    def behind(self, names: Iterable[str] = DATASETS) -> list[str]:
        """Return the datasets that a batch has made stale and that have not been rebuilt since."""
        return [
            name
            for name in names
            if (self.dataset(name).manifest() or {}).get("behind")
        ]

    def read(self, name: str) -> DataFrame:
        """Read a stored dataset. Raises ``IncompleteDatasetError`` if its write was interrupted."""
        dataset = self.dataset(name)
        schema = DATASETS[name].schema_if_absent
        if schema and not dataset.was_begun():
            return create_local_dataframe(self.spark, [], schema)
        return dataset.read()

    def read_all(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of all datasets, keyed by name."""
        snapshot = replace(self, held_back=self._pending())
        return dict(
            zip(DATASETS, run_concurrently(self.spark, snapshot.read, DATASETS))
        )

    def audit(self, names: Iterable[str]) -> DataFrame:
        """Return the layer, row count and control sum of each ``dataset``, from the stored data."""
        metrics_by_dataset = {
            name: self.read(name).agg(
                lit(DATASETS[name].layer).alias("layer"),
                count("*").alias("row_count"),
                sum_or_zero(DATASETS[name].control)
                .cast("decimal(38,2)")
                .alias("control_sum"),
            )
            for name in names
        }
        return union_with_tag(metrics_by_dataset, "dataset")

    @property
    def _journal_path(self) -> str:
        return f"{self.folder}/_JOURNAL.json"

    def _pending(self) -> dict[str, Manifest | None]:
        journal = files.read_metadata(self.spark, self._journal_path) or {}
        return {f"{self.folder}{path}": manifest for path, manifest in journal.items()}

    def _whole(self, name: str) -> VersionedDataset:
        return VersionedDataset(
            self.spark, f"{self.folder}/{name}", held_back=self.held_back
        )

    def _table(
        self, name: str, key_columns: Sequence[str], block_expr: str
    ) -> KeyedTable:
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, path, key_columns, block_expr, held_back=self.held_back
        )

    def _table_by_id(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        return self._table(
            name, key_columns, build_id_block_expr(key_columns[0], self.ids_per_block)
        )
