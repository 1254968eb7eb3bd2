"""Full refresh: build the silver, gold and forecast datasets from the six source tables."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from scoopmart import __version__, schemas
from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.operators.quality import row_count_report, add_total_row
from scoopmart.plans.forecasting import forecast_and_plan
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.plans.warehouse import DATASETS, Warehouse, list_datasets
from scoopmart.session import run_concurrently, run_steps_concurrently
from scoopmart.sources.tables import ShopTables

log = logging.getLogger(__name__)


def refresh_analytics(
    shop: ShopTables, warehouse: Warehouse, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the three silver and eight gold datasets, and return an audit of the stored data.

    The datasets are committed atomically, so a failed refresh leaves the warehouse unchanged.
    """
    names = list_datasets("silver", "gold")
    with warehouse.changing() as staged:
        # Use a unique fingerprint so datasets modified by feeds aren't mistaken for this run's output.
        build_datasets(shop, staged, names, rules, inputs=uuid.uuid4().hex)
    return add_total_row(warehouse.audit(names), "dataset", ["row_count"])


def refresh_and_forecast(
    shop: ShopTables,
    warehouse: Warehouse,
    rules: ShopRules = DEFAULT_RULES,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Refresh the silver, gold and forecast datasets, and return an audit of all thirteen.

    Datasets already built from the same source files and rules are skipped, so repeating the call
    resumes an interrupted run. ``stop_after`` names a silver or gold dataset after which to stop
    early, in which case no audit is returned.
    """
    warehouse.settle()
    input_fingerprint = fingerprint(shop, rules)
    analytics_names = list_datasets("silver", "gold")
    requested_names = (
        analytics_names
        if stop_after is None
        else analytics_names[: analytics_names.index(stop_after) + 1]
    )
    stale_names = [
        name for name in DATASETS if warehouse.inputs_of(name) != input_fingerprint
    ]
    build_datasets(
        shop,
        warehouse,
        [name for name in requested_names if name in stale_names],
        rules,
        input_fingerprint,
    )
    if stop_after is not None:
        log.info("stopped after %s", stop_after)
        return None
    if stale_names or warehouse.behind():
        forecast_and_plan(warehouse, rules)
    return warehouse.audit(DATASETS)


def build_datasets(
    shop: ShopTables,
    warehouse: Warehouse,
    names: Sequence[str],
    rules: ShopRules = DEFAULT_RULES,
    inputs: str | None = None,
) -> None:
    """Build and store the named silver datasets concurrently, then the gold ones from stored silver."""
    if not names:
        return
    run_concurrently(shop.spark, shop.require, schemas.SOURCE_TABLES)
    # Invalidate the ledger: feeds merged into the old tickets must not update the rebuilt datasets.
    warehouse.ledger.withdraw()

    def log_source_row_counts() -> None:
        for row in sorted(row_count_report(shop.source_tables()).collect()):
            log.info("read %s: %d rows", row.table_name, row.row_count)

    def build_dataset(name: str, builder: DatasetBuilder) -> None:
        warehouse.store(name, getattr(builder, name)(), inputs=inputs)

    silver_names, gold_names = (
        [n for n in list_datasets(layer) if n in names] for layer in ("silver", "gold")
    )
    silver_steps = (
        partial(build_dataset, name, DatasetBuilder(shop, rules))
        for name in silver_names
    )
    run_steps_concurrently(shop.spark, *silver_steps, log_source_row_counts)
    if gold_names:
        silver_dfs = {
            name: warehouse.read(name) for name in ("enrich_tickets", "product_catalog")
        }
        run_concurrently(
            shop.spark,
            partial(build_dataset, builder=DatasetBuilder(shop, rules, silver_dfs)),
            gold_names,
        )


def fingerprint(shop: ShopTables, rules: ShopRules) -> str:
    """Hash the source files' paths, sizes and modification times, the rules and the library version."""
    reader = shop.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([shop.path(table) for table in schemas.SOURCE_TABLES])
    digest = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(f"{digest} {rules} {__version__}".encode()).hexdigest()
