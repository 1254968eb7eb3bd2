"""Exports for other systems: source tables as CSV, datasets as JSON or through a connector."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx

from scoopmart import schemas
from scoopmart.functions.exact import sum_or_zero
from scoopmart.functions.frames import union_with_tag
from scoopmart.operators.quality import null_cells, text_chars, add_total_row
from scoopmart.plans.warehouse import DATASETS, Warehouse
from scoopmart.schemas import Table
from scoopmart.session import run_concurrently
from scoopmart.sources.csv_tables import (
    list_csv_file_sizes,
    read_csv_table,
    write_csv_table,
)
from scoopmart.sources.documents import compute_field_coverage, write_documents
from scoopmart.sources.tables import ShopTables

# Datasets whose documents have wide, nested or heterogeneous schemas.
DOCUMENT_DATASETS = (
    "enrich_tickets",
    "customer_profiles",
    "wholesale_report",
    "basket_report",
)


def split_by_id_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split all rows into ``num_splits`` similarly sized id ranges, allowing predicate pushdown."""
    if num_splits == 1:
        return [df]
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = df.agg(percentile_approx(column, quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)
    ids = col(column)
    middle_splits = [
        df.filter((ids > low) & (ids <= high)) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(ids.isNull() | (ids <= boundaries[0])),
        *middle_splits,
        df.filter(ids > boundaries[-1]),
    ]


def export_source_tables(shop: ShopTables, target: str, batches: int = 2) -> DataFrame:
    """Write each source table as CSV to ``target/<table>``, read it back and return statistics.

    Tickets and lines are written in ``batches`` ticket id ranges: the first batch overwrites any
    previous export and the rest append.
    """
    spark = shop.spark

    def export_table(table: Table) -> DataFrame:
        path = f"{target}/{table.name}"
        df = shop.read(table)
        batch_dfs = (
            split_by_id_range(df, "ticket_id", batches)
            if "ticket_id" in table.key
            else [df]
        )
        for batch_index, batch_df in enumerate(batch_dfs):
            write_csv_table(batch_df, path, append=batch_index > 0)

        file_bytes = (
            list_csv_file_sizes(spark, path).agg(sum_or_zero("length")).first()[0]
        )
        return read_csv_table(spark, path, table.schema).agg(
            count("*").alias("row_count"),
            null_cells(df).alias("null_cells"),
            text_chars(df).alias("text_chars"),
            lit(file_bytes).cast("bigint").alias("file_bytes"),
        )

    reports = run_concurrently(spark, export_table, schemas.SOURCE_TABLES)
    table_names = [table.name for table in schemas.SOURCE_TABLES]
    report = union_with_tag(dict(zip(table_names, reports)), "table_name")
    return add_total_row(report, "table_name", reports[0].columns)


def export_documents(
    datasets: Mapping[str, DataFrame], target: str, compression: str = "none"
) -> DataFrame:
    """Write warehouse datasets as JSON Lines to ``target/<dataset>`` and return field coverage."""
    spark = next(iter(datasets.values())).sparkSession

    def export_dataset(name: str) -> DataFrame:
        path, df = f"{target}/{name}", datasets[name]
        write_documents(df, path, DATASETS[name].shapes, compression=compression)
        struct_columns = [
            column for column, dtype in df.dtypes if dtype.startswith("struct")
        ]
        return compute_field_coverage(spark, path, struct_columns)

    return union_with_tag(
        dict(zip(datasets, run_concurrently(spark, export_dataset, datasets))),
        "dataset",
    )


def publish_datasets(
    warehouse: Warehouse, connector: str, options: Mapping[str, str]
) -> None:
    """Overwrite all datasets in an external store through any Spark data source.

    ``{dataset}`` in an option is a placeholder for the dataset name, as in
    ``{"collection": "{dataset}"}`` for the ``mongodb`` connector or
    ``{"path": "/exports/{dataset}"}`` for ``orc``.
    """
    if not any("{dataset}" in value for value in options.values()):
        raise ValueError(
            "no option contains {dataset}, so the datasets would overwrite each other"
        )
    datasets = warehouse.read_all()

    def publish_dataset(name: str) -> None:
        write_options = {
            key: value.replace("{dataset}", name) for key, value in options.items()
        }
        datasets[name].write.format(connector).options(**write_options).mode(
            "overwrite"
        ).save()

    run_concurrently(warehouse.spark, publish_dataset, datasets)
