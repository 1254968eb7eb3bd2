"""Write a cleaned copy of the source tables with an audit trail of every change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from scoopmart import files, schemas
from scoopmart.functions.exact import sum_or_zero
from scoopmart.functions.frames import union_all, union_with_tag
from scoopmart.operators import quality
from scoopmart.operators.joins import join_lookup, filter_by_ids
from scoopmart.schemas import Table
from scoopmart.session import run_concurrently, run_steps_concurrently
from scoopmart.sources.datasets import Dataset
from scoopmart.sources.tables import ShopTables
from scoopmart.workspace import checkpoint


def removed_tickets(target: ShopTables) -> Dataset:
    """Return the tickets removed by ``clean_source_tables``, each with its ``first_ticket_id``."""
    return Dataset(target.spark, f"{target.folder}/changes/removed_tickets")


def replaced_spellings(target: ShopTables) -> Dataset:
    """Return the label variants replaced by ``clean_source_tables`` and their ``usual_label``."""
    return Dataset(target.spark, f"{target.folder}/changes/replaced_spellings")


def clean_source_tables(shop: ShopTables, target: ShopTables) -> DataFrame:
    """Write the six source tables with tickets deduplicated and labels normalized.

    A duplicate ticket is removed only if it has no lines of its own. A shift label is unchanged if
    another shift that day has the same normalized name, since their keys would collide. Both rules
    are evaluated on the original tables, and nothing else is modified. Returns audit metrics for
    each table.
    """
    spark = shop.spark
    if files.qualify_path(spark, shop.folder) == files.qualify_path(
        spark, target.folder
    ):
        raise ValueError("the cleaned tables cannot take the place of the given ones")
    run_steps_concurrently(
        spark,
        lambda: removed_tickets(target).replace(_find_duplicates_without_lines(shop)),
        partial(
            replaced_spellings(target).replace,
            quality.label_variants(shop.source_tables()),
        ),
    )
    label_variants = replaced_spellings(target).read()
    duplicates = removed_tickets(target).read()

    def clean_table(table: Table) -> tuple[str, DataFrame]:
        source_df = shop.read(table)
        target_dataset = Dataset(spark, target.path(table))
        is_tickets = table == schemas.TICKETS
        deduplicated_df = (
            source_df.join(duplicates, "ticket_id", "left_anti")
            if is_tickets
            else source_df
        )
        normalized_df = _normalize_labels(
            deduplicated_df, table, label_variants, source_df
        )
        target_dataset.replace(normalized_df.select(*table.columns))
        removed_df = duplicates if is_tickets else duplicates.limit(0)
        metrics = union_all(
            [
                source_df.selectExpr("count(*) AS source_rows"),
                removed_df.selectExpr("count(*) AS removed"),
                target_dataset.read().selectExpr("count(*) AS stored_rows"),
                normalized_df.selectExpr("count_if(respelled) AS respelled"),
                removed_df.agg(sum_or_zero("total").alias("removed_revenue")),
            ]
        )
        return table.name, metrics.agg(
            *(F.max(name).alias(name) for name in metrics.columns)
        )

    return union_with_tag(
        dict(run_concurrently(spark, clean_table, schemas.SOURCE_TABLES)), "table_name"
    )


def _find_duplicates_without_lines(shop: ShopTables) -> DataFrame:
    duplicates = checkpoint(quality.double_rung_tickets(shop.tickets))
    ids_with_lines = (
        filter_by_ids(shop.lines, duplicates, "ticket_id")
        .select("ticket_id")
        .distinct()
    )
    return duplicates.join(ids_with_lines, "ticket_id", "left_anti")


def _normalize_labels(
    df: DataFrame, table: Table, label_variants: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Replace label variants with their canonical form and flag changed rows as ``respelled``."""
    df = df.withColumn("respelled", lit(False))
    for column in quality.LABEL_COLUMNS.get(table.name, ()):
        column_variants = label_variants.filter(
            f"table_name = '{table.name}' AND column_name = '{column}'"
        )
        label_lookup = column_variants.select(col("label").alias(column), "usual_label")
        df = join_lookup(
            df, label_lookup, column, row_key=table.key, keys_from=source_df
        )
        replacement = col("usual_label")
        if column in table.key:
            other_key_columns = [name for name in table.key if name != column]
            rows_per_key = count("*").over(
                Window.partitionBy(*other_key_columns, quality.normalize_label(column))
            )
            replacement = when(rows_per_key == 1, replacement)
        flag_update = {"respelled": col("respelled") | replacement.isNotNull()}
        df = df.withColumns({column: coalesce(replacement, column), **flag_update})
        df = df.drop("usual_label")
    return df
