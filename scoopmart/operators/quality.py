"""Data quality checks for typed tables: uniqueness, referential integrity, sizes and totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    first,
    lit,
    lower,
    struct,
    translate,
    trim,
)

from scoopmart import schemas
from scoopmart.functions.exact import sum_or_zero
from scoopmart.functions.frames import union_all, union_with_tag
from scoopmart.functions.shop import LINE_REVENUE
from scoopmart.operators.joins import join_lookup

# The declared keys, plus two unenforced keys that are worth monitoring.
KEY_CHECKS = (
    *((table.name, table.key) for table in schemas.SOURCE_TABLES),
    (schemas.TICKET_LINES.name, ("ticket_id", "product_id")),
    (schemas.TICKET_FEED.name, ("ticket_id",)),
)

# String columns that the KPIs group or filter by.
LABEL_COLUMNS = {
    "products": ("category",),
    "customers": (
        "business_type",
        "segment",
        "purchase_frequency",
        "favorite_flavor",
        "location",
    ),
    "tickets": ("payment_method",),
    "ticket_lines": ("channel",),
    "shifts": ("shift",),
}


def check_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return key values that are duplicated or contain a null, with their ``row_count``."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_cols)
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return key_counts.filter(f"row_count > 1 OR {has_null}")


def check_unique_keys(
    tables: Mapping[str, DataFrame],
    checks: Iterable[tuple[str, Sequence[str]]] = KEY_CHECKS,
) -> DataFrame:
    """Run ``check_unique`` for each table and key, formatting key values as strings."""

    def find_violations(table_name: str, key_cols: Sequence[str]) -> DataFrame:
        key_parts = ", ".join(f"coalesce(string({name}), 'null')" for name in key_cols)
        return check_unique(tables[table_name], key_cols).select(
            lit(table_name).alias("table_name"),
            lit(",".join(key_cols)).alias("key_columns"),
            expr(f"concat_ws('|', {key_parts}) AS key_value"),
            "row_count",
        )

    return union_all(
        find_violations(table_name, key_cols) for table_name, key_cols in checks
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key_col: str) -> DataFrame:
    """Return non-null ids in ``child`` that are missing from ``parent``, with their row counts."""
    key_counts = (
        child.dropna(subset=[key_col])
        .groupBy(key_col)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent, key_col, "left_anti").withColumnRenamed(
        key_col, "missing_id"
    )


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``find_orphan_keys`` independently for each declared foreign key."""
    return union_all(
        find_orphan_keys(tables[table.name], tables[fk.parent], fk.column).select(
            lit(table.name).alias("table_name"),
            lit(fk.column).alias("column_name"),
            "*",
        )
        for table in schemas.SOURCE_TABLES
        for fk in table.foreign_keys
    )


def null_cells(df: DataFrame) -> Column:
    """Build an aggregate expression that counts nulls across all columns."""
    return expr(" + ".join(f"count(*) - count(`{name}`)" for name in df.columns))


def text_chars(df: DataFrame) -> Column:
    """Build an aggregate expression that counts code points across all string columns."""
    lengths = [
        f"coalesce(length({name}), 0L)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return sum_or_zero(" + ".join(lengths) or "0L")


def add_total_row(
    report: DataFrame, label_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add a row labelled ``total`` that sums ``sum_cols`` and leaves the other columns null."""
    agg_exprs = [
        (
            f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}"
            if name in sum_cols
            else f"if(grouping({label_col}) = 0, max({name}), NULL) AS {name}"
        )
        for name, dtype in report.dtypes
        if name != label_col
    ]
    return (
        report.rollup(label_col).agg(*map(expr, agg_exprs)).fillna({label_col: "total"})
    )


def row_count_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the column and row counts of each table, with a total row."""
    table_counts = {
        name: df.selectExpr(
            f"{len(df.columns)} AS column_count", "count(*) AS row_count"
        )
        for name, df in tables.items()
    }
    report = union_with_tag(table_counts, "table_name")
    return add_total_row(report, "table_name", ["column_count", "row_count"])


def ticket_totals(lines: DataFrame) -> DataFrame:
    """Compute ``line_total`` per ticket. ``complete`` means no line has a null price or quantity."""
    return lines.groupBy("ticket_id").agg(
        sum_or_zero(LINE_REVENUE).alias("line_total"),
        expr("every(unit_price IS NOT NULL AND quantity IS NOT NULL) AS complete"),
    )


def reconcile_ticket_totals(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the amount charged with the line total for every ticket id in either table."""
    charged_totals = tickets.selectExpr("ticket_id", "total", "true AS booked")
    return charged_totals.join(ticket_totals(lines), "ticket_id", "full").selectExpr(
        "ticket_id",
        "total",
        "line_total",
        "total - line_total AS difference",
        """CASE WHEN booked IS NULL THEN 'no_ticket'
                WHEN complete IS NULL THEN 'no_lines'
                WHEN total IS NULL OR NOT complete THEN 'incomplete'
                WHEN total = line_total THEN 'match'
                ELSE 'mismatch' END AS status""",
    )


def double_rung_tickets(tickets: DataFrame) -> DataFrame:
    """Find timestamped tickets that duplicate an earlier ticket in every field except the id.

    The KPIs count these duplicates as separate sales. ``first_ticket_id`` identifies the original.
    """
    sales = tickets.filter("ts IS NOT NULL").withColumn(
        "sale", struct("ts", "customer_id", "payment_method", "total")
    )
    duplicate_groups = (
        sales.groupBy("sale")
        .agg(
            F.min("ticket_id").alias("first_ticket_id"), count("*").alias("times_rung")
        )
        .filter("times_rung > 1")
    )
    duplicates = join_lookup(sales, duplicate_groups, "sale", "inner").filter(
        "ticket_id > first_ticket_id"
    )
    return duplicates.select(*schemas.TICKETS.columns, "first_ticket_id")


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label, and strip accents from its vowels."""
    return translate(lower(trim(column)), "áéíóúü", "aeiouu")


def label_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, accents or surrounding spaces.

    ``usual_label`` is the most frequent spelling. String comparison is exact, so each variant forms
    a separate group in the KPIs.
    """

    def count_labels(table_name: str, columns: Sequence[str]) -> DataFrame:
        labels = (
            tables[table_name]
            .unpivot([], list(columns), "column_name", "label")
            .dropna()
        )
        return labels.groupBy("column_name", "label").agg(count("*").alias("row_count"))

    label_counts = {
        name: count_labels(name, columns) for name, columns in LABEL_COLUMNS.items()
    }
    label_window = Window.partitionBy(
        "table_name", "column_name", normalize_label("label")
    )
    canonical = first("label").over(label_window.orderBy(desc("row_count"), "label"))
    with_canonical = union_with_tag(label_counts, "table_name").withColumn(
        "usual_label", canonical
    )
    return with_canonical.filter("label <> usual_label")
