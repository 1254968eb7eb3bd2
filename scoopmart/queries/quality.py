"""Data quality checks for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart import schemas
from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import quality, screening
from scoopmart.plans import cleaning
from scoopmart.queries.sql_parts import LINE_REVENUE
from scoopmart.sources import catalog
from scoopmart.sources.tables import ShopTables
from scoopmart.workspace import checkpoint, new_work_folder


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or null keys in the source tables and the ticket feed."""
    tables = ShopTables(spark, folder)
    return quality.check_unique_keys(
        {**tables.source_tables(), "ticket_feed": tables.feed}
    )


def _duplicate_keys_sql(table: str, key_columns: tuple[str, ...]) -> str:
    key_values_sql = ", ".join(
        f"coalesce({column}::VARCHAR, 'null')" for column in key_columns
    )
    return f"""
        SELECT '{table}' AS table_name, '{",".join(key_columns)}' AS key_columns,
               concat_ws('|', {key_values_sql}) AS key_value, count(*) AS row_count
        FROM {table} GROUP BY {", ".join(key_columns)}
        HAVING count(*) > 1 OR {" IS NULL OR ".join(key_columns)} IS NULL
    """


CHECK_UNIQUE_KEYS_SQL = "UNION ALL".join(
    _duplicate_keys_sql(*check) for check in quality.KEY_CHECKS
)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in tickets and ticket lines that have no matching parent row."""
    return quality.check_references(ShopTables(spark, folder).source_tables())


CHECK_REFERENCES_SQL = """
SELECT 'tickets' AS table_name, 'customer_id' AS column_name, customer_id AS missing_id,
       count(*) AS row_count
FROM tickets ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'ticket_lines', 'ticket_id', ticket_id, count(*)
FROM ticket_lines ANTI JOIN tickets USING (ticket_id) GROUP BY ticket_id
UNION ALL
SELECT 'ticket_lines', 'product_id', product_id, count(*)
FROM ticket_lines ANTI JOIN products USING (product_id) GROUP BY product_id
"""


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each feed message against the tickets schema and report any failure reasons."""
    return cast_decimals_to_double(
        screening.conform_schema(ShopTables(spark, folder).feed, schemas.TICKETS)
    )


CONFORM_SCHEMA_SQL = """
SELECT * EXCLUDE (problems) REPLACE (total::DOUBLE AS total),
       if(problems = '', 'accepted', 'invalid') AS outcome, nullif(problems, '') AS reason
FROM (
    SELECT *, concat_ws(';', if(ticket_id IS NULL, 'ticket_id:null_key', NULL),
                        if(length(payment_method) > 50, 'payment_method:too_long', NULL))
           AS problems
    FROM ticket_feed
)
"""


def ticket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticket's total from its line items."""
    return cast_decimals_to_double(
        quality.ticket_totals(ShopTables(spark, folder).lines)
    )


TICKET_TOTALS_SQL = f"""
SELECT ticket_id, coalesce(sum({LINE_REVENUE}), 0)::DOUBLE AS line_total,
       count({LINE_REVENUE}) = count(*) AS complete
FROM ticket_lines GROUP BY ticket_id
"""


def reconcile_ticket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the amount charged for each ticket with the sum of its line items."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        quality.reconcile_ticket_totals(tables.tickets, tables.lines)
    )


RECONCILE_TICKET_TOTALS_SQL = f"""
SELECT ticket_id, total::DOUBLE AS total, line_total,
       (total - line_total::DECIMAL(30, 2))::DOUBLE AS difference,
       CASE WHEN tickets.ticket_id IS NULL THEN 'no_ticket' WHEN line_total IS NULL THEN 'no_lines'
            WHEN total IS NULL OR NOT complete THEN 'incomplete'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM tickets FULL JOIN ({TICKET_TOTALS_SQL}) USING (ticket_id)
"""


def double_rung_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales duplicated under another ticket ID, which the KPIs double-count."""
    return cast_decimals_to_double(
        quality.double_rung_tickets(ShopTables(spark, folder).tickets)
    )


DOUBLE_RUNG_TICKETS_SQL = """
SELECT * REPLACE (total::DOUBLE AS total),
       min(ticket_id) OVER (PARTITION BY ts, customer_id, payment_method, total) AS first_ticket_id
FROM tickets WHERE ts IS NOT NULL QUALIFY ticket_id <> first_ticket_id
"""


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants of labels (segment, payment method, etc.) that split KPI groups."""
    return quality.label_variants(ShopTables(spark, folder).source_tables())


_LABEL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label,
               count(*) AS row_count FROM {table} GROUP BY {column}"""
    for table, columns in quality.LABEL_COLUMNS.items()
    for column in columns
)

_NORMALIZE_LABEL_TEMPLATE = "translate(lower(trim({}, ' ')), 'áéíóúü', 'aeiouu')"

LABEL_VARIANTS_SQL = f"""
SELECT *, first(label) OVER (PARTITION BY table_name, column_name, {_NORMALIZE_LABEL_TEMPLATE.format("label")}
                             ORDER BY row_count DESC, label) AS usual_label
FROM ({_LABEL_COUNTS}) QUALIFY label <> usual_label
"""


def clean_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables with deduplicated sales and normalized labels, and count the changes."""
    target = ShopTables(spark, new_work_folder(spark, "cleaned-tables"))
    return cast_decimals_to_double(
        cleaning.clean_source_tables(ShopTables(spark, folder), target)
    )


def _cleaning_sql(table: str) -> str:
    is_duplicate = (
        "ticket_id IN (SELECT ticket_id FROM repeats)"
        if table == "tickets"
        else "false"
    )
    has_label_variant = " OR ".join(
        f"""{column} IN (SELECT label FROM variants
                         WHERE table_name = '{table}' AND column_name = '{column}')"""
        for column in quality.LABEL_COLUMNS.get(table, ())
    )
    if table == "shifts":
        has_label_variant += f" AND count(*) OVER (PARTITION BY day, {_NORMALIZE_LABEL_TEMPLATE.format('shift')}) = 1"
    return f"""
        SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) FILTER (gone) AS removed,
               count(*) FILTER (NOT gone) AS stored_rows,
               count(*) FILTER (is_odd AND NOT gone) AS respelled,
               coalesce(sum({"total" if table == "tickets" else 0}) FILTER (gone), 0)::DOUBLE
                   AS removed_revenue
        FROM (SELECT *, {is_duplicate} AS gone, {has_label_variant or "false"} AS is_odd FROM {table})
    """


CLEAN_SOURCE_TABLES_SQL = f"""
WITH variants AS ({LABEL_VARIANTS_SQL}),
     repeats AS (FROM ({DOUBLE_RUNG_TICKETS_SQL}) ANTI JOIN ticket_lines USING (ticket_id))
{"UNION ALL".join(_cleaning_sql(table.name) for table in schemas.SOURCE_TABLES)}
"""


def row_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return column and row counts for each source table, plus a grand total."""
    return quality.row_count_report(ShopTables(spark, folder).source_tables())


_TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {table.name})) AS column_count FROM {table.name}"""
    for table in schemas.SOURCE_TABLES
)

ROW_COUNT_REPORT_SQL = f"""
SELECT coalesce(table_name, 'total') AS table_name, sum(column_count)::INT AS column_count,
       sum(row_count)::BIGINT AS row_count
FROM ({_TABLE_SIZES}) sizes GROUP BY ROLLUP (sizes.table_name)
"""


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Register the source tables in a temporary namespace and report each base table's size."""
    with catalog.passing_namespace(ShopTables(spark, folder)) as namespace:
        return checkpoint(catalog.table_inventory(spark, namespace))


TABLE_INVENTORY_SQL = ROW_COUNT_REPORT_SQL
