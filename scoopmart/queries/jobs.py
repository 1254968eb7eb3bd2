"""Batch jobs, each run end to end against a new warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoopmart import schemas
from scoopmart.functions.frames import cast_decimals_to_double, union_with_tag
from scoopmart.plans import (
    dashboard,
    forecasting,
    incremental,
    maintenance,
    publishing,
    refresh,
)
from scoopmart.plans.dashboard import Filters
from scoopmart.plans.exporting import split_by_id_range
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.plans.searching import search_sales
from scoopmart.plans.warehouse import Warehouse, list_datasets
from scoopmart.queries.baskets import BASKET_REPORT_SQL
from scoopmart.queries.cards import (
    CARD_SEGMENT_TOTALS_SQL,
    CARD_SHIFT_PRODUCTIVITY_SQL,
    CARD_SPEND_BY_BUSINESS_TYPE_SQL,
    CARD_YEAR_BY_MONTH_SQL,
)
from scoopmart.queries.customers import SEGMENT_PERFORMANCE_SQL, WHOLESALE_REPORT_SQL
from scoopmart.queries.operations import SHIFT_LOAD_SQL
from scoopmart.queries.products import PRODUCT_PERFORMANCE_SQL
from scoopmart.queries.sales import (
    HOURLY_TRAFFIC_SQL,
    PAYMENT_MIX_SQL,
    PERIOD_SALES_SQL,
)
from scoopmart.queries.silver import (
    CUSTOMER_PROFILES_SQL,
    ENRICH_TICKETS_SQL,
    PRODUCT_CATALOG_SQL,
)
from scoopmart.queries.sql_parts import LATEST_MESSAGES, amount, round_ratio
from scoopmart.queries.transfers import FIRST_VALID_RECORDS
from scoopmart.schemas import Table
from scoopmart.session import run_concurrently, get_session_rules
from scoopmart.sources.datasets import Between
from scoopmart.sources.tables import ShopTables
from scoopmart.spanish import DASHBOARD_NAMING
from scoopmart.workspace import checkpoint, new_work_folder

_ANALYTICS_DATASETS = list_datasets("silver", "gold")


def _create_warehouse(
    shop: ShopTables, datasets: Iterable[str] = (), books: Sequence[Table] = ()
) -> Warehouse:
    """Create a warehouse seeded with only the given datasets and source tables (``books``)."""
    warehouse = Warehouse(shop.spark, new_work_folder(shop.spark, "warehouse"))
    builder = DatasetBuilder.over(shop.spark, shop.folder)

    def write_dataset(name: str) -> None:
        warehouse.store(name, getattr(builder, name)())

    run_concurrently(shop.spark, write_dataset, datasets)
    if books:
        maintenance.init_ledgers(
            warehouse, {t.name: shop.read(t) for t in books}, builder.rules
        )
    return warehouse


def _build_full_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    shop = ShopTables(spark, folder)
    warehouse = _create_warehouse(shop)
    refresh.refresh_and_forecast(shop, warehouse, get_session_rules(spark))
    return warehouse


def refresh_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver and gold datasets and return their audit metrics."""
    shop = ShopTables(spark, folder)
    return cast_decimals_to_double(
        refresh.refresh_analytics(
            shop, _create_warehouse(shop), get_session_rules(spark)
        )
    )


# Dataset name -> (layer, control total column, SQL query).
_DATASET_SQL = {
    "enrich_tickets": ("silver", "total", ENRICH_TICKETS_SQL),
    "product_catalog": ("silver", "unit_margin", PRODUCT_CATALOG_SQL),
    "customer_profiles": ("silver", "total_spent", CUSTOMER_PROFILES_SQL),
    "period_sales": ("gold", "revenue", PERIOD_SALES_SQL),
    "hourly_traffic": ("gold", "revenue", HOURLY_TRAFFIC_SQL),
    "product_performance": ("gold", "revenue", PRODUCT_PERFORMANCE_SQL),
    "segment_performance": ("gold", "revenue", SEGMENT_PERFORMANCE_SQL),
    "payment_mix": ("gold", "revenue", PAYMENT_MIX_SQL),
    "wholesale_report": ("gold", "revenue", WHOLESALE_REPORT_SQL),
    "shift_load": ("gold", "shift_cost", SHIFT_LOAD_SQL),
    "basket_report": ("gold", "tickets", BASKET_REPORT_SQL),
}


def _audit_sql(dataset: str, layer: str, control_column: str | None) -> str:
    control_sum = (
        amount(f"{control_column}::DECIMAL(30, 2)")
        if control_column
        else "NULL::DOUBLE"
    )
    return f"""SELECT '{dataset}' AS dataset, '{layer}' AS layer, count(*) AS row_count,
                      {control_sum} AS control_sum"""


def _audit_changes_sql(
    with_clause: str, datasets: dict[str, tuple[str, str | None, str]]
) -> str:
    """Build SQL to audit dataset changes when ``with_clause`` shadows the source tables."""
    return " UNION ALL ".join(
        f"""(WITH later AS ({with_clause} FROM ({query})),
                  changed AS (FROM later EXCEPT FROM ({query}))
             {_audit_sql(dataset, layer, control_column)}, (SELECT count(*) FROM changed) AS changed_rows
             FROM later)"""
        for dataset, (layer, control_column, query) in datasets.items()
    )


_AUDITS = " UNION ALL ".join(
    f"{_audit_sql(dataset, layer, control_column)} FROM ({query})"
    for dataset, (layer, control_column, query) in _DATASET_SQL.items()
)

REFRESH_ANALYTICS_SQL = f"""
WITH audits AS ({_AUDITS})
SELECT * FROM audits UNION ALL SELECT 'total', NULL, sum(row_count)::BIGINT, NULL FROM audits
"""


def forecast_and_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the forecast and production plan from stored KPIs; return the top five products."""
    kpis = ("period_sales", "product_performance", "basket_report")
    warehouse = _create_warehouse(ShopTables(spark, folder), kpis)
    return cast_decimals_to_double(
        forecasting.forecast_and_plan(warehouse, get_session_rules(spark))
    )


def full_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a refresh partway through the gold layer, resume it and return row counts."""
    shop = ShopTables(spark, folder)
    warehouse = _create_warehouse(shop)
    rules = get_session_rules(spark)
    refresh.refresh_and_forecast(
        shop, warehouse, rules, stop_after="product_performance"
    )
    return refresh.refresh_and_forecast(shop, warehouse, rules).drop("control_sum")


def dashboard_refresh(
    spark: SparkSession, folder: str, filters: Filters = Filters()
) -> DataFrame:
    """Run a full refresh, export every card for the given filters and return row counts."""
    warehouse = _build_full_warehouse(spark, folder)
    return dashboard.refresh_dashboard(
        warehouse, new_work_folder(spark, "dashboard"), filters
    )


def serve_stored_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each filterable chart's metrics from stored datasets for every filter value."""
    required_datasets = {
        chart.dataset for chart in dashboard.CHARTS.values() if chart.figures
    }
    return dashboard.get_filtered_chart_metrics(
        _create_warehouse(ShopTables(spark, folder), required_datasets)
    )


SERVE_STORED_CHARTS_SQL = f"""
WITH weeks AS (FROM ({PERIOD_SALES_SQL}) WHERE kind = 'weekly'),
     months AS ({CARD_YEAR_BY_MONTH_SQL}),
     segments AS ({CARD_SEGMENT_TOTALS_SQL}),
     spend AS ({CARD_SPEND_BY_BUSINESS_TYPE_SQL}),
     worked AS ({CARD_SHIFT_PRODUCTIVITY_SQL})
""" + " UNION ALL ".join(
    f"""SELECT '{chart}' AS chart, {filter_column} AS choice, {label}::VARCHAR AS label,
               {value}::DOUBLE AS value FROM {source}"""
    for chart, source, filter_column, label, value in (
        ("week_revenue", "weeks", "period", "''", "revenue"),
        ("week_tickets", "weeks", "period", "''", "tickets"),
        ("week_avg_ticket", "weeks", "period", "''", round_ratio("revenue", "tickets")),
        ("year_revenue_by_month", "months", "year", "month", "revenue"),
        ("year_tickets_by_month", "months", "year", "month", "tickets"),
        ("segment_customer_count", "segments", "segment", "''", "customers"),
        (
            "segment_revenue",
            "segments WHERE revenue IS NOT NULL",
            "segment",
            "''",
            "revenue",
        ),
        ("spend_by_business_type", "spend", "segment", "business_type", "total_spent"),
        ("shift_avg_staff", "worked", "shift", "''", "avg_staff"),
        ("shift_productivity", "worked", "shift", "'avg_tickets'", "avg_tickets"),
        ("shift_productivity", "worked", "shift", "'avg_staff'", "avg_staff"),
        (
            "shift_productivity",
            "worked",
            "shift",
            "'tickets_per_staff'",
            "tickets_per_staff",
        ),
    )
)


def publish_dashboard_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all stored datasets using the Spanish dashboard's names and summarize the files."""
    warehouse = _build_full_warehouse(spark, folder)
    output_dir = new_work_folder(spark, "collections")
    return cast_decimals_to_double(
        publishing.publish_collections(warehouse, output_dir, DASHBOARD_NAMING, "gzip")
    )


def stored_sales_lookup(
    spark: SparkSession,
    folder: str,
    year: int = 2024,
    segment: str = "vip",
    payment_method: str = "credit",
) -> DataFrame:
    """Write the silver sales dataset, then filter it by year, segment and payment method."""
    warehouse = _create_warehouse(ShopTables(spark, folder), ["enrich_tickets"])
    filters = {
        "year": year,
        "customer_segment": segment,
        "payment_method": payment_method,
    }
    columns = ["ticket_id", "ts", "customer_id", "total", "line_count", "temperature"]
    return cast_decimals_to_double(search_sales(warehouse, filters, columns))


STORED_SALES_LOOKUP_SQL = f"""
SELECT ticket_id, ts, customer_id, total, line_count, temperature FROM ({ENRICH_TICKETS_SQL})
WHERE year = 2024 AND customer_segment = 'vip' AND payment_method = 'credit'
"""

_SEARCHES = {
    "one_month": {"year": 2024, "month": 5},
    "every_february": {"month": 2},
    "turn_of_year": {"ts": Between("2023-12-24 14:00:00", "2024-01-06 20:00:00")},
    "hot_days": {
        "ts": Between(low="2024-01-01 00:00:00"),
        "temperature": Between(low=28),
    },
}
_SEARCH_RESULT_COLUMNS = (
    "ticket_id",
    "ts",
    "customer_id",
    "customer_segment",
    "total",
    "line_count",
    "temperature",
)


def search_stored_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver sales dataset, then search it by month, time range and temperature."""
    warehouse = _create_warehouse(ShopTables(spark, folder), ["enrich_tickets"])
    results = {
        name: search_sales(warehouse, filters, _SEARCH_RESULT_COLUMNS)
        for name, filters in _SEARCHES.items()
    }
    return cast_decimals_to_double(union_with_tag(results, "search_name"))


SEARCH_STORED_SALES_SQL = f"WITH sales AS ({ENRICH_TICKETS_SQL})" + " UNION ALL ".join(
    f"SELECT '{name}' AS search_name, {', '.join(_SEARCH_RESULT_COLUMNS)} FROM sales WHERE {condition}"
    for name, condition in (
        ("one_month", "year = 2024 AND month = 5"),
        ("every_february", "month = 2"),
        ("turn_of_year", "ts >= '2023-12-24 14:00:00' AND ts < '2024-01-06 20:00:00'"),
        ("hot_days", "year >= 2024 AND temperature >= 28"),
    )
)

# Shadows ``tickets`` with the merged tickets; ``versions`` holds changed rows, both old and new.
_MERGED_FEED_CTE = f"""
WITH booked AS (SELECT * FROM main.tickets),
     sent AS (SELECT * EXCLUDE (message_id, sent_at) FROM {LATEST_MESSAGES}),
     tickets AS (SELECT * FROM booked ANTI JOIN sent USING (ticket_id) UNION ALL FROM sent),
     versions AS ((FROM tickets EXCEPT FROM booked) UNION ALL (FROM booked EXCEPT FROM tickets))
"""


def _build_warehouse_with_feed(
    spark: SparkSession, folder: str, datasets: Sequence[str] = ()
) -> tuple[Warehouse, maintenance.ChangeSet]:
    shop = ShopTables(spark, folder)
    customer_tables = [schemas.CUSTOMERS] if "customer_profiles" in datasets else []
    warehouse = _create_warehouse(
        shop, datasets, books=[schemas.TICKETS, *customer_tables]
    )
    return warehouse, incremental.apply_feed(
        warehouse, shop.feed, get_session_rules(spark)
    )


def _flag_affected_rows(df: DataFrame, touched: DataFrame) -> DataFrame:
    flagged = df.join(touched.withColumn("touched", lit(True)), touched.columns, "left")
    return cast_decimals_to_double(flagged.fillna({"touched": False}))


def merge_ticket_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, late-arriving and corrected tickets from the feed into the stored tickets."""
    warehouse, _ = _build_warehouse_with_feed(spark, folder)
    return cast_decimals_to_double(
        warehouse.ledger.read().select(*schemas.TICKETS.columns, "change")
    )


MERGE_TICKET_FEED_SQL = f"""{_MERGED_FEED_CTE}
SELECT * REPLACE (total::DOUBLE AS total),
       CASE WHEN ticket_id NOT IN (SELECT ticket_id FROM booked) THEN 'inserted'
            WHEN ticket_id IN (SELECT ticket_id FROM versions) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM tickets
"""


def incremental_period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored monthly and weekly KPIs from the feed."""
    warehouse, changes = _build_warehouse_with_feed(spark, folder, ["period_sales"])
    periods = warehouse.read("period_sales").drop("year", "month", "month_name", "week")
    return _flag_affected_rows(periods, changes.periods())


INCREMENTAL_PERIOD_SALES_SQL = f"""{_MERGED_FEED_CTE}
SELECT kind, period, revenue, tickets, avg_ticket, unique_customers,
       EXISTS (FROM versions WHERE period IN (strftime(ts, '%Y-%m'), strftime(ts, '%Y-W%V')))
           AS touched
FROM ({PERIOD_SALES_SQL})
"""


def incremental_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored customer summaries from the feed."""
    warehouse, changes = _build_warehouse_with_feed(
        spark, folder, ["customer_profiles"]
    )
    summaries = warehouse.read("customer_profiles").selectExpr(
        "customer_id", "summary.* EXCEPT (last_order_ts)", "summary.last_order_ts"
    )
    return _flag_affected_rows(summaries, changes.customers())


INCREMENTAL_CUSTOMER_PROFILES_SQL = f"""{_MERGED_FEED_CTE}
SELECT customer_id, total_spent, purchases, avg_ticket, first_order_ts, last_order_ts,
       EXISTS (FROM versions WHERE versions.customer_id = profiles.customer_id) AS touched
FROM ({CUSTOMER_PROFILES_SQL}) profiles
"""


def apply_feed_to_warehouse(
    spark: SparkSession, folder: str, num_batches: int = 2
) -> DataFrame:
    """Apply the feed in batches to all silver and gold datasets and audit the changes."""
    shop = ShopTables(spark, folder)
    warehouse = _create_warehouse(shop, _ANALYTICS_DATASETS, schemas.SOURCE_TABLES)
    digests_before = checkpoint(maintenance.compute_row_digests(warehouse))
    for batch in split_by_id_range(shop.feed, "message_id", num_batches):
        incremental.apply_feed(warehouse, batch, get_session_rules(spark))
    return cast_decimals_to_double(maintenance.audit_changes(warehouse, digests_before))


APPLY_FEED_TO_WAREHOUSE_SQL = _audit_changes_sql(_MERGED_FEED_CTE, _DATASET_SQL)


def append_branch_books(spark: SparkSession, folder: str) -> DataFrame:
    """Append another branch's staged records to the tables and datasets and audit the changes."""
    shop = ShopTables(spark, folder)
    warehouse = _create_warehouse(shop, _ANALYTICS_DATASETS, schemas.SOURCE_TABLES)
    digests_before = checkpoint(
        maintenance.compute_row_digests(warehouse, schemas.APPENDABLE_TABLES)
    )
    incremental.append_branch(warehouse, shop.csv_records, get_session_rules(spark))
    return cast_decimals_to_double(
        maintenance.audit_changes(warehouse, digests_before, schemas.APPENDABLE_TABLES)
    )


def _appended_table_cte(table: Table) -> str:
    foreign_key_checks = "".join(
        f" AND ({key.column} IS NULL OR {key.column} IN (SELECT {key.column} FROM {key.parent}))"
        for key in table.foreign_keys
    )
    return f"""{table.name} AS (
        FROM main.{table.name} UNION ALL
        SELECT {", ".join(table.columns)} FROM {FIRST_VALID_RECORDS[table.name]}
        ANTI JOIN main.{table.name} USING ({", ".join(table.key)}) WHERE true{foreign_key_checks})"""


APPEND_BRANCH_BOOKS_SQL = _audit_changes_sql(
    "WITH " + ", ".join(map(_appended_table_cte, schemas.APPENDABLE_TABLES)),
    _DATASET_SQL
    | {t.name: ("bronze", None, f"FROM {t.name}") for t in schemas.APPENDABLE_TABLES},
)
