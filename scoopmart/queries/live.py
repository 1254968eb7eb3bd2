"""Streaming queries, each run by replaying a full stored table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.queries.sql_parts import (
    DATED_LINES,
    FEE_RATE,
    LINE_REVENUE,
    LATEST_MESSAGES,
    amount,
    mean,
    round_ratio,
    whole,
)
from scoopmart.queries.transfers import TICKET_LINE_RECORDS
from scoopmart.schemas import CSV_RECORDS, TICKETS, TICKET_FEED, TICKET_LINES
from scoopmart.sources.tables import ShopTables
from scoopmart.streaming.csv_lines import CsvLineIngest
from scoopmart.streaming.feed import EnrichedTickets, WeekIndicators
from scoopmart.streaming.landing import replay
from scoopmart.streaming.tickets import CustomerSummary, HourlySales, ProductDemand
from scoopmart.workspace import new_work_folder


def stream_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and ingest a stream of ticket-line CSV records, and return per-file metrics."""
    job = CsvLineIngest(spark, new_work_folder(spark, "live-lines"))
    with replay(ShopTables(spark, folder), CSV_RECORDS) as staged_records:
        return cast_decimals_to_double(job.catch_up(staged_records))


STREAM_CSV_LINES_SQL = f"""
SELECT file_name, count(*) AS records, count(*) FILTER (fits) AS accepted,
       count(*) FILTER (NOT fits) AS rejected, {whole("if(fits, quantity, NULL)")} AS units,
       {amount(f"if(fits, {LINE_REVENUE}, NULL)")} AS revenue
FROM (SELECT *, len(problems) = 0 AS fits FROM {TICKET_LINE_RECORDS}) GROUP BY file_name
"""


def stream_enrich_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest version of each feed ticket, enriched with customer and weather data."""
    tables = ShopTables(spark, folder)
    job = EnrichedTickets(spark, new_work_folder(spark, "live-sales"))
    with replay(tables, TICKET_FEED) as messages:
        sales = job.catch_up(messages, tables.customers, tables.daily_context)
    return cast_decimals_to_double(
        sales.select(
            "ticket_id",
            "message_id",
            "ts",
            "customer_id",
            "payment_method",
            "total",
            "weekday",
            "hour",
            "customer_segment",
            "customer_business_type",
            "temperature",
            "precipitation",
            "holiday",
        )
    )


STREAM_ENRICH_TICKETS_SQL = f"""
SELECT ticket_id, message_id, ts, sent.customer_id, payment_method, total::DOUBLE AS total,
       (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hour, segment AS customer_segment,
       business_type AS customer_business_type, coalesce(temperature, 0)::DOUBLE AS temperature,
       coalesce(precipitation, 0)::DOUBLE AS precipitation, coalesce(holiday, '') AS holiday
FROM {LATEST_MESSAGES} sent
LEFT JOIN customers USING (customer_id) LEFT JOIN daily_context ON day = ts::DATE
"""


def stream_week_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain weekly revenue, ticket count and average ticket value, applying corrections."""
    job = WeekIndicators(spark, new_work_folder(spark, "live-weeks"))
    with replay(ShopTables(spark, folder), TICKET_FEED) as messages:
        return cast_decimals_to_double(job.catch_up(messages))


STREAM_WEEK_INDICATORS_SQL = f"""
SELECT strftime(ts, '%Y-W%V') AS period, {amount("total")} AS revenue, count(*) AS tickets,
       {mean("coalesce(total, 0)")} AS avg_ticket
FROM {LATEST_MESSAGES} WHERE ts IS NOT NULL GROUP BY period
"""


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate ticket count, revenue and fees by clock hour and payment method."""
    job = HourlySales(spark, new_work_folder(spark, "live-hours"))
    with replay(ShopTables(spark, folder), TICKETS) as tickets:
        return cast_decimals_to_double(job.catch_up(tickets))


STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, payment_method, count(*) AS tickets,
       {amount("total")} AS revenue, {round_ratio(f"coalesce(sum(total), 0) * {FEE_RATE}")} AS fee_cost
FROM tickets WHERE ts IS NOT NULL GROUP BY hour_start, payment_method
"""


def stream_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running purchase summary for each customer with purchases."""
    job = CustomerSummary(spark, new_work_folder(spark, "live-customers"))
    with replay(ShopTables(spark, folder), TICKETS) as tickets:
        return cast_decimals_to_double(job.catch_up(tickets))


STREAM_CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS purchases, {amount("total")} AS total_spent,
       coalesce({mean("total")}, 0) AS avg_ticket,
       min(ts) AS first_order_ts, max(ts) AS last_order_ts
FROM tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def stream_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate daily units and revenue by product from ticket and line streams."""
    tables = ShopTables(spark, folder)
    job = ProductDemand(spark, new_work_folder(spark, "live-demand"))
    with replay(tables, TICKETS) as tickets, replay(tables, TICKET_LINES) as lines:
        return cast_decimals_to_double(job.catch_up(tickets, lines))


STREAM_PRODUCT_DEMAND_SQL = f"""
SELECT day, product_id, count(*) AS line_count, {whole("quantity")} AS units,
       {whole("if(channel = 'wholesale', quantity, NULL)")} AS wholesale_units,
       {amount(LINE_REVENUE)} AS revenue
FROM {DATED_LINES} GROUP BY day, product_id
"""
