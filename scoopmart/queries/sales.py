"""Exact and approximate sales aggregates by period, hour, payment method and filter dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import sales, sketches
from scoopmart.queries.sql_parts import (
    DATED_LINES,
    FEE_RATE,
    SHIFTS_WITH_HOURS,
    TICKET_MEASURES,
    amount,
    round_ratio,
)
from scoopmart.session import get_session_rules
from scoopmart.sources.datasets import Dataset
from scoopmart.sources.tables import ShopTables
from scoopmart.workspace import new_work_folder

_PERIOD_MEASURES = f"{TICKET_MEASURES}, count(DISTINCT customer_id) AS unique_customers"


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, ticket count, average ticket value and distinct customers by month."""
    return cast_decimals_to_double(
        sales.monthly_sales(ShopTables(spark, folder).tickets, get_session_rules(spark))
    )


MONTHLY_SALES_SQL = f"""
SELECT 'monthly' AS kind, strftime(ts, '%Y-%m') AS period, year(ts)::INT AS year,
       month(ts)::INT AS month, monthname(ts) AS month_name, {_PERIOD_MEASURES}
FROM tickets WHERE ts IS NOT NULL GROUP BY ALL
"""


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by calendar year and ISO week number, the shop's accounting convention."""
    return cast_decimals_to_double(
        sales.weekly_sales(ShopTables(spark, folder).tickets)
    )


WEEKLY_SALES_SQL = f"""
SELECT 'weekly' AS kind, strftime(ts, '%Y-W%V') AS period, year(ts)::INT AS year,
       week(ts)::INT AS week, {_PERIOD_MEASURES}
FROM tickets WHERE ts IS NOT NULL GROUP BY ALL
"""


def iso_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by ISO year and week, so no week is split or merged at a year boundary."""
    sales_by_week = sales.weekly_sales(ShopTables(spark, folder).tickets, iso_year=True)
    return cast_decimals_to_double(sales_by_week.drop("kind"))


ISO_WEEK_SALES_SQL = f"""
SELECT strftime(ts, '%G-W%V') AS period, isoyear(ts)::INT AS year, week(ts)::INT AS week,
       {_PERIOD_MEASURES}
FROM tickets WHERE ts IS NOT NULL GROUP BY ALL
"""


def period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of monthly and weekly sales, tagged by period type."""
    return cast_decimals_to_double(
        sales.period_sales(ShopTables(spark, folder).tickets, get_session_rules(spark))
    )


PERIOD_SALES_SQL = f"""
SELECT kind, period, year, month, month_name, week, revenue, tickets, avg_ticket, unique_customers
FROM ({MONTHLY_SALES_SQL} UNION ALL BY NAME {WEEKLY_SALES_SQL})
"""


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return average traffic for each hour of the week, classified as peak, normal or low."""
    return cast_decimals_to_double(
        sales.hourly_traffic(
            ShopTables(spark, folder).tickets, get_session_rules(spark)
        )
    )


HOURLY_TRAFFIC_SQL = f"""
WITH dated AS (
    SELECT *, count(DISTINCT ts::DATE) OVER (PARTITION BY isodow(ts)) AS open_days
    FROM tickets WHERE ts IS NOT NULL
), cells AS (
    SELECT hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday, dayname(ts) AS weekday_name,
           {round_ratio("count(*)", "max(open_days)")} AS avg_tickets, {TICKET_MEASURES}
    FROM dated GROUP BY ALL
)
SELECT hour, weekday, weekday_name, avg_tickets, tickets, revenue, avg_ticket,
       CASE WHEN level >= quantile_cont(level, 0.75) OVER () THEN 'peak'
            WHEN level >= quantile_cont(level, 0.5) OVER () THEN 'normal'
            ELSE 'low' END AS traffic_class
FROM (SELECT *, round(avg_tickets * 100) AS level FROM cells)
"""


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, share and estimated fees by payment method."""
    return cast_decimals_to_double(
        sales.payment_mix(ShopTables(spark, folder).tickets, get_session_rules(spark))
    )


PAYMENT_MIX_SQL = f"""
SELECT payment_method, {TICKET_MEASURES},
       {round_ratio("100 * count(*)", "sum(count(*)) OVER ()")} AS tickets_pct,
       {round_ratio("100 * coalesce(sum(total), 0)", "sum(sum(total)) OVER ()")} AS revenue_pct,
       ({FEE_RATE})::DOUBLE AS fee_rate,
       {round_ratio(f"coalesce(sum(total), 0) * {FEE_RATE}")} AS fee_cost
FROM tickets WHERE payment_method IS NOT NULL GROUP BY payment_method
"""


def sales_filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sales cube over year, segment and shift, with subtotals and a grand total."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        sales.sales_filter_cube(
            tables.tickets, tables.customers, get_session_rules(spark)
        )
    )


SALES_FILTER_CUBE_SQL = f"""
SELECT ['year+segment+shift', 'year+segment', 'year+shift', 'year', 'segment+shift', 'segment',
        'shift', 'all'][grouping(year, segment, shift) + 1] AS grain,
       year, segment, shift, {amount("total")} AS revenue, count(*) AS tickets,
       count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT year(ts)::INT AS year, segment, total, tickets.customer_id,
           CASE WHEN hour(ts) < 8 THEN 'off_hours' WHEN hour(ts) < 14 THEN 'morning'
                WHEN hour(ts) < 20 THEN 'afternoon' ELSE 'night' END AS shift
    FROM tickets LEFT JOIN customers USING (customer_id) WHERE ts IS NOT NULL
)
GROUP BY CUBE (year, segment, shift) HAVING count(*) > 0
"""


def daily_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily profit after product cost, payment fees and labor cost."""
    tables = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        sales.daily_profit(
            tables.tickets, tables.lines, tables.products, tables.shifts, rules
        )
    )


DAILY_PROFIT_SQL = f"""
WITH takings AS (
    SELECT ts::DATE AS day, sum(total) AS revenue, {round_ratio(f"sum(total * {FEE_RATE})")} AS fees
    FROM tickets WHERE ts IS NOT NULL GROUP BY ALL
), goods AS (
    SELECT day, sum(unit_cost::DECIMAL(30, 2) * quantity) AS cost
    FROM {DATED_LINES} JOIN products USING (product_id) GROUP BY day
), wages AS (
    SELECT day, sum(shift_cost) AS labor FROM {SHIFTS_WITH_HOURS} GROUP BY day
), days AS (
    SELECT day, {amount("revenue")} AS revenue, {amount("cost")} AS product_cost,
           {amount("fees")} AS fee_cost, {amount("labor")} AS labor_cost
    FROM takings FULL JOIN goods USING (day) FULL JOIN wages USING (day) GROUP BY day
)
SELECT *, round(revenue - product_cost - fee_cost - labor_cost, 2) AS profit FROM days
"""


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per week, month, year and overall from stored daily sketches."""
    daily_sketches = Dataset(spark, new_work_folder(spark, "daily-customers"))
    daily_sketches.replace(
        sketches.daily_customer_sketches(ShopTables(spark, folder).tickets)
    )
    return sketches.approx_unique_customers(daily_sketches.read())


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles of the ticket total, per month and overall."""
    return cast_decimals_to_double(
        sketches.approx_ticket_quantiles(ShopTables(spark, folder).tickets)
    )
