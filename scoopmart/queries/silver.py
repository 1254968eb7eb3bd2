"""Silver-layer queries: row-level joins and enrichment of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import enrich, series
from scoopmart.queries.sql_parts import FLAVOR, amount, mean, round_ratio
from scoopmart.session import get_session_rules
from scoopmart.sources.tables import ShopTables


def add_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Add calendar columns derived from each ticket's timestamp."""
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        enrich.add_calendar(ShopTables(spark, folder).tickets, rules=rules)
    )


ADD_CALENDAR_SQL = """
SELECT ticket_id, ts, customer_id, payment_method, total::DOUBLE AS total, ts::DATE AS day,
       year(ts)::INT AS year, month(ts)::INT AS month, monthname(ts) AS month_name,
       week(ts)::INT AS week, (isodow(ts) - 1)::INT AS weekday, dayname(ts) AS weekday_name,
       hour(ts)::INT AS hour
FROM tickets
"""


def derive_flavor(spark: SparkSession, folder: str) -> DataFrame:
    """Add the flavor derived from each ticket line's product ID."""
    return cast_decimals_to_double(
        enrich.derive_flavor(ShopTables(spark, folder).lines, get_session_rules(spark))
    )


DERIVE_FLAVOR_SQL = f"""
SELECT * REPLACE (unit_price::DOUBLE AS unit_price), {FLAVOR} AS flavor FROM ticket_lines
"""


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product with its flavor and margin at list price."""
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        enrich.product_catalog(ShopTables(spark, folder).products, rules)
    )


PRODUCT_CATALOG_SQL = f"""
SELECT product_id, {FLAVOR} AS flavor, category, unit_cost::DOUBLE AS unit_cost,
       list_price::DOUBLE AS list_price, ingredients,
       {round_ratio("list_price - unit_cost", "list_price", 4)} AS margin_ratio,
       (list_price - unit_cost)::DOUBLE AS unit_margin
FROM products
"""


def enrich_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each ticket with calendar, customer and weather attributes and its line count."""
    tables = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        enrich.enrich_tickets(
            tables.tickets, tables.lines, tables.customers, tables.daily_context, rules
        )
    )


ENRICH_TICKETS_SQL = f"""
SELECT ticket_id, ts, year, month, month_name, week, weekday, weekday_name, hour, payment_method,
       total, (SELECT count(*) FROM ticket_lines l WHERE l.ticket_id = t.ticket_id) AS line_count,
       t.customer_id, name AS customer_name, segment AS customer_segment,
       business_type AS customer_business_type,
       declared_avg_ticket::DOUBLE AS customer_declared_avg_ticket,
       favorite_flavor AS customer_favorite_flavor,
       purchase_frequency AS customer_purchase_frequency, location AS customer_location,
       coalesce(temperature, 0)::DOUBLE AS temperature,
       coalesce(precipitation, 0)::DOUBLE AS precipitation, coalesce(holiday, '') AS holiday
FROM ({ADD_CALENDAR_SQL}) t
LEFT JOIN customers USING (customer_id) LEFT JOIN daily_context USING (day)
"""


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer with a summary of their purchases."""
    tables = ShopTables(spark, folder)
    profiles = enrich.customer_profiles(tables.customers, tables.tickets)
    return cast_decimals_to_double(profiles.select("*", "summary.*").drop("summary"))


CUSTOMER_PROFILES_SQL = f"""
SELECT customer_id, name, business_type, segment, purchase_frequency,
       declared_avg_ticket::DOUBLE AS declared_avg_ticket, favorite_flavor, location,
       {amount("total")} AS total_spent, count(ticket_id) AS purchases,
       coalesce({mean("total")}, 0) AS avg_ticket,
       max(ts) AS last_order_ts, min(ts) AS first_order_ts
FROM customers LEFT JOIN tickets USING (customer_id)
GROUP BY ALL
"""


def sales_line_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Join ticket lines to their ticket, customer, product and weather data."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        enrich.sales_line_detail(
            tables.tickets,
            tables.lines,
            tables.customers,
            tables.products,
            tables.daily_context,
        )
    )


SALES_LINE_DETAIL_SQL = """
SELECT ticket_id, product_id, flavor_id, ts, total::DOUBLE AS total, payment_method, name, segment,
       business_type, location, quantity, unit_price::DOUBLE AS unit_price, channel, category,
       list_price::DOUBLE AS list_price, ingredients, temperature::DOUBLE AS temperature,
       precipitation::DOUBLE AS precipitation, holiday
FROM ticket_lines JOIN tickets USING (ticket_id) JOIN customers USING (customer_id)
JOIN products USING (product_id) JOIN daily_context ON day = ts::DATE
"""


def tag_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each ticket with the public holiday on its date, if any."""
    tables = ShopTables(spark, folder)
    tagged_tickets = enrich.tag_holidays(tables.tickets, tables.holiday_rules)
    return tagged_tickets.select("ticket_id", "day", "holiday")


TAG_HOLIDAYS_SQL = """
SELECT ticket_id, ts::DATE AS day,
       coalesce(first(holiday ORDER BY exact_date IS NULL, rule_id), '') AS holiday
FROM tickets LEFT JOIN (SELECT * FROM holiday_rules WHERE holiday <> '')
ON CASE WHEN exact_date IS NULL THEN month(ts) = month_no AND day(ts) = day_no
        ELSE ts::DATE = exact_date END
GROUP BY ticket_id, ts
"""


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return every date from the first sale to the last, including days the shop was closed."""
    return series.date_spine(ShopTables(spark, folder).tickets)


DATE_SPINE_SQL = """
SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day
FROM tickets
"""
