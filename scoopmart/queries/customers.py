"""Customer, segmentation and wholesale account queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import customers, segmentation, wholesale
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.queries.products import WHOLESALE_PRODUCTS_SQL
from scoopmart.queries.sql_parts import (
    DATED_LINES,
    FLAVOR,
    TICKET_MEASURES,
    amount,
    mean,
    place,
    round_ratio,
    whole,
)
from scoopmart.session import get_session_rules
from scoopmart.sources.tables import ShopTables

log = logging.getLogger(__name__)


def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales metrics, revenue share and registered customer count per segment."""
    shop = ShopTables(spark, folder)
    return cast_decimals_to_double(
        customers.segment_performance(shop.tickets, shop.customers)
    )


SEGMENT_PERFORMANCE_SQL = f"""
WITH sold AS (
    SELECT segment, {TICKET_MEASURES}, count(DISTINCT customer_id) AS unique_customers,
           {round_ratio("100 * coalesce(sum(total), 0)", "sum(sum(total)) OVER ()")} AS revenue_pct
    FROM tickets JOIN customers USING (customer_id) WHERE segment IS NOT NULL GROUP BY segment
), registered AS (
    SELECT segment, count(*) AS registered_customers,
           {mean("declared_avg_ticket")} AS declared_avg_ticket
    FROM customers GROUP BY segment
)
SELECT segment, revenue, tickets, avg_ticket, unique_customers, registered_customers, revenue_pct,
       declared_avg_ticket
FROM sold JOIN registered USING (segment)
"""


def declared_versus_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's declared favorite flavor and average ticket with actual purchases."""
    shop = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        customers.declared_versus_actual(
            shop.customers, shop.tickets, shop.lines, rules
        )
    )


DECLARED_VERSUS_ACTUAL_SQL = f"""
WITH flavors AS (
    SELECT customer_id, {FLAVOR} AS top_flavor, {whole("quantity")} AS top_flavor_units
    FROM ticket_lines JOIN tickets USING (ticket_id) GROUP BY ALL
), favorites AS (
    SELECT * FROM flavors WHERE top_flavor IS NOT NULL AND top_flavor_units > 0
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY top_flavor_units DESC, top_flavor) = 1
), spending AS (
    SELECT customer_id, {mean("total")} AS actual_avg_ticket FROM tickets GROUP BY customer_id
)
SELECT customer_id, favorite_flavor, top_flavor, top_flavor_units,
       top_flavor = favorite_flavor AS flavor_matches,
       declared_avg_ticket::DOUBLE AS declared_avg_ticket, actual_avg_ticket,
       (actual_avg_ticket::DECIMAL(12, 2) - declared_avg_ticket)::DOUBLE AS ticket_gap
FROM customers LEFT JOIN favorites USING (customer_id) LEFT JOIN spending USING (customer_id)
"""


def wholesale_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by spend on tickets with wholesale line items."""
    shop = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        wholesale.wholesale_customers(shop.tickets, shop.lines, shop.customers, rules)
    )


WHOLESALE_CUSTOMERS_SQL = f"""
SELECT customer_id, name, segment, business_type, purchase_frequency,
       {place("coalesce(sum(total), 0) DESC, customer_id")} AS rank,
       {amount("total")} AS total_spent, count(*) AS orders, {mean("total")} AS avg_ticket
FROM tickets JOIN customers USING (customer_id)
WHERE ticket_id IN (SELECT ticket_id FROM ticket_lines WHERE channel = 'wholesale')
  AND name || segment || business_type || purchase_frequency IS NOT NULL
GROUP BY customer_id, name, segment, business_type, purchase_frequency
QUALIFY rank <= 100
"""


def wholesale_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of wholesale product and customer metrics, tagged by ``kind``."""
    return cast_decimals_to_double(
        DatasetBuilder.over(spark, folder).wholesale_report()
    )


WHOLESALE_REPORT_SQL = f"""
SELECT 'by_product' AS kind, * FROM ({WHOLESALE_PRODUCTS_SQL})
UNION ALL BY NAME
SELECT 'by_customer' AS kind, * FROM ({WHOLESALE_CUSTOMERS_SQL})
"""


def wholesale_reorder_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return wholesale reorder frequency by customer and product."""
    shop = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        wholesale.wholesale_reorder_frequency(shop.tickets, shop.lines, rules)
    )


WHOLESALE_REORDER_FREQUENCY_SQL = f"""
SELECT customer_id, product_id, count(DISTINCT day) AS order_days, min(day) AS first_day,
       max(day) AS last_day, {whole("quantity")} AS units,
       {round_ratio("max(day) - min(day)", "count(DISTINCT day) - 1")} AS avg_gap_days,
       nullif(max(gap), 0)::INT AS max_gap_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap
    FROM {DATED_LINES} WHERE channel = 'wholesale' AND customer_id IS NOT NULL
)
GROUP BY customer_id, product_id
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    return cast_decimals_to_double(
        customers.customer_retention(ShopTables(spark, folder).tickets)
    )


CUSTOMER_RETENTION_SQL = f"""
WITH visits AS (
    SELECT customer_id, total, date_trunc('month', ts) AS month,
           min(date_trunc('month', ts)) OVER (PARTITION BY customer_id) AS joined
    FROM tickets WHERE ts IS NOT NULL AND customer_id IS NOT NULL
), cohorts AS (
    SELECT joined, count(DISTINCT customer_id) AS size FROM visits GROUP BY joined
), grid AS (
    SELECT *, unnest(generate_series(joined, (SELECT max(month) FROM visits), INTERVAL 1 MONTH))
              AS month
    FROM cohorts
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, month)::INT AS months_since,
       size AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       {round_ratio("100 * count(DISTINCT customer_id)", "size")} AS retention_pct,
       {amount("total")} AS revenue
FROM grid LEFT JOIN visits USING (joined, month) GROUP BY joined, month, size
"""


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into four clusters by recency, frequency and monetary value (RFM)."""
    return segmentation.customer_clusters(ShopTables(spark, folder).tickets)


def segment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each buyer's segment from their purchases and log the holdout accuracy."""
    shop = ShopTables(spark, folder)
    predictions = segmentation.segment_classifier(
        shop.customers, shop.tickets, get_session_rules(spark)
    )
    metrics = segmentation.compute_holdout_accuracy(predictions).first()
    log.info(
        "segment accuracy on %d held-out customers: %s",
        metrics.held_out,
        metrics.accuracy,
    )
    return predictions
