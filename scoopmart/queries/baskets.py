"""Market basket analysis: basket composition and product affinity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import affinity, baskets
from scoopmart.queries.sql_parts import mean, round_ratio, whole
from scoopmart.sources.tables import ShopTables

_BASKETS = f"""(
    SELECT ticket_id, customer_id, total, count(*) AS line_count, {whole("quantity")} AS units
    FROM ticket_lines LEFT JOIN tickets USING (ticket_id) GROUP BY ALL)"""

_BASKET_AVERAGES = f"""
    {mean("line_count")} AS avg_lines, {mean("units")} AS avg_units,
    {mean("total")} AS avg_ticket"""

_BASKET_PRODUCTS = "SELECT DISTINCT ticket_id, product_id FROM ticket_lines"
_BASKET_COUNT = "(SELECT count(DISTINCT ticket_id) FROM ticket_lines)"


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean lines and units per ticket, and the exact quartiles of ticket totals."""
    shop = ShopTables(spark, folder)
    return cast_decimals_to_double(baskets.basket_summary(shop.tickets, shop.lines))


BASKET_SUMMARY_SQL = f"""
SELECT {_BASKET_AVERAGES},
       {round_ratio("quantile_cont((100 * total)::BIGINT, 0.5)", "100")} AS median_ticket,
       {round_ratio("quantile_cont((100 * total)::BIGINT, 0.25)", "100")} AS p25_ticket,
       {round_ratio("quantile_cont((100 * total)::BIGINT, 0.75)", "100")} AS p75_ticket,
       max(total)::DOUBLE AS max_ticket
FROM {_BASKETS}
"""


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticket count and average ticket value for each line count."""
    shop = ShopTables(spark, folder)
    return cast_decimals_to_double(
        baskets.basket_size_distribution(shop.tickets, shop.lines)
    )


BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT line_count, count(*) AS tickets,
       {round_ratio("100 * count(*)", "sum(count(*)) OVER ()")} AS tickets_pct,
       {mean("total")} AS avg_ticket, {mean("units")} AS avg_units
FROM {_BASKETS} GROUP BY line_count
"""


def basket_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean lines, units and total per ticket for each customer segment."""
    shop = ShopTables(spark, folder)
    return cast_decimals_to_double(
        baskets.basket_by_segment(shop.tickets, shop.lines, shop.customers)
    )


BASKET_BY_SEGMENT_SQL = f"""
SELECT segment, {_BASKET_AVERAGES}
FROM {_BASKETS} JOIN customers USING (customer_id) WHERE segment IS NOT NULL GROUP BY segment
"""


def basket_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the basket summary, size distribution and segment means as one tagged dataset."""
    shop = ShopTables(spark, folder)
    return cast_decimals_to_double(
        baskets.basket_report(shop.tickets, shop.lines, shop.customers)
    )


BASKET_REPORT_SQL = f"""
SELECT 'overall' AS kind, * FROM ({BASKET_SUMMARY_SQL})
UNION ALL BY NAME SELECT 'by_line_count' AS kind, * FROM ({BASKET_SIZE_DISTRIBUTION_SQL})
UNION ALL BY NAME SELECT 'by_segment' AS kind, * FROM ({BASKET_BY_SEGMENT_SQL})
"""


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of products bought together, with their basket count, confidence and lift."""
    return affinity.product_pairs(ShopTables(spark, folder).lines)


PRODUCT_PAIRS_SQL = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM ({_BASKET_PRODUCTS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.holders AS confidence_a, count(*) / b.holders AS confidence_b,
       count(*) * {_BASKET_COUNT} / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.ticket_id = b.ticket_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
"""


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequent itemsets with at least 0.1% support that occur in at least ten baskets."""
    return affinity.frequent_baskets(ShopTables(spark, folder).lines)


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE held AS ({_BASKET_PRODUCTS}), contained(ticket_id, products) AS (
    SELECT DISTINCT ticket_id, []::BIGINT[] FROM held
    UNION ALL
    SELECT ticket_id, list_append(products, product_id)
    FROM contained JOIN held USING (ticket_id)
    WHERE len(products) = 0 OR product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
            >= greatest(10, ({_BASKET_COUNT} + 999) // 1000)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS size,
       count(*) AS baskets, count(*) / {_BASKET_COUNT} AS support
FROM contained WHERE len(products) > 0 GROUP BY products
"""
