"""Dashboard card queries for all filter values, computed directly from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import cards, enrich
from scoopmart.plans.dashboard import Filters
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.queries.baskets import BASKET_REPORT_SQL
from scoopmart.queries.operations import SHIFT_LOAD_SQL
from scoopmart.queries.products import PRODUCT_PERFORMANCE_SQL, WHOLESALE_PRODUCTS_SQL
from scoopmart.queries.sales import (
    HOURLY_TRAFFIC_SQL,
    MONTHLY_SALES_SQL,
    PAYMENT_MIX_SQL,
)
from scoopmart.queries.silver import PRODUCT_CATALOG_SQL
from scoopmart.queries.sql_parts import amount, mean, place, round_ratio
from scoopmart.sources.tables import ShopTables


def card_week_indicators(
    spark: SparkSession, folder: str, week: str = Filters.week
) -> DataFrame:
    """Return a week's revenue, ticket count and average ticket, plus the total customer count."""
    builder = DatasetBuilder.over(spark, folder)
    periods = builder.period_sales_around(week)
    return cast_decimals_to_double(
        cards.week_indicators(periods, builder.customer_profiles(), week)
    )


CARD_WEEK_INDICATORS_SQL = f"""
WITH week AS (
    SELECT coalesce(sum(total), 0) AS revenue, count(*) AS tickets
    FROM tickets WHERE strftime(ts, '%Y-W%V') = '{Filters.week}' HAVING count(*) > 0
)
SELECT 'week_revenue' AS indicator, revenue::DOUBLE AS value FROM week
UNION ALL SELECT 'week_tickets', tickets FROM week
UNION ALL SELECT 'week_avg_ticket', {round_ratio("revenue", "tickets")} FROM week
UNION ALL SELECT 'customers', count(*) FROM customers HAVING count(*) > 0
"""


def card_segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count and revenue per segment."""
    builder = DatasetBuilder.over(spark, folder)
    return cast_decimals_to_double(
        cards.segment_totals(builder.customer_profiles(), builder.segment_performance())
    )


CARD_SEGMENT_TOTALS_SQL = f"""
SELECT segment, count(DISTINCT customer_id) AS customers,
       if(count(ticket_id) > 0, {amount("total")}, NULL) AS revenue
FROM customers LEFT JOIN tickets USING (customer_id) WHERE segment IS NOT NULL GROUP BY segment
"""


def card_spend_by_business_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend by segment and business type."""
    return cast_decimals_to_double(
        cards.spend_by_business_type(
            DatasetBuilder.over(spark, folder).customer_profiles()
        )
    )


CARD_SPEND_BY_BUSINESS_TYPE_SQL = f"""
SELECT segment, business_type, {amount("total")} AS total_spent
FROM customers LEFT JOIN tickets USING (customer_id) WHERE segment IS NOT NULL GROUP BY ALL
"""


def card_year_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and ticket count by year and month."""
    return cast_decimals_to_double(
        cards.year_by_month(DatasetBuilder.over(spark, folder).period_sales())
    )


CARD_YEAR_BY_MONTH_SQL = f"""
SELECT year::VARCHAR AS year, month, revenue, tickets FROM ({MONTHLY_SALES_SQL})
"""


def card_shift_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average ticket count, staff count and tickets per employee for each shift."""
    return cast_decimals_to_double(
        cards.shift_productivity(DatasetBuilder.over(spark, folder).shift_load())
    )


CARD_SHIFT_PRODUCTIVITY_SQL = f"""
SELECT shift, {mean("avg_shift_tickets::DECIMAL(18, 2)", 1)} AS avg_tickets,
       {mean("staff", 1)} AS avg_staff,
       {mean("tickets_per_staff::DECIMAL(18, 2)", 1)} AS tickets_per_staff
FROM ({SHIFT_LOAD_SQL}) GROUP BY shift
"""


def card_traffic_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average ticket count for each hour of the day."""
    return cast_decimals_to_double(
        cards.traffic_by_hour(DatasetBuilder.over(spark, folder).hourly_traffic())
    )


CARD_TRAFFIC_BY_HOUR_SQL = f"""
SELECT hour, {mean("avg_tickets::DECIMAL(18, 2)", 1)} AS avg_tickets
FROM ({HOURLY_TRAFFIC_SQL}) GROUP BY hour
"""


def card_payment_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and ticket count by payment method and weekday."""
    sales = enrich.add_calendar(ShopTables(spark, folder).tickets)
    return cast_decimals_to_double(cards.payment_by_weekday(sales))


CARD_PAYMENT_BY_WEEKDAY_SQL = f"""
SELECT payment_method, (isodow(ts) - 1)::INT AS weekday, {amount("total")} AS revenue,
       count(*) AS tickets
FROM tickets GROUP BY ALL
"""


def card_payment_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank payment methods by ticket count and by fee cost."""
    return cast_decimals_to_double(
        cards.payment_rankings(DatasetBuilder.over(spark, folder).payment_mix())
    )


CARD_PAYMENT_RANKINGS_SQL = f"""
SELECT payment_method, tickets, revenue, fee_rate, fee_cost,
       {place("tickets DESC, payment_method")} AS tickets_position,
       {place("fee_cost DESC, payment_method")} AS fee_position
FROM ({PAYMENT_MIX_SQL})
"""


def card_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank product categories by revenue, ascending."""
    return cast_decimals_to_double(
        cards.category_revenue(DatasetBuilder.over(spark, folder).product_performance())
    )


CARD_CATEGORY_REVENUE_SQL = f"""
SELECT *, {place("revenue, category")} AS position
FROM (
    SELECT category, {amount("revenue::DECIMAL(30, 2)")} AS revenue
    FROM ({PRODUCT_PERFORMANCE_SQL}) GROUP BY category
)
"""


def card_product_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by units sold and by realized margin ratio."""
    return cast_decimals_to_double(
        cards.product_rankings(DatasetBuilder.over(spark, folder).product_performance())
    )


CARD_PRODUCT_RANKINGS_SQL = f"""
SELECT product_id, flavor, units, revenue, margin_ratio,
       {place("units DESC, product_id")} AS units_position,
       {place("margin_ratio DESC, product_id")} AS margin_position
FROM ({PRODUCT_PERFORMANCE_SQL})
"""


def card_wholesale_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank wholesale products by units sold, by average quantity and by gross margin."""
    return cast_decimals_to_double(
        cards.wholesale_rankings(DatasetBuilder.over(spark, folder).wholesale_report())
    )


CARD_WHOLESALE_RANKINGS_SQL = f"""
SELECT product_id, flavor, category, units, revenue, tickets, avg_quantity, gross_margin,
       {place("units DESC, product_id")} AS units_position,
       {place("avg_quantity DESC, product_id")} AS quantity_position,
       {place("gross_margin DESC, product_id")} AS margin_position
FROM ({WHOLESALE_PRODUCTS_SQL})
"""


def card_flavor_list_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Rank flavors by average margin ratio at list prices, descending."""
    return cast_decimals_to_double(
        cards.flavor_list_margin(DatasetBuilder.over(spark, folder).product_catalog())
    )


CARD_FLAVOR_LIST_MARGIN_SQL = f"""
SELECT flavor, {mean("margin_ratio::DECIMAL(18, 4)")} AS avg_margin_ratio,
       {place("sum(round(10000 * margin_ratio)) / count(margin_ratio) DESC, flavor")} AS position
FROM ({PRODUCT_CATALOG_SQL}) GROUP BY flavor
"""


def card_category_list_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average unit margin and margin ratio per category at list prices."""
    return cast_decimals_to_double(
        cards.category_list_margin(DatasetBuilder.over(spark, folder).product_catalog())
    )


CARD_CATEGORY_LIST_MARGIN_SQL = f"""
SELECT category, {mean("unit_margin::DECIMAL(18, 2)")} AS avg_unit_margin,
       {mean("margin_ratio::DECIMAL(18, 4)")} AS avg_margin_ratio,
       {place("sum(round(100 * unit_margin)) / count(unit_margin) DESC, category")} AS position
FROM ({PRODUCT_CATALOG_SQL}) GROUP BY category
"""


def card_basket_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data for the basket overview, size histogram and segment comparison."""
    return cast_decimals_to_double(DatasetBuilder.over(spark, folder).basket_report())


CARD_BASKET_REPORT_SQL = BASKET_REPORT_SQL


def card_forecast_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three-month forecast in chronological order, with its peak ticket count."""
    return cast_decimals_to_double(
        cards.forecast_overview(DatasetBuilder.over(spark, folder).forecast_sales())
    )


def card_production_by_flavor(spark: SparkSession, folder: str) -> DataFrame:
    """Return next month's planned daily production units per flavor."""
    return cast_decimals_to_double(
        cards.production_by_flavor(DatasetBuilder.over(spark, folder).production_plan())
    )
