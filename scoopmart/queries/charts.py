"""Queries for individual dashboard charts, computed directly from the source tables.

Filter defaults come from ``Filters``. Row order is significant for queries whose SQL statement
ends in ``ORDER BY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import cards, charts, enrich
from scoopmart.plans.dashboard import Filters
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.queries.cards import (
    CARD_BASKET_REPORT_SQL,
    CARD_CATEGORY_REVENUE_SQL,
    CARD_PAYMENT_BY_WEEKDAY_SQL,
    CARD_PAYMENT_RANKINGS_SQL,
    CARD_PRODUCT_RANKINGS_SQL,
    CARD_SEGMENT_TOTALS_SQL,
    CARD_SHIFT_PRODUCTIVITY_SQL,
    CARD_SPEND_BY_BUSINESS_TYPE_SQL,
    CARD_TRAFFIC_BY_HOUR_SQL,
    CARD_WEEK_INDICATORS_SQL,
    CARD_WHOLESALE_RANKINGS_SQL,
    CARD_YEAR_BY_MONTH_SQL,
)
from scoopmart.sources.tables import ShopTables


def week_revenue(
    spark: SparkSession, folder: str, week: str = Filters.week
) -> DataFrame:
    """Return the revenue for the given week."""
    periods = DatasetBuilder.over(spark, folder).period_sales_around(week)
    return cast_decimals_to_double(charts.week_revenue(periods, week))


WEEK_REVENUE_SQL = f"""
SELECT value AS revenue FROM ({CARD_WEEK_INDICATORS_SQL}) WHERE indicator = 'week_revenue'
"""


def week_avg_ticket(
    spark: SparkSession, folder: str, week: str = Filters.week
) -> DataFrame:
    """Return the average revenue per ticket for the given week."""
    periods = DatasetBuilder.over(spark, folder).period_sales_around(week)
    return cast_decimals_to_double(charts.week_avg_ticket(periods, week))


WEEK_AVG_TICKET_SQL = f"""
SELECT value AS avg_ticket FROM ({CARD_WEEK_INDICATORS_SQL}) WHERE indicator = 'week_avg_ticket'
"""


def week_tickets(
    spark: SparkSession, folder: str, week: str = Filters.week
) -> DataFrame:
    """Return the ticket count for the given week."""
    periods = DatasetBuilder.over(spark, folder).period_sales_around(week)
    return charts.week_tickets(periods, week)


WEEK_TICKETS_SQL = f"""
SELECT value::BIGINT AS tickets FROM ({CARD_WEEK_INDICATORS_SQL}) WHERE indicator = 'week_tickets'
"""


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all customers, including those with no purchases."""
    return cards.customer_count(DatasetBuilder.over(spark, folder).customer_profiles())


CUSTOMER_COUNT_SQL = "SELECT count(*) AS customers FROM customers HAVING count(*) > 0"


def year_tickets_by_month(
    spark: SparkSession, folder: str, year: str = Filters.year
) -> DataFrame:
    """Return monthly ticket counts for the given year."""
    periods = DatasetBuilder.over(spark, folder).period_sales_around(year)
    return charts.year_tickets_by_month(periods, year)


YEAR_TICKETS_BY_MONTH_SQL = f"""
SELECT month, year, tickets FROM ({CARD_YEAR_BY_MONTH_SQL}) WHERE year = '{Filters.year}'
ORDER BY month
"""


def year_revenue_by_month(
    spark: SparkSession, folder: str, year: str = Filters.year
) -> DataFrame:
    """Return monthly revenue for the given year."""
    periods = DatasetBuilder.over(spark, folder).period_sales_around(year)
    return cast_decimals_to_double(charts.year_revenue_by_month(periods, year))


YEAR_REVENUE_BY_MONTH_SQL = f"""
SELECT month, year::INT AS year, revenue FROM ({CARD_YEAR_BY_MONTH_SQL})
WHERE year = '{Filters.year}'
ORDER BY month
"""


def traffic_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average ticket count for each hour of the day."""
    return cast_decimals_to_double(
        charts.traffic_by_hour(DatasetBuilder.over(spark, folder).hourly_traffic())
    )


TRAFFIC_BY_HOUR_SQL = f"{CARD_TRAFFIC_BY_HOUR_SQL}ORDER BY hour"


def segment_revenue(
    spark: SparkSession, folder: str, segment: str = Filters.segment
) -> DataFrame:
    """Return the revenue for the given segment."""
    performance = DatasetBuilder.over(spark, folder).segment_performance()
    return cast_decimals_to_double(charts.segment_revenue(performance, segment))


SEGMENT_REVENUE_SQL = f"""
SELECT segment, revenue FROM ({CARD_SEGMENT_TOTALS_SQL})
WHERE segment = '{Filters.segment}' AND revenue IS NOT NULL
"""


def spend_by_business_type(
    spark: SparkSession, folder: str, segment: str = Filters.segment
) -> DataFrame:
    """Return total spend by business type for the given segment."""
    profiles = DatasetBuilder.over(spark, folder).customer_profiles()
    return cast_decimals_to_double(charts.spend_by_business_type(profiles, segment))


SPEND_BY_BUSINESS_TYPE_SQL = f"""
SELECT business_type, total_spent FROM ({CARD_SPEND_BY_BUSINESS_TYPE_SQL})
WHERE segment = '{Filters.segment}'
ORDER BY business_type NULLS FIRST
"""


def segment_customer_count(
    spark: SparkSession, folder: str, segment: str = Filters.segment
) -> DataFrame:
    """Count the customers in the given segment."""
    return charts.segment_customer_count(
        DatasetBuilder.over(spark, folder).customer_profiles(), segment
    )


SEGMENT_CUSTOMER_COUNT_SQL = f"""
SELECT segment, customers FROM ({CARD_SEGMENT_TOTALS_SQL}) WHERE segment = '{Filters.segment}'
"""


def shift_productivity(
    spark: SparkSession, folder: str, shift: str = Filters.shift
) -> DataFrame:
    """Return the average ticket count, staff count and tickets per employee for the given shift."""
    return cast_decimals_to_double(
        charts.shift_productivity(
            DatasetBuilder.over(spark, folder).shift_load(), shift
        )
    )


SHIFT_PRODUCTIVITY_SQL = f"""
SELECT * FROM ({CARD_SHIFT_PRODUCTIVITY_SQL}) WHERE shift = '{Filters.shift}'
"""


def shift_avg_staff(
    spark: SparkSession, folder: str, shift: str = Filters.shift
) -> DataFrame:
    """Return the average staff count for the given shift."""
    return cast_decimals_to_double(
        charts.shift_avg_staff(DatasetBuilder.over(spark, folder).shift_load(), shift)
    )


SHIFT_AVG_STAFF_SQL = f"SELECT shift, avg_staff FROM ({SHIFT_PRODUCTIVITY_SQL})"


def payment_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and ticket count by weekday and payment method."""
    sales = enrich.add_calendar(ShopTables(spark, folder).tickets)
    return cast_decimals_to_double(charts.payment_by_weekday(sales))


PAYMENT_BY_WEEKDAY_SQL = f"""{CARD_PAYMENT_BY_WEEKDAY_SQL}
ORDER BY weekday NULLS FIRST, payment_method NULLS FIRST
"""


def payment_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment methods sorted by ticket count, descending."""
    return charts.payment_transactions(DatasetBuilder.over(spark, folder).payment_mix())


PAYMENT_TRANSACTIONS_SQL = f"""
SELECT payment_method, tickets FROM ({CARD_PAYMENT_RANKINGS_SQL})
ORDER BY tickets_position
"""


def payment_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment methods sorted by fee cost, descending."""
    return cast_decimals_to_double(
        charts.payment_fees(DatasetBuilder.over(spark, folder).payment_mix())
    )


PAYMENT_FEES_SQL = f"""
SELECT payment_method, fee_rate, fee_cost, tickets, revenue FROM ({CARD_PAYMENT_RANKINGS_SQL})
ORDER BY fee_position
"""


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return product categories sorted by revenue, ascending."""
    return cast_decimals_to_double(
        charts.category_revenue(
            DatasetBuilder.over(spark, folder).product_performance()
        )
    )


CATEGORY_REVENUE_SQL = f"""
SELECT category, revenue FROM ({CARD_CATEGORY_REVENUE_SQL})
ORDER BY position
"""


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Return products labeled by flavor and sorted by realized margin ratio, descending."""
    performance = DatasetBuilder.over(spark, folder).product_performance()
    return cast_decimals_to_double(charts.product_profitability(performance))


PRODUCT_PROFITABILITY_SQL = f"""
SELECT flavor, margin_ratio FROM ({CARD_PRODUCT_RANKINGS_SQL})
ORDER BY margin_position
"""


def popular_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products labeled by flavor and sorted by units sold, descending."""
    return cast_decimals_to_double(
        charts.popular_products(
            DatasetBuilder.over(spark, folder).product_performance()
        )
    )


POPULAR_PRODUCTS_SQL = f"""
SELECT flavor, units, revenue FROM ({CARD_PRODUCT_RANKINGS_SQL})
ORDER BY units_position
"""


def wholesale_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return wholesale products sorted by units sold, descending."""
    return cast_decimals_to_double(
        charts.wholesale_best_sellers(
            DatasetBuilder.over(spark, folder).wholesale_report()
        )
    )


WHOLESALE_BEST_SELLERS_SQL = f"""
SELECT flavor, category, units, revenue FROM ({CARD_WHOLESALE_RANKINGS_SQL})
ORDER BY units_position
"""


def wholesale_avg_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return wholesale products sorted by average quantity per line item, descending."""
    return cast_decimals_to_double(
        charts.wholesale_avg_quantity(
            DatasetBuilder.over(spark, folder).wholesale_report()
        )
    )


WHOLESALE_AVG_QUANTITY_SQL = f"""
SELECT flavor, avg_quantity, tickets FROM ({CARD_WHOLESALE_RANKINGS_SQL})
ORDER BY quantity_position
"""


def wholesale_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return wholesale products sorted by gross margin, descending."""
    return cast_decimals_to_double(
        charts.wholesale_margins(DatasetBuilder.over(spark, folder).wholesale_report())
    )


WHOLESALE_MARGINS_SQL = f"""
SELECT flavor, category, gross_margin, revenue FROM ({CARD_WHOLESALE_RANKINGS_SQL})
ORDER BY margin_position
"""


def basket_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary basket metrics across all tickets."""
    return cast_decimals_to_double(
        charts.basket_overview(DatasetBuilder.over(spark, folder).basket_report())
    )


BASKET_OVERVIEW_SQL = f"SELECT * FROM ({CARD_BASKET_REPORT_SQL}) WHERE kind = 'overall'"


def basket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of tickets by line item count."""
    return cast_decimals_to_double(
        charts.basket_histogram(DatasetBuilder.over(spark, folder).basket_report())
    )


BASKET_HISTOGRAM_SQL = f"""
SELECT * FROM ({CARD_BASKET_REPORT_SQL}) WHERE kind = 'by_line_count'
ORDER BY line_count
"""


def segment_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average ticket value, line item count and units for each segment."""
    return cast_decimals_to_double(
        charts.segment_basket(DatasetBuilder.over(spark, folder).basket_report())
    )


SEGMENT_BASKET_SQL = f"""
SELECT segment, avg_ticket, avg_lines, avg_units FROM ({CARD_BASKET_REPORT_SQL})
WHERE kind = 'by_segment'
"""


def forecast_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly forecasts in chronological order."""
    return cast_decimals_to_double(
        charts.forecast_overview(DatasetBuilder.over(spark, folder).forecast_sales())
    )


def forecast_peak_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest monthly ticket forecast."""
    return charts.forecast_peak_tickets(
        DatasetBuilder.over(spark, folder).forecast_sales()
    )


def next_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return next month's revenue forecast."""
    return cast_decimals_to_double(
        charts.next_month_revenue(DatasetBuilder.over(spark, folder).forecast_sales())
    )


def production_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the production plan for each product."""
    return cast_decimals_to_double(
        charts.production_table(DatasetBuilder.over(spark, folder).production_plan())
    )


def production_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's production plan, with best sellers first."""
    return cast_decimals_to_double(
        charts.production_today(DatasetBuilder.over(spark, folder).production_plan())
    )


def production_by_flavor(spark: SparkSession, folder: str) -> DataFrame:
    """Return flavors sorted by planned daily production units, descending."""
    return cast_decimals_to_double(
        charts.production_by_flavor(
            DatasetBuilder.over(spark, folder).production_plan()
        )
    )
