"""Queries that return the filtered and sorted rows for each dashboard chart.

The first argument is the chart's stored source dataset. Filters use exact string equality. If the
filter is omitted, rows are returned for all filter values, identified by the ``choice`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from scoopmart.operators import cards


def week_revenue(period_sales: DataFrame, week: str | None = None) -> DataFrame:
    """Return the revenue for the given week."""
    return _filter_by_choice(
        cards.week_totals(period_sales), "period", week, ["revenue"]
    )


def week_avg_ticket(period_sales: DataFrame, week: str | None = None) -> DataFrame:
    """Return the revenue per ticket for the given week."""
    return _filter_by_choice(
        cards.week_totals(period_sales), "period", week, ["avg_ticket"]
    )


def week_tickets(period_sales: DataFrame, week: str | None = None) -> DataFrame:
    """Return the ticket count for the given week."""
    return _filter_by_choice(
        cards.week_totals(period_sales), "period", week, ["tickets"]
    )


def year_tickets_by_month(
    period_sales: DataFrame, year: int | str | None = None
) -> DataFrame:
    """Return monthly ticket counts for the given year."""
    months = cards.year_by_month(period_sales).orderBy("year", "month")
    return _filter_by_choice(months, "year", year, ["month", "year", "tickets"])


def year_revenue_by_month(
    period_sales: DataFrame, year: int | str | None = None
) -> DataFrame:
    """Return monthly revenue for the given year."""
    months = period_sales.filter("kind = 'monthly'").orderBy("year", "month")
    return _filter_by_choice(months, "year", year, ["month", "year", "revenue"])


def traffic_by_hour(hourly_traffic: DataFrame) -> DataFrame:
    """Return the average ticket count by hour of day."""
    return cards.traffic_by_hour(hourly_traffic).orderBy("hour")


def segment_revenue(
    segment_performance: DataFrame, segment: str | None = None
) -> DataFrame:
    """Return the revenue for the given segment."""
    return _filter_by_choice(
        segment_performance, "segment", segment, ["segment", "revenue"]
    )


def spend_by_business_type(
    customer_profiles: DataFrame, segment: str | None = None
) -> DataFrame:
    """Return total spend by business type for the given segment."""
    spend = cards.spend_by_business_type(customer_profiles).orderBy(
        "segment", "business_type"
    )
    return _filter_by_choice(
        spend, "segment", segment, ["business_type", "total_spent"]
    )


def segment_customer_count(
    customer_profiles: DataFrame, segment: str | None = None
) -> DataFrame:
    """Return the customer count for the given segment."""
    customer_counts = cards.segment_sizes(customer_profiles)
    return _filter_by_choice(
        customer_counts, "segment", segment, customer_counts.columns
    )


def shift_productivity(shift_load: DataFrame, shift: str | None = None) -> DataFrame:
    """Return the mean demand, staff count and demand per employee for the given shift."""
    shifts = cards.shift_productivity(shift_load)
    return _filter_by_choice(shifts, "shift", shift, shifts.columns)


def shift_avg_staff(shift_load: DataFrame, shift: str | None = None) -> DataFrame:
    """Return the mean staff count for the given shift."""
    return shift_productivity(shift_load, shift).drop(
        "avg_tickets", "tickets_per_staff"
    )


def payment_by_weekday(sales: DataFrame) -> DataFrame:
    """Return revenue and ticket count by weekday and payment method."""
    return cards.payment_by_weekday(sales).orderBy("weekday", "payment_method")


def payment_transactions(payment_mix: DataFrame) -> DataFrame:
    """Return payment methods sorted by ticket count, descending."""
    methods = cards.payment_rankings(payment_mix).orderBy("tickets_position")
    return methods.select("payment_method", "tickets")


def payment_fees(payment_mix: DataFrame) -> DataFrame:
    """Return payment methods sorted by fee cost, descending."""
    methods = cards.payment_rankings(payment_mix).orderBy("fee_position")
    return methods.select(
        "payment_method", "fee_rate", "fee_cost", "tickets", "revenue"
    )


def category_revenue(product_performance: DataFrame) -> DataFrame:
    """Return categories sorted by revenue, ascending."""
    return (
        cards.category_revenue(product_performance).orderBy("position").drop("position")
    )


def product_profitability(product_performance: DataFrame) -> DataFrame:
    """Return products labeled by flavor and sorted by realized margin, descending."""
    products = cards.product_rankings(product_performance).orderBy("margin_position")
    return products.select("flavor", "margin_ratio")


def popular_products(product_performance: DataFrame) -> DataFrame:
    """Return products labeled by flavor and sorted by units sold, descending."""
    products = cards.product_rankings(product_performance).orderBy("units_position")
    return products.select("flavor", "units", "revenue")


def flavor_list_margin(product_catalog: DataFrame) -> DataFrame:
    """Return flavors sorted by mean margin ratio at list price, descending."""
    return (
        cards.flavor_list_margin(product_catalog).orderBy("position").drop("position")
    )


def category_list_margin(product_catalog: DataFrame) -> DataFrame:
    """Return categories sorted by mean unit margin at list price, descending."""
    return (
        cards.category_list_margin(product_catalog).orderBy("position").drop("position")
    )


def wholesale_best_sellers(wholesale_report: DataFrame) -> DataFrame:
    """Return wholesale products sorted by units sold, descending."""
    products = cards.wholesale_rankings(wholesale_report).orderBy("units_position")
    return products.select("flavor", "category", "units", "revenue")


def wholesale_avg_quantity(wholesale_report: DataFrame) -> DataFrame:
    """Return wholesale products sorted by mean quantity per line, descending."""
    products = cards.wholesale_rankings(wholesale_report).orderBy("quantity_position")
    return products.select("flavor", "avg_quantity", "tickets")


def wholesale_margins(wholesale_report: DataFrame) -> DataFrame:
    """Return wholesale products sorted by gross margin, descending."""
    products = cards.wholesale_rankings(wholesale_report).orderBy("margin_position")
    return products.select("flavor", "category", "gross_margin", "revenue")


def basket_overview(basket_report: DataFrame) -> DataFrame:
    """Return the overall basket summary statistics."""
    return basket_report.filter("kind = 'overall'")


def basket_histogram(basket_report: DataFrame) -> DataFrame:
    """Return the distribution of tickets by line count."""
    return basket_report.filter("kind = 'by_line_count'").orderBy("line_count")


def segment_basket(basket_report: DataFrame) -> DataFrame:
    """Return the mean total, lines and units per basket for each segment."""
    segments = basket_report.filter("kind = 'by_segment'").orderBy("segment")
    return segments.select("segment", "avg_ticket", "avg_lines", "avg_units")


def forecast_overview(forecast_sales: DataFrame) -> DataFrame:
    """Return the monthly forecasts in chronological order."""
    months = forecast_sales.orderBy("period")
    return months.select("month_name", "revenue", "tickets", "daily_revenue", "r2")


def forecast_peak_tickets(forecast_sales: DataFrame) -> DataFrame:
    """Return the highest monthly ticket forecast, or no rows if there is no forecast."""
    return forecast_sales.agg(F.max("tickets").alias("peak_tickets")).dropna()


def next_month_revenue(
    forecast_sales: DataFrame, month: int | None = None
) -> DataFrame:
    """Return revenue for the earliest forecast period, optionally filtered by month number."""
    months = (
        forecast_sales
        if month is None
        else forecast_sales.filter(col("month") == month)
    )
    return (
        cards.forecast_overview(months)
        .filter("position = 1")
        .select("month_name", "revenue")
    )


def production_table(production_plan: DataFrame) -> DataFrame:
    """Return the production plan for each product, sorted by sales rank."""
    return production_plan.orderBy("sales_rank").select(
        "period", "flavor", "category", "sales_rank", "mix_pct", "daily_units"
    )


def production_today(production_plan: DataFrame) -> DataFrame:
    """Return the planned daily units for each product, best sellers first."""
    products = production_plan.orderBy("sales_rank")
    return products.select("flavor", "category", "daily_units", "mix_pct", "period")


def production_by_flavor(production_plan: DataFrame) -> DataFrame:
    """Return flavors sorted by planned daily units, descending."""
    flavors = cards.production_by_flavor(production_plan).orderBy(
        desc("daily_units"), "flavor"
    )
    return flavors.select("flavor", "daily_units")


def _filter_by_choice(
    df: DataFrame, filter_column: str, choice: object, columns: Sequence[str]
) -> DataFrame:
    filter_key = col(filter_column).cast("string")
    if choice is None:
        return df.select(filter_key.alias("choice"), *columns)
    return df.filter(filter_key == str(choice)).select(*columns)
