"""Dashboard cards: small tables derived from the silver, gold and forecast datasets.

Each card covers all of its filter values and sort orders. The ``charts`` module filters cards down
to the data for a single chart. Unlike the gold datasets, cards keep groups with null keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from scoopmart.functions.exact import mean, ratio, sortable_mean, sum_or_zero
from scoopmart.functions.ranking import over_all_rows, position


def week_totals(period_sales: DataFrame) -> DataFrame:
    """Return revenue, ticket count and revenue per ticket for each week with sales."""
    return period_sales.filter("kind = 'weekly'").select(
        "period", "revenue", "tickets", ratio("revenue", "tickets").alias("avg_ticket")
    )


def customer_count(profiles: DataFrame) -> DataFrame:
    """Count all customers, with or without purchases. Return no rows if there are none."""
    return profiles.agg(count("*").alias("customers")).filter("customers > 0")


def week_indicators(
    period_sales: DataFrame, profiles: DataFrame, week: str
) -> DataFrame:
    """Return the week's KPIs and the overall customer count, one row per ``indicator``."""
    weekly_kpis = (
        week_totals(period_sales)
        .filter(col("period") == week)
        .selectExpr(
            "explode(map('week_revenue', revenue, 'week_tickets', tickets,"
            " 'week_avg_ticket', avg_ticket)) AS (indicator, value)"
        )
    )
    return weekly_kpis.unionByName(
        customer_count(profiles).selectExpr(
            "'customers' AS indicator", "customers AS value"
        )
    )


def segment_sizes(profiles: DataFrame) -> DataFrame:
    """Count the customers in each segment."""
    segmented = profiles.filter("segment IS NOT NULL")
    return segmented.groupBy("segment").agg(count("*").alias("customers"))


def segment_totals(profiles: DataFrame, segment_performance: DataFrame) -> DataFrame:
    """Return each segment's customer count and revenue. Revenue is null if it has no tickets."""
    revenue = segment_performance.select("segment", "revenue")
    return segment_sizes(profiles).join(revenue, "segment", "left")


def spend_by_business_type(profiles: DataFrame) -> DataFrame:
    """Sum customer spend by segment and business type."""
    grouped = profiles.filter("segment IS NOT NULL").groupBy("segment", "business_type")
    return grouped.agg(sum_or_zero("summary.total_spent").alias("total_spent"))


def year_by_month(period_sales: DataFrame) -> DataFrame:
    """Return monthly revenue and tickets, with a string year that charts treat as categorical."""
    months = period_sales.filter("kind = 'monthly'")
    return months.selectExpr("string(year) AS year", "month", "revenue", "tickets")


def shift_productivity(shift_load: DataFrame) -> DataFrame:
    """Return each shift's mean demand, mean staff count and mean of daily demand per employee."""
    return shift_load.groupBy("shift").agg(
        mean("avg_shift_tickets", 1).alias("avg_tickets"),
        mean("staff", 1).alias("avg_staff"),
        mean("tickets_per_staff", 1).alias("tickets_per_staff"),
    )


def traffic_by_hour(hourly_traffic: DataFrame) -> DataFrame:
    """Return the unweighted mean of the per-weekday average ticket counts for each hour."""
    return hourly_traffic.groupBy("hour").agg(
        mean("avg_tickets", 1).alias("avg_tickets")
    )


def payment_by_weekday(sales: DataFrame) -> DataFrame:
    """Return revenue and tickets by payment method and weekday. Only this card scans all sales."""
    return sales.groupBy("payment_method", "weekday").agg(
        sum_or_zero("total").alias("revenue"), count("*").alias("tickets")
    )


def payment_rankings(payment_mix: DataFrame) -> DataFrame:
    """Rank payment methods by ticket count and by fee cost."""
    return payment_mix.select(
        "payment_method",
        "tickets",
        "revenue",
        "fee_rate",
        "fee_cost",
        position(desc("tickets"), "payment_method").alias("tickets_position"),
        position(desc("fee_cost"), "payment_method").alias("fee_position"),
    )


def category_revenue(product_performance: DataFrame) -> DataFrame:
    """Return revenue per product category, ranked in ascending order."""
    categories = product_performance.groupBy("category").agg(
        F.sum("revenue").alias("revenue")
    )
    return categories.withColumn("position", position("revenue", "category"))


def product_rankings(product_performance: DataFrame) -> DataFrame:
    """Rank products by units sold and by realized margin."""
    return product_performance.select(
        "product_id",
        "flavor",
        "units",
        "revenue",
        "margin_ratio",
        position(desc("units"), "product_id").alias("units_position"),
        position(desc("margin_ratio"), "product_id").alias("margin_position"),
    )


def wholesale_rankings(wholesale_report: DataFrame) -> DataFrame:
    """Rank wholesale products by units sold, by mean quantity and by gross margin."""
    return wholesale_report.filter("kind = 'by_product'").select(
        "product_id",
        "flavor",
        "category",
        "units",
        "revenue",
        "tickets",
        "avg_quantity",
        "gross_margin",
        position(desc("units"), "product_id").alias("units_position"),
        position(desc("avg_quantity"), "product_id").alias("quantity_position"),
        position(desc("gross_margin"), "product_id").alias("margin_position"),
    )


def flavor_list_margin(catalog: DataFrame) -> DataFrame:
    """Return each flavor's mean margin ratio at list price, ranked by the unrounded value."""
    flavors = catalog.groupBy("flavor").agg(
        mean("margin_ratio").alias("avg_margin_ratio"),
        sortable_mean("margin_ratio", 4).alias("unrounded"),
    )
    rank = position(desc("unrounded"), asc_nulls_last("flavor"))
    return flavors.withColumn("position", rank).drop("unrounded")


def category_list_margin(catalog: DataFrame) -> DataFrame:
    """Return each category's mean unit margin and margin ratio, ranked by unrounded unit margin."""
    categories = catalog.groupBy("category").agg(
        mean("unit_margin").alias("avg_unit_margin"),
        mean("margin_ratio").alias("avg_margin_ratio"),
        sortable_mean("unit_margin", 2).alias("unrounded"),
    )
    rank = position(desc("unrounded"), asc_nulls_last("category"))
    return categories.withColumn("position", rank).drop("unrounded")


def forecast_overview(forecast: DataFrame) -> DataFrame:
    """Number the forecast months chronologically and add the overall peak ticket forecast."""
    return forecast.select(
        "period",
        position("period").alias("position"),
        "month_name",
        "revenue",
        "tickets",
        "daily_revenue",
        "r2",
        over_all_rows(F.max("tickets")).alias("peak_tickets"),
    )


def production_plan(plan: DataFrame) -> DataFrame:
    """Flatten the production plan's ``basis`` struct into top-level columns."""
    return plan.select("*", "basis.*").drop("basis")


def production_by_flavor(plan: DataFrame) -> DataFrame:
    """Return the product count and planned daily units by flavor and period."""
    return plan.groupBy("flavor", "period").agg(
        count("*").alias("products"), sum_or_zero("daily_units").alias("daily_units")
    )
