"""Wholesale channel metrics: product sales, top customers and reorder frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lag

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.exact import mean, sum_or_zero
from scoopmart.functions.frames import union_with_tag
from scoopmart.functions.ranking import position
from scoopmart.operators.enrich import join_lines_to_dated_tickets
from scoopmart.operators.products import product_sales, product_subtotals

_ACCOUNT_COLUMNS = (
    "customer_id",
    "name",
    "segment",
    "business_type",
    "purchase_frequency",
)

# Columns populated for each kind of row in the wholesale report.
WHOLESALE_COLUMNS_BY_KIND = {
    "by_product": (
        "product_id",
        "flavor",
        "category",
        "rank",
        "units",
        "revenue",
        "gross_margin",
        "tickets",
        "avg_quantity",
    ),
    "by_customer": (*_ACCOUNT_COLUMNS, "rank", "total_spent", "orders", "avg_ticket"),
}


def wholesale_products(
    lines: DataFrame, catalog: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return wholesale units, revenue and margin per product, ranked by units."""
    return rank_products_by_units(
        product_subtotals(filter_wholesale_lines(lines, rules)), catalog
    )


def rank_products_by_units(subtotals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute ``wholesale_products`` from the ``product_subtotals`` of the wholesale lines."""
    sales = product_sales(subtotals, catalog)
    ranked = sales.withColumn("rank", position(desc("units"), "product_id"))
    return ranked.select(*WHOLESALE_COLUMNS_BY_KIND["by_product"])


def wholesale_customers(
    tickets: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top customers by spend on tickets that contain a wholesale line.

    Customers with a null account attribute are excluded. Spend covers the whole ticket, including
    retail lines, so it does not reconcile with the product totals.
    """
    wholesale_ticket_ids = (
        filter_wholesale_lines(lines, rules).select("ticket_id").distinct()
    )
    customer_spend = (
        tickets.join(wholesale_ticket_ids, "ticket_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            sum_or_zero("total").alias("total_spent"),
            count("*").alias("orders"),
            mean("total").alias("avg_ticket"),
        )
    )
    return rank_top_accounts(
        customer_spend.join(customers.select(*_ACCOUNT_COLUMNS), "customer_id"), rules
    )


def rank_top_accounts(
    accounts: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``wholesale_customers`` from per-account spend, order count and average ticket."""
    sort_keys = (desc("total_spent"), "customer_id")
    top_accounts = (
        accounts.dropna(subset=_ACCOUNT_COLUMNS)
        .orderBy(*sort_keys)
        .limit(rules.top_wholesale_customers)
    )
    return top_accounts.withColumn("rank", position(*sort_keys)).select(
        *WHOLESALE_COLUMNS_BY_KIND["by_customer"]
    )


def wholesale_report(by_product: DataFrame, by_customer: DataFrame) -> DataFrame:
    """Union the product and customer rankings into one dataset tagged by ``kind``."""
    return union_with_tag({"by_product": by_product, "by_customer": by_customer})


def wholesale_reorder_frequency(
    tickets: DataFrame, lines: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Count wholesale order days and measure the gaps between them, per customer and product.

    Orders are aggregated by day first, so even the largest account's window partitions are bounded
    by the number of calendar days.
    """
    daily_orders = (
        join_lines_to_dated_tickets(tickets, filter_wholesale_lines(lines, rules))
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "product_id", "day")
        .agg(F.sum("quantity").alias("units"))
    )
    previous_order_day = lag("day").over(
        Window.partitionBy("customer_id", "product_id").orderBy("day")
    )
    gaps = daily_orders.withColumn("gap", datediff("day", previous_order_day))
    return gaps.groupBy("customer_id", "product_id").agg(
        count("*").alias("order_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        sum_or_zero("units").alias("units"),
        mean("gap").alias("avg_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def filter_wholesale_lines(
    lines: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines sold through the wholesale channel."""
    return lines.filter(col("channel") == rules.wholesale_channel)
