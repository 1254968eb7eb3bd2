"""Purchase metrics for customers and customer segments.

Tickets are pre-aggregated to one row per customer before joining the customers table, so
high-volume customers do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.calendar import month_period_of, month_start
from scoopmart.functions.exact import mean, percent, sum_or_zero
from scoopmart.functions.ranking import over_all_rows
from scoopmart.functions.shop import ticket_measures, ticket_subtotals
from scoopmart.operators.enrich import filter_dated_tickets, derive_flavor
from scoopmart.operators.series import fill_gaps
from scoopmart.session import with_bounded_task_size
from scoopmart.workspace import checkpoint


def segment_performance(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales, revenue share and registered customer count for each segment with sales."""
    subtotals = tickets.groupBy("customer_id").agg(*ticket_subtotals())
    return segment_performance_from_subtotals(
        customers.join(subtotals, "customer_id", "left")
    )


def segment_performance_from_subtotals(customer_subtotals: DataFrame) -> DataFrame:
    """Build ``segment_performance`` from customers joined to their ticket subtotals."""
    segments = (
        customer_subtotals.filter("segment IS NOT NULL")
        .groupBy("segment")
        .agg(
            *ticket_measures(),
            expr("count_if(tickets > 0) AS unique_customers"),
            count("*").alias("registered_customers"),
            mean("declared_avg_ticket").alias("declared_avg_ticket"),
        )
        .filter("unique_customers > 0")
    )
    return (
        segments.withColumn("all_revenue", over_all_rows(F.sum("revenue")))
        .select(
            "segment",
            "revenue",
            "tickets",
            "avg_ticket",
            "unique_customers",
            "registered_customers",
            percent("revenue", "all_revenue").alias("revenue_pct"),
            "declared_avg_ticket",
        )
        .orderBy(desc("revenue"), "segment")
    )


def customer_retention(tickets: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Each cohort has a row for every month through the last month with any sale, including months
    in which it has no active customers.
    """
    customer_tickets = filter_dated_tickets(tickets).filter("customer_id IS NOT NULL")
    by_customer_month = customer_tickets.groupBy(
        "customer_id", month_start("day").alias("month")
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = checkpoint(
        by_customer_month.agg(sum_or_zero("total").alias("revenue"))
        .withColumn("joined", cohort_month)
        .groupBy("joined", "month")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    last_month = lit(cohort_activity.agg(F.max("month")).first()[0]).cast("date")
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("joined"))
    cohorts = fill_gaps(cohort_activity, ["joined"], "month", "1 month", last_month)
    return cohorts.withColumn("cohort_customers", cohort_size).select(
        month_period_of("joined").alias("cohort"),
        expr(
            "12 * (year(month) - year(joined)) + month(month) - month(joined) AS months_since"
        ),
        "cohort_customers",
        "active_customers",
        percent("active_customers", "cohort_customers").alias("retention_pct"),
        "revenue",
    )


def declared_versus_actual(
    customers: DataFrame,
    tickets: DataFrame,
    lines: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each customer's declared favorite flavor and mean ticket total with actual values.

    The actual favorite has the most units net of refunds, with ties broken alphabetically.
    Task size is bounded because each task sorts its lines and holds nearly one sum per line.
    """
    customer_lines = lines.join(tickets.select("ticket_id", "customer_id"), "ticket_id")
    favorites = (
        derive_flavor(customer_lines, rules)
        .groupBy("customer_id", "flavor")
        .agg(F.sum("quantity").alias("units"))
        .filter("flavor IS NOT NULL AND units > 0")
        .groupBy("customer_id")
        .agg(
            expr("min(struct(-units, flavor)).flavor AS top_flavor"),
            F.max("units").alias("top_flavor_units"),
        )
    )
    avg_spend = tickets.groupBy("customer_id").agg(
        mean("total").alias("actual_avg_ticket")
    )
    with_favorites = customers.join(favorites, "customer_id", "left")
    report = with_favorites.join(avg_spend, "customer_id", "left").selectExpr(
        "customer_id",
        "favorite_flavor",
        "top_flavor",
        "top_flavor_units",
        "top_flavor = favorite_flavor AS flavor_matches",
        "declared_avg_ticket",
        "actual_avg_ticket",
        "actual_avg_ticket - declared_avg_ticket AS ticket_gap",
    )
    return with_bounded_task_size(report)
