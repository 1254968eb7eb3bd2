"""Product sales metrics (overall, daily and by location) and ingredient usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    lit,
    min_by,
    row_number,
    year,
)

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.calendar import month_period_of, month_start
from scoopmart.functions.distinct import count_distinct_ids
from scoopmart.functions.exact import mean, ratio, sum_or_zero
from scoopmart.functions.frames import union_all
from scoopmart.functions.ranking import position
from scoopmart.functions.shop import LINE_REVENUE
from scoopmart.operators.enrich import (
    filter_dated_tickets,
    join_lines_to_dated_tickets,
    derive_flavor,
)
from scoopmart.operators.joins import join_lookup
from scoopmart.operators.series import fill_gaps


def product_subtotals(lines: DataFrame) -> DataFrame:
    """Compute per-product sums and counts that are additive across disjoint sets of tickets.

    Distinct tickets are counted separately, so the sums are partially aggregated before their
    shuffle and the only shuffle that grows with sales volume contains just ids.
    """
    sums = lines.groupBy("product_id").agg(
        sum_or_zero(LINE_REVENUE).alias("revenue"),
        sum_or_zero("quantity").alias("units"),
        count("quantity").alias("counted_lines"),
        sum_or_zero("unit_price").alias("prices"),
        count("unit_price").alias("priced_lines"),
    )
    ticket_counts = count_distinct_ids(lines, ["product_id"], "ticket_id", "tickets")
    return sums.join(ticket_counts, "product_id", "left")


def product_sales(subtotals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return subtotals, averages, cost and margin for products with a category in the catalog."""
    categorized_products = catalog.filter("category IS NOT NULL").select(
        "product_id", "flavor", "category", "unit_cost"
    )
    return (
        subtotals.join(categorized_products, "product_id")
        .select(
            "*",
            ratio("prices", "priced_lines").alias("avg_price"),
            ratio("units", "counted_lines").alias("avg_quantity"),
            expr("coalesce(unit_cost * units, 0) AS cost"),
        )
        .selectExpr("*", "revenue - cost AS gross_margin")
    )


def product_performance(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute revenue, cost, margin and units for each product sold, ranked by revenue."""
    return rank_by_revenue(product_subtotals(lines), catalog)


def rank_by_revenue(subtotals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute ``product_performance`` from the output of ``product_subtotals``."""
    return product_sales(subtotals, catalog).select(
        "product_id",
        "flavor",
        "category",
        position(desc("revenue"), "product_id").alias("sales_rank"),
        "revenue",
        "cost",
        "gross_margin",
        ratio("gross_margin", "revenue", 4).alias("margin_ratio"),
        "units",
        "tickets",
        "avg_price",
    )


def product_daily_series(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's units, revenue and tickets for every day from first to last sale.

    Each line counts as one ticket, and negative adjustments cancel out duplicates of a product on
    the same ticket. All measures are then sums, which are partially aggregated right after the join.
    """
    adjustments = lines.groupBy("ticket_id", "product_id").agg(
        (1 - count("*")).alias("tickets")
    )
    adjusted_lines = union_all(
        [lines.withColumn("tickets", lit(1)), adjustments.filter("tickets < 0")]
    )
    daily_totals = (
        join_lines_to_dated_tickets(tickets, adjusted_lines)
        .groupBy("product_id", "day")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(LINE_REVENUE).alias("revenue"),
            F.sum("tickets").alias("tickets"),
        )
    )
    return fill_gaps(daily_totals, ["product_id"], "day", "1 day")


def monthly_units(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum ``units`` per product and month with ticket lines. ``start`` is the month's first day."""
    by_month = join_lines_to_dated_tickets(tickets, lines).groupBy(
        "product_id", month_start("day").alias("start")
    )
    return by_month.agg(sum_or_zero("quantity").alias("units"))


def top_products_by_location(
    tickets: DataFrame, lines: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue for each customer location and year."""
    ticket_locations = join_lookup(
        filter_dated_tickets(tickets).select(
            "ticket_id", "customer_id", year("day").alias("year")
        ),
        customers.filter("location IS NOT NULL").select("customer_id", "location"),
        "customer_id",
        "inner",
    )
    totals = (
        lines.join(ticket_locations, "ticket_id")
        .groupBy("location", "year", "product_id")
        .agg(
            sum_or_zero(LINE_REVENUE).alias("revenue"),
            sum_or_zero("quantity").alias("units"),
        )
    )
    rank_window = Window.partitionBy("location", "year").orderBy(
        desc("revenue"), "product_id"
    )
    ranked = totals.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    return ranked.select("location", "year", "rank", "product_id", "revenue", "units")


def product_ingredients(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct ``ingredient``, trimmed and lowercased."""
    ingredients_sql = "transform(split(ingredients, ','), item -> lower(trim(item)))"
    return products.selectExpr(
        "product_id",
        f"explode(array_distinct(array_remove({ingredients_sql}, ''))) AS ingredient",
    )


def ingredient_usage(
    tickets: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the monthly count and units sold of the products containing each ingredient."""
    return (
        monthly_units(tickets, lines)
        .join(product_ingredients(products), "product_id")
        .groupBy(month_period_of("start").alias("period"), "ingredient")
        .agg(F.sum("units").alias("units"), count("*").alias("products"))
    )


def variant_grid(products: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Generate every flavor and category combination, with the product id that encodes it.

    Each variant uses its category's mean cost and price, and its flavor's first non-null
    ingredient list in product id order.
    """
    num_categories = len(rules.categories)
    ids = products.sparkSession.range(
        1, num_categories * len(rules.flavors) + 1, numPartitions=1
    )
    category = get(
        lit(list(rules.categories)), expr(f"int((product_id - 1) % {num_categories})")
    )
    variants = derive_flavor(ids.toDF("product_id"), rules).withColumn(
        "category", category
    )
    prices = products.groupBy("category").agg(
        mean("unit_cost").alias("unit_cost"), mean("list_price").alias("list_price")
    )
    recipes = (
        derive_flavor(products.filter("ingredients IS NOT NULL"), rules)
        .groupBy("flavor")
        .agg(min_by("ingredients", "product_id").alias("ingredients"))
    )
    return (
        variants.join(prices, "category", "left")
        .join(recipes, "flavor", "left")
        .select(
            "product_id", "flavor", "category", "unit_cost", "list_price", "ingredients"
        )
    )
