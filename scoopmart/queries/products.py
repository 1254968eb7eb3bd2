"""Product sales queries for the retail and wholesale channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import enrich, products, sketches, wholesale
from scoopmart.queries.sql_parts import (
    DATED_LINES,
    FLAVOR,
    LINE_REVENUE,
    amount,
    mean,
    place,
    round_ratio,
    whole,
)
from scoopmart.session import get_session_rules
from scoopmart.sources.tables import ShopTables

_REVENUE = f"coalesce(sum({LINE_REVENUE}), 0)"
_COST = "coalesce(sum(unit_cost::DECIMAL(30, 2) * quantity), 0)"


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, cost, margin, units and sales rank for each product sold."""
    tables = ShopTables(spark, folder)
    catalog = enrich.product_catalog(tables.products, get_session_rules(spark))
    return cast_decimals_to_double(products.product_performance(tables.lines, catalog))


PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_id, {FLAVOR} AS flavor, category,
       {place(f"{_REVENUE} DESC, product_id")} AS sales_rank,
       {_REVENUE}::DOUBLE AS revenue, {_COST}::DOUBLE AS cost,
       ({_REVENUE} - {_COST})::DOUBLE AS gross_margin,
       {round_ratio(f"{_REVENUE} - {_COST}", _REVENUE, 4)} AS margin_ratio,
       {whole("quantity")} AS units, count(DISTINCT ticket_id) AS tickets,
       {mean("unit_price")} AS avg_price
FROM ticket_lines JOIN products USING (product_id)
WHERE category IS NOT NULL GROUP BY product_id, category
"""


def wholesale_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by wholesale units sold and report their gross margin."""
    tables = ShopTables(spark, folder)
    catalog = enrich.product_catalog(tables.products, get_session_rules(spark))
    return cast_decimals_to_double(
        wholesale.wholesale_products(tables.lines, catalog, get_session_rules(spark))
    )


WHOLESALE_PRODUCTS_SQL = f"""
SELECT product_id, {FLAVOR} AS flavor, category,
       {place("coalesce(sum(quantity), 0) DESC, product_id")} AS rank,
       {whole("quantity")} AS units, {_REVENUE}::DOUBLE AS revenue,
       ({_REVENUE} - {_COST})::DOUBLE AS gross_margin, count(DISTINCT ticket_id) AS tickets,
       {mean("quantity")} AS avg_quantity
FROM ticket_lines JOIN products USING (product_id)
WHERE category IS NOT NULL AND channel = 'wholesale' GROUP BY product_id, category
"""


def product_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily sales time series for each product."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        products.product_daily_series(tables.tickets, tables.lines)
    )


PRODUCT_DAILY_SERIES_SQL = f"""
WITH calendar AS (
    SELECT product_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM {DATED_LINES} GROUP BY product_id
)
SELECT product_id, day, {whole("quantity")} AS units, {amount(LINE_REVENUE)} AS revenue,
       count(DISTINCT ticket_id) AS tickets
FROM calendar LEFT JOIN {DATED_LINES} USING (product_id, day) GROUP BY product_id, day
"""


def top_products_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each customer location and year."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        products.top_products_by_location(
            tables.tickets, tables.lines, tables.customers
        )
    )


TOP_PRODUCTS_BY_LOCATION_SQL = f"""
SELECT location, year,
       (row_number() OVER (PARTITION BY location, year ORDER BY revenue DESC, product_id))::INT
           AS rank,
       product_id, revenue, units
FROM (
    SELECT location, year(day)::INT AS year, product_id, {amount(LINE_REVENUE)} AS revenue,
           {whole("quantity")} AS units
    FROM {DATED_LINES} JOIN customers USING (customer_id) WHERE location IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
"""


def ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly units sold of the products containing each ingredient."""
    tables = ShopTables(spark, folder)
    return products.ingredient_usage(tables.tickets, tables.lines, tables.products)


INGREDIENT_USAGE_SQL = f"""
WITH recipes AS (
    SELECT DISTINCT product_id,
           lower(trim(unnest(string_split(ingredients, ',')), ' ')) AS ingredient
    FROM products
)
SELECT strftime(day, '%Y-%m') AS period, ingredient, {whole("quantity")} AS units,
       count(DISTINCT product_id) AS products
FROM {DATED_LINES} JOIN recipes USING (product_id) WHERE ingredient <> '' GROUP BY ALL
"""


def variant_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return every flavor and category combination with its ID, cost, price and ingredients."""
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        products.variant_grid(ShopTables(spark, folder).products, rules)
    )


VARIANT_GRID_SQL = f"""
SELECT product_id, flavor, category,
       (SELECT {mean("unit_cost")} FROM products p WHERE p.category = v.category) AS unit_cost,
       (SELECT {mean("list_price")} FROM products p WHERE p.category = v.category) AS list_price,
       (SELECT arg_min(ingredients, product_id) FROM products
        WHERE {FLAVOR} = v.flavor AND ingredients IS NOT NULL) AS ingredients
FROM (
    SELECT product_id, {FLAVOR} AS flavor,
           ['classic', 'premium', 'light', 'junior', 'limited'][(product_id - 1) % 5 + 1]
               AS category
    FROM range(1, 76) ids(product_id)
) v
"""


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ticket and customer counts per product and year."""
    tables = ShopTables(spark, folder)
    return sketches.approx_product_reach(tables.tickets, tables.lines)
