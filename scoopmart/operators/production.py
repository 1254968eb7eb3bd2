"""Daily production planning based on the ticket forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit, struct

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.exact import percent, ratio, sum_or_zero
from scoopmart.functions.ranking import over_all_rows, position
from scoopmart.operators.products import product_ingredients

PLAN_SCHEMA = (
    "period string, product_id bigint, flavor string, category string, sales_rank int,"
    " mix_pct decimal(30,2), daily_units decimal(30,1),"
    " basis struct<daily_tickets: decimal(30,1), avg_units: decimal(30,2)>"
)

_PRODUCT_COLUMNS = ("product_id", "flavor", "category", "sales_rank")


def product_mix(performance: DataFrame) -> DataFrame:
    """Return each product's ``units``, the overall total, and its share as ``mix_pct``."""
    with_total = performance.select(
        *_PRODUCT_COLUMNS, "units", over_all_rows(F.sum("units")).alias("all_units")
    )
    return with_total.withColumn("mix_pct", percent("units", "all_units"))


def production_plan(
    performance: DataFrame,
    forecast: DataFrame,
    basket_summary: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Plan daily units per product for the first forecast month; empty if there is no forecast.

    Total daily units are the forecast daily tickets times ``avg_units`` from the single-row
    ``basket_summary``. They are allocated by each product's unrounded share of historical units.
    The ``basis`` struct records ``daily_tickets`` and ``avg_units``.
    """
    first_month = forecast.agg(F.min(struct("period", "daily_tickets"))).scalar()
    units_per_ticket = basket_summary.agg(
        coalesce(F.max("avg_units"), lit(rules.default_units_per_ticket))
    ).scalar()
    plan_inputs = product_mix(performance).withColumns(
        {"month": first_month, "avg_units": units_per_ticket}
    )
    return plan_inputs.filter("month IS NOT NULL").select(
        "month.period",
        *_PRODUCT_COLUMNS,
        "mix_pct",
        ratio("units * month.daily_tickets * avg_units", "all_units", 1).alias(
            "daily_units"
        ),
        struct("month.daily_tickets", "avg_units").alias("basis"),
    )


def top_production(plan: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by daily units with their ``position``; sales rank breaks ties."""
    sort_order = (desc("daily_units"), "sales_rank")
    return (
        plan.orderBy(*sort_order)
        .limit(top_n)
        .select(
            position(*sort_order).alias("position"),
            "period",
            "product_id",
            "flavor",
            "category",
            "daily_units",
        )
    )


def ingredient_plan(plan: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the planned daily units of the products containing each ingredient, for purchasing."""
    plan_ingredients = plan.join(product_ingredients(products), "product_id")
    return plan_ingredients.groupBy("period", "ingredient").agg(
        count("*").alias("products"), sum_or_zero("daily_units").alias("daily_units")
    )
