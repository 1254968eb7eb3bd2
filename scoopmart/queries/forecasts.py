"""Forecasting, forecast evaluation and production planning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopmart.functions.calendar import month_period_of
from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import cards, forecast, production, products
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.queries.products import PRODUCT_PERFORMANCE_SQL
from scoopmart.queries.sql_parts import DATED_LINES, amount, round_ratio
from scoopmart.session import get_session_rules
from scoopmart.sources.tables import ShopTables


def _load_history_by_attribute(
    attribute: str, spark: SparkSession, folder: str
) -> DataFrame:
    shop = ShopTables(spark, folder)
    return forecast.history_by_customer_attribute(
        shop.tickets, shop.customers, attribute
    )


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each product's monthly history is long and complete enough to forecast."""
    shop = ShopTables(spark, folder)
    history = products.monthly_units(shop.tickets, shop.lines)
    return forecast.history_coverage(history, ["product_id"])


HISTORY_COVERAGE_SQL = f"""
SELECT product_id, count(DISTINCT strftime(day, '%Y-%m')) AS months,
       strftime(min(day), '%Y-%m') AS first_period, strftime(max(day), '%Y-%m') AS last_period,
       date_diff('month', min(day), max(day)) + 1 - months AS missing_months,
       months >= 18 AS enough_history
FROM {DATED_LINES} GROUP BY product_id
"""


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build trend, seasonality and lag features for each customer location's monthly series."""
    features = forecast.add_forecast_features(
        _load_history_by_attribute("location", spark, folder), ["location"]
    )
    return cast_decimals_to_double(
        features.select(
            "location",
            month_period_of("start").alias("period"),
            "revenue",
            "tickets",
            "t",
            F.round("season_sin", 6).alias("season_sin"),
            F.round("season_cos", 6).alias("season_cos"),
            "lag1",
            "lag12",
            "trainable",
        )
    )


FORECAST_FEATURES_SQL = f"""
SELECT location, period, revenue, tickets, (row_number() OVER in_time - 1)::INT AS t,
       round(sin(2 * pi() * month / 12), 6) + 0 AS season_sin,
       round(cos(2 * pi() * month / 12), 6) + 0 AS season_cos,
       lag(revenue) OVER in_time AS lag1, lag(revenue, 12) OVER in_time AS lag12,
       row_number() OVER in_time > 12 AS trainable
FROM (
    SELECT location, strftime(ts, '%Y-%m') AS period, month(ts) AS month,
           {amount("total")} AS revenue, count(*) AS tickets
    FROM tickets JOIN customers USING (customer_id)
    WHERE ts IS NOT NULL AND location IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY location ORDER BY period)
"""


def fit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the monthly revenue and ticket models and return coefficients and training metrics."""
    history = forecast.monthly_history(ShopTables(spark, folder).tickets)
    return forecast.fit_forecast(forecast.fit_models(history))


def forecast_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast revenue and ticket count for the next three months."""
    return cast_decimals_to_double(
        DatasetBuilder.over(spark, folder).forecast_sales().drop("kind")
    )


def forecast_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next three months, fitting each customer location separately."""
    rules = get_session_rules(spark)
    return forecast.forecast_each_series(
        _load_history_by_attribute("location", spark, folder), ["location"], rules
    )


def forecast_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast unit sales per product for the next three months."""
    shop = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    return forecast.forecast_units(
        products.monthly_units(shop.tickets, shop.lines), rules
    )


def forecast_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast weekly revenue for the next 13 weeks."""
    return forecast.forecast_weekly_sales(ShopTables(spark, folder).tickets)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the monthly revenue forecast on held-out months."""
    history = forecast.monthly_history(ShopTables(spark, folder).tickets)
    return cast_decimals_to_double(
        forecast.forecast_backtest(history, rules=get_session_rules(spark))
    )


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast accuracy with a seasonal naive baseline at one- to three-month horizons."""
    history = forecast.monthly_history(ShopTables(spark, folder).tickets)
    rules = get_session_rules(spark)
    return forecast.forecast_accuracy(forecast.forecast_backtest(history, rules=rules))


def product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's share of all-time units sold."""
    return cast_decimals_to_double(
        production.product_mix(DatasetBuilder.over(spark, folder).product_performance())
    )


PRODUCT_MIX_SQL = f"""
SELECT product_id, flavor, category, sales_rank, units, (sum(units) OVER ())::BIGINT AS all_units,
       {round_ratio("100 * units", "sum(units) OVER ()")} AS mix_pct
FROM ({PRODUCT_PERFORMANCE_SQL})
"""


def production_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return next month's planned daily production units per product."""
    return cast_decimals_to_double(
        cards.production_plan(DatasetBuilder.over(spark, folder).production_plan())
    )


def top_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by planned production for next month."""
    return cast_decimals_to_double(
        production.top_production(DatasetBuilder.over(spark, folder).production_plan())
    )


def ingredient_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return next month's planned daily units of the products containing each ingredient."""
    builder = DatasetBuilder.over(spark, folder)
    return cast_decimals_to_double(
        production.ingredient_plan(builder.production_plan(), builder.shop.products)
    )
