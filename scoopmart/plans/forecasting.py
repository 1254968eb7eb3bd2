"""Forecasting job that runs on the stored KPIs after a refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.operators import forecast, production
from scoopmart.plans.warehouse import Warehouse
from scoopmart.sources.datasets import Manifest
from scoopmart.workspace import checkpoint

log = logging.getLogger(__name__)


def forecast_and_plan(
    warehouse: Warehouse, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the forecast and production plan; return the top five products by planned volume.

    If the history is insufficient to fit the model, nothing is overwritten. If no products were
    sold, only the forecast is. In both cases the job logs the reason and returns an empty DataFrame.
    """
    warehouse.settle()
    lineage = warehouse.origin_of("period_sales")
    if _store_forecast(warehouse, rules, lineage) and _store_plan(
        warehouse, rules, lineage
    ):
        forecast_df = warehouse.read("forecast_sales")
        plan_df = warehouse.read("production_plan")
    else:
        forecast_df = create_local_dataframe(
            warehouse.spark, [], forecast.FORECAST_SCHEMA
        )
        plan_df = create_local_dataframe(warehouse.spark, [], production.PLAN_SCHEMA)
    top_products_df = production.top_production(plan_df)
    return (
        top_products_df.join(forecast_df, "period")
        .orderBy("position")
        .selectExpr(
            *top_products_df.columns,
            "revenue AS forecast_revenue",
            "tickets AS forecast_tickets",
        )
    )


def _store_forecast(warehouse: Warehouse, rules: ShopRules, lineage: Manifest) -> bool:
    history_df = forecast.history_from_periods(warehouse.read("period_sales"))
    coverage = forecast.history_coverage(history_df).first()
    if coverage is None or not coverage.enough_history:
        log.warning(
            "no forecast: %d months of history, where %d are needed",
            coverage.months if coverage else 0,
            forecast.MONTHLY.minimum_periods,
        )
        return False
    log.info(
        "history of %d months from %s to %s, %d missing",
        coverage.months,
        coverage.first_period,
        coverage.last_period,
        coverage.missing_months,
    )

    models_df = checkpoint(forecast.fit_models(history_df))
    model = models_df.first()
    if model is None:
        log.warning(
            "no forecast: the history does not tell trend, season and past revenue apart"
        )
        return False
    log.info("training R² is %.4f for revenue and %.4f for tickets", *model.r2)
    warehouse.store(
        "forecast_sales", forecast.forecast_sales(models_df, rules=rules), **lineage
    )
    return True


def _store_plan(warehouse: Warehouse, rules: ShopRules, lineage: Manifest) -> bool:
    performance_df = warehouse.read("product_performance")
    if performance_df.isEmpty():
        log.warning("no production plan: no products were sold")
        return False
    basket_df = warehouse.read("basket_report").filter("kind = 'overall'")
    plan_df = production.production_plan(
        performance_df, warehouse.read("forecast_sales"), basket_df, rules
    )
    warehouse.store("production_plan", plan_df, **lineage)
    return True
