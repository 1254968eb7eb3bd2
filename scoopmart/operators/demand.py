"""Effects of temperature, rain, holidays and day of week on daily demand."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.calendar import FRIDAY
from scoopmart.functions.exact import mean
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.functions.shop import is_holiday
from scoopmart.operators.sales import daily_sales
from scoopmart.workspace import checkpoint

_FIT_ITERATIONS = 100
_FACTOR_SCHEMA = "term string, multiplier double, days bigint"


def expected_demand(
    daily_context: DataFrame, tickets: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return each day's rule-based expected ticket count and its actual ticket count."""
    multipliers = {
        "moderate_rain": rules.moderate_rain_factor,
        "heavy_rain": rules.heavy_rain_factor,
        "holiday": rules.holiday_factor,
        "friday": rules.friday_factor,
        "weekend": rules.weekend_factor,
    }
    factor = 1 + _degrees_above_threshold(rules) * rules.demand_per_degree
    for name, condition in _demand_conditions(rules).items():
        factor *= when(condition, multipliers[name]).otherwise(expr("1BD"))
    daily_demand = daily_context.withColumn("factor", factor).join(
        daily_sales(tickets), "day", "left"
    )
    return daily_demand.selectExpr(
        "day",
        "factor",
        f"greatest({rules.minimum_daily_tickets}, {rules.base_daily_tickets} * factor)"
        " AS expected_tickets",
        "coalesce(tickets, 0) AS actual_tickets",
    )


def weather_sales_effect(
    daily_context: DataFrame, tickets: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Return sales per trading day by temperature bucket, rain bucket and holiday flag."""
    heat_bucket = _bucketize(
        "temperature", rules.warm_above, rules.hot_above, "cool", "warm", "hot"
    )
    rain_bucket = _bucketize(
        "precipitation",
        rules.moderate_rain_above,
        rules.heavy_rain_above,
        "light",
        "moderate",
        "heavy",
    )
    return (
        daily_context.join(daily_sales(tickets), "day")
        .groupBy(
            heat_bucket.alias("heat"),
            rain_bucket.alias("rain"),
            is_holiday().alias("is_holiday"),
        )
        .agg(
            count("*").alias("days"),
            F.sum("tickets").alias("tickets"),
            F.sum("revenue").alias("revenue"),
            mean("tickets").alias("tickets_per_day"),
            mean("revenue").alias("revenue_per_day"),
        )
    )


def demand_factor_model(
    daily_context: DataFrame, tickets: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate demand multipliers from sales using Poisson regression.

    Each trading day with both weather readings is one observation. The ``intercept`` is the
    baseline daily ticket count, and ``heat`` is a per-degree multiplier. Return no rows if the
    design matrix is rank-deficient, for example if it never rained. Raise ``ArithmeticError`` if
    the fit does not converge.
    """
    features = {"heat": _degrees_above_threshold(rules), **_demand_conditions(rules)}
    days_with_weather = daily_context.dropna(subset=["temperature", "precipitation"])
    observations = checkpoint(
        days_with_weather.join(daily_sales(tickets), "day").select(
            "tickets",
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )
    design_columns = ["1D", *features]
    gram_sql = ", ".join(
        f"coalesce(sum({a} * {b}), 0)" for a in design_columns for b in design_columns
    )
    gram_entries = observations.selectExpr(f"array({gram_sql})").first()[0]
    gram = np.reshape(gram_entries, (len(design_columns), len(design_columns)))
    if not _has_full_rank(gram):
        return create_local_dataframe(tickets.sparkSession, [], _FACTOR_SCHEMA)

    regression = GeneralizedLinearRegression(
        family="poisson",
        link="log",
        labelCol="tickets",
        tol=1e-9,
        maxIter=_FIT_ITERATIONS,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = regression.fit(assembler.transform(observations))
    if model.summary.numIterations >= _FIT_ITERATIONS:
        raise ArithmeticError(
            f"the demand factors have not converged in {_FIT_ITERATIONS} passes"
        )
    coefficients = zip(["intercept", *features], [model.intercept, *model.coefficients])
    num_days = int(gram[0, 0])
    rows = [
        (term, math.exp(coefficient), num_days) for term, coefficient in coefficients
    ]
    return create_local_dataframe(tickets.sparkSession, rows, _FACTOR_SCHEMA)


def _degrees_above_threshold(rules: ShopRules) -> Column:
    """Return the degrees above ``rules.warm_above``, or 0 if the temperature is lower or null."""
    return expr(f"greatest(temperature - {rules.warm_above}, 0BD)")


def _demand_conditions(rules: ShopRules) -> dict[str, Column]:
    rain = col("precipitation")
    weekday = F.weekday("day")
    return {
        "moderate_rain": (rain > rules.moderate_rain_above)
        & (rain <= rules.heavy_rain_above),
        "heavy_rain": rain > rules.heavy_rain_above,
        "holiday": is_holiday(),
        "friday": weekday == FRIDAY,
        "weekend": weekday > FRIDAY,
    }


def _bucketize(
    column: str, lower_bound: int, upper_bound: int, low: str, middle: str, high: str
) -> Column:
    value = col(column)
    return (
        when(value <= lower_bound, low)
        .when(value <= upper_bound, middle)
        .when(value > upper_bound, high)
        .otherwise("unknown")
    )


def _has_full_rank(gram: np.ndarray) -> bool:
    """Check whether a design matrix has full column rank, given its Gram matrix (X^T X)."""
    norms = np.sqrt(np.diag(gram))
    return (
        bool(norms.all())
        and np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] > 1e-12
    )
