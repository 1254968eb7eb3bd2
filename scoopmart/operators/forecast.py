"""Seasonal forecasting that scales from a single time series to millions.

A *history* has one row per series and period: the ``keys`` that identify the series (empty for the
whole shop), the period's first day as ``start``, and the measures. Each target is regressed on the
time index, yearly sine and cosine terms, and the first target lagged by one row and by one season.
Lags are row-based, so missing periods shift them unless the history has been gap-filled.

Spark aggregates sales into histories and distributes the series across tasks. Series length is
bounded by the date range, so each fit uses a few dozen rows regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    lit,
    month,
    posexplode,
    row_number,
    size,
    trunc,
    year,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions import kernels
from scoopmart.functions.calendar import month_name, month_period_of, month_start
from scoopmart.functions.exact import ratio, sum_or_zero
from scoopmart.functions.frames import union_all
from scoopmart.operators.enrich import filter_dated_tickets
from scoopmart.operators.sales import daily_sales
from scoopmart.operators.series import fill_gaps
from scoopmart.workspace import checkpoint

FORECAST_SCHEMA = (
    "kind string, period string, year int, month int, month_name string, revenue decimal(38,2),"
    " tickets bigint, avg_ticket decimal(38,2), days_in_month int, daily_revenue decimal(38,2),"
    " daily_tickets decimal(30,1), r2 decimal(5,4)"
)


@dataclass(frozen=True)
class Cadence:
    """The frequency and seasonality of a time series. Both string fields are SQL templates."""

    season: int
    later_start: str
    place_in_season: str

    @property
    def features(self) -> list[str]:
        return ["t", "season_sin", "season_cos", "lag1", f"lag{self.season}"]

    @property
    def minimum_periods(self) -> int:
        """Periods needed to fit: one season for the lags, one per feature, one for the intercept."""
        return self.season + len(self.features) + 1

    def angle(self, start: str, t: str) -> str:
        return f"2 * pi() * ({self.place_in_season.format(start=start, t=t)}) / {self.season}"


MONTHLY = Cadence(12, "add_months({start}, {steps})", "month({start})")
WEEKLY = Cadence(52, "date_add({start}, 7 * {steps})", "{t}")

SALES_TARGETS = ("revenue", "tickets")


def monthly_history(tickets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue and ticket counts for each month with sales."""
    by_month = filter_dated_tickets(tickets).groupBy(
        *keys, month_start("day").alias("start")
    )
    return by_month.agg(
        sum_or_zero("total").alias("revenue"), count("*").alias("tickets")
    )


def history_from_periods(period_sales: DataFrame) -> DataFrame:
    """Build ``monthly_history`` from the period KPIs instead of the tickets."""
    return period_sales.filter("kind = 'monthly'").selectExpr(
        "make_date(year, month, 1) AS start", *SALES_TARGETS
    )


def history_by_customer_attribute(
    tickets: DataFrame, customers: DataFrame, attribute: str
) -> DataFrame:
    """Build a monthly history per non-null value of a customer column, such as ``location``."""
    customer_attributes = customers.select("customer_id", attribute).dropna()
    return (
        monthly_history(tickets, ["customer_id"])
        .join(customer_attributes, "customer_id")
        .groupBy(attribute, "start")
        .agg(*(F.sum(name).alias(name) for name in SALES_TARGETS))
    )


def weekly_history(tickets: DataFrame) -> DataFrame:
    """Aggregate revenue for each complete Monday-to-Sunday week in the data's date range."""
    days = fill_gaps(daily_sales(tickets).select("day", "revenue"), [], "day", "1 day")
    weeks = days.groupBy(trunc("day", "week").alias("start")).agg(
        F.sum("revenue").alias("revenue"), count("*").alias("days")
    )
    return weeks.filter("days = 7").drop("days")


def history_coverage(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report each series' month count, date range, gaps, and whether it is long enough to fit."""
    spans = history.groupBy(*keys).agg(
        count("*").alias("months"),
        F.min("start").alias("first"),
        F.max("start").alias("last"),
    )
    return spans.filter("months > 0").select(
        *keys,
        "months",
        month_period_of("first").alias("first_period"),
        month_period_of("last").alias("last_period"),
        expr("bigint(months_between(last, first)) + 1 - months AS missing_months"),
        expr(f"months >= {MONTHLY.minimum_periods} AS enough_history"),
    )


def add_forecast_features(
    history: DataFrame,
    keys: Sequence[str] = (),
    lag_col: str = "revenue",
    cadence: Cadence = MONTHLY,
) -> DataFrame:
    """Add the five model features and a ``trainable`` flag for rows that have both lags."""
    series_window = Window.partitionBy(*keys).orderBy("start")
    season_lag = cadence.features[-1]
    angle = cadence.angle("start", "t")
    with_lags = history.withColumns(
        {
            "t": row_number().over(series_window) - 1,
            "lag1": lag(lag_col).over(series_window),
            season_lag: lag(lag_col, cadence.season).over(series_window),
        }
    )
    return with_lags.selectExpr(
        *history.columns,
        "t",
        f"sin({angle}) AS season_sin",
        f"cos({angle}) AS season_cos",
        "lag1",
        season_lag,
        f"{season_lag} IS NOT NULL AS trainable",
    )


def fit_models(
    history: DataFrame,
    keys: Sequence[str] = (),
    targets: Sequence[str] = SALES_TARGETS,
    cadence: Cadence = MONTHLY,
    *,
    from_period: int | None = None,
) -> DataFrame:
    """Fit least-squares models, returning one row per series that has a unique solution.

    ``origin`` is the start of the last observed period and ``t`` is its time index. ``recent`` holds
    the last season of the first target; ``weights`` and ``r2`` have one entry per target. If
    ``from_period`` (1-based) is set, each series is refitted on an expanding window ending at that
    period and at each later one, so no fit uses future data.
    """
    sample_sql = ", ".join(f"double({name})" for name in (*cadence.features, *targets))
    period_sql = (
        f"struct(start, double({targets[0]}) AS value, array({sample_sql}) AS sample)"
    )
    min_periods = max(cadence.minimum_periods, from_period or 0)
    series = (
        add_forecast_features(history, keys, targets[0], cadence)
        .groupBy(*keys)
        .agg(expr(f"sort_array(collect_list({period_sql})) AS periods"))
        .filter(size("periods") >= min_periods)
    )
    first_fit = "size(periods)" if from_period is None else min_periods
    cutoffs = series.selectExpr(
        "*", f"explode(sequence({first_fit}, size(periods))) AS seen"
    )
    season = cadence.season
    training_sets = cutoffs.selectExpr(
        *keys,
        "periods[seen - 1].start AS origin",
        "seen - 1 AS t",
        f"slice(periods.value, seen - {season} + 1, {season}) AS recent",
        f"slice(periods.sample, {season} + 1, seen - {season}) AS samples",
        f"bigint(seen - {season}) AS training_rows",
    )
    vector_type = ArrayType(DoubleType())
    model_fields = [
        StructField("weights", ArrayType(vector_type)),
        StructField("r2", vector_type),
    ]
    schema = StructType([*training_sets.drop("samples").schema, *model_fields])
    fit_batches = partial(
        kernels.fit_each_row,
        feature_count=len(cadence.features),
        target_count=len(targets),
    )
    return training_sets.mapInArrow(fit_batches, schema)


def predict(
    models: DataFrame,
    horizon: int,
    keys: Sequence[str] = (),
    targets: Sequence[str] = SALES_TARGETS,
    cadence: Cadence = MONTHLY,
) -> DataFrame:
    """Predict each model's targets for ``horizon`` periods after its origin, floored at 0.

    Forecasting is recursive: predictions of the first target become the lags for later steps.
    ``r2`` refers to the first target.
    """

    def build_prediction_sql(target_index: int, series_sql: str, step: str) -> str:
        t = f"t + {step}"
        angle = cadence.angle(cadence.later_start.format(start="origin", steps=step), t)
        lags = [
            f"{series_sql}[{step} + {cadence.season - 2}]",
            f"{series_sql}[{step} - 1]",
        ]
        features = ["1", t, f"sin({angle})", f"cos({angle})", *lags]
        terms = (
            f"weights[{target_index}][{i}] * ({value})"
            for i, value in enumerate(features)
        )
        return f"greatest(0D, {' + '.join(terms)})"

    steps_sql = f"sequence(1, {horizon})"
    append_sql = f"(known, step) -> array_append(known, {build_prediction_sql(0, 'known', 'step')})"
    paths = models.selectExpr(
        "*", f"aggregate({steps_sql}, recent, {append_sql}) AS path"
    )
    return paths.selectExpr("*", f"explode({steps_sql}) AS horizon").selectExpr(
        *keys,
        "origin",
        f"{cadence.later_start.format(start='origin', steps='horizon')} AS start",
        "horizon",
        *(
            f"{build_prediction_sql(i, 'path', 'horizon')} AS {name}"
            for i, name in enumerate(targets)
        ),
        "r2[0] AS r2",
    )


def fit_forecast(models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return monthly sales model coefficients and training R-squared per series and target."""
    coef_names = (
        "intercept",
        "coef_t",
        "coef_sin",
        "coef_cos",
        "coef_lag1",
        "coef_lag12",
    )
    per_target = models.select(
        "*", posexplode(lit(list(SALES_TARGETS))).alias("place", "target")
    )
    return per_target.selectExpr(
        *keys,
        "target",
        "training_rows",
        *(
            f"weights[place][{index}] AS {name}"
            for index, name in enumerate(coef_names)
        ),
        "r2[place] AS r2",
    )


def forecast_sales(
    models: DataFrame, keys: Sequence[str] = (), rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Forecast revenue and integer ticket counts from monthly models, with daily averages.

    The ticket model also uses lagged revenue. ``r2`` refers to the revenue model.
    """
    # Round before flooring so floating-point error (99.9999999999997 for 100) doesn't drop a ticket.
    predictions = predict(models, rules.forecast_months, keys).withColumns(
        {
            "tickets": expr("floor(round(tickets, 9))"),
            "days_in_month": expr("dayofmonth(last_day(start))"),
        }
    )
    return predictions.select(
        *keys,
        lit("monthly").alias("kind"),
        month_period_of("start").alias("period"),
        year("start").alias("year"),
        month("start").alias("month"),
        month_name("month(start)", rules).alias("month_name"),
        _round_money("revenue").alias("revenue"),
        "tickets",
        _round_money("coalesce(try_divide(revenue, tickets), 0)").alias("avg_ticket"),
        "days_in_month",
        _round_money("revenue / days_in_month").alias("daily_revenue"),
        ratio("tickets", "days_in_month", 1).alias("daily_tickets"),
        expr("CAST(bround(r2, 4) AS DECIMAL(5,4)) AS r2"),
    )


def forecast_each_series(
    history: DataFrame, keys: Sequence[str], rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Forecast unrounded revenue and tickets for the months after each series' own last month."""
    return predict(fit_models(history, keys), rules.forecast_months, keys).select(
        *keys, month_period_of("start").alias("period"), "horizon", *SALES_TARGETS, "r2"
    )


def forecast_units(
    monthly_units: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Forecast units per product after the shop's last month. Months without sales count as 0."""
    keys, targets = ["product_id"], ["units"]
    units_sold = checkpoint(monthly_units)
    last_month = units_sold.agg(F.max("start")).scalar()
    history = fill_gaps(units_sold, keys, "start", "1 month", until=last_month)
    return predict(
        fit_models(history, keys, targets), rules.forecast_months, keys, targets
    ).select(
        *keys,
        month_period_of("start").alias("period"),
        "horizon",
        "units",
        expr("units / dayofmonth(last_day(start)) AS daily_units"),
    )


def forecast_weekly_sales(tickets: DataFrame, weeks: int = 13) -> DataFrame:
    """Forecast weekly revenue, starting after the last complete week."""
    targets = ["revenue"]
    models = fit_models(weekly_history(tickets), targets=targets, cadence=WEEKLY)
    return predict(models, weeks, targets=targets, cadence=WEEKLY).selectExpr(
        "start AS week_start", "horizon", "revenue", "r2"
    )


def forecast_backtest(
    history: DataFrame,
    keys: Sequence[str] = (),
    first_origin: int = 24,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a rolling-origin backtest that compares monthly revenue predictions with actuals.

    ``last_year`` is the seasonal naive baseline: revenue for the same month a year earlier.
    """
    targets = ["revenue"]
    history = checkpoint(history.select(*keys, "start", *targets))
    models = fit_models(history, keys, targets, from_period=first_origin)
    actuals = (
        union_all(
            [
                history.selectExpr(*keys, "start", "revenue AS actual"),
                history.selectExpr(
                    *keys, "add_months(start, 12) AS start", "revenue AS last_year"
                ),
            ]
        )
        .groupBy(*keys, "start")
        .agg(F.max("actual").alias("actual"), F.max("last_year").alias("last_year"))
    )
    predictions = predict(models, rules.forecast_months, keys, targets)
    return predictions.join(
        actuals.filter("actual IS NOT NULL"), [*keys, "start"]
    ).select(
        *keys,
        month_period_of("origin").alias("origin"),
        month_period_of("start").alias("period"),
        "horizon",
        col("revenue").alias("predicted"),
        "actual",
        expr("try_divide(100 * abs(revenue - actual), abs(actual)) AS error_pct"),
        "last_year",
    )


def forecast_accuracy(backtest: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the MAPE of the model and of the seasonal naive baseline for each horizon.

    Both are evaluated on the same rows: months with nonzero revenue and a prior-year value.
    """
    eval_rows = backtest.filter("actual <> 0 AND last_year IS NOT NULL")
    return eval_rows.groupBy(*keys, "horizon").agg(
        count("*").alias("forecasts"),
        avg("error_pct").alias("model_error_pct"),
        expr(
            "avg(100 * abs(double(last_year - actual) / actual)) AS last_year_error_pct"
        ),
    )


def _round_money(amount: str) -> Column:
    return expr(f"CAST(bround({amount}, 2) AS DECIMAL(38,2))")
