"""Tests for forecasts and the production plan against a reference using exact fractions."""

from __future__ import annotations

import calendar
import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import fmean

import pytest
from pyspark.sql.types import StructType

from scoopmart import schemas
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.operators import baskets, charts, forecast, production
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.queries import all_queries
from scoopmart.queries.baskets import BASKET_SUMMARY_SQL
from scoopmart.queries.products import PRODUCT_PERFORMANCE_SQL
from scoopmart.sources.tables import ShopTables
from tests import plain_forecast as plain
from tests.support import assert_rows_equal, create_dataframe, in_order, run_sql, values

QUERIES = all_queries()
MONTH_SQL = "date_trunc('month', ts)::DATE"
SALES_AGGREGATES_SQL = "coalesce(sum(total), 0), count(*)"
TRUE_COEFFICIENTS = (500, 10, 200, -100, 0.3, 0.4)


@pytest.fixture(params=["sample_shop", "odd_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_query_returns(
    spark, folder: str, query_name: str, expected: list[tuple]
) -> None:
    assert expected
    assert_rows_equal(
        values(QUERIES[query_name](spark, folder)), in_order(expected), tolerance=1e-8
    )


def get_shop_history(folder: str) -> list[tuple]:
    statement = f"SELECT {MONTH_SQL}, {SALES_AGGREGATES_SQL} FROM tickets WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"
    return run_sql(folder, statement).fetchall()


def get_histories_by_key(folder: str, statement: str) -> dict[object, list[tuple]]:
    histories = defaultdict(list)
    for key, *row in run_sql(
        folder, f"{statement} GROUP BY 1, 2 ORDER BY 1, 2"
    ).fetchall():
        histories[key].append(tuple(row))
    return histories


def compute_expected_months(folder: str) -> list[tuple]:
    fit = plain.forecast(get_shop_history(folder))
    rows = []
    for start, revenue, tickets in fit.periods:
        days = calendar.monthrange(start.year, start.month)[1]
        ticket_count = int(tickets)
        rows.append(
            (
                f"{start:%Y-%m}",
                start.year,
                start.month,
                f"{start:%B}",
                round(revenue, 2),
                ticket_count,
                round(revenue / ticket_count, 2) if ticket_count else 0.0,
                days,
                round(revenue / days, 2),
                float(round(Fraction(ticket_count, days), 1)),
                round(fit.r2[0], 4),
            )
        )
    return rows


def compute_expected_plan(folder: str) -> list[tuple]:
    period, *_, daily_tickets, _ = compute_expected_months(folder)[0]
    avg_units = run_sql(folder, BASKET_SUMMARY_SQL).fetchall()[0][1]
    product_sales = run_sql(folder, PRODUCT_PERFORMANCE_SQL).order("sales_rank")
    product_sales = product_sales.select(
        "product_id, flavor, category, sales_rank, units"
    ).fetchall()
    daily_units = Fraction(str(daily_tickets)) * Fraction(str(avg_units))
    rows = []
    for *product, units in product_sales:
        share = Fraction(units, sum(row[-1] for row in product_sales))
        metrics = float(round(100 * share, 2)), float(round(share * daily_units, 1))
        rows.append((period, *product, *metrics, daily_tickets, avg_units))
    return rows


def test_coefficients_match_reference(spark, folder):
    fit = plain.forecast(get_shop_history(folder))
    expected = [
        (target, fit.training_rows, *weights, r2)
        for target, weights, r2 in zip(["revenue", "tickets"], fit.weights, fit.r2)
    ]
    assert_query_returns(spark, folder, "fit_forecast", expected)


def test_monthly_forecast_and_charts_match_reference(spark, folder):
    months = compute_expected_months(folder)
    overview_rows = [
        (name, revenue, n, daily, r2)
        for *_, name, revenue, n, _, _, daily, _, r2 in months
    ]
    peak_tickets = max(tickets for _, _, tickets, _, _ in overview_rows)
    card_rows = [
        (months[i][0], i + 1, *row, peak_tickets) for i, row in enumerate(overview_rows)
    ]

    assert_query_returns(spark, folder, "forecast_sales", months)
    assert_query_returns(spark, folder, "card_forecast_overview", card_rows)
    assert_query_returns(spark, folder, "forecast_overview", overview_rows)
    assert_query_returns(spark, folder, "forecast_peak_tickets", [(peak_tickets,)])
    assert_query_returns(spark, folder, "next_month_revenue", [overview_rows[0][:2]])


def test_production_plan_and_charts_match_reference(spark, folder):
    plan = compute_expected_plan(folder)
    period = plan[0][0]
    units_by_flavor = defaultdict(list)
    for row in plan:
        units_by_flavor[row[2]].append(row[6])
    flavor_rows = [
        (name, period, len(units), sum(units))
        for name, units in units_by_flavor.items()
    ]

    assert_query_returns(spark, folder, "production_plan", plan)
    assert_query_returns(
        spark, folder, "production_table", [(period, *row[2:7]) for row in plan]
    )
    assert_query_returns(
        spark,
        folder,
        "production_today",
        [(*row[2:4], row[6], row[5], period) for row in plan],
    )
    assert_query_returns(spark, folder, "card_production_by_flavor", flavor_rows)
    assert_query_returns(
        spark, folder, "production_by_flavor", [(row[0], row[3]) for row in flavor_rows]
    )


def test_top_production_ranks_products_by_daily_units(spark, folder):
    top_products = sorted(compute_expected_plan(folder), key=lambda row: -row[6])[:5]
    ranked_rows = [(i + 1, *row[:4], row[6]) for i, row in enumerate(top_products)]
    assert_query_returns(spark, folder, "top_production", ranked_rows)
    revenue_and_tickets = compute_expected_months(folder)[0][4:6]
    assert_query_returns(
        spark,
        folder,
        "forecast_and_plan",
        [(*row, *revenue_and_tickets) for row in ranked_rows],
    )


def test_ingredient_plan_matches_production_plan(spark, folder):
    ingredients_by_product = dict(
        run_sql(folder, "SELECT product_id, ingredients FROM products").fetchall()
    )
    units_by_ingredient = defaultdict(list)
    for period, product_id, *_, daily_units, _, _ in compute_expected_plan(folder):
        ingredients = {
            item.strip(" ").lower()
            for item in (ingredients_by_product[product_id] or "").split(",")
        }
        for ingredient in ingredients - {""}:
            units_by_ingredient[period, ingredient].append(daily_units)
    expected = [
        (*key, len(units), sum(units)) for key, units in units_by_ingredient.items()
    ]
    assert_query_returns(spark, folder, "ingredient_plan", expected)


def test_fits_separate_model_per_location(spark, folder):
    histories = get_histories_by_key(
        folder,
        f"SELECT location, {MONTH_SQL}, {SALES_AGGREGATES_SQL} FROM tickets JOIN customers USING (customer_id)"
        " WHERE ts IS NOT NULL AND location IS NOT NULL",
    )
    expected = [
        (location, f"{start:%Y-%m}", horizon, revenue, tickets, fit.r2[0])
        for location, history in histories.items()
        if (fit := plain.forecast(history))
        for horizon, (start, revenue, tickets) in enumerate(fit.periods, start=1)
    ]
    assert_query_returns(spark, folder, "forecast_by_location", expected)


def test_product_forecast_zero_fills_months_without_sales(spark, folder):
    histories = get_histories_by_key(
        folder,
        f"SELECT product_id, {MONTH_SQL}, coalesce(sum(quantity), 0)"
        " FROM tickets JOIN ticket_lines USING (ticket_id) WHERE ts IS NOT NULL",
    )
    last_month = max(history[-1][0] for history in histories.values())
    expected = []
    for product_id, monthly_units in histories.items():
        months = [monthly_units[0][0]]
        while months[-1] < last_month:
            months.append(plain.add_months(months[-1], 1))
        if fit := plain.forecast(
            [(month, dict(monthly_units).get(month, 0)) for month in months]
        ):
            for horizon, (start, units) in enumerate(fit.periods, start=1):
                days = calendar.monthrange(start.year, start.month)[1]
                expected.append(
                    (product_id, f"{start:%Y-%m}", horizon, units, units / days)
                )
    assert_query_returns(spark, folder, "forecast_by_product", expected)


def test_weekly_forecast_uses_only_complete_weeks(spark, folder):
    statement = "SELECT ts::DATE, coalesce(sum(total), 0) FROM tickets WHERE ts IS NOT NULL GROUP BY 1"
    revenue_by_day = dict(run_sql(folder, statement).fetchall())
    week_start, history = (
        min(revenue_by_day) + timedelta(-min(revenue_by_day).weekday() % 7),
        [],
    )
    while week_start + timedelta(6) <= max(revenue_by_day):
        history.append(
            (
                week_start,
                sum(revenue_by_day.get(week_start + timedelta(n), 0) for n in range(7)),
            )
        )
        week_start += timedelta(7)
    fit = plain.forecast(history, 13, weekly=True)
    expected = [
        (start, i + 1, amount, fit.r2[0])
        for i, (start, amount) in enumerate(fit.periods)
    ]
    assert_query_returns(spark, folder, "forecast_weekly_sales", expected)


def test_weekly_forecast_handles_long_series_from_mistyped_year(spark, odd_shop):
    outlier = create_dataframe(
        spark, schemas.TICKETS, [(0, "0202-01-01 12:00:00", 1, "cash", 1)]
    )
    weekly_forecast = forecast.forecast_weekly_sales(
        ShopTables(spark, odd_shop).tickets.union(outlier)
    )
    expected = [(date(2024, 12, 30) + timedelta(weeks=offset),) for offset in range(13)]
    assert values(weekly_forecast, "week_start") == expected


def compute_expected_backtest(folder: str) -> list[tuple]:
    history = [row[:2] for row in get_shop_history(folder)]
    actuals = {start: float(revenue) for start, revenue in history}
    rows = []
    for train_size in range(24, len(history) + 1):
        for horizon, (start, predicted) in enumerate(
            plain.forecast(history[:train_size]).periods, start=1
        ):
            if (actual := actuals.get(start)) is not None:
                error_pct = (
                    100 * abs(predicted - actual) / abs(actual) if actual else None
                )
                labels = f"{history[train_size - 1][0]:%Y-%m}", f"{start:%Y-%m}"
                seasonal_naive = actuals.get(plain.add_months(start, -12))
                rows.append(
                    (*labels, horizon, predicted, actual, error_pct, seasonal_naive)
                )
    return rows


def test_backtest_does_not_leak_future_data(spark, folder):
    assert_query_returns(
        spark, folder, "forecast_backtest", compute_expected_backtest(folder)
    )


def test_accuracy_compares_model_and_seasonal_naive_on_same_months(spark, folder):
    errors = defaultdict(list)
    for (
        _,
        _,
        horizon,
        _,
        actual,
        error_pct,
        seasonal_naive,
    ) in compute_expected_backtest(folder):
        if actual and seasonal_naive is not None:
            errors[horizon].append((error_pct, 100 * abs(seasonal_naive / actual - 1)))
    expected = [
        (step, len(pairs), *map(fmean, zip(*pairs))) for step, pairs in errors.items()
    ]
    assert_query_returns(spark, folder, "forecast_accuracy", expected)


@pytest.mark.parametrize(
    "name",
    [
        "fit_forecast",
        "forecast_sales",
        "forecast_by_location",
        "forecast_by_product",
        "forecast_weekly_sales",
        "forecast_backtest",
        "production_plan",
        "forecast_peak_tickets",
        "card_forecast_overview",
        "card_production_by_flavor",
        "forecast_accuracy",
        "ingredient_plan",
    ],
)
def test_insufficient_history_returns_no_rows(spark, tiny_shop, empty_shop, name):
    assert QUERIES[name](spark, tiny_shop).collect() == []
    assert QUERIES[name](spark, empty_shop).collect() == []


def generate_synthetic_revenues() -> list[float]:
    revenues = [1000, 1300, 900, 1700, 1100, 2100, 1500, 1900, 1200, 1600, 800, 1400]
    for t in range(12, 48):
        angle = 2 * math.pi * (t % 12 + 1) / 12
        features = (1, t, math.sin(angle), math.cos(angle), revenues[-1], revenues[-12])
        revenues.append(
            sum(weight * value for weight, value in zip(TRUE_COEFFICIENTS, features))
        )
    return revenues


def fit_models_from_series(spark, revenues, tickets=None):
    rows = [
        (
            plain.add_months(date(2021, 1, 1), t),
            round(Decimal(revenue), 2),
            int(revenue // 10),
        )
        for t, revenue in enumerate(revenues)
    ]
    if tickets:
        rows = [(*row[:2], tickets(t)) for t, row in enumerate(rows)]
    history = create_local_dataframe(
        spark, rows, "start date, revenue decimal(20,2), tickets bigint"
    )
    return forecast.fit_models(history)


def test_known_coefficients_are_recovered(spark):
    models = fit_models_from_series(spark, generate_synthetic_revenues())
    assert models.first().weights[0] == pytest.approx(TRUE_COEFFICIENTS, rel=1e-4)
    monthly_forecast = forecast.forecast_sales(models)
    assert values(
        monthly_forecast, "period", "revenue", "tickets", "daily_tickets"
    ) == [
        ("2025-01", 2539.70, 253, 8.2),
        ("2025-02", 2868.77, 286, 10.2),
        ("2025-03", 3154.76, 314, 10.1),
    ]


@pytest.mark.parametrize(("months", "fits"), [(12, 0), (17, 0), (18, 1)])
def test_fit_requires_eighteen_months_of_history(spark, months, fits):
    assert (
        fit_models_from_series(spark, generate_synthetic_revenues()[:months]).count()
        == fits
    )


@pytest.mark.parametrize(
    "revenues",
    [[0.1] * 30, [1e9 + 10.01 * t for t in range(30)]],
    ids=["flat", "straight line"],
)
def test_collinear_features_produce_no_model(spark, revenues):
    assert fit_models_from_series(spark, revenues).isEmpty()


def test_declining_forecast_is_clipped_at_zero(spark):
    revenues = [
        20_000 - 650 * t + noise / 10
        for t, noise in enumerate(generate_synthetic_revenues()[:30])
    ]
    last_month = (
        forecast.forecast_sales(fit_models_from_series(spark, revenues))
        .orderBy("period")
        .collect()[-1]
    )
    assert (last_month.revenue, last_month.tickets, last_month.avg_ticket) == (0, 0, 0)


@pytest.mark.parametrize("growth", [0, 7])
def test_perfect_fit_ticket_forecast_has_no_truncation_error(spark, growth):
    models = fit_models_from_series(
        spark, generate_synthetic_revenues(), tickets=lambda t: 100 + growth * t
    )
    assert models.first().r2[1] == 1
    assert values(forecast.forecast_sales(models), "tickets") == [
        (100 + growth * t,) for t in (48, 49, 50)
    ]


def test_next_month_is_earliest_period_across_year_boundary(spark):
    monthly_forecast = forecast.forecast_sales(
        fit_models_from_series(spark, generate_synthetic_revenues()[:47])
    )
    assert [
        row.month_name for row in charts.forecast_overview(monthly_forecast).collect()
    ] == [
        "December",
        "January",
        "February",
    ]
    assert charts.next_month_revenue(monthly_forecast).first().month_name == "December"
    assert (
        charts.next_month_revenue(monthly_forecast, month=1).first().month_name
        == "January"
    )


def test_production_plan_rounds_once_and_defaults_to_two_units_per_ticket(
    spark, tiny_shop
):
    builder = DatasetBuilder.over(spark, tiny_shop)
    monthly_forecast = forecast.forecast_sales(
        fit_models_from_series(spark, generate_synthetic_revenues())
    )
    basket_size = baskets.mean_basket_size(builder.shop.lines)

    plan = production.production_plan(
        builder.product_performance(), monthly_forecast, basket_size
    )
    fallback_plan = production.production_plan(
        builder.product_performance(), monthly_forecast, basket_size.limit(0)
    )

    assert values(plan, "sales_rank", "daily_units") == [(1, 8.2), (2, 6.2), (3, 4.1)]
    assert set(values(fallback_plan, "basis.*")) == {(8.2, 2)}
    for df, expected_ddl in [
        (monthly_forecast, forecast.FORECAST_SCHEMA),
        (plan, production.PLAN_SCHEMA),
    ]:
        assert (
            df.schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()
        )
