"""Tests for operators against hand-calculated results on a five-ticket dataset."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from scoopmart import schemas
from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.operators import (
    baskets,
    charts,
    customers,
    demand,
    enrich,
    products,
    quality,
    sales,
    series,
    staffing,
    wholesale,
)
from scoopmart.sources.tables import ShopTables
from tests.support import create_dataframe, values


@pytest.fixture
def shop(spark, tiny_shop) -> ShopTables:
    return ShopTables(spark, tiny_shop)


@pytest.fixture
def catalog(shop):
    return enrich.product_catalog(shop.products)


def test_flavor_changes_every_five_ids_and_is_null_out_of_range(spark):
    ids = create_dataframe(
        spark, schemas.PRODUCTS, [(0,), (1,), (5,), (6,), (75,), (76,)]
    )
    flavors = [
        name for _, name in values(enrich.derive_flavor(ids), "product_id", "flavor")
    ]
    assert flavors == [None, "vanilla", "vanilla", "chocolate", "tequila", None]


def test_catalog_margin_ratio_is_null_for_zero_price(catalog):
    assert values(catalog, "product_id", "unit_margin", "margin_ratio") == [
        (1, 30, 0.75),
        (2, 25, 0.5),
        (6, 18, 0.6),
        (7, -20, None),
    ]


def test_catalog_preserves_existing_flavor_column(shop):
    catalog = enrich.product_catalog(shop.products.withColumn("flavor", lit("fig")))
    assert set(values(catalog, "flavor")) == {("fig",)}


def test_enrich_tickets_counts_lines_and_fills_missing_weather(shop):
    enriched = enrich.enrich_tickets(
        shop.tickets, shop.lines, shop.customers, shop.daily_context
    )
    assert values(
        enriched, "ticket_id", "line_count", "temperature", "holiday", "weekday_name"
    ) == [
        (1, 2, 15, "New Year", "Monday"),
        (2, 1, 15, "New Year", "Monday"),
        (3, 2, 30, "", "Monday"),
        (4, 1, 0, "", "Thursday"),
        (5, 0, 0, "", "Monday"),
    ]


def test_anonymous_ticket_is_kept_in_silver_and_cards_but_not_gold_aggregates(
    spark, shop
):
    anonymous = create_dataframe(
        spark, schemas.TICKETS, [(9, "2024-01-01 10:00:00", None, None, 49)]
    )
    tickets = shop.tickets.union(anonymous)
    enriched = enrich.enrich_tickets(
        tickets, shop.lines, shop.customers, shop.daily_context
    )

    assert values(enriched.filter("ticket_id = 9"), "customer_name", "holiday") == [
        (None, "New Year")
    ]
    assert (None, 0, 49, 1) in values(charts.payment_by_weekday(enriched))
    assert values(sales.payment_mix(enriched)) == values(
        sales.payment_mix(shop.tickets)
    )
    segments = customers.segment_performance(enriched, shop.customers)
    assert values(segments, "segment", "revenue_pct") == [
        ("new", 25.64),
        ("vip", 74.36),
    ]


def test_profiles_include_customers_without_purchases(shop):
    profiles = enrich.customer_profiles(shop.customers, shop.tickets)
    assert values(profiles, "customer_id", "summary.*") == [
        (1, 261, 3, 87, datetime(2024, 12, 30, 8), datetime(2024, 1, 1, 13, 59, 59)),
        (2, 90, 2, 45, datetime(2024, 2, 29, 20), datetime(2024, 1, 1, 13, 10)),
        (3, 0, 0, 0, None, None),
    ]


def test_period_sales_assigns_late_december_to_week_one_of_same_calendar_year(shop):
    assert values(
        sales.period_sales(shop.tickets), "period", "revenue", "unique_customers"
    ) == [
        ("2024-01", 291, 2),
        ("2024-02", 50, 1),
        ("2024-12", 10, 1),
        ("2024-W01", 180, 2),
        ("2024-W02", 121, 1),
        ("2024-W09", 50, 1),
    ]


def test_iso_weekly_sales_assigns_late_december_to_next_year(shop):
    assert values(
        sales.weekly_sales(shop.tickets, iso_year=True), "period", "revenue"
    ) == [
        ("2024-W01", 170),
        ("2024-W02", 121),
        ("2024-W09", 50),
        ("2025-W01", 10),
    ]


def test_traffic_is_averaged_over_open_days_per_weekday(shop):
    traffic = sales.hourly_traffic(shop.tickets)
    assert values(traffic, "weekday", "hour", "avg_tickets", "traffic_class") == [
        (0, 8, 0.33, "low"),
        (0, 13, 0.67, "normal"),
        (0, 14, 0.33, "low"),
        (3, 20, 1, "peak"),
    ]


def test_traffic_at_threshold_gets_higher_class(shop):
    traffic = sales.hourly_traffic(shop.tickets.filter("ticket_id IN (3, 4)"))
    assert values(traffic, "traffic_class") == [("peak",), ("peak",)]


def test_payment_fees_round_half_to_even(shop):
    assert values(
        sales.payment_mix(shop.tickets), "payment_method", "tickets_pct", "fee_cost"
    ) == [
        ("cash", 40, 0),
        ("credit", 20, 3.9),
        ("debit", 20, 1.82),
        ("voucher", 20, 0),
    ]


def test_product_performance(shop, catalog):
    performance = products.product_performance(shop.lines, catalog)
    measures = ("revenue", "cost", "margin_ratio", "tickets", "avg_price")
    assert values(performance, "sales_rank", "product_id", *measures) == [
        (1, 6, 121, 48, 0.6033, 1, 30.5),
        (2, 1, 120, 30, 0.75, 2, 40),
        (3, 2, 100, 50, 0.5, 2, 50),
    ]


def test_equal_revenues_are_ranked_by_product_id(spark, catalog):
    lines = create_dataframe(
        spark,
        schemas.TICKET_LINES,
        [(1, product_id, 1, 1, 10) for product_id in (6, 2, 1)],
    )
    performance = products.product_performance(lines, catalog)
    assert values(performance, "sales_rank", "product_id") == [(1, 1), (2, 2), (3, 6)]


def test_segment_performance_counts_registered_customers_and_buyers(shop):
    assert values(customers.segment_performance(shop.tickets, shop.customers)) == [
        ("new", 90, 2, 45, 1, 1, 25.64, 100),
        ("vip", 261, 3, 87, 1, 2, 74.36, 400),
    ]


def test_wholesale_sums_ticket_totals_for_customers_and_lines_for_products(
    shop, catalog
):
    by_product = wholesale.wholesale_products(shop.lines, catalog)
    by_customer = wholesale.wholesale_customers(
        shop.tickets, shop.lines, shop.customers
    )
    assert values(
        by_product, "rank", "product_id", "units", "revenue", "gross_margin"
    ) == [
        (1, 6, 4, 121, 73),
        (2, 1, 2, 80, 60),
    ]
    assert values(by_customer, "customer_id", "total_spent", "orders") == [(1, 251, 2)]


def test_shift_load_divides_rounded_average_by_staff_count(shop):
    load = staffing.shift_load(shop.shifts, shop.tickets)
    assert values(
        load, "shift", "shift_cost", "avg_shift_tickets", "tickets_per_staff"
    ) == [
        ("afternoon", 1200, 0.25, 0.06),
        ("inventory", 320, 0, 0),
        ("morning", 600, 0.75, 0.38),
        ("night", 0, 0.25, 0),
    ]


def test_basket_metrics_exclude_tickets_without_lines(shop):
    assert values(baskets.basket_summary(shop.tickets, shop.lines)) == [
        (1.5, 2.25, 85.25, 85.5, 47.5, 123.25, 130)
    ]
    assert values(baskets.mean_basket_size(shop.lines)) == [(1.5, 2.25)]
    assert values(baskets.basket_size_distribution(shop.tickets, shop.lines)) == [
        (1, 2, 50, 45, 1),
        (2, 2, 50, 125.5, 3.5),
    ]
    assert values(
        baskets.basket_by_segment(shop.tickets, shop.lines, shop.customers)
    ) == [
        ("new", 1, 1, 45),
        ("vip", 2, 3.5, 125.5),
    ]


def test_ingredient_names_are_normalized_and_deduplicated(shop):
    usage = products.ingredient_usage(shop.tickets, shop.lines, shop.products)
    assert values(
        usage.filter("period = '2024-01'"), "ingredient", "units", "products"
    ) == [
        ("cocoa", 4, 1),
        ("cream", 1, 1),
        ("milk", 4, 2),
        ("sugar", 3, 1),
    ]


def test_expected_demand_multiplies_daily_context_factors(shop):
    assert values(demand.expected_demand(shop.daily_context, shop.tickets)) == [
        (date(2024, 1, 1), 1.85, 1295, 2),
        (date(2024, 1, 8), 0.78, 546, 1),
    ]


def test_ticket_totals_are_reconciled_with_lines(shop):
    reconciled = quality.reconcile_ticket_totals(shop.tickets, shop.lines)
    assert values(reconciled, "ticket_id", "line_total", "status") == [
        (1, 130, "match"),
        (2, 40, "match"),
        (3, 121, "match"),
        (4, 50, "match"),
        (5, None, "no_lines"),
    ]


def test_date_spine_is_generated_per_key(shop):
    day_counts = (
        series.date_spine(shop.tickets, keys=["customer_id"])
        .groupBy("customer_id")
        .count()
    )
    assert values(day_counts) == [(1, 365), (2, 60)]


def test_list_margin_charts_sort_by_margin_descending(catalog):
    assert [row.flavor for row in charts.flavor_list_margin(catalog).collect()] == [
        "vanilla",
        "chocolate",
    ]
    assert [tuple(row) for row in charts.category_list_margin(catalog).collect()] == [
        ("classic", 24, Decimal("0.68")),
        ("premium", Decimal("2.5"), Decimal("0.5")),
    ]


def test_week_without_sales_returns_no_rows(shop):
    assert charts.week_revenue(sales.period_sales(shop.tickets), "2024-W30").isEmpty()


def test_operators_apply_custom_rules(shop, catalog):
    rules = replace(
        DEFAULT_RULES,
        fee_rates={"voucher": Decimal("0.1")},
        wholesale_channel="counter",
        top_wholesale_customers=1,
        shift_hours={"morning": (8, 15), "afternoon": (13, 21)},
        base_daily_tickets=40,
    )
    fees = sales.payment_mix(shop.tickets, rules).filter("fee_cost > 0")
    top_customers = wholesale.wholesale_customers(
        shop.tickets, shop.lines, shop.customers, rules
    )
    overlapping_shifts = staffing.shift_actual_load(
        shop.shifts, shop.tickets, rules
    ).filter("tickets > 0")
    daily_demand = demand.expected_demand(shop.daily_context, shop.tickets, rules)

    assert values(fees, "payment_method", "fee_cost") == [("voucher", 5)]
    assert values(top_customers, "customer_id", "total_spent") == [(1, 130)]
    assert values(overlapping_shifts, "shift", "tickets") == [
        ("afternoon", 2),
        ("morning", 2),
    ]
    assert values(daily_demand, "expected_tickets") == [(50,), (74,)]


@pytest.mark.parametrize(
    "text",
    [
        '{"shift_hours": {"night": [20, 4]}}',
        '{"peak_traffic_quantile": 0.25}',
        '{"month_names": ["Only one"]}',
        '{"categories": []}',
        '{"forecast_months": 0}',
    ],
)
def test_invalid_rules_are_rejected(text):
    with pytest.raises(ValueError):
        ShopRules.from_json(text)
