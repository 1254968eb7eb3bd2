"""Test each report and audit rule on a small input with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from scoopmart import schemas
from scoopmart.queries import all_queries
from tests import shops
from tests.support import values, write_input_tables

QUERIES = all_queries()
january = partial(date, 2024, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables; all other tables are empty."""

    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        return values(
            QUERIES[name](spark, write_input_tables(tmp_path, tables)), *columns
        )

    return run_query


def test_line_detail_inner_joins_ticket_customer_product_and_day(run):
    tickets = [
        (1, "2024-01-01 09:00:00", 1, "qr", 7),
        (2, "2024-01-01", 404),
        (3, "2024-01-01", None),
        (4, "2024-01-02", 1),
        (5, None, 1),
    ]
    unmatched_lines = [(ticket_id, 1, 1) for ticket_id in (2, 3, 4, 5, 404)] + [
        (1, 404, 1)
    ]
    tables = {
        "tickets": tickets,
        "ticket_lines": [(1, 1, 9, None, 3, "online"), *unmatched_lines],
    }
    assert run("sales_line_detail", **shops.TINY_SHOP | tables) == [
        (
            1,
            1,
            9,
            datetime(2024, 1, 1, 9),
            7,
            "qr",
            "Ana",
            "vip",
            "cafe",
            "North",
            None,
            3,
            "online",
            "classic",
            40,
            "milk, sugar",
            15,
            0,
            "New Year",
        )
    ]


def test_holiday_rule_precedence(run):
    rules = [
        (1, "", 1, 1),
        (2, None, 1, 1),
        (4, "Later", 1, 1),
        (3, "Yearly", 1, 1),
        (9, "Once", 1, 2, "2024-01-01"),
        (10, "Once, later", None, None, "2024-01-01"),
        (11, "No such day", 4, 31),
    ]
    days = ["2023-01-01 23:59:59", "2024-01-01", "2024-01-02", "2024-05-01", None]
    holidays = [
        row[2]
        for row in run("tag_holidays", tickets=enumerate(days), holiday_rules=rules)
    ]
    assert holidays[0] == "Yearly", "the lowest id with a label"
    assert holidays[1] == "Once", "a single date beats a yearly rule"
    assert holidays[2] == "", "a single date's month and day mean nothing"
    assert holidays[3] == "", "31 April is not 1 May"
    assert holidays[4] == "", "an undated ticket stays"


def test_daily_profit(run):
    tickets = [
        (1, "2024-01-01", None, "debit", 1),
        (2, "2024-01-01", None, "qr", 1),
        (3, "2024-01-01", None, "Credit", 100),
        (4, None, None, "cash", 999),
    ]
    lines = [
        (1, 1, 1, 2),
        (1, 1, 2, None),
        (1, 404, 1, 5),
        (4, 1, 1, 1),
        (404, 1, 1, 1),
    ]
    shifts = [
        ("2024-01-01", "night", 2, None, 1),
        ("2024-01-01", "morning", None, None, 1),
        ("2024-01-02", "afternoon", 1, None, 1),
        ("2024-01-02", "Morning", 1, None, 10),
    ]
    sales_day, no_sales_day = run(
        "daily_profit",
        tickets=tickets,
        ticket_lines=lines,
        shifts=shifts,
        products=[(1, None, 3)],
    )
    assert sales_day[:2] == (january(1), 102), "each dated ticket once"
    assert sales_day[2] == 6, "known products on dated tickets"
    assert sales_day[3] == 0.02, "0.015 + 0.010 is rounded once, to the even cent"
    assert sales_day[4:] == (8, 87.98), "a night has four hours"
    assert no_sales_day == (
        january(2),
        0,
        0,
        0,
        6 + 80,
        -86,
    ), "an unknown shift has eight"


def test_product_daily_series_fills_gaps_with_zeros(run):
    tickets = [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-03"), (4, None)]
    lines = [
        (1, 404, 1, 2, 5),
        (1, 404, 2, 1, None),
        (2, 404, 1, None, 5),
        (3, 404, 1, -1, 5),
        (3, 1, 1, 1, 1),
        (4, 1, 1, 9, 9),
        (5, 1, 1, 9, 9),
    ]
    assert run("product_daily_series", tickets=tickets, ticket_lines=lines) == [
        (1, january(3), 1, 1, 1),
        (404, january(1), 3, 10, 2),
        (404, january(2), 0, 0, 0),
        (404, january(3), -1, -5, 1),
    ]


def test_top_ten_products_per_location_and_year(run):
    customers = [
        (n, *[None] * 6, location) for n, location in enumerate(["Sur", "sur", None])
    ]
    tickets = [(n, "2024-01-01", n) for n in range(3)] + [
        (3, "2023-12-31", 0),
        (4, None, 0),
    ]
    lines = [
        (0, product_id, 1, 1, 5 if product_id < 12 else 6)
        for product_id in range(1, 13)
    ]
    lines += [(ticket_id, 1, 1, 2, None) for ticket_id in range(1, 5)]
    ranked = run(
        "top_products_by_location",
        customers=customers,
        tickets=tickets,
        ticket_lines=lines,
    )
    assert ranked[0] == ("Sur", 2023, 1, 1, 0, 2)
    assert [row[2:4] for row in ranked[1:-1]] == list(enumerate([12, *range(1, 10)], 1))
    assert ranked[-1] == ("sur", 2024, 1, 1, 0, 2)


def test_declared_and_actual_favorites(run):
    favorites = enumerate(["chocolate", "Vanilla", "lime"])
    customers = [(n, None, None, None, None, 1, flavor) for n, flavor in favorites]
    tickets = [
        (1, None, 0, None, 0.02),
        (2, None, 0, None, 0.03),
        (3, None, 1),
        (4, None, 2),
    ]
    lines = [
        (1, 1, 9, 5),
        (2, 2, 9, -3),
        (2, 6, 1, 2),
        (2, 76, 1, 50),
        (3, 1, 1, 1),
        (4, 21, 1, -1),
    ]
    tied, case_mismatch, refunded = run(
        "declared_versus_actual",
        customers=customers,
        tickets=tickets,
        ticket_lines=lines,
    )
    assert tied == (0, "chocolate", "chocolate", 2, True, 1, 0.02, -0.98)
    assert case_mismatch == (1, "Vanilla", "vanilla", 1, False, 1, None, None)
    assert refunded[2:5] == (None, None, None)


def test_wholesale_reorder_intervals(run):
    times = [
        "2024-01-01 09:00:00",
        "2024-01-01 18:00:00",
        "2024-01-02",
        "2024-01-06",
        "2024-01-09",
    ]
    tickets = [(n, ts, 7) for n, ts in enumerate(times)] + [
        (5, times[0], None),
        (6, None, 7),
    ]
    lines = [
        (n, 1, 1, units, 1, "wholesale") for n, units in enumerate([2, None, -1, 4])
    ]
    lines += [
        (4, 1, 1, 9, 1, "Wholesale"),
        *((n, 2, 1, None, 1, "wholesale") for n in (4, 5, 6)),
    ]
    assert run("wholesale_reorder_frequency", tickets=tickets, ticket_lines=lines) == [
        (7, 1, 3, january(1), january(6), 5, 2.5, 4),
        (7, 2, 1, january(9), january(9), 0, None, None),
    ]


def test_required_staff_is_based_on_overall_throughput(run):
    tickets = [*enumerate(["2024-01-01 13:59:59"] * 19 + ["2024-01-01 14:00:00", None])]
    shifts = [
        ("2024-01-01", "morning", 1),
        ("2024-01-08", "morning", 2),
        ("2024-01-15", "morning"),
    ]
    peak, off_peak = run("peak_hour_staffing", tickets=tickets, shifts=shifts)
    assert peak == (
        13,
        0,
        19,
        "peak",
        1.5,
        18,
    ), "19 tickets at 20 per 18 hours need 17.1"
    assert off_peak == (
        14,
        0,
        1,
        "low",
        None,
        2,
    ), "the morning ends at 14, and nobody works alone"


def test_staffing_baseline(run):
    days = [
        ("2024-01-04", None, 0, ""),
        ("2024-01-05", 28, 0, " "),
        ("2024-01-06", 28.01, 0, "Fair"),
    ]
    shifts = [
        ("2024-01-04", "afternoon", 1),
        ("2024-01-04", "Night", 9),
        ("2024-01-09", "night"),
    ]
    rows = run("staffing_baseline", daily_context=days, shifts=shifts)
    assert [row[1:] for row in rows[:3]] == [
        ("afternoon", 4, 1, -3),
        ("morning", 3, None, None),
        ("night", 3, None, None),
    ]
    assert [row[2] for row in rows[3:6]] == [
        6,
        5,
        5,
    ], "a space is a holiday, and 28 is not hot"
    assert [row[2] for row in rows[6:]] == [7, 6, 6], "a weekend holiday counts once"


def test_weather_buckets_have_inclusive_upper_bounds(run):
    days = [
        ("2024-01-01", 20, 10, ""),
        ("2024-01-02", -5, 0, None),
        ("2024-01-03", 28, 25, " "),
        ("2024-01-04", 28.01, 25.01),
        ("2024-01-05",),
        ("2024-01-20", 0, 0),
    ]
    sales = [(1, 0.02), (1, 0.03), (2, None), (3, 4), (4, None), (5, 1), (9, 100)]
    tickets = [
        (n, january(day), None, None, total) for n, (day, total) in enumerate(sales)
    ]
    assert run("weather_sales_effect", daily_context=days, tickets=tickets) == [
        ("cool", "light", False, 2, 3, 0.05, 1.5, 0.02),
        ("hot", "heavy", False, 1, 1, 0, 1, 0),
        ("unknown", "unknown", False, 1, 1, 1, 1, 1),
        ("warm", "moderate", True, 1, 1, 4, 1, 4),
    ]


def test_history_coverage_accepts_eighteen_months_with_gaps(run):
    tickets = [(n, date(2022 + n // 12, n % 12 + 1, 28)) for n in range(20)] + [
        (20, None)
    ]
    lines = [(n, 1, 1) for n in range(20) if n not in (5, 12)] + [(0, 1, 2)]
    lines += [(n, 2, 1) for n in range(3, 21)]
    assert run("history_coverage", tickets=tickets, ticket_lines=lines) == [
        (1, 18, "2022-01", "2023-08", 2, True),
        (2, 17, "2022-04", "2023-08", 0, False),
    ]


def test_duplicate_and_null_keys_are_reported(run):
    assert run(
        "check_unique_keys",
        shifts=[("2024-01-01", "night")] * 2
        + [("2024-01-01", "night "), (None, "night")],
        ticket_lines=[(1, 2, 3), (1, 2, 4)],
        ticket_feed=[(1, "2025-01-01", None), (2, "2025-01-01", 5)],
    ) == [
        ("shifts", "day,shift", "2024-01-01|night", 2),
        ("shifts", "day,shift", "null|night", 1),
        ("ticket_feed", "ticket_id", "null", 1),
        ("ticket_lines", "ticket_id,product_id", "1|2", 2),
    ]


def test_foreign_keys_are_checked_independently(run):
    tickets = [(1, None, 9), (2, None, 9), (3, None, None)]
    lines = [(1, 1, 1), (8, 7, 1)]
    assert run(
        "check_references", products=[(1,)], tickets=tickets, ticket_lines=lines
    ) == [
        ("ticket_lines", "product_id", 7, 1),
        ("ticket_lines", "ticket_id", 8, 1),
        ("tickets", "customer_id", 9, 2),
    ]


def test_duplicate_tickets_have_a_timestamp_and_differ_only_by_id(run):
    sale = ("2024-01-01 10:00:00", None, "cash", 5)
    non_duplicates = [
        (4, *sale[:3], 6),
        (5, "2024-01-01 10:00:01", *sale[1:]),
        (6,),
        (7,),
    ]
    tickets = [(ticket_id, *sale) for ticket_id in (3, 1, 2)] + non_duplicates
    assert run(
        "double_rung_tickets", "ticket_id", "first_ticket_id", tickets=tickets
    ) == [
        (2, 1),
        (3, 1),
    ]


def test_canonical_label_is_most_frequent_with_ties_broken_by_sort_order(run):
    labels = ["cafe", "cafe", "café", " Cafe", "office", "Office", "cafes", None]
    customers = [(customer_id, None, label) for customer_id, label in enumerate(labels)]
    assert run("label_variants", "label", "usual_label", customers=customers) == [
        (" Cafe", "cafe"),
        ("café", "cafe"),
        ("office", "Office"),
    ]


def test_cohort_retention_extends_to_latest_month_across_cohorts(run):
    visits = [
        ("2023-12-31", 1, 5),
        ("2023-12-01", 1, None),
        ("2023-12-05", 2, 1),
        ("2023-12-05", 3, 1),
        ("2024-02-01", 1, -2),
        ("2024-01-15", 4, None),
        ("2024-06-01", None, 9),
        (None, 5, 9),
    ]
    tickets = [
        (n, ts, customer, None, total) for n, (ts, customer, total) in enumerate(visits)
    ]
    assert run("customer_retention", tickets=tickets) == [
        ("2023-12", 0, 3, 3, 100, 7),
        ("2023-12", 1, 3, 0, 0, 0),
        ("2023-12", 2, 3, 1, 33.33, -2),
        ("2024-01", 0, 1, 1, 100, 0),
        ("2024-01", 1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("card", "columns", "expected"),
    [
        (
            "card_payment_rankings",
            ["payment_method", "tickets_position", "fee_position"],
            [("cash", 1, 3), ("credit", 2, 1), ("debit", 3, 2), ("voucher", 4, 4)],
        ),
        (
            "card_product_rankings",
            ["product_id", "margin_ratio", "units_position", "margin_position"],
            [(1, 0.75, 2, 1), (2, 0.5, 3, 3), (6, 0.6033, 1, 2), (7, None, 4, 4)],
        ),
        (
            "card_wholesale_rankings",
            ["product_id", "units_position", "quantity_position", "margin_position"],
            [(1, 2, 1, 2), (6, 1, 2, 1), (7, 3, 3, 3)],
        ),
        ("card_category_revenue", [], [("classic", 241, 2), ("premium", 100, 1)]),
    ],
)
def test_ranking_cards_sort_nulls_last_and_break_ties(run, card, columns, expected):
    lines = [
        *shops.TINY_SHOP[schemas.TICKET_LINES.name],
        (4, 7, 1, None, 5, "wholesale"),
    ]
    assert run(card, *columns, **shops.TINY_SHOP | {"ticket_lines": lines}) == expected
