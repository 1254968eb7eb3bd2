"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from scoopmart.queries import products, sales
from tests.support import in_order, run_sql, values


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_unique_customers_within_error_bounds(spark, folder):
    exact = run_sql(
        folder,
        """SELECT kind, period, count(*), count(DISTINCT customer_id)
           FROM (SELECT customer_id, unnest(['weekly', 'monthly', 'yearly', 'overall']) AS kind,
                        unnest([strftime(ts, '%Y-W%V'), strftime(ts, '%Y-%m'), strftime(ts, '%Y'),
                                'all']) AS period
                 FROM tickets WHERE ts IS NOT NULL)
           GROUP BY ALL""",
    )
    assert values(sales.approx_unique_customers(spark, folder)) == [
        (*row, approx_count(customer_count))
        for *row, customer_count in in_order(exact.fetchall())
    ]


def test_approx_product_reach_within_error_bounds(spark, folder):
    exact = run_sql(
        folder,
        """SELECT product_id, year(ts), coalesce(sum(quantity), 0), count(DISTINCT ticket_id),
                  count(DISTINCT customer_id)
           FROM ticket_lines JOIN tickets USING (ticket_id) WHERE ts IS NOT NULL GROUP BY ALL""",
    )
    assert values(products.approx_product_reach(spark, folder)) == [
        (*row, approx_count(ticket_count), approx_count(customer_count))
        for *row, ticket_count, customer_count in in_order(exact.fetchall())
    ]


def test_approx_ticket_quantiles_within_error_bounds(spark, folder):
    exact = run_sql(
        folder,
        """SELECT period, list(total::DOUBLE ORDER BY total)
           FROM (SELECT total, unnest([strftime(ts, '%Y-%m'), 'all']) AS period
                 FROM tickets WHERE ts IS NOT NULL AND total IS NOT NULL)
           GROUP BY period""",
    )
    totals_by_period = dict(exact.fetchall())
    estimates = values(sales.approx_ticket_quantiles(spark, folder))

    assert [row[0] for row in estimates] == sorted(totals_by_period)
    for period, count, *quartiles, max_total in estimates:
        totals = totals_by_period[period]
        assert (count, max_total) == (len(totals), totals[-1])
        assert totals[0] <= quartiles[0] <= quartiles[1] <= quartiles[2] <= max_total
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert bisect_left(totals, estimate) <= (quantile + 0.005) * count + 1
            assert (
                count - bisect_right(totals, estimate)
                <= (1 - quantile + 0.005) * count + 1
            )
