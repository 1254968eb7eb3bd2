"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from scoopmart.queries import all_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def compare(spark, name: str, folder: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folder), get_reference_sql(QUERIES[name]), folder
    )


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each is mostly idle on small tables."""
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["shop"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, shop): pool.submit(compare, spark, name, request.getfixturevalue(shop))
        for name, shop in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop", "empty_shop"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()


@pytest.mark.parametrize(
    "name",
    [
        "enrich_tickets",
        "sales_line_detail",
        "tag_holidays",
        "top_products_by_location",
        "frequent_baskets",
        "incremental_customer_profiles",
        "stream_enrich_tickets",
    ],
)
def test_result_is_unchanged_with_auto_broadcast_disabled(
    spark, configure, odd_shop, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    compare(spark, name, odd_shop)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_tickets",
        "period_sales",
        "product_daily_series",
        "history_coverage",
        "date_spine",
        "stream_hourly_sales",
    ],
)
def test_result_does_not_depend_on_session_time_zone(spark, configure, odd_shop, name):
    configure("spark.sql.session.timeZone", "America/New_York")
    compare(spark, name, odd_shop)
