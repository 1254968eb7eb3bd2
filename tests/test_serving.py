"""Tests for row order and scan pruning in charts and searches served from stored datasets."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.plans import refresh
from scoopmart.plans.dashboard import CHARTS, serve_chart
from scoopmart.plans.searching import search_sales
from scoopmart.plans.warehouse import Warehouse
from scoopmart.sources.datasets import Between
from scoopmart.sources.tables import ShopTables
from tests.costs import measured
from tests.support import values

# Hand-calculated results for the tiny_shop fixture, in display order.
EXPECTED_DASHBOARD_ROWS = {
    ("week_revenue", "2024-W01"): [(180,)],
    ("week_tickets", "2024-W01"): [(3,)],
    ("week_avg_ticket", "2024-W01"): [(60,)],
    ("week_revenue", "2024-w01"): [],
    ("year_revenue_by_month", "2024"): [(1, 2024, 291), (2, 2024, 50), (12, 2024, 10)],
    ("year_tickets_by_month", "2024"): [
        (1, "2024", 3),
        (2, "2024", 1),
        (12, "2024", 1),
    ],
    ("year_tickets_by_month", "last"): [],
    ("segment_customer_count", "vip"): [("vip", 2)],
    ("segment_revenue", "vip"): [("vip", 261)],
    ("segment_revenue", "vip "): [],
    ("spend_by_business_type", "vip"): [("cafe", 261), ("office", 0)],
    ("shift_avg_staff", "afternoon"): [("afternoon", 4)],
    ("shift_productivity", "morning"): [("morning", 0.8, 2, 0.4)],
    ("customer_count", None): [(3,)],
    ("traffic_by_hour", None): [(8, 0.3), (13, 0.7), (14, 0.3), (20, 1)],
    ("payment_by_weekday", None): [
        ("cash", 0, 50, 2),
        ("credit", 0, 130, 1),
        ("debit", 0, 121, 1),
        ("voucher", 3, 50, 1),
    ],
    ("payment_transactions", None): [
        ("cash", 2),
        ("credit", 1),
        ("debit", 1),
        ("voucher", 1),
    ],
    ("payment_fees", None): [
        ("credit", 0.03, 3.9, 1, 130),
        ("debit", 0.015, 1.82, 1, 121),
        ("cash", 0, 0, 2, 50),
        ("voucher", 0, 0, 1, 50),
    ],
    ("category_revenue", None): [("premium", 100), ("classic", 241)],
    ("product_profitability", None): [
        ("vanilla", 0.75),
        ("chocolate", 0.6033),
        ("vanilla", 0.5),
    ],
    ("popular_products", None): [
        ("chocolate", 4, 121),
        ("vanilla", 3, 120),
        ("vanilla", 2, 100),
    ],
    ("wholesale_best_sellers", None): [
        ("chocolate", "classic", 4, 121),
        ("vanilla", "classic", 2, 80),
    ],
    ("wholesale_avg_quantity", None): [("vanilla", 2, 1), ("chocolate", 2, 1)],
    ("wholesale_margins", None): [
        ("chocolate", "classic", 73, 121),
        ("vanilla", "classic", 60, 80),
    ],
    ("segment_basket", None): [("new", 45, 1, 1), ("vip", 125.5, 2, 3.5)],
    ("forecast_overview", None): [],
}


@pytest.fixture(scope="module")
def warehouse(spark, tiny_shop, tmp_path_factory) -> Warehouse:
    serving_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("served")))
    refresh.refresh_analytics(ShopTables(spark, tiny_shop), serving_warehouse)
    return serving_warehouse


@pytest.mark.parametrize(("name", "choice"), EXPECTED_DASHBOARD_ROWS)
def test_chart_returns_rows_in_display_order(warehouse, name, choice):
    assert (
        cast_decimals_to_double(serve_chart(warehouse, name, choice)).collect()
        == EXPECTED_DASHBOARD_ROWS[name, choice]
    )


def test_each_chart_reads_only_its_own_dataset(warehouse):
    for name, chart in CHARTS.items():
        input_files = serve_chart(warehouse, name).inputFiles()
        assert all(
            f"{warehouse.folder}/{chart.dataset}/" in file for file in input_files
        )
        assert input_files or not warehouse.dataset(chart.dataset).was_begun()
    with pytest.raises(ValueError, match="takes no filter"):
        serve_chart(warehouse, "traffic_by_hour", "vip")


def test_search_by_month_filters_both_partition_columns(warehouse, capsys):
    result_df = search_sales(warehouse, {"year": 2024, "month": 1}, ["ticket_id"])
    result_df.explain("formatted")
    filters = re.search("PartitionFilters: (.*)", capsys.readouterr().out)[1]
    assert re.search(r"year#\d+ = 2024", filters) and re.search(
        r"month#\d+ = 1", filters
    )
    assert values(result_df) == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    ("conditions", "tickets", "rows_read"),
    [
        ({"ts": Between("2024-02-01", "2024-12-01")}, [4], 1),
        (
            {"ts": Between(datetime(2024, 1, 1, 13, 59, 59), "2024-01-08 14:00:00")},
            [1],
            3,
        ),
        ({"ts": "2024-12-30 08:00:00"}, [5], 1),
        ({"ts": Between(high="2024-03-01"), "total": Between(50, 130)}, [3, 4], 4),
    ],
)
def test_search_by_timestamp_prunes_month_partitions(
    spark, configure, warehouse, tmp_path, conditions, tickets, rows_read
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    with measured(spark, tmp_path / "events") as metrics:
        rows = values(search_sales(warehouse, conditions, ["ticket_id"]))
    assert (rows, metrics.read) == ([(ticket_id,) for ticket_id in tickets], rows_read)
