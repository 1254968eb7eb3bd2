"""Tests that metrics computed independently by different operators are consistent."""

from __future__ import annotations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoopmart.operators import affinity, baskets, enrich, products, sales
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.sources.tables import ShopTables
from tests.support import values


@pytest.fixture
def shop(spark, odd_shop) -> ShopTables:
    return ShopTables(spark, odd_shop)


def totals(df: DataFrame, *group_cols: str) -> set[tuple]:
    """Sum revenue and tickets per group and return the distinct (revenue, tickets) pairs."""
    return {
        row[-2:] for row in df.groupBy(*group_cols).sum("revenue", "tickets").collect()
    }


def test_totals_at_every_grain_match_dated_tickets(shop):
    expected = {
        tuple(
            enrich.filter_dated_tickets(shop.tickets)
            .agg(F.sum("total"), F.count("*"))
            .first()
        )
    }
    assert totals(sales.period_sales(shop.tickets), "kind") == expected
    assert totals(sales.weekly_sales(shop.tickets, iso_year=True)) == expected
    assert totals(sales.hourly_traffic(shop.tickets)) == expected
    assert (
        totals(sales.sales_filter_cube(shop.tickets, shop.customers), "grain")
        == expected
    )


@pytest.mark.parametrize(
    ("dataset", "share"),
    [
        ("payment_mix", "tickets_pct"),
        ("payment_mix", "revenue_pct"),
        ("segment_performance", "revenue_pct"),
        ("production_plan", "mix_pct"),
    ],
)
def test_percentages_sum_to_100_within_rounding_error(shop, dataset, share):
    percentages = [
        value for value, in values(getattr(DatasetBuilder(shop), dataset)(), share)
    ]
    assert sum(percentages) == pytest.approx(100, abs=0.005 * len(percentages))


def test_basket_sizes_account_for_every_line(shop):
    sizes = baskets.basket_size_distribution(shop.tickets, shop.lines)
    assert (
        sizes.selectExpr("sum(line_count * tickets)").first()[0] == shop.lines.count()
    )


def test_variant_grid_assigns_consecutive_ids_per_flavor(shop):
    grid = values(
        products.variant_grid(shop.products), "product_id", "flavor", "category"
    )
    assert len({variant[1:] for variant in grid}) == 75
    assert (grid[6], grid[-1]) == (
        (7, "chocolate", "premium"),
        (75, "tequila", "limited"),
    )


def test_results_do_not_depend_on_partitions_or_batch_size(shop, configure):
    def collect_results(tickets: DataFrame, lines: DataFrame) -> list[list[tuple]]:
        return [
            values(
                products.product_performance(
                    lines, enrich.product_catalog(shop.products)
                )
            ),
            values(baskets.basket_report(tickets, lines, shop.customers)),
            values(affinity.product_pairs(lines)),
        ]

    baseline = collect_results(shop.tickets, shop.lines)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert (
        collect_results(shop.tickets.repartition(5), shop.lines.repartition(3))
        == baseline
    )


def test_frequent_itemsets_match_fp_growth(shop):
    basket_items = affinity.collect_basket_items(shop.lines)
    frequent_itemsets = (
        FPGrowth(minSupport=9.5 / basket_items.count()).fit(basket_items).freqItemsets
    )
    expected = {
        (",".join(map(str, sorted(items))), count)
        for items, count in frequent_itemsets.collect()
    }
    assert (
        set(values(affinity.frequent_baskets(shop.lines), "product_ids", "baskets"))
        == expected
    )
    assert max(ids.count(",") for ids, _ in expected) >= 3
