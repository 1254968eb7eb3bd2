"""Dashboard chart and card data, built only from materialized datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoopmart.functions.frames import create_local_dataframe, union_with_tag
from scoopmart.operators import cards, charts
from scoopmart.plans.warehouse import DATASETS, Warehouse
from scoopmart.session import run_concurrently
from scoopmart.sources.datasets import Dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Filters:
    """Selected dashboard filter values, as the strings a form would submit."""

    year: str = "2024"
    segment: str = "vip"
    shift: str = "afternoon"
    week: str = "2024-W19"

    def __post_init__(self) -> None:
        if not str(self.year).isdecimal():
            raise ValueError(f"the year must be a number, not {self.year!r}")


@dataclass(frozen=True)
class Chart:
    """A chart's source ``dataset`` and the transformation that produces its rows.

    Filterable charts also specify their metric columns (``figures``) and, optionally, a label
    column (``labelled_by``).
    """

    draw: Callable[..., DataFrame]
    dataset: str
    figures: Sequence[str] = ()
    labelled_by: str | None = None


CHARTS = {
    chart.draw.__name__: chart
    for chart in (
        Chart(charts.week_revenue, "period_sales", ["revenue"]),
        Chart(charts.week_tickets, "period_sales", ["tickets"]),
        Chart(charts.week_avg_ticket, "period_sales", ["avg_ticket"]),
        Chart(charts.year_revenue_by_month, "period_sales", ["revenue"], "month"),
        Chart(charts.year_tickets_by_month, "period_sales", ["tickets"], "month"),
        Chart(charts.segment_customer_count, "customer_profiles", ["customers"]),
        Chart(charts.segment_revenue, "segment_performance", ["revenue"]),
        Chart(
            charts.spend_by_business_type,
            "customer_profiles",
            ["total_spent"],
            "business_type",
        ),
        Chart(charts.shift_avg_staff, "shift_load", ["avg_staff"]),
        Chart(
            charts.shift_productivity,
            "shift_load",
            ["avg_tickets", "avg_staff", "tickets_per_staff"],
        ),
        Chart(cards.customer_count, "customer_profiles"),
        Chart(charts.traffic_by_hour, "hourly_traffic"),
        Chart(charts.payment_by_weekday, "enrich_tickets"),
        Chart(charts.payment_transactions, "payment_mix"),
        Chart(charts.payment_fees, "payment_mix"),
        Chart(charts.category_revenue, "product_performance"),
        Chart(charts.product_profitability, "product_performance"),
        Chart(charts.popular_products, "product_performance"),
        Chart(charts.flavor_list_margin, "product_catalog"),
        Chart(charts.category_list_margin, "product_catalog"),
        Chart(charts.wholesale_best_sellers, "wholesale_report"),
        Chart(charts.wholesale_avg_quantity, "wholesale_report"),
        Chart(charts.wholesale_margins, "wholesale_report"),
        Chart(charts.basket_overview, "basket_report"),
        Chart(charts.basket_histogram, "basket_report"),
        Chart(charts.segment_basket, "basket_report"),
        Chart(charts.forecast_overview, "forecast_sales"),
        Chart(charts.forecast_peak_tickets, "forecast_sales"),
        Chart(charts.next_month_revenue, "forecast_sales"),
        Chart(charts.production_table, "production_plan"),
        Chart(charts.production_today, "production_plan"),
        Chart(charts.production_by_flavor, "production_plan"),
    )
}


def serve_chart(
    warehouse: Warehouse, name: str, filter_value: str | None = None
) -> DataFrame:
    """Return a chart's rows in display order, reading only its source dataset.

    ``filter_value`` is the week, year, segment or shift for a filterable chart. An unknown value
    returns no rows, and ``None`` returns the rows for all values.
    """
    chart = CHARTS[name]
    if filter_value is not None and not chart.figures:
        raise ValueError(f"{name} takes no filter")
    if warehouse.behind([chart.dataset]):
        log.warning("%s is behind the latest delivery", chart.dataset)
    df = warehouse.read(chart.dataset)
    return chart.draw(df, filter_value) if chart.figures else chart.draw(df)


def get_filtered_chart_metrics(warehouse: Warehouse) -> DataFrame:
    """Return all metrics of the filterable charts, by ``chart``, ``choice`` and ``label``."""

    def unpivot_metrics(name: str, chart: Chart) -> DataFrame:
        label_expr = chart.labelled_by or ("figure" if len(chart.figures) > 1 else "''")
        map_entries = ", ".join(
            f"'{metric}', double({metric})" for metric in chart.figures
        )
        return (
            serve_chart(warehouse, name)
            .selectExpr("*", f"explode(map({map_entries})) AS (figure, value)")
            .selectExpr("choice", f"string({label_expr}) AS label", "value")
        )

    metrics_by_chart = {
        name: unpivot_metrics(name, chart)
        for name, chart in CHARTS.items()
        if chart.figures
    }
    return union_with_tag(metrics_by_chart, "chart")


def build_dashboard_cards(
    warehouse: Warehouse, filters: Filters
) -> dict[str, DataFrame]:
    """Build a DataFrame for each card. Each filter applies only to the cards for its dimension."""
    datasets = warehouse.read_all()
    period_sales = datasets["period_sales"]
    profiles = datasets["customer_profiles"]
    year_sales = period_sales.filter(col("year") == int(filters.year))
    segment_profiles = profiles.filter(col("segment") == filters.segment)
    shift_load = datasets["shift_load"].filter(col("shift") == filters.shift)
    return {
        "card_week_indicators": cards.week_indicators(
            period_sales, profiles, filters.week
        ),
        "card_year_by_month": cards.year_by_month(year_sales),
        "card_segment_totals": cards.segment_totals(
            segment_profiles, datasets["segment_performance"]
        ),
        "card_spend_by_business_type": cards.spend_by_business_type(segment_profiles),
        "card_shift_productivity": cards.shift_productivity(shift_load),
        "card_traffic_by_hour": cards.traffic_by_hour(datasets["hourly_traffic"]),
        "card_payment_by_weekday": cards.payment_by_weekday(datasets["enrich_tickets"]),
        "card_payment_rankings": cards.payment_rankings(datasets["payment_mix"]),
        "card_category_revenue": cards.category_revenue(
            datasets["product_performance"]
        ),
        "card_product_rankings": cards.product_rankings(
            datasets["product_performance"]
        ),
        "card_wholesale_rankings": cards.wholesale_rankings(
            datasets["wholesale_report"]
        ),
        "card_flavor_list_margin": cards.flavor_list_margin(
            datasets["product_catalog"]
        ),
        "card_category_list_margin": cards.category_list_margin(
            datasets["product_catalog"]
        ),
        "card_basket_report": datasets["basket_report"],
        "card_forecast_overview": cards.forecast_overview(datasets["forecast_sales"]),
        "card_production_by_flavor": cards.production_by_flavor(
            datasets["production_plan"]
        ),
        "production_plan": cards.production_plan(datasets["production_plan"]),
    }


def refresh_dashboard(warehouse: Warehouse, target: str, filters: Filters) -> DataFrame:
    """Write each card to ``target/<card>`` and return the row count per card.

    If any dataset is incomplete, all previously published cards are left unchanged.
    """
    spark = warehouse.spark
    card_dfs = build_dashboard_cards(warehouse, filters)
    if len({warehouse.inputs_of(name) for name in DATASETS} - {None}) > 1:
        log.warning(
            "the datasets stem from different refreshes, so cards may not agree"
        )
    if stale_datasets := warehouse.behind():
        log.warning(
            "behind the latest delivery until they are made again: %s",
            ", ".join(stale_datasets),
        )

    def write_card(card: str) -> tuple[str, int]:
        card_dataset = Dataset(spark, f"{target}/{card}")
        card_dataset.replace(card_dfs[card])
        return card, card_dataset.read().count()

    row_counts = run_concurrently(spark, write_card, card_dfs)
    return create_local_dataframe(spark, row_counts, "card string, row_count bigint")
