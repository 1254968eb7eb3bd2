"""Incrementally maintained aggregates (sums and counts) used to derive the KPIs.

An updated ticket is applied by retracting its old values with ``sign`` -1 and adding its new ones.
The cost of an update therefore scales with the size of the change, not with the data already
aggregated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    grouping,
    hour,
    lit,
    struct,
    to_date,
    when,
)

from scoopmart import schemas
from scoopmart.config import ShopRules
from scoopmart.functions.exact import ratio, sum_or_zero
from scoopmart.functions.frames import union_all, union_with_tag
from scoopmart.operators import (
    baskets,
    customers,
    enrich,
    products,
    sales,
    staffing,
    wholesale,
)

# SQL expressions for a sale's contribution to the ticket, basket and wholesale order measures.
_AMOUNT_MEASURES = {
    "revenue": "total",
    "basket_revenue": "if(line_count > 0, total, NULL)",
    "order_revenue": "if(is_wholesale, total, NULL)",
}
_COUNT_MEASURES = {
    "tickets": "booked",
    "priced": "total IS NOT NULL",
    "baskets": "line_count > 0",
    "lines": "line_count",
    "units": "units",
    "priced_baskets": "line_count > 0 AND total IS NOT NULL",
    "orders": "booked AND is_wholesale",
    "priced_orders": "is_wholesale AND total IS NOT NULL",
}
_MEASURE_TYPES = {
    **dict.fromkeys(_AMOUNT_MEASURES, "DECIMAL(28,2)"),
    **dict.fromkeys(_COUNT_MEASURES, "BIGINT"),
}

_GRAINS = {
    "hour": ["day", "hour"],
    "payment_method": ["payment_method"],
    "total": ["total"],
    "line_count": ["line_count"],
}
_GRAIN_COLUMNS = [name for columns in _GRAINS.values() for name in columns]
SALES_KEY = ("grain", *_GRAIN_COLUMNS)
PRODUCT_KEY = ("scope", "product_id")


def build_sale_facts(
    tickets: DataFrame, lines: DataFrame, rules: ShopRules, sign: int = 1
) -> DataFrame:
    """Build signed facts per ticket id in either table; ``booked`` flags ids in ``tickets``."""
    line_stats = lines.groupBy("ticket_id").agg(
        count("*").alias("line_count"),
        sum_or_zero("quantity").alias("units"),
        bool_or(col("channel") == rules.wholesale_channel).alias("is_wholesale"),
    )
    booked_tickets = tickets.selectExpr(*schemas.TICKETS.columns, "true AS booked")
    measures = (
        f"{sign} * coalesce(CAST({expr} AS {_MEASURE_TYPES[name]}), 0) AS {name}"
        for name, expr in (_AMOUNT_MEASURES | _COUNT_MEASURES).items()
    )
    return booked_tickets.join(line_stats, "ticket_id", "full").selectExpr(
        *booked_tickets.columns, "line_count", f"{sign} AS sign", *measures
    )


def sales_tallies(facts: DataFrame) -> DataFrame:
    """Sum the measures at each grain: day and hour, payment method, ticket total, line count."""
    grain = coalesce(*(when(grouping(name) == 0, name) for name in _GRAINS))
    facts_with_time = facts.withColumns({"day": to_date("ts"), "hour": hour("ts")})
    grouped = facts_with_time.groupingSets(list(_GRAINS.values()), *_GRAIN_COLUMNS)
    return grouped.agg(grain.alias("grain"), *_sum_measures(_MEASURE_TYPES.items()))


def product_tallies(lines: DataFrame, rules: ShopRules, sign: int = 1) -> DataFrame:
    """Return signed product subtotals for each ``scope``: ``all`` lines and ``wholesale`` lines."""
    lines_by_scope = {
        "all": lines,
        "wholesale": wholesale.filter_wholesale_lines(lines, rules),
    }
    subtotals = union_with_tag(
        {scope: products.product_subtotals(df) for scope, df in lines_by_scope.items()},
        "scope",
    )
    measures = (
        f"{sign} * {name} AS {name}"
        for name in subtotals.columns
        if name not in PRODUCT_KEY
    )
    return subtotals.selectExpr(*PRODUCT_KEY, *measures).to(
        subtotals.schema.toNullable()
    )


def merge_deltas(
    existing: DataFrame, key_columns: Sequence[str], *deltas: DataFrame
) -> DataFrame:
    """Merge signed deltas into existing aggregates by summing the measures per key."""
    measures = [
        (name, dtype) for name, dtype in existing.dtypes if name not in key_columns
    ]
    return (
        union_all([existing, *deltas])
        .groupBy(*key_columns)
        .agg(*_sum_measures(measures))
    )


def accounts(
    facts: DataFrame, new_customers: DataFrame, *existing: DataFrame
) -> DataFrame:
    """Return measures, first and last order times and any ``customer`` attributes per customer id.

    Facts and new customers are merged into the ``existing`` accounts. If the first or last order
    is retracted and no incoming order supersedes it, ``lost_an_end`` flags that both timestamps
    must be recomputed.
    """
    attributes = struct(*schemas.CUSTOMERS.columns[1:]).alias("customer")
    null_ts = lit(None).cast("timestamp_ntz")
    facts = facts.withColumns({"first_order_ts": null_ts, "last_order_ts": null_ts})
    inserted_ts = "if(sign > 0, ts, NULL)"
    retracted_ts = "if(sign < 0, ts, NULL)"
    needs_recompute = " OR ".join(
        f"({agg}({retracted_ts}) = {agg}({column}) AND ({agg}({inserted_ts}) {op} {agg}({column})) IS NOT TRUE)"
        for agg, column, op in (
            ("min", "first_order_ts", "<="),
            ("max", "last_order_ts", ">="),
        )
    )
    return (
        union_all([facts, new_customers.select("customer_id", attributes), *existing])
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            first("customer", ignorenulls=True).alias("customer"),
            *_sum_measures(_MEASURE_TYPES.items()),
            F.expr(f"least(min(first_order_ts), min({inserted_ts})) AS first_order_ts"),
            F.expr(
                f"greatest(max(last_order_ts), max({inserted_ts})) AS last_order_ts"
            ),
            F.expr(f"({needs_recompute}) IS TRUE AS lost_an_end"),
        )
    )


def recompute_first_last_orders(
    account_aggregates: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Recompute first and last order times of ``lost_an_end`` accounts from all their tickets."""
    order_bounds = tickets.groupBy("customer_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    return (
        account_aggregates.join(order_bounds, "customer_id", "left")
        .withColumns(
            {
                "first_order_ts": F.expr("if(lost_an_end, first, first_order_ts)"),
                "last_order_ts": F.expr("if(lost_an_end, last, last_order_ts)"),
            }
        )
        .drop("first", "last", "lost_an_end")
    )


def customer_profiles(account_aggregates: DataFrame) -> DataFrame:
    """Build profiles for the registered customers in ``account_aggregates``."""
    return enrich.build_profiles_from_measures(
        _select_registered_customers(account_aggregates)
        .withColumn("avg_ticket", ratio("revenue", "priced"))
        .withColumnsRenamed({"revenue": "total_spent", "tickets": "purchases"})
    )


class Kpis:
    """Builds the small gold datasets from aggregates alone, with a method named after each."""

    NAMES = (
        "hourly_traffic",
        "product_performance",
        "segment_performance",
        "payment_mix",
        "wholesale_report",
        "shift_load",
        "basket_report",
    )

    def __init__(
        self,
        sales_aggregates: DataFrame,
        product_aggregates: DataFrame,
        account_aggregates: DataFrame,
        catalog: DataFrame,
        shifts: DataFrame,
        rules: ShopRules,
    ) -> None:
        self._sales = sales_aggregates
        self._products = product_aggregates
        self._accounts = _select_registered_customers(account_aggregates)
        self._catalog = catalog
        self._shifts = shifts
        self._rules = rules

    def hourly_traffic(self) -> DataFrame:
        return sales.hourly_traffic_from_subtotals(self._clock_hours(), self._rules)

    def product_performance(self) -> DataFrame:
        return products.rank_by_revenue(
            self._products.filter("scope = 'all'"), self._catalog
        )

    def segment_performance(self) -> DataFrame:
        return customers.segment_performance_from_subtotals(self._accounts)

    def payment_mix(self) -> DataFrame:
        return sales.payment_mix_from_subtotals(
            self._tickets_by("payment_method"), self._rules
        )

    def wholesale_report(self) -> DataFrame:
        wholesale_accounts = self._accounts.filter("orders > 0").withColumns(
            {
                "total_spent": col("order_revenue"),
                "avg_ticket": ratio("order_revenue", "priced_orders"),
            }
        )
        return wholesale.wholesale_report(
            wholesale.rank_products_by_units(
                self._products.filter("scope = 'wholesale'"), self._catalog
            ),
            wholesale.rank_top_accounts(wholesale_accounts, self._rules),
        )

    def shift_load(self) -> DataFrame:
        return staffing.shift_load_from_subtotals(
            self._shifts, self._clock_hours(), self._rules
        )

    def basket_report(self) -> DataFrame:
        def to_basket_subtotals(aggregates: DataFrame) -> DataFrame:
            measures = {
                "amount": col("basket_revenue"),
                "priced": col("priced_baskets"),
            }
            return aggregates.filter("baskets > 0").withColumns(measures)

        grain_aggregates = self._by("total"), self._by("line_count"), self._accounts
        return baskets.basket_report_from_subtotals(
            *map(to_basket_subtotals, grain_aggregates)
        )

    def _by(self, grain: str) -> DataFrame:
        return self._sales.filter(col("grain") == grain)

    def _clock_hours(self) -> DataFrame:
        return self._tickets_by("hour").filter("day IS NOT NULL")

    def _tickets_by(self, grain: str) -> DataFrame:
        return self._by(grain).filter("tickets > 0")


def _sum_measures(measures: Iterable[tuple[str, str]]) -> list[Column]:
    return [F.sum(name).cast(dtype).alias(name) for name, dtype in measures]


def _select_registered_customers(account_aggregates: DataFrame) -> DataFrame:
    return account_aggregates.filter("customer IS NOT NULL").select("*", "customer.*")
