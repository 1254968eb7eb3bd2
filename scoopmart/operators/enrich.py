"""Silver layer: join and enrich source tables without dropping or duplicating rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hour,
    min_by,
    month,
    struct,
    to_date,
    weekday,
    weekofyear,
    year,
)

from scoopmart import schemas
from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.calendar import month_name, weekday_name
from scoopmart.functions.exact import mean, ratio
from scoopmart.functions.shop import flavor
from scoopmart.operators.joins import join_lookup

_CUSTOMER_ATTRIBUTES = (
    "name",
    "segment",
    "business_type",
    "declared_avg_ticket",
    "favorite_flavor",
    "purchase_frequency",
    "location",
)

SALES_COLUMNS = (
    "ticket_id",
    "ts",
    "year",
    "month",
    "month_name",
    "week",
    "weekday",
    "weekday_name",
    "hour",
    "payment_method",
    "total",
    "line_count",
    "customer_id",
    *(f"customer_{name}" for name in _CUSTOMER_ATTRIBUTES),
    "temperature",
    "precipitation",
    "holiday",
)


def filter_dated_tickets(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a non-null timestamp and add its date as ``day``."""
    return tickets.filter("ts IS NOT NULL").withColumn("day", to_date("ts"))


def join_lines_to_dated_tickets(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to tickets that have a timestamp, adding ``day`` and ``customer_id``."""
    return lines.join(
        filter_dated_tickets(tickets).select("ticket_id", "day", "customer_id"),
        "ticket_id",
    )


def add_calendar(
    df: DataFrame, ts_column: str = "ts", rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Add day, year, month, ISO week, weekday (Monday = 0), hour, and month and weekday names."""
    return df.withColumns(
        {
            "day": to_date(ts_column),
            "year": year(ts_column),
            "month": month(ts_column),
            "month_name": month_name(f"month({ts_column})", rules),
            "week": weekofyear(ts_column),
            "weekday": weekday(ts_column),
            "weekday_name": weekday_name(f"weekday({ts_column})", rules),
            "hour": hour(ts_column),
        }
    )


def derive_flavor(df: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``flavor`` column derived from the product id."""
    return df.withColumn("flavor", flavor(rules))


def product_catalog(products: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Return every product with its flavor and its margin at list price.

    An existing ``flavor`` column is preserved.
    """
    with_flavor = (
        products if "flavor" in products.columns else derive_flavor(products, rules)
    )
    return with_flavor.select(
        "product_id",
        "flavor",
        "category",
        "unit_cost",
        "list_price",
        "ingredients",
        ratio("list_price - unit_cost", "list_price", 4).alias("margin_ratio"),
        expr("list_price - unit_cost AS unit_margin"),
    )


def add_context(
    tickets: DataFrame,
    customers: DataFrame,
    daily_context: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Enrich tickets with calendar columns, customer attributes and the day's weather and holiday.

    Unmatched customers have null attributes. Missing weather defaults to 0 and a missing holiday
    to an empty string. ``keys_from`` supplies the same tickets' join keys from a source that is
    cheaper to scan; see ``join_lookup``.
    """
    join_keys = (tickets if keys_from is None else keys_from).withColumn(
        "day", to_date("ts")
    )
    attributes = customers.selectExpr(
        "customer_id", *(f"{name} AS customer_{name}" for name in _CUSTOMER_ATTRIBUTES)
    )
    sales = join_lookup(tickets, attributes, "customer_id", keys_from=join_keys)
    sales = join_lookup(
        add_calendar(sales, rules=rules), daily_context, "day", keys_from=join_keys
    )
    return sales.withColumns(
        {
            "temperature": expr("coalesce(temperature, 0BD)"),
            "precipitation": expr("coalesce(precipitation, 0BD)"),
            "holiday": expr("coalesce(holiday, '')"),
        }
    )


def enrich_tickets(
    tickets: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    daily_context: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the silver sales table: every ticket with its context columns and line count.

    Lines are counted and joined first, so wide customer text columns are shuffled at most once.
    """
    line_counts = lines.groupBy("ticket_id").agg(count("*").alias("line_count"))
    with_line_counts = tickets.join(line_counts, "ticket_id", "left").fillna(
        {"line_count": 0}
    )
    sales = add_context(
        with_line_counts, customers, daily_context, rules, keys_from=tickets
    )
    return sales.select(*SALES_COLUMNS)


def customer_profiles(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return all customers, including non-buyers, with purchase metrics in a ``summary`` struct."""
    purchase_measures = tickets.groupBy("customer_id").agg(
        F.sum("total").alias("total_spent"),
        count("*").alias("purchases"),
        mean("total").alias("avg_ticket"),
        F.max("ts").alias("last_order_ts"),
        F.min("ts").alias("first_order_ts"),
    )
    return build_profiles_from_measures(
        customers.join(purchase_measures, "customer_id", "left")
    )


def build_profiles_from_measures(customer_measures: DataFrame) -> DataFrame:
    """Build ``customer_profiles`` from customers joined to their five purchase measures."""
    summary = struct(
        _zero_if_null("total_spent"),
        _zero_if_null("purchases"),
        _zero_if_null("avg_ticket"),
        "last_order_ts",
        "first_order_ts",
    )
    return customer_measures.select(
        *schemas.CUSTOMERS.columns, summary.alias("summary")
    )


def sales_line_detail(
    tickets: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    daily_context: DataFrame,
) -> DataFrame:
    """Denormalize lines by inner joining their ticket, customer, product and daily context.

    Products and daily context have unbounded text columns, so they are joined after the last
    shuffle.
    """
    line_key = schemas.TICKET_LINES.key
    sales = filter_dated_tickets(tickets)
    customer_lookup = customers.select(
        "customer_id", "name", "segment", "business_type", "location"
    )
    detail = lines.join(
        join_lookup(sales, customer_lookup, "customer_id", "inner"), "ticket_id"
    )
    detail = join_lookup(
        detail, daily_context, "day", "inner", row_key=line_key, keys_from=sales
    )
    detail = join_lookup(
        detail, products, "product_id", "inner", row_key=line_key, keys_from=lines
    )
    return detail.select(
        *line_key,
        "ts",
        "total",
        "payment_method",
        "name",
        "segment",
        "business_type",
        "location",
        "quantity",
        "unit_price",
        "channel",
        "category",
        "list_price",
        "ingredients",
        "temperature",
        "precipitation",
        "holiday",
    )


def tag_holidays(tickets: DataFrame, holiday_rules: DataFrame) -> DataFrame:
    """Add each ticket's ``day`` and public ``holiday`` label, or ``''`` if no rule matches.

    Exact-date rules take precedence over yearly rules. Ties are broken by the lowest ``rule_id``.
    """
    labeled_rules = holiday_rules.filter("holiday <> ''")
    first_label = min_by("holiday", "rule_id")
    exact_date_holidays = (
        labeled_rules.filter("exact_date IS NOT NULL")
        .groupBy(col("exact_date").alias("day"))
        .agg(first_label.alias("single_label"))
    )
    # Safe to broadcast: at most 12 * 31 rows, regardless of the number of rules.
    yearly_holidays = (
        labeled_rules.filter("exact_date IS NULL AND month_no BETWEEN 1 AND 12")
        .filter("day_no BETWEEN 1 AND 31")
        .groupBy("month_no", "day_no")
        .agg(first_label.alias("yearly_label"))
    )
    tagged = join_lookup(
        tickets.withColumn("day", to_date("ts")), exact_date_holidays, "day"
    ).join(
        broadcast(yearly_holidays),
        expr("month(day) = month_no AND dayofmonth(day) = day_no"),
        "left",
    )
    passthrough_columns = [
        name for name in tickets.columns if name not in ("day", "holiday")
    ]
    return tagged.selectExpr(
        *passthrough_columns,
        "day",
        "coalesce(single_label, yearly_label, '') AS holiday",
    )


def _zero_if_null(column: str) -> Column:
    return expr(f"coalesce({column}, 0) AS {column}")
