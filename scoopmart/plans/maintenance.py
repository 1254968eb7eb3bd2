"""Incremental updates that keep the stored datasets consistent with a full refresh.

``init_ledgers`` copies the source tables into a refreshed warehouse as ledgers and builds their
running aggregates. After a batch modifies the ledgers, ``follow`` propagates the affected tickets:

- Running aggregates subtract the old values and add the new ones; the small KPIs derive from them.
- Affected silver sales and customer profiles are upserted.
- Affected months and weeks are recomputed, because distinct customer counts are not additive.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, to_date, xxhash64
from pyspark.sql.types import StructType

from scoopmart import schemas
from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.frames import create_local_dataframe, union_all, union_with_tag
from scoopmart.operators import enrich, sales, tallies
from scoopmart.operators.joins import filter_by_ids
from scoopmart.plans.warehouse import DATASETS, Warehouse, list_datasets
from scoopmart.schemas import Table
from scoopmart.session import run_concurrently, run_steps_concurrently
from scoopmart.sources.datasets import IncompleteDatasetError
from scoopmart.sources.keyed_table import MAX_BLOCKS
from scoopmart.workspace import cached, checkpoint

log = logging.getLogger(__name__)

_ALL_TABLES = {table.name for table in schemas.SOURCE_TABLES}
# Datasets that can be updated incrementally from a subset of the six ledgers.
_REQUIRED_TABLES = {
    "period_sales": {"tickets"},
    "customer_profiles": {"tickets", "customers"},
}


@dataclass(frozen=True)
class ChangeSet:
    """The old and new versions of every ticket affected by a batch."""

    versions: DataFrame

    def periods(self) -> DataFrame:
        """Return the ``kind`` and ``period`` of the affected months and weeks."""
        return sales.period_sales(self.versions).select("kind", "period")

    def in_touched_periods(self) -> Column:
        """Return a predicate matching tickets whose ``day`` falls in an affected period."""
        # Safe to collect: the number of distinct days is bounded by the calendar.
        days = self.versions.agg(collect_set(to_date("ts"))).first()[0]
        return _build_day_filter(_expand_to_period_days(days))

    def customers(self) -> DataFrame:
        """Return the distinct ``customer_id`` values of the affected customers."""
        return self.versions.select("customer_id").dropna().distinct()


def init_ledgers(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    rules: ShopRules = DEFAULT_RULES,
) -> None:
    """Initialize the ledgers from the source tables and rules of the last refresh.

    With all six tables, every silver and gold dataset is updated incrementally. Period sales need
    only tickets; profiles need tickets and customers. The next refresh invalidates the ledgers.
    """
    if any(
        warehouse.origin_of(name)["deliveries"]
        for name in list_datasets("silver", "gold")
    ):
        if not warehouse.ledger.is_stored():
            raise IncompleteDatasetError(
                "the last refresh must be finished before the books are opened"
            )
        log.info("the books are open and hold deliveries; they stay as they are")
        return
    tickets_df = tables["tickets"]
    customers_df, lines_df = (
        (
            tables[table.name]
            if table.name in tables
            else _create_empty_df(warehouse, table)
        )
        for table in (schemas.CUSTOMERS, schemas.TICKET_LINES)
    )
    # Scale the block size with the ledger so the id range can double before reaching MAX_BLOCKS.
    ids_per_block = max(warehouse.ids_per_block, 2 * tickets_df.count() // MAX_BLOCKS)
    with replace(warehouse, ids_per_block=ids_per_block).changing() as staged:
        steps = [
            partial(
                staged.book(table).replace, to_ledger_rows(table, tables[table.name])
            )
            for table in schemas.SOURCE_TABLES
            if table.name in tables
        ]
        facts_df = tallies.build_sale_facts(tickets_df, lines_df, rules)
        if tables.keys() >= _ALL_TABLES:
            facts_df = checkpoint(facts_df)
            product_aggregates_df = tallies.product_tallies(lines_df, rules)
            steps.append(
                partial(staged.sales_tallies.replace, tallies.sales_tallies(facts_df))
            )
            steps.append(partial(staged.product_tallies.replace, product_aggregates_df))
        if "customers" in tables:
            accounts_df = tallies.accounts(facts_df, customers_df).drop("lost_an_end")
            steps.append(partial(staged.accounts.replace, accounts_df))
        run_steps_concurrently(warehouse.spark, *steps)
        staged.ledger.annotate(tables=sorted(tables), rules=repr(rules), deliveries=[])


def to_ledger_rows(table: Table, df: DataFrame) -> DataFrame:
    """Convert source rows to the ledger schema; see ``Warehouse.ledger``."""
    if table != schemas.TICKETS:
        return df.select(*table.columns)
    return df.selectExpr(
        *table.columns,
        # Parquet scans can skip row groups on a date, but not on a TIMESTAMP_NTZ.
        "to_date(ts) AS day",
        "'unchanged' AS change",
        f"if(false, struct({', '.join(table.columns[1:])}), NULL) AS booked",
        "CAST(NULL AS TIMESTAMP_NTZ) AS sent_at",
        "CAST(NULL AS BIGINT) AS message_id",
    )


def deliveries(warehouse: Warehouse, rules: ShopRules) -> list[str]:
    """Return the applied batch ids. The ledgers must have been initialized with the same rules."""
    warehouse.settle()
    manifest = warehouse.ledger.manifest()
    if manifest is None:
        raise IncompleteDatasetError(
            "the books must first be started from the last refresh's tables"
        )
    if manifest["rules"] != repr(rules):
        raise ValueError("the books were opened under other rules")
    return manifest["deliveries"]


def compute_batch_id(kind: str, df: DataFrame) -> str:
    """Return a content-based batch id that is independent of row order."""
    count, digest = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(38)))"
    ).first()
    return f"{kind}-{count}-{int(digest or 0) % 2**64:016x}"


def follow(
    before: Warehouse,
    after: Warehouse,
    batch_id: str,
    touched: DataFrame,
    rules: ShopRules,
    new_customers_df: DataFrame | None = None,
) -> ChangeSet:
    """Propagate ledger changes to the derived datasets within a warehouse transaction.

    ``touched`` must be materialized and hold the ``ticket_id`` of each ticket whose values, lines
    or customer attributes differ between the ``before`` and ``after`` ledgers. Stored datasets
    that cannot be updated incrementally, such as the forecast, are marked as stale.
    """
    update = _IncrementalUpdate(
        before, after, rules, set(after.ledger.manifest()["tables"])
    )
    customers_df = (
        _create_empty_df(after, schemas.CUSTOMERS)
        if new_customers_df is None
        else new_customers_df
    )
    if touched.isEmpty() and customers_df.isEmpty():
        update.record(batch_id, changed=False)
        return ChangeSet(_create_empty_df(after, schemas.TICKETS))
    change_set = update.carry(touched, customers_df)
    update.record(batch_id, changed=True)
    return change_set


def compute_row_digests(
    warehouse: Warehouse, ledger_tables: Sequence[Table] = ()
) -> DataFrame:
    """Return two 64-bit digests and the ``dataset`` per row of silver, gold and the given ledgers."""
    dfs = {name: warehouse.read(name) for name in list_datasets("silver", "gold")}
    dfs |= {
        table.name: warehouse.book(table).read().select(*table.columns)
        for table in ledger_tables
    }
    digests = {
        name: df.select(*_build_digest_columns(df.schema)) for name, df in dfs.items()
    }
    # Put a high-cardinality column first: joins sort by their first key, and ties slow the sort.
    return union_with_tag(digests, "dataset").select(
        "digest", "second_digest", "dataset"
    )


def audit_changes(
    warehouse: Warehouse,
    previous_digests_df: DataFrame,
    ledger_tables: Sequence[Table] = (),
) -> DataFrame:
    """Audit the datasets covered by ``compute_row_digests`` and count their new or changed rows."""
    ledger_counts = [
        warehouse.book(table)
        .read()
        .selectExpr(
            f"'{table.name}' AS dataset", "'bronze' AS layer", "count(*) AS row_count"
        )
        for table in ledger_tables
    ]
    audit_df = union_all(
        [warehouse.audit(list_datasets("silver", "gold")), *ledger_counts]
    )
    changed_df = compute_row_digests(warehouse, ledger_tables).join(
        previous_digests_df, previous_digests_df.columns, "left_anti"
    )
    change_counts_df = changed_df.groupBy("dataset").agg(
        F.count("*").alias("changed_rows")
    )
    return audit_df.join(change_counts_df, "dataset", "left").fillna(
        {"changed_rows": 0}
    )


@dataclass(frozen=True)
class _IncrementalUpdate:
    before: Warehouse
    after: Warehouse
    rules: ShopRules
    books: set[str]

    def keeps(self, name: str) -> bool:
        """Return whether a dataset is stored and can be updated from the available ledgers."""
        if (
            DATASETS[name].layer == "forecast"
            or not self.before.dataset(name).is_stored()
        ):
            return False
        return self.books >= _REQUIRED_TABLES.get(name, _ALL_TABLES)

    def carry(self, touched: DataFrame, new_customers_df: DataFrame) -> ChangeSet:
        spark = self.after.spark
        old_dfs, new_dfs = run_concurrently(
            spark, partial(self._excerpt, touched=touched), [self.before, self.after]
        )
        signed_facts = tallies.build_sale_facts(
            *old_dfs, self.rules, -1
        ), tallies.build_sale_facts(*new_dfs, self.rules)
        facts_df = checkpoint(union_all(signed_facts).hint("rebalance"))
        change_set = ChangeSet(
            facts_df.filter("booked").select(*schemas.TICKETS.columns)
        )

        def update_aggregates_and_kpis() -> None:
            steps = [partial(self._accounts, facts_df, new_customers_df)]
            if self.books >= _ALL_TABLES:
                steps += [
                    partial(self._sales, facts_df),
                    partial(self._products, old_dfs[1], new_dfs[1]),
                ]
            run_steps_concurrently(spark, *steps)
            self._kpis()

        steps = [update_aggregates_and_kpis] if "customers" in self.books else []
        if self.keeps("enrich_tickets"):
            steps.append(partial(self._silver, facts_df.filter("booked")))
        if self.keeps("period_sales"):
            steps.append(partial(self._periods, change_set))
        run_steps_concurrently(spark, *steps)
        return change_set

    def record(self, batch_id: str, changed: bool) -> None:
        applied_batch_ids = list(
            dict.fromkeys([*self.before.ledger.manifest()["deliveries"], batch_id])
        )
        self.after.ledger.annotate(deliveries=applied_batch_ids)
        for name in DATASETS:
            dataset = self.after.dataset(name)
            if self.keeps(name):
                dataset.annotate(deliveries=applied_batch_ids)
            elif changed and dataset.is_stored():
                dataset.annotate(behind=True)

    def _excerpt(
        self, warehouse: Warehouse, touched: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        if "ticket_lines" not in self.books:
            return warehouse.ledger.rows_for(touched), _create_empty_df(
                warehouse, schemas.TICKET_LINES
            )
        return warehouse.ledger.rows_for(touched), warehouse.book(
            schemas.TICKET_LINES
        ).rows_for(touched)

    def _silver(self, facts_df: DataFrame) -> None:
        tickets_df = facts_df.filter("sign > 0").fillna({"line_count": 0})
        daily_context_df = self.after.book(schemas.DAILY_CONTEXT).read()
        with cached(
            self.after.book(schemas.CUSTOMERS).rows_for(tickets_df)
        ) as customers_df:
            log.info(
                "enriching the touched tickets of %d customers", customers_df.count()
            )
            enriched_df = enrich.add_context(
                tickets_df, customers_df, daily_context_df, self.rules
            )
            self.after.dataset("enrich_tickets").upsert(
                enriched_df.select(*enrich.SALES_COLUMNS), enrich.add_calendar(facts_df)
            )

    def _periods(self, change_set: ChangeSet) -> None:
        affected_periods_df = change_set.periods()
        join_keys = ["kind", "period"]
        tickets_df = self.after.ledger.read().filter(change_set.in_touched_periods())
        recomputed_df = sales.period_sales(tickets_df, self.rules).join(
            affected_periods_df, join_keys, "left_semi"
        )
        self.after.dataset("period_sales").upsert(recomputed_df, affected_periods_df)

    def _accounts(self, facts_df: DataFrame, new_customers_df: DataFrame) -> None:
        stored_df = self.before.accounts.rows_for(
            union_all([facts_df, new_customers_df])
        )
        accounts_df = checkpoint(
            tallies.accounts(facts_df, new_customers_df, stored_df)
        )
        ticket_history_df = filter_by_ids(
            self.after.ledger.read(), accounts_df.filter("lost_an_end"), "customer_id"
        )
        accounts_df = checkpoint(
            tallies.recompute_first_last_orders(accounts_df, ticket_history_df)
        )
        steps = [partial(self.after.accounts.upsert, accounts_df)]
        if self.keeps("customer_profiles"):
            profiles_table = self.after.dataset("customer_profiles")
            steps.append(
                partial(profiles_table.upsert, tallies.customer_profiles(accounts_df))
            )
        run_steps_concurrently(self.after.spark, *steps)

    def _sales(self, facts_df: DataFrame) -> None:
        stored_df = self.before.sales_tallies.read()
        delta_df = tallies.sales_tallies(facts_df)
        self.after.sales_tallies.replace(
            tallies.merge_deltas(stored_df, tallies.SALES_KEY, delta_df)
        )

    def _products(self, old_lines_df: DataFrame, new_lines_df: DataFrame) -> None:
        lines_table = schemas.TICKET_LINES
        if (
            self.before.book(lines_table).manifest()
            == self.after.book(lines_table).manifest()
        ):
            return
        stored_df = self.before.product_tallies.read()
        retractions_df = tallies.product_tallies(old_lines_df, self.rules, -1)
        additions_df = tallies.product_tallies(new_lines_df, self.rules)
        self.after.product_tallies.replace(
            tallies.merge_deltas(
                stored_df, tallies.PRODUCT_KEY, retractions_df, additions_df
            )
        )

    def _kpis(self) -> None:
        after = self.after
        names = [name for name in tallies.Kpis.NAMES if self.keeps(name)]
        if not names:
            return
        aggregate_dfs = (
            table.read()
            for table in (after.sales_tallies, after.product_tallies, after.accounts)
        )
        catalog_df = enrich.product_catalog(
            after.book(schemas.PRODUCTS).read(), self.rules
        )
        kpis = tallies.Kpis(
            *aggregate_dfs, catalog_df, after.book(schemas.SHIFTS).read(), self.rules
        )

        def store_kpi(name: str) -> None:
            kpi_df = getattr(kpis, name)().to(self.before.read(name).schema)
            after.store(name, kpi_df, **self.before.origin_of(name))

        run_concurrently(after.spark, store_kpi, names)


def _build_digest_columns(schema: StructType) -> list[Column]:
    hash_inputs = list(_flatten_hash_inputs(schema))
    return [
        xxhash64(*hash_inputs).alias("digest"),
        xxhash64(lit(1), *hash_inputs).alias("second_digest"),
    ]


def _flatten_hash_inputs(schema: StructType, prefix: str = "") -> Iterator[Column]:
    """Recursively yield each field preceded by its null flag, since hashing skips nulls."""
    for field in schema:
        path = f"{prefix}`{field.name}`"
        yield isnull(path)
        if isinstance(field.dataType, StructType):
            yield from _flatten_hash_inputs(field.dataType, f"{path}.")
        else:
            yield col(path)


def _create_empty_df(warehouse: Warehouse, table: Table) -> DataFrame:
    return create_local_dataframe(warehouse.spark, [], table.schema)


def _expand_to_period_days(days: Collection[date]) -> set[date]:
    """Return all days in the same month, or same calendar year and ISO week, as any given day."""
    months = {(day.year, day.month) for day in days}
    weeks = {(day.year, day.isocalendar().week) for day in days}
    candidate_days = (
        date.fromordinal(ordinal)
        for year in {day.year for day in days}
        for ordinal in range(
            date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1
        )
    )
    return {
        day
        for day in candidate_days
        if (day.year, day.month) in months
        or (day.year, day.isocalendar().week) in weeks
    }


def _build_day_filter(days: set[date]) -> Column:
    """Build a predicate for ``day`` in ``days``, using ranges so that scans can skip row groups."""
    date_ranges: list[list[date]] = []
    for day in sorted(days):
        if date_ranges and day - date_ranges[-1][1] == timedelta(days=1):
            date_ranges[-1][1] = day
        else:
            date_ranges.append([day, day])
    predicates = [
        f"(day >= DATE '{start}' AND day <= DATE '{end}')" for start, end in date_ranges
    ]
    return expr(" OR ".join(predicates) or "false")
