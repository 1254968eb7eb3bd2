"""Tests that batched, replayed or interrupted incremental loads match a full refresh."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date

import pytest

from scoopmart import schemas
from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import enrich, sales
from scoopmart.plans import maintenance, refresh
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.plans.warehouse import Warehouse, list_datasets
from scoopmart.queries.jobs import MERGE_TICKET_FEED_SQL
from scoopmart.session import run_concurrently
from scoopmart.sources.tables import ShopTables
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    values,
    write_input_tables,
)

ANALYTICS_DATASETS = list_datasets("silver", "gold")


@pytest.fixture(scope="module")
def shop(spark, odd_shop) -> ShopTables:
    return ShopTables(spark, odd_shop)


@pytest.fixture(scope="module")
def refreshed(spark, shop, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("refreshed")), ids_per_block=500
    )
    warehouse.store("period_sales", DatasetBuilder(shop).period_sales())
    warehouse.store("customer_profiles", DatasetBuilder(shop).customer_profiles())
    maintenance.init_ledgers(
        warehouse, {"tickets": shop.tickets, "customers": shop.customers}
    )
    return warehouse


@pytest.fixture
def warehouse(refreshed, tmp_path) -> Warehouse:
    return replace(
        refreshed, folder=str(shutil.copytree(refreshed.folder, tmp_path / "copy"))
    )


@pytest.fixture(scope="module")
def fully_refreshed(spark, shop, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("whole")), ids_per_block=500
    )
    refresh.refresh_and_forecast(shop, warehouse)
    maintenance.init_ledgers(warehouse, shop.source_tables())
    return warehouse


@pytest.fixture
def whole(fully_refreshed, tmp_path) -> Warehouse:
    copy_path = shutil.copytree(fully_refreshed.folder, tmp_path / "copy")
    return replace(fully_refreshed, folder=str(copy_path))


def assert_fully_applied(warehouse: Warehouse, shop: ShopTables) -> None:
    tickets = warehouse.ledger.read().select(*schemas.TICKETS.columns, "change")
    assert_matches_sql(
        cast_decimals_to_double(tickets), MERGE_TICKET_FEED_SQL, shop.folder
    )
    assert values(warehouse.read("period_sales")) == values(sales.period_sales(tickets))
    assert values(warehouse.read("customer_profiles")) == values(
        enrich.customer_profiles(shop.customers, tickets)
    )
    assert values(warehouse.unaddressed_messages.read(), "message_id") == [(7,)]


def assert_matches_full_refresh(warehouse: Warehouse, folder) -> None:
    spark = warehouse.spark
    rows_by_table = {
        t.name: values(warehouse.book(t).read(), *t.columns)
        for t in schemas.SOURCE_TABLES
    }
    builder = DatasetBuilder(
        ShopTables(spark, write_input_tables(folder, rows_by_table))
    )

    def assert_dataset_matches(name: str) -> None:
        assert values(warehouse.read(name)) == values(getattr(builder, name)()), name

    run_concurrently(spark, assert_dataset_matches, ANALYTICS_DATASETS)


def test_rereads_only_days_in_affected_periods(spark, refreshed, capsys):
    change_set = maintenance.ChangeSet(
        create_dataframe(spark, schemas.TICKETS, [(2, "2024-12-30 23:59:59")])
    )
    affected_tickets = refreshed.ledger.read().filter(change_set.in_touched_periods())
    affected_tickets.explain("formatted")
    assert "GreaterThanOrEqual(day,2024-12-01)" in capsys.readouterr().out
    assert values(affected_tickets, "day") == [
        (date(2024, 1, 1),),
        (date(2024, 12, 30),),
    ]
