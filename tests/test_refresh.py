"""Tests for the refresh, forecasting and dashboard jobs, including failures and restarts."""

from __future__ import annotations

import gzip
import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from scoopmart import schemas
from scoopmart.config import DEFAULT_RULES
from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.plans import dashboard, exporting, forecasting, publishing, refresh
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.plans.warehouse import DATASETS, DuplicateKeyError, Warehouse
from scoopmart.queries import all_queries
from scoopmart.session import run_concurrently
from scoopmart.sources.datasets import Dataset, IncompleteDatasetError
from scoopmart.sources.tables import ShopTables
from scoopmart.spanish import DASHBOARD_NAMING
from tests import shops
from tests.stops import list_data_files, find_rewritten_folders
from tests.support import values, write_input_tables, write_table

QUERIES = all_queries()


@pytest.fixture(scope="module")
def shop(spark, odd_shop) -> ShopTables:
    return ShopTables(spark, odd_shop)


@pytest.fixture(scope="module")
def undisturbed(spark, shop, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    refresh.refresh_and_forecast(shop, warehouse)
    return warehouse


@pytest.fixture
def filled(undisturbed, tmp_path) -> Warehouse:
    """Return a copy of the fully populated warehouse that a test can modify."""
    return replace(
        undisturbed, folder=str(shutil.copytree(undisturbed.folder, tmp_path / "copy"))
    )


def collect_datasets(warehouse: Warehouse) -> list[list[tuple]]:
    return run_concurrently(
        warehouse.spark, lambda name: values(warehouse.read(name)), DATASETS
    )


def test_stored_datasets_match_datasets_computed_from_source(spark, shop, undisturbed):
    builder = DatasetBuilder(shop)
    expected = run_concurrently(
        spark, lambda name: values(getattr(builder, name)()), DATASETS
    )
    assert collect_datasets(undisturbed) == expected
    assert all(expected)


def test_refresh_resumes_after_write_failure(spark, shop, undisturbed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    failing_df = spark.range(3).withColumn(
        "revenue", expr("string(raise_error('on purpose'))")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(DatasetBuilder, "payment_mix", lambda _: failing_df)
        refresh.refresh_and_forecast(shop, warehouse)
    with pytest.raises(IncompleteDatasetError):
        warehouse.read("payment_mix")
    files_before = list_data_files(warehouse.folder)

    refresh.refresh_and_forecast(shop, warehouse)

    assert collect_datasets(warehouse) == collect_datasets(undisturbed)
    assert files_before < list_data_files(warehouse.folder)


def test_planned_restart_matches_uninterrupted_run(spark, odd_shop, undisturbed):
    audit_df = QUERIES["full_refresh_restart"](spark, odd_shop)
    assert values(audit_df) == values(undisturbed.audit(DATASETS).drop("control_sum"))


def test_rerun_does_not_rewrite_data_files(shop, filled):
    files_before = list_data_files(filled.folder)
    refresh.refresh_and_forecast(shop, filled)
    assert list_data_files(filled.folder) == files_before


def test_fingerprint_changes_with_sources_or_rules(spark, tmp_path):
    shop = ShopTables(spark, write_input_tables(tmp_path, shops.TINY_SHOP))
    original = refresh.fingerprint(shop, DEFAULT_RULES)
    assert refresh.fingerprint(shop, DEFAULT_RULES) == original
    assert (
        refresh.fingerprint(shop, replace(DEFAULT_RULES, forecast_months=6)) != original
    )
    write_input_tables(tmp_path, {**shops.TINY_SHOP, "shifts": []})
    assert refresh.fingerprint(shop, DEFAULT_RULES) != original


def test_invalid_sources_are_rejected_before_any_overwrite(spark, filled, tmp_path):
    shop = ShopTables(spark, write_input_tables(tmp_path / "shop", shops.TINY_SHOP))
    files_before = list_data_files(filled.folder)
    write_table(Path(shop.path(schemas.SHIFTS)), schemas.DAILY_CONTEXT, [])
    with pytest.raises(ValueError, match="lacks the columns .'shift', 'staff'"):
        refresh.refresh_analytics(shop, filled)
    assert list_data_files(filled.folder) == files_before

    incomplete_shop = ShopTables(spark, str(tmp_path / "half-loaded"))
    Path(incomplete_shop.path(schemas.TICKETS), "_temporary").mkdir(parents=True)
    with pytest.raises(IncompleteDatasetError):
        incomplete_shop.require(schemas.TICKETS)


def test_empty_sources_clear_kpis_but_preserve_forecast(
    spark, empty_shop, filled, caplog
):
    caplog.set_level("INFO", "scoopmart")
    plan_before = values(filled.read("production_plan"))

    audit_df = refresh.refresh_analytics(ShopTables(spark, empty_shop), filled)

    # The basket summary always has one row, even if its values are all null.
    non_empty = values(audit_df.filter("row_count > 0"), "dataset", "row_count")
    assert (audit_df.count(), non_empty) == (12, [("basket_report", 1), ("total", 1)])
    assert forecasting.forecast_and_plan(filled).collect() == []
    assert values(filled.read("production_plan")) == plan_before
    assert "read tickets: 0 rows" in caplog.text
    assert "0 months of history, where 18 are needed" in caplog.text


def test_only_forecast_is_overwritten_without_product_sales(
    filled, undisturbed, caplog
):
    caplog.set_level("INFO", "scoopmart")
    filled.store(
        "product_performance", undisturbed.read("product_performance").limit(0)
    )
    files_before = list_data_files(filled.folder)

    assert forecasting.forecast_and_plan(filled).collect() == []

    assert find_rewritten_folders(files_before, filled.folder) == {"forecast_sales"}
    assert "from 2021-01 to 2024-12" in caplog.text
    assert "for revenue and" in caplog.text
    assert "no products were sold" in caplog.text


def test_write_with_duplicate_keys_preserves_existing_dataset(filled, undisturbed):
    payment_mix_df = undisturbed.read("payment_mix")
    with pytest.raises(DuplicateKeyError, match="payment_mix"):
        filled.store("payment_mix", payment_mix_df.union(payment_mix_df))
    assert values(filled.read("payment_mix")) == values(payment_mix_df)


def test_failed_refresh_leaves_datasets_unchanged(spark, filled, undisturbed, tmp_path):
    tables = {**shops.TINY_SHOP, "tickets": shops.TINY_SHOP["tickets"] * 2}
    with pytest.raises(DuplicateKeyError, match="enrich_tickets"):
        refresh.refresh_analytics(
            ShopTables(spark, write_input_tables(tmp_path / "in", tables)), filled
        )
    assert collect_datasets(filled) == collect_datasets(undisturbed)


def test_interrupted_commit_is_read_and_recovered_atomically(filled, monkeypatch):
    names = ["payment_mix", "shift_load"]
    with monkeypatch.context() as patch, filled.changing() as transaction:
        for name in names:
            transaction.store(name, filled.read(name).limit(1))
        patch.setattr(Warehouse, "settle", lambda _: None)
    assert [filled.read_all()[name].count() for name in names] == [1, 1]
    filled.settle()
    assert [filled.read(name).count() for name in names] == [1, 1]


def test_dashboard_writes_expected_rows_for_each_card(
    spark, odd_shop, undisturbed, tmp_path
):
    filters = dashboard.Filters(year="2022", segment="VIP", shift="night")
    predicates = {
        "card_year_by_month": "year = '2022'",
        "card_segment_totals": "segment = 'VIP'",
        "card_spend_by_business_type": "segment = 'VIP'",
        "card_shift_productivity": "shift = 'night'",
    }
    row_counts = dict(
        values(dashboard.refresh_dashboard(undisturbed, str(tmp_path), filters))
    )

    def assert_card_matches_query(card: str) -> None:
        expected = values(
            QUERIES[card](spark, odd_shop).filter(predicates.get(card, "true"))
        )
        assert (
            values(cast_decimals_to_double(Dataset(spark, f"{tmp_path}/{card}").read()))
            == expected
        )
        assert row_counts[card] == len(expected) > 0

    assert len(row_counts) == 17
    run_concurrently(spark, assert_card_matches_query, row_counts)


def test_dashboard_writes_no_cards_if_a_dataset_is_incomplete(filled, tmp_path):
    filled.dataset("shift_load").withdraw()
    with pytest.raises(IncompleteDatasetError):
        dashboard.refresh_dashboard(filled, f"{tmp_path}/cards", dashboard.Filters())
    assert not (tmp_path / "cards").exists()


def test_dashboard_warns_on_datasets_from_different_refreshes(
    filled, undisturbed, tmp_path, caplog
):
    filled.store("payment_mix", undisturbed.read("payment_mix"), inputs="other sources")
    report_df = dashboard.refresh_dashboard(
        filled, f"{tmp_path}/cards", dashboard.Filters("1999")
    )
    assert "different refreshes" in caplog.text
    assert values(report_df.filter("row_count = 0"), "card") == [
        ("card_year_by_month",)
    ]


def test_forecast_cards_are_empty_without_a_forecast(spark, tiny_shop):
    row_counts = dict(values(QUERIES["dashboard_refresh"](spark, tiny_shop)))
    assert {card for card, count in row_counts.items() if count == 0} == {
        "card_forecast_overview",
        "card_production_by_flavor",
        "production_plan",
    }


def test_datasets_are_published_through_configured_connector(
    spark, undisturbed, tmp_path
):
    exporting.publish_datasets(undisturbed, "orc", {"path": f"{tmp_path}/{{dataset}}"})
    published_df = spark.read.orc(f"{tmp_path}/production_plan")
    assert values(published_df) == values(undisturbed.read("production_plan"))
    assert {folder.name for folder in tmp_path.iterdir()} == set(DATASETS)
    with pytest.raises(ValueError, match="overwrite each other"):
        exporting.publish_datasets(undisturbed, "orc", {"path": str(tmp_path)})


def test_published_collections_use_dashboard_naming(undisturbed, tmp_path):
    report_df = publishing.publish_collections(
        undisturbed, str(tmp_path), DASHBOARD_NAMING
    )
    report = {(collection, tag): stats for collection, tag, *stats in values(report_df)}
    audit = {name: stats for name, _, *stats in values(undisturbed.audit(DATASETS))}

    def read_documents(collection: str) -> list[dict]:
        parts = (
            file.read_text("utf-8") for file in tmp_path.glob(f"{collection}/part-*")
        )
        return [json.loads(line) for part in parts for line in part.splitlines()]

    assert report_df.columns == [
        "collection",
        "tipo",
        "documents",
        "amount_field",
        "amount",
    ]
    assert sum(count for count, *_ in report.values()) == sum(
        count for count, _ in audit.values()
    )
    for collection, tag, dataset, field in (
        ("ventas_completas", "", "enrich_tickets", "total"),
        ("clientes_perfil", "", "customer_profiles", "resumen.total_gastado"),
        ("kpi_metodos_pago", "", "payment_mix", "monto_total"),
        ("predicciones_ventas", "mensual", "forecast_sales", "total_ventas"),
    ):
        assert report[collection, tag] == [audit[dataset][0], field, audit[dataset][1]]
    assert report["kpi_mayoreo", "por_producto"][2] == audit["wholesale_report"][1]
    assert report["kpi_mayoreo", "por_cliente"][1] == "total_gastado"
    assert report["kpi_ticket_composicion", "resumen_global"] == [1, None, None]
    periods = {
        (d["tipo"], "mes" in d, "semana" in d)
        for d in read_documents("kpi_ventas_temporales")
    }
    assert periods == {("mensual", True, False), ("semanal", False, True)}
    assert list(read_documents("predicciones_produccion")[0]["base_calculo"]) == [
        "tickets_dia_estimados",
        "unidades_prom_ticket",
    ]
    columns = {
        column for df in undisturbed.read_all().values() for column in df.columns
    }
    fields = {
        field for name, _ in report for doc in read_documents(name) for field in doc
    }
    assert fields & columns == {"avg_tickets", "mix_pct", "payment_method", "total"}


def test_compression_preserves_collection_documents(undisturbed, tmp_path):
    plain_report_df, gzip_report_df = (
        publishing.publish_collections(
            undisturbed, f"{tmp_path}/{codec}", DASHBOARD_NAMING, codec
        )
        for codec in ("none", "gzip")
    )
    plain_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("none/*/part-*"))
    gzip_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("gzip/*/part-*"))
    assert values(gzip_report_df) == values(plain_report_df)
    assert sorted(gzip.decompress(gzip_bytes).splitlines()) == sorted(
        plain_bytes.splitlines()
    )
    assert len(gzip_bytes) < len(plain_bytes) / 2
