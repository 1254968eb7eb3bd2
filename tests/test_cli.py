"""End-to-end CLI tests, from CSV ingestion to the dashboard."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from scoopmart import schemas
from scoopmart.cli import main
from scoopmart.plans.warehouse import Warehouse
from scoopmart.sources.database import embedded_database
from scoopmart.sources.tables import ShopTables
from tests import shops
from tests.support import values, write_input_tables, write_table

SPANISH_RULES = Path(__file__).parent.parent / "examples" / "spanish_rules.json"


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments: object) -> str:
        assert main([str(argument) for argument in arguments]) == 0
        return capsys.readouterr().out

    return run_command


def test_tables_round_trip_through_csv_and_database(spark, run, tiny_shop, tmp_path):
    run("export-csv", tiny_shop, tmp_path / "csv")
    run("load", "--csv-files", tmp_path / "csv", tmp_path / "loaded")
    with embedded_database(spark) as database:
        config_path = tmp_path / "database.json"
        config_path.write_text(json.dumps({"url": database.url, "writers": 2}))
        run("reload-database", tmp_path / "loaded", config_path, tmp_path / "refused")
        run("extract-database", config_path, tmp_path / "bronze")

    source = ShopTables(spark, tiny_shop)
    bronze = ShopTables(spark, f"{tmp_path}/bronze")
    for table in schemas.SOURCE_TABLES:
        assert values(bronze.read(table)) == values(source.read(table))


def test_query_applies_rules_and_filters(run, tmp_path):
    lines = [(1, 1, 1, 2, 40, "Mayoreo")]
    spanish_shop = write_input_tables(
        tmp_path, {**shops.TINY_SHOP, "ticket_lines": lines}
    )
    assert "Vainilla" in run(
        "--rules", SPANISH_RULES, "query", "wholesale_products", spanish_shop
    )
    assert "80.0" not in run("query", "wholesale_products", spanish_shop)
    assert "180.0" in run(
        "query", "week_revenue", spanish_shop, "--filter", "week=2024-W01"
    )
    with pytest.raises(SystemExit, match="has no filter"):
        run("query", "week_revenue", spanish_shop, "--filter", "year=2024")


def test_builds_updates_and_queries_warehouse(spark, run, tiny_shop, tmp_path):
    warehouse_path = tmp_path / "warehouse"
    feed_path = tmp_path / "feed.parquet"
    write_table(
        feed_path,
        schemas.TICKET_FEED,
        [(1, "2025-01-01", 4, "2024-03-01", 2, "cash", 50)],
    )

    assert "basket_report" in run(
        "--rules", SPANISH_RULES, "run", tiny_shop, warehouse_path
    )
    run(
        "--rules",
        SPANISH_RULES,
        "apply-feed",
        warehouse_path,
        feed_path,
        "--start-from",
        tiny_shop,
    )

    monthly_sales = (
        Warehouse(spark, str(warehouse_path))
        .read("period_sales")
        .filter("kind = 'monthly'")
    )
    assert values(monthly_sales, "month_name") == [
        ("Diciembre",),
        ("Enero",),
        ("Marzo",),
    ]
    assert "card_week_indicators" in run(
        "dashboard", warehouse_path, tmp_path / "cards", "--year", 2023
    )
    assert "90.00" in run("chart", warehouse_path, "segment_revenue", "new")
    assert "|50.00|" in run(
        "search", warehouse_path, "ts=2024-03-01..", "total=20..", "--columns=total"
    )
    export_output = run(
        "--show", 999, "export-documents", warehouse_path, tmp_path / "json"
    )
    assert "summary.purchases" in export_output
    with pytest.raises(SystemExit, match="no production plan"):
        run("forecast", warehouse_path)


def test_streaming_job_processes_existing_landing_files(run, tmp_path):
    write_table(
        tmp_path / "in" / "tickets" / "1.parquet",
        schemas.TICKETS,
        shops.TINY_SHOP["tickets"],
    )
    assert "261.00" in run(
        "stream", "customer-summary", tmp_path / "in", tmp_path / "out"
    )


def test_query_prints_or_writes_result(spark, run, tiny_shop, tmp_path):
    assert "2024-W09" in run("query", "period_sales", tiny_shop)
    run("query", "payment_mix", tiny_shop, "--output", tmp_path / "mix")
    assert spark.read.parquet(f"{tmp_path}/mix").count() == 4


@pytest.mark.parametrize(
    ("options", "message"),
    [([], "not been stored"), (["--year", "last"], "must be a number")],
)
def test_invalid_input_exits_with_error_message(run, tmp_path, options, message):
    with pytest.raises(SystemExit, match=message):
        run("dashboard", tmp_path / "nowhere", tmp_path / "cards", *options)


def test_help_describes_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "frequent_baskets: All sets of products" in capsys.readouterr().out
