"""Tests for CSV, JSON and database round trips, and for retention of rejected records."""

from __future__ import annotations

import csv
import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from scoopmart import schemas
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.plans import cleaning, exporting
from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.schemas import Table
from scoopmart.sources import documents
from scoopmart.sources.csv_files import read_csv_files, stage_csv_files
from scoopmart.sources.csv_tables import read_csv_table, write_csv_table
from scoopmart.sources.database import Database, embedded_database
from scoopmart.sources.tables import ShopTables
from scoopmart.spanish import CSV_LAYOUT
from tests import shops
from tests.support import create_dataframe, in_order, values, write_input_tables

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def shop(spark, odd_shop) -> ShopTables:
    return ShopTables(spark, odd_shop)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield replace(embedded_db, foreign_keys=True)


def test_csv_export_overwrites_previous_export_and_round_trips(
    spark, shop, tiny_shop, tmp_path
):
    exporting.export_source_tables(
        ShopTables(spark, tiny_shop), str(tmp_path), batches=1
    )
    report_df = exporting.export_source_tables(shop, str(tmp_path), batches=3)
    report = {name: metrics for name, *metrics in values(report_df)}

    for table in schemas.SOURCE_TABLES:
        expected = [
            tuple(None if v == "" else v for v in row)
            for row in values(shop.read(table))
        ]
        cells = [cell for row in expected for cell in row]
        part_files = list(tmp_path.glob(f"{table.name}/*.csv"))
        actual_df = read_csv_table(spark, f"{tmp_path}/{table.name}", table.schema)
        assert values(actual_df) == in_order(expected)
        assert report[table.name] == [
            len(expected),
            cells.count(None),
            sum(len(cell) for cell in cells if isinstance(cell, str)),
            sum(file.stat().st_size for file in part_files),
        ]
        assert len(part_files) >= (3 if "ticket_id" in table.key else 1)
        assert all(
            file.read_text("utf-8").startswith(",".join(table.columns))
            for file in part_files
        )
    assert report.pop("total") == [sum(column) for column in zip(*report.values())]


def test_csv_special_characters_round_trip_with_spark_and_python_readers(
    spark, tmp_path
):
    texts = [
        "\r",
        "a\r\nb",
        "\n",
        '"',
        '""',
        '\\"',
        "a\\",
        " ",
        "\t",
        "#",
        "null",
        "\0",
        "🍦",
        ",",
    ]
    df = create_local_dataframe(spark, enumerate(texts), "id bigint, text string")
    write_csv_table(df.coalesce(1), str(tmp_path))

    assert values(read_csv_table(spark, str(tmp_path), df.schema)) == list(
        enumerate(texts)
    )
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert [record["text"] for record in csv.DictReader(file)] == texts


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,x\n"], ids=["header", "value"]
)
def test_read_csv_table_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_table(spark, str(tmp_path), "a int, b int").collect()


def test_staged_lines_are_numbered_across_splits_and_files(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "100")
    contents = {
        "a.csv": [f"line {n}" if n % 9 else "" for n in range(1, 90)],
        "b.csv": ["x", "y"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    numbered_lines = [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, 1)
    ]

    staged_df = stage_csv_files(spark, str(tmp_path), schemas.TICKETS)

    assert staged_df.schema.simpleString() == schemas.CSV_RECORDS.schema.simpleString()
    assert values(staged_df) == [
        (i, "tickets", *line) for i, line in enumerate(numbered_lines, 1)
    ]


def test_unbalanced_quotes_do_not_affect_records_between_them(spark, tmp_path):
    valid_lines = [f"{n},2024-01-01 10:00:00.5,1,cash,1" for n in range(3000)]
    lines = [
        ",".join(schemas.TICKETS.columns),
        '-1,,1,"cash,1',
        *valid_lines,
        '-2,,1,cash",1',
    ]
    (tmp_path / "tickets").write_text("\n".join(lines))
    parsed_df = read_csv_files(spark, str(tmp_path), schemas.TICKETS)
    assert values(parsed_df.groupBy("outcome").count()) == [
        ("accepted", 3000),
        ("invalid", 2),
    ]


def test_custom_csv_layout_maps_columns_by_header(spark, tmp_path):
    path = tmp_path / "Variables_Externas.csv"
    header = "\ufeffTEMPERATURA,fecha,Precipitacion,Eventos_Festivos_Locales"
    path.write_text(f"{header}\n21.5,2024-01-01,,Año Nuevo\n", "utf-8")
    parsed_df = read_csv_files(spark, str(tmp_path), schemas.DAILY_CONTEXT, CSV_LAYOUT)
    assert values(parsed_df, *schemas.DAILY_CONTEXT.columns) == [
        (date(2024, 1, 1), 21.5, None, "Año Nuevo")
    ]
    path.write_text("Fecha,Temperatura\n")
    with pytest.raises(ValueError, match="must have the one header"):
        read_csv_files(spark, str(tmp_path), schemas.DAILY_CONTEXT, CSV_LAYOUT)


def test_cleaning_deduplicates_tickets_without_lines_and_normalizes_labels_safely(
    spark, tmp_path
):
    sale = ("2024-01-01 10:00:00", 1, "cash", 5)
    day1 = date(2024, 1, 1)
    day2 = date(2024, 1, 2)
    tables = {
        "tickets": [(1, *sale), (2, *sale), (3, *sale), (4, None, 404, "Cash ", -1)],
        "ticket_lines": [(3, 1, 1)],
        "shifts": [
            (day1, "night"),
            (day1, "Night"),
            (day2, "NIGHT"),
            ("2024-01-03", "night"),
        ],
    }
    shop = ShopTables(spark, write_input_tables(tmp_path, tables))
    target = ShopTables(spark, f"{tmp_path}/cleaned")

    report = {
        name: metrics
        for name, *metrics in values(cleaning.clean_source_tables(shop, target))
    }

    assert (report["tickets"], report["shifts"]) == ([4, 1, 3, 1, 5], [4, 0, 4, 1, 0])
    assert values(target.tickets, "ticket_id", "payment_method") == [
        (n, "cash") for n in (1, 3, 4)
    ]
    assert values(target.shifts, "day", "shift")[:3] == [
        (day1, "Night"),
        (day1, "night"),
        (day2, "night"),
    ]
    removed_df = cleaning.removed_tickets(target).read()
    assert values(removed_df, "ticket_id", "first_ticket_id") == [(2, 1)]
    assert cleaning.replaced_spellings(target).read().count() == 3
    with pytest.raises(ValueError, match="cannot take the place"):
        cleaning.clean_source_tables(shop, shop)


def test_document_export_round_trips(spark, shop, tmp_path):
    datasets = {
        name: getattr(DatasetBuilder(shop), name)()
        for name in exporting.DOCUMENT_DATASETS
    }
    exporting.export_documents(datasets, str(tmp_path))
    for name, expected_df in datasets.items():
        actual_df = documents.read_documents(
            spark, f"{tmp_path}/{name}", expected_df.schema
        )
        assert values(actual_df) == values(expected_df)


def test_to_documents_raises_on_unknown_kind(spark):
    df = create_local_dataframe(spark, [("other", 1)], "kind string, units int")
    with pytest.raises(Exception, match="no shape is declared for kind other"):
        documents.to_documents(df, {"known": ["units"]}).collect()


@pytest.mark.parametrize(
    "table", [schemas.PRODUCTS, schemas.SHIFTS], ids=["keyed", "unkeyed"]
)
def test_task_retry_does_not_duplicate_rows(
    spark, tiny_shop, database, monkeypatch, caplog, table
):
    source_df = ShopTables(spark, tiny_shop).read(table)
    original_append = Database._append
    partial_commits = [create_dataframe(spark, table, shops.TINY_SHOP[table.name][:2])]

    def append_after_partial_commit(
        self: Database, table: Table, missing_df: DataFrame
    ) -> None:
        while partial_commits:
            original_append(self, table, partial_commits.pop())
        original_append(self, table, missing_df)

    monkeypatch.setattr(Database, "_append", append_after_partial_commit)
    database.create_missing([table])
    database.load(table, source_df)

    assert values(database.read(table)) == values(source_df)
    assert table.name in caplog.text


def test_load_rejects_non_empty_target_table(shop, database):
    database.create_missing([schemas.PRODUCTS])
    database.execute(["INSERT INTO products (product_id) VALUES (500)"])
    with pytest.raises(ValueError, match="must be emptied"):
        database.load(schemas.PRODUCTS, shop.products)
    assert values(database.read(schemas.PRODUCTS), "product_id") == [(500,)]


def test_database_timestamps_are_not_shifted_by_jvm_timezone(spark, database):
    jvm_timezone = spark._jvm.java.util.TimeZone
    timestamp = "2024-11-03 05:30:00.000001"
    original_timezone = jvm_timezone.getDefault()
    jvm_timezone.setDefault(jvm_timezone.getTimeZone("America/New_York"))
    try:
        database.create_missing([schemas.CUSTOMERS, schemas.TICKETS])
        database.load(
            schemas.TICKETS, create_dataframe(spark, schemas.TICKETS, [(2, timestamp)])
        )
        database.execute(
            [f"INSERT INTO tickets (ticket_id, ts) VALUES (1, '{timestamp}')"]
        )
        assert (
            values(database.read(schemas.TICKETS).selectExpr("string(ts)"))
            == [(timestamp,)] * 2
        )
        database.empty([schemas.TICKETS])
        dst_gap_df = create_dataframe(
            spark, schemas.TICKETS, [(3, "2024-03-10 02:30:00")]
        )
        with pytest.raises(ValueError, match="cannot store 2024-03-10 02:30:00"):
            database.load(schemas.TICKETS, dst_gap_df)
    finally:
        jvm_timezone.setDefault(original_timezone)


def test_database_with_name_mapping_is_read_in_parallel(spark, tiny_shop, database):
    config = json.loads((EXAMPLES_DIR / "spanish_database.json").read_text("utf-8"))
    spanish_db = Database(spark, **{**config, "url": database.url, "properties": {}})
    shop = ShopTables(spark, tiny_shop)
    spanish_db.create_missing(schemas.SOURCE_TABLES)
    for table in (schemas.CUSTOMERS, schemas.TICKETS):
        spanish_db.load(table, shop.read(table))

    tickets_df = spanish_db.read(schemas.TICKETS)

    assert spark.read.jdbc(database.url, "ventas").columns[:2] == [
        "ID_TICKET",
        "TIMESTAMP",
    ]
    assert (tickets_df.dtypes, values(tickets_df)) == (
        shop.tickets.dtypes,
        values(shop.tickets),
    )
    assert tickets_df.rdd.getNumPartitions() > 1


def test_generates_postgresql_create_and_truncate_statements(spark):
    postgres_db = Database(spark, "jdbc:postgresql://db.example.com/shop")
    assert postgres_db.table_definition(schemas.TICKETS) == (
        "CREATE TABLE tickets (ticket_id BIGINT NOT NULL, ts TIMESTAMP, customer_id BIGINT,"
        " payment_method VARCHAR(50), total DECIMAL(10,2), PRIMARY KEY (ticket_id),"
        " FOREIGN KEY (customer_id) REFERENCES customers)"
    )
    assert postgres_db.emptying_statements([schemas.CUSTOMERS, schemas.TICKETS]) == [
        "TRUNCATE TABLE tickets, customers"
    ]
