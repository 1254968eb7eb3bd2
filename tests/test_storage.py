"""Tests for dataset overwrites, block-level upserts and protection against partial writes."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from scoopmart import files
from scoopmart.functions.frames import create_local_dataframe, normalize_columns
from scoopmart.sources import catalog
from scoopmart.sources.csv_tables import write_csv_table
from scoopmart.sources.datasets import (
    Between,
    Dataset,
    IncompleteDatasetError,
    VersionedDataset,
    find_rows,
)
from scoopmart.sources.documents import write_documents
from scoopmart.sources.keyed_table import KeyedTable, build_id_block_expr
from scoopmart.sources.tables import ShopTables
from tests.stops import list_data_files, stop_while_overwriting
from tests.support import values


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "id bigint, label string"
    )


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(
        spark, str(tmp_path / "data"), partition_by=["id"], sort_by=["label"]
    )


@pytest.fixture
def table(spark, tmp_path, rows) -> KeyedTable:
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table"), ["id"], build_id_block_expr("id", 10)
    )
    keyed_table.replace(rows((1, "a"), (2, "b"), (11, "c"), (21, "d")))
    return keyed_table


def test_replace_overwrites_all_partitions(dataset, rows, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    dataset.replace(rows((1, "a"), (2, "b")))
    dataset.replace(rows((2, "c"), (None, "d")))
    assert values(dataset.read()) == [(2, "c"), (None, "d")]


def test_replace_with_empty_input_clears_rows_and_preserves_schema(dataset, rows):
    dataset.replace(rows((1, "a")))
    dataset.replace(rows())
    assert dataset.read().collect() == []
    assert dataset.read().dtypes == rows().dtypes


def test_read_raises_after_failed_write(dataset, rows):
    dataset.replace(rows((1, "a")))
    failing_df = dataset.spark.range(3).selectExpr(
        "id", "string(raise_error('on purpose')) AS label"
    )
    with pytest.raises(Exception, match="on purpose"):
        dataset.replace(failing_df)
    with pytest.raises(IncompleteDatasetError):
        dataset.read()


def test_versioned_dataset_keeps_last_version_after_failed_write(spark, rows, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    for label in "abc":
        dataset.replace(rows((1, label)))
    failing_df = spark.range(3).selectExpr(
        "id", "string(raise_error('on purpose')) AS label"
    )
    with pytest.raises(Exception, match="on purpose"):
        dataset.replace(failing_df)
    assert values(dataset.read()) == [(1, "c")]
    assert {entry.name for entry in tmp_path.iterdir() if entry.is_dir()} == {
        "v0",
        "v1",
    }


def test_metadata_is_readable_after_interrupted_write(spark, tmp_path):
    files.write_note(spark, f"{tmp_path}/note", {"rows": 1})
    (tmp_path / "note").write_text("")
    assert files.read_metadata(spark, f"{tmp_path}/note") == {"rows": 1}


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_writers_refuse_to_overwrite_non_spark_files(spark, rows, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    path = str(tmp_path / target)
    writers = [
        Dataset(spark, path).replace,
        partial(write_csv_table, path=path),
        partial(write_documents, path=path),
    ]
    for write in writers:
        with pytest.raises(FileExistsError):
            write(rows((1, "a")))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_truncated_manifest_is_treated_as_incomplete_write(dataset):
    Path(dataset.path).mkdir()
    Path(dataset.manifest_path).write_text('{"schema": {"fie')
    assert dataset.was_begun() and not dataset.is_stored()


def test_filters_match_exactly_and_never_match_null(rows):
    df = rows((1, "a"), (2, "A"), (3, "a "), (4, None))
    assert values(find_rows(df, {"label": "a"}, ["id"])) == [(1,)]
    assert values(find_rows(df, {"label": None})) == []
    assert values(find_rows(df, {"label": Between(), "id": Between(2)}, ["id"])) == [
        (2,),
        (3,),
    ]


def test_upsert_rewrites_only_affected_blocks(table, rows):
    files_before = list_data_files(table.path)
    table.upsert(rows((2, None), (31, "e")))
    assert values(table.read()) == [
        (1, "a"),
        (2, None),
        (11, "c"),
        (21, "d"),
        (31, "e"),
    ]
    written_blocks = [
        file.parent.name for file in list_data_files(table.path) - files_before
    ]
    assert sorted(written_blocks) == [
        "block=0",
        "block=3",
    ] and files_before < list_data_files(table.path)


def test_upsert_deletes_keys_without_replacement_even_if_block_becomes_empty(
    table, rows
):
    table.upsert(rows((11, "y")))
    table.upsert(rows((1, "z")), in_place_of=rows((1, None), (11, None)))
    assert values(table.read()) == [(1, "z"), (2, "b"), (21, "d")]
    assert values(table.read_blocks([0, 1])) == [(1, "z"), (2, "b")]
    table.upsert(rows((12, "x")))
    assert values(table.read_blocks([1])) == [(12, "x")]


def test_partitioned_blocks_support_repeated_upserts(spark, rows, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/table", ["id"], "coalesce(id, 0)", partition_by=["id"]
    )
    table.replace(rows((None, "a"), (1, "a"), (2, "a")))
    table.upsert(rows((None, "b"), (1, "b")))
    table.upsert(rows((None, "c")), in_place_of=rows((None, None), (1, None)))
    assert values(table.read()) == [(2, "a"), (None, "c")]


def test_interrupted_upsert_causes_no_data_loss(table, rows):
    with stop_while_overwriting(table):
        table.upsert(rows((2, "z")))
    assert values(table.read()) == [(1, "a"), (2, "b"), (11, "c"), (21, "d")]
    table.upsert(rows((2, "z")))
    assert values(table.read()) == [(1, "a"), (2, "z"), (11, "c"), (21, "d")]


def test_existing_table_uses_persisted_block_rule(table, rows):
    replace(table, block_rule=build_id_block_expr("id", 1000)).upsert(rows((21, "z")))
    assert values(table.read().filter("id = 21")) == [(21, "z")]


def test_accumulate_is_idempotent_per_batch_id(spark, tmp_path):
    def create_batch(*records):
        return create_local_dataframe(
            spark, records, "id bigint, units bigint, largest bigint"
        )

    table = KeyedTable(spark, str(tmp_path), ["id"], build_id_block_expr("id", 10))
    table.open(like=create_batch())
    measures = {"units": "sum", "largest": "max"}
    table.accumulate(create_batch((1, 2, 2), (1, 3, 3), (2, 1, None)), measures, 0)
    for _ in range(2):
        table.accumulate(create_batch((1, 1, 1), (30, 4, 4)), measures, 1)
    assert values(table.read()) == [(1, 6, 3), (2, 1, None), (30, 4, 4)]


def test_normalize_columns_lowercases_and_renames(spark):
    mixed_case_df = create_local_dataframe(spark, [], "ID_Ticket int, Total int")
    assert normalize_columns(mixed_case_df, {"Id_Ticket": "ticket_id"}).columns == [
        "ticket_id",
        "total",
    ]
    with pytest.raises(ValueError, match="distinct"):
        normalize_columns(mixed_case_df, {"id_ticket": "total"})


def test_list_tables_returns_base_tables_and_excludes_views(spark, tiny_shop, tmp_path):
    spark.range(1).createOrReplaceTempView("passing_view")
    for _ in range(2):
        catalog.register_tables(
            ShopTables(spark, tiny_shop), "books", str(tmp_path / "it's here")
        )
    assert spark.catalog.tableExists("books.refunds")
    assert catalog.list_tables(spark, "books") == [
        "customers",
        "daily_context",
        "products",
        "shifts",
        "ticket_lines",
        "tickets",
    ]
    assert values(catalog.table_inventory(spark, "default")) == [("total", 0, 0)]


def test_temporary_namespace_is_dropped_without_deleting_data(spark, tiny_shop):
    with catalog.passing_namespace(ShopTables(spark, tiny_shop)) as namespace:
        assert spark.catalog.databaseExists(namespace)
    assert not spark.catalog.databaseExists(namespace)
    assert ShopTables(spark, tiny_shop).tickets.count() == 5
