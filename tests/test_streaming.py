"""Tests that streaming jobs recover from interrupted overwrites without loss or double counting."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from scoopmart import schemas
from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.queries import live
from scoopmart.schemas import Table
from scoopmart.sources.tables import ShopTables
from scoopmart.streaming.csv_lines import CsvLineIngest
from scoopmart.streaming.feed import EnrichedTickets, WeekIndicators
from scoopmart.streaming.landing import write_to_landing, replay, read_folder_stream
from scoopmart.streaming.tickets import CustomerSummary, HourlySales, ProductDemand
from tests import shops
from tests.costs import measured
from tests.stops import stop_while_overwriting
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    run_sql,
    values,
    write_table,
)

EDGE_CASE_TABLES = shops.build_edge_case_tables()


class LandingZone:
    """Per-table landing directories that tests write input to, one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.files = 0

    def drop(self, table: Table, rows: Sequence[tuple]) -> DataFrame:
        self.files += 1
        # Spark ignores hidden files, so write-then-rename keeps jobs from reading a partial file.
        temp_path = self.folder / table.name / ".incoming"
        write_table(temp_path, table, rows)
        temp_path.rename(temp_path.with_name(f"{self.files}.parquet"))
        return read_folder_stream(
            self.spark, str(self.folder / table.name), table.schema
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


def assert_final_result_matches_sql(
    result_df: DataFrame, sql: str, folder: str
) -> None:
    columns = run_sql(folder, sql).columns
    assert_matches_sql(cast_decimals_to_double(result_df.select(*columns)), sql, folder)


def get_feed_messages(*message_ids: int) -> list[tuple]:
    return [
        message
        for message in EDGE_CASE_TABLES["ticket_feed"]
        if message[0] in message_ids
    ]


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (HourlySales, "hours", live.STREAM_HOURLY_SALES_SQL),
        (CustomerSummary, "customers", live.STREAM_CUSTOMER_SUMMARY_SQL),
    ],
    ids=["hourly sales", "customer summary"],
)
def test_counts_late_tickets_after_restart(
    spark, landing, tmp_path, odd_shop, job_type, table, statement
):
    job = job_type(spark, f"{tmp_path}/job", ids_per_block=64)
    job.catch_up(landing.drop(schemas.TICKETS, EDGE_CASE_TABLES["tickets"][::2]))
    ticket_stream = landing.drop(schemas.TICKETS, EDGE_CASE_TABLES["tickets"][1::2])
    with stop_while_overwriting(getattr(job, table)):
        job.catch_up(ticket_stream)
    assert_final_result_matches_sql(job.catch_up(ticket_stream), statement, odd_shop)


@pytest.mark.parametrize("table", ["ticket_days", "demand", "waiting"])
def test_buffers_unmatched_lines_until_ticket_arrives(
    spark, landing, tmp_path, odd_shop, table
):
    job = ProductDemand(spark, f"{tmp_path}/job", ids_per_block=500)

    def write_alternate_rows(offset: int) -> list[DataFrame]:
        sources = (schemas.TICKETS, schemas.TICKET_LINES)
        return [
            landing.drop(source, EDGE_CASE_TABLES[source.name][offset::2])
            for source in sources
        ]

    job.catch_up(*write_alternate_rows(0))
    assert job.waiting.read().count() > 100
    streams = write_alternate_rows(1)
    with stop_while_overwriting(getattr(job, table)):
        job.catch_up(*streams)

    assert_final_result_matches_sql(
        job.catch_up(*streams), live.STREAM_PRODUCT_DEMAND_SQL, odd_shop
    )
    assert values(job.waiting.read(), "ticket_id") == [(777,)]


@pytest.mark.parametrize("table", ["weeks", "tickets"])
def test_correction_removes_ticket_from_original_week(
    spark, landing, tmp_path, odd_shop, table
):
    job = WeekIndicators(spark, f"{tmp_path}/job")
    initial_df = job.catch_up(
        landing.drop(schemas.TICKET_FEED, get_feed_messages(2, 4, 6, 7))
    )
    assert values(initial_df) == [("2024-W01", 0.5, 1, 0.5), ("2025-W05", 99, 1, 99)]

    feed = landing.drop(
        schemas.TICKET_FEED, get_feed_messages(1, 3, 4, 5, 7, 8, 9, 10, 11)
    )
    with stop_while_overwriting(getattr(job, table)):
        job.catch_up(feed)

    assert_final_result_matches_sql(
        job.catch_up(feed), live.STREAM_WEEK_INDICATORS_SQL, odd_shop
    )


def test_ignores_late_arriving_older_version(spark, landing, tmp_path, odd_shop):
    job = EnrichedTickets(spark, f"{tmp_path}/job")
    shop = ShopTables(spark, odd_shop)
    lookups = shop.customers, shop.daily_context
    job.catch_up(
        landing.drop(schemas.TICKET_FEED, get_feed_messages(2, 4, 6, 7)), *lookups
    )
    feed = landing.drop(
        schemas.TICKET_FEED, get_feed_messages(1, 3, 4, 5, 7, 8, 9, 10, 11)
    )
    with stop_while_overwriting(job.tickets):
        job.catch_up(feed, *lookups)

    assert_final_result_matches_sql(
        job.catch_up(feed, *lookups), live.STREAM_ENRICH_TICKETS_SQL, odd_shop
    )
    assert values(job.unaddressed.read(), "message_id") == [(7,)]


def test_csv_ingest_is_idempotent_on_batch_retry(spark, landing, tmp_path, odd_shop):
    job = CsvLineIngest(spark, f"{tmp_path}/job")
    job.catch_up(
        landing.drop(schemas.CSV_RECORDS, EDGE_CASE_TABLES["csv_records"][::2])
    )
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in list(Path(job.folder, "checkpoint", "commits").iterdir()):
        commit_file.unlink()

    result_df = job.catch_up(
        landing.drop(schemas.CSV_RECORDS, EDGE_CASE_TABLES["csv_records"][1::2])
    )

    assert_final_result_matches_sql(result_df, live.STREAM_CSV_LINES_SQL, odd_shop)
    assert values(job.accepted())[0] == (1, 1, 1, 2, 5.01, "counter")
    assert values(job.rejected(), "file_name", "line_no", "reason") == [
        ("ticket_lines.csv", 8, "quantity:bad_value"),
        ("ticket_lines.csv", 9, "product_id:null_key;flavor_id:null_key"),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_across_micro_batches(spark, tmp_path, files):
    table = schemas.CSV_RECORDS
    records = EDGE_CASE_TABLES["csv_records"]
    shop = ShopTables(spark, f"{tmp_path}/shop")
    for file_index in range(files):
        write_table(
            Path(shop.path(table), f"{file_index}.parquet"),
            table,
            records[file_index::files],
        )

    batches = []
    with replay(shop, table, batches=3) as stream:
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df))
        )
        writer = writer.option("checkpointLocation", f"{tmp_path}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == records


def test_job_resumes_from_landing_zone_after_backfill(
    spark, landing, tmp_path, tiny_shop
):
    job = CustomerSummary(spark, f"{tmp_path}/job")
    ticket_stream = landing.drop(schemas.TICKETS, [])
    write_to_landing(ShopTables(spark, tiny_shop).tickets, f"{landing.folder}/tickets")
    job.catch_up(ticket_stream)

    query = job.start(ticket_stream, every="100 milliseconds")
    try:
        landing.drop(schemas.TICKETS, [(6, "2025-01-01 10:00:00", 2, "cash", 10)])
        query.processAllAvailable()
    finally:
        query.stop()

    assert values(job.read(), "customer_id", "total_spent") == [(1, 261), (2, 100)]


def test_file_with_old_modification_time_is_not_skipped(spark, landing, tmp_path):
    job = CustomerSummary(spark, f"{tmp_path}/job")
    job.catch_up(landing.drop(schemas.TICKETS, [(1, None, 7, "cash", 1)]))
    ticket_stream = landing.drop(schemas.TICKETS, [(2, None, 7, "cash", 2)])
    os.utime(landing.folder / "tickets" / "2.parquet", (1_000_000, 1_000_000))
    assert values(job.catch_up(ticket_stream), "total_spent") == [(3,)]


def test_start_raises_if_table_exists_without_checkpoint(spark, landing, tmp_path):
    job = CustomerSummary(spark, f"{tmp_path}/job")
    Path(job.customers.path).mkdir(parents=True)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.start(landing.drop(schemas.TICKETS, []))


def test_hourly_sales_preserves_session_shuffle_partitions(
    spark, configure, landing, tmp_path
):
    configure("spark.sql.shuffle.partitions", "50")
    job = HourlySales(spark, f"{tmp_path}/job")
    query = job.start(landing.drop(schemas.TICKETS, shops.TINY_SHOP["tickets"]))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "50"


MANY_TICKETS = [(n, f"2024-0{1 + n % 3}-01", n, "cash", 1) for n in range(12_000)]


def test_small_batch_rewrites_one_customer_block_once(
    spark, configure, landing, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = CustomerSummary(spark, f"{tmp_path}/job", ids_per_block=16_000)
    job.catch_up(landing.drop(schemas.TICKETS, MANY_TICKETS))
    with measured(spark, tmp_path / "events") as metrics:
        job.catch_up(landing.drop(schemas.TICKETS, [(12_000, None, 5, "cash", 1)]))
    assert metrics.written == 1000 and metrics.shuffled < 2100


def test_small_batch_does_not_shuffle_or_rewrite_stored_tickets(
    spark, configure, landing, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = ProductDemand(spark, f"{tmp_path}/job")

    def ingest_batch(tickets: list[tuple], line_ticket_ids: Sequence[int]) -> DataFrame:
        line_stream = landing.drop(
            schemas.TICKET_LINES, [(n, 1, 1, 1, 1) for n in line_ticket_ids]
        )
        return job.catch_up(landing.drop(schemas.TICKETS, tickets), line_stream)

    ingest_batch(MANY_TICKETS, range(1, 12_000))
    with measured(spark, tmp_path / "events") as metrics:
        demand_df = ingest_batch([(12_000, "2024-01-01")], [0, 12_000])
    assert values(demand_df, "units") == [(4000,), (4000,), (4001,)]
    assert metrics.written == 2 and metrics.shuffled < 100


def test_small_batch_shuffles_only_referenced_customers(
    spark, configure, landing, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = EnrichedTickets(spark, f"{tmp_path}/job")
    customers_df = create_dataframe(
        spark, schemas.CUSTOMERS, [(n, f"No. {n}") for n in range(12_000)]
    )
    feed = landing.drop(schemas.TICKET_FEED, get_feed_messages(2))
    with measured(spark, tmp_path / "events") as metrics:
        enriched_df = job.catch_up(
            feed, customers_df, create_dataframe(spark, schemas.DAILY_CONTEXT, [])
        )
    assert values(enriched_df, "customer_name") == [("No. 2",)]
    assert metrics.shuffled < 100
