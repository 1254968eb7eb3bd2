"""Scalability tests for skew handling, predicate pushdown and JVM-only execution."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from scoopmart import files, schemas, session, workspace
from scoopmart.operators.affinity import (
    frequent_baskets,
    count_large_basket_pairs,
    product_pairs,
)
from scoopmart.operators.joins import fits_broadcast, find_hot_keys, join_lookup
from scoopmart.queries import all_queries
from scoopmart.session import run_concurrently
from scoopmart.sources.database import embedded_database
from tests import shops
from tests.costs import measured
from tests.support import values, write_table

QUERIES = all_queries()
FACT_ROWS = 60_000


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_facts(spark) -> DataFrame:
    """Return fact rows where a third have customer_id 1 and a third have a null customer_id."""
    customer_id_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS customer_id"
    return spark.range(FACT_ROWS).selectExpr("id AS ticket_id", customer_id_expr)


def test_hot_keys_are_found_in_a_single_scan(spark, skewed_facts, tmp_path):
    with measured(spark, tmp_path / "events") as metrics:
        assert values(find_hot_keys(skewed_facts, "customer_id"), "customer_id") == [
            (1,),
            (None,),
        ]
    assert metrics.read == FACT_ROWS


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skewed_join_is_balanced_and_matches_plain_join(
    spark, configure, skewed_facts, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(FACT_ROWS // 2).selectExpr(
        "id AS customer_id", "-id AS detail"
    )
    assert not fits_broadcast(lookup_df)

    joined_df = join_lookup(skewed_facts, lookup_df, "customer_id", how)

    assert values(joined_df) == values(skewed_facts.join(lookup_df, "customer_id", how))
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.fixture(scope="module")
def one_huge_ticket(tmp_path_factory) -> str:
    tickets = [
        (ticket_id, "2024-01-01 12:00:00", 1, "cash", 1) for ticket_id in range(1, 4001)
    ]
    lines = [(n if n <= 4000 else 1, n % 997, n, n) for n in range(6000)]
    tables = {**shops.TINY_SHOP, "tickets": tickets}
    folder = tmp_path_factory.mktemp("huge-ticket")
    for table in schemas.SOURCE_TABLES:
        rows = lines if table is schemas.TICKET_LINES else tables[table.name]
        for part in range(4):
            write_table(
                folder / f"{table.name}.parquet" / f"{part}.parquet",
                table,
                rows[part::4],
            )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "sales_line_detail",
        "product_daily_series",
        "top_products_by_location",
        "daily_profit",
        "declared_versus_actual",
        "history_coverage",
        "approx_product_reach",
    ],
)
def test_aqe_splits_skewed_ticket_partition(
    spark, configure, one_huge_ticket, plan, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", "32")
    result_df = QUERIES[name](spark, one_huge_ticket)
    result_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\).*\nLeft keys \[1\]: \[ticket_id", plan(result_df)
    )


def test_favorites_partition_count_scales_with_input_size(
    spark, configure, one_huge_ticket, plan, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = values(QUERIES["declared_versus_actual"](spark, one_huge_ticket))
    original_conf = spark.conf.getAll
    monkeypatch.setattr(session, "_SMALL_TASK_BYTES", 4096)
    result_df = QUERIES["declared_versus_actual"](spark, one_huge_ticket)
    partition_counts = re.findall(
        r"hashpartitioning\(ticket_id#\d+L, (\d+)\)", plan(result_df)
    )
    assert min(map(int, partition_counts)) > 2 * int(
        original_conf["spark.sql.shuffle.partitions"]
    )
    assert (values(result_df), spark.conf.getAll) == (expected, original_conf)


def test_frequent_baskets_handles_ticket_with_many_rare_products(spark):
    base_df = spark.range(20).selectExpr(
        "id AS ticket_id", "explode(array(1L, 2L)) AS product_id"
    )
    rare_df = spark.range(3, 500_000).selectExpr("0L AS ticket_id", "id AS product_id")
    itemsets_df = frequent_baskets(base_df.union(rare_df))
    assert values(itemsets_df) == [("1", 1, 20, 1), ("1,2", 2, 20, 1), ("2", 1, 20, 1)]


def test_splitting_large_basket_balances_partitions_and_preserves_pairs(spark):
    base_df = spark.range(1, 20).selectExpr(
        "id AS ticket_id", "stack(2, 1L, id) AS product_id"
    )
    large_df = spark.range(310).selectExpr(
        "id div 310 AS ticket_id", "id % 300 AS product_id"
    )
    lines_df = base_df.union(large_df)
    assert values(product_pairs(lines_df, basket_part=32)) == values(
        product_pairs(lines_df)
    )

    pairs_df = count_large_basket_pairs(large_df.withColumn("parts", lit(10)))
    partition_sizes = [
        n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_small_lookup_is_broadcast_without_counting_keys(spark, skewed_facts, plan):
    lookup_df = spark.range(10).toDF("customer_id")
    query_plan = plan(join_lookup(skewed_facts, lookup_df, "customer_id"))
    assert "BroadcastHashJoin" in query_plan
    assert "Aggregate" not in query_plan


@pytest.mark.parametrize(
    "name",
    [
        "enrich_tickets",
        "customer_profiles",
        "sales_line_detail",
        "tag_holidays",
        "period_sales",
        "hourly_traffic",
        "product_performance",
        "segment_performance",
        "payment_mix",
        "wholesale_report",
        "shift_load",
        "shift_actual_load",
        "peak_hour_staffing",
        "variant_grid",
        "staffing_baseline",
        "basket_report",
        "daily_profit",
    ],
)
def test_kpis_avoid_python_udfs_and_non_equi_joins(spark, tiny_shop, plan, name):
    query_plan = plan(QUERIES[name](spark, tiny_shop))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas", query_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "enrich_tickets",
        "customer_profiles",
        "declared_versus_actual",
        "product_daily_series",
        "sales_filter_cube",
        "top_products_by_location",
        "wholesale_reorder_frequency",
        "forecast_by_location",
        "reconcile_ticket_totals",
    ],
)
def test_large_results_avoid_single_partition_shuffle(spark, tiny_shop, plan, name):
    assert "SinglePartition" not in plan(QUERIES[name](spark, tiny_shop))


@pytest.mark.parametrize("name", ["hourly_traffic", "payment_mix", "forecast_sales"])
def test_tickets_are_scanned_once(spark, tiny_shop, plan, name):
    assert plan(QUERIES[name](spark, tiny_shop)).count("ReadSchema") == 1


def test_period_queries_scan_customer_ids_separately_and_only_if_needed(
    spark, tiny_shop, plan
):
    def get_scanned_columns(name: str) -> list[str]:
        scans = re.findall(
            "ReadSchema: struct<(.*)>", plan(QUERIES[name](spark, tiny_shop))
        )
        return sorted(" ".join(re.findall(r"(\w+):", scan)) for scan in scans)

    assert get_scanned_columns("period_sales") == ["ts customer_id", "ts total"]
    assert get_scanned_columns("card_year_by_month") == ["ts total"]


def test_wholesale_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_shop, plan
):
    query_plan = plan(QUERIES["wholesale_customers"](spark, tiny_shop))
    assert "EqualTo(channel,wholesale)" in query_plan
    assert "ReadSchema: struct<ticket_id:bigint,channel:string>" in query_plan


def test_stored_sales_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, tiny_shop, plan
):
    query_plan = plan(QUERIES["stored_sales_lookup"](spark, tiny_shop))
    assert re.search(r"PartitionFilters: .*year#\d+ = 2024", query_plan)
    assert "EqualTo(customer_segment,vip), EqualTo(payment_method,credit)" in query_plan


def test_work_folder_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1234"
    )
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    cluster_session = SimpleNamespace(sparkContext=context, conf=conf)
    assert workspace.new_work_folder(cluster_session, "trial").startswith(
        "hdfs:///shared/trial-"
    )


def test_scratch_folder_cleanup_preserves_sibling_folders(spark):
    sibling_path = f"{workspace.new_work_folder(spark, 'trial')}/note"
    files.write_note(spark, sibling_path, 1)
    with workspace.scratch_folder(spark, "trial") as scratch:
        files.write_note(spark, f"{scratch}/note", 2)
    assert not files.exists(spark, scratch)
    assert files.read_metadata(spark, sibling_path) == 1


def test_cluster_session_rejects_local_folder_and_embedded_database():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="jdbc.url"), embedded_database(
        cluster_session
    ):
        pass


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    def run_action(divisor: int) -> None:
        results.append(spark.range(10).count() // divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_action, [0, 1, 2])
    assert sorted(results) == [5, 10]
