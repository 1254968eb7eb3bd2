"""Check that sales upserts use the unique ticket ID as the leading join key to avoid sort ties."""

from __future__ import annotations

from scoopmart.plans.recipes import DatasetBuilder
from scoopmart.plans.warehouse import Warehouse
from scoopmart.sources.keyed_table import KeyedTable


def test_sales_upsert_sorts_by_ticket_id_first(
    spark, configure, tiny_shop, tmp_path, monkeypatch, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(
        "enrich_tickets", DatasetBuilder.over(spark, tiny_shop).enrich_tickets()
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        KeyedTable, "replace_blocks", lambda _, blocks, df: df.explain()
    )
    warehouse.dataset("enrich_tickets").upsert(warehouse.read("enrich_tickets"))
    assert "SortMergeJoin [coalesce(ticket_id" in capsys.readouterr().out
