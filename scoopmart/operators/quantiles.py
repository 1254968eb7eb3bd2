"""Exact quantiles of amounts, computed without shuffling all values to a single partition."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from scoopmart.functions.ranking import over_all_rows

# At this width, DECIMAL(10,2) spans 2,000,000 buckets of up to 10,000 distinct amounts each.
_BAND_WIDTH = 100


def exact_quantiles(
    histogram: DataFrame,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Decimal],
) -> DataFrame:
    """Return one row of named, unrounded quantiles, interpolated at rank ``q * (n - 1)``.

    ``histogram`` has one row per amount with its frequency, and is read twice. Amounts are bucketed,
    cumulative counts identify the buckets containing the target ranks, and only those buckets are
    sorted. Null amounts are ignored; if no amounts remain, the quantiles are null.
    """
    amounts = histogram.filter(f"{value_col} IS NOT NULL").selectExpr(
        f"{value_col} AS amount",
        f"{weight_col} AS weight",
        f"floor({value_col} / {_BAND_WIDTH}) AS band",
    )
    buckets = (
        amounts.groupBy("band")
        .agg(F.sum("weight").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(Window.orderBy("band")) - col("size"),
                "last": over_all_rows(F.sum("size")) - 1,
            }
        )
    )
    ranks = {name: f"({quantile}BD * last)" for name, quantile in quantiles.items()}
    contains_target_rank = " OR ".join(
        f"(before <= ceil({rank}) AND floor({rank}) < before + size)"
        for rank in ranks.values()
    )
    # Safe to broadcast: at most two buckets match per quantile.
    ranked = amounts.join(
        broadcast(buckets.filter(contains_target_rank)), "band"
    ).withColumn(
        "through",
        col("before")
        + F.sum("weight").over(Window.partitionBy("band").orderBy("amount")),
    )

    def build_quantile_sql(rank: str) -> str:
        lower = f"min(amount) FILTER (WHERE through > floor({rank}))"
        upper = f"min(amount) FILTER (WHERE through > ceil({rank}))"
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return ranked.agg(
        *(expr(build_quantile_sql(rank)).alias(name) for name, rank in ranks.items())
    )
