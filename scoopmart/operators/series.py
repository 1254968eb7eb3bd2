"""Date spines and time series gap filling. Each series is bounded in size by its date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, sequence, to_date


def date_spine(
    df: DataFrame, ts_column: str = "ts", keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and ``day``, from the key's first to last date in ``ts_column``."""
    date_bounds = df.groupBy(*keys).agg(
        to_date(F.min(ts_column)).alias("first_day"),
        to_date(F.max(ts_column)).alias("last_day"),
    )
    return date_bounds.select(
        *keys, explode(sequence("first_day", "last_day")).alias("day")
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    step: str,
    until: Column | None = None,
) -> DataFrame:
    """Zero-fill missing periods so each series has one row per ``step``, such as ``1 month``.

    ``df`` must have one row per key and date; all other columns are treated as measures. Each
    series runs from its own first date to its own last date, or to ``until`` if provided.
    """
    measures = [name for name in df.columns if name not in (*keys, date_column)]
    interval = expr(f"INTERVAL {step}")
    next_date = lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    end_date = col(date_column) if until is None else until
    date_ranges = df.withColumn(
        "covers_to", coalesce(to_date(next_date - interval), end_date)
    )
    filled = date_ranges.withColumn(
        "filled", explode(sequence(date_column, "covers_to", interval))
    )
    return filled.selectExpr(
        *keys,
        f"filled AS {date_column}",
        *(f"if(filled = {date_column}, {name}, 0) AS {name}" for name in measures),
    )
