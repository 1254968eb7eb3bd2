"""Exact distinct ID counts that use bitmaps to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, alias: str
) -> DataFrame:
    """Count the distinct non-null IDs per key, naming the result column ``alias``.

    Each range of 64 consecutive IDs is packed into a bitmap and shuffled as one row. A skewed key
    is still distributed across all tasks, and sparse IDs cost about the same as they would with
    ``count_distinct``.
    """
    bit_count = expr(
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({id_col} & 63)))), 0)"
    )
    bucket_counts_df = df.groupBy(*keys, shiftright(id_col, 6)).agg(
        bit_count.alias(alias)
    )
    return bucket_counts_df.groupBy(*keys).agg(F.sum(alias).alias(alias))
