"""Shared Spark utilities for the corpus operators: size-bounded batching and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
)

from scoopmart.llm.arrays import slice_by_size, find_run_offsets

# Bytes of text a task processes per batch. Intermediate arrays use tens of times as much memory.
MAX_BATCH_BYTES = 1 << 19

# Composite key that identifies a row even when its id is null or shared by different texts.
ROW_KEY = ["row_id", "text_hash"]
ROW_KEY_SCHEMA = "row_id long, text_hash int"

# Replaces null ids and sorts after all other ids.
NULL_ID_SENTINEL = (1 << 63) - 1

MAX_HOT_KEYS = 4096


def document_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def coalesce_id(id_col: str) -> Column:
    """Cast an id column to long, replacing nulls with ``NULL_ID_SENTINEL``."""
    return coalesce(col(id_col).cast("long"), lit(NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the ``ROW_KEY`` columns, ``text`` and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce_id("doc_id").alias("row_id"),
        F.hash("text").alias("text_hash"),
        document_text().alias("text"),
        *extra_cols,
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``ROW_KEY`` columns and the original row packed into a ``row`` struct."""
    return select_keyed_texts(docs, struct("*").alias("row")).select(*ROW_KEY, "row")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Inner join a potentially skewed DataFrame to a lookup table with one row per join key.

    The lookup's ``uses`` column holds each key's row count. A key is hot if it accounts for more
    than ``1 / max_hot_keys`` of the total, so fewer than ``max_hot_keys`` keys qualify. Hot keys
    are broadcast, and only the remaining rows are shuffled. Both inputs are read more than once.
    """
    hot_lookup = broadcast(
        lookup_df.filter(
            col("uses") > lookup_df.agg(F.sum("uses") / max_hot_keys).scalar()
        )
    )
    non_hot_df = df.join(hot_lookup, join_key, "left_anti").join(lookup_df, join_key)
    return df.join(hot_lookup, join_key).unionByName(non_hot_df)


def slice_texts_by_bytes(
    texts: pa.Array, batch_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about ``batch_bytes`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, batch_bytes
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in batches of about ``batch_bytes`` bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_texts_by_bytes(texts, batch_bytes)
            ]
        )

    return arrow_udf(apply, return_type)(document_text())


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Map ``func`` over record batches containing about ``batch_bytes`` bytes of ``text``."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], batch_bytes):
                yield func(batch[row_slice])

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by integer keys and call ``func`` with batches of complete groups and their offsets.

    Unlike ``applyInArrow``, this avoids a Python call per group. Groups must be of bounded size.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)
