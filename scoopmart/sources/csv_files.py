"""Split untrusted CSV files into records in parallel, supporting multiline quoted fields.

A line with an odd number of quotes opens or closes a multiline field. The lines from one such line
to the next form a *span*, which is merged into one record if it is well formed. Otherwise the lines
remain separate, so an unclosed quote only corrupts its own line.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lower,
    sort_array,
    struct,
)

from scoopmart.schemas import Table
from scoopmart.sources.csv_records import parse_records, split_fields
from scoopmart.workspace import Materializer, checkpoint

_SPLIT_KEY = ["file_path", "split_start"]
# A span over this many characters that contains complete records is treated as two stray quotes.
_MAX_RECORD_SPAN = 1 << 16
# Strip only the trailing carriage return; those inside a record are part of the data.
_STRIP_TRAILING_CR = (
    r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
)


@dataclass(frozen=True)
class CsvLayout:
    """Optional name overrides for each table's file or subdirectory and each column's header."""

    file_names: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    def file_name(self, table_name: str) -> str:
        return self.file_names.get(table_name, table_name)

    def header(self, column: str) -> str:
        return self.headers.get(column, column)


def read_csv_files(
    spark: SparkSession,
    folder: str,
    table: Table,
    layout: CsvLayout = CsvLayout(),
    materialize: Materializer = checkpoint,
) -> DataFrame:
    """Read a table's CSV files and parse them with ``parse_records``, in header column order.

    The header must list all of the table's columns (case-insensitive) and match across all files.
    """
    path = f"{folder}/{layout.file_name(table.name)}"
    staged_df = stage_csv_files(spark, path, table, materialize)
    fields_by_header = {
        layout.header(column.name).lower(): column for column in table.fields
    }
    headers = (
        staged_df.filter("line_no = 1").select(lower("raw_line")).distinct().take(2)
    )
    for (header,) in headers:
        names = [
            name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]))
        ]
        if len(headers) > 1 or sorted(names) != sorted(fields_by_header):
            raise ValueError(
                f"{path} must have the one header {list(fields_by_header)}, but has {names}"
            )
        table = replace(table, fields=tuple(fields_by_header[name] for name in names))
    return parse_records(staged_df, table, fractions=True)


def stage_csv_files(
    spark: SparkSession, path: str, table: Table, materialize: Materializer = checkpoint
) -> DataFrame:
    """Read a table's raw CSV records into the ``csv_records`` schema. ``path`` may be a glob.

    Each record is numbered by its first line, both within its file (``line_no``) and across all
    files in path order (``record_id``). Lines are numbered within each input split, so only the
    split sizes need a cumulative sum. ``materialize`` persists the lines between passes.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "value AS raw_line",
            """(length(value) - length(replace(value, '"'))) % 2 AS odd""",
            "_metadata.file_path AS file_path",
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_id",
        )
    )
    split_stats_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("size"),
        F.max("row_id").alias("last_id"),
        F.sum("odd").alias("odds"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = split_stats_df.withColumns(
        {
            "last_record": F.sum("size").over(Window.orderBy(*_SPLIT_KEY)),
            "last_line": F.sum("size").over(file_window),
            "odd_before": F.sum("odds").over(file_window) - col("odds"),
        }
    )
    numbered_df = lines_df.join(
        broadcast(checkpoint(offsets_df)), _SPLIT_KEY
    ).withColumns(
        {
            "record_id": expr("last_record - (last_id - row_id)"),
            "line_no": expr("int(last_line - (last_id - row_id))"),
        }
    )
    records_df = (
        numbered_df
        if lines_df.filter("odd = 1").isEmpty()
        else _merge_multiline_records(numbered_df, table, materialize)
    )
    return records_df.selectExpr(
        "record_id",
        f"'{table.name}' AS table_name",
        "file_name",
        "line_no",
        f"{_STRIP_TRAILING_CR} AS raw_line",
    )


def _merge_multiline_records(
    numbered_df: DataFrame, table: Table, materialize: Materializer
) -> DataFrame:
    span = col("odd_before") + F.sum("odd").over(
        Window.partitionBy(*_SPLIT_KEY).orderBy("row_id")
    )
    record_cols = ["record_id", "file_name", "line_no", "raw_line"]
    lines_df = materialize(
        numbered_df.select(*record_cols, "file_path", "odd", span.alias("span"))
    )
    span_members_df = _find_record_spans(lines_df, len(table.fields)).selectExpr(
        "first_id", "explode(sequence(first_id, last_id)) AS record_id"
    )
    tagged_df = lines_df.join(span_members_df, "record_id", "left")
    sorted_lines = sort_array(collect_list(struct("record_id", "raw_line")))
    multiline_df = (
        tagged_df.filter("first_id IS NOT NULL")
        .groupBy("first_id")
        .agg(
            *(F.min(name).alias(name) for name in record_cols[:-1]),
            array_join(sorted_lines["raw_line"], "\n").alias("raw_line"),
        )
    )
    single_line_df = tagged_df.filter("first_id IS NULL")
    return materialize(
        single_line_df.select(*record_cols).union(multiline_df.select(*record_cols))
    )


def _find_record_spans(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Return ``first_id`` and ``last_id`` of spans that form one record of ``num_fields`` fields.

    Each line is validated independently after adding the quotes its neighbouring lines would
    supply. This avoids collecting a span that covers most of a file.
    """
    quoted_fragment = """if(odd = 1, '', '"') || raw_line || '"' AS piece"""
    opening_or_inner = f"struct(span, false AS closes, {quoted_fragment})"
    closing = f"""struct(span - 1 AS span, true AS closes, '"' || {_STRIP_TRAILING_CR} AS piece)"""
    fragments_df = lines_df.selectExpr(
        "file_path",
        "record_id",
        "raw_line",
        f"inline(slice(array({opening_or_inner}, {closing}), 1, 1 + odd))",
    ).withColumn("fields", expr(f"array_size({split_fields('piece')})"))
    is_well_formed = f"any(closes) AND count(fields) = count(*) AND sum(fields - 1) + 1 = {num_fields}"
    has_complete_record = (
        f"any(array_size({split_fields(_STRIP_TRAILING_CR)}) <=> {num_fields})"
    )
    is_plausible = (
        f"sum(length(raw_line)) <= {_MAX_RECORD_SPAN} OR NOT {has_complete_record}"
    )
    spans_df = (
        fragments_df.filter("span > 0")
        .groupBy("file_path", "span")
        .agg(
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
            expr(f"{is_well_formed} AND ({is_plausible}) AS is_record"),
        )
        .filter("is_record")
    )
    # When two spans share a line, prefer the odd-numbered one, as a sequential parser would.
    overlapping_df = spans_df.filter("span % 2 = 1").selectExpr(
        "file_path", "explode(array(span - 1, span + 1)) AS span"
    )
    return spans_df.join(overlapping_df, ["file_path", "span"], "left_anti")
