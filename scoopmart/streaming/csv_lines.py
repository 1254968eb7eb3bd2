"""Streaming ingestion and validation of ticket-line CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from scoopmart import schemas
from scoopmart.functions.exact import sum_or_zero
from scoopmart.functions.shop import LINE_REVENUE
from scoopmart.operators.screening import IS_ACCEPTED, IS_REJECTED
from scoopmart.sources.csv_records import (
    REJECT_COLUMNS,
    parse_records,
    without_accepted_text,
)
from scoopmart.sources.datasets import Dataset
from scoopmart.streaming.job import StreamingJob


class CsvLineIngest(StreamingJob):
    """Appends staged ``ticket_lines`` records to a table partitioned by validation outcome.

    Spark's file sink commits a batch's accepted and rejected records atomically and exactly once.
    Duplicate keys and foreign keys are not checked.
    """

    @property
    def records(self) -> Dataset:
        return Dataset(self.spark, f"{self.folder}/ticket_lines")

    def sink(self, staged: DataFrame) -> DataStreamWriter:
        validated = without_accepted_text(parse_records(staged, schemas.TICKET_LINES))
        self.records.mark_stored(validated.schema)
        writer = validated.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", self.records.path)

    def accepted(self) -> DataFrame:
        """Return the accepted ticket lines with typed columns."""
        return (
            self.records.read()
            .filter(IS_ACCEPTED)
            .select(*schemas.TICKET_LINES.columns)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records with their source file, line and rejection reason."""
        return self.records.read().filter(IS_REJECTED).select(*REJECT_COLUMNS)

    def read(self) -> DataFrame:
        """Return per-file record counts by outcome, plus units and revenue of accepted records."""
        return (
            self.records.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("records"),
                expr(f"count_if({IS_ACCEPTED}) AS accepted"),
                expr(f"count_if({IS_REJECTED}) AS rejected"),
                sum_or_zero(f"if({IS_ACCEPTED}, quantity, NULL)").alias("units"),
                sum_or_zero(f"if({IS_ACCEPTED}, {LINE_REVENUE}, NULL)").alias(
                    "revenue"
                ),
            )
        )
