"""Streaming jobs for the point-of-sale feed, where tickets can be corrected and resent."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from scoopmart.functions.calendar import week_period
from scoopmart.functions.exact import ratio
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.operators import enrich, feed
from scoopmart.operators.joins import filter_by_ids
from scoopmart.schemas import TICKET_FEED
from scoopmart.session import run_steps_concurrently
from scoopmart.sources.keyed_table import KeyedTable
from scoopmart.streaming.job import StreamingJob
from scoopmart.workspace import cached

log = logging.getLogger(__name__)


class FeedJob(StreamingJob):
    """Base job that keeps the latest version of each ticket, regardless of arrival order."""

    @property
    def tickets(self) -> KeyedTable:
        return self.table_by_id("tickets", "ticket_id")

    @property
    def unaddressed(self) -> KeyedTable:
        """Dead-letter table for messages without a ticket ID."""
        return self.table_by_id("unaddressed_messages", "message_id")

    def follow(
        self, messages: DataFrame, write_updates: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``write_updates`` with each batch's newer versions and its ID.

        The callback must write ``tickets`` last, so that a retried batch finds the same updates.
        """

        def process_ticket_messages(batch: DataFrame, batch_id: int) -> None:
            existing = self.tickets.rows_for(batch)
            with cached(
                feed.filter_newer_versions(existing, feed.get_latest_versions(batch))
            ) as updates:
                if updates.count():
                    write_updates(updates, batch_id)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                write_dead_letters = partial(
                    self.unaddressed.upsert, feed.unaddressed(batch)
                )
                run_steps_concurrently(
                    self.spark,
                    partial(process_ticket_messages, batch, batch_id),
                    write_dead_letters,
                )

        self.unaddressed.open(like=messages)
        return messages.writeStream.foreachBatch(process_batch)


class EnrichedTickets(FeedJob):
    """Silver sales table built from the feed. Omits the line count, as messages have no lines."""

    def sink(
        self, messages: DataFrame, customers: DataFrame, daily_context: DataFrame
    ) -> DataStreamWriter:
        def enrich_versions(
            versions: DataFrame, batch_customers: DataFrame
        ) -> DataFrame:
            tickets = versions.select(*TICKET_FEED.columns)
            return enrich.add_context(
                tickets, batch_customers, daily_context, self.rules
            )

        def write_updates(updates: DataFrame, batch_id: int) -> None:
            with cached(
                filter_by_ids(customers, updates, "customer_id")
            ) as batch_customers:
                log.info(
                    "batch %d has tickets of %d customers",
                    batch_id,
                    batch_customers.count(),
                )
                self.tickets.upsert(enrich_versions(updates, batch_customers), updates)

        self.tickets.open(
            like=enrich_versions(
                create_local_dataframe(self.spark, [], TICKET_FEED.schema), customers
            )
        )
        return self.follow(messages, write_updates)

    def read(self) -> DataFrame:
        return self.tickets.read()


class WeekIndicators(FeedJob):
    """Weekly revenue, ticket count and average ticket value.

    A correction subtracts the ticket's old values from their week and adds the new ones to theirs,
    so the cost of a batch does not depend on how many tickets those weeks already contain.
    """

    _MEASURES = {"revenue": "sum", "tickets": "sum"}

    @property
    def weeks(self) -> KeyedTable:
        return self.table("weeks", ["year", "week"], "year")

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        self.tickets.open(like=messages)
        self.weeks.open(like=self._additions(messages.withColumn("sign", lit(1))))
        return self.follow(messages, self._store)

    def read(self) -> DataFrame:
        return (
            self.weeks.read()
            .filter("tickets > 0")
            .select(
                week_period("year", "week").alias("period"),
                "revenue",
                "tickets",
                ratio("revenue", "tickets").alias("avg_ticket"),
            )
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        deltas = self._additions(feed.to_signed_deltas(updates))
        self.weeks.accumulate(deltas, self._MEASURES, batch_id)
        self.tickets.upsert(updates.select(*TICKET_FEED.columns), updates)

    @staticmethod
    def _additions(signed_deltas: DataFrame) -> DataFrame:
        return signed_deltas.filter("ts IS NOT NULL").selectExpr(
            "year(ts) AS year",
            "weekofyear(ts) AS week",
            "CAST(sign * coalesce(total, 0) AS DECIMAL(28,2)) AS revenue",
            "bigint(sign) AS tickets",
        )
