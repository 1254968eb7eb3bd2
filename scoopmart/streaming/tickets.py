"""Streaming aggregations over inputs that deliver each ticket and line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoopmart.functions.calendar import hour_start
from scoopmart.functions.exact import ratio, sum_or_zero
from scoopmart.functions.frames import union_all
from scoopmart.functions.shop import LINE_REVENUE, fee_rate
from scoopmart.operators.joins import join_lookup, filter_by_ids
from scoopmart.session import with_isolated_session
from scoopmart.sources.keyed_table import KeyedTable
from scoopmart.streaming.job import StreamingJob
from scoopmart.workspace import cached


class HourlySales(StreamingJob):
    """Ticket count, revenue and fees per clock hour and payment method.

    There is no watermark, so late tickets always update their hour. The state holds one row per
    hour and payment method, so it grows with time rather than with sales volume.
    """

    _STATE_PARTITIONS = "8"

    @property
    def hours(self) -> KeyedTable:
        return self.table(
            "hourly_sales", ["hour_start", "payment_method"], "year(hour_start)"
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        # Limit shuffle partitions: each has its own state store, which is committed on every batch.
        state_conf = {"spark.sql.shuffle.partitions": self._STATE_PARTITIONS}
        return super().start(
            *(with_isolated_session(stream, state_conf) for stream in streams),
            every=every,
        )

    def sink(self, tickets: DataFrame) -> DataStreamWriter:
        hourly_metrics = (
            tickets.filter("ts IS NOT NULL")
            .groupBy(hour_start("ts").alias("hour_start"), "payment_method")
            .agg(count("*").alias("tickets"), sum_or_zero("total").alias("revenue"))
            .withColumn("fee_cost", bround(col("revenue") * fee_rate(self.rules), 2))
        )
        self.hours.open(like=hourly_metrics)
        writer = hourly_metrics.writeStream.outputMode("update")
        return writer.foreachBatch(lambda updates, _: self.hours.upsert(updates))

    def read(self) -> DataFrame:
        return self.hours.read()


class CustomerSummary(StreamingJob):
    """Running purchase summary per customer.

    The stored table is the only state. A state store would duplicate every customer's data.
    """

    _MEASURES = {
        "purchases": "sum",
        "total_spent": "sum",
        "priced": "sum",
        "first_order_ts": "min",
        "last_order_ts": "max",
    }

    @property
    def customers(self) -> KeyedTable:
        return self.table_by_id("customer_summary", "customer_id")

    def sink(self, tickets: DataFrame) -> DataStreamWriter:
        deltas = tickets.filter("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            "1L AS purchases",
            "CAST(coalesce(total, 0) AS DECIMAL(28,2)) AS total_spent",
            "bigint(total IS NOT NULL) AS priced",
            "ts AS first_order_ts",
            "ts AS last_order_ts",
        )
        self.customers.open(like=deltas)
        return deltas.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self.customers.read().select(
            "customer_id",
            "purchases",
            "total_spent",
            coalesce(ratio("total_spent", "priced"), lit(0)).alias("avg_ticket"),
            "first_order_ts",
            "last_order_ts",
        )

    def _store(self, deltas: DataFrame, batch_id: int) -> None:
        self.customers.accumulate(deltas, self._MEASURES, batch_id)


class ProductDemand(StreamingJob):
    """Line count, units and revenue per day and product, from separate ticket and line streams.

    A stream-stream join without a watermark would retain every line in state indefinitely. This
    job instead keeps an append-only table of ticket dates and buffers each line only until its
    ticket arrives.
    """

    _MEASURES = dict.fromkeys(
        ("line_count", "units", "wholesale_units", "revenue"), "sum"
    )

    @property
    def demand(self) -> KeyedTable:
        return self.table(
            "product_demand", ["day", "product_id"], "100 * year(day) + month(day)"
        )

    @property
    def ticket_days(self) -> KeyedTable:
        """The date of each received ticket. May contain duplicates after a batch is replayed."""
        return self.table_by_id("ticket_days", "ticket_id")

    @property
    def waiting(self) -> KeyedTable:
        """Pending lines whose ticket has not arrived, aggregated by ticket and product."""
        return self.table_by_id("waiting_lines", "ticket_id")

    def sink(self, tickets: DataFrame, lines: DataFrame) -> DataStreamWriter:
        headers = tickets.selectExpr(
            "ticket_id", "true AS is_ticket", "to_date(ts) AS day"
        )
        is_wholesale = col("channel") == self.rules.wholesale_channel
        line_items = lines.withColumn("is_wholesale", is_wholesale).selectExpr(
            "ticket_id",
            "false AS is_ticket",
            "product_id",
            "1L AS line_count",
            "coalesce(quantity, 0L) AS units",
            "if(is_wholesale, coalesce(quantity, 0L), 0L) AS wholesale_units",
            f"CAST(coalesce({LINE_REVENUE}, 0) AS DECIMAL(28,2)) AS revenue",
        )
        combined = union_all([headers, line_items])
        self.ticket_days.open(like=headers.drop("is_ticket"))
        self.waiting.open(like=line_items.drop("is_ticket"))
        self.demand.open(like=combined.select(*self.demand.key, *self._MEASURES))
        return combined.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self.demand.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch, updating demand first so pending lines are removed only once counted."""
        if self.waiting.includes(batch_id):
            return
        with cached(batch):
            blocks = self.waiting.blocks_of(batch)
            self.ticket_days.append(batch.filter("is_ticket"))
            new_lines = batch.filter("NOT is_ticket").drop("is_ticket", "day")
            lines = self.waiting.read_blocks(blocks).unionByName(new_lines)
            ticket_days = filter_by_ids(
                self.ticket_days.read_blocks(blocks), lines, "ticket_id"
            ).distinct()
            with cached(self._subtotals(lines, ticket_days)) as subtotals:
                self.demand.accumulate(
                    subtotals.filter("day IS NOT NULL"), self._MEASURES, batch_id
                )
                pending_lines = subtotals.filter("ticket_id IS NOT NULL")
                self.waiting.replace_blocks(blocks, pending_lines, batch_id=batch_id)

    def _subtotals(self, lines: DataFrame, ticket_days: DataFrame) -> DataFrame:
        """Sum lines per product: by ``day`` if matched to a ticket, otherwise by ``ticket_id``."""
        ticket_lookup = ticket_days.withColumn("found", lit(True))
        joined = join_lookup(
            lines, ticket_lookup, "ticket_id", row_key=["product_id", "revenue"]
        )
        pending_ticket_id = expr("if(found, NULL, ticket_id) AS ticket_id")
        return joined.groupBy(pending_ticket_id, "day", "product_id").agg(
            *(F.sum(name).alias(name) for name in self._MEASURES)
        )
