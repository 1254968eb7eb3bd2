"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoopmart import files
from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.sources.keyed_table import IDS_PER_BLOCK, KeyedTable, build_id_block_expr


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming query that maintains tables under ``folder``.

    The checkpoint is stored in the same folder because it is only valid with those tables.
    Restarting a job on its folder resumes from the checkpoint. Spark replays at most the last
    batch, and every job handles a replayed batch without double counting.
    """

    spark: SparkSession
    folder: str
    rules: ShopRules = DEFAULT_RULES
    ids_per_block: int = IDS_PER_BLOCK

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Initialize the job's tables and return the stream writer that populates them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. ``1 minute``), or ``availableNow`` if unset."""
        checkpoint = f"{self.folder}/checkpoint"
        if files.is_missing_or_empty(self.spark, self.folder):
            files.ensure_directory(self.spark, checkpoint)
        elif not files.exists(self.spark, checkpoint):
            raise RuntimeError(
                f"{self.folder} is not empty, yet has no checkpoint to resume from"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(*streams).option("checkpointLocation", checkpoint)
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def table_by_id(self, name: str, id_column: str) -> KeyedTable:
        """Return a job table partitioned into ID blocks, for data that grows with sales volume."""
        return self.table(
            name, [id_column], build_id_block_expr(id_column, self.ids_per_block)
        )

    def table(self, name: str, key: Sequence[str], block_expr: str) -> KeyedTable:
        """Return a keyed table under the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", key, block_expr)
