"""Idempotent streaming sinks that produce the same table across query stops, restarts and retries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablegate.sinks.commits import CommitLog
from tablegate.sinks.files import write_parquet


@dataclass(frozen=True)
class StreamTarget:
    """A streaming query's Parquet output table and its checkpoint location on shared storage.

    Each micro-batch is one commit in a ``CommitLog``, so readers never see a partial write.
    Without a trigger ``interval`` such as '1 minute', a query processes all available data and then stops.
    """

    table: str
    progress: str
    interval: str | None = None

    @classmethod
    def under(cls, folder: str, name: str, interval: str | None = None) -> StreamTarget:
        """Create a target for the table ``name``, with both its data and its checkpoint under ``folder``."""
        return cls(f"{folder}/{name}", f"{folder}/progress/{name}", interval)

    def for_each_batch(
        self,
        rows: DataFrame,
        action: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        writer = (
            rows.writeStream.option("checkpointLocation", self.progress)
            .outputMode(mode)
            .foreachBatch(action)
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def append_updates(self, updates: DataFrame) -> StreamingQuery:
        """Append the rows that an aggregation updates in each micro-batch."""
        return self.for_each_batch(
            updates,
            lambda batch, batch_id: self._commit(batch, batch_id, "added"),
            "update",
        )

    def keep_current(self, totals: DataFrame) -> StreamingQuery:
        """Write a full snapshot of a small aggregate after each micro-batch."""

        def write_snapshot(batch: DataFrame, batch_id: int) -> None:
            self._commit(batch.hint("rebalance"), batch_id, "current")

        return self.for_each_batch(totals, write_snapshot, "complete")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table written by ``append_updates`` or ``keep_current``. It is empty until the first commit."""
        commit_log = CommitLog(spark, self.table)
        return commit_log.read_last("current", schema).union(
            commit_log.read_all("added", schema)
        )

    def _commit(self, batch: DataFrame, batch_id: int, subfolder: str) -> None:
        """Commit a micro-batch. A retried batch is recomputed, because executing it saves the aggregation state."""
        with CommitLog(batch.sparkSession, self.table).writing(batch_id) as folder:
            write_parquet(batch, f"{folder}/{subfolder}")
