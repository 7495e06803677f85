"""Replay a stored table through a streaming job to backfill the job's tables from historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tablegate.storage import Storage, escape_glob, scratch_folder

StartQueries = Callable[[], Sequence[StreamingQuery]]

DEFAULT_INCREMENTS = 3


class TableReplay:
    """Replays a table's rows unchanged as a ``stream``, one increment at a time.

    Rows are hash-partitioned into increments by ``keys``, so increments are evenly sized and not ordered by time.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], increments: int = DEFAULT_INCREMENTS
    ) -> None:
        spark = rows.sparkSession
        folder = scratch_folder(spark, "replay")
        self._storage = Storage(spark)
        self._inbox = f"{folder}/inbox"
        increment = pmod(xxhash64(*keys), lit(increments))
        rows.withColumn("increment", increment).write.partitionBy("increment").parquet(
            f"{folder}/waiting"
        )
        self._waiting = list(self._storage.children(f"{folder}/waiting").values())
        files_per_increment = max(
            (self._storage.count(f"{escape_glob(path)}/*") for path in self._waiting),
            default=1,
        )
        self._storage.write_text(f"{self._inbox}/_OPEN")
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_increment
        )
        self.stream = reader.schema(rows.schema).parquet(escape_glob(self._inbox))

    def run(self, start_queries: StartQueries, increments: int | None = None) -> None:
        """Replay the next ``increments`` (by default, all remaining) and run the queries until they have caught up.

        The queries resume from their checkpoints and process about one increment per micro-batch.
        """
        for path in self._waiting[:increments]:
            self._storage.move(path, f"{self._inbox}/{path.rpartition('=')[2]}")
        del self._waiting[:increments]
        queries = start_queries()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
