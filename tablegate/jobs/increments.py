"""Incremental loads that append new data to a table without modifying existing rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, unix_date, when
from pyspark.sql.types import StructType

from tablegate.feeds import Feed
from tablegate.functions.dates import timestamp_ntz_literal
from tablegate.functions.text import named
from tablegate.jobs.gate import STRICT, read_validated_rows
from tablegate.operators.checks import score_files
from tablegate.operators.inspection import passes_at_sight
from tablegate.sessions import map_concurrently
from tablegate.sinks.commits import CommitLog
from tablegate.sinks.files import write_parquet
from tablegate.sinks.warehouse import encode_folder_name
from tablegate.sources.intake import Intake
from tablegate.sources.landing import LandingZone
from tablegate.storage import Storage, escape_glob

SOURCE_FILE_COLUMN = "_file_path"

_FILE_REGISTRY_SCHEMA = (
    "job_name string, file_path string, run_no int, status string, records bigint"
)


class IncrementalLoader:
    """Validates each landed file independently and, if it passes, appends it to its feeds' tables exactly once.

    A file registry tracks the status of every processed file by path. Each run commits its rows and
    registry entries atomically, so an interrupted run has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = CommitLog(spark, folder)

    def register(self) -> DataFrame:
        """Return the file registry: ``run_no``, ``status`` ('loaded' or 'refused') and ``records`` per feed and file."""
        return self._log.read_all("register", _FILE_REGISTRY_SCHEMA)

    def table(self, feed: Feed) -> DataFrame:
        """Return the feed's loaded, typed records, each with its source file in ``_file_path``."""
        return self._log.read_all(
            _table_subpath(feed),
            StructType([*feed.sheet.schema]).add(SOURCE_FILE_COLUMN, "string"),
        )

    def run(
        self,
        landing: LandingZone,
        feeds: Iterable[Feed],
        arrived_before: datetime | None = None,
    ) -> int:
        """Ingest unprocessed files for the feeds with a usable schema sheet and return the 1-based run number."""
        step = self._log.steps()
        intake = Intake.open(landing, [feed for feed in feeds if feed.sheet.usable])
        if arrived_before is not None:
            intake = intake.where(
                col("arrived_at") < timestamp_ntz_literal(arrived_before)
            )
        unprocessed_df = intake.files.join(
            self.register(), ["job_name", "file_path"], "left_anti"
        )
        new_intake = intake.among(unprocessed_df).routed(passes_at_sight)
        file_status_df = (
            score_files(new_intake)
            .groupBy("job_name", "file_path")
            .agg(
                lit(step + 1).alias("run_no"),
                expr("IF(bool_and(passes), 'loaded', 'refused') AS status"),
                F.sum("records").alias("records"),
            )
        )
        with self._log.writing(step) as folder:
            registry_df = write_parquet(file_status_df, f"{folder}/register").read(
                self._log.spark
            )
            valid_intake = new_intake.among(
                registry_df.where("status = 'loaded' AND records > 0")
            )

            def append_feed(feed: Feed) -> None:
                # Filtering records by file is only needed if some of the feed's files were excluded.
                source = (
                    new_intake
                    if valid_intake.arrivals[feed.job_name]
                    == new_intake.arrivals[feed.job_name]
                    else valid_intake
                )
                rows = read_validated_rows(
                    source, feed, STRICT, col("file_path").alias(SOURCE_FILE_COLUMN)
                )
                write_parquet(rows, f"{folder}/{_table_subpath(feed)}")

            map_concurrently(
                self._log.spark,
                append_feed,
                filter(valid_intake.has_values, valid_intake.feeds),
            )
        return step + 1


class DailyTable:
    """A Parquet table partitioned by ``batch_day`` that accepts late-arriving rows for any day.

    Writes are append-only, and existing rows are identified by ``key``. A failed run therefore
    leaves earlier rows readable, and a rerun appends only the missing rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, key: str
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType([*schema]).add("batch_day", "date")
        self._key = key

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later runs."""
        paths = (
            [escape_glob(self._folder)]
            if Storage(self._spark).exists(self._folder)
            else []
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def add(self, rows: DataFrame, batch_day: Column) -> None:
        """Append each row to its day's partition unless its key already exists there. Null days get their own partition."""
        incoming_df = rows.withColumn("batch_day", batch_day)
        # The number of distinct days is small enough to collect, and the list enables partition pruning.
        days = [
            value
            for (value,) in incoming_df.select(unix_date("batch_day"))
            .distinct()
            .collect()
        ]
        is_affected = when(isnull("batch_day"), None in days).otherwise(
            unix_date("batch_day").isin(days)
        )
        existing_keys_df = (
            self.read()
            .where(is_affected)
            .select(struct(named(self._key), "batch_day").alias("_stored"))
        )
        new_df = incoming_df.join(
            existing_keys_df,
            struct(named(self._key), "batch_day") == col("_stored"),
            "left_anti",
        )
        # Rebalance to avoid small files while still splitting skewed partitions.
        new_df.hint("rebalance", "batch_day").write.partitionBy("batch_day").parquet(
            self._folder, mode="append"
        )


def _table_subpath(feed: Feed) -> str:
    return f"tables/{encode_folder_name(feed.job_name)}"
