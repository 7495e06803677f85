"""Validate and load lines as they arrive, using the same validation as the batch loads.

Every micro-batch re-reads the files table. Lines whose file isn't listed yet are parked (buffered)
and retried in each later micro-batch, so a file and its lines may arrive in any order.
A micro-batch commits its results and parked lines atomically, and a restart never repeats a commit.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablegate.feeds import Feed
from tablegate.functions.status import status_column
from tablegate.functions.text import named
from tablegate.jobs.salvage import DIAGNOSTICS_SCHEMA, diagnostic_columns
from tablegate.joins import Lookup
from tablegate.operators.inspection import validate_records
from tablegate.sinks.commits import CommitLog
from tablegate.sources.intake import Intake
from tablegate.sources.landing import (
    ARCHIVED_FILE_SCHEMA,
    ARCHIVED_LINE_SCHEMA,
    ArchiveLanding,
)
from tablegate.sources.scans import typed_columns
from tablegate.storage import escape_glob
from tablegate.streaming.sinks import StreamTarget

_LINE_COLUMNS = ("file_id", "line_no", "line_text")
_DEFECT_COUNT_CONDITIONS = {
    "records": "true",
    "header_records": "NOT header_ok",
    "malformed": "header_ok AND is_malformed",
    "blank_only": "header_ok AND NOT is_malformed AND NOT is_clean",
}
_COUNTS_SCHEMA = ", ".join(
    ["job_name string", *(f"{name} bigint" for name in _DEFECT_COUNT_CONDITIONS)]
)


@dataclass(frozen=True)
class StreamingArchive:
    """A stream of archived ``lines`` and a function that reads the current snapshot of the ``files`` table."""

    lines: DataFrame
    files: Callable[[SparkSession], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> StreamingArchive:
        """The archive that senders append to in the folders ``feed_files.parquet`` and ``feed_lines.parquet``.

        Each newly listed file adds a row without a text to the stream, so that its parked lines are tried at once.
        """
        files_path, lines_path = (
            f"{escape_glob(folder)}/feed_{name}.parquet" for name in ("files", "lines")
        )
        file_events = spark.readStream.schema("file_id bigint").parquet(files_path)
        stream = spark.readStream.schema(ARCHIVED_LINE_SCHEMA).parquet(lines_path)
        return cls(
            stream.unionByName(file_events, allowMissingColumns=True),
            lambda session: session.read.schema(ARCHIVED_FILE_SCHEMA).parquet(
                files_path
            ),
        )


class FeedStream(ABC):
    """Base class for streaming jobs that process each record of the given feeds exactly once."""

    def __init__(
        self, spark: SparkSession, feeds: Sequence[Feed], target: StreamTarget
    ) -> None:
        self._feeds = feeds
        self._target = target
        self._log = CommitLog(spark, target.table)

    def start(self, archive: StreamingArchive) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self._log.has(batch_id):
                return
            lines = self.parked().unionByName(
                batch.select(*_LINE_COLUMNS).where("line_text IS NOT NULL")
            )
            files = Lookup.of(archive.files(self._log.spark))
            with self._log.writing(batch_id) as folder:
                files.select("file_id").join_many(
                    lines, "file_id", "left_anti"
                ).write.parquet(f"{folder}/parked")
                self._write(
                    Intake.open(ArchiveLanding(files.rows, lines), self._feeds), folder
                )

        return self._target.for_each_batch(archive.lines, process_batch)

    def parked(self) -> DataFrame:
        """Return the buffered lines whose file is not yet in the files table."""
        return self._log.read_last("parked", ARCHIVED_LINE_SCHEMA)

    @abstractmethod
    def _write(self, intake: Intake, folder: str) -> None:
        """Write the results of one micro-batch under its commit folder."""


class QuarantineStream(FeedStream):
    """Publishes valid records from files with a matching header, and quarantines all other records."""

    def __init__(self, spark: SparkSession, feed: Feed, target: StreamTarget) -> None:
        super().__init__(spark, [feed], target)
        self._feed = feed
        self._schema = StructType(
            [
                *StructType.fromDDL("_file_id bigint, _line_no bigint"),
                *feed.sheet.schema,
            ]
        )

    def published(self) -> DataFrame:
        """Return the published typed records, with the lineage columns ``_file_id`` and ``_line_no``."""
        return self._log.read_all("records/_destination=published", self._schema)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, with the same columns as a batch load's quarantine table."""
        schema = StructType([*self._schema]).add(
            "_evidence", StructType.fromDDL(DIAGNOSTICS_SCHEMA)
        )
        df = self._log.read_all("records/_destination=quarantine", schema)
        return df.select(
            "_evidence.*", struct(*map(named, self._feed.sheet.names)).alias("record")
        )

    def _write(self, intake: Intake, folder: str) -> None:
        """Write both tables in a single partitioned write, so each record is validated only once."""
        is_valid = col("is_clean") & col("header_ok")
        records = validate_records(intake, all_fields=True).select(
            col("file_id").alias("_file_id"),
            col("line_no").alias("_line_no"),
            *typed_columns(self._feed),
            when(~is_valid, struct(*diagnostic_columns())).alias("_evidence"),
            when(is_valid, "published").otherwise("quarantine").alias("_destination"),
        )
        records.write.partitionBy("_destination").parquet(
            f"{folder}/records", compression="snappy"
        )


class FeedMonitor(FeedStream):
    """Maintains running record counts per feed. Each micro-batch shuffles only partial aggregates."""

    def counts(self) -> DataFrame:
        """Return each feed's running record counts by defect type, and the status a load would currently report.

        Records from a file with a mismatched header count as ``header_records`` and as no other defect type.
        """
        counts = self._log.read_last("counts", _COUNTS_SCHEMA)
        return counts.select(
            "*", status_column(expr("header_records + malformed + blank_only = 0"))
        )

    def _write(self, intake: Intake, folder: str) -> None:
        flags = (
            f"bigint({condition}) AS {name}"
            for name, condition in _DEFECT_COUNT_CONDITIONS.items()
        )
        counts = (
            validate_records(intake)
            .selectExpr("job_name", *flags)
            .unionByName(self.counts().drop("status"))
        )
        totals = counts.groupBy("job_name").agg(
            *(F.sum(name).alias(name) for name in _DEFECT_COUNT_CONDITIONS)
        )
        totals.write.parquet(f"{folder}/counts")
