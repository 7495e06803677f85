"""The warehouse directory that load jobs publish to.

    tables/<name>              published tables, as plain directories of Snappy Parquet or gzip text
    quarantine/<name>          quarantined records, with their diagnostics
    rejects/job_name=<name>    a sample of malformed records, as one pipe-delimited file
    reports/<name>             load audits and rule reports, appended on each run
    staging/                   uncommitted writes, and empty directories left by completed commits
    committed/<version>/       committed versions pending a move to their final paths
    replaced/                  previous table versions

Any number of staged tables are committed atomically by one rename into ``committed``, then moved to
their final paths. Readers check ``committed`` first, so after a crash at any point they see either all
old versions or all new ones. The next commit to any of those tables completes the pending moves.

This module never reads or deletes anything under ``staging`` or ``replaced``. Expire both with the
storage system's retention rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from tablegate.feeds import TableFormat
from tablegate.frames import create_local_dataframe
from tablegate.sessions import map_concurrently
from tablegate.sinks.files import (
    export_options,
    write_delimited,
    write_gzip_delimited,
    write_parquet,
)
from tablegate.sources.tables import StoredTable
from tablegate.storage import Storage, escape_glob

REJECT_SCHEMA = (
    "reject_no int, malformed_total bigint, file_path string, raw_line string, reasons string, error_details string,"
    " job_name string"
)
# Delimited text has no embedded schema, so gzip tables store theirs in this sidecar file.
_SCHEMA_FILE = "_SCHEMA.json"


class Warehouse:
    """Published tables and their quarantined records, rejects and reports, under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._rejects_folder = f"{self.root}/rejects"
        self._storage = Storage(spark)

    def location(self, name: str) -> str:
        """Return the path of a table's latest committed version."""
        pending_paths = self._unplaced(f"tables/{encode_folder_name(name)}")
        return pending_paths[-1] if pending_paths else self._path("tables", name)

    def has_table(self, name: str) -> bool:
        return self._storage.exists(self.location(name))

    def read(self, name: str) -> DataFrame:
        return self._stored(self.location(name)).read(self.spark)

    def tables(self) -> dict[str, StoredTable]:
        """Return all published tables by name, each with its own storage format."""
        pending_paths = self._unplaced("tables/*")
        paths = (
            *self._storage.children(f"{self.root}/tables").values(),
            *pending_paths,
        )
        return {unquote(path.rpartition("/")[2]): self._stored(path) for path in paths}

    def tables_over(
        self, fallbacks: Mapping[str, StoredTable]
    ) -> dict[str, StoredTable]:
        """Merge the published tables with ``fallbacks``, keyed by lowercase name. Published tables take precedence."""
        return {
            name.lower(): table
            for name, table in (*fallbacks.items(), *self.tables().items())
        }

    def row_counts(self, names: Iterable[str]) -> dict[str, int | None]:
        """Return each table's current row count, or None for tables that don't exist."""

        def count_rows(name: str) -> tuple[str, int | None]:
            return name, self.read(name).count() if self.has_table(name) else None

        return dict(map_concurrently(self.spark, count_rows, names))

    def stage(
        self,
        name: str,
        df: DataFrame,
        max_files: int | None = None,
        table_format: TableFormat = TableFormat.PARQUET,
    ) -> StoredTable:
        """Write a table's next version to staging, invisible to readers. ``df`` may derive from the current version."""
        staging_path = f"{self._path('staging', name)}-{_generate_version_id()}"
        if table_format == TableFormat.PARQUET:
            return write_parquet(df, staging_path, max_files)
        staged = write_gzip_delimited(df, staging_path, max_files)
        self._storage.write_text(f"{staging_path}/{_SCHEMA_FILE}", df.schema.json())
        return staged

    def commit(
        self, name: str, staged: StoredTable, run_id: str | None = None
    ) -> StoredTable:
        """Commit a staged version of a table, recording ``run_id`` in a marker file if given."""
        if run_id is not None:
            self._storage.write_text(f"{staged.location}/{_run_marker(run_id)}")
        return self.commit_together({name: staged})[0]

    def commit_together(self, staged: Mapping[str, StoredTable]) -> list[StoredTable]:
        """Commit several staged tables atomically, so readers never see a mix of old and new versions."""
        return self._commit(
            {
                f"tables/{encode_folder_name(name)}": table
                for name, table in staged.items()
            }
        )

    def publish(
        self, name: str, df: DataFrame, max_files: int | None = None
    ) -> StoredTable:
        """Overwrite a table atomically. If the write fails, the existing table is unchanged."""
        return self.commit(name, self.stage(name, df, max_files))

    def published_by(self, name: str, run_id: str) -> bool:
        """Return whether the given run published the table's current version."""
        return self._storage.exists(f"{self.location(name)}/{_run_marker(run_id)}")

    def commit_with_quarantine(
        self, name: str, staged: StoredTable, quarantine: StoredTable
    ) -> list[StoredTable]:
        """Commit a table and its quarantine table atomically, and return both."""
        return self._commit(
            {
                f"tables/{encode_folder_name(name)}": staged,
                f"quarantine/{encode_folder_name(name)}": quarantine,
            }
        )

    def clear_rejects(self, job_names: Collection[str]) -> None:
        """Overwrite these feeds' rejects from previous runs with header-only files."""
        folders = self._storage.children(self._rejects_folder)
        if stale := [
            path
            for name, path in folders.items()
            if unquote(name.removeprefix("job_name=")) in job_names
        ]:
            empty_df = create_local_dataframe(self.spark, [], REJECT_SCHEMA).drop(
                "job_name"
            )
            map_concurrently(self.spark, partial(write_delimited, empty_df), stale)

    def write_rejects(self, rejects_df: DataFrame) -> None:
        """Overwrite the reject partition of each feed in ``rejects_df``. Other partitions are unchanged."""
        sorted_df = rejects_df.repartition("job_name").sortWithinPartitions(
            "job_name", "reject_no"
        )
        (
            sorted_df.select(*StructType.fromDDL(REJECT_SCHEMA).names)
            .write.partitionBy("job_name")
            .options(**export_options(), partitionOverwriteMode="dynamic")
            .csv(self._rejects_folder, mode="overwrite")
        )

    def rejects(self) -> DataFrame:
        """Read the current rejects for all feeds."""
        folders = (
            [escape_glob(self._rejects_folder)]
            if self._storage.exists(self._rejects_folder)
            else []
        )
        return self.spark.read.options(**export_options(), multiLine=True).csv(
            folders, REJECT_SCHEMA
        )

    def append_report(self, name: str, report_df: DataFrame, run_id: str) -> None:
        """Append a run's report. Each append uses its own directory, so batches can run concurrently."""
        output_df = report_df.withColumns(
            {"run_id": lit(run_id), "reported_at": current_timestamp()}
        )
        output_df.coalesce(1).write.parquet(
            f"{self._path('reports', name)}/{_generate_version_id()}"
        )

    def reports(self, name: str) -> DataFrame:
        return StoredTable(
            self._path("reports", name), options={"recursiveFileLookup": "true"}
        ).read(self.spark)

    def _commit(self, staged: Mapping[str, StoredTable]) -> list[StoredTable]:
        """Commit tables atomically. ``staged`` is keyed by destination path, relative to the warehouse root."""
        for rel_path in staged:
            for pending_path in self._unplaced(rel_path):
                self._move_into_place(pending_path.split("/")[-3])
        version = _generate_version_id()
        for rel_path, table in staged.items():
            self._storage.move(
                table.location, f"{self.root}/staging/{version}/{rel_path}"
            )
        if staged:
            self._storage.move(
                f"{self.root}/staging/{version}", f"{self.root}/committed/{version}"
            )
            self._move_into_place(version)
        return [
            replace(table, location=f"{self.root}/{rel_path}")
            for rel_path, table in staged.items()
        ]

    def _move_into_place(self, version: str) -> None:
        """Move a commit's tables to their final paths.

        All old versions are archived first, so clients that read the directories directly never see mixed versions.
        """
        folder = f"{self.root}/committed/{version}"
        rel_paths = [
            "/".join(path.split("/")[-2:])
            for path in self._storage.glob(f"{escape_glob(folder)}/*/*")
        ]
        for rel_path in rel_paths:
            if self._storage.exists(f"{self.root}/{rel_path}"):
                self._storage.move(
                    f"{self.root}/{rel_path}",
                    f"{self.root}/replaced/{rel_path}/{version}",
                )
        for rel_path in rel_paths:
            self._storage.move(f"{folder}/{rel_path}", f"{self.root}/{rel_path}")
        self._storage.move(folder, f"{self.root}/staging/{version}")

    def _unplaced(self, rel_path: str) -> list[str]:
        """Return the paths of committed versions not yet moved to ``rel_path``, oldest first."""
        return self._storage.glob(f"{escape_glob(self.root)}/committed/*/{rel_path}")

    def _stored(self, folder: str) -> StoredTable:
        if not self._storage.exists(f"{folder}/{_SCHEMA_FILE}"):
            return StoredTable(folder)
        schema = StructType.fromJson(
            json.loads(self._storage.read_text(f"{folder}/{_SCHEMA_FILE}"))
        )
        return StoredTable.delimited(folder, schema, **export_options())

    def _path(self, subdir: str, name: str) -> str:
        return f"{self.root}/{subdir}/{encode_folder_name(name)}"


def encode_folder_name(name: str) -> str:
    """Percent-encode a name from the manifest to prevent path traversal and hidden directories."""
    if not name:
        raise ValueError("A table needs a name")
    encoded = quote(name, safe="")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded


def _generate_version_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def _run_marker(run_id: str) -> str:
    return f"_RUN_{quote(run_id, safe='')}"
