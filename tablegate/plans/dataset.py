"""Access to the directory of Parquet tables used by the built-in plans."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablegate.errors import UnreadableFeed
from tablegate.feeds import Feed
from tablegate.sinks.warehouse import Warehouse
from tablegate.sources.control import ParquetControl
from tablegate.sources.intake import Intake
from tablegate.sources.landing import (
    ARCHIVED_FILE_SCHEMA,
    ARCHIVED_LINE_SCHEMA,
    ArchiveLanding,
)
from tablegate.sources.tables import StoredTable
from tablegate.storage import scratch_folder

Plan = Callable[[SparkSession, str], DataFrame]

CUSTOMER_SCHEMA = (
    "row_index bigint, customer_id string, first_name string, last_name string, company string, city string,"
    " country string, phone_1 string, phone_2 string, email string, subscription_date date, website string"
)
PERSON_SCHEMA = (
    "row_index bigint, user_id string, first_name string, last_name string, sex string, email string, phone string,"
    " date_of_birth date, job_title string"
)
SCHEMAS = {
    "feed_files": ARCHIVED_FILE_SCHEMA,
    "feed_lines": ARCHIVED_LINE_SCHEMA,
    "subscribers": CUSTOMER_SCHEMA,
    "account_holders": CUSTOMER_SCHEMA,
    "people": PERSON_SCHEMA,
    "ledger_entries": (
        "entry_id bigint, coa string, amt_rpt string, description string, amt_org string, batch_date string,"
        " sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "fund_workbooks": "workbook_id bigint, file_path string, xlsx_bytes binary",
    "desk_workbooks": "workbook_id bigint, file_path string, xlsx_bytes binary",
    "json_exports": "export_id bigint, file_path string, json_text string",
}
# Maps the job name of each previously published feed to its output table.
PUBLISHED_TABLES = {
    "SUBSCRIBERS": "subscribers",
    "ACCOUNT_HOLDERS": "account_holders",
    "PEOPLE": "people",
}


class Dataset:
    """Control tables, archived feed files and published tables, each stored as ``<folder>/<table>.parquet``.

    The dataset directory is treated as read-only. Plans write to new paths under the shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def control(self) -> ParquetControl:
        return ParquetControl(self.spark, self.folder)

    @cached_property
    def landing(self) -> ArchiveLanding:
        return ArchiveLanding.in_folder(self.spark, self.folder)

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> StoredTable:
        return StoredTable(
            self.location(name), schema=StructType.fromDDL(SCHEMAS[name])
        )

    def table(self, name: str) -> DataFrame:
        return self.stored(name).read(self.spark)

    def published_tables(self) -> dict[str, StoredTable]:
        """Return the published tables for rule evaluation, keyed by job name and using their schema sheets' column names."""
        columns_by_job = {
            feed.job_name: feed.sheet.names
            for feed in self.control.named_feeds(PUBLISHED_TABLES)
        }
        return {
            job: replace(self.stored(table), column_names=columns_by_job.get(job, ()))
            for job, table in PUBLISHED_TABLES.items()
        }

    def published_rows(self, job_name: str) -> DataFrame:
        """Read a published table for copying, using its schema sheet's column names, or the stored names if those collide."""
        df = self.published_tables()[job_name].read(self.spark)
        has_unique_columns = len({name.lower() for name in df.columns}) == len(
            df.columns
        )
        return df if has_unique_columns else self.table(PUBLISHED_TABLES[job_name])

    def checkable_feeds(self) -> list[Feed]:
        """Return the enabled feeds that have a usable schema sheet."""
        return [feed for feed in self.control.enabled_feeds() if feed.sheet.usable]

    def intake(self, *, check_headers: bool = True) -> Intake:
        return Intake.open(
            self.landing, self.checkable_feeds(), check_headers=check_headers
        )

    def enabled_feed(self, job_name: str) -> Feed:
        feed = self.control.feed(job_name)
        if not feed.enabled:
            raise UnreadableFeed(f"Feed {job_name} is switched off")
        return feed

    def feed_like(self, job_name: str, schema: str) -> Feed:
        """Return a feed for reading without validation, filling in any types missing from its sheet from ``schema``."""
        feed = self.control.feed(job_name)
        return replace(
            feed, sheet=feed.sheet.completed_from(StructType.fromDDL(schema))
        )

    def new_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names
