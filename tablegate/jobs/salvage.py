"""Loads that write a feed's valid records and exclude invalid ones instead of failing the whole table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

from tablegate.errors import TablegateError, UnreadableFeed
from tablegate.feeds import Feed
from tablegate.frames import materialize
from tablegate.functions.text import named
from tablegate.jobs.gate import find_read_errors
from tablegate.operators.inspection import validate_records
from tablegate.operators.reconcile import latest_per_key, upsert
from tablegate.sessions import run_concurrently
from tablegate.sinks.warehouse import Warehouse
from tablegate.sources.intake import Intake
from tablegate.sources.landing import LandingZone
from tablegate.sources.scans import typed_columns
from tablegate.sources.tables import StoredTable

DIAGNOSTICS_SCHEMA = (
    "file_id bigint, file_path string, line_no bigint, raw_line string, header_ok boolean, wrong_field_count boolean,"
    " is_undecodable boolean, is_malformed boolean, bad_columns array<string>"
)

_RECENCY_COLUMNS = ("arrived_at", "file_id", "block_no", "line_no")


def load_with_quarantine(
    landing: LandingZone, warehouse: Warehouse, feed: Feed
) -> tuple[StoredTable, StoredTable]:
    """Overwrite a feed's table with its valid records and its quarantine table with the rest. Return both tables.

    Raises ``UnreadableFeed`` before writing anything if the sheet or a header is invalid, or if no file has landed.
    """
    records_df = validate_records(
        _open_readable_feed(landing, feed).with_line_numbers(), all_fields=True
    )
    valid_df = records_df.where("is_clean").select(*typed_columns(feed))
    invalid_df = records_df.where("NOT is_clean").select(
        *diagnostic_columns(), struct(*typed_columns(feed)).alias("record")
    )
    staged = run_concurrently(
        landing.spark,
        partial(
            warehouse.stage, feed.job_name, valid_df, table_format=feed.table_format
        ),
        partial(warehouse.stage, feed.job_name, invalid_df),
    )
    table, quarantine = warehouse.commit_with_quarantine(feed.job_name, *staged)
    return table, quarantine


def merge_feed(
    landing: LandingZone, warehouse: Warehouse, feed: Feed, key: str
) -> StoredTable:
    """Upsert a feed's valid records into its published table, matching columns by position.

    For each key, the last record in the most recently arrived file replaces all existing rows with that key.
    The old table stays readable until the merge completes. Raises ``UnreadableFeed`` like ``load_with_quarantine``.
    """
    if not warehouse.has_table(feed.job_name):
        raise TablegateError(f"There is no table {feed.job_name} to merge into")
    valid_df = validate_records(
        _open_readable_feed(landing, feed), all_fields=True
    ).where("is_clean")
    target_df = warehouse.read(feed.job_name)
    updates_df = valid_df.select(struct(*_RECENCY_COLUMNS), *typed_columns(feed)).toDF(
        "_recency", *target_df.columns
    )
    latest_df = latest_per_key(
        updates_df.where(named(key).isNotNull()), key, ["_recency"]
    )
    merged_df = upsert(target_df, materialize(latest_df, "winners"), key)
    return warehouse.commit(
        feed.job_name,
        warehouse.stage(feed.job_name, merged_df, table_format=feed.table_format),
    )


def diagnostic_columns() -> list[Column]:
    """Return the columns for a record's source location and validation errors, matching ``DIAGNOSTICS_SCHEMA``."""
    return [
        *map(col, ("file_id", "file_path", "line_no")),
        col("line_text").alias("raw_line"),
        *map(col, ("header_ok", "wrong_field_count", "is_undecodable", "is_malformed")),
        col("defects.column_name").alias("bad_columns"),
    ]


def _open_readable_feed(landing: LandingZone, feed: Feed) -> Intake:
    intake = Intake.open(landing, [feed])
    if errors := find_read_errors(intake).get(feed.job_name):
        raise UnreadableFeed("; ".join(errors))
    return intake
