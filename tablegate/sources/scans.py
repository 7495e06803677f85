"""Unvalidated scans of a single feed. No record is rejected or dropped; invalid fields become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tablegate.feeds import Feed
from tablegate.functions.fields import field_at
from tablegate.functions.values import parse_value
from tablegate.joins import Lookup
from tablegate.operators.inspection import validate_records
from tablegate.sources.intake import Intake
from tablegate.sources.landing import LandingZone
from tablegate.sources.records import read_records


def typed_columns(feed: Feed) -> list[Column]:
    """Return columns that map a record's ``fields`` by position to the schema sheet's names and types.

    Raises ``InvalidSchemaSheetError`` if the sheet has an unknown type or a duplicate column name.
    """
    feed.sheet.require_usable()
    return [
        parse_value(
            field_at(column.position), column.data_type, *feed.options.formats
        ).alias(column.name)
        for column in feed.sheet.columns
    ]


def scan_typed(
    landing: LandingZone, feed: Feed, lineage: Sequence[str | Column] = ()
) -> DataFrame:
    """Read all files of a feed into one typed DataFrame. Headers are skipped without validation.

    ``lineage`` prepends columns that identify each record's source, such as ``file_path``.
    """
    columns = typed_columns(feed)
    return (
        Intake.open(landing, [feed], check_headers=False)
        .records()
        .select(*lineage, *columns)
    )


def scan_permissive(
    landing: LandingZone, feed: Feed, raw_column: str = "rejected_record"
) -> DataFrame:
    """Read a feed like ``scan_typed``, appending a column with the raw line of each malformed record."""
    columns = typed_columns(feed)
    records = validate_records(
        Intake.open(landing, [feed], check_headers=False), all_fields=True
    )
    return records.select(
        *columns, when(col("is_malformed"), col("line_text")).alias(raw_column)
    )


def scan_text(
    landing: LandingZone, feed: Feed, lineage: Sequence[str | Column] = ()
) -> DataFrame:
    """Read a feed like ``scan_typed``, but keep every column as a raw string."""
    columns = [
        field_at(column.position).alias(column.name) for column in feed.sheet.columns
    ]
    return (
        Intake.open(landing, [feed], check_headers=False)
        .records()
        .select(*lineage, *columns)
    )


def scan_by_header(
    landing: LandingZone, feed: Feed, lineage: Sequence[str | Column] = ()
) -> DataFrame:
    """Read a feed like ``scan_text``, allowing for schema drift between files.

    Columns are resolved by name from each file's header. Missing columns are null, and columns not
    in the schema sheet are dropped. Positions are computed once per file, not per record.
    """
    intake = Intake.open(landing, [feed], check_headers=False)
    files = intake.headers().selectExpr(
        "file_id",
        "file_path",
        "transform(expected_names, name -> CAST(array_position(found_names, name) - 1 AS int)) AS positions",
    )
    columns = [
        field_at(f"positions[{column.position}]").alias(column.name)
        for column in feed.sheet.columns
    ]
    return read_records(intake.listing, Lookup.of(files), feed.options).select(
        *lineage, *columns
    )
