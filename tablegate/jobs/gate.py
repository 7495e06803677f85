"""Validate feeds to determine which can be published. This module writes no data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from tablegate.errors import FILES_CHANGED_MESSAGE
from tablegate.feeds import Feed
from tablegate.frames import create_local_dataframe
from tablegate.functions.fields import field_at
from tablegate.functions.status import status_text
from tablegate.functions.values import is_blank
from tablegate.operators.checks import RECORD_LEVEL_COLUMN_NO, count_defects
from tablegate.sessions import run_concurrently
from tablegate.sheets import NON_TEXT_FAMILIES, TypeFamily
from tablegate.sources.intake import Intake
from tablegate.sources.scans import typed_columns

# Audit check ID and messages. Downstream consumers match on these strings.
STRUCTURE_CHECK_ID = "DQ000001"
PASSED_MESSAGE = "DDL Decimal/Int/Date Data Type Structure Checks Passed."
INVALID_NUMBERS_MESSAGE = "Invalid {name} values (containing only non-numeric characters). Total count: {count}"
INVALID_DATES_MESSAGE = (
    "Invalid {name} values (not in '{date_format}' format). Total count: {count}"
)
FIELD_COUNT_MESSAGE = "Wrong field count. Total count: {count}"
UNDECODABLE_MESSAGE = "Undecodable text. Total count: {count}"
NO_SHEET_MESSAGE = "No usable schema sheet"
NO_FILES_MESSAGE = "No files found"
MISMATCH_MESSAGE = "Mismatched columns: [%s]"
MISMATCH_ITEM = "{'Position': %d, 'CSV Header': %s, 'Schema Header': %s}"
# Sentinel record count reported in the audit for a feed that was not published.
NOT_PUBLISHED = -1

AUDIT_SCHEMA = (
    "batch_name string, job_name string, path string, dq_id string, count_records bigint, message array<string>,"
    " status string, records_checked bigint"
)


@dataclass(frozen=True)
class Gate:
    """The checks a feed must pass. Invalid values that the gate does not check are published as null."""

    families: frozenset[TypeFamily] = NON_TEXT_FAMILIES
    check_headers: bool = True
    check_field_counts: bool = True
    allow_blanks: bool = False


STRICT = Gate()
DECIMALS_ONLY = Gate(
    families=frozenset({TypeFamily.DECIMAL}),
    check_headers=False,
    check_field_counts=False,
)


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a feed. ``records`` is the number of records checked, even if the feed failed."""

    feed: Feed
    problems: tuple[str, ...] = ()
    records: int = 0
    bad_values: int = 0

    @property
    def passed(self) -> bool:
        return not self.problems

    @property
    def status(self) -> str:
        return status_text(self.passed)

    @property
    def audited_records(self) -> int:
        return self.records if self.passed else NOT_PUBLISHED


def validate_feeds(intake: Intake, gate: Gate = STRICT) -> list[ValidationResult]:
    """Validate all feeds of an intake in a single scan. Unreadable feeds fail without their values being read.

    Records that passed the fast-path check during routing are not read again.
    """
    readable_intake = intake.readable()
    read_errors, defect_counts = run_concurrently(
        intake.spark,
        lambda: find_read_errors(intake),
        lambda: (
            count_defects(readable_intake.doubtful(), gate.families).collect()
            if readable_intake.feeds
            else ()
        ),
    )
    counts_by_job = defaultdict(dict)
    for row in defect_counts:
        counts_by_job[row.job_name][row.column_no] = row
    return [
        (
            ValidationResult(feed, read_errors[feed.job_name])
            if feed.job_name in read_errors
            else _validate_values(
                feed,
                counts_by_job[feed.job_name],
                intake.cleared_counts[feed.job_name],
                gate,
            )
        )
        for feed in intake.feeds
    ]


def read_validated_rows(
    intake: Intake, feed: Feed, gate: Gate, *lineage_columns: Column
) -> DataFrame:
    """Return the typed records of a validated feed. A record that no longer passes fails the job that reads it.

    This prevents unvalidated data from being published if the input has changed since validation.
    """
    changed_error = raise_error(
        f"{FILES_CHANGED_MESSAGE}: a record of {feed.job_name} no longer passes"
    )
    records_df = intake.only([feed]).records()
    columns = typed_columns(feed)
    if gate.check_field_counts:
        records_df = records_df.where(
            when(size("fields") == len(columns), True).otherwise(changed_error)
        )
    for column in feed.sheet.columns_of(gate.families):
        on_null = (
            when(~is_blank(field_at(column.position)), changed_error)
            if gate.allow_blanks
            else changed_error
        )
        columns[column.position] = coalesce(columns[column.position], on_null).alias(
            column.name
        )
    return records_df.select(*columns, *lineage_columns)


def find_read_errors(intake: Intake) -> dict[str, tuple[str, ...]]:
    """Return the errors of each unreadable feed by job name: an unusable schema sheet, no files or mismatched headers.

    Only the first file with a header mismatch is detailed here; ``refusal_audit`` lists them all.
    """
    unreadable_feeds = [feed for feed in intake.feeds if not intake.is_readable(feed)]
    first_mismatch_by_job = {}
    if mismatched_feeds := list(filter(intake.has_values, unreadable_feeds)):
        first_mismatch = F.min(struct("path", "message"))
        first_mismatch_by_job = dict(
            _header_mismatch_messages(intake.only(mismatched_feeds))
            .groupBy("job_name")
            .agg(first_mismatch)
            .collect()
        )

    def get_errors(feed: Feed) -> tuple[str, ...]:
        if not intake.has_values(feed):
            return _missing_input_message(feed), *feed.sheet.problems
        file_stats, (path, message) = (
            intake.arrivals[feed.job_name],
            first_mismatch_by_job[feed.job_name],
        )
        return (
            f"Wrong header in {file_stats.wrong_headers} of {file_stats.files} files, first in {path}",
            message,
        )

    return {feed.job_name: get_errors(feed) for feed in unreadable_feeds}


def refusal_audit(intake: Intake) -> DataFrame:
    """Build the audit rows for feeds rejected before value validation.

    A feed with no usable schema sheet or no files gets one row, with its file pattern as ``path``. Other
    feeds get one row per file with a mismatched header, where ``message`` lists every mismatched position.
    """
    missing_input_rows = [
        (feed.job_name, str(feed.pattern), _missing_input_message(feed))
        for feed in intake.feeds
        if not intake.has_values(feed)
    ]
    mismatches_df = _header_mismatch_messages(
        intake.only(filter(intake.has_values, intake.feeds))
    )
    return mismatches_df.union(
        create_local_dataframe(
            intake.spark,
            missing_input_rows,
            "job_name string, path string, message string",
        )
    ).select(
        "job_name",
        "path",
        lit(STRUCTURE_CHECK_ID).alias("dq_id"),
        lit(NOT_PUBLISHED).cast("bigint").alias("count_records"),
        "message",
        lit(status_text(False)).alias("status"),
    )


def build_audit_table(
    spark: SparkSession, results: Iterable[ValidationResult]
) -> DataFrame:
    """Return one audit row per feed: the published record count (-1 on failure), messages and checked record count."""
    rows = [
        (
            result.feed.batch_name,
            result.feed.job_name,
            str(result.feed.pattern),
            STRUCTURE_CHECK_ID,
            result.audited_records,
            list(result.problems) or [PASSED_MESSAGE],
            result.status,
            result.records,
        )
        for result in results
    ]
    return create_local_dataframe(spark, rows, AUDIT_SCHEMA)


def flatten_audit(audit_df: DataFrame) -> DataFrame:
    """Explode an audit into one row per message, numbered from 0 within each feed."""
    messages = posexplode("message").alias("message_no", "message")
    return audit_df.select("job_name", "dq_id", "count_records", messages, "status")


def _validate_values(
    feed: Feed, counts_by_column: dict[int, Row], fast_path_count: int, gate: Gate
) -> ValidationResult:
    if not counts_by_column:
        return ValidationResult(feed, records=fast_path_count)
    errors, bad_value_count = [], 0
    for column in feed.sheet.columns:
        counts = counts_by_column.get(column.position)
        defect_count = (
            counts.invalid_count + (0 if gate.allow_blanks else counts.blank_count)
            if counts
            else 0
        )
        if defect_count:
            template = (
                INVALID_DATES_MESSAGE
                if column.family is TypeFamily.DATE
                else INVALID_NUMBERS_MESSAGE
            )
            errors.append(
                template.format(
                    name=column.name,
                    date_format=feed.options.date_format,
                    count=defect_count,
                )
            )
            bad_value_count += defect_count
    record_counts = counts_by_column[RECORD_LEVEL_COLUMN_NO]
    if gate.check_field_counts and record_counts.wrong_field_counts:
        errors.append(
            FIELD_COUNT_MESSAGE.format(count=record_counts.wrong_field_counts)
        )
    if record_counts.undecodable:
        errors.append(UNDECODABLE_MESSAGE.format(count=record_counts.undecodable))
    return ValidationResult(
        feed, tuple(errors), fast_path_count + record_counts.records, bad_value_count
    )


def _missing_input_message(feed: Feed) -> str:
    return NO_FILES_MESSAGE if feed.sheet.usable else NO_SHEET_MESSAGE


def _header_mismatch_messages(intake: Intake) -> DataFrame:
    def format_name(name: Column) -> Column:
        return when(name != "", concat(lit("'"), name, lit("'"))).otherwise("None")

    def format_mismatch(pair: Column, position: Column) -> Column:
        actual = pair["found_names"]
        expected = pair["expected_names"]
        text = format_string(
            MISMATCH_ITEM, position, format_name(actual), format_name(expected)
        )
        return when(~actual.eqNullSafe(expected), text)

    mismatches = array_join(
        transform(arrays_zip("found_names", "expected_names"), format_mismatch), ", "
    )
    message = format_string(MISMATCH_MESSAGE, mismatches).alias("message")
    return (
        intake.headers()
        .where("NOT header_ok")
        .select("job_name", col("file_path").alias("path"), message)
    )
