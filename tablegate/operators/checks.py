"""Data quality checks that validate landed feeds against their schema sheets.

Each check scans the lines of all feeds once. Counts are partially aggregated before the shuffle,
so skew across feeds or files has no effect.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    length,
    map_from_entries,
    posexplode,
    size,
    struct,
)

from tablegate.frames import create_local_dataframe
from tablegate.functions.fields import empty_to_null
from tablegate.operators.inspection import (
    RECORD_LEVEL_COLUMN_NO,
    expected_field_count,
    validate_records,
    explode_validation_results,
    reject_reasons,
)
from tablegate.sheets import NON_TEXT_FAMILIES, TypeFamily, SheetColumn
from tablegate.sources.intake import Intake


def header_differences(intake: Intake) -> DataFrame:
    """Return one row per feed, file and zero-based position at which the header differs from the sheet."""
    name_pairs = posexplode(arrays_zip("found_names", "expected_names")).alias(
        "column_no", "pair"
    )
    return (
        intake.headers()
        .select("job_name", "file_path", name_pairs)
        .select(
            "job_name",
            "file_path",
            "column_no",
            empty_to_null(col("pair.found_names")).alias("found_name"),
            col("pair.expected_names").alias("expected_name"),
        )
        .where("found_name IS NULL OR found_name IS DISTINCT FROM expected_name")
    )


def count_defects(
    intake: Intake, families: Collection[TypeFamily] = NON_TEXT_FAMILIES
) -> DataFrame:
    """Count defects by ``job_name`` and ``column_no``.

    Each column with defects gets a ``blank_count`` and an ``invalid_count``. The ``RECORD_LEVEL_COLUMN_NO``
    row holds the feed's totals: ``records``, ``wrong_field_counts`` and ``undecodable``.
    """
    return (
        explode_validation_results(intake, families)
        .groupBy("job_name", "column_no")
        .agg(
            expr("count(*) AS records"),
            expr("count_if(wrong_field_count) AS wrong_field_counts"),
            expr("count_if(is_undecodable) AS undecodable"),
            expr("count_if(is_blank) AS blank_count"),
            expr("count_if(NOT is_blank) AS invalid_count"),
        )
    )


def check_values(intake: Intake, families: Collection[TypeFamily]) -> DataFrame:
    """Count blank and invalid values per feed and column in ``families``. A column fails if it has either."""
    columns_df = declared_columns(intake, lambda column: column.family in families)
    return with_column_counts(columns_df, count_defects(intake, families)).selectExpr(
        "job_name",
        "column_name",
        "records",
        "coalesce(counts.blank_count, 0) AS blank_count",
        "coalesce(counts.invalid_count, 0) AS invalid_count",
        "counts IS NOT NULL AS failed",
    )


def check_text_lengths(intake: Intake) -> DataFrame:
    """Report the maximum observed length and the number of oversized values per feed and length-limited text column."""
    limits = intake.per_feed(
        lambda feed: [
            {"column_no": c.position, "limit": c.max_length}
            for c in feed.sheet.columns
            if _has_max_length(c)
        ],
        "array<struct<column_no: int, limit: int>>",
    )
    length_stats = (
        intake.records()
        .select("job_name", "fields", inline(limits))
        .withColumn("length", length(empty_to_null(get("fields", "column_no"))))
        .groupBy("job_name", "column_no")
        .agg(
            expr("max(length) AS longest"),
            expr("count_if(length > `limit`) AS too_long"),
        )
    )
    return (
        declared_columns(intake, _has_max_length)
        .join(length_stats, ["job_name", "column_no"], "left")
        .selectExpr(
            "job_name",
            "column_name",
            "max_length",
            "longest",
            "coalesce(too_long, 0) AS too_long",
        )
    )


def check_field_counts(intake: Intake) -> DataFrame:
    """Count records whose field count differs from the sheet's, grouped by feed, file and field count."""
    return (
        validate_records(intake, families=())
        .where("wrong_field_count")
        .withColumns(
            {
                "found_fields": size("fields"),
                "expected_fields": expected_field_count(intake),
            }
        )
        .groupBy("job_name", "file_path", "found_fields", "expected_fields")
        .agg(count("*").alias("records"))
    )


def summarize_rejects(intake: Intake) -> DataFrame:
    """Count malformed records by feed and combination of reject reasons."""
    return (
        validate_records(intake)
        .where("is_malformed")
        .groupBy("job_name", reject_reasons().alias("error_details"))
        .agg(count("*").alias("total"))
    )


def score_files(intake: Intake) -> DataFrame:
    """Report header validity and record counts by quality for each feed and file, including empty files."""
    file_columns = ("job_name", "file_id", "file_path", "header_ok")
    validated = validate_records(intake.doubtful()).select(
        *file_columns, "is_malformed", "is_clean"
    )
    results = validated.union(
        intake.cleared_records().selectExpr(
            *file_columns, "false AS is_malformed", "true AS is_clean"
        )
    )
    return (
        results.unionByName(
            intake.files.select(*file_columns), allowMissingColumns=True
        )
        .groupBy(*file_columns)
        .agg(
            expr("count(is_clean) AS records"),
            expr("count_if(is_malformed) AS malformed"),
            expr("count_if(is_clean) AS clean"),
        )
        .selectExpr(
            "job_name",
            "file_path",
            "header_ok",
            "records",
            "malformed",
            "records - malformed - clean AS blank_only",
            "clean",
            "header_ok AND clean = records AS passes",
        )
    )


def declared_columns(
    intake: Intake, predicate: Callable[[SheetColumn], bool] = lambda column: True
) -> DataFrame:
    """Return each feed's sheet columns that match ``predicate``, so reports can include columns without defects."""
    rows = [
        (feed.job_name, column.position, column.name, column.max_length)
        for feed in intake.feeds
        for column in filter(predicate, feed.sheet.columns)
    ]
    return create_local_dataframe(
        intake.spark,
        rows,
        "job_name string, column_no int, column_name string, max_length int",
    )


def with_column_counts(columns_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join each declared column to its feed's ``records`` total and its row of ``counts_df``, as the struct ``counts``."""
    feed_counts = counts_df.groupBy("job_name").agg(
        expr(
            f"max(records) FILTER (WHERE column_no = {RECORD_LEVEL_COLUMN_NO}) AS records"
        ),
        map_from_entries(
            collect_list(struct("column_no", struct(*counts_df.columns)))
        ).alias("by_column"),
    )
    return columns_df.join(feed_counts, "job_name", "left").selectExpr(
        *columns_df.columns,
        "coalesce(records, 0) AS records",
        "by_column[column_no] AS counts",
    )


def _has_max_length(column: SheetColumn) -> bool:
    return column.max_length is not None
