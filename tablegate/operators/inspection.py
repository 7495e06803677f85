"""Record-level validation, from which all counts, samples and quality gates are derived."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    get,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    rlike,
    size,
    transform,
    when,
)

from tablegate.feeds import Feed
from tablegate.frames import with_column_evaluated_once
from tablegate.functions.text import regex_literal
from tablegate.functions.values import (
    VALUE_PUNCTUATION,
    is_blank,
    get_fast_path_pattern,
    parse_value,
)
from tablegate.sheets import NON_TEXT_FAMILIES, TypeFamily, SheetColumn
from tablegate.sources.intake import Intake

WRONG_FIELD_COUNT = "Wrong field count"
UNDECODABLE = "Undecodable text"
# Sentinel ``column_no`` for record-level results, as opposed to column-level ones.
RECORD_LEVEL_COLUMN_NO = -1

# The label used for each type family in reject reasons.
_REJECT_TYPE_LABELS = {
    TypeFamily.INTEGER: "integer",
    TypeFamily.DECIMAL: "decimal",
    TypeFamily.FLOAT: "decimal",
    TypeFamily.DATE: "date",
    TypeFamily.BIT: "bit",
}


def validate_records(
    intake: Intake,
    families: Collection[TypeFamily] = NON_TEXT_FAMILIES,
    *,
    all_fields: bool = False,
    only_where: Column | None = None,
) -> DataFrame:
    """Validate the intake's records against their sheet columns in ``families``, adding these columns:

    - ``defects``: for each blank or invalid value, in sheet order, its ``column_no``,
      ``column_name``, ``is_blank`` and the ``reason`` to report if it is invalid.
    - ``wrong_field_count``: the record has more or fewer fields than its sheet declares.
    - ``is_undecodable``: it has invalid UTF-8 bytes, which are replaced with U+FFFD in its text.
    - ``is_malformed``: it has either of these errors or an invalid value.
    - ``is_clean``: it is not malformed and has no blank value.

    Most records pass a fast-path regex over the whole line. Only the rest are split and cast, so only
    they have ``fields``, unless ``all_fields`` is set. Records not matching ``only_where`` count as clean.
    """
    records = _precheck_records(intake, families, all_fields, only_where)
    checks = _ValueChecks(intake, families)

    def build_defect(column: Column) -> Column:
        return column.withField(
            "is_blank", is_blank(_get_field_value(column))
        ).dropFields("parser_no")

    defects = transform(F.filter(checks.columns, checks.has_no_value), build_defect)
    return with_column_evaluated_once(
        records, "defects", when(col("is_suspect"), defects).otherwise(array())
    ).selectExpr(
        "*",
        "is_suspect AND (wrong_field_count OR is_undecodable OR array_contains(defects.is_blank, false))"
        " AS is_malformed",
        "NOT (is_suspect AND (wrong_field_count OR is_undecodable OR size(defects) > 0)) AS is_clean",
    )


def explode_validation_results(
    intake: Intake, families: Collection[TypeFamily] = NON_TEXT_FAMILIES
) -> DataFrame:
    """Return validation results as rows for aggregation. Unlike arrays of defects, these compile to a single loop.

    Each record produces a ``RECORD_LEVEL_COLUMN_NO`` row with ``wrong_field_count`` and ``is_undecodable``.
    Each blank or invalid value produces an additional row with its ``column_no`` and ``is_blank``.
    """
    checks = _ValueChecks(intake, families)
    column = col("checked")
    columns_to_check = when(col("is_suspect"), concat(checks.columns, array(lit(None))))
    return (
        _precheck_records(intake, families)
        .withColumn("checked", explode_outer(columns_to_check))
        .where(column.isNull() | checks.has_no_value(column))
        .select(
            "job_name",
            coalesce(column["column_no"], lit(RECORD_LEVEL_COLUMN_NO)).alias(
                "column_no"
            ),
            "wrong_field_count",
            "is_undecodable",
            when(column.isNotNull(), is_blank(_get_field_value(column))).alias(
                "is_blank"
            ),
        )
    )


def passes_at_sight(intake: Intake) -> Column:
    """Return whether a record's raw text passes the fast-path check, so it needs no further validation."""
    return is_valid_utf8("line_text") & _matches_clean_pattern(
        intake, NON_TEXT_FAMILIES
    )


def expected_field_count(intake: Intake) -> Column:
    """Return the number of columns declared in the sheet for each row's feed."""
    return intake.per_feed(lambda feed: len(feed.sheet.columns), "int")


def reject_reasons() -> Column:
    """Return a validated record's reject reasons. A wrong field count suppresses value errors, as fields may be shifted."""
    value_errors = expr(
        "array_join(filter(defects, defect -> NOT defect.is_blank).reason, ', ')"
    )
    encoding_error = when(col("is_undecodable"), UNDECODABLE)
    return encoding_error.when(col("wrong_field_count"), WRONG_FIELD_COUNT).otherwise(
        value_errors
    )


def _precheck_records(
    intake: Intake,
    families: Collection[TypeFamily],
    all_fields: bool = False,
    only_where: Column | None = None,
) -> DataFrame:
    """Return the records with ``is_undecodable``, ``is_suspect``, ``fields`` and ``wrong_field_count`` added."""
    fails_fast_path = col("is_undecodable") | ~_matches_clean_pattern(intake, families)
    is_suspect = col("is_suspect")
    fields = intake.split(col("line_text"))
    records = intake.record_texts().withColumns(
        {
            "is_undecodable": ~is_valid_utf8("line_text"),
            "line_text": make_valid_utf8("line_text"),
        }
    )
    records = with_column_evaluated_once(
        records,
        "is_suspect",
        fails_fast_path if only_where is None else only_where & fails_fast_path,
    )
    records = with_column_evaluated_once(
        records, "fields", fields if all_fields else when(is_suspect, fields)
    )
    return records.withColumn(
        "wrong_field_count",
        is_suspect & (size("fields") != expected_field_count(intake)),
    )


def _matches_clean_pattern(intake: Intake, families: Collection[TypeFamily]) -> Column:
    """Return whether a line has the expected field count and only fast-path values. Identical layouts share a regex."""

    def build_pattern(feed: Feed) -> str | None:
        options = feed.options
        if any(
            c.isalnum() or c in VALUE_PUNCTUATION
            for c in options.delimiter + options.quote
        ):
            return None
        not_null_lookahead = (
            f"(?!{regex_literal(options.null_value)})" if options.null_value else ""
        )
        field_patterns = [
            (
                not_null_lookahead
                + get_fast_path_pattern(column.data_type, *options.formats)
                if column.family in families
                else None
            )
            for column in feed.sheet.columns
        ]
        return options.record_pattern(field_patterns) if field_patterns else None

    patterns = list(dict.fromkeys(map(build_pattern, intake.feeds)))
    pattern_no = intake.per_feed(
        lambda feed: patterns.index(build_pattern(feed)), "int"
    )
    line = col("line_text")
    branches = (
        when(pattern_no == n, rlike(line, lit(pattern)))
        for n, pattern in enumerate(patterns)
        if pattern
    )
    return coalesce(*branches, lit(False))


class _ValueChecks:
    """The ``columns`` to validate for each row's feed, stored as data so a check needs one branch per distinct type."""

    def __init__(self, intake: Intake, families: Collection[TypeFamily]) -> None:
        parsers = (
            (c.data_type, *f.options.formats)
            for f in intake.feeds
            for c in f.sheet.columns_of(families)
        )
        self._parsers = list(dict.fromkeys(parsers))
        self.columns = intake.per_feed(
            lambda feed: [
                self._describe(column, feed)
                for column in feed.sheet.columns_of(families)
            ],
            "array<struct<column_no: int, column_name: string, reason: string, parser_no: int>>",
        )

    def has_no_value(self, column: Column) -> Column:
        raw_value = _get_field_value(column)
        parser_no = column["parser_no"]
        branches = (
            when(parser_no == n, isnull(parse_value(raw_value, *parser_args)))
            for n, parser_args in enumerate(self._parsers)
        )
        return coalesce(*branches, lit(False))

    def _describe(self, column: SheetColumn, feed: Feed) -> dict:
        return {
            "column_no": column.position,
            "column_name": column.name,
            "reason": f"{column.name}: Invalid {_REJECT_TYPE_LABELS[column.family]}",
            "parser_no": self._parsers.index((column.data_type, *feed.options.formats)),
        }


def _get_field_value(column: Column) -> Column:
    return get("fields", column["column_no"])
