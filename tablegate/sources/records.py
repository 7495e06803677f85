"""Read records from a file listing and split them into fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    validate_utf8,
)

from tablegate.feeds import ReadOptions
from tablegate.frames import with_column_evaluated_once
from tablegate.functions.fields import drop_byte_order_mark, is_non_blank_line
from tablegate.joins import Lookup
from tablegate.sources.landing import FileListing
from tablegate.sources.multiline import join_continued_lines


def read_records(
    listing: FileListing, files: Lookup, options: ReadOptions
) -> DataFrame:
    """Return one row per record in ``files``, with the file columns, record position, ``line_text`` and ``fields``."""
    return with_fields(read_record_texts(listing, files, options), options.split_values)


def read_record_texts(
    listing: FileListing, files: Lookup, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read records like ``read_records``, but without ``fields``. ``line_text`` may contain invalid UTF-8."""
    lines = listing.lines(files.rows, options.comment)
    if not options.header:
        non_empty_files = listing.files(comment=options.comment).where(
            "header_line IS NOT NULL"
        )
        first_lines = non_empty_files.join(files.rows, "file_id", "left_semi")
        lines = lines.union(
            first_lines.select("file_id", lit(0), lit(1), _header_line_without_bom())
        )
    if options.multi_line:
        lines = join_continued_lines(lines, options, files=listing.files(headers=False))
    return files.join_many(lines.where(is_non_blank_line(col("line_text"))), "file_id")


def with_fields(
    records: DataFrame, split_line: Callable[[Column], Column]
) -> DataFrame:
    """Add ``fields`` by splitting ``line_text``. Invalid UTF-8 fails the read instead of being silently replaced."""
    validated_records = records.withColumn("line_text", validate_utf8("line_text"))
    return with_column_evaluated_once(
        validated_records, "fields", split_line(col("line_text"))
    )


def header_names(split_line: Callable[[Column], Column]) -> Column:
    """Parse ``header_line`` into an array of column names, which is empty if the file has no header."""
    return coalesce(split_line(make_valid_utf8(_header_line_without_bom())), array())


def _header_line_without_bom() -> Column:
    return drop_byte_order_mark(col("header_line"))
