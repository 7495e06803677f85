"""Restore archived files to the file system for downstream delivery or reloading."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    row_number,
    when,
)

from tablegate.feeds import Pattern
from tablegate.joins import Lookup
from tablegate.sources.landing import (
    ArchiveLanding,
    LandingZone,
    FileListing,
    MultipartFileListing,
    matches_any,
)
from tablegate.sources.text_files import list_files
from tablegate.storage import escape_glob

LINES_PER_PART = 250_000


class RestoredLanding(LandingZone):
    """A landing zone of restored files, stored as ``<root>/file_id=<id>/part=<n>``.

    A metadata table maps each file ID to its original path and arrival time. Original file names are never
    used as storage paths, so they may contain characters that the file system does not allow.
    """

    def __init__(self, files: DataFrame, root: str) -> None:
        self.spark = files.sparkSession
        self.files = files.select("file_id", "file_path", "arrived_at")
        self.root = root

    def listing(self, patterns: Iterable[Pattern]) -> FileListing:
        parts = list_files(self.spark, [escape_glob(self.root)], "UTF-8")
        file_id = regexp_extract("path", "/file_id=([^/]+)/part=[^/]+/[^/]+$", 1).cast(
            "bigint"
        )
        matched_files = self.files.where(matches_any(patterns))
        return MultipartFileListing.of(
            parts.withColumn("file_id", file_id).join(matched_files, "file_id"), "UTF-8"
        )


def restore_files(
    archive: ArchiveLanding,
    patterns: Iterable[Pattern],
    root: str,
    lines_per_part: int = LINES_PER_PART,
) -> RestoredLanding:
    """Restore the matching files under the new folder ``root``, preserving their headers and line endings.

    A file may be too large for a single task to write, so each one is written as a folder of ordered
    part files that all repeat the header.
    """
    listing = archive.listing(patterns)
    files = Lookup.of(listing.files())
    file_metadata = files.select("file_id", "header_line", "line_ending")
    # Add a placeholder row per file so that files with no data lines are also restored.
    lines = listing.lines(files.rows).unionByName(
        files.rows.select("file_id"), allowMissingColumns=True
    )
    part = expr(
        f"lpad(CAST(coalesce(line_no, 0) DIV {lines_per_part} AS string), 19, '0')"
    )
    is_first_in_part = (
        row_number().over(Window.partitionBy("file_id", "part").orderBy("line_no")) == 1
    )
    line_end = when(col("line_ending") == "CRLF", "\r").otherwise("")
    header = concat(coalesce("header_line", lit("")), line_end)
    (
        file_metadata.join_many(lines, "file_id")
        .withColumn("part", part)
        .withColumn(
            "text",
            concat_ws(
                "\n", when(is_first_in_part, header), concat("line_text", line_end)
            ),
        )
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "text")
        .write.partitionBy("file_id", "part")
        .text(root)
    )
    return RestoredLanding(files.rows, root)
