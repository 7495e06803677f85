"""Landing zones backed by file system folders or by archive tables that store files line by line.

Both expose the same files and lines tables, so every check and load works with either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    min_by,
    raise_error,
    row_number,
    struct,
    when,
)

from tablegate.errors import FILES_CHANGED_MESSAGE
from tablegate.feeds import Pattern
from tablegate.frames import create_local_dataframe
from tablegate.functions.dates import to_utc_timestamp_ntz
from tablegate.functions.fields import is_comment
from tablegate.joins import Lookup, build_pushdown_filter
from tablegate.sources.text_files import (
    read_first_uncommented_lines,
    read_lines_after_first,
    list_files,
)
from tablegate.storage import Storage, escape_glob

ARCHIVED_FILE_SCHEMA = "file_id bigint, file_path string, header_line string, line_ending string, arrived_at timestamp_ntz"
ARCHIVED_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

# Number of low bits in block_no that hold an input split's byte offset. The high bits hold the part number.
_OFFSET_BITS = 42


class FileListing(ABC):
    """A point-in-time snapshot of landed files. Files that arrive between a check and a load are excluded.

    If ``comment`` is set, lines with that prefix are skipped and each file's first non-comment line is its header.
    """

    # Whether reading a subset of the files can cost as much as a full scan.
    mixes_files = False

    @abstractmethod
    def files(self, *, headers: bool = True, comment: str | None = None) -> DataFrame:
        """Return one row per file: ``file_id``, ``file_path``, ``arrived_at`` and optionally ``header_line``."""

    @abstractmethod
    def lines(
        self, files: DataFrame | None = None, comment: str | None = None
    ) -> DataFrame:
        """Return one row per line after the header: ``file_id``, ``block_no``, ``line_no`` and ``line_text``.

        Within a file, lines are ordered by ``block_no`` and then ``line_no``. Both may have gaps.
        The ``file_id`` values in ``files`` are used to prune the scan, but other files may still be included.
        """

    def with_line_numbers(self) -> FileListing:
        """Return a listing with ``block_no`` 0 and file-level line numbers. This may require an extra scan."""
        return self


class LandingZone(ABC):
    """A location where upstream systems deliver delimited files."""

    spark: SparkSession

    @abstractmethod
    def listing(self, patterns: Iterable[Pattern]) -> FileListing:
        """List the files that currently match any of the patterns."""


def matches_any(patterns: Iterable[Pattern]) -> Column:
    """Return a predicate that is true when ``file_path`` matches any of the patterns."""
    combined_regex = "|".join(pattern.regex for pattern in patterns)
    return col("file_path").rlike(combined_regex) if combined_regex else lit(False)


class ArchiveLanding(LandingZone, FileListing):
    """A landing zone backed by a files table and a lines table."""

    mixes_files = True

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self.spark = files.sparkSession
        self._files = files
        self._lines = lines
        self._late_headers: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> ArchiveLanding:
        """The archive that a folder holds as ``feed_files.parquet`` and ``feed_lines.parquet``."""
        files = spark.read.schema(ARCHIVED_FILE_SCHEMA).parquet(
            f"{escape_glob(folder)}/feed_files.parquet"
        )
        lines = spark.read.schema(ARCHIVED_LINE_SCHEMA).parquet(
            f"{escape_glob(folder)}/feed_lines.parquet"
        )
        return cls(files, lines)

    def listing(self, patterns: Iterable[Pattern]) -> ArchiveLanding:
        return ArchiveLanding(self._files.where(matches_any(patterns)), self._lines)

    def files(self, *, headers: bool = True, comment: str | None = None) -> DataFrame:
        if not headers:
            return self._files.drop("header_line")
        if not comment:
            return self._files
        header = when(
            is_comment(col("header_line"), comment), col("line_text")
        ).otherwise(col("header_line"))
        files = self._files.join(self._headers_after(comment), "file_id", "left")
        return files.withColumn("header_line", header).select(*self._files.columns)

    def lines(
        self, files: DataFrame | None = None, comment: str | None = None
    ) -> DataFrame:
        lines = (
            self._lines
            if files is None
            else self._lines.where(build_pushdown_filter(files, "file_id"))
        )
        if comment:
            lines = lines.where(~is_comment(col("line_text"), comment))
            lines = lines.join(
                self._headers_after(comment), ["file_id", "line_no"], "left_anti"
            )
        return lines.selectExpr("file_id", "0L AS block_no", "line_no", "line_text")

    def _headers_after(self, comment: str) -> DataFrame:
        """Return the first non-comment line of each file that starts with a comment."""
        if comment not in self._late_headers:
            commented_files = self._files.where(is_comment(col("header_line"), comment))
            header_lines = (
                self.lines(commented_files)
                .where(~is_comment(col("line_text"), comment))
                .groupBy("file_id")
                .agg(
                    F.min("line_no").alias("line_no"),
                    min_by("line_text", "line_no").alias("line_text"),
                )
            )
            self._late_headers[comment] = Lookup.stored(
                header_lines.join(commented_files, "file_id", "left_semi")
            ).rows
        return self._late_headers[comment]


class FolderLanding(LandingZone):
    """A landing zone backed by plain or compressed files on a file system.

    ``root`` is prepended to the manifest's directories, so one manifest works across environments.
    A folder named like a file, as exported by Spark and Hive, is read as one logical file: its
    part files are concatenated in name order, and each is expected to repeat the header.
    Lines must end in LF or CRLF, and ``encoding`` must encode these characters as ASCII does.
    A file's arrival time is its modification time, and is unknown for empty files.
    """

    def __init__(
        self, spark: SparkSession, root: str = "", encoding: str = "UTF-8"
    ) -> None:
        self.spark = spark
        self._root = root.rstrip("/")
        self._encoding = encoding

    def listing(self, patterns: Iterable[Pattern]) -> FileListing:
        patterns, storage = list(patterns), Storage(self.spark)
        folders = create_local_dataframe(
            self.spark,
            {
                (
                    storage.qualify(self._root + p.folder or ".").rstrip("/"),
                    p.folder,
                    p.depth,
                )
                for p in patterns
            },
            "ancestor string, folder string, depth int",
        )
        # A part's logical file path is the pattern's folder plus the next `depth` segments of the part's path.
        ancestors = (
            "transform(split(path, '/'), (step, n) -> substring_index(path, '/', n))"
        )
        file_path = (
            "folder || substring_index(substr(path, length(ancestor) + 2), '/', depth)"
        )
        parts = (
            list_files(
                self.spark,
                [escape_glob(self._root) + pattern.glob for pattern in patterns],
                self._encoding,
            )
            .withColumn("ancestor", explode(expr(ancestors)))
            .join(folders, "ancestor")
            .withColumn("file_path", expr(file_path))
            .where(matches_any(patterns))
            .drop(*folders.columns)
        )
        file_window = Window.partitionBy("file_path")
        parts_with_metadata = parts.withColumns(
            {
                "file_id": F.min("place").over(file_window),
                "arrived_at": to_utc_timestamp_ntz(
                    F.max("stamp.modified").over(file_window)
                ),
            }
        )
        return MultipartFileListing.of(parts_with_metadata.distinct(), self._encoding)


@dataclass(frozen=True)
class MultipartFileListing(FileListing):
    """A listing of logical files, each made up of one or more text part files.

    Reading a file that was modified after it was listed raises an error.
    """

    parts: Lookup
    encoding: str
    numbers_lines: bool = False
    late_headers: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, parts: DataFrame, encoding: str) -> MultipartFileListing:
        """Build a listing from ``list_files`` rows with their file's ``file_id``, ``file_path`` and ``arrived_at``."""
        part_no = (
            row_number()
            .over(Window.partitionBy("file_path", "file_id").orderBy("place"))
            .cast("bigint")
            - 1
        )
        return cls(Lookup.of(parts.withColumn("part_no", part_no)), encoding)

    def with_line_numbers(self) -> FileListing:
        return replace(self, numbers_lines=True)

    def files(self, *, headers: bool = True, comment: str | None = None) -> DataFrame:
        """Return one row per logical file. ``header_line`` is null if the file's parts have different headers."""
        parts = self.parts.rows
        file_columns = ("file_id", "file_path", "arrived_at")
        if not headers:
            return parts.where("part_no = 0").select(*file_columns)
        if comment:
            parts = parts.join(self._headers_after(comment), "uri", "left").withColumn(
                "first_line", col("line_text")
            )
        common_header = expr(
            "CASE WHEN min(first_line) = max(first_line) THEN min(first_line) END AS header_line"
        )
        return parts.groupBy(*file_columns).agg(common_header)

    def lines(
        self, files: DataFrame | None = None, comment: str | None = None
    ) -> DataFrame:
        parts = (
            self.parts
            if files is None
            else self.parts.where(build_pushdown_filter(files, "file_id"))
        )
        part_lookup = parts.select(
            "uri", "file_id", "part_no", col("stamp").alias("listed_stamp")
        )
        file_changed_error = raise_error(
            concat(lit(f"{FILES_CHANGED_MESSAGE}: "), "uri")
        )
        lines = part_lookup.join_many(
            read_lines_after_first(parts.rows, self.encoding), "uri"
        ).withColumns(
            {
                "block_no": expr(f"shiftleft(part_no, {_OFFSET_BITS}) + split_start"),
                "line_text": when(
                    col("stamp") == col("listed_stamp"), col("line_text")
                ).otherwise(file_changed_error),
            }
        )
        position_exprs = ["block_no", "line_no"]
        if self.numbers_lines:
            lines = _with_split_offsets(lines)
            position_exprs = ["0L AS block_no", "line_no + split_offset AS line_no"]
        if comment:
            headers = self._headers_after(comment).withColumn("split_start", lit(0))
            lines = lines.where(~is_comment(col("line_text"), comment))
            lines = lines.join(headers, ["uri", "split_start", "line_no"], "left_anti")
        return lines.selectExpr("file_id", *position_exprs, "line_text")

    def _headers_after(self, comment: str) -> DataFrame:
        if comment not in self.late_headers:
            header_lines = read_first_uncommented_lines(
                self.parts.rows, self.encoding, comment
            )
            self.late_headers[comment] = Lookup.of(header_lines).rows
        return self.late_headers[comment]


def _with_split_offsets(lines: DataFrame) -> DataFrame:
    """Add ``split_offset``, which converts a line number within an input split to a line number within the file."""
    lines = lines.withColumn("split", struct("file_id", "block_no"))
    split_stats = lines.groupBy("split").agg(
        count("*").alias("size"), F.max("line_no").alias("last")
    )
    cumulative_lines = 1 + F.sum("size").over(
        Window.partitionBy("split.file_id").orderBy("split.block_no")
    )
    offsets = Lookup.stored(
        split_stats.select(
            "split", (cumulative_lines - col("last")).alias("split_offset")
        )
    )
    return offsets.join_many(lines, "split")
