"""Associate feeds with their landed files and read their records."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, get, lit, when

from tablegate.feeds import Feed, ReadOptions
from tablegate.frames import nested_literal, create_local_dataframe, union_all
from tablegate.functions.fields import (
    SPLIT_RULES_TYPE,
    null_marker_to_empty,
    split_fields,
)
from tablegate.functions.text import folder_of
from tablegate.joins import Lookup, build_pushdown_filter
from tablegate.sources.landing import LandingZone, FileListing
from tablegate.sources.records import header_names, read_record_texts, with_fields
from tablegate.storage import escape_glob, scratch_folder

# Each observed metric is evaluated for every record written. Above this many feeds, count from the staged data instead.
MAX_COUNTERS = 32


@dataclass(frozen=True)
class FeedArrivals:
    """Counts of landed files and header mismatches for one feed."""

    files: int = 0
    wrong_headers: int = 0


class Intake:
    """A set of feeds and their files, read in a single scan even when their layouts differ.

    Each row has a ``feed_no``, which is the lookup key for feed-specific settings. This lets a
    check scan the lines once, regardless of the number of feeds in the manifest.

    ``files`` has one row per feed and file: ``feed_no``, ``job_name``, ``file_id``, ``file_path``,
    ``arrived_at`` and ``header_ok``.
    """

    def __init__(
        self,
        listing: FileListing,
        feeds: Mapping[int, Feed],
        files: Lookup,
        routed_df: DataFrame | None = None,
    ) -> None:
        self.listing = listing
        self.spark = files.rows.sparkSession
        self._file_lookup = files
        self._feeds = feeds
        self._routed = routed_df

    @classmethod
    def open(
        cls, landing: LandingZone, feeds: Iterable[Feed], *, check_headers: bool = True
    ) -> Intake:
        """Create an intake by listing the feeds' files. If ``check_headers`` is false, assume all headers are valid."""
        feeds_by_no = dict(enumerate(feeds))
        listing = landing.listing(feed.pattern for feed in feeds_by_no.values())
        header_ok = lit(True)
        if check_headers:
            is_headerless = _is_in_feeds(
                feed_no
                for feed_no, feed in feeds_by_no.items()
                if not feed.options.header
            )
            header_ok = is_headerless | (
                header_names(partial(_split_fields_by_feed, feeds_by_no))
                == _sheet_column_names(feeds_by_no)
            )
        files = union_all(
            assign_files(
                listing.files(headers=check_headers, comment=comment),
                feeds_by_no.values(),
            ).where(feed_filter)
            for comment, feed_filter in _group_feeds_by_option(
                feeds_by_no, lambda options: options.comment
            )
        )
        file_columns = (
            "feed_no",
            "job_name",
            "file_id",
            "file_path",
            "arrived_at",
            header_ok.alias("header_ok"),
        )
        return cls(listing, feeds_by_no, Lookup.of(files.select(*file_columns)))

    @property
    def feeds(self) -> list[Feed]:
        return list(self._feeds.values())

    @property
    def files(self) -> DataFrame:
        return self._file_lookup.rows

    @cached_property
    def arrivals(self) -> Mapping[str, FeedArrivals]:
        """File counts and header mismatch counts, keyed by job name."""
        counts = self._file_lookup.counts("job_name", "header_ok")
        by_job = {
            name: FeedArrivals(
                counts[name, True] + counts[name, False], counts[name, False]
            )
            for name, _ in counts
        }
        return defaultdict(FeedArrivals, by_job)

    @cached_property
    def cleared_counts(self) -> Counter[str]:
        """The number of records excluded from ``doubtful``, keyed by job name."""
        if self._routed is None:
            return Counter()
        return Counter(
            dict(self._routed.where("is_cleared").groupBy("job_name").count().collect())
        )

    def has_values(self, feed: Feed) -> bool:
        """Return whether the feed has a usable schema sheet and at least one file."""
        return feed.sheet.usable and self.arrivals[feed.job_name].files > 0

    def is_readable(self, feed: Feed) -> bool:
        """Return whether the feed has a usable schema sheet, at least one file and no header mismatches."""
        return self.has_values(feed) and self.arrivals[feed.job_name].wrong_headers == 0

    def readable(self) -> Intake:
        return self.only(filter(self.is_readable, self.feeds))

    def only(self, feeds: Iterable[Feed]) -> Intake:
        """Filter the intake to the given feeds, reusing the listing and any cached arrival counts."""
        job_names = {feed.job_name for feed in feeds}
        filtered = copy(self)
        filtered._feeds = {
            feed_no: feed
            for feed_no, feed in self._feeds.items()
            if feed.job_name in job_names
        }
        filtered._file_lookup = self._file_lookup.where(_is_in_feeds(filtered._feeds))
        return filtered

    def where(self, condition: Column) -> Intake:
        """Filter the intake to the files that match ``condition``, keeping all feeds."""
        routed_df = None if self._routed is None else self._routed.where(condition)
        return Intake(
            self.listing, self._feeds, self._file_lookup.where(condition), routed_df
        )

    def among(self, files: DataFrame) -> Intake:
        """Semi-join the intake's files with ``files`` on ``job_name`` and ``file_path``, keeping all feeds."""
        join_keys = ["job_name", "file_path"]
        matched_files = Lookup.of(self.files.join(files, join_keys, "left_semi"))
        routed_df = self._routed
        if routed_df is not None:
            routed_df = routed_df.where(
                build_pushdown_filter(matched_files.rows, "file_id")
            ).join(matched_files.rows, join_keys, "left_semi")
        return Intake(self.listing, self._feeds, matched_files, routed_df)

    def with_line_numbers(self) -> Intake:
        """Return an intake whose ``line_no`` is the line number within the file, regardless of input splits."""
        return Intake(
            self.listing.with_line_numbers(),
            self._feeds,
            self._file_lookup,
            self._routed,
        )

    def routed(
        self,
        precheck: Callable[[Intake], Column] = lambda _: lit(False),
        *,
        count_cleared: bool = False,
    ) -> Intake:
        """Return an intake in which each feed that ``has_values`` can be read without scanning the others.

        Separate files already allow this. An archive is scanned once and staged as Parquet, partitioned by feed.
        The same write separates records that pass ``precheck`` (cleared) from the ``doubtful`` ones. With
        ``count_cleared``, it also collects ``cleared_counts``, unless there are more than ``MAX_COUNTERS`` feeds.
        """
        feeds = list(filter(self.has_values, self.feeds))
        if not self.listing.mixes_files or len(feeds) < 2:
            return self
        source = self.only(feeds)
        staging_dir = scratch_folder(self.spark, "routed")
        # Keep job_name out of the write's sort, since it can be derived from the feed_no partition column.
        records = (
            source.record_texts()
            .drop("job_name")
            .withColumn("is_cleared", precheck(source))
        )
        observation = (
            Observation() if count_cleared and len(feeds) <= MAX_COUNTERS else None
        )
        if observation:
            # Do not shuffle after observe(): retried tasks are counted exactly once only in a job's final stage.
            metrics = (
                expr(f"count_if(feed_no = {n} AND is_cleared)").alias(str(n))
                for n in source._feeds
            )
            records = records.observe(observation, *metrics)
        records.write.partitionBy("feed_no", "is_cleared").parquet(staging_dir)

        staged_df = self.spark.read.schema(records.schema).parquet(
            escape_glob(staging_dir)
        )
        job_name = source.per_feed(lambda feed: feed.job_name, "string")
        routed_intake = Intake(
            self.listing,
            self._feeds,
            self._file_lookup,
            staged_df.withColumn("job_name", job_name),
        )
        routed_intake.arrivals = self.arrivals
        if observation:
            routed_intake.cleared_counts = Counter()
            for feed_no, count in observation.get.items():
                routed_intake.cleared_counts[
                    self._feeds[int(feed_no)].job_name
                ] += count
        return routed_intake

    def doubtful(self) -> Intake:
        """Return an intake with the same files, excluding records that passed the precheck in ``routed``."""
        if self._routed is None:
            return self
        return Intake(
            self.listing,
            self._feeds,
            self._file_lookup,
            self._routed.where("NOT is_cleared"),
        )

    def cleared_records(self) -> DataFrame:
        """Return the ``files`` columns for each record excluded from ``doubtful``, without reading the record text."""
        if self._routed is None:
            return self.files.limit(0)
        return (
            self._routed.where(_is_in_feeds(self._feeds))
            .where("is_cleared")
            .select(*self.files.columns)
        )

    def per_feed(self, get_value: Callable[[Feed], object], data_type: str) -> Column:
        """Return a column containing the result of ``get_value`` for each row's feed."""
        return _lookup_by_feed(self._feeds, get_value, data_type)

    def headers(self) -> DataFrame:
        """Return ``files`` with the actual (``found_names``) and expected (``expected_names``) header column names."""

        def with_header_lines(comment: str | None, feed_filter: Column) -> DataFrame:
            header_lines = self.listing.files(comment=comment).select(
                "file_id", "header_line"
            )
            return self._file_lookup.join(
                header_lines, "file_id", even_keys=True
            ).where(feed_filter)

        files = union_all(
            with_header_lines(*group)
            for group in _group_feeds_by_option(
                self._feeds, lambda options: options.comment
            )
        )
        return files.withColumns(
            {
                "found_names": header_names(
                    partial(_split_fields_by_feed, self._feeds)
                ),
                "expected_names": _sheet_column_names(self._feeds),
            }
        )

    def records(self) -> DataFrame:
        """Return one row per feed and record, with the ``files`` columns, position, ``line_text`` and ``fields``."""
        return with_fields(self.record_texts(), self.split)

    def record_texts(self) -> DataFrame:
        """Return ``records`` without parsing their fields. Feeds with the same line options share one scan."""
        if self._routed is not None:
            return self._routed.where(_is_in_feeds(self._feeds)).drop("is_cleared")
        return union_all(
            read_record_texts(
                self.listing, self._file_lookup.where(feed_filter), options
            )
            for options, feed_filter in _group_feeds_by_option(
                self._feeds, _line_options
            )
        )

    def split(self, line: Column) -> Column:
        """Split a record into fields using its feed's dialect, replacing null markers with empty strings."""
        fields = _split_fields_by_feed(self._feeds, line)
        if any(feed.options.null_value for feed in self.feeds):
            return null_marker_to_empty(
                fields, self.per_feed(lambda feed: feed.options.null_value, "string")
            )
        return fields


def assign_files(files: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Join each file to every feed whose pattern it matches, adding ``feed_no`` and ``job_name``.

    The folder is the join key, so each file is only matched against the patterns for its own folder.
    """
    patterns = create_local_dataframe(
        files.sparkSession,
        [
            (feed_no, feed.job_name, feed.pattern.folder, feed.pattern.regex)
            for feed_no, feed in enumerate(feeds)
        ],
        "feed_no int, job_name string, folder string, pattern string",
    )
    return (
        files.withColumn("folder", folder_of(col("file_path")))
        .join(patterns, "folder")
        .where("file_path RLIKE pattern")
        .drop("folder", "pattern")
    )


def _group_feeds_by_option(
    feeds: Mapping[int, Feed], get_key: Callable[[ReadOptions], Hashable]
) -> list[tuple]:
    """Group feeds by ``get_key(feed.options)`` into (key, row filter) pairs. The result is never empty."""
    groups = defaultdict(list)
    for feed_no, feed in feeds.items():
        groups[get_key(feed.options)].append(feed_no)
    return [
        (key, _is_in_feeds(feed_nos))
        for key, feed_nos in (groups or {get_key(ReadOptions()): []}).items()
    ]


def _line_options(options: ReadOptions) -> ReadOptions:
    """Return only the options that determine which lines form a record."""
    return (
        options
        if options.multi_line
        else ReadOptions(header=options.header, comment=options.comment)
    )


def _split_fields_by_feed(feeds: Mapping[int, Feed], line: Column) -> Column:
    """Split a line into fields using its feed's dialect.

    If all feeds share a dialect, its rules are inlined as literals, which makes the generated code much smaller.
    """
    if len({feed.options for feed in feeds.values()}) == 1:
        return next(iter(feeds.values())).options.split(line)
    fields = split_fields(
        line,
        _lookup_by_feed(feeds, lambda feed: feed.options.split_rules, SPLIT_RULES_TYPE),
    )
    for options, feed_filter in _group_feeds_by_option(
        feeds, lambda options: options if options.has_escapes else None
    ):
        if options:
            fields = when(feed_filter, options.split(line)).otherwise(fields)
    return fields


def _is_in_feeds(feed_nos: Iterable[int]) -> Column:
    in_list = ", ".join(map(str, feed_nos))
    return expr(f"feed_no IN ({in_list})" if in_list else "false")


def _lookup_by_feed(
    feeds: Mapping[int, Feed], get_value: Callable[[Feed], object], data_type: str
) -> Column:
    values = [
        get_value(feeds[n]) if n in feeds else None
        for n in range(max(feeds, default=-1) + 1)
    ]
    return get(nested_literal(values, f"array<{data_type}>"), "feed_no")


def _sheet_column_names(feeds: Mapping[int, Feed]) -> Column:
    return _lookup_by_feed(feeds, lambda feed: feed.sheet.names, "array<string>")
