"""Streaming jobs, backfilled from the dataset's tables.

Rows are replayed in several increments, and the result is read back from each job's output
tables. Jobs that append stop after the first increment and resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablegate.feeds import Feed
from tablegate.plans.dataset import CUSTOMER_SCHEMA, Dataset, column_names
from tablegate.storage import scratch_folder
from tablegate.streaming.feeds import FeedMonitor, StreamingArchive, QuarantineStream
from tablegate.streaming.ledger import aggregate_daily_quality, deduplicate_entries
from tablegate.streaming.replay import TableReplay, StartQueries
from tablegate.streaming.sinks import StreamTarget
from tablegate.streaming.state import (
    create_large_state_session,
    create_small_state_session,
)


def stream_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid account holder records to a table and quarantine the rest, with exactly-once semantics."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.feed_like("ACCOUNT_HOLDERS", CUSTOMER_SCHEMA)
    replay, archive = _replay_lines(dataset, [feed])
    stream = QuarantineStream(
        spark, feed, _create_stream_target(spark, "account_holders")
    )
    _run_with_restart(replay, lambda: [stream.start(archive)])

    published_df = stream.published().select("*", lit("published"), lit(None))
    quarantined_df = stream.quarantine().select(
        "file_id", "line_no", "record.*", lit("quarantine"), "raw_line"
    )
    return (
        quarantined_df.union(published_df)
        .toDF(
            "file_id",
            "line_no",
            *column_names(CUSTOMER_SCHEMA),
            "destination",
            "raw_line",
        )
        .select(
            "file_id",
            "line_no",
            "destination",
            "row_index",
            "customer_id",
            "subscription_date",
            "raw_line",
        )
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running defect counts per feed to detect loads that would fail before they start."""
    dataset = Dataset(spark, data_dir)
    replay, archive = _replay_lines(dataset, dataset.checkable_feeds())
    monitor = FeedMonitor(
        spark, dataset.checkable_feeds(), _create_stream_target(spark, "feed_defects")
    )
    replay.run(lambda: [monitor.start(archive)])
    return monitor.counts()


def stream_daily_ledger_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts and control totals of ledger entries, with no cutoff for late-arriving data."""
    replay = TableReplay(
        Dataset(create_small_state_session(spark), data_dir).table("ledger_entries"),
        ["entry_id"],
    )
    daily_quality_df = aggregate_daily_quality(replay.stream)
    target = _create_stream_target(spark, "daily_ledger_quality")
    replay.run(lambda: [target.keep_current(daily_quality_df)])
    return target.read(spark, daily_quality_df.schema)


def stream_distinct_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish ledger entries, regardless of how late the duplicates arrive."""
    replay = TableReplay(
        Dataset(create_large_state_session(spark), data_dir).table("ledger_entries"),
        ["entry_id"],
    )
    deduplicated_df = deduplicate_entries(replay.stream)
    target = _create_stream_target(spark, "ledger_entries")
    _run_with_restart(replay, lambda: [target.append_updates(deduplicated_df)])
    return target.read(spark, deduplicated_df.schema)


def _replay_lines(
    dataset: Dataset, feeds: list[Feed]
) -> tuple[TableReplay, StreamingArchive]:
    listing = dataset.landing.listing(feed.pattern for feed in feeds)
    replay = TableReplay(listing.lines(listing.files()), ["file_id", "line_no"])
    return replay, StreamingArchive(replay.stream, dataset.stored("feed_files").read)


def _run_with_restart(replay: TableReplay, start: StartQueries) -> None:
    replay.run(start, increments=1)
    replay.run(start)


def _create_stream_target(spark: SparkSession, name: str) -> StreamTarget:
    return StreamTarget.under(scratch_folder(spark, "stream"), name)
