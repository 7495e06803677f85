"""Tests that streaming output is unaffected by micro-batch boundaries or retries after a crash."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablegate import joins
from tablegate.frames import create_local_dataframe
from tablegate.plans.dataset import SCHEMAS
from tablegate.sinks.files import write_parquet
from tablegate.storage import Storage
from tablegate.streaming import sinks
from tablegate.streaming.feeds import FeedMonitor, StreamingArchive, QuarantineStream
from tablegate.streaming.ledger import (
    ENTRY_DEDUP_COLUMNS,
    aggregate_daily_quality,
    deduplicate_entries,
)
from tablegate.streaming.replay import TableReplay
from tablegate.streaming.sinks import StreamTarget
from tests.builders import archive_landing, feed, collect_sorted_rows

SENT_AT = datetime(2025, 3, 8, 23, 30)


@pytest.fixture
def entries(spark):
    rows = [
        *(("A", "1.50", "re-sent", SENT_AT, timedelta(days=n)) for n in range(12)),
        ("A", "1,50", None, SENT_AT, timedelta(hours=24, microseconds=1)),
        ("A", "1,50", "", SENT_AT, timedelta(hours=-1)),
        *((None, None, None, None, timedelta()) for _ in range(6)),
    ]
    rows_with_ids = [
        (entry_id, coa, amount, text, None, None, sent_at, SENT_AT + delay)
        for entry_id, (coa, amount, text, sent_at, delay) in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, rows_with_ids, SCHEMAS["ledger_entries"]
    ).coalesce(1)


@pytest.mark.parametrize("increments_per_run", [[1], [3], [1, 1, 1]], ids=str)
def test_ledger_output_is_independent_of_batching_and_restarts(
    spark, tmp_path, entries, increments_per_run
):
    replay = TableReplay(entries, ["entry_id"], sum(increments_per_run))
    daily_quality_df = aggregate_daily_quality(replay.stream)
    deduplicated_df = deduplicate_entries(replay.stream)
    daily_target = StreamTarget.under(str(tmp_path), "days")
    entries_target = StreamTarget.under(str(tmp_path), "entries")
    for increments in increments_per_run:
        replay.run(
            lambda: [
                daily_target.keep_current(daily_quality_df),
                entries_target.append_updates(deduplicated_df),
            ],
            increments,
        )
    assert len(list(Path(daily_target.progress).glob("commits/[0-9]"))) == sum(
        increments_per_run
    )
    assert collect_sorted_rows(daily_target.read(spark, daily_quality_df.schema)) == [
        (date(2025, 3, 8), 14, 11, 2, Decimal("18.00"))
    ]
    assert collect_sorted_rows(
        entries_target.read(spark, deduplicated_df.schema)
    ) == collect_sorted_rows(entries.select(*ENTRY_DEDUP_COLUMNS).distinct())


def test_retry_after_uncommitted_write_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch, entries
):
    def write_and_crash(*args):
        write_parquet(*args)
        raise RuntimeError("lost before the commit")

    source_path = str(tmp_path / "inbox")
    entries.write.parquet(source_path)
    deduplicated_df = deduplicate_entries(
        spark.readStream.schema(entries.schema).parquet(source_path)
    )
    target = StreamTarget.under(str(tmp_path), "entries")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "write_parquet", write_and_crash)
        target.append_updates(deduplicated_df).awaitTermination()

    entries.write.mode("append").parquet(source_path)
    target.append_updates(deduplicated_df).awaitTermination()
    assert collect_sorted_rows(
        target.read(spark, deduplicated_df.schema)
    ) == collect_sorted_rows(entries.select(*ENTRY_DEDUP_COLUMNS).distinct())


def test_empty_stream_produces_empty_table(spark, tmp_path, entries):
    replay = TableReplay(entries.limit(0), ["entry_id"])
    target = StreamTarget.under(str(tmp_path), "days")
    daily_quality_df = aggregate_daily_quality(replay.stream)
    replay.run(lambda: [target.keep_current(daily_quality_df)])
    assert collect_sorted_rows(target.read(spark, daily_quality_df.schema)) == []


ID_NAME_FEED = feed(columns={"Id": "int", "Name": "char"})


def test_feed_streams_publish_quarantine_and_count_records(spark, tmp_path):
    batch_archive = archive_landing(
        spark,
        {
            "sales_1.csv": ["Id|Name", "1|a", "1|a", "|b", "", "x|c"],
            "sales_2.csv": ["id|name", "2|d"],
        },
    )
    replay = TableReplay(batch_archive.lines().coalesce(1), ["file_id", "line_no"])
    archive = StreamingArchive(replay.stream, lambda _: batch_archive.files())
    quarantine_stream = QuarantineStream(
        spark, ID_NAME_FEED, StreamTarget.under(str(tmp_path), "sales")
    )
    monitor = FeedMonitor(
        spark, [ID_NAME_FEED], StreamTarget.under(str(tmp_path), "monitor")
    )

    for _ in range(3):
        replay.run(
            lambda: [quarantine_stream.start(archive), monitor.start(archive)], 1
        )

    assert collect_sorted_rows(quarantine_stream.published()) == [
        (0, 2, 1, "a"),
        (0, 3, 1, "a"),
    ]
    assert collect_sorted_rows(
        quarantine_stream.quarantine().select(
            "raw_line", "header_ok", "bad_columns", "record.Id"
        )
    ) == [
        ("2|d", False, [], 2),
        ("x|c", True, ["Id"], None),
        ("|b", True, ["Id"], None),
    ]
    assert collect_sorted_rows(monitor.counts()) == [("SALES", 5, 1, 1, 1, "Failed")]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends the metadata or lines for a given file ID to an archive folder."""
    batch_archive = archive_landing(
        spark, {f"sales_{n}.csv": ["Id|Name", f"{n}|a"] for n in range(3)}
    )

    def append_to_archive(file_id: int, *table_names: str) -> None:
        for table_name in table_names:
            df = (
                batch_archive.files()
                if table_name == "files"
                else batch_archive.lines()
            ).where(f"file_id = {file_id}")
            df.write.mode("append").parquet(f"{tmp_path}/feed_{table_name}.parquet")

    return append_to_archive


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_handles_late_and_out_of_order_file_metadata_and_lines(
    spark, tmp_path, monkeypatch, deliver, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    deliver(0, "files", "lines")
    archive = StreamingArchive.in_folder(spark, str(tmp_path))
    quarantine_stream = QuarantineStream(
        spark, ID_NAME_FEED, StreamTarget.under(str(tmp_path), "sales")
    )
    deliver(1, "files", "lines")
    deliver(2, "lines")
    quarantine_stream.start(archive).awaitTermination()
    assert (
        collect_sorted_rows(quarantine_stream.published().select("Id")),
        collect_sorted_rows(quarantine_stream.parked()),
    ) == ([(0,), (1,)], [(2, 2, "2|a")])

    deliver(2, "files")
    quarantine_stream.start(archive).awaitTermination()
    assert (
        collect_sorted_rows(quarantine_stream.published().select("Id")),
        collect_sorted_rows(quarantine_stream.parked()),
    ) == ([(0,), (1,), (2,)], [])


@pytest.mark.parametrize("after_commit", [False, True])
def test_monitor_stays_readable_and_counts_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, deliver, after_commit
):
    def move_and_crash(*args, original_move=Storage.move):
        if after_commit:
            original_move(*args)
        raise RuntimeError("lost")

    deliver(0, "files", "lines")
    archive = StreamingArchive.in_folder(spark, str(tmp_path))
    monitor = FeedMonitor(
        spark, [ID_NAME_FEED], StreamTarget.under(str(tmp_path), "monitor")
    )
    monitor.start(archive).awaitTermination()
    deliver(1, "files", "lines")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Storage, "move", move_and_crash)
        monitor.start(archive).awaitTermination()
    assert monitor.counts().first().records == 1 + after_commit

    monitor.start(archive).awaitTermination()
    assert collect_sorted_rows(monitor.counts()) == [
        ("SALES", 2, 0, 0, 0, "Successful")
    ]
