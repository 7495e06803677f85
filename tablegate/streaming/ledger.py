"""Streaming transformations of ledger entries. No watermark is set, because late entries must not be dropped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, isnull

from tablegate.functions.dates import seconds_between
from tablegate.functions.text import named
from tablegate.functions.values import parse_amount, sum_amounts

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
# Columns supplied by the producer. A re-sent entry differs only in its ID and arrival time.
ENTRY_DEDUP_COLUMNS = (
    "coa",
    "amt_rpt",
    "description",
    "amt_org",
    "batch_date",
    "sent_at",
)


def aggregate_daily_quality(
    entries: DataFrame, late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Compute entry, late-entry and invalid-amount counts and the exact total by sent date. State is a row per day."""
    delay = seconds_between(col("sent_at"), col("received_at"))
    return (
        entries.where(col("sent_at").isNotNull())
        .withColumn("value", parse_amount(col("amt_rpt")))
        .groupBy(col("sent_at").cast("date").alias("sent_day"))
        .agg(
            count("*").alias("entries"),
            count_if(delay > late_threshold.total_seconds()).alias("late_entries"),
            count_if(isnull("value")).alias("bad_amounts"),
            sum_amounts(col("value")).alias("rpt_total"),
        )
    )


def deduplicate_entries(
    entries: DataFrame, dedup_columns: Sequence[str] = ENTRY_DEDUP_COLUMNS
) -> DataFrame:
    """Deduplicate on ``dedup_columns``, emitting each entry in its first micro-batch. Write with ``append_updates``.

    A streaming ``dropDuplicates`` shuffles all duplicates of an entry to one task, whereas an
    aggregation combines them before the shuffle. This one tracks the timestamps of the first and
    latest micro-batch containing each entry, which are equal only on first arrival. Spark
    checkpoints the micro-batch timestamp, so retries produce the same result.
    """
    return (
        entries.withColumn("batch_time", current_timestamp())
        .groupBy(*map(named, dedup_columns))
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .where("first_seen = last_seen")
        .drop("first_seen", "last_seen")
    )
