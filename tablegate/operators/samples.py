"""Sample landed records to give data providers error examples and to estimate quality cheaply before a full load."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablegate.frames import create_local_dataframe
from tablegate.functions.fields import field_at
from tablegate.operators.inspection import validate_records, reject_reasons
from tablegate.sheets import TypeFamily
from tablegate.sources.intake import Intake

SAMPLE_SIZE = 100
# Error message attached to every rejected record. Consumers of reject files match on this exact text.
REJECT_NOTICE = "Error DDL please check contents"

_POSITION_COLUMNS = ("file_id", "block_no", "line_no")
_NUM_SHARDS = 1024


def sample_rejects(intake: Intake, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first ``size`` malformed records per feed, with raw lines, reject reasons and the total malformed count."""
    malformed = (
        validate_records(intake.doubtful())
        .where("is_malformed")
        .select(
            "job_name",
            *_POSITION_COLUMNS,
            "file_path",
            "line_text",
            reject_reasons().alias("reasons"),
        )
    )
    return first_n_per_group(malformed, ["job_name"], _POSITION_COLUMNS, size).select(
        "job_name",
        col("sample_no").alias("reject_no"),
        col("total_count").alias("malformed_total"),
        "file_path",
        col("line_text").alias("raw_line"),
        "reasons",
        lit(REJECT_NOTICE).alias("error_details"),
    )


def sample_bad_values(
    intake: Intake, type_families: Collection[TypeFamily], size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` blank or invalid raw values and their total count for each column in ``type_families``."""
    invalid_values = (
        validate_records(intake.doubtful(), type_families)
        .select(
            "job_name", *_POSITION_COLUMNS, "file_path", "fields", inline("defects")
        )
        .select(
            "job_name",
            "column_name",
            *_POSITION_COLUMNS,
            "file_path",
            field_at("column_no").alias("raw_value"),
        )
    )
    return first_n_per_group(
        invalid_values, ["job_name", "column_name"], _POSITION_COLUMNS, size
    ).select(
        "job_name", "column_name", "sample_no", "total_count", "file_path", "raw_value"
    )


def estimate_defect_rates(intake: Intake, fraction: float, seed: int = 0) -> DataFrame:
    """Return each feed's exact record count (``records``), sample size (``sampled``) and sample ``defect_rate``.

    Sampling is based on a hash of the file path and line number, so it is deterministic for a given input and seed.
    Only sampled records are parsed and validated.
    """
    is_sampled = xxhash64("file_path", "line_no", lit(seed)) / 2.0**64 + 0.5 < fraction
    counts = (
        validate_records(intake.with_line_numbers(), only_where=is_sampled)
        .withColumn("is_defective", when(is_sampled, expr("CAST(NOT is_clean AS int)")))
        .groupBy("job_name")
        .agg(
            count("*").alias("records"),
            count("is_defective").alias("sampled"),
            avg("is_defective").alias("defect_rate"),
        )
    )
    feeds = create_local_dataframe(
        intake.spark, [(feed.job_name,) for feed in intake.feeds], "job_name string"
    )
    return feeds.join(counts, "job_name", "left").fillna(0, ["records", "sampled"])


def first_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Return the first ``size`` rows per group, with a 1-based ``sample_no`` and the group's ``total_count``.

    Groups may be heavily skewed, so each task counts and limits its rows before the shuffle. The limit
    is applied again per shard, so only a few candidates per group reach the final single-task ranking.
    """
    shard_window = Window.partitionBy(*group_columns, col("task") % _NUM_SHARDS)
    candidates = (
        first_n_per_partition(df, group_columns, order, size)
        .withColumns(
            {
                "place": row_number().over(shard_window.orderBy(*order)),
                "shard_rows": F.sum("share").over(shard_window),
            }
        )
        .where(col("place") <= size)
    )
    group_window = Window.partitionBy(*group_columns)
    ranked = candidates.select(
        *df.columns,
        row_number().over(group_window.orderBy(*order)).alias("sample_no"),
        F.sum(expr("IF(place = 1, shard_rows, 0)"))
        .over(group_window)
        .alias("total_count"),
    )
    return ranked.where(col("sample_no") <= size)


def first_n_per_partition(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Return the first ``size`` rows per partition (``task``) and group. ``share`` sums to the group's row count.

    Each partition's sorted rows are assigned round-robin to ``size`` buckets, so each of a group's first
    rows is the group's minimum in its bucket. Spark partially aggregates each bucket's minimum and count
    before the shuffle, so a single pass yields both the sample and the exact total.
    """
    other_columns = [
        name for name in df.columns if name not in (*group_columns, *order)
    ]
    return (
        df.sortWithinPartitions(*group_columns, *order)
        .withColumns(
            {"task": spark_partition_id(), "pile": monotonically_increasing_id() % size}
        )
        .groupBy(*group_columns, "task", "pile")
        .agg(
            F.min(struct(*order, *other_columns)).alias("first"),
            count("*").alias("share"),
        )
        .select(*group_columns, "first.*", "task", "share")
    )
