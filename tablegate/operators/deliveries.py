"""File-level checks: match landed files to feeds and detect duplicate deliveries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, xxhash64

from tablegate.feeds import Feed
from tablegate.frames import materialize, union_all
from tablegate.functions.fields import is_non_blank_line
from tablegate.joins import Lookup
from tablegate.sources.intake import Intake, assign_files
from tablegate.sources.landing import FileListing
from tablegate.sources.records import read_record_texts

_DUPLICATE_CANDIDATE_KEYS = ["job_name", "records", "fingerprint"]


def match_files_to_feeds(listing: FileListing, feeds: Iterable[Feed]) -> DataFrame:
    """Return one row per listed file, with the sorted ``job_names`` of its matching feeds and its ``records`` count."""
    files = listing.files(headers=False).select("file_id", "file_path")
    matched_feeds = (
        assign_files(files, feeds)
        .groupBy("file_id")
        .agg(sort_array(collect_list("job_name")).alias("names"))
    )
    record_counts = (
        listing.lines()
        .where(is_non_blank_line(col("line_text")))
        .groupBy("file_id")
        .count()
    )
    return (
        files.join(matched_feeds, "file_id", "left")
        .join(record_counts, "file_id", "left")
        .selectExpr(
            "file_path",
            "coalesce(names, array()) AS job_names",
            "coalesce(`count`, 0) AS records",
        )
    )


def find_duplicate_files(intake: Intake) -> DataFrame:
    """Find files that contain the same multiset of records as an earlier file in the same feed.

    A single scan computes an order-independent fingerprint per file. Only files that share a
    fingerprint have their lines shuffled, for an exact comparison with the earliest of them. Files
    that differ are then compared with each other, so hash collisions do not affect the result.
    """
    fingerprints = (
        intake.record_texts()
        .groupBy("job_name", "file_id", "file_path", "arrived_at")
        .agg(
            count("*").alias("records"),
            F.sum(xxhash64("line_text").cast("decimal(38,0)")).alias("fingerprint"),
        )
    )
    unresolved = materialize(fingerprints, "fingerprints")
    duplicate_dfs = []
    while not duplicate_dfs or not unresolved.isEmpty():
        comparisons = materialize(
            _flag_duplicate_files(intake.listing, unresolved), "comparisons"
        )
        duplicate_dfs.append(comparisons.where("is_copy"))
        unresolved = comparisons.where("NOT is_copy").select(*unresolved.columns)
    return union_all(duplicate_dfs).select(
        "job_name", "file_path", "original_path", "records"
    )


def _flag_duplicate_files(listing: FileListing, files: DataFrame) -> DataFrame:
    """Return duplicate candidates with the path of their earliest match and whether they are an exact duplicate of it."""
    earliest = files.groupBy(*_DUPLICATE_CANDIDATE_KEYS).agg(
        F.min(struct("arrived_at", "file_id", "file_path")).alias("first")
    )
    candidates = (
        files.join(earliest, _DUPLICATE_CANDIDATE_KEYS)
        .selectExpr(
            *files.columns,
            "first.file_id AS original_id",
            "first.file_path AS original_path",
        )
        .where("file_id <> original_id")
    )
    # Weight the candidate's lines +1 and the original's -1, so every distinct line sums to zero for a duplicate.
    signed_files = Lookup.of(
        candidates.selectExpr(
            "job_name",
            "file_id AS suspect_id",
            "stack(2, file_id, 1, original_id, -1) (file_id, sign)",
        )
    )
    mismatches = (
        read_record_texts(listing, signed_files)
        .groupBy("job_name", "suspect_id", "line_text")
        .agg(F.sum("sign").alias("surplus"))
        .where("surplus <> 0")
        .selectExpr("job_name", "suspect_id AS file_id", "false AS is_copy")
        .distinct()
    )
    return candidates.join(mismatches, ["job_name", "file_id"], "left").fillna(
        True, ["is_copy"]
    )
