"""Read raw lines from text files, along with their positions.

Spark's CSV reader can skip headers, but it also drops blank lines, even inside quoted fields. The
text reader keeps every line but can't identify a file's first line. These scans therefore put each file
split in its own partition, so a row's number within the partition is its line number within the split.

File listings are DataFrames. They are passed to and from Spark's file index in one call, not one per file.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, expr, regexp_replace

from tablegate.frames import limit_each_partition, create_local_dataframe, union_all
from tablegate.functions.fields import is_comment
from tablegate.sessions import create_isolated_session
from tablegate.storage import GLOB_CHARACTER_PATTERN, Storage

# Up to this size, reading a file takes less time than launching a task for it.
SMALL_FILE_BYTES = 4 * 1024 * 1024
SMALL_FILES_PER_TASK = 32

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33
_UNSPLIT_BYTES = 2**42
_FILE_STAMP_FIELD = "stamp struct<size: bigint, modified: timestamp>"
_LINE_SCHEMA = f"uri string, {_FILE_STAMP_FIELD}, split_start bigint, line_no bigint, line_text string"


def list_files(spark: SparkSession, globs: Sequence[str], encoding: str) -> DataFrame:
    """Recursively list the non-hidden files matched by ``globs``. Tasks read one line of each file.

    The columns are ``uri``, the decoded ``path``, ``place`` (position in name order), ``first_line``
    and ``stamp`` (size and modification time). The last two are null for an empty file. A file that
    matches two globs may be listed twice.
    """
    storage = Storage(spark)
    matching_globs = [glob for glob in dict.fromkeys(globs) if storage.count(glob)]
    if not matching_globs:
        return create_local_dataframe(
            spark,
            [],
            f"uri string, path string, place bigint, {_FILE_STAMP_FIELD}, first_line string",
        )
    scan = _scan(
        spark, spark._jvm.PythonUtils.toSeq(matching_globs), encoding, _UNSPLIT_BYTES
    )
    ordering = spark._jvm.scala.math.Ordering.comparatorToOrdering(
        spark._jvm.java.util.Comparator.naturalOrder()
    )
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    ).sorted(ordering)
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, _string_encoder(spark)).toDF(), spark
    )
    # Strip an empty URI authority to match scan paths. Escape "+" so it isn't decoded as a space.
    files = uris_df.selectExpr(
        "regexp_replace(value, '^([^/]*:)///', '$1/') AS uri"
    ).selectExpr(
        "uri",
        "url_decode(replace(uri, '+', '%2B')) AS path",
        "monotonically_increasing_id() AS place",
    )
    first_lines = _first_line_per_file(scan, uris.size()).selectExpr(
        "uri", "stamp", "line_text AS first_line"
    )
    return files.join(first_lines, "uri", "left")


def read_first_uncommented_lines(
    files: DataFrame, encoding: str, comment: str
) -> DataFrame:
    """Return the ``uri``, ``line_no`` and ``line_text`` of each listed file's first non-comment line."""
    spark = files.sparkSession
    paths = _to_jvm_paths(files)
    lines = _scan(spark, paths, encoding, _UNSPLIT_BYTES).where(
        ~is_comment(col("line_text"), comment)
    )
    return _union_in_session(spark, [_first_line_per_file(lines, len(paths))]).select(
        "uri", "line_no", "line_text"
    )


def read_lines_after_first(files: DataFrame, encoding: str) -> DataFrame:
    """Read all but the first line of each listed file, preserving bytes even if they aren't valid UTF-8.

    The columns are ``uri``, ``stamp``, the byte offset ``split_start``, ``line_no`` within the
    split, and ``line_text``. Small files are coalesced after their lines are numbered, to avoid
    writing one Parquet file per input file.
    """
    spark, scans = files.sparkSession, []
    is_small = col("stamp.size") <= SMALL_FILE_BYTES
    if small_paths := _to_jvm_paths(files.where(is_small)):
        scans.append(
            _scan(spark, small_paths, encoding, SMALL_FILE_BYTES).coalesce(
                _compute_task_count(spark, len(small_paths))
            )
        )
    if large_paths := _to_jvm_paths(files.where(~is_small)):
        scans.append(
            _scan(
                spark,
                large_paths,
                encoding,
                _compute_split_size(files.where(~is_small)),
            )
        )
    return _union_in_session(spark, scans).where(
        "NOT (split_start = 0 AND line_no = 1)"
    )


def _first_line_per_file(lines: DataFrame, files: int) -> DataFrame:
    return (
        limit_each_partition(lines, 1)
        .coalesce(_compute_task_count(lines.sparkSession, files))
        .where("split_start = 0")
    )


def _union_in_session(spark: SparkSession, scans: Sequence[DataFrame]) -> DataFrame:
    """Union the scans, starting from an empty DataFrame so the result is bound to the caller's session."""
    return union_all([create_local_dataframe(spark, [], _LINE_SCHEMA), *scans])


def _compute_task_count(spark: SparkSession, small_files: int) -> int:
    return max(
        math.ceil(small_files / SMALL_FILES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )


def _compute_split_size(files: DataFrame) -> int:
    """Return the session's maximum split size, reduced if it would leave cores idle."""
    spark = files.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_core = math.ceil(
        files.agg(F.sum("stamp.size")).first()[0]
        / spark.sparkContext.defaultParallelism
    )
    return min(max_partition_bytes, max(bytes_per_core, SMALL_FILE_BYTES))


def _string_encoder(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.Encoders.STRING()


def _to_jvm_paths(files: DataFrame):
    """Collect the glob-escaped file paths into a JVM array to pass to a reader."""
    escaped_paths = files.select(
        regexp_replace("path", GLOB_CHARACTER_PATTERN, r"\\$0")
    )
    return getattr(escaped_paths._jdf, "as")(
        _string_encoder(files.sparkSession)
    ).collect()


def _scan(spark: SparkSession, paths, encoding: str, split_size: int) -> DataFrame:
    one_split_per_partition_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_size),
        "spark.sql.files.openCostInBytes": str(split_size),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    session = create_isolated_session(spark, one_split_per_partition_conf)
    # A carriage return is part of the line ending only before a line feed. Anywhere else it is data.
    lines = DataFrame(
        session.read.options(lineSep="\n", recursiveFileLookup=True)._jreader.text(
            paths
        ),
        session,
    )
    return lines.select(
        expr("_metadata.file_path AS uri"),
        expr(
            "struct(_metadata.file_size AS size, _metadata.file_modification_time AS modified) AS stamp"
        ),
        expr("_metadata.file_block_start AS split_start"),
        expr(f"(monotonically_increasing_id() & {2**_ROW_BITS - 1}) + 1 AS line_no"),
        _decode_content(encoding).alias("line_text"),
    )


def _decode_content(encoding: str) -> Column:
    content = expr(
        "left(CAST(value AS binary), octet_length(value) - IF(endswith(value, chr(13)), 1, 0))"
    )
    return (
        content.cast("string")
        if encoding.upper() == "UTF-8"
        else decode(content, encoding)
    )
