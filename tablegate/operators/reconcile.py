"""Compare and merge tables by key. Rows are compared on all columns using exact, null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tablegate.functions.text import named, quote_identifier
from tablegate.joins import salted_join
from tablegate.operators.relational import summarize_columns

# Duplicate keys are tracked by hash bucket, which caps the broadcast at this many IDs regardless of table size.
KEY_BUCKETS = 2**20


def find_duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys as ``record_id``, with their ``row_count`` and number of distinct ``versions``.

    A key-only pass finds the hash buckets that contain duplicates. Full rows are shuffled and compared only
    for those buckets, so hash collisions do not affect the result. The savings shrink as more keys are duplicated.
    """
    hashed = table.where(named(key).isNotNull()).withColumn(
        "_hash", _key_hash(table, key)
    )
    bucket = pmod("_hash", lit(KEY_BUCKETS)).alias("_bucket")
    # Buckets rarely repeat within a task, so repartition first to avoid holding map-side distinct state alongside the counts.
    duplicate_buckets = (
        hashed.groupBy("_hash")
        .count()
        .where("`count` > 1")
        .select(bucket)
        .repartition("_bucket")
        .distinct()
    )
    candidates = hashed.select(bucket, *_all_columns(table)).join(
        broadcast(duplicate_buckets), "_bucket", "left_semi"
    )
    versions = candidates.groupBy(*_all_columns(candidates)).agg(
        count("*").alias("_copies")
    )
    return (
        versions.groupBy("_bucket", named(key).alias("record_id"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
        .where("row_count > 1")
        .drop("_bucket")
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return non-null keys whose set of distinct rows was 'added', 'removed' or 'changed', with old and new row counts.

    Unions the tables and groups by all columns, which avoids a join and distributes a hot key's versions across tasks.
    """
    combined = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    versions = (
        combined.where(named(key).isNotNull())
        .groupBy(*_all_columns(old))
        .agg(expr("count_if(NOT _is_new) AS _old"), expr("count_if(_is_new) AS _new"))
    )
    return (
        versions.groupBy(named(key))
        .agg(
            expr("sum(_old) AS old_rows"),
            expr("sum(_new) AS new_rows"),
            expr("bool_or(_old = 0 OR _new = 0) AS differs"),
        )
        .where("differs")
        .selectExpr(
            quote_identifier(key),
            "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type",
            "old_rows",
            "new_rows",
        )
    )


def compare_columns(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count matches and mismatches per non-key column, for keys with exactly one distinct row in each table."""
    joined = _get_unambiguous_rows(left, key, "left_row").join(
        _get_unambiguous_rows(right, key, "right_row"), "key"
    )

    def build_metrics(name: str) -> dict[str, Column]:
        left_field = f"left_row.{quote_identifier(name)}"
        right_field = f"right_row.{quote_identifier(name)}"
        return {
            "compared": count("*"),
            "equal_count": expr(f"count_if({left_field} <=> {right_field})"),
            "one_null": expr(
                f"count_if(({left_field} IS NULL) <> ({right_field} IS NULL))"
            ),
            "different": expr(f"count_if({left_field} <> {right_field})"),
        }

    return summarize_columns(
        joined, {name: build_metrics(name) for name in left.columns if name != key}
    )


def latest_per_key(
    changes: DataFrame, key: str, order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_columns`` descending, and drop those columns.

    Spark applies the rank filter within each task before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(named(key)).orderBy(
        *(named(name).desc() for name in order_columns)
    )
    return (
        changes.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place", *order_columns)
    )


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates``, which must have one row per key. Rows of ``target`` with a null or unmatched key are kept."""
    return salted_join(
        target, updates.select(named(key)), key, "left_anti"
    ).unionByName(updates)


def _get_unambiguous_rows(table: DataFrame, key: str, row_column: str) -> DataFrame:
    """Return the row of each key with exactly one distinct row. Comparing min and max rows needs only one shuffle."""
    row = struct(*_all_columns(table))
    return (
        table.where(named(key).isNotNull())
        .groupBy(named(key).alias("key"))
        .agg(F.min(row).alias(row_column), F.max(row).alias("greatest"))
        .where(col(row_column) == col("greatest"))
        .drop("greatest")
    )


def _key_hash(table: DataFrame, key: str) -> Column:
    """Hash the key column. Collated keys can be equal while differing in bytes, so they all hash to a constant."""
    ((_, key_type),) = table.select(named(key)).dtypes
    return lit(0) if "collate" in key_type else xxhash64(named(key))


def _all_columns(table: DataFrame) -> list[Column]:
    return [named(name) for name in table.columns]
