"""Relational operations that need multiple Spark calls to run at scale."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tablegate.frames import union_all
from tablegate.functions.text import named, quote_identifier
from tablegate.joins import repeat_rows

# Prefix for the columns added by ``add_filler_columns``.
CLONE_PREFIX = "Cloned_"


def union_with_source_tag(
    tables: Mapping[str, DataFrame], tag_column: str
) -> DataFrame:
    """Union tables with the same schema by column name, appending ``tag_column`` to identify each row's source."""
    return union_all(
        table.withColumn(tag_column, lit(tag)) for tag, table in tables.items()
    )


def cast_to_string_and_fill_nulls(table: DataFrame) -> DataFrame:
    """Cast every column to string and replace nulls with empty strings."""
    return table.selectExpr(
        *(
            f"coalesce(CAST({name} AS string), '') AS {name}"
            for name in _quoted_columns(table)
        )
    )


def add_filler_columns(table: DataFrame, num_columns: int) -> DataFrame:
    """Append ``num_columns`` columns to test wide schemas: copies of existing columns, then numbered empty-string columns."""
    copies = [
        f"{quote_identifier(name)} AS {quote_identifier(CLONE_PREFIX + name)}"
        for name in table.columns[:num_columns]
    ]
    fillers = [
        f"'' AS {CLONE_PREFIX}{index}"
        for index in range(len(copies) + 1, num_columns + 1)
    ]
    return table.selectExpr("*", *copies, *fillers)


def summarize_columns(
    table: DataFrame, metrics_by_column: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per ``column_name`` with its named aggregates, computed in a single pass over the table."""
    structs = [
        struct(
            lit(name).alias("column_name"),
            *(agg_expr.alias(metric) for metric, agg_expr in metrics.items()),
        )
        for name, metrics in metrics_by_column.items()
    ]
    return table.agg(array(*structs).alias("rows")).select(inline("rows"))


def count_by(table: DataFrame, key: str, count_column: str = "cnt") -> DataFrame:
    """Count rows per key, treating null as its own group."""
    return table.groupBy(named(key)).agg(count("*").alias(count_column))


def rank_by_count(table: DataFrame, key: str) -> DataFrame:
    """Return each key's row count (``cnt``) and dense rank by descending count (``ranked``).

    The window ranks only the distinct counts rather than every key. A table of n rows has fewer
    than sqrt(2n) distinct counts, or about 1.4 million for a trillion rows.
    """
    counts = count_by(table, key)
    ranks = (
        counts.select("cnt")
        .distinct()
        .withColumn("ranked", dense_rank().over(Window.orderBy(desc("cnt"))))
    )
    return counts.join(ranks, "cnt").select(named(key), "cnt", "ranked")


def count_with_total(table: DataFrame, key: str) -> DataFrame:
    """Return each key's ``cnt`` and the grand total ``total_all``. A scalar subquery avoids a single-partition window."""
    counts = count_by(table, key)
    return counts.withColumn("total_all", counts.agg(F.sum("cnt")).scalar())


def count_join_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count ``left_rows``, ``right_rows`` (null if unmatched) and ``joined_rows`` for each key of a left join.

    Both sides are aggregated before the join, so duplicate keys multiply counts without causing a row explosion.
    """
    key_counts = count_by(left, key, "left_rows").join(
        count_by(right, key, "right_rows"), key, "left"
    )
    return key_counts.withColumn(
        "joined_rows", expr("left_rows * coalesce(right_rows, 1)")
    )


def measure_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row of left join counts: output rows (``cnt``), ``left_rows`` and ``unmatched`` left rows."""
    return count_join_matches(left, right, key).selectExpr(
        "coalesce(sum(joined_rows), 0) AS cnt",
        "coalesce(sum(left_rows), 0) AS left_rows",
        "coalesce(sum(left_rows) FILTER (WHERE right_rows IS NULL), 0) AS unmatched",
    )


def left_join_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return ``left_key`` and ``right_key`` for every row of a left join. Handles key skew on both sides."""
    join_key = named(key)
    matches = count_join_matches(left, right, key).select(
        join_key.alias("left_key"),
        when(col("right_rows").isNotNull(), join_key).alias("right_key"),
        "joined_rows",
    )
    return repeat_rows(matches, "joined_rows")


def find_missing_keys(source: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys of ``source`` that are missing from ``reference``, with their row counts as ``cnt``."""
    source_counts = count_by(source.where(named(key).isNotNull()), key)
    return source_counts.join(reference.select(named(key)).distinct(), key, "left_anti")


def _quoted_columns(table: DataFrame) -> list[str]:
    return [quote_identifier(name) for name in table.columns]
