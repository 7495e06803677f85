"""Derive work lists, required tables and batch dependencies from the control tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
)

from tablegate.functions.text import base_name, bracket_list, replace_root
from tablegate.operators.graph import shortest_distances


def build_work_list(
    manifest: DataFrame, rules: DataFrame, landing_root: str, staging_root: str
) -> DataFrame:
    """Return one row per enabled feed, with its table name, its paths and the number of enabled rules in its batch."""
    rule_counts = rules.where("run = 1").groupBy("batch_name").count()
    source_glob = expr("concat(source_directory, '/', file_name, '*.', file_type)")
    return (
        manifest.where("flag = 1")
        .join(rule_counts, "batch_name", "left")
        .select(
            "batch_name",
            "job_name",
            lower("job_name").alias("table_name"),
            source_glob.alias("source_glob"),
            replace_root(source_glob, landing_root, staging_root).alias("staging_glob"),
            base_name(col("source_directory")).alias("source_folder"),
            source_glob.endswith(".csv").alias("is_csv"),
            "field_delimiter",
            coalesce("count", lit(0)).alias("enabled_rules"),
        )
    )


def explode_ref_tables(rules: DataFrame) -> DataFrame:
    """Explode each enabled rule into one (``batch_name``, ``table_name``) row per distinct name in its ``ref_table``."""
    table_names = explode(array_distinct(bracket_list(col("ref_table"))))
    return rules.where("run = 1").select("batch_name", table_names.alias("table_name"))


def find_required_tables(
    manifest: DataFrame, rules: DataFrame, existing_tables: Iterable[str]
) -> DataFrame:
    """List each batch's required tables in lowercase, flagging whether each exists and whether the batch has them all.

    A batch requires the tables of its own feeds, enabled or not, and those referenced by its enabled rules.
    """
    feed_tables = manifest.selectExpr("batch_name", "job_name AS table_name")
    return (
        feed_tables.unionByName(explode_ref_tables(rules))
        .select("batch_name", lower("table_name").alias("table_name"))
        .distinct()
        .withColumn(
            "is_present",
            col("table_name").isin([name.lower() for name in existing_tables]),
        )
        .withColumn(
            "batch_ready", bool_and("is_present").over(Window.partitionBy("batch_name"))
        )
    )


def find_source_feeds(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the feeds that each batch's enabled rules reference by exact job name, with the count of those ``rules``."""
    reference_counts = (
        explode_ref_tables(rules)
        .groupBy("batch_name", col("table_name").alias("job_name"))
        .count()
    )
    feeds = manifest.selectExpr(
        "job_name", "batch_name AS feed_batch", "source_directory", "flag"
    )
    return reference_counts.join(feeds, "job_name").selectExpr(
        "batch_name", *feeds.columns, "`count` AS rules"
    )


def find_upstream_batches(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each batch's direct and transitive upstream batches from its rules, and flag circular dependencies."""
    references = explode_ref_tables(rules).select(
        "batch_name", lower("table_name").alias("table_name")
    )
    producers = manifest.select(
        lower("job_name").alias("table_name"), col("batch_name").alias("supplier")
    )
    distances = shortest_distances(
        references.join(producers, "table_name").select("batch_name", "supplier")
    )
    pair_window = Window.partitionBy(
        least("source", "target"), greatest("source", "target")
    )
    return distances.select(
        col("source").alias("batch_name"),
        col("target").alias("upstream_batch"),
        "distance",
        (count("*").over(pair_window) == 2).alias("in_cycle"),
    )
