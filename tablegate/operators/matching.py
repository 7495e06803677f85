"""Classify columns by their values, for files with unreliable headers.

Each column is represented by the frequencies of its value features: full string, length, prefix and
suffix. Similarity between two columns is the Bhattacharyya coefficient of those distributions.
Only shared features contribute to it, so matching is an equi-join of feature counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    pmod,
    posexplode,
    substring,
    trim,
)

from tablegate.frames import nested_literal
from tablegate.joins import salted_join

# Hashing features into a fixed number of buckets bounds the model size regardless of training data volume.
NUM_FEATURE_BUCKETS = 1 << 18

# Sentinel feature emitted for every value. It counts each column's values and ensures every label is scored.
_ANY_VALUE = -1


def train_column_classifier(records: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count the features of ``fields`` by label. ``labels`` has one entry per column position and may contain duplicates."""
    values = _explode_values(records).withColumn(
        "label", get(nested_literal(list(labels), "array<string>"), "column_no")
    )
    return _count_features(values.dropna(subset=["label"]), "label")


def predict_column_labels(records: DataFrame, model: DataFrame) -> DataFrame:
    """Return the value count and best-matching label for each ``file_path`` and non-empty column position."""
    group_columns = ("file_path", "column_no")
    observed = _count_features(_explode_values(records, "file_path"), *group_columns)
    # Use an exact decimal sum so that tie-breaking does not depend on summation order.
    overlap = expr(
        "sum(CAST(sqrt(CAST(times AS double) * learned) AS decimal(28,6))) FILTER (WHERE trait >= 0)"
    )
    scores = (
        salted_join(
            observed,
            model.withColumnRenamed("times", "learned"),
            "trait",
            "left",
            hot=[_ANY_VALUE],
        )
        .groupBy(*group_columns, "label")
        .agg(
            expr(f"max(times) FILTER (WHERE trait = {_ANY_VALUE}) AS non_null"),
            (
                overlap
                / expr(f"sqrt(max(learned) FILTER (WHERE trait = {_ANY_VALUE}))")
            ).alias("score"),
        )
    )
    return scores.groupBy(*group_columns).agg(
        F.max("non_null").alias("non_null"),
        expr("max(struct(score, label)).label AS suggested_column"),
    )


def _explode_values(records: DataFrame, *keys: str) -> DataFrame:
    return records.select(
        *keys, posexplode("fields").alias("column_no", "value")
    ).where("value <> ''")


def _count_features(values: DataFrame, *keys: str) -> DataFrame:
    features = explode(array(lit(_ANY_VALUE), *_hash_features(trim("value")))).alias(
        "trait"
    )
    return (
        values.select(*keys, features)
        .groupBy(*keys, "trait")
        .agg(count("*").alias("times"))
    )


def _hash_features(value: Column) -> list[Column]:
    features = [value, length(value), substring(value, 1, 2), substring(value, -3, 3)]
    return [
        pmod(F.hash(lit(index), feature), lit(NUM_FEATURE_BUCKETS))
        for index, feature in enumerate(features)
    ]
