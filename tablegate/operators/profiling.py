"""Column profiling for feeds and tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tablegate.frames import create_local_dataframe, union_all
from tablegate.functions.text import is_non_numeric, named, quote_identifier
from tablegate.operators.checks import declared_columns, with_column_counts
from tablegate.operators.inspection import RECORD_LEVEL_COLUMN_NO, expected_field_count
from tablegate.operators.relational import summarize_columns
from tablegate.sources.intake import Intake

# 2^14 HyperLogLog registers give a standard error of 0.8% using 16 KB per column.
SKETCH_BITS = 14


def profile_feed_columns(intake: Intake) -> DataFrame:
    """Profile the raw values of each feed column: null count, exact distinct count, min/max length and mode.

    Aggregates by value before aggregating by column, so the work is distributed across all tasks
    even for a constant column. Ties for the mode resolve to the smallest value.
    """
    # Prepend a constant to the fields to count records in the same pass.
    cells = concat(
        array(lit("record")), F.slice("fields", 1, expected_field_count(intake))
    )
    frequencies = (
        intake.records()
        .select("job_name", posexplode(cells).alias("position", "value"))
        .where("value <> ''")
        .groupBy(
            "job_name",
            (col("position") + RECORD_LEVEL_COLUMN_NO).alias("column_no"),
            "value",
        )
        .agg(count("*").alias("times"))
    )
    column_stats = frequencies.groupBy("job_name", "column_no").agg(
        expr("sum(times) AS records"),
        expr("count(*) AS distinct_count"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
        expr("min(struct(-times, value)).value AS top_value"),
        expr("max(times) AS top_count"),
    )
    return with_column_counts(declared_columns(intake), column_stats).selectExpr(
        "job_name",
        "column_name",
        "records - coalesce(counts.records, 0) AS null_count",
        "coalesce(counts.distinct_count, 0) AS distinct_count",
        "counts.min_length",
        "counts.max_length",
        "counts.top_value",
        "coalesce(counts.top_count, 0) AS top_count",
    )


def estimate_cardinalities(
    table: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return one row per column with its exact ``non_null`` count and approximate distinct count.

    Only fixed-size HyperLogLog sketches are shuffled. Values are hashed first because the sketches
    do not support dates or empty strings.
    """

    def build_metrics(value: Column) -> dict[str, Column]:
        sketch = hll_sketch_agg(when(isnotnull(value), xxhash64(value)), sketch_bits)
        return {
            "non_null": count(value),
            "approx_distinct": hll_sketch_estimate(sketch),
        }

    return summarize_columns(
        table, {name: build_metrics(named(name)) for name in table.columns}
    )


def count_distinct_values(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the exact non-null ``distinct_count`` per ``table_name`` and ``column_name``, scanning each table once."""

    def unpivot_table(name: str) -> DataFrame:
        # Add zero to normalize -0.0 to 0.0 before casting to string.
        values = (
            quote_identifier(column) + " + 0D" * (dtype == "double")
            for column, dtype in tables[name].dtypes
        )
        cast_sql = ", ".join(f"string({value})" for value in values)
        return tables[name].select(
            lit(name).alias("table_name"), expr(f"posexplode(array({cast_sql}))")
        )

    columns = [
        (name, *column)
        for name, table in tables.items()
        for column in enumerate(table.columns)
    ]
    values = union_all(
        [
            create_local_dataframe(spark, [], "table_name string, pos int, col string"),
            *map(unpivot_table, tables),
        ]
    )
    counts = values.groupBy("table_name", "pos").agg(
        count_distinct("col").alias("values")
    )
    return (
        create_local_dataframe(
            spark, columns, "table_name string, pos int, column_name string"
        )
        .join(counts, ["table_name", "pos"], "left")
        .selectExpr(
            "table_name", "column_name", "coalesce(`values`, 0) AS distinct_count"
        )
    )


def count_non_numeric(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``non_null`` and ``non_numeric`` (no digit or dot) values in each of the given string columns."""

    def build_metrics(value: Column) -> dict[str, Column]:
        return {
            "non_null": count(value),
            "non_numeric": count_if(is_non_numeric(value)),
        }

    return summarize_columns(
        table, {name: build_metrics(named(name)) for name in columns}
    )
