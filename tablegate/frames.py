"""DataFrame helpers for materialization, partitioning and avoiding recomputation."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, lit
from pyspark.sql.types import StructType

from tablegate.sessions import temporary_setting
from tablegate.storage import escape_glob, scratch_folder, temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a typed DataFrame from tuples or dicts, for control data and reports. ``rows`` may be empty.

    The rows are transferred via Arrow, so Spark knows their size and needs no Python worker to read them.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    columns = {
        name: [record.get(name) for record in records] for name in struct_type.names
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal by passing the value as a single JSON string, which Spark constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def materialize(
    rows: DataFrame, label: str, *, free_shuffles: bool = False
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. This truncates lineage and tolerates executor loss.

    With ``free_shuffles``, Spark deletes the write's shuffle files as soon as it finishes.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark, label)
    with (
        temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")
        if free_shuffles
        else nullcontext()
    ):
        rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir))


@contextmanager
def temporary_table(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize`` with ``free_shuffles``, for large DataFrames that are only read inside the ``with`` block.

    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = rows.sparkSession
    with temporary_folder(spark) as temp_dir:
        with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            rows.write.parquet(f"{temp_dir}/rows", partitionBy=partition_by)
        yield spark.read.schema(rows.schema).parquet(escape_glob(f"{temp_dir}/rows"))


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, no matter how often it is referenced downstream.

    Catalyst inlines a projected expression into each filter and lambda that references it. It does
    not inline through a generator, so the expression is wrapped in a single-element ``explode``.
    """
    return rows.withColumn(name, explode(array(expression)))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input with few partitions before expensive per-row work. Larger inputs are returned unchanged.

    A scan with about one split per core may still have all its rows in a single row group.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < 2 * parallelism
        else rows
    )


def limit_each_partition(rows: DataFrame, limit: int) -> DataFrame:
    """Read at most ``limit`` rows per partition by applying only the ``LocalLimit`` step of ``DataFrame.limit``."""
    spark = rows.sparkSession
    local_limit = rows.limit(limit)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, local_limit
        ),
        spark,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
