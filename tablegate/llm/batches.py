"""Helpers for processing text in size-bounded chunks and adding the results as columns to the input DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablegate.frames import materialize, with_column_evaluated_once
from tablegate.functions.text import named
from tablegate.sessions import temporary_setting

# A task needs about 40x the chunk size in memory for intermediate arrays.
CHUNK_BYTES = 1024 * 1024
# Sending a batch to a Python worker keeps several copies of it in memory, all off-heap.
BATCH_BYTES = 4 * CHUNK_BYTES
# Below this many rows per task, repartitioning takes longer than processing the rows in place.
MIN_REPARTITION_ROWS = 2_000


def encode_utf8(text: Column | str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    column = named(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def rebalance_row_groups(
    df: DataFrame, min_rows: int = MIN_REPARTITION_ROWS
) -> DataFrame:
    """Materialize a Parquet table with one file per core if scanning it would leave most cores idle.

    Each row group is read by a single task, regardless of the number of file splits. The check reads no columns.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_active_tasks, num_rows = (
        df.select(spark_partition_id().alias("task"))
        .agg(count_distinct("task"), count("*"))
        .first()
    )
    needs_repartition = (
        2 * num_active_tasks < num_cores and num_rows > num_active_tasks * min_rows
    )
    return (
        materialize(df.repartition(num_cores), "spread", free_shuffles=True)
        if needs_repartition
        else df
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Arrow batches are flushed once they reach ``BATCH_BYTES``. Rows are never split."""
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split an array of texts into chunks of at most ``max_bytes``. An oversized text gets its own chunk."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    max_bytes + (end_offsets[start - 1] if start else 0),
                    "right",
                )
            ),
        )
        yield slice(start, stop), texts[start:stop].to_pylist()
        start = stop
    # Arrow's memory pool would otherwise retain freed memory for the worker's lifetime, even while it is idle.
    pa.default_memory_pool().release_unused()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Split record batches with a binary ``text`` column into chunks, yielding each chunk's rows and texts."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], max_bytes):
            yield batch[row_slice], texts


def map_texts(
    func: Callable, return_type: str, text: Column | str, *extra_cols: Column
) -> Column:
    """Apply ``func`` per chunk in an Arrow UDF, passing the texts as bytes and ``extra_cols`` as Arrow arrays.

    ``func`` must return one value per text or, for a struct type, a dict mapping each field to such a sequence.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice, chunk in iter_text_chunks(texts):
                yield _as_arrow(
                    func(chunk, *(column[row_slice] for column in columns)), arrow_type
                )

    return arrow_udf(process_batches, data_type)(encode_utf8(text), *extra_cols)


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into columns, replacing any with the same name. Downstream filters won't re-evaluate it."""
    temp_name = unique_column_name(df, "result")
    result_df = with_column_evaluated_once(df, temp_name, struct_col)
    fields = result_df.schema[temp_name].dataType.names
    return result_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, for use as a sort tiebreaker that is deterministic across retries."""
    return xxhash64(struct(*map(named, df.columns)).cast("string"))


def _as_arrow(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, dict):
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [_as_arrow(values[f.name], f.type) for f in fields], fields=fields
        )
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
