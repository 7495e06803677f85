"""Joins and row expansion that preserve parallelism when keys are skewed."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tablegate.frames import materialize
from tablegate.functions.text import named

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Maximum number of rows held in memory without being written first, and of keys listed in an IN filter.
FEW_ROWS = 1000
MAX_KEY_RANGES = 64
HOT_KEY_FRACTION = 0.02
NUM_SALTS = 256
ROWS_PER_CHUNK = 100_000

_MAX_TRACKED_KEYS = 1000


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, computed once. It is broadcast only if its measured size is within the limits."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Build a lookup from a DataFrame that is cheap to compute and usually small.

        Tasks check each row's size before sending it to the driver. Falls back to ``stored`` if there
        are too many rows or any row is too large.
        """
        max_rows = min(FEW_ROWS, MAX_BROADCAST_ROWS)
        schema = rows.schema.toNullable()
        row_if_small = when(
            _estimate_row_bytes(rows) <= MAX_BROADCAST_BYTES // FEW_ROWS,
            struct("*").cast(schema),
        )
        head = (
            rows.select(row_if_small.alias("row"))
            .limit(max_rows + 1)
            .toArrow()["row"]
            .combine_chunks()
        )
        if len(head) > max_rows or head.null_count:
            return cls.stored(rows)
        return cls(
            rows.sparkSession.createDataFrame(pa.Table.from_struct_array(head), schema),
            is_small=True,
        )

    @classmethod
    def stored(cls, rows: DataFrame) -> Lookup:
        """Build a lookup from an expensive DataFrame by materializing it to shared storage before measuring it."""
        return cls._measured(materialize(rows, "lookup"))

    @classmethod
    def _measured(cls, rows: DataFrame) -> Lookup:
        num_rows, total_bytes = rows.agg(
            F.count("*"), F.sum(_estimate_row_bytes(rows))
        ).first()
        return cls(
            rows,
            is_small=num_rows <= MAX_BROADCAST_ROWS
            and (total_bytes or 0) <= MAX_BROADCAST_BYTES,
        )

    def counts(self, *columns: str) -> Counter[tuple]:
        """Count rows grouped by low-cardinality ``columns``. An in-memory lookup does not trigger a Spark job."""
        head = self.rows.select(*columns).take(FEW_ROWS + 1)
        if len(head) <= FEW_ROWS:
            return Counter(map(tuple, head))
        return Counter(
            {
                tuple(values): count
                for *values, count in self.rows.groupBy(*columns).count().collect()
            }
        )

    def where(self, condition: Column) -> Lookup:
        return self._narrowed(self.rows.where(condition))

    def select(self, *columns: str | Column) -> Lookup:
        return self._narrowed(self.rows.select(*columns))

    def _narrowed(self, rows: DataFrame) -> Lookup:
        """Wrap a filtered or projected subset. A large lookup is measured again, as it may now be broadcastable."""
        return replace(self, rows=rows) if self.is_small else self._measured(rows)

    def join(self, df: DataFrame, key: str, *, even_keys: bool = False) -> DataFrame:
        """Inner join ``df`` to the lookup, using a broadcast join if the lookup is small and a shuffle join otherwise.

        The shuffle join is salted unless ``even_keys`` indicates that there are no hot keys.
        """
        if self.is_small:
            return df.join(broadcast(self.rows), key)
        if even_keys:
            return df.join(self.rows, key)
        return salted_join(df, self.rows, key, "inner")

    def join_many(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Like ``join``, for inputs with very many rows per key. Salts every key to skip hot key detection."""
        if self.is_small:
            return df.join(broadcast(self.rows), key, how)
        return _join_with_salt(df, self.rows, key, how, is_hot=lit(True))


def build_pushdown_filter(rows: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches every value of the integer column ``key`` in ``rows``.

    Small inputs use an IN list. Larger ones use a bounded number of ranges, which may match false positives.
    """
    values = [value for (value,) in rows.select(key).take(FEW_ROWS + 1)]
    if len(values) <= FEW_ROWS:
        return expr(f"{key} IN ({', '.join(map(str, sorted(set(values)))) or 'NULL'})")
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    ranges_df = rows.groupBy(
        expr(f"{key} DIV {(max_key - min_key) // MAX_KEY_RANGES + 1}")
    ).agg(F.min(key), F.max(key))
    return expr(
        " OR ".join(
            f"{key} >= {low} AND {key} <= {high}"
            for _, low, high in sorted(ranges_df.collect())
        )
    )


def hot_keys(rows: DataFrame, key: Column) -> list:
    """Return the keys found in more than roughly ``HOT_KEY_FRACTION`` of the rows, using a fixed-size sketch."""
    top_k_expr = (
        f"approx_top_k(key, {round(1 / HOT_KEY_FRACTION)}, {_MAX_TRACKED_KEYS})"
    )
    top_keys, total = (
        rows.select(key.alias("key"))
        .dropna()
        .selectExpr(top_k_expr, "count(*)")
        .collect()[0]
    )
    return [value for value, count in top_keys if count > HOT_KEY_FRACTION * total]


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, hot: list | None = None
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join to a lookup table of any size with few rows per key.

    Rows with a hot or null key are distributed across many tasks, and the lookup rows for those keys
    are replicated for each salt. Other keys add no overhead. If ``hot`` is not given, hot keys are
    detected in an extra pass over the key column.
    """
    key_col = named(key)
    is_hot = key_col.isNull() | key_col.isin(
        hot_keys(rows, key_col) if hot is None else hot
    )
    return _join_with_salt(rows, lookup_df, key, how, is_hot)


def _join_with_salt(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str, is_hot: Column
) -> DataFrame:
    salted_df = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % NUM_SALTS).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0)))
    )
    joined_df = salted_df.join(replicated_df, [key, "_salt"], how)
    lookup_columns = [
        name for name in joined_df.columns if name not in salted_df.columns
    ]
    return joined_df.select(*map(named, [*rows.columns, *lookup_columns]))


def repeat_rows(
    rows: DataFrame, count_col: str, rows_per_run: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``. Large counts are split into chunks across tasks."""
    count = named(count_col)
    chunks_df = rows.where(count > 0).withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(rows_per_run)))
    )
    chunk_size = least(count - col("_done"), lit(rows_per_run)).cast("int")
    return (
        chunks_df.repartition(
            rows.sparkSession.sparkContext.defaultParallelism,
            *map(named, chunks_df.columns),
        )
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(count_col, "_done", "_copy")
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    return octet_length(struct(*map(named, rows.columns)).cast("string")) + 8 * len(
        rows.columns
    )
