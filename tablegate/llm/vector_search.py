"""Exact top-k inner-product search with a vector-approximation file (VA-file).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search
Methods in High-Dimensional Spaces" (1998). Each component is quantized to a cell index. Scanning
the quantized vectors gives lower and upper bounds on every score, which prunes most rows. The rest
are scored exactly in descending order of upper bound, until no candidate can reach the k-th score.
The distance is the negated score, so its lower bound is the score's upper bound.

Neither the rows nor the queries are broadcast. Both are partitioned into blocks, and a task searches
one block of rows for one block of queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from tablegate.frames import materialize

CELLS_PER_DIMENSION = 256
# The expected number of components in a block of rows or queries.
BLOCK_COMPONENTS = 2**20

_BOUNDS_BATCH_SIZE = 2**21
# Bounds are computed in floating point, so widen them by a margin well above the rounding error.
_BOUND_TOLERANCE = 1e-9
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("query_no", "query_id", "vec_id", "score"), pa.int64())
)


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector is null or has a null or non-finite component."""
    values = vector.cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class ApproximationFile:
    """An index over ``rows`` of ``vec_id``, ``vector`` and ``cells``. Cell ``c`` of dimension ``d`` spans ``marks[d, c : c + 2]``.

    Each row also has a unique, materialized ``row_no``, which keeps blocks balanced even when ids are skewed.
    """

    rows: DataFrame
    marks: np.ndarray

    @classmethod
    def build(
        cls, vectors_df: DataFrame, num_cells: int = CELLS_PER_DIMENSION
    ) -> ApproximationFile:
        """Index a DataFrame of ``vec_id`` and integer ``vector``, using approximate quantiles as cell boundaries.

        Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
        """
        if not 1 <= num_cells <= 256:
            raise ValueError("A dimension has 1 to 256 cells")
        valid_df = _filter_valid_vectors(vectors_df)
        num_dims = max(1, valid_df.agg(F.max(size("vector"))).first()[0] or 0)
        padded_vector = concat(
            "vector", array_repeat(lit(0).cast("long"), num_dims - size("vector"))
        )
        probabilities = [i / num_cells for i in range(num_cells)]
        stats_df = (
            valid_df.select(posexplode(padded_vector).alias("dimension", "x"))
            .groupBy("dimension")
            .agg(
                F.min("x"),
                percentile_approx("x", probabilities, 4 * num_cells),
                F.max("x"),
            )
        )
        marks = np.zeros((num_dims, num_cells + 1))
        for dimension, min_value, quantiles, max_value in stats_df.collect():
            marks[dimension] = [min_value, *quantiles[1:], max_value]

        @arrow_udf("binary")
        def quantize(column: pa.Array) -> pa.Array:
            components = _to_matrix(column, num_dims).T
            cell_indices = [
                np.searchsorted(boundaries[1:-1], values, "right")
                for boundaries, values in zip(marks, components)
            ]
            return pa.array(
                [row.tobytes() for row in np.array(cell_indices, np.uint8).T],
                pa.binary(),
            )

        return cls(
            _materialize_row_numbers(
                valid_df.withColumn("cells", quantize("vector")), "approximations"
            ),
            marks,
        )

    def search(
        self, queries: DataFrame, k: int, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

        Queries have the same columns and validity rules as the indexed DataFrame. Rows with the
        query's own id are excluded, and ties are broken by the smaller id. Duplicate rows match
        once per copy, and queries that share an id are ranked independently. A score that
        overflows 64 bits raises an error. Other columns are ignored. The result is empty if there
        are no indexed rows or no queries.
        """
        return self._search(
            _materialize_row_numbers(_filter_valid_vectors(queries), "queries"),
            "vec_id",
            k,
            block_components,
        )

    def neighbours(
        self, is_query: Column, k: int, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Like ``search``, for the indexed rows matching ``is_query``. Each excludes only itself, not other rows with its id."""
        queries = materialize(self.rows.where(is_query).drop("cells"), "queries")
        return self._search(queries, "row_no", k, block_components)

    def _search(
        self, queries: DataFrame, identity: str, k: int, block_components: int
    ) -> DataFrame:
        """Find the top ``k`` matches per ``row_no`` in ``queries``, excluding rows with the same value in the ``identity`` column."""
        if k < 1:
            raise ValueError("A search returns at least one row per query")
        marks = self.marks
        num_row_blocks, num_query_blocks = (
            df.count() * len(marks) // block_components + 1
            for df in (self.rows, queries)
        )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ):
            blocked_df = df.withColumn(
                block_col, pmod(F.hash("row_no"), lit(num_blocks))
            )
            replicated_df = blocked_df.withColumn(
                other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
            )
            tile_cols = ("row_block", "query_block")
            return replicated_df.repartition(
                min(num_row_blocks * num_query_blocks, 2**20), *tile_cols
            ).groupBy(*tile_cols)

        def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _search_tile(query_block, row_block, marks, k, identity)

        matches_df = (
            group_by_tile(
                queries, "query_block", num_query_blocks, "row_block", num_row_blocks
            )
            .cogroup(
                group_by_tile(
                    self.rows,
                    "row_block",
                    num_row_blocks,
                    "query_block",
                    num_query_blocks,
                )
            )
            .applyInArrow(
                search_tile, "query_no long, query_id long, vec_id long, score long"
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def refine_top_k_candidates(
    query: np.ndarray, vectors: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of all rows evaluated to determine the top ``k``. Bounds of -inf exclude a row."""
    kth_lower_bound = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
    candidates = np.flatnonzero((upper >= kth_lower_bound) & (upper > -np.inf))
    candidates = candidates[np.argsort(-upper[candidates])]
    scores = _exact_scores(query, vectors[candidates[:k]])
    while (
        len(scores) < len(candidates)
        and upper[candidates[len(scores)]] >= np.partition(scores, -k)[-k]
    ):
        # Double the batch size each time, so that many tied bounds need only a few iterations.
        next_batch = candidates[len(scores) : 2 * len(scores) - k + 1]
        scores = np.append(scores, _exact_scores(query, vectors[next_batch]))
    return candidates[: len(scores)], scores


def _materialize_row_numbers(rows: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row_no`` and materialize the result, so that task retries cannot change the numbering."""
    return materialize(rows.withColumn("row_no", monotonically_increasing_id()), label)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_matrix(column: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``num_dims``. Truncated components would only be multiplied by zero."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=num_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        column
    ).to_numpy()
    return matrix[:, :num_dims]


def _exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if (np.abs(vectors @ query.astype(float)) >= 2.0**63).any():
        raise OverflowError(
            "An inner product does not fit 64 bits; use a smaller scale"
        )
    return vectors @ query


def _search_tile(
    queries: pa.Table, rows: pa.Table, marks: np.ndarray, k: int, identity: str
) -> pa.Table:
    if not queries.num_rows or not rows.num_rows:
        return _MATCH_SCHEMA.empty_table()
    num_dims = len(marks)
    vec_ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"], num_dims)
    cells = np.frombuffer(b"".join(rows["cells"].to_pylist()), np.uint8).reshape(
        -1, num_dims
    )
    low, high = marks[:, :-1], marks[:, 1:]
    centres = ((low + high) / 2)[np.arange(num_dims), cells]
    radii = ((high - low) / 2 + _BOUND_TOLERANCE * (np.abs(low) + np.abs(high)))[
        np.arange(num_dims), cells
    ]

    matches = []
    row_identities = rows[identity].to_numpy()
    for query_batch in queries.to_batches(
        max_chunksize=_BOUNDS_BATCH_SIZE // len(vec_ids) + 1
    ):
        query_vectors = _to_matrix(query_batch["vector"], num_dims)
        estimates = query_vectors.astype(float) @ centres.T
        error_bounds = np.abs(query_vectors.astype(float)) @ radii.T
        keys = (query_batch[name].to_numpy() for name in ("row_no", "vec_id", identity))
        for query_no, query_id, query_identity, query, estimate, error_bound in zip(
            *keys, query_vectors, estimates, error_bounds
        ):
            estimate[row_identities == query_identity] = -np.inf
            candidates, scores = refine_top_k_candidates(
                query, vectors, estimate - error_bound, estimate + error_bound, k
            )
            top_k = np.lexsort((vec_ids[candidates], -scores))[:k]
            matches.append(
                np.stack(
                    np.broadcast_arrays(
                        query_no, query_id, vec_ids[candidates][top_k], scores[top_k]
                    )
                )
            )
    return pa.table(list(np.hstack(matches)), schema=_MATCH_SCHEMA)
