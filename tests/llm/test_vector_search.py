import math
import random

import duckdb
import numpy as np
import pytest

from tablegate.frames import create_local_dataframe
from tablegate.llm import equivalents, plans, vector_search
from tablegate.llm.vector_search import (
    ApproximationFile,
    refine_top_k_candidates,
    to_fixed_point,
)
from tests.builders import evaluate_column_function, sort_rows, collect_sorted_rows
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sort_rows(*results)


@pytest.mark.parametrize(
    ("spread", "cells", "block_components"),
    [(2, 256, 10**6), (1000, 4, 300), (10**9, 256, 900)],
)
def test_results_are_exact_with_ties_and_duplicate_vectors(
    spark, spread, cells, block_components
):
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) if n % 3 else spread for _ in range(6)])
        for n in range(-9, 300)
    ]
    rows += [(300, [0] * 6), (301, []), (302, [spread])]
    queries = [*rows[::5], *rows[-3:], (1000, [1] * 9)]
    queries = list(dict(queries).items())
    index = ApproximationFile.build(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA), cells
    )
    assert collect_sorted_rows(
        index.search(
            create_local_dataframe(spark, queries, VECTOR_SCHEMA), 10, block_components
        )
    ) == brute_force_top_k(queries, rows, 10)


def test_duplicate_ids_are_distributed_across_blocks(spark, monkeypatch):
    def search_tile_with_row_limit(
        queries, rows, *args, original_search=vector_search._search_tile
    ):
        if rows.num_rows > 100:
            raise MemoryError("The tile is too large")
        return original_search(queries, rows, *args)

    monkeypatch.setattr(vector_search, "_search_tile", search_tile_with_row_limit)
    rows = [(n, [n % 17, n % 5]) if n % 3 else (0, [3, 3]) for n in range(600)]
    index = ApproximationFile.build(create_local_dataframe(spark, rows, VECTOR_SCHEMA))
    assert collect_sorted_rows(
        index.search(create_local_dataframe(spark, rows[:3], VECTOR_SCHEMA), 10, 100)
    ) == brute_force_top_k(rows[:3], rows, 10)


def test_refinement_stops_early_once_kth_score_is_final():
    vectors = np.arange(0, 10_000, 10)[:, None]
    scores = vectors[:, 0].astype(float)
    scanned_indices, _ = refine_top_k_candidates(
        np.array([1]), vectors, scores - 500, scores + 15, 3
    )
    assert scanned_indices.tolist() == [999, 998, 997, 996]


def test_fixed_point_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    actual = evaluate_column_function(
        spark, lambda vector: to_fixed_point(vector, 1024), vectors, "array<double>"
    )
    assert actual == [[512, -1], [], None, None, None, None]


def test_handles_edge_case_tables(spark):
    rows = [
        (1, [1, 2]),
        (2, [3, 4]),
        (2, [3, 4]),
        (None, [9, 9]),
        (3, None),
        (4, [None, 9]),
    ]
    vectors_df = corpus.with_clashing_columns(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    )
    index = ApproximationFile.build(vectors_df)
    empty_index = ApproximationFile.build(vectors_df.limit(0))
    assert collect_sorted_rows(index.search(vectors_df, 10)) == [
        (1, 1, 2, 11),
        (1, 2, 2, 11),
        (2, 1, 1, 11),
        (2, 1, 1, 11),
    ]
    assert (
        index.search(vectors_df.limit(0), 10).collect()
        == empty_index.search(vectors_df, 10).collect()
        == []
    )


def test_rows_with_duplicate_ids_are_queried_separately_and_match_each_other(
    spark, tmp_path
):
    rows = [(vec_id, [x / 1024]) for vec_id, x in [(100, 2), (100, 3), (1, 1)]]
    create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = sort_rows(
        (100, 1, 100, 6), (100, 2, 1, 2), (100, 1, 100, 6), (100, 2, 1, 3)
    )
    assert collect_sorted_rows(plans.exact_top_k(spark, str(tmp_path))) == expected
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
    )
    assert (
        sort_rows(*connection.execute(equivalents.EXACT_TOP_K_SQL).fetchall())
        == expected
    )


def test_plan_matches_brute_force(spark, data_dir):
    embeddings = corpus.read_stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
        if vector and None not in vector
    ]
    assert collect_sorted_rows(plans.exact_top_k(spark, data_dir)) == brute_force_top_k(
        [row for row in rows if row[0] % 100 == 0], rows, 10
    )
