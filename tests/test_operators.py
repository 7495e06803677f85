"""Tests for table operators on small datasets with nulls, duplicates and skewed keys."""

import random
import statistics
from decimal import Decimal

import pytest

from tablegate import joins
from tablegate.frames import create_local_dataframe
from tablegate.joins import repeat_rows, salted_join
from tablegate.operators import graph, ledger, reconcile, relational
from tablegate.operators.customers import group_customers
from tablegate.operators.graph import connected_components, shortest_distances
from tablegate.operators.matching import train_column_classifier, predict_column_labels
from tablegate.operators.profiling import count_non_numeric, estimate_cardinalities
from tests.builders import sort_rows, collect_sorted_rows

KEYED_SCHEMA = "`the key.` int, value string"
KEY_COLUMN = "the key."
ENTRY_SCHEMA = "entry_id int, coa string, amt_rpt string, amt_org string"


def test_ranks_and_totals(spark):
    df = create_local_dataframe(
        spark, [(key, None) for key in (1, 1, 1, None, None, 2, 2, 3)], KEYED_SCHEMA
    )
    assert collect_sorted_rows(relational.rank_by_count(df, KEY_COLUMN)) == [
        (1, 3, 1),
        (2, 2, 2),
        (3, 1, 3),
        (None, 2, 2),
    ]
    assert collect_sorted_rows(relational.count_with_total(df, KEY_COLUMN)) == [
        (1, 3, 8),
        (2, 2, 8),
        (3, 1, 8),
        (None, 2, 8),
    ]


def test_count_based_joins_match_regular_join(spark):
    left_df = create_local_dataframe(
        spark, [(key, None) for key in (1, 1, 1, 2, 3, None, None)], KEYED_SCHEMA
    )
    right_df = create_local_dataframe(
        spark, [(key, None) for key in (1, 1, 3, 4, None)], KEYED_SCHEMA
    )
    expected_pairs = [(1, 1)] * 6 + [(2, None), (3, 3), (None, None), (None, None)]
    assert (
        collect_sorted_rows(relational.left_join_keys(left_df, right_df, KEY_COLUMN))
        == expected_pairs
    )
    assert collect_sorted_rows(
        relational.measure_left_join(left_df, right_df, KEY_COLUMN)
    ) == [(len(expected_pairs), 7, 3)]
    assert collect_sorted_rows(
        relational.measure_left_join(left_df.limit(0), right_df, KEY_COLUMN)
    ) == [(0, 0, 0)]
    assert collect_sorted_rows(
        relational.find_missing_keys(left_df, right_df, KEY_COLUMN)
    ) == [(2, 1)]


def test_add_filler_columns_and_fill_nulls(spark):
    df = create_local_dataframe(spark, [(None, " x")], KEYED_SCHEMA)
    wide_df = relational.add_filler_columns(df, 4)
    assert wide_df.columns == [
        KEY_COLUMN,
        "value",
        f"Cloned_{KEY_COLUMN}",
        "Cloned_value",
        "Cloned_3",
        "Cloned_4",
    ]
    assert collect_sorted_rows(wide_df) == [(None, " x", None, " x", "", "")]
    assert relational.add_filler_columns(df, 1).columns == wide_df.columns[:3]
    assert collect_sorted_rows(relational.cast_to_string_and_fill_nulls(df)) == [
        ("", " x")
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    skewed_df = spark.range(600, numPartitions=6).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS k", "-id AS found")
    salted_df = salted_join(skewed_df, lookup_df, "k", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "k", how).select(*salted_df.columns)
    )


def test_skewed_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6400, numPartitions=64).selectExpr("4L AS k")
    joined_df = salted_join(skewed_df, spark.range(10).toDF("k"), "k", "inner")
    repeated_df = repeat_rows(
        create_local_dataframe(spark, [(4, 6400), (5, 0)], "k int, n bigint"),
        "n",
        rows_per_run=99,
    )
    for df in (joined_df, repeated_df):
        partition_sizes = [
            row["count"]
            for row in df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 2


def test_duplicate_keys(spark):
    df = create_local_dataframe(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (2, ""),
            (2, None),
            (3, "a"),
            (None, "a"),
            (None, "a"),
        ],
        KEYED_SCHEMA,
    )
    assert collect_sorted_rows(reconcile.find_duplicate_keys(df, KEY_COLUMN)) == [
        (1, 2, 1),
        (2, 3, 2),
    ]


@pytest.mark.parametrize("buckets", [1, reconcile.KEY_BUCKETS])
def test_duplicate_keys_are_exact_despite_bucket_collisions(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(reconcile, "KEY_BUCKETS", buckets)
    unique_rows = [(key, "x") for key in ("A", "a ", "\u00e9", "e\u0301")]
    duplicate_rows = [
        ("a", None),
        ("a", None),
        ("a", ""),
        ("", "x"),
        ("", "X"),
        (None, "x"),
        (None, "x"),
    ]
    df = create_local_dataframe(
        spark, unique_rows + duplicate_rows, "`the key.` string, count string"
    )
    assert collect_sorted_rows(reconcile.find_duplicate_keys(df, KEY_COLUMN)) == [
        ("", 2, 2),
        ("a", 3, 2),
    ]
    for no_duplicates_df in (df.limit(0), df.where("`count` = 'x'")):
        assert (
            collect_sorted_rows(
                reconcile.find_duplicate_keys(no_duplicates_df, KEY_COLUMN)
            )
            == []
        )


@pytest.mark.parametrize(
    "key",
    [
        "collate(IF(id = 0, 'a', 'A'), 'UTF8_LCASE')",
        "double(IF(id = 0, '0.0', '-0.0'))",
    ],
)
def test_equal_keys_with_different_bytes_are_duplicates(spark, key):
    duplicates_df = reconcile.find_duplicate_keys(
        spark.range(2).selectExpr("id", f"{key} AS k"), "k"
    )
    assert collect_sorted_rows(duplicates_df.drop("record_id")) == [(2, 2)]


def test_diff_by_key_ignores_duplicate_rows(spark):
    old_df = create_local_dataframe(
        spark,
        [(1, None), (1, None), (2, None), (3, "a"), (5, "a"), (5, "b"), (None, "a")],
        KEYED_SCHEMA,
    )
    new_df = create_local_dataframe(
        spark, [(1, None), (2, ""), (4, "a"), (5, "a")], KEYED_SCHEMA
    )
    assert collect_sorted_rows(reconcile.diff_by_key(old_df, new_df, KEY_COLUMN)) == [
        (2, "changed", 1, 1),
        (3, "removed", 1, 0),
        (4, "added", 0, 1),
        (5, "changed", 2, 1),
    ]


def test_columns_are_compared_on_unambiguous_keys(spark):
    left_df = create_local_dataframe(
        spark,
        [(1, None), (1, None), (2, None), (3, "a"), (4, "a"), (4, None), (None, "a")],
        KEYED_SCHEMA,
    )
    right_df = create_local_dataframe(
        spark, [(1, None), (2, ""), (3, "A"), (4, "a"), (None, "a")], KEYED_SCHEMA
    )
    assert collect_sorted_rows(
        reconcile.compare_columns(left_df, right_df, KEY_COLUMN)
    ) == [("value", 3, 1, 1, 1)]
    assert collect_sorted_rows(
        reconcile.compare_columns(left_df, right_df.limit(0), KEY_COLUMN)
    ) == [("value", 0, 0, 0, 0)]


def compute_distances(edges: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    distances = {}
    for source in {node for edge in edges for node in edge}:
        visited, frontier, distance = {source}, {source}, 0
        while frontier:
            frontier, distance = {
                b for a, b in edges if a in frontier
            } - visited, distance + 1
            visited |= frontier
            distances.update({(source, target): distance for target in frontier})
    return distances


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((n, n + 1) for n in range(200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, n) for n in range(2000, 2100)),
        *((rng.randrange(3000, 3150), rng.randrange(3000, 3150)) for _ in range(110)),
        (5000, 5000),
    ]
    roots = {}
    for node, reachable_node in compute_distances(edges + [(b, a) for a, b in edges]):
        if reachable_node < roots.get(node, node):
            roots[node] = reachable_node
    assert collect_sorted_rows(
        connected_components(create_local_dataframe(spark, edges, "a int, b int"))
    ) == sort_rows(*roots.items())
    assert (
        collect_sorted_rows(
            connected_components(create_local_dataframe(spark, [], "a int, b int"))
        )
        == []
    )


def test_shortest_distances_in_cyclic_graph(spark):
    edges = [
        (0, 1),
        (1, 2),
        (2, 0),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
        (6, 7),
        (0, 3),
        (0, 1),
        (8, 8),
        (9, 7),
    ]
    distances_df = shortest_distances(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    assert collect_sorted_rows(distances_df) == sort_rows(
        *((*pair, distance) for pair, distance in compute_distances(edges).items())
    )


def test_customers_are_grouped_by_shared_contacts_ignoring_placeholders(spark):
    rows = [
        (1, " A@x.test", None),
        (2, "a@X.test ", "+1 (23)"),
        (3, "", "1-23"),
        (3, None, "1-23"),
        (4, "123", "none"),
        (5, "", "n/a"),
        (None, "a@x.test", "999"),
        *((n, None, "999") for n in (6, 7, 8)),
    ]
    groups_df = group_customers(
        create_local_dataframe(spark, rows, "id int, mail string, phone string"),
        "id",
        "mail",
        "phone",
        2,
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((n, n, 1) for n in range(4, 9)),
    ]


def test_column_profiling(spark):
    df = create_local_dataframe(
        spark,
        [(None, value) for value in ("", "", " ", "n.a.", "1", None)],
        KEYED_SCHEMA,
    )
    assert collect_sorted_rows(estimate_cardinalities(df)) == [
        (KEY_COLUMN, 0, 0),
        ("value", 5, 4),
    ]
    assert collect_sorted_rows(estimate_cardinalities(df.limit(0))) == [
        (KEY_COLUMN, 0, 0),
        ("value", 0, 0),
    ]
    assert collect_sorted_rows(count_non_numeric(df, ["value"])) == [("value", 5, 3)]


def test_totals_and_quantiles_preserve_18_digit_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    entries_df = create_local_dataframe(
        spark,
        [
            *((n, "01", str(max_amount), "1,5") for n in range(3)),
            (3, None, "0.005", ""),
        ],
        ENTRY_SCHEMA,
    )
    assert collect_sorted_rows(ledger.control_totals(entries_df)) == [
        ("01", 3, 3 * max_amount, 0, None, 3),
        (None, 1, Decimal("0.01"), 0, None, 1),
    ]
    assert collect_sorted_rows(ledger.amount_quantiles(entries_df, {"p50": 0.5})) == [
        ("01", 3, max_amount)
    ]


def test_quantiles_are_within_tolerance_when_account_exceeds_sketch_size(spark):
    row_count = 400_000
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    entries_df = spark.range(1, row_count + 1, numPartitions=7).selectExpr(
        "'hot' AS coa", "CAST(id AS string) AS amt_rpt"
    )
    (result,) = ledger.amount_quantiles(entries_df, quantiles).collect()
    assert all(
        abs(float(result[name]) - quantile * row_count) <= 0.005 * row_count
        for name, quantile in quantiles.items()
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_rates_are_robust_to_outliers(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    reported_amounts = [-2000, -2000, -204, -202, -200, -198, -196, -99, 200]
    rows = [
        *((n, "A", str(value), "100") for n, value in enumerate(reported_amounts)),
        (9, "A", "0", "1"),
        (10, "A", "1", "0"),
    ]
    entries_df = create_local_dataframe(
        spark, [*rows, (11, "few", "1", "1"), (12, None, "1", "1")], ENTRY_SCHEMA
    )
    flagged_df = ledger.flag_suspect_amounts(entries_df, min_entries=9).select(
        "entry_id", "rate", "is_suspect"
    )
    expected_rate = statistics.median(reported_amounts) / 100
    assert collect_sorted_rows(flagged_df) == [
        (n, expected_rate, n in (0, 1, 7, 8)) for n in range(9)
    ]


def test_column_labels_are_predicted_from_values_not_position(spark):
    def make_record(n):
        return [str(n * 37), f"user{n}@mail.test", f"2020-01-{n % 28 + 1:02}"]

    model = train_column_classifier(
        create_local_dataframe(
            spark, [(make_record(n),) for n in range(50)], "fields array<string>"
        ),
        ["No", "Mail", "Day"],
    )
    holdout_rows = [
        ("f", [*make_record(n)[::-1], "", "☃☃☃☃☃☃☃"]) for n in range(100, 120)
    ]
    predictions = collect_sorted_rows(
        predict_column_labels(
            create_local_dataframe(
                spark, holdout_rows, "file_path string, fields array<string>"
            ),
            model,
        )
    )
    assert predictions[:3] == [
        ("f", 0, 20, "Day"),
        ("f", 1, 20, "Mail"),
        ("f", 2, 20, "No"),
    ]
    assert predictions[3][:3] == ("f", 4, 20) and predictions[3][3] in (
        "No",
        "Mail",
        "Day",
    )


def test_converged_components_are_not_rematerialized_every_iteration(
    spark, monkeypatch
):
    def materialize_and_count(df, label, materialize=graph.materialize):
        row_counts.append((materialized_df := materialize(df, label)).count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    edges = [
        *((n, n + 1) for n in range(12)),
        *((n, n + 1) for n in range(100, 300, 2)),
    ]
    roots = dict(
        graph.connected_components(
            create_local_dataframe(spark, edges, "a int, b int")
        ).collect()
    )
    assert roots == {high: low if low >= 100 else 0 for low, high in edges}
    assert row_counts[0] == 112 and set(row_counts[3:]) == {12}
