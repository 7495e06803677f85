import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tablegate.llm import plans, sharding
from tablegate.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import collect_by_id


def ids(spark, num_rows: int, num_partitions: int = 3):
    return spark.range(num_rows, numPartitions=num_partitions).toDF("doc_id")


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]


def test_assignments_match_sequential_hash_ring_reference(spark):
    ring = sorted(
        (sharding._virtual_node_position(shard, replica), shard)
        for shard in range(5)
        for replica in range(3)
    )
    hash_columns = (
        sharding._ring_hash("doc_id", purpose) for purpose in ("position", "priority")
    )
    hashed_keys = ids(spark, 503).select("doc_id", *hash_columns).collect()
    pending = sorted(
        (bisect_left(ring, (position,)) % len(ring), priority, key)
        for key, position, priority in hashed_keys
    )
    shard_sizes, expected = Counter(), {}
    for offset in range(len(ring)):
        for home_node, _, key in pending:
            shard = ring[(home_node + offset) % len(ring)][1]
            if key not in expected and shard_sizes[shard] < 100 + (shard < 3):
                expected[key] = (shard, shard_sizes[shard], ring[home_node][1])
                shard_sizes[shard] += 1
    for num_partitions in (1, 7):
        assigned_df = assign_shards(ids(spark, 503, num_partitions), 5, virtual_nodes=3)
        assert collect_by_id(assigned_df, "shard", "slot", "home_shard") == expected


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    baseline, with_extra_shard, with_extra_rows = (
        collect_by_id(
            assign_shards(ids(spark, num_rows), num_shards), "shard", "home_shard"
        )
        for num_rows, num_shards in ((20_000, 16), (20_000, 17), (21_000, 16))
    )
    assert all(
        with_extra_shard[key][1] in (home_shard, 16)
        for key, (_, home_shard) in baseline.items()
    )
    assert (
        sum(with_extra_shard[key][0] != shard for key, (shard, _) in baseline.items())
        < 2 * 20_000 / 17
    )
    assert (
        sum(with_extra_rows[key][0] != shard for key, (shard, _) in baseline.items())
        < 1000
    )


def test_hot_key_overflows_to_next_shards_within_load_bound(spark):
    skewed_df = ids(spark, 3000).withColumn(
        "host", expr("IF(doc_id % 3 = 0, NULL, doc_id % 400)")
    )
    assert_balanced_and_contiguous(
        collect_sorted_rows(
            assign_shards(skewed_df, 8, key="host").select("shard", "slot")
        ),
        8,
    )
    shard_sizes = dict(
        assign_shards(skewed_df, 8, key="host", slack=0.2)
        .groupBy("shard")
        .count()
        .collect()
    )
    assert (max(shard_sizes.values()), sum(shard_sizes.values())) == (450, 3000)


def test_duplicate_ids_are_ranked_across_tasks_without_changing_result(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS doc_id", "id"
    )
    actual = (
        assign_shards(skewed_df, 4)
        .select("id", "shard", "slot", spark_partition_id())
        .collect()
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1200
    assert_balanced_and_contiguous([row[1:3] for row in actual], 4)
    monkeypatch.setattr(sharding, "hot_keys", lambda *_: [])
    assert sorted(row[:3] for row in actual) == sorted(
        assign_shards(skewed_df, 4).select("id", "shard", "slot").collect()
    )


def test_handles_edge_case_tables(spark):
    docs_df = corpus.with_clashing_columns(
        corpus.table(spark, [(None, None), (None, "a"), *[(1, "x" * 10**6)] * 3])
    )
    assigned_df = assign_shards(docs_df, 16)
    assert_balanced_and_contiguous(
        collect_sorted_rows(assigned_df.select("shard", "slot")), 16
    )
    assert assigned_df.count() == 5 and corpus.preserves_clashing_columns(
        assigned_df, replaced=["shard"]
    )
    assert assign_shards(docs_df.limit(0), 16).collect() == []
    with pytest.raises(ValueError, match="virtual nodes"):
        assign_shards(docs_df, 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(ids(spark, 50), 2), str(tmp_path / "out"), rows_per_file=10
    )
    (part_file,) = tmp_path.glob("out/shard=1/part=2/part-*")
    assert [row.slot for row in spark.read.parquet(str(part_file)).collect()] == [
        20,
        21,
        22,
        23,
        24,
    ]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50


def test_plan_is_balanced_and_uses_no_python_udfs(spark, data_dir, capsys):
    result_df = plans.sharding(spark, data_dir)
    result_df.explain()
    physical_plan = capsys.readouterr().out
    assert not any(
        node in physical_plan for node in ("Python", "Arrow", "RDD", "SinglePartition")
    )
    actual = collect_by_id(
        result_df, "size", "text_crc32", "law", "grown_shard", "shard", "slot"
    )
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in corpus.read_stored_texts(data_dir).items()
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[:4] for doc_id, row in actual.items()} == expected
    assert_balanced_and_contiguous([row[4:] for row in actual.values()], 16)
