"""Tests for properties shared by the corpus plans."""

import duckdb
import pytest
from pyspark import SparkContext, TaskContext

from tablegate.llm import equivalents, plans
from tablegate.llm.__main__ import main
from tablegate.llm.batches import rebalance_row_groups
from tests.builders import collect_sorted_rows
from tests.duck import to_multiset


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(
            plans.substring_dedup, equivalents.SUBSTRING_DEDUP_SQL, id="substring_dedup"
        ),
        pytest.param(plans.exact_top_k, equivalents.EXACT_TOP_K_SQL, id="exact_top_k"),
    ],
)
def test_cli_output_matches_equivalent_sql(spark, data_root, tmp_path, plan, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{data_root}/sf0.001/{name}.parquet'"
        )
    expected = connection.execute(sql)
    main([plan.__name__, str(data_root / "sf0.001"), str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df.collect()) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "name", ["quality_rules", "bpe_tokens", "license_scan", "quality_classifier"]
)
def test_per_document_plan_runs_in_single_pass_without_shuffle(
    spark, data_root, capsys, name
):
    plans.PLANS[name](spark, str(data_root / "sf0.001")).explain()
    physical_plan = capsys.readouterr().out
    assert physical_plan.count("by_slab(") == 1 and "Exchange" not in physical_plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in physical_plan


def test_rebalances_only_tables_with_insufficient_parallelism(
    spark, tmp_path, monkeypatch
):
    def create_parquet_df(num_rows: int, num_files: int):
        spark.range(num_rows, numPartitions=num_files).write.parquet(
            path := str(tmp_path / f"{num_rows}-{num_files}")
        )
        return spark.read.parquet(path)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    rebalanced_df = rebalance_row_groups(create_parquet_df(500, 1), min_rows=100)
    assert len(rebalanced_df.inputFiles()) == 4 and sorted(
        row.id for row in rebalanced_df.collect()
    ) == list(range(500))
    assert all(
        rebalance_row_groups(df, min_rows=100) is df
        for df in (
            create_parquet_df(500, 4),
            create_parquet_df(50, 1),
            create_parquet_df(0, 1),
        )
    )


@pytest.mark.parametrize(
    "name", ["substring_dedup", "sharding", "language_model_scores", "best_fit_packing"]
)
def test_task_retries_do_not_change_results(spark, data_root, monkeypatch, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def read_with_task_failures(*args, original_read=plans.read_table):
        df = original_read(*args).repartition(3)
        return df.mapInArrow(fail_first_attempt, df.schema)

    expected = collect_sorted_rows(plans.PLANS[name](spark, str(data_root / "sf0.001")))
    monkeypatch.setattr(plans, "read_table", read_with_task_failures)
    assert (
        collect_sorted_rows(plans.PLANS[name](spark, str(data_root / "sf0.001")))
        == expected
    )
