"""Tests for physical plan properties that affect performance at scale."""

import pytest

from tablegate.plans import customers, ledger, rules, validation


@pytest.fixture
def explain(spark, data_root, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_physical_plan(plan) -> str:
        plan(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        validation.numeric_check,
        validation.varchar_length_check,
        validation.field_count_check,
        validation.file_quality_report,
        validation.reject_summary,
        validation.invalid_value_sample,
        validation.sampled_defect_rate,
        validation.feed_column_profile,
    ],
)
def test_validation_scans_and_splits_each_line_once_in_jvm(explain, plan):
    physical_plan = explain(plan)
    (scan,) = [
        line for line in physical_plan.splitlines() if "feed_lines.parquet" in line
    ]
    assert "In(file_id" in scan
    assert physical_plan.count("split(line_text") == 1
    assert not any(
        node in physical_plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(explain):
    assert "GreaterThanOrEqual(subscription_date,1992-01-01)" in explain(
        rules.left_join_count
    )
    assert "EqualTo(country,Velmarra)" in explain(customers.filtered_extract)
    assert "ReadSchema: struct<coa:string,amt_rpt:string>" in explain(
        ledger.approx_amount_quantiles
    )


def test_duplicate_keys_prefilters_on_key_before_shuffling_full_rows(explain):
    physical_plan = explain(customers.duplicate_keys)
    assert "ReadSchema: struct<user_id:string>" in physical_plan
    assert (
        physical_plan.count("LeftSemi, BuildRight") == 3
        and "SortMergeJoin" not in physical_plan
    )


def test_grand_total_uses_no_window_or_join(explain):
    assert not any(
        node in explain(customers.country_grand_total) for node in ("Window", "Join")
    )
