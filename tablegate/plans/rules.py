"""The dataset's data quality rules, and the run configuration and dependencies from its control tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if

from tablegate.frames import create_local_dataframe
from tablegate.functions.dates import in_years
from tablegate.functions.status import status_column
from tablegate.jobs.adhoc import check_file, check_paths
from tablegate.jobs.rules import check_batches, run_rules
from tablegate.operators import dependencies
from tablegate.operators.relational import measure_left_join
from tablegate.plans.dataset import CUSTOMER_SCHEMA, PUBLISHED_TABLES, Dataset
from tablegate.plans.scans import ADHOC_FOLDER
from tablegate.sessions import create_isolated_session
from tablegate.sinks.files import write_gzip_delimited
from tablegate.storage import scratch_folder

# The years checked by the predefined rules, and the most recent of those years.
LISTED_YEARS = (1992, 1993, 1995, 2021)
RECENT_YEARS = (2021,)

MEASURE_CHECKS = {
    "Total Record Count": "SELECT count(*) FROM __TABLE__",
    "Count where a = 1": "SELECT count_if(a = 1) FROM __TABLE__",
    "Count where b = 'value'": "SELECT count_if(CAST(b AS string) = 'value') FROM __TABLE__",
    "Sum of column c": "SELECT sum(c) FROM __TABLE__",
    "Sum of column d": "SELECT sum(d) FROM __TABLE__",
}
WILDCARD_PATHS = (
    "/landing/hr/people/people_*.csv",
    "/landing/crm/subscribers/subscribers_00?.csv",
    "/landing/finance/*/payouts*.csv",
    "/landing/adhoc/part*.csv",
)
# A cast alone would accept strings such as NaN, so the sum requires an inferred numeric type.
_STRICT_SUM_SQL = """
    SELECT sum(IF({0} IS NULL OR typeof({0}) IN ('int', 'bigint', 'double'),
                  CAST({0} AS double), raise_error('{0} is not numeric')))
    FROM __TABLE__
"""
DELIVERY_CHECKS = {
    "Total Record Count": "SELECT count(*) FROM __TABLE__",
    "Distinct Email": "SELECT count(DISTINCT Email) FROM __TABLE__",
    "Sum of AMT_RPT": _STRICT_SUM_SQL.format("AMT_RPT"),
    "Sum of AMT_ORG": _STRICT_SUM_SQL.format("AMT_ORG"),
}


def rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every batch's enabled rules against the published tables. A batch with a missing table returns no rows."""
    dataset = Dataset(spark, data_dir)
    report = check_batches(dataset.control, dataset.published_tables())
    return report.table().select(
        "batch_name", "dqc_id", "scripts", "result", "status", "is_error"
    )


def sql_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each enabled single-query rule, ignoring batch dependencies."""
    return _run_rules(spark, data_dir, scripts=False).select(
        "dqc_id", "result_rows", "result", "status", "is_error"
    )


def script_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each enabled script rule in isolation, ignoring batch dependencies. Its last query sets the status."""
    report_df = _run_rules(spark, data_dir, scripts=True)
    return report_df.selectExpr(
        "dqc_id", "scripts AS script_path", "result", "status", "is_error"
    )


def mixed_format_rule_suite(
    spark: SparkSession, data_dir: str, batch_name: str = "DAILY_CORE"
) -> DataFrame:
    """Run one batch's rules with the subscribers published as gzip text and the other tables as Parquet."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.published_tables()
    gzip_table = write_gzip_delimited(
        dataset.published_rows("SUBSCRIBERS"), scratch_folder(spark, "export")
    )
    tables["SUBSCRIBERS"] = replace(
        gzip_table,
        schema=dataset.feed_like("SUBSCRIBERS", CUSTOMER_SCHEMA).sheet.schema,
    )
    return (
        check_batches(dataset.control, tables, [batch_name])
        .table()
        .select("dqc_id", "result", "status", "is_error")
    )


def adhoc_file_checks(
    spark: SparkSession,
    data_dir: str,
    path: str = f"{ADHOC_FOLDER}/measures.csv",
    checks: Mapping[str, str] = MEASURE_CHECKS,
) -> DataFrame:
    """Run named checks on one file. ANSI mode is enabled, so numeric checks fail on non-numeric strings."""
    ansi_session = create_isolated_session(spark, {"spark.sql.ansi.enabled": "true"})
    results_df = check_file(Dataset(ansi_session, data_dir).landing, path, checks)
    result_rows = results_df.selectExpr(
        "check_name", "try_cast(value AS double)", "error IS NOT NULL"
    ).collect()
    return create_local_dataframe(
        spark, result_rows, "check_name string, value double, is_error boolean"
    )


def adhoc_glob_checks(
    spark: SparkSession,
    data_dir: str,
    paths: Iterable[str] = WILDCARD_PATHS,
    checks: Mapping[str, str] = DELIVERY_CHECKS,
) -> DataFrame:
    """Run named checks for each glob pattern, reading its matching files as one table with an inferred schema."""
    return check_paths(Dataset(spark, data_dir).landing, paths, checks).selectExpr(
        "path AS path_pattern",
        "check_name",
        "files",
        "try_cast(value AS double) AS value",
        "error IS NOT NULL AS is_error",
    )


def birth_year_rule(
    spark: SparkSession, data_dir: str, years: Iterable[int | str] = LISTED_YEARS
) -> DataFrame:
    """Count the people born in the given years. The rule passes only if the count is zero."""
    people_df = Dataset(spark, data_dir).table("people")
    match_count = count_if(in_years(col("date_of_birth"), years))
    return _with_rule_status(
        people_df.agg(match_count.alias("cnt"), count("*").alias("total_rows"))
    )


def left_join_count(
    spark: SparkSession, data_dir: str, years: Iterable[int | str] = LISTED_YEARS
) -> DataFrame:
    """Left join subscribers from the given years to account holders. The rule passes if the row count is zero."""
    dataset = Dataset(spark, data_dir)
    subscribers_df = dataset.table("subscribers").where(
        in_years(col("subscription_date"), years)
    )
    return _with_rule_status(
        measure_left_join(subscribers_df, dataset.table("account_holders"), "row_index")
    )


def job_title_groups_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distinct job title counts for the listed birth years and the recent birth years, in one scan."""
    birth_date = col("date_of_birth")
    is_listed = in_years(birth_date, LISTED_YEARS)
    is_recent = in_years(birth_date, RECENT_YEARS)
    return _with_rule_status(
        Dataset(spark, data_dir)
        .table("people")
        .where(is_listed | is_recent)
        .groupBy("job_title")
        .agg(
            bool_or(is_listed).alias("is_listed"), bool_or(is_recent).alias("is_recent")
        )
        .selectExpr(
            "count_if(is_listed) AS listed_groups",
            "count_if(is_recent) AS recent_groups",
        )
        .selectExpr("*", "listed_groups + recent_groups AS cnt")
    )


def control_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run's work list: each enabled feed with its paths and its batch's rule count."""
    control = Dataset(spark, data_dir).control
    return dependencies.build_work_list(
        control.manifest, control.rule_rows, "/landing/", "/staging/"
    )


def rule_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables required by each batch's rules and whether they have all been published."""
    control = Dataset(spark, data_dir).control
    return dependencies.find_required_tables(
        control.manifest, control.rule_rows, PUBLISHED_TABLES
    )


def rule_feed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the source feed and batch of each table listed in a batch's rules."""
    control = Dataset(spark, data_dir).control
    return dependencies.find_source_feeds(control.manifest, control.rule_rows)


def batch_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the upstream batches that each batch's rules depend on, directly or transitively."""
    control = Dataset(spark, data_dir).control
    return dependencies.find_upstream_batches(control.manifest, control.rule_rows)


def _run_rules(spark: SparkSession, data_dir: str, *, scripts: bool) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    rules = [
        rule for rule in dataset.control.enabled_rules() if rule.is_script == scripts
    ]
    return run_rules(spark, rules, dataset.published_tables()).table()


def _with_rule_status(counts: DataFrame) -> DataFrame:
    return counts.select("*", status_column(col("cnt") == 0))
