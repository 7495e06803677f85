"""Plans that extract, compare and profile the dataset's published tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tablegate.frames import union_all
from tablegate.operators import reconcile, relational
from tablegate.operators.customers import group_customers
from tablegate.operators.profiling import estimate_cardinalities
from tablegate.plans.dataset import CUSTOMER_SCHEMA, Dataset
from tablegate.sources.scans import scan_typed

PREVIEW_ROWS = 100
ADDED_COLUMNS = 240

# Business key column of each published table.
_RECORD_ID_COLUMNS = {
    "subscribers": "customer_id",
    "account_holders": "customer_id",
    "people": "user_id",
}


def limit_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview up to ``rows`` arbitrary rows of the people table."""
    return Dataset(spark, data_dir).table("people").limit(rows)


def filtered_extract(
    spark: SparkSession, data_dir: str, country: str = "Velmarra"
) -> DataFrame:
    """Extract contact details for subscribers in ``country`` who have an email address and no second phone number."""
    subscribers = Dataset(spark, data_dir).table("subscribers")
    condition = (col("country") == country) & isnotnull("email") & isnull("phone_2")
    return subscribers.where(condition).selectExpr(
        "row_index AS subscriber_no",
        "customer_id",
        "email",
        "phone_1 AS phone",
        "year(subscription_date) AS subscription_year",
        "length(company) AS company_length",
        "'SUBSCRIBERS' AS source_table",
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all account holder columns to string and replace nulls with empty strings for downstream delivery."""
    return relational.cast_to_string_and_fill_nulls(
        Dataset(spark, data_dir).table("account_holders")
    )


def widen_columns(
    spark: SparkSession, data_dir: str, added: int = ADDED_COLUMNS
) -> DataFrame:
    """Widen the subscribers table for export by appending copies of its columns, then empty filler columns."""
    return relational.add_filler_columns(
        Dataset(spark, data_dir).table("subscribers"), added
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the people table on all columns."""
    return Dataset(spark, data_dir).table("people").distinct()


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both customer tables, tagging each row with its ``source_table``."""
    return relational.union_with_source_tag(
        _read_customer_tables(spark, data_dir), "source_table"
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both customer tables and remove duplicate rows."""
    return union_all(_read_customer_tables(spark, data_dir).values()).distinct()


def job_title_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank job titles by frequency, with ties sharing a dense rank."""
    return relational.rank_by_count(
        Dataset(spark, data_dir).table("people"), "job_title"
    )


def country_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers with a non-null ``row_index`` per country, adding the grand total to each row."""
    subscribers = Dataset(spark, data_dir).table("subscribers")
    return relational.count_with_total(
        subscribers.where("row_index IS NOT NULL"), "country"
    )


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that are in the subscribers table but not in the account holders table."""
    missing = relational.find_missing_keys(
        *_read_customer_tables(spark, data_dir).values(), "customer_id"
    )
    return missing.withColumnRenamed("cnt", "subscriber_rows")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each table, distinguishing exact duplicates from conflicting versions."""
    return _union_table_reports(spark, data_dir, reconcile.find_duplicate_keys)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every published column to identify candidate keys and near-constant columns."""
    return _union_table_reports(
        spark, data_dir, lambda table, _key: estimate_cardinalities(table)
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``row_index`` keys that reloading the subscriber feed would add, remove or change in its table."""
    dataset = Dataset(spark, data_dir)
    published = dataset.table("subscribers")
    incoming = scan_typed(
        dataset.landing, dataset.feed_like("SUBSCRIBERS", CUSTOMER_SCHEMA)
    ).toDF(*published.columns)
    return reconcile.diff_by_key(published, incoming, "row_index")


def table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two customer tables column by column for customers present in both."""
    return reconcile.compare_columns(
        *_read_customer_tables(spark, data_dir).values(), "row_index"
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers from both tables that are transitively linked by a shared email address or phone number."""
    return group_customers(
        union_all(_read_customer_tables(spark, data_dir).values()),
        "row_index",
        "email",
        "phone_1",
    )


def _read_customer_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return {
        "SUBSCRIBERS": dataset.table("subscribers"),
        "ACCOUNT_HOLDERS": dataset.table("account_holders"),
    }


def _union_table_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return union_all(
        report(dataset.table(name), key).select(lit(name).alias("table_name"), "*")
        for name, key in _RECORD_ID_COLUMNS.items()
    )
