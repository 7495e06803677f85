"""Cleaning, aggregation and validation of ledger entries, whose amounts and dates are unvalidated strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablegate.functions import dates, text
from tablegate.functions.values import parse_amount
from tablegate.operators import ledger
from tablegate.operators.profiling import count_non_numeric
from tablegate.plans.dataset import Dataset

AMOUNT_COLUMNS = ("amt_rpt", "amt_org")
DAY_FIRST_FORMAT = "%d/%m/%Y"
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def strip_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all characters except digits and dots from both amount columns."""
    cleaned_columns = (
        text.strip_non_numeric(col(name)).alias(f"{name}_cleaned")
        for name in AMOUNT_COLUMNS
    )
    return _read_ledger_entries(spark, data_dir).select("entry_id", *cleaned_columns)


def non_numeric_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each amount column that contain no digits or dots."""
    return count_non_numeric(_read_ledger_entries(spark, data_dir), AMOUNT_COLUMNS)


def decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace decimal commas with dots in the original amount, returning the string and, if valid, its number."""
    normalized_amount = text.decimal_comma_to_dot(col("amt_org")).alias("amt_text")
    return (
        _read_ledger_entries(spark, data_dir)
        .select("entry_id", normalized_amount)
        .withColumn("amount", parse_amount(col("amt_text")))
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the batch date in both year-month-day and day/month/year formats."""
    batch_date = col("batch_date")
    return _read_ledger_entries(spark, data_dir).select(
        "entry_id",
        dates.parse_date(batch_date).alias("iso_date"),
        dates.parse_date(batch_date, DAY_FIRST_FORMAT).alias("day_first_date"),
    )


def batch_date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the batch date and format it as yyyyMMdd, using a default if it is missing."""
    stamped_df = _read_ledger_entries(spark, data_dir).withColumn(
        "batch_stamp", dates.batch_stamp(col("batch_date"))
    )
    return stamped_df.selectExpr(
        "entry_id",
        "batch_date IS NULL AS is_default",
        "batch_stamp IS NOT NULL AS is_valid",
        "batch_stamp",
    )


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's delivery latency in seconds and as a human-readable string."""
    seconds = dates.seconds_between(col("sent_at"), col("received_at"))
    return (
        _read_ledger_entries(spark, data_dir)
        .withColumn("seconds", seconds)
        .select(
            "entry_id",
            col("seconds").cast("double").alias("duration_seconds"),
            dates.format_duration(col("seconds")).alias("duration_text"),
        )
    )


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact control totals per account and count the amounts excluded from them."""
    return ledger.control_totals(_read_ledger_entries(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile amounts per account, as a basis for range rules."""
    return ledger.amount_quantiles(_read_ledger_entries(spark, data_dir), QUANTILES)


def learned_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rate between the two amount columns for each account and flag outlier entries."""
    return ledger.flag_suspect_amounts(_read_ledger_entries(spark, data_dir)).select(
        "entry_id", "coa", "rate", "is_suspect"
    )


def _read_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("ledger_entries")
