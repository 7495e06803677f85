"""Plans that validate the dataset's landed files without publishing them.

Value checks cover readable feeds: those with a valid schema sheet, at least one file and no
header mismatches. Structural checks cover every enabled feed with a valid schema sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablegate.jobs.gate import (
    build_audit_table,
    flatten_audit,
    validate_feeds,
    refusal_audit,
)
from tablegate.operators import checks, samples
from tablegate.operators.deliveries import match_files_to_feeds, find_duplicate_files
from tablegate.operators.matching import train_column_classifier, predict_column_labels
from tablegate.operators.profiling import profile_feed_columns
from tablegate.plans.dataset import Dataset
from tablegate.sheets import TypeFamily
from tablegate.sources.intake import Intake

SAMPLE_FRACTION = 0.1

# Columns with indistinguishable values share a classifier label.
_SHARED_LABELS = {"Phone 1": "Phone", "Phone 2": "Phone"}


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every position where a landed file's header differs from its feed's schema sheet."""
    return checks.header_differences(
        Dataset(spark, data_dir).intake(check_headers=False)
    )


def numeric_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every integer and decimal column for blank and invalid values."""
    return checks.check_values(
        _load_readable_intake(spark, data_dir), {TypeFamily.INTEGER, TypeFamily.DECIMAL}
    )


def date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every date and datetime column for blank and invalid values."""
    return checks.check_values(
        _load_readable_intake(spark, data_dir), {TypeFamily.DATE}
    )


def varchar_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check text columns for values that exceed the declared length."""
    return checks.check_text_lengths(_load_readable_intake(spark, data_dir))


def field_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files containing records with too few or too many fields."""
    return checks.check_field_counts(
        Dataset(spark, data_dir).intake(check_headers=False)
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score for every landed file to show which files caused a load to fail."""
    return checks.score_files(Dataset(spark, data_dir).intake())


def audit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit messages a load would produce for each readable feed, one message per row."""
    return flatten_audit(
        build_audit_table(spark, validate_feeds(_load_readable_intake(spark, data_dir)))
    )


def refused_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit messages for enabled feeds missing a schema sheet or files, and for each header mismatch."""
    dataset = Dataset(spark, data_dir)
    return refusal_audit(Intake.open(dataset.landing, dataset.control.enabled_feeds()))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's malformed records, grouped by their combination of reject reasons."""
    return checks.summarize_rejects(_load_readable_intake(spark, data_dir))


def reject_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of each feed's malformed records to its reject file and return the written records."""
    dataset = Dataset(spark, data_dir)
    intake = dataset.intake(check_headers=False)
    warehouse = dataset.new_warehouse()
    warehouse.clear_rejects([feed.job_name for feed in intake.feeds])
    warehouse.write_rejects(samples.sample_rejects(intake))
    return warehouse.rejects().select(
        "job_name", "reject_no", "malformed_total", "raw_line", "error_details"
    )


def invalid_value_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the invalid values in each decimal column to share with the data provider."""
    return samples.sample_bad_values(
        _load_readable_intake(spark, data_dir), {TypeFamily.DECIMAL}
    )


def sampled_defect_rate(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Estimate each feed's fraction of invalid records from a sample before the full load."""
    return samples.estimate_defect_rates(
        _load_readable_intake(spark, data_dir), fraction
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, distinct values, lengths and the most frequent value."""
    return profile_feed_columns(_load_readable_intake(spark, data_dir))


def glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each landed file to the enabled feeds by file pattern and count its records."""
    dataset = Dataset(spark, data_dir)
    return match_files_to_feeds(dataset.landing, dataset.control.enabled_feeds())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file in the same feed and would load its records twice."""
    dataset = Dataset(spark, data_dir)
    return find_duplicate_files(
        Intake.open(
            dataset.landing, dataset.control.enabled_feeds(), check_headers=False
        )
    )


def learned_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the subscriber feed and label the columns of prospect files with mismatched headers."""
    dataset = Dataset(spark, data_dir)
    training_feed = dataset.control.feed("SUBSCRIBERS")
    drifted_feed = dataset.control.feed("PROSPECTS")
    intake = Intake.open(dataset.landing, [training_feed, drifted_feed])
    labels = [_SHARED_LABELS.get(name, name) for name in training_feed.sheet.names]
    model = train_column_classifier(intake.only([training_feed]).records(), labels)
    return predict_column_labels(
        intake.only([drifted_feed]).where(~col("header_ok")).records(), model
    )


def _load_readable_intake(spark: SparkSession, data_dir: str) -> Intake:
    return Dataset(spark, data_dir).intake().readable()
