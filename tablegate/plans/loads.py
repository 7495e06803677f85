"""Plans that load the dataset's feeds, each into a new warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablegate.errors import LoadInterrupted, UnreadableFeed
from tablegate.feeds import TableFormat
from tablegate.frames import create_local_dataframe, union_all
from tablegate.functions.dates import batch_day, timestamp_ntz_literal
from tablegate.functions.status import status_text
from tablegate.functions.values import parse_amount, sum_amounts
from tablegate.jobs.increments import SOURCE_FILE_COLUMN, DailyTable, IncrementalLoader
from tablegate.jobs.load import Loader, load_batches, load_named_jobs
from tablegate.jobs.nightly import run_nightly
from tablegate.jobs.promotion import COMPARISON_SCHEMA, promote_batch
from tablegate.jobs.salvage import load_with_quarantine, merge_feed
from tablegate.operators.profiling import count_distinct_values
from tablegate.plans.dataset import (
    CUSTOMER_SCHEMA,
    PUBLISHED_TABLES,
    SCHEMAS,
    Dataset,
    column_names,
)
from tablegate.sessions import map_concurrently
from tablegate.sinks.warehouse import Warehouse
from tablegate.sources.control import parse_batch_names
from tablegate.sources.tables import temporary_catalog
from tablegate.storage import scratch_folder

NAMED_JOBS = ("Resellers", "ACCOUNT_HOLDERS", "JOURNAL", "ACCRUALS", "LAPSED")
SELECTED_BATCHES = "DAILY_CORE, MONTH_END,RETIRED,NO_SUCH_BATCH,DAILY_CORE"
RESTARTED_BATCHES = ("DAILY_CORE", "DAILY_HOLDERS", "WEEKLY_PARTNERS")
PARQUET_TABLES = ("PEOPLE",)
# Each incremental run sees the files that arrived before its cutoff. The last run has no cutoff.
FILE_CUT_OFFS = (datetime(2025, 3, 30, 12), datetime(2025, 3, 31, 12), None)
LEDGER_CUT_OFF = datetime(2025, 3, 1)

_ROUTED_LEDGER_SCHEMA = (
    "destination string, coa string, amt_rpt decimal(18,2), description string, amt_org decimal(18,2),"
    " bad_columns array<string>, wrong_field_count boolean, raw_line string"
)
# The business key and date columns of each published feed.
_RECORD_COLUMNS = {
    "SUBSCRIBERS": ("customer_id", "subscription_date"),
    "ACCOUNT_HOLDERS": ("customer_id", "subscription_date"),
    "PEOPLE": ("user_id", "date_of_birth"),
}

log = logging.getLogger(__name__)


def batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every enabled feed, publish those that pass, write rejects for the others, and return the audit."""
    dataset = Dataset(spark, data_dir)
    return (
        load_batches(dataset.control, Loader(dataset.landing, dataset.new_warehouse()))
        .audit()
        .drop("records_checked")
    )


def selected_batches_load(
    spark: SparkSession, data_dir: str, batch_names: str = SELECTED_BATCHES
) -> DataFrame:
    """Load a comma-separated list of batches and return each batch's outcome and exit code."""
    dataset = Dataset(spark, data_dir)
    report = load_batches(
        dataset.control, Loader(dataset.landing, dataset.new_warehouse()), batch_names
    )
    return report.by_batch(parse_batch_names(batch_names))


def gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the subscriber feed. Return the published table, or an empty DataFrame if it fails."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    report = Loader(dataset.landing, warehouse).load(
        [dataset.control.feed("SUBSCRIBERS")]
    )
    if report.failures:
        return create_local_dataframe(spark, [], CUSTOMER_SCHEMA)
    return warehouse.read("SUBSCRIBERS").toDF(*column_names(CUSTOMER_SCHEMA))


def gated_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the published tables whose feeds pass validation, then return every table's contents."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(dataset, *PUBLISHED_TABLES)
    feeds = [
        feed for feed in dataset.control.named_feeds(PUBLISHED_TABLES) if feed.enabled
    ]
    report = Loader(dataset.landing, warehouse).load(feeds)
    reloaded_jobs = {
        result.feed.job_name for result in report.verdicts if result.passed
    }

    def read_table_with_status(job_name: str) -> DataFrame:
        id_column, date_column = _RECORD_COLUMNS[job_name]
        table_df = warehouse.read(job_name).toDF(
            *column_names(SCHEMAS[PUBLISHED_TABLES[job_name]])
        )
        return table_df.select(
            lit(job_name).alias("job_name"),
            lit(status_text(job_name in reloaded_jobs)).alias("status"),
            "row_index",
            col(id_column).alias("record_id"),
            "email",
            col(date_column).alias("record_date"),
        )

    return union_all(map_concurrently(spark, read_table_with_status, PUBLISHED_TABLES))


def named_job_load(
    spark: SparkSession, data_dir: str, job_names: Sequence[str] = NAMED_JOBS
) -> DataFrame:
    """Load jobs by name with decimal-only validation and report their actual record counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    results = load_named_jobs(
        dataset.control, dataset.landing, warehouse, *job_names
    ).verdicts
    row_counts = warehouse.row_counts(result.feed.job_name for result in results)
    return create_local_dataframe(
        spark,
        [
            (
                r.feed.job_name,
                r.feed.source_directory,
                r.records,
                r.bad_values,
                r.status,
                row_counts[r.feed.job_name],
            )
            for r in results
        ],
        "job_name string, path string, count_records bigint, bad_decimals bigint, status string, published_rows bigint",
    )


def batch_load_restart(
    spark: SparkSession, data_dir: str, batch_names: Sequence[str] = RESTARTED_BATCHES
) -> DataFrame:
    """Interrupt a load after its first table is published, resume it, and return each feed's published row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    loader = Loader(dataset.landing, warehouse)
    run_id = "restarted"
    early_stop_loader = replace(
        loader, concurrency=1, should_stop=lambda: bool(warehouse.tables())
    )
    with suppress(LoadInterrupted):
        load_batches(dataset.control, early_stop_loader, batch_names, run_id)
    results = load_batches(dataset.control, loader, batch_names, run_id).verdicts
    row_counts = warehouse.row_counts(result.feed.job_name for result in results)
    return create_local_dataframe(
        spark,
        [
            (r.feed.batch_name, r.feed.job_name, r.status, row_counts[r.feed.job_name])
            for r in results
        ],
        "batch_name string, job_name string, status string, published_rows bigint",
    )


def load_then_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline: load all batches, then run the rules for batches whose feeds all passed."""
    dataset = Dataset(spark, data_dir)
    loader = Loader(dataset.landing, dataset.new_warehouse())
    return run_nightly(
        dataset.control, loader, standing_tables=dataset.published_tables()
    ).table()


def gzip_load_then_check(
    spark: SparkSession, data_dir: str, parquet_tables: Sequence[str] = PARQUET_TABLES
) -> DataFrame:
    """Run the nightly pipeline with most tables as gzip text. Return per-column distinct counts and rule results."""
    dataset = Dataset(spark, data_dir)
    control = dataset.control
    warehouse = dataset.new_warehouse()
    control.set_formats(
        {
            f.job_name: TableFormat.GZIP
            for f in control.feeds
            if f.job_name not in parquet_tables
        }
    )
    report = run_nightly(
        control,
        Loader(dataset.landing, warehouse),
        standing_tables=dataset.published_tables(),
    )

    checks_df = report.checks.table().select(
        lit("check"), "batch_name", "dqc_id", "result", "status"
    )
    with temporary_catalog(spark) as catalog:
        registered_tables = {
            name: catalog.replace(name, table)
            for name, table in warehouse.tables().items()
        }
    loads_df = count_distinct_values(spark, registered_tables).select(
        lit("load"), "*", lit(status_text(True))
    )
    return loads_df.union(checks_df).toDF("stage", "owner", "item", "result", "status")


def rule_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to promote each batch's new tables in an isolated warehouse, comparing rule results before and after.

    ``live_rows`` is the final row count of the batch's live tables, whether or not the batch was promoted.
    """
    dataset = Dataset(spark, data_dir)
    control = dataset.control
    existing_tables = dataset.published_tables()
    checked_feeds = Loader(dataset.landing, dataset.new_warehouse()).check(
        control.enabled_feeds()
    )

    def attempt_promotion(batch_name: str) -> DataFrame:
        warehouse = dataset.new_warehouse()
        promotion = promote_batch(
            control,
            Loader(dataset.landing, warehouse),
            batch_name,
            existing_tables,
            checked_feeds,
        )
        live_tables = (
            warehouse.tables_over(existing_tables) if promotion.changes else {}
        )
        batch_table_names = live_tables.keys() & {
            feed.job_name.lower() for feed in control.enabled_feeds([batch_name])
        }
        live_rows = sum(
            live_tables[name].read(spark).count() for name in batch_table_names
        )
        return promotion.table().withColumn("live_rows", lit(live_rows).cast("bigint"))

    reports = map_concurrently(
        spark,
        attempt_promotion,
        dict.fromkeys(feed.batch_name for feed in control.enabled_feeds()),
    )
    return union_all(
        [
            create_local_dataframe(spark, [], f"{COMPARISON_SCHEMA}, live_rows bigint"),
            *reports,
        ]
    )


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[datetime | None] = FILE_CUT_OFFS,
) -> DataFrame:
    """Incrementally append each feed's new files, with one run per cutoff, and return each file's load status."""
    dataset = Dataset(spark, data_dir)
    loader = IncrementalLoader(spark, scratch_folder(spark, "increments"))
    feeds = dataset.checkable_feeds()
    for cut_off in cut_offs:
        loader.run(dataset.landing, feeds, cut_off)

    lineage_dfs = (
        loader.table(feed).select(
            lit(feed.job_name).alias("job_name"), SOURCE_FILE_COLUMN
        )
        for feed in feeds
    )
    rows_df = union_all(
        [
            create_local_dataframe(
                spark, [], f"job_name string, {SOURCE_FILE_COLUMN} string"
            ),
            *lineage_dfs,
        ]
    )
    counts_df = rows_df.groupBy(
        "job_name", col(SOURCE_FILE_COLUMN).alias("file_path")
    ).count()
    files_df = loader.register().join(counts_df, ["job_name", "file_path"], "left")
    return files_df.selectExpr(
        "job_name",
        "file_path",
        "run_no",
        "status",
        "coalesce(`count`, 0) AS published_rows",
    )


def backdated_ledger_load(
    spark: SparkSession, data_dir: str, cut_off: datetime = LEDGER_CUT_OFF
) -> DataFrame:
    """Publish the ledger by batch date in two runs and report which partitions late entries added or changed."""
    entries_df = Dataset(spark, data_dir).table("ledger_entries")
    table = DailyTable(
        spark, scratch_folder(spark, "ledger"), entries_df.schema, key="entry_id"
    )
    is_early = col("received_at") < timestamp_ntz_literal(cut_off)
    batch_date = batch_day(col("batch_date"))
    table.add(entries_df.where(is_early), batch_date)
    initial_df = table.read().select(
        "batch_day", lit(True).alias("is_first"), lit(None).alias("value")
    )
    table.add(entries_df.where(~is_early), batch_date)
    final_df = table.read().select(
        "batch_day", lit(False), parse_amount(col("amt_rpt"))
    )

    daily_totals_df = (
        initial_df.union(final_df)
        .groupBy("batch_day")
        .agg(
            expr("count_if(is_first) AS first_rows"),
            expr("count_if(NOT is_first) AS final_rows"),
            sum_amounts(col("value")).alias("rpt_total"),
        )
    )
    action_sql = "CASE first_rows WHEN 0 THEN 'added' WHEN final_rows THEN 'kept' ELSE 'backdated' END AS action"
    return daily_totals_df.selectExpr(
        "batch_day", "first_rows", "final_rows", action_sql, "rpt_total"
    )


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid journal records and quarantine the rest, then return every record with its destination."""
    dataset = Dataset(spark, data_dir)
    try:
        published, quarantine = load_with_quarantine(
            dataset.landing, dataset.new_warehouse(), dataset.enabled_feed("JOURNAL")
        )
    except UnreadableFeed as error:
        log.warning("Nothing is loaded: %s", error)
        return create_local_dataframe(spark, [], _ROUTED_LEDGER_SCHEMA)
    valid_df = published.read(spark).selectExpr(
        "'published'", "*", "array()", "false", "NULL"
    )
    quarantined_df = quarantine.read(spark).selectExpr(
        "'quarantine'", "record.*", "bad_columns", "wrong_field_count", "raw_line"
    )
    return quarantined_df.union(valid_df).toDF(*column_names(_ROUTED_LEDGER_SCHEMA))


def subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the subscriber feed into its published table by customer number (``Index``) and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(dataset, "SUBSCRIBERS")
    try:
        merge_feed(
            dataset.landing, warehouse, dataset.enabled_feed("SUBSCRIBERS"), key="Index"
        )
    except UnreadableFeed as error:
        log.warning("Nothing is merged: %s", error)
    return warehouse.read("SUBSCRIBERS").toDF(*column_names(CUSTOMER_SCHEMA))


def _create_seeded_warehouse(dataset: Dataset, *job_names: str) -> Warehouse:
    """Create a warehouse seeded with copies of the given published tables."""
    warehouse = dataset.new_warehouse()
    seed_dfs = {name: dataset.published_rows(name) for name in job_names}
    map_concurrently(
        dataset.spark, lambda name: warehouse.publish(name, seed_dfs[name]), job_names
    )
    return warehouse
