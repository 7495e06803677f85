"""Plans that export the dataset's tables and register external tables in a catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablegate.jobs.load import Loader, load_batches
from tablegate.plans.dataset import PUBLISHED_TABLES, Dataset
from tablegate.sessions import map_concurrently
from tablegate.sinks.files import write_delimited, write_gzip_delimited, write_parquet
from tablegate.sources.tables import StoredTable, temporary_catalog
from tablegate.storage import scratch_folder

COMPACT_FILES = 60
DESCRIBED_BATCHES = ("PRICING", "MARKETING", "WEEKLY_PARTNERS")
# (name, source table) pairs to register. The fourth name is already in use, and the fifth table doesn't exist.
REGISTRATIONS = (
    *PUBLISHED_TABLES.items(),
    ("People", "subscribers"),
    ("BROKERS", "brokers"),
)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger with default options, overwrite it with a semicolon-delimited export, and read it back."""
    entries = (
        Dataset(spark, data_dir).table("ledger_entries").drop("sent_at", "received_at")
    )
    output_dir = scratch_folder(spark, "export")
    write_delimited(entries, output_dir)
    return write_delimited(entries, output_dir, delimiter=";").read(spark)


def compact_parquet_table(
    spark: SparkSession, data_dir: str, max_files: int = COMPACT_FILES
) -> DataFrame:
    """Compact the ledger into at most ``max_files`` Parquet files, and read each entry back with its ``data_file``."""
    entries = Dataset(spark, data_dir).table("ledger_entries")
    compacted = write_parquet(entries, scratch_folder(spark, "compacted"), max_files)
    return compacted.read(spark).selectExpr("*", "_metadata.file_name AS data_file")


def external_parquet_table(
    spark: SparkSession,
    data_dir: str,
    registrations: Sequence[tuple[str, str]] = REGISTRATIONS,
) -> DataFrame:
    """Register the dataset's tables as external tables without copying data, and list the catalog's contents."""
    dataset = Dataset(spark, data_dir)
    with temporary_catalog(spark) as catalog:
        for name, table in registrations:
            catalog.register(name, StoredTable(dataset.location(table)))
        return catalog.sizes()


def external_gzip_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subscribers as gzipped CSV, and query the files as an external table of string columns."""
    exported = write_gzip_delimited(
        Dataset(spark, data_dir).table("subscribers"), scratch_folder(spark, "export")
    )
    with temporary_catalog(spark) as catalog:
        catalog.register("subscribers", exported.as_text())
        return catalog.table("subscribers")


def replace_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table over the account holders export, replace it with the people export, and return its rows."""
    dataset = Dataset(spark, data_dir)

    def export_table(name: str) -> StoredTable:
        return write_delimited(
            dataset.table(name), scratch_folder(spark, "export")
        ).as_text()

    account_holders, people = map_concurrently(
        spark, export_table, ["account_holders", "people"]
    )
    with temporary_catalog(spark) as catalog:
        catalog.replace("contacts", account_holders).first()
        return catalog.replace("contacts", people)


def describe_published_tables(
    spark: SparkSession, data_dir: str, batch_names: Sequence[str] = DESCRIBED_BATCHES
) -> DataFrame:
    """Load the given batches, register the published tables in a catalog, and describe their columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    load_batches(dataset.control, Loader(dataset.landing, warehouse), batch_names)
    with temporary_catalog(spark) as catalog:
        map_concurrently(
            spark,
            lambda registration: catalog.register(*registration),
            warehouse.tables().items(),
        )
        return catalog.describe()
