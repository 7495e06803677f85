"""Gated loads and data-quality checks on Spark."""

from tablegate.errors import (
    InvalidOption,
    JobFailed,
    LoadInterrupted,
    TablegateError,
    UnreadableFeed,
)
from tablegate.feeds import Feed, ReadOptions, TableFormat
from tablegate.jobs.adhoc import check_file
from tablegate.jobs.gate import Gate
from tablegate.jobs.increments import DailyTable, IncrementalLoader
from tablegate.jobs.load import Loader, load_batches, load_named_jobs
from tablegate.jobs.nightly import run_nightly
from tablegate.jobs.promotion import promote_batch
from tablegate.jobs.rules import check_batches
from tablegate.jobs.salvage import load_with_quarantine, merge_feed
from tablegate.sheets import Sheet
from tablegate.sinks.warehouse import Warehouse
from tablegate.sources.control import FileControl, ParquetControl
from tablegate.sources.excel import WorkbookScan
from tablegate.sources.intake import Intake
from tablegate.sources.landing import ArchiveLanding, FolderLanding
from tablegate.sources.tables import Catalog, StoredTable

__all__ = [
    "ArchiveLanding",
    "Catalog",
    "DailyTable",
    "Feed",
    "FileControl",
    "FolderLanding",
    "Gate",
    "IncrementalLoader",
    "Intake",
    "InvalidOption",
    "JobFailed",
    "LoadInterrupted",
    "Loader",
    "ParquetControl",
    "ReadOptions",
    "Sheet",
    "StoredTable",
    "TableFormat",
    "TablegateError",
    "UnreadableFeed",
    "Warehouse",
    "WorkbookScan",
    "check_batches",
    "check_file",
    "load_batches",
    "load_named_jobs",
    "load_with_quarantine",
    "merge_feed",
    "promote_batch",
    "run_nightly",
]
