"""Plans that read the dataset's delimited files and JSON exports without a quality gate."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from tablegate.feeds import Feed, FilePattern
from tablegate.functions.text import base_name
from tablegate.functions.values import parse_value
from tablegate.operators.relational import left_join_keys
from tablegate.plans.dataset import (
    CUSTOMER_SCHEMA,
    PERSON_SCHEMA,
    Dataset,
    column_names,
)
from tablegate.sources.json_records import explode_json_records, find_unreadable_json
from tablegate.sources.landing import FolderLanding
from tablegate.sources.loose_files import (
    infer_file_types,
    measure_files,
    register_file_views,
)
from tablegate.sources.restore import restore_files
from tablegate.sources.scans import (
    scan_by_header,
    scan_permissive,
    scan_text,
    scan_typed,
)
from tablegate.storage import scratch_folder

ADHOC_FOLDER = "/landing/adhoc"
MIXED_PATHS = (
    "people.parquet",
    f"{ADHOC_FOLDER}/readings.csv",
    "/landing/crm/subscribers/subscribers.csv",
    "/landing/crm/subscribers/subscribers_010.CSV",
    "/landing/pricing/premiums/premiums_001.txt",
)

_TARIFF_SCHEMA = (
    "tier int, rate decimal(18,2), factor double, fee string, policy_no bigint, changed_at timestamp_ntz,"
    " valid_from date, active boolean, zone string, units decimal(10,0), note string"
)


def typed_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tariff feed with the types declared in its schema sheet, which covers every type family.

    Raises ``InvalidSchemaSheetError`` if the sheet has an unknown type or a duplicate column name.
    """
    dataset = Dataset(spark, data_dir)
    tariffs_df = scan_typed(
        dataset.landing, dataset.feed_like("TARIFFS", _TARIFF_SCHEMA), ["file_path"]
    )
    return tariffs_df.toDF("file_path", *column_names(_TARIFF_SCHEMA))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reseller CSV files using the file pattern, delimiter and schema sheet from the control tables."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.feed_like("Resellers", CUSTOMER_SCHEMA.replace("bigint", "int"))
    return scan_typed(_restore_feed_files(dataset, feed), feed).toDF(
        *column_names(CUSTOMER_SCHEMA)
    )


def csv_scan_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read account holder files permissively: invalid fields become null and malformed records keep their raw line."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.feed_like("ACCOUNT_HOLDERS", CUSTOMER_SCHEMA)
    return scan_permissive(_restore_feed_files(dataset, feed), feed).toDF(
        *column_names(CUSTOMER_SCHEMA), "rejected_record"
    )


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the journal files as strings in multiline mode, so quoted fields can span lines."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.control.feed("JOURNAL").with_options(multi_line=True)
    records_df = scan_text(_restore_feed_files(dataset, feed), feed, ["file_path"])
    return records_df.toDF("file_path", "coa", "amt_rpt", "description", "amt_org")


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prospect files as strings, using each file's own header to handle schema drift."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.control.feed("PROSPECTS")
    return scan_by_header(_restore_feed_files(dataset, feed), feed, ["file_path"]).toDF(
        "file_path", *column_names(CUSTOMER_SCHEMA)
    )


def source_file_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people feed's records that have a non-null index, each with its source file name."""
    dataset = Dataset(spark, data_dir)
    return (
        scan_typed(
            dataset.landing,
            dataset.feed_like("PEOPLE", PERSON_SCHEMA),
            [base_name(col("file_path"))],
        )
        .toDF("source_file", *column_names(PERSON_SCHEMA))
        .where("row_index IS NOT NULL")
        .select("source_file", "row_index", "user_id", "date_of_birth", "job_title")
    )


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, folder: str = ADHOC_FOLDER
) -> DataFrame:
    """Infer the column types of the files in a folder, excluding subfolders."""
    return infer_file_types(
        Dataset(spark, data_dir).landing, FilePattern(f"{folder}/", "")
    )


def scan_by_extension(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = MIXED_PATHS
) -> DataFrame:
    """Profile each file, choosing its format by extension. Relative paths resolve against the dataset folder."""
    dataset = Dataset(spark, data_dir)
    return measure_files(
        dataset.landing, {path: posixpath.join(dataset.folder, path) for path in paths}
    )


def file_views_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the branch and outlet files as views and left join branch IDs to outlet IDs."""
    view_names = ("branches", "outlets")
    views = [(f"{ADHOC_FOLDER}/{name}.csv", name) for name in view_names]
    register_file_views(Dataset(spark, data_dir).landing, views, infer_types=False)
    id_schema = StructType.fromDDL("Id string")
    typed_id = parse_value(col("Id"), LongType()).alias("id")
    branches_df, outlets_df = (
        spark.table(name).to(id_schema).select(typed_id) for name in view_names
    )
    return left_join_keys(branches_df, outlets_df, "id").toDF("id_a", "id_b")


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and age of every record in the JSON exports, parsing ages as doubles."""
    exports_df = (
        Dataset(spark, data_dir).table("json_exports").select("export_id", "json_text")
    )
    return explode_json_records(exports_df, "json_text", "name string, age double")


def unreadable_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty, malformed or non-array JSON exports, which a scan would silently drop."""
    return find_unreadable_json(
        Dataset(spark, data_dir).table("json_exports"), "json_text"
    )


def _restore_feed_files(dataset: Dataset, feed: Feed) -> FolderLanding:
    """Restore the feed's original delimited files from the archive into a scratch folder."""
    return restore_files(
        dataset.landing, [feed.pattern], scratch_folder(dataset.spark, "restored")
    )
