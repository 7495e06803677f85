"""Named ad hoc SQL checks on files that have no feed definition or schema sheet."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tablegate.errors import describe_error
from tablegate.frames import create_local_dataframe
from tablegate.sessions import map_concurrently
from tablegate.sources.landing import LandingZone
from tablegate.sources.loose_files import find_files, open_file

# Replaced in a check's SQL with the name of a temp view over the input data.
TABLE_PLACEHOLDER = "__TABLE__"

_RESULT_SCHEMA = "check_name string, value string, error string"

log = logging.getLogger(__name__)


def check_file(landing: LandingZone, path: str, checks: Mapping[str, str]) -> DataFrame:
    """Run named SQL templates on the delimited or Parquet files matching ``path``. Raises if they can't be read."""
    return run_checks(open_file(landing, path), checks)


def check_paths(
    landing: LandingZone, paths: Iterable[str], checks: Mapping[str, str]
) -> DataFrame:
    """Run checks on each path like ``check_file``, adding ``path`` and ``files`` (file count) columns.

    An unreadable path is reported as an error and does not affect the others.
    """

    def check_path(path: str) -> list[tuple]:
        file_count = 0
        try:
            files = find_files(landing, path)
            file_count = files.count
            results = _execute_checks(files.read(infer_types=True), checks)
        except Exception as error:
            log.warning("%s can't be checked: %s", path, describe_error(error))
            results = [(name, None, describe_error(error)) for name in checks]
        return [(path, file_count, *result) for result in results]

    rows = [
        row
        for path_rows in map_concurrently(landing.spark, check_path, paths)
        for row in path_rows
    ]
    return create_local_dataframe(
        landing.spark, rows, f"path string, files bigint, {_RESULT_SCHEMA}"
    )


def run_checks(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return one row per ``check_name``, with the first cell of its result as a string ``value``, or its ``error``."""
    return create_local_dataframe(
        df.sparkSession, _execute_checks(df, checks), _RESULT_SCHEMA
    )


def _execute_checks(df: DataFrame, checks: Mapping[str, str]) -> list[tuple]:
    spark = df.sparkSession
    view_name = f"checked_{uuid.uuid4().hex}"

    def run_check(name: str) -> tuple[str, str | None, str | None]:
        try:
            result_df = spark.sql(checks[name].replace(TABLE_PLACEHOLDER, view_name))
            first_row = result_df.select(result_df[0].cast("string")).first()
        except Exception as error:
            log.warning("Check %r failed: %s", name, describe_error(error))
            return name, None, describe_error(error)
        return (
            (name, None, "The query gave no row")
            if first_row is None
            else (name, first_row[0], None)
        )

    df.createTempView(view_name)
    try:
        return map_concurrently(spark, run_check, checks)
    finally:
        spark.catalog.dropTempView(view_name)
