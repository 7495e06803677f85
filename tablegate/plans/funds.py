"""Plans that read the dataset's fund valuation Excel workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, trim, trunc, upper

from tablegate.functions.text import decimal_comma_to_dot
from tablegate.functions.values import parse_amount, sum_amounts
from tablegate.plans.dataset import Dataset
from tablegate.sources.excel import WorkbookScan

MAIN_SHEET = "CORE"
MAIN_RANGE = "A1:M1500"
DESK_RANGES = ("'CORE'!A1:M1500", "'Dealer''s book'!C4:AC1500", "GROWTH!A1:M1500")

_VALUATION_SCHEMA = "NAV_DATE timestamp_ntz, AMT string, FUND_CODE string"


def excel_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets of all workbooks into one DataFrame. Unreadable workbooks are logged and skipped."""
    return _lowercase_column_names(_scan(spark, data_dir).select(_VALUATION_SCHEMA))


def excel_sheet_range(
    spark: SparkSession,
    data_dir: str,
    sheet_name: str = MAIN_SHEET,
    cell_range: str = MAIN_RANGE,
) -> DataFrame:
    """Read ``cell_range`` from ``sheet_name`` in every workbook that contains that sheet."""
    return _lowercase_column_names(
        _scan(spark, data_dir, sheet_name, cell_range)
        .select(_VALUATION_SCHEMA)
        .drop("sheet_name")
    )


def excel_inferred_sheet(
    spark: SparkSession, data_dir: str, sheet_name: str = MAIN_SHEET
) -> DataFrame:
    """Read all columns of ``sheet_name`` from every workbook, taking names from the header and inferring types."""
    return _scan(spark, data_dir, sheet_name).infer()


def excel_addressed_ranges(
    spark: SparkSession, data_dir: str, addresses: Sequence[str] = DESK_RANGES
) -> DataFrame:
    """Read all cells in sheet-qualified ranges of the manually maintained workbooks. Corrupt workbooks are logged."""
    workbooks = Dataset(spark, data_dir).table("desk_workbooks")
    return WorkbookScan(
        workbooks, "workbook_id", "xlsx_bytes", cell_range=addresses
    ).cells()


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks that can't be opened and must be resent, with the failure reason."""
    return _scan(spark, data_dir).unreadable()


def fund_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals per fund and month across all workbooks, after normalizing fund codes and decimal commas."""
    valuations = _scan(spark, data_dir).select(
        "NAV_DATE date, AMT string, FUND_CODE string"
    )
    return (
        valuations.select(
            upper(trim("FUND_CODE")).alias("fund_code"),
            trunc("NAV_DATE", "month").alias("nav_month"),
            parse_amount(decimal_comma_to_dot(col("AMT"))).alias("value"),
        )
        .where("fund_code <> '' AND nav_month IS NOT NULL")
        .groupBy("fund_code", "nav_month")
        .agg(
            count("*").alias("row_count"),
            sum_amounts(col("value")).alias("amt_total"),
            count_if(isnull("value")).alias("bad_amounts"),
        )
    )


def _scan(
    spark: SparkSession,
    data_dir: str,
    sheet_name: str | None = None,
    cell_range: str = "A1",
) -> WorkbookScan:
    workbooks = Dataset(spark, data_dir).table("fund_workbooks")
    return WorkbookScan(workbooks, "workbook_id", "xlsx_bytes", sheet_name, cell_range)


def _lowercase_column_names(table: DataFrame) -> DataFrame:
    return table.toDF(*(name.lower() for name in table.columns))
