"""Pass/fail status values for audits and rule reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

SUCCESSFUL = "Successful"
FAILED = "Failed"


def status_text(passed: bool) -> str:
    return SUCCESSFUL if passed else FAILED


def status_column(passed: Column) -> Column:
    """Build a ``status`` column. Both false and null count as failures."""
    return when(passed, SUCCESSFUL).otherwise(FAILED).alias("status")
