"""End-to-end nightly pipeline: load batches, then run quality rules on those that loaded successfully."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablegate.jobs.load import Loader, LoadReport, load_batches
from tablegate.jobs.rules import RuleReport, check_batches
from tablegate.sources.control import ControlTables, parse_batch_names
from tablegate.sources.tables import StoredTable


@dataclass(frozen=True)
class NightlyReport:
    loads: LoadReport
    checks: RuleReport

    def table(self) -> DataFrame:
        """Return one row per feed load and per executed rule, with its count and status."""
        loads_df = self.loads.audit().selectExpr(
            "'load' AS stage",
            "batch_name",
            "job_name AS item",
            "count_records AS result",
            "status",
        )
        checks_df = self.checks.table().selectExpr(
            "'check' AS stage", "batch_name", "dqc_id AS item", "result", "status"
        )
        return loads_df.unionByName(checks_df)


def run_nightly(
    control: ControlTables,
    loader: Loader,
    batch_names: str | Iterable[str] | None = None,
    standing_tables: Mapping[str, StoredTable] | None = None,
    run_id: str | None = None,
) -> NightlyReport:
    """Load batches and, once all loads finish, run the rules of each batch with no failed feeds.

    Rules query the warehouse's tables, so they see the previous version of a failed feed's table. They can also
    query the externally published ``standing_tables``; a warehouse table with the same name takes precedence.
    """
    selected_batches = parse_batch_names(batch_names)
    load_report = load_batches(control, loader, selected_batches, run_id)
    tables = loader.warehouse.tables_over(standing_tables or {})
    failed_batches = {result.feed.batch_name for result in load_report.failures}
    return NightlyReport(
        load_report,
        check_batches(control, tables, selected_batches, skip=failed_batches),
    )
