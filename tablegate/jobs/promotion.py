"""Promote a batch's new tables together, provided none of its quality rules regress."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tablegate.errors import JobFailed
from tablegate.frames import create_local_dataframe
from tablegate.jobs.load import ValidatedFeeds, Loader, LoadReport
from tablegate.jobs.rules import run_rules
from tablegate.sessions import map_concurrently
from tablegate.sources.control import ControlTables
from tablegate.sources.tables import StoredTable

COMPARISON_SCHEMA = "batch_name string, dqc_id string, old_result bigint, new_result bigint, worse boolean, promoted boolean"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleChange:
    """A rule's violation counts on the old and new tables. A count is None if the rule errored or returned only nulls."""

    dqc_id: str
    old_result: int | None
    new_result: int | None

    @property
    def worse(self) -> bool:
        return self.old_result is not None and (
            self.new_result is None or self.new_result > self.old_result
        )


@dataclass(frozen=True)
class PromotionResult:
    """The result of promoting a batch. If promotion is blocked, the ``staged`` tables are kept for inspection."""

    batch_name: str
    loads: LoadReport
    changes: Sequence[RuleChange] = ()
    staged: Mapping[str, StoredTable] = field(default_factory=dict)

    @property
    def promoted(self) -> bool:
        return not self.loads.failures and not any(
            change.worse for change in self.changes
        )

    def table(self) -> DataFrame:
        """Return one row per rule. The result is empty if a feed failed, since nothing was staged."""
        rows = [
            (
                self.batch_name,
                c.dqc_id,
                c.old_result,
                c.new_result,
                c.worse,
                self.promoted,
            )
            for c in self.changes
        ]
        return create_local_dataframe(self.loads.spark, rows, COMPARISON_SCHEMA)

    def raise_on_failure(self) -> None:
        self.loads.raise_on_failure()
        if regressed_ids := [change.dqc_id for change in self.changes if change.worse]:
            raise JobFailed(
                f"Batch {self.batch_name} is held back, because rules got worse: {', '.join(regressed_ids)}"
            )


def promote_batch(
    control: ControlTables,
    loader: Loader,
    batch_name: str,
    standing_tables: Mapping[str, StoredTable] | None = None,
    validated: ValidatedFeeds | None = None,
) -> PromotionResult:
    """Validate and stage a batch's enabled feeds, compare rule results on the old and new tables, then commit.

    Any failed feed or rule regression blocks the whole batch. Rules can also query ``standing_tables``, as in
    ``run_nightly``. To share one scan across batches, pass the ``loader.check`` result for all of them as ``validated``.
    """
    spark, warehouse = control.spark, loader.warehouse
    validated = validated or loader.check(control.enabled_feeds([batch_name]))
    load_report = validated.report(
        [
            result
            for result in validated.verdicts
            if result.feed.batch_name == batch_name
        ]
    )
    if load_report.failures:
        return PromotionResult(batch_name, load_report)

    tables = map_concurrently(
        spark,
        partial(loader.stage, validated.intake),
        load_report.verdicts,
        loader.concurrency,
    )
    staged_by_job = {
        result.feed.job_name: table
        for result, table in zip(load_report.verdicts, tables, strict=True)
    }
    old_tables = warehouse.tables_over(standing_tables or {})
    new_tables = old_tables | {
        name.lower(): table for name, table in staged_by_job.items()
    }
    run_batch_rules = partial(run_rules, spark, control.enabled_rules([batch_name]))
    before, after = (
        report.outcomes
        for report in map_concurrently(spark, run_batch_rules, [old_tables, new_tables])
    )
    changes = [
        RuleChange(old.rule.dqc_id, old.result, new.result)
        for old, new in zip(before, after, strict=True)
    ]
    if any(change.worse for change in changes):
        log.warning(
            "Batch %s is held back in %s",
            batch_name,
            ", ".join(table.location for table in tables),
        )
        return PromotionResult(batch_name, load_report, changes, staged_by_job)
    warehouse.commit_together(staged_by_job)
    return PromotionResult(batch_name, load_report, changes)
