"""Quality-gated loads: a feed overwrites its table only if the whole feed passes, and failures are isolated per feed."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablegate.errors import (
    FILES_CHANGED_MESSAGE,
    JobFailed,
    LoadInterrupted,
    TablegateError,
    describe_error,
)
from tablegate.feeds import Feed
from tablegate.frames import create_local_dataframe, union_all
from tablegate.jobs.gate import (
    DECIMALS_ONLY,
    STRICT,
    Gate,
    ValidationResult,
    read_validated_rows,
    build_audit_table,
    validate_feeds,
    refusal_audit,
)
from tablegate.operators.inspection import passes_at_sight
from tablegate.operators.samples import sample_bad_values, sample_rejects
from tablegate.sessions import DEFAULT_CONCURRENCY, map_concurrently
from tablegate.sinks.warehouse import Warehouse
from tablegate.sources.control import ControlTables, parse_batch_names
from tablegate.sources.intake import Intake
from tablegate.sources.landing import LandingZone
from tablegate.sources.tables import StoredTable

# Maximum number of output files for a table loaded by job name.
NAMED_JOB_MAX_FILES = 60
BAD_VALUES_REPORT = "bad_values"

_REJECTION_SCHEMA = "job_name string, path string, dq_id string, count_records bigint, message string, status string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The validation results for every feed in a run."""

    spark: SparkSession
    verdicts: Sequence[ValidationResult]
    intakes: Sequence[Intake] = ()

    @property
    def failures(self) -> list[ValidationResult]:
        return [result for result in self.verdicts if not result.passed]

    def audit(self) -> DataFrame:
        return build_audit_table(self.spark, self.verdicts)

    def refusals(self) -> DataFrame:
        """Return the file-level audit rows explaining why feeds were rejected before value validation."""
        return union_all(
            [
                create_local_dataframe(self.spark, [], _REJECTION_SCHEMA),
                *map(refusal_audit, self.intakes),
            ]
        )

    def by_batch(self, batch_names: Iterable[str] | None = None) -> DataFrame:
        """Return one summary row per batch, with the exit code it would have if loaded alone. Empty batches succeed."""
        rows = []
        for name in batch_names or dict.fromkeys(
            result.feed.batch_name for result in self.verdicts
        ):
            results = [
                result for result in self.verdicts if result.feed.batch_name == name
            ]
            published_counts = [result.records for result in results if result.passed]
            failed_count = len(results) - len(published_counts)
            rows.append(
                (
                    name,
                    len(results),
                    failed_count,
                    sum(published_counts),
                    int(failed_count > 0),
                )
            )
        schema = "batch_name string, feeds bigint, failed_feeds bigint, records_published bigint, exit_code int"
        return create_local_dataframe(self.spark, rows, schema)

    def raise_on_failure(self) -> None:
        if self.failures:
            raise JobFailed(
                "Feeds failed: "
                + ", ".join(result.feed.job_name for result in self.failures)
            )


@dataclass(frozen=True)
class ValidatedFeeds:
    """Validation results and the intake from which the passing feeds can be published."""

    intake: Intake
    verdicts: Sequence[ValidationResult]

    def report(self, results: Sequence[ValidationResult]) -> LoadReport:
        return LoadReport(
            self.intake.spark,
            results,
            [self.intake.only(result.feed for result in results)],
        )


def write_rejects(warehouse: Warehouse, failed: Intake, run_id: str) -> None:
    """Write a sample of the malformed records from failed feeds."""
    warehouse.write_rejects(sample_rejects(failed))


def report_bad_decimals(warehouse: Warehouse, failed: Intake, run_id: str) -> None:
    """Report a sample of the bad values in each decimal column of the failed feeds."""
    warehouse.append_report(
        BAD_VALUES_REPORT, sample_bad_values(failed, DECIMALS_ONLY.families), run_id
    )


@dataclass(frozen=True)
class Loader:
    """Validates feeds in one shared scan, then publishes those that pass and writes diagnostics for the rest.

    Loading again with the same ``run_id`` resumes the run, skipping feeds it has already published.
    ``should_stop`` is polled before each write and before each table commit.
    """

    landing: LandingZone
    warehouse: Warehouse
    gate: Gate = STRICT
    evidence: Callable[[Warehouse, Intake, str], None] = write_rejects
    max_files: int | None = None
    concurrency: int = DEFAULT_CONCURRENCY
    should_stop: Callable[[], bool] = field(default=lambda: False)

    def load(self, feeds: Iterable[Feed], run_id: str | None = None) -> LoadReport:
        """Load feeds and report a result for each, recording load errors as failures. Raises only ``LoadInterrupted``."""
        feeds, run_id = list(feeds), run_id or uuid.uuid4().hex
        published_feeds = [
            feed for feed in feeds if self.warehouse.published_by(feed.job_name, run_id)
        ]
        results = [
            ValidationResult(feed, records=self.warehouse.read(feed.job_name).count())
            for feed in published_feeds
        ]
        reports = self._load_together(
            [feed for feed in feeds if feed not in published_feeds], run_id
        )
        results += [result for report in reports for result in report.verdicts]
        for result in results:
            summary = (
                "; ".join(result.problems) or f"{result.records} records published"
            )
            log.info("Feed %s: %s. %s", result.feed.job_name, result.status, summary)
        results_by_job = {result.feed.job_name: result for result in results}
        intakes = [intake for report in reports for intake in report.intakes]
        return LoadReport(
            self.warehouse.spark,
            [results_by_job[feed.job_name] for feed in feeds],
            intakes,
        )

    def check(self, feeds: Iterable[Feed]) -> ValidatedFeeds:
        """Validate feeds against the gate. Afterwards, each feed can be read without scanning the others."""
        intake = Intake.open(self.landing, feeds, check_headers=self.gate.check_headers)
        routed_intake = intake.routed(passes_at_sight, count_cleared=True)
        return ValidatedFeeds(routed_intake, validate_feeds(routed_intake, self.gate))

    def stage(self, intake: Intake, result: ValidationResult) -> StoredTable:
        """Write a validated feed, in its table format, to a staging location that is not yet visible to readers."""
        feed = result.feed
        validated_df = read_validated_rows(intake, feed, self.gate)
        staged_table = self.warehouse.stage(
            feed.job_name, validated_df, self.max_files, feed.table_format
        )
        written_count = staged_table.read(intake.spark).count()
        if written_count != result.records:
            raise TablegateError(
                f"{FILES_CHANGED_MESSAGE}: {result.records} records became {written_count}"
            )
        return staged_table

    def _load_together(self, feeds: list[Feed], run_id: str) -> list[LoadReport]:
        if not feeds:
            return []
        try:
            validated = self.check(feeds)
            self.warehouse.clear_rejects([feed.job_name for feed in feeds])
        except Exception as error:
            if len(feeds) == 1:
                return [
                    LoadReport(
                        self.warehouse.spark,
                        [_with_error(ValidationResult(feeds[0]), error)],
                    )
                ]
            # One unreadable file fails the shared scan. Bisect the feeds to isolate the one it belongs to.
            midpoint = len(feeds) // 2
            return self._load_together(feeds[:midpoint], run_id) + self._load_together(
                feeds[midpoint:], run_id
            )

        intake = validated.intake
        failures = [
            result
            for result in validated.verdicts
            if not result.passed and intake.has_values(result.feed)
        ]
        missing_input_results = [
            result
            for result in validated.verdicts
            if not intake.has_values(result.feed)
        ]
        # Start the diagnostics task first because it has the most stages.
        tasks = [partial(self._document, intake, failures, run_id)] if failures else []
        tasks += [
            partial(self._publish, intake, result, run_id)
            for result in validated.verdicts
            if result.passed
        ]
        task_results = map_concurrently(
            intake.spark, lambda task: task(), tasks, self.concurrency
        )
        return [
            validated.report(
                [
                    result
                    for results in (missing_input_results, *task_results)
                    for result in results
                ]
            )
        ]

    def _publish(
        self, intake: Intake, result: ValidationResult, run_id: str
    ) -> list[ValidationResult]:
        try:
            self._stop_if_asked(run_id)
            staged_table = self.stage(intake, result)
            self._stop_if_asked(run_id)
            self.warehouse.commit(result.feed.job_name, staged_table, run_id)
        except LoadInterrupted:
            raise
        except Exception as error:
            return [_with_error(result, error)]
        return [result]

    def _document(
        self, intake: Intake, failures: list[ValidationResult], run_id: str
    ) -> list[ValidationResult]:
        self._stop_if_asked(run_id)
        try:
            self.evidence(
                self.warehouse, intake.only(result.feed for result in failures), run_id
            )
        except Exception as error:
            return [_with_error(result, error) for result in failures]
        return failures

    def _stop_if_asked(self, run_id: str) -> None:
        if self.should_stop():
            raise LoadInterrupted(
                f"Run {run_id} was stopped. Load again with this run id to finish it"
            )


def load_batches(
    control: ControlTables,
    loader: Loader,
    batch_names: str | Iterable[str] | None = None,
    run_id: str | None = None,
) -> LoadReport:
    """Load the enabled feeds of the given batches (a name, list or comma-separated string), or of all by default."""
    selected_batches = parse_batch_names(batch_names)
    feeds = control.enabled_feeds(selected_batches)
    for name in sorted(
        set(selected_batches or ()) - {feed.batch_name for feed in feeds}
    ):
        log.warning("Batch %s has no enabled feed, so there is nothing to load", name)
    return loader.load(feeds, run_id)


def load_named_jobs(
    control: ControlTables, landing: LandingZone, warehouse: Warehouse, *job_names: str
) -> LoadReport:
    """Load feeds by job name, even if disabled, using the lenient gate that validates only decimals.

    Headers are not checked, and invalid integers and dates become null. Any blank or invalid decimal
    fails the feed, and a sample of those values is appended to the warehouse's ``bad_values`` report.
    """
    feeds = control.named_feeds(job_names)
    for name in sorted(set(job_names) - {feed.job_name for feed in feeds}):
        log.warning("The manifest has no feed named %s", name)
    return Loader(
        landing, warehouse, DECIMALS_ONLY, report_bad_decimals, NAMED_JOB_MAX_FILES
    ).load(feeds)


def _with_error(result: ValidationResult, error: Exception) -> ValidationResult:
    log.error("Loading feed %s raised an error", result.feed.job_name, exc_info=error)
    return replace(
        result, problems=(*result.problems, f"Load error: {describe_error(error)}")
    )
