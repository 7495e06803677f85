"""Command-line interface. Exits with 0 on success and 1 on failure, so a scheduler can decide whether to continue."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablegate.errors import JobFailed, TablegateError
from tablegate.jobs.adhoc import check_file
from tablegate.jobs.gate import Gate
from tablegate.jobs.increments import IncrementalLoader
from tablegate.jobs.load import Loader, LoadReport, load_batches, load_named_jobs
from tablegate.jobs.nightly import run_nightly
from tablegate.jobs.promotion import promote_batch
from tablegate.jobs.rules import RuleReport, check_batches
from tablegate.jobs.salvage import load_with_quarantine, merge_feed
from tablegate.plans.catalogue import all_plans
from tablegate.sessions import DEFAULT_CONCURRENCY, create_job_session
from tablegate.sinks.warehouse import Warehouse
from tablegate.sources.control import (
    ControlTables,
    FileControl,
    ParquetControl,
    parse_batch_names,
)
from tablegate.sources.landing import ArchiveLanding, FolderLanding, LandingZone
from tablegate.sources.tables import StoredTable

LOAD_AUDIT = "load_audit"
REJECTED_FEEDS = "refused_feeds"
RULE_REPORT = "rule_report"
RULE_CHANGES = "rule_changes"

_MAX_DISPLAY_ROWS = 200

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.run(create_job_session(f"tablegate {arguments.command}"), arguments)
    except (TablegateError, FileNotFoundError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check the enabled feeds of batches, and publish those that pass."""
    report = load_batches(
        _create_control(spark, arguments),
        _create_loader(spark, arguments),
        arguments.batch,
        arguments.run_id,
    )
    _report_results(spark, arguments, loads=report)


def _load_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load one feed by name, whatever its flag, gating on its decimal columns only."""
    control = _create_control(spark, arguments)
    landing = _create_landing(spark, arguments)
    control.feed(arguments.job)
    _report_results(
        spark,
        arguments,
        loads=load_named_jobs(
            control, landing, _create_warehouse(spark, arguments), arguments.job
        ),
    )


def _quarantine(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish one feed's clean records, and quarantine the others."""
    feed = _create_control(spark, arguments).feed(arguments.job)
    tables = load_with_quarantine(
        _create_landing(spark, arguments), _create_warehouse(spark, arguments), feed
    )
    log.info(
        "%d records published, %d quarantined",
        *(table.read(spark).count() for table in tables),
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge one feed's clean records into its table by key."""
    feed = _create_control(spark, arguments).feed(arguments.job)
    merged_table = merge_feed(
        _create_landing(spark, arguments),
        _create_warehouse(spark, arguments),
        feed,
        arguments.key,
    )
    log.info("%s now has %d rows", feed.job_name, merged_table.read(spark).count())


def _load_incremental(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append the files that no earlier run has taken, gating each by itself."""
    loader = IncrementalLoader(
        spark, f"{_create_warehouse(spark, arguments).root}/increments"
    )
    feeds = _create_control(spark, arguments).enabled_feeds(
        parse_batch_names(arguments.batch)
    )
    run_no = loader.run(_create_landing(spark, arguments), feeds)
    processed_files_df = loader.register().where(f"run_no = {run_no}")
    _show(processed_files_df)
    if rejected_count := processed_files_df.where("status = 'refused'").count():
        raise JobFailed(f"Run {run_no} refused {rejected_count} files")


def _promote(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Put one batch's new tables live together, if none of its rules gets worse."""
    control = _create_control(spark, arguments)
    loader = _create_loader(spark, arguments)
    promotion = promote_batch(
        control, loader, arguments.batch, _get_external_tables(control, arguments)
    )
    _save_report(spark, arguments, RULE_CHANGES, promotion.table())
    if promotion.promoted or promotion.loads.failures:
        _report_results(spark, arguments, loads=promotion.loads)
    promotion.raise_on_failure()


def _check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the enabled rules of batches against the published tables."""
    control = _create_control(spark, arguments)
    tables = _create_warehouse(spark, arguments).tables_over(
        _get_external_tables(control, arguments)
    )
    _report_results(
        spark, arguments, checks=check_batches(control, tables, arguments.batch)
    )


def _nightly(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load batches, then run the rules of those whose feeds all passed."""
    control = _create_control(spark, arguments)
    loader = _create_loader(spark, arguments)
    report = run_nightly(
        control,
        loader,
        arguments.batch,
        _get_external_tables(control, arguments),
        arguments.run_id,
    )
    _report_results(spark, arguments, report.loads, report.checks)


def _check_file(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run named SQL checks over the .csv or .parquet files that a path matches, which they call __TABLE__."""
    _show(
        check_file(
            _create_landing(spark, arguments), arguments.path, dict(arguments.check)
        )
    )


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made plan on a dataset folder."""
    result_df = all_plans()[arguments.name](spark, arguments.dataset)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        _show(result_df)


def _report_results(
    spark: SparkSession,
    arguments: argparse.Namespace,
    loads: LoadReport | None = None,
    checks: RuleReport | None = None,
) -> None:
    """Display and save all of a run's reports before raising on any failure that should fail the job."""
    if loads:
        _save_report(spark, arguments, LOAD_AUDIT, loads.audit())
    if loads and loads.failures:
        _save_report(spark, arguments, REJECTED_FEEDS, loads.refusals())
    if checks:
        _save_report(spark, arguments, RULE_REPORT, checks.table())
    if loads:
        loads.raise_on_failure()
    if checks and arguments.strict:
        checks.raise_on_failure()
    elif checks:
        checks.raise_on_abort()


def _save_report(
    spark: SparkSession, arguments: argparse.Namespace, name: str, report_df: DataFrame
) -> None:
    _show(report_df)
    _create_warehouse(spark, arguments).append_report(name, report_df, arguments.run_id)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _create_control(
    spark: SparkSession, arguments: argparse.Namespace
) -> ControlTables:
    if arguments.control:
        return ParquetControl(spark, arguments.control)
    if not arguments.sheets:
        raise TablegateError("--manifest needs --sheets")
    return FileControl(spark, arguments.manifest, arguments.sheets, arguments.rules)


def _create_landing(spark: SparkSession, arguments: argparse.Namespace) -> LandingZone:
    if arguments.archive:
        return ArchiveLanding.in_folder(spark, arguments.archive)
    return FolderLanding(spark, arguments.landing_root, encoding=arguments.encoding)


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.warehouse)


def _get_external_tables(
    control: ControlTables, arguments: argparse.Namespace
) -> dict[str, StoredTable]:
    """Return the external tables by name. Delimited tables use their feed's schema sheet, if available."""
    schemas = {
        feed.job_name: feed.sheet.schema for feed in control.feeds if feed.sheet.usable
    }
    return {
        **{name: StoredTable(path) for name, path in arguments.parquet_table},
        **{
            name: StoredTable.delimited(path, schemas.get(name))
            for name, path in arguments.delimited_table
        },
    }


def _create_loader(spark: SparkSession, arguments: argparse.Namespace) -> Loader:
    log.info("This is run %s", arguments.run_id)
    return Loader(
        _create_landing(spark, arguments),
        _create_warehouse(spark, arguments),
        Gate(allow_blanks=arguments.allow_blanks),
        max_files=arguments.max_files,
        concurrency=arguments.concurrency,
    )


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    (
        job_opts,
        landing_opts,
        batch_opts,
        load_opts,
        check_opts,
        external_opts,
        feed_opts,
    ) = parent_parsers

    control_group = job_opts.add_mutually_exclusive_group(required=True)
    control_group.add_argument(
        "--manifest", metavar="FILE", help="pipe-delimited list of feeds"
    )
    control_group.add_argument(
        "--control",
        metavar="FOLDER",
        help="control tables as Parquet, in place of files",
    )
    job_opts.add_argument(
        "--sheets",
        metavar="FOLDER",
        help="one schema sheet per feed, named <FileName>.csv",
    )
    job_opts.add_argument(
        "--rules", metavar="FILE", help="pipe-delimited list of quality rules"
    )
    job_opts.add_argument(
        "--warehouse",
        metavar="FOLDER",
        required=True,
        help="where tables, rejects and reports go",
    )
    job_opts.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="give a stopped run's id to resume it",
    )

    landing_group = landing_opts.add_mutually_exclusive_group()
    landing_group.add_argument(
        "--landing-root",
        metavar="FOLDER",
        default="",
        help="prefix of every landed file's path",
    )
    landing_group.add_argument(
        "--archive",
        metavar="FOLDER",
        help="landed files as the tables feed_files and feed_lines",
    )
    landing_opts.add_argument(
        "--encoding", default="UTF-8", help="character set of the landed files"
    )

    batch_opts.add_argument(
        "--batch", metavar="NAMES", help="comma-separated batch names; all if left out"
    )

    load_opts.add_argument(
        "--allow-blanks",
        action="store_true",
        help="publish blank numbers and dates as null",
    )
    load_opts.add_argument(
        "--max-files", type=int, help="most files per published table"
    )
    load_opts.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="tables written at once",
    )

    check_opts.add_argument(
        "--strict", action="store_true", help="also exit with 1 if a rule fails"
    )
    for table_format in ("parquet", "delimited"):
        external_opts.add_argument(
            f"--{table_format}-table",
            nargs=2,
            metavar=("NAME", "FOLDER"),
            action="append",
            default=[],
            help=f"a {table_format} table outside the warehouse that rules may use",
        )

    feed_opts.add_argument("job", help="the feed's job name")

    parser = argparse.ArgumentParser(
        prog="tablegate", description="Gated loads and data-quality checks on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, job_opts, landing_opts, batch_opts, load_opts)
    add_command("check", _check, job_opts, batch_opts, check_opts, external_opts)
    add_command(
        "nightly",
        _nightly,
        job_opts,
        landing_opts,
        batch_opts,
        load_opts,
        check_opts,
        external_opts,
    )
    add_command(
        "promote", _promote, job_opts, landing_opts, load_opts, external_opts
    ).add_argument("batch", help="the batch's name")
    add_command("load-new", _load_incremental, job_opts, landing_opts, batch_opts)
    add_command("load-job", _load_job, feed_opts, job_opts, landing_opts)
    add_command("quarantine", _quarantine, feed_opts, job_opts, landing_opts)
    add_command("merge", _merge, feed_opts, job_opts, landing_opts).add_argument(
        "--key", required=True, help="column to merge by"
    )

    check_file_parser = add_command("check-file", _check_file, landing_opts)
    check_file_parser.add_argument("path", help="may hold the wildcards * and ?")
    check_file_parser.add_argument(
        "--check", nargs=2, metavar=("NAME", "SQL"), action="append", required=True
    )

    plan_parser = add_command("plan", _run_plan)
    plan_parser.add_argument(
        "name", choices=sorted(all_plans()), metavar="name", help="one of: %(choices)s"
    )
    plan_parser.add_argument("dataset", help="folder of Parquet tables")
    plan_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    return parser
