"""SQL data quality rules. A rule returns violation counts in a CNT column and passes if CNT is 0 in every row."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablegate.errors import JobFailed, describe_error
from tablegate.frames import create_local_dataframe
from tablegate.functions.dates import format_duration
from tablegate.functions.status import status_text
from tablegate.functions.text import quote_identifier
from tablegate.jobs.statements import split_statements
from tablegate.operators.dependencies import find_required_tables
from tablegate.sessions import (
    DEFAULT_CONCURRENCY,
    map_concurrently,
    create_isolated_session,
)
from tablegate.sources.control import ControlTables, Rule, parse_batch_names
from tablegate.sources.tables import StoredTable
from tablegate.storage import Storage

_REPORT_SCHEMA = (
    "batch_name string, dqc_id string, scripts string, start_time timestamp, end_time timestamp,"
    " duration_seconds double, result_rows bigint, result bigint, status string, is_error boolean, error string"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleResult:
    """The result of running a rule. ``result`` is the total violation count; if it raised, ``error`` is set instead."""

    rule: Rule
    start_time: datetime
    end_time: datetime
    passed: bool = False
    result_rows: int | None = None
    result: int | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return status_text(self.passed)


@dataclass(frozen=True)
class RuleReport:
    """The results of all executed rules, and the missing tables of each ``aborted`` batch."""

    spark: SparkSession
    outcomes: Sequence[RuleResult]
    aborted: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def table(self) -> DataFrame:
        """Return one row per rule, with its timing, result, status and error message."""
        rows = [
            (
                outcome.rule.batch_name,
                outcome.rule.dqc_id,
                outcome.rule.scripts,
                outcome.start_time,
                outcome.end_time,
                (outcome.end_time - outcome.start_time).total_seconds(),
                outcome.result_rows,
                outcome.result,
                outcome.status,
                outcome.error is not None,
                outcome.error,
            )
            for outcome in self.outcomes
        ]
        report_df = create_local_dataframe(self.spark, rows, _REPORT_SCHEMA)
        return report_df.withColumn(
            "duration", format_duration(col("duration_seconds"))
        )

    def raise_on_abort(self) -> None:
        if self.aborted:
            messages = (
                f"{batch} lacks {', '.join(tables)}"
                for batch, tables in self.aborted.items()
            )
            raise JobFailed("Batches aborted: " + "; ".join(messages))

    def raise_on_failure(self) -> None:
        self.raise_on_abort()
        if failed_ids := [
            outcome.rule.dqc_id for outcome in self.outcomes if not outcome.passed
        ]:
            raise JobFailed("Rules failed: " + ", ".join(failed_ids))


def check_batches(
    control: ControlTables,
    tables: Mapping[str, StoredTable],
    batch_names: str | Iterable[str] | None = None,
    skip: Iterable[str] = (),
) -> RuleReport:
    """Run the enabled rules of the given batches (all by default), excluding the batches in ``skip``.

    A batch is aborted without running any rules if a required table is missing from ``tables`` or has no files.
    """
    selected_batches = parse_batch_names(batch_names)
    skipped_batches = set(skip)
    storage = Storage(control.spark)
    existing_tables = [
        name for name, table in tables.items() if storage.exists(table.location)
    ]
    missing_df = find_required_tables(
        control.manifest, control.rule_rows, existing_tables
    ).where("NOT is_present")
    missing_by_batch = defaultdict(list)
    for batch_name, table_name in sorted(
        missing_df.select("batch_name", "table_name").collect()
    ):
        if batch_name not in skipped_batches and (
            selected_batches is None or batch_name in selected_batches
        ):
            missing_by_batch[batch_name].append(table_name)
    for batch_name, table_names in missing_by_batch.items():
        log.warning(
            "Batch %s is aborted, because it lacks %s",
            batch_name,
            ", ".join(table_names),
        )
    rules = [
        rule
        for rule in control.enabled_rules(selected_batches)
        if rule.batch_name not in {*skipped_batches, *missing_by_batch}
    ]
    return replace(
        run_rules(control.spark, rules, tables), aborted=dict(missing_by_batch)
    )


def run_rules(
    spark: SparkSession,
    rules: Sequence[Rule],
    tables: Mapping[str, StoredTable],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> RuleReport:
    """Run rules concurrently against named tables. An error in one rule does not affect the others.

    Each script runs in its own session to isolate its temp views. Single-query rules can't create
    views, so they share one session. The caller's session is not modified.
    """
    tables = _resolve_schemas(spark, _filter_referenced_tables(tables, rules))
    shared_session = _create_session_with_tables(spark, tables)

    def run_rule(rule: Rule) -> RuleResult:
        start_time = datetime.now(UTC)
        try:
            session = (
                _create_session_with_tables(
                    spark, _filter_referenced_tables(tables, [rule])
                )
                if rule.is_script
                else shared_session
            )
            row_count, violation_count, passing_count = _execute_rule(session, rule)
        except Exception as error:
            log.warning("Rule %s is broken: %s", rule.dqc_id, describe_error(error))
            return RuleResult(
                rule, start_time, datetime.now(UTC), error=describe_error(error)
            )
        return RuleResult(
            rule,
            start_time,
            datetime.now(UTC),
            passed=passing_count == row_count,
            result_rows=row_count,
            result=violation_count,
        )

    return RuleReport(spark, map_concurrently(spark, run_rule, rules, concurrency))


def _execute_rule(session: SparkSession, rule: Rule) -> tuple[int, int | None, int]:
    """Run a rule's statements in order and return the last query's counts of rows, violations and rows with CNT = 0."""
    if rule.sql is None:
        raise ValueError(
            f"Script {rule.scripts} does not exist"
            if rule.is_script
            else "The rule has no SQL"
        )
    statements = split_statements(rule.sql)
    queries = [statement for statement in statements if statement.is_query]
    if not queries:
        raise ValueError("The rule has no query")
    if len(statements) > 1 and not rule.is_script:
        raise ValueError("Only a script may hold several statements")

    for statement in statements:
        result_df = session.sql(statement.text)
        if statement is queries[-1]:
            counts = result_df.selectExpr(
                "count(*)", "CAST(sum(CNT) AS bigint)", "count_if(CNT = 0)"
            ).collect()[0]
        elif statement.is_query:
            result_df.write.format("noop").mode("overwrite").save()
    if counts[0] == 0:
        raise ValueError("The query gave no row")
    return tuple(counts)


def _filter_referenced_tables(
    tables: Mapping[str, StoredTable], rules: Iterable[Rule]
) -> dict[str, StoredTable]:
    """Return only the tables whose names appear in the rules' SQL, since opening a table lists all its files."""
    combined_sql = (
        "\n".join(rule.sql or "" for rule in rules).lower().replace("``", "`")
    )
    return {
        name: table for name, table in tables.items() if name.lower() in combined_sql
    }


def _resolve_schemas(
    spark: SparkSession, tables: Mapping[str, StoredTable]
) -> dict[str, StoredTable]:
    """Read each table's schema once for all sessions. An unreadable table fails only the rules that reference it."""

    def resolve_schema(name: str) -> StoredTable | None:
        try:
            return tables[name].with_schema(spark)
        except Exception as error:
            log.error("Table %s can't be read: %s", name, describe_error(error))
            return None

    resolved = zip(tables, map_concurrently(spark, resolve_schema, tables), strict=True)
    return {name: table for name, table in resolved if table is not None}


def _create_session_with_tables(
    spark: SparkSession, tables: Mapping[str, StoredTable]
) -> SparkSession:
    session = create_isolated_session(spark, {"spark.sql.caseSensitive": "false"})
    for name, table in tables.items():
        table.read(session).createOrReplaceTempView(quote_identifier(name))
    return session
