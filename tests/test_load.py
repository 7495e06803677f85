"""Tests for validated, quarantine and merge loads. All malformed files are synthetic."""

import gzip
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, udf

from tablegate import joins
from tablegate.errors import JobFailed, LoadInterrupted, UnreadableFeed
from tablegate.feeds import TableFormat
from tablegate.frames import create_local_dataframe
from tablegate.jobs.gate import (
    DECIMALS_ONLY,
    PASSED_MESSAGE,
    STRICT,
    Gate,
    flatten_audit,
    validate_feeds,
)
from tablegate.jobs.load import BAD_VALUES_REPORT, Loader, load_batches, load_named_jobs
from tablegate.jobs.salvage import load_with_quarantine, merge_feed
from tablegate.operators.samples import sample_bad_values, sample_rejects
from tablegate.plans import loads
from tablegate.sources.intake import Intake
from tablegate.sources.landing import ArchiveLanding
from tablegate.sources.scans import scan_typed
from tests.builders import (
    SALE_HEADER,
    archive_landing,
    feed,
    build_file_control,
    folder_landing,
    collect_sorted_rows,
    write_lines,
)

GOOD = "1|2.50|2020-01-02|longer than declared"
VALID_ROW = (1, Decimal("2.50"), date(2020, 1, 2), "longer than declared")


def test_valid_feed_is_published_as_typed_snappy_parquet(land, warehouse):
    landing = land(
        {"sales_1.csv": [SALE_HEADER, GOOD, GOOD], "sales_2.csv": [SALE_HEADER]}
    )
    report = Loader(landing, warehouse).load([feed()])
    report.raise_on_failure()
    assert collect_sorted_rows(report.audit()) == [
        (
            "DAILY",
            "SALES",
            "/in/sales*.csv",
            "DQ000001",
            2,
            [PASSED_MESSAGE],
            "Successful",
            2,
        ),
    ]
    assert warehouse.read("SALES").schema == feed().sheet.schema
    assert collect_sorted_rows(warehouse.read("SALES")) == [VALID_ROW, VALID_ROW]
    footers = map(
        pyarrow.parquet.read_metadata, Path(warehouse.location("SALES")).glob("part-*")
    )
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_feeds_pass_and_fail_independently_with_reasons(land, warehouse):
    landing = land(
        {
            "bare.csv": [SALE_HEADER],
            "dirty.csv": [SALE_HEADER, GOOD, "x||2020|", "1"],
            "drifted_1.csv": [SALE_HEADER, "x"],
            "drifted_2.csv": ["id|Amount|Day", GOOD],
            "drifted_3.csv": [f"{SALE_HEADER}|It's"],
            "untyped.csv": ["A", "1"],
        }
    )
    feeds = [
        feed("absent"),
        feed("bare"),
        feed("dirty"),
        feed("drifted"),
        feed("untyped", {"A": "point"}),
    ]
    report = Loader(landing, warehouse).load(feeds)
    mismatch_message = (
        "Mismatched columns: [{'Position': 0, 'CSV Header': 'id', 'Schema Header': 'Id'},"
        " {'Position': 3, 'CSV Header': None, 'Schema Header': 'Note'}]"
    )

    assert collect_sorted_rows(
        flatten_audit(report.audit()).select(
            "job_name", "count_records", "message_no", "message"
        )
    ) == [
        ("ABSENT", -1, 0, "No files found"),
        ("BARE", 0, 0, PASSED_MESSAGE),
        (
            "DIRTY",
            -1,
            0,
            "Invalid Id values (containing only non-numeric characters). Total count: 1",
        ),
        (
            "DIRTY",
            -1,
            1,
            "Invalid Amount values (containing only non-numeric characters). Total count: 2",
        ),
        (
            "DIRTY",
            -1,
            2,
            "Invalid Day values (not in '%Y-%m-%d' format). Total count: 2",
        ),
        ("DIRTY", -1, 3, "Wrong field count. Total count: 1"),
        ("DRIFTED", -1, 0, "Wrong header in 2 of 3 files, first in /in/drifted_2.csv"),
        ("DRIFTED", -1, 1, mismatch_message),
        ("UNTYPED", -1, 0, "No usable schema sheet"),
        (
            "UNTYPED",
            -1,
            1,
            "Schema sheet 'untyped' gives column 'A' the unknown type 'point'",
        ),
    ]
    assert collect_sorted_rows(report.refusals().select("path", "message")) == [
        ("/in/absent*.csv", "No files found"),
        ("/in/drifted_2.csv", mismatch_message),
        (
            "/in/drifted_3.csv",
            "Mismatched columns: [{'Position': 4, 'CSV Header': 'It's', 'Schema Header': None}]",
        ),
        ("/in/untyped*.csv", "No usable schema sheet"),
    ]
    assert list(warehouse.tables()) == ["BARE"]
    assert warehouse.read("BARE").schema == feed().sheet.schema
    assert collect_sorted_rows(warehouse.rejects().select("job_name", "raw_line")) == [
        ("DIRTY", "1"),
        ("DIRTY", "x||2020|"),
        ("DRIFTED", "x"),
    ]
    with pytest.raises(JobFailed, match="ABSENT, DIRTY, DRIFTED, UNTYPED"):
        report.raise_on_failure()


def test_failed_reload_preserves_table_and_successful_reload_clears_rejects(
    spark, warehouse
):
    def load(*lines):
        Loader(
            archive_landing(spark, {"sales.csv": [SALE_HEADER, *lines]}), warehouse
        ).load([feed()])
        return collect_sorted_rows(
            warehouse.read("SALES").select("Id")
        ), collect_sorted_rows(warehouse.rejects().select("raw_line"))

    assert load(GOOD) == ([(1,)], [])
    assert load("2|1|2020-1-1|", ' "bad"| \\') == ([(1,)], [(' "bad"| \\',)])
    assert load("3||2020-1-1|") == ([(1,)], [])
    assert load("worse") == ([(1,)], [("worse",)])
    assert load("4|1|2020-1-1|") == ([(4,)], [])


def test_rejects_are_written_to_one_file_capped_at_100_rows(spark, warehouse):
    Loader(
        archive_landing(spark, {"sales.csv": [SALE_HEADER, *["bad"] * 150]}), warehouse
    ).load([feed()])
    (file,) = Path(warehouse.root).glob("rejects/job_name=SALES/part-*")
    header, *lines = file.read_text().splitlines()
    assert (
        header == "reject_no|malformed_total|file_path|raw_line|reasons|error_details"
    )
    assert lines == [
        f"{n}|150|/in/sales.csv|bad|Wrong field count|Error DDL please check contents"
        for n in range(1, 101)
    ]


def test_allow_blanks_loads_blank_values_as_null(spark, warehouse):
    loader = Loader(
        archive_landing(spark, {"sales.csv": [SALE_HEADER, "1| ||"]}),
        warehouse,
        Gate(allow_blanks=True),
    )
    loader.load([feed()]).raise_on_failure()
    assert collect_sorted_rows(warehouse.read("SALES")) == [(1, None, None, None)]


def test_corrupt_file_fails_only_its_own_feed(spark, tmp_path, warehouse):
    landing = folder_landing(
        spark,
        tmp_path,
        {"sales.csv": [SALE_HEADER, GOOD], "packed.gz": ["this is not gzip"]},
    )
    corrupt_verdict, valid_verdict = (
        Loader(landing, warehouse)
        .load([replace(feed("packed"), file_type="gz"), feed()])
        .verdicts
    )
    assert corrupt_verdict.problems[0].startswith("Load error: ")
    assert valid_verdict.passed and collect_sorted_rows(warehouse.read("SALES")) == [
        VALID_ROW
    ]


def test_file_with_invalid_utf8_is_not_published(spark, tmp_path, warehouse):
    landing = folder_landing(spark, tmp_path, {"sales.csv": []})
    (tmp_path / "in/sales.csv").write_bytes(
        f"{SALE_HEADER}\n1|1|2020-01-02|café\n".encode("latin-1")
    )
    (verdict,) = Loader(landing, warehouse).load([feed()]).verdicts
    assert verdict.problems == ("Undecodable text. Total count: 1",)
    assert collect_sorted_rows(warehouse.rejects().select("reasons")) == [
        ("Undecodable text",)
    ]
    assert warehouse.tables() == {}
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        scan_typed(landing, feed()).collect()


def test_undecodable_line_is_quarantined(spark, tmp_path, warehouse):
    landing = folder_landing(spark, tmp_path, {"sales.csv": []})
    (tmp_path / "in/sales.csv").write_bytes(
        f"{SALE_HEADER}\n{GOOD}\n1|1|2020-01-02|café\n".encode("latin-1")
    )
    published, quarantine = load_with_quarantine(landing, warehouse, feed())
    assert collect_sorted_rows(published.read(spark)) == [VALID_ROW]
    quarantined_df = quarantine.read(spark).select(
        "line_no", "raw_line", "is_undecodable"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (3, "1|1|2020-01-02|caf\N{REPLACEMENT CHARACTER}", True)
    ]


def test_task_retries_do_not_drop_or_duplicate_records(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    archive = archive_landing(
        spark,
        {"sales.csv": [SALE_HEADER, *[GOOD] * 6], "dirty.csv": [SALE_HEADER, "a", "b"]},
    )
    lines_df = archive.lines().coalesce(2)
    flaky_landing = ArchiveLanding(
        archive.files(), lines_df.mapInArrow(fail_first_attempt, lines_df.schema)
    )
    verdicts = Loader(flaky_landing, warehouse).load([feed(), feed("dirty")]).verdicts
    assert [(verdict.passed, verdict.records) for verdict in verdicts] == [
        (True, 6),
        (False, 2),
    ]
    assert collect_sorted_rows(warehouse.read("SALES")) == [VALID_ROW] * 6
    assert collect_sorted_rows(
        warehouse.rejects().select("malformed_total", "raw_line")
    ) == [(2, "a"), (2, "b")]


def test_file_appended_after_validation_is_not_published(spark, tmp_path, warehouse):
    def append_line() -> bool:
        write_lines(tmp_path / "in/sales.csv", [SALE_HEADER, GOOD, "unchecked"])
        return False

    landing = folder_landing(spark, tmp_path, {"sales.csv": [SALE_HEADER, GOOD]})
    (verdict,) = (
        Loader(landing, warehouse, concurrency=1, should_stop=append_line)
        .load([feed()])
        .verdicts
    )
    assert "Files changed during the load" in verdict.problems[0]
    assert warehouse.tables() == {}


@pytest.mark.parametrize(
    "changed", [[SALE_HEADER, "x" + GOOD[1:]], ["Amount|Id|Day|Note", GOOD]]
)
def test_file_modified_without_size_change_is_not_published(
    spark, tmp_path, warehouse, changed
):
    def overwrite_file() -> bool:
        write_lines(tmp_path / "in/sales.csv", changed)
        return False

    landing = folder_landing(spark, tmp_path, {"sales.csv": [SALE_HEADER, GOOD]})
    (verdict,) = (
        Loader(landing, warehouse, concurrency=1, should_stop=overwrite_file)
        .load([feed()])
        .verdicts
    )
    assert "Files changed during the load" in verdict.problems[0]
    assert warehouse.tables() == {}


@pytest.mark.parametrize("changed", ["x|1|2020-1-1|", "|1|2020-1-1|", GOOD + "|"])
def test_write_fails_when_record_becomes_invalid_after_validation(
    spark, tmp_path, warehouse, changed
):
    marker_file = tmp_path / "switch"
    replace_line_udf = udf(lambda text: changed if marker_file.exists() else text)
    archive = archive_landing(spark, {"sales.csv": [SALE_HEADER, GOOD]})
    landing = ArchiveLanding(
        archive.files(),
        archive.lines().withColumn("line_text", replace_line_udf("line_text")),
    )
    (verdict,) = (
        Loader(landing, warehouse, concurrency=1, should_stop=marker_file.touch)
        .load([feed()])
        .verdicts
    )
    assert "Files changed during the load" in verdict.problems[0]
    assert warehouse.tables() == {}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("feeds", [1, 2, 20])
def test_load_scans_archive_at_most_twice(
    spark, warehouse, monkeypatch, feeds, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    archive = archive_landing(
        spark,
        {f"f{n}_.csv": [SALE_HEADER, "bad" if n == 1 else GOOD] for n in range(feeds)},
    )
    instrumented_landing = ArchiveLanding(
        archive.files(), archive.lines().mapInArrow(count_lines, archive.lines().schema)
    )
    report = Loader(instrumented_landing, warehouse).load(
        feed(f"f{n}_") for n in range(feeds)
    )
    assert [verdict.passed for verdict in report.verdicts] == [
        n != 1 for n in range(feeds)
    ]
    assert feeds <= lines_read.value <= 2 * feeds


@pytest.mark.parametrize("counters", [1, 2])
def test_validation_tables_and_rejects_share_one_archive_scan(
    spark, warehouse, monkeypatch, counters
):
    monkeypatch.setattr("tablegate.sources.intake.MAX_COUNTERS", counters)
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    archive = archive_landing(
        spark,
        {
            "sales.csv": [SALE_HEADER, GOOD, GOOD],
            "dirty.csv": [SALE_HEADER, GOOD, "bad"],
        },
    )
    instrumented_landing = ArchiveLanding(
        archive.files(), archive.lines().mapInArrow(count_lines, archive.lines().schema)
    )
    report = Loader(instrumented_landing, warehouse).load(
        [replace(feed(), table_format=TableFormat.GZIP), feed("dirty")]
    )
    assert lines_read.value == 4
    assert [(verdict.passed, verdict.records) for verdict in report.verdicts] == [
        (True, 2),
        (False, 2),
    ]
    assert collect_sorted_rows(warehouse.read("SALES")) == [VALID_ROW] * 2
    assert collect_sorted_rows(warehouse.rejects().select("raw_line")) == [("bad",)]
    assert collect_sorted_rows(
        report.intakes[0].doubtful().record_texts().select("line_text")
    ) == [("bad",)]


@pytest.mark.parametrize("gate", [STRICT, DECIMALS_ONLY, Gate(allow_blanks=True)])
def test_prefiltering_valid_records_preserves_verdicts_and_samples(
    spark, warehouse, gate
):
    # Synthetic data: null, empty, padded and duplicate lines. ~ is a placeholder for an invalid UTF-8 byte.
    archive = archive_landing(
        spark,
        {
            "sales_1.csv": [
                SALE_HEADER,
                GOOD,
                GOOD,
                None,
                "",
                "  ",
                " 2 |1e1|2020-1-2|",
            ],
            "sales_2.csv": [SALE_HEADER, GOOD, "|1||"],
            "dirty.csv": [
                SALE_HEADER,
                GOOD,
                "x|1|never|",
                "1|1,5|2020-01-02|",
                GOOD + "|",
                GOOD + "~",
            ],
            "drifted.csv": ["Id", GOOD, "x"],
            "bare.csv": [SALE_HEADER],
        },
    )
    lines_df = archive.lines().withColumn(
        "line_text", expr("replace(line_text, '~', string(X'E9'))")
    )
    landing = ArchiveLanding(
        archive.files().union(archive.files().where("file_id = 0")), lines_df
    )
    feeds = [
        feed(name)
        for name in ("absent", "sales", "sales_1", "dirty", "dirty", "drifted", "bare")
    ]
    validated = Loader(landing, warehouse, gate).check(feeds)
    baseline_intake = Intake.open(landing, feeds, check_headers=gate.check_headers)

    assert validated.verdicts == validate_feeds(baseline_intake, gate)
    assert validate_feeds(
        validated.intake.where(col("file_id") > 0), gate
    ) == validate_feeds(baseline_intake.where(col("file_id") > 0), gate)
    for sample in (
        sample_rejects,
        lambda intake: sample_bad_values(intake, gate.families),
    ):
        assert (
            collect_sorted_rows(sample(validated.intake))
            == collect_sorted_rows(sample(baseline_intake))
            != []
        )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_archive_without_records_publishes_empty_tables(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    archive = archive_landing(
        spark, {"a.csv": [SALE_HEADER], "b.csv": [SALE_HEADER, " "]}
    )
    for landing in (
        archive,
        ArchiveLanding(archive.files(), archive.lines().coalesce(1)),
    ):
        Loader(landing, warehouse).load([feed("a"), feed("b")]).raise_on_failure()
        assert warehouse.row_counts("AB") == {"A": 0, "B": 0}


def test_changing_table_format_preserves_types_and_values(spark, warehouse):
    columns = {
        "A `b.": "char",
        "N": "bigint",
        "F": "float",
        "Day": "date",
        "At": "datetime",
        "On": "bit",
    }
    lines = [
        ' #a"\\\r |-1|1e-300|0001-1-1|1582-10-10 02:30:00|1',
        '"|"|2|-0|2020-2-29|2021-03-14 02:30:00|false',
    ]
    loader = Loader(
        archive_landing(spark, {"sales.csv": ["|".join(columns), *lines]}), warehouse
    )
    snapshots = []
    for table_format in (TableFormat.PARQUET, TableFormat.GZIP):
        loader.load(
            [replace(feed(columns=columns), table_format=table_format)]
        ).raise_on_failure()
        df = warehouse.tables()["SALES"].read(spark)
        snapshots.append((df.dtypes, collect_sorted_rows(df)))
    assert snapshots[0] == snapshots[1] and len(snapshots[0][1]) == 2
    parts = list(Path(warehouse.location("SALES")).glob("part-*"))
    assert {gzip.decompress(part.read_bytes()).split(b"\n")[0] for part in parts} == {
        "|".join(columns).encode()
    }


def test_sheet_with_duplicate_column_preserves_existing_rows(
    spark, tmp_path, data_root
):
    for table_path in (data_root / "sf0.001").glob("*.parquet"):
        if table_path.stem != "schema_sheets":
            (tmp_path / table_path.name).symlink_to(table_path)
    sheets_df = spark.read.parquet(str(data_root / "sf0.001/schema_sheets.parquet"))
    sheets_df.replace("City", "COUNTRY").write.parquet(
        str(tmp_path / "schema_sheets.parquet")
    )
    existing_df = spark.read.parquet(str(tmp_path / "subscribers.parquet"))
    assert collect_sorted_rows(
        loads.subscriber_upsert(spark, str(tmp_path))
    ) == collect_sorted_rows(existing_df)
    reloaded_df = loads.gated_reload(spark, str(tmp_path)).where(
        "job_name = 'SUBSCRIBERS' AND status = 'Failed'"
    )
    assert collect_sorted_rows(
        reloaded_df.select("row_index", "email")
    ) == collect_sorted_rows(existing_df.select("row_index", "email"))


@pytest.mark.parametrize("stop_at", range(4))
def test_resuming_interrupted_load_produces_same_tables(spark, warehouse, stop_at):
    landing = archive_landing(
        spark, {"a.csv": [SALE_HEADER, GOOD], "b.csv": [SALE_HEADER, GOOD, GOOD]}
    )
    feeds = [feed("a"), feed("b"), feed("c")]
    loader = Loader(landing, warehouse, concurrency=1)
    poll_counter = count()
    with pytest.raises(LoadInterrupted):
        replace(loader, should_stop=lambda: next(poll_counter) >= stop_at).load(
            feeds, "night"
        )
    assert warehouse.row_counts("AB") == {"A": 1 if stop_at >= 2 else None, "B": None}

    report = loader.load(feeds, "night")
    assert [verdict.audited_records for verdict in report.verdicts] == [1, 2, -1]
    assert warehouse.row_counts("ABC") == {"A": 1, "B": 2, "C": None}
    assert not Path(warehouse.root, "replaced").exists()


def test_batches_are_selected_by_name_and_enabled_flag(
    spark, tmp_path, warehouse, caplog
):
    manifest = [
        'ONE|A|/in|a|csv|1|"|"',
        'ONE|OFF|/in|a|csv|0|"|"',
        'TWO|B|/in|b|csv|1|"|"',
        'THREE|C|/in|a|csv|1|"|"',
    ]
    loader = Loader(archive_landing(spark, {"a.csv": [SALE_HEADER, GOOD]}), warehouse)
    report = load_batches(
        build_file_control(spark, tmp_path, manifest), loader, "TWO, ONE,NONE,ONE"
    )
    assert collect_sorted_rows(report.by_batch(["NONE", "ONE", "TWO"])) == [
        ("NONE", 0, 0, 0, 0),
        ("ONE", 1, 0, 1, 0),
        ("TWO", 1, 1, 0, 1),
    ]
    assert list(warehouse.tables()) == ["A"]
    assert "Batch NONE has no enabled feed" in caplog.text


def test_named_jobs_validate_only_decimals(spark, tmp_path, warehouse):
    control = build_file_control(
        spark, tmp_path, ['B|LOOSE|/in|loose|csv|0|","', 'B|BAD|/in|bad|csv|1|"|"']
    )
    landing = archive_landing(
        spark,
        {
            "loose.csv": ["any header", "x,1,never,n,surplus"],
            "bad.csv": ["h", GOOD, "1|1,5", "2"],
        },
    )
    verdicts = load_named_jobs(
        control, landing, warehouse, "LOOSE", "BAD", "loose"
    ).verdicts
    assert [(v.status, v.records, v.bad_values) for v in verdicts] == [
        ("Successful", 1, 0),
        ("Failed", 3, 2),
    ]
    assert collect_sorted_rows(warehouse.read("LOOSE")) == [
        (None, Decimal("1.00"), None, "n")
    ]
    assert collect_sorted_rows(
        warehouse.reports(BAD_VALUES_REPORT).select("column_name", "raw_value")
    ) == [
        ("Amount", "1,5"),
        ("Amount", None),
    ]


def test_every_record_is_published_or_quarantined(spark, land, warehouse):
    landing = land({"sales.csv": [SALE_HEADER, GOOD, "x||2020-1-1|n", GOOD + "|"]})
    for _ in range(2):
        published, quarantine = load_with_quarantine(landing, warehouse, feed())
    assert collect_sorted_rows(published.read(spark)) == [VALID_ROW]
    quarantined_df = quarantine.read(spark)
    assert collect_sorted_rows(
        quarantined_df.select(
            "line_no", "raw_line", "bad_columns", "wrong_field_count", "record.Id"
        )
    ) == [
        (3, "x||2020-1-1|n", ["Id", "Amount"], False, None),
        (4, GOOD + "|", [], True, 1),
    ]


def test_header_mismatch_aborts_load_with_quarantine(spark, warehouse):
    with pytest.raises(UnreadableFeed, match="Mismatched columns"):
        load_with_quarantine(
            archive_landing(spark, {"sales.csv": ["Id", GOOD]}), warehouse, feed()
        )
    assert not Path(warehouse.root).exists()


def test_merge_upserts_latest_valid_record_per_key(spark, land, warehouse):
    existing_rows = [
        (1, "a"),
        (1, "b"),
        (2, "kept"),
        (2, "kept"),
        (None, "keyless"),
        (4, "emptied"),
    ]
    warehouse.publish(
        "SALES", create_local_dataframe(spark, existing_rows, "Id int, Name string")
    )
    landing = land(
        {
            "sales_z.csv": ["Id|Name", "1|early", "3|new"],
            "sales_a.csv": ["Id|Name", "1|x", "1|last", "1|y|", "4|"],
        }
    )
    for _ in range(2):
        merged = merge_feed(
            landing, warehouse, feed(columns={"Id": "int", "Name": "char"}), "Id"
        )
        assert collect_sorted_rows(merged.read(spark)) == [
            (1, "last"),
            (2, "kept"),
            (2, "kept"),
            (3, "new"),
            (4, None),
            (None, "keyless"),
        ]
