"""Tests for SQL rules, scripts, ad-hoc checks and the nightly pipeline. The invalid SQL is intentional."""

import pytest

from tablegate.errors import JobFailed, UnsupportedFormatError
from tablegate.frames import create_local_dataframe
from tablegate.jobs.adhoc import check_file
from tablegate.jobs.load import Loader
from tablegate.jobs.nightly import run_nightly
from tablegate.jobs.rules import check_batches, run_rules
from tablegate.jobs.statements import split_statements
from tablegate.sinks.files import write_gzip_delimited, write_parquet
from tablegate.sources.control import Rule, parse_batch_names
from tablegate.sources.tables import StoredTable
from tests.builders import (
    SALE_HEADER,
    archive_landing,
    build_file_control,
    collect_sorted_rows,
    write_lines,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    staff_df = create_local_dataframe(
        spark, [(1, "clerk"), (2, "clerk"), (3, None)], "Id int, `Job Title` string"
    )
    return {
        "STAFF": write_parquet(staff_df, str(tables_dir / "staff")),
        "Packed": write_gzip_delimited(staff_df, str(tables_dir / "packed")),
        "LOST": StoredTable(str(tables_dir / "lost")),
    }


def outcomes(spark, tables, sql_texts, *, scripts):
    report = run_rules(
        spark,
        [Rule(str(n), "B", "x.sql", scripts, sql) for n, sql in enumerate(sql_texts)],
        tables,
    )
    return [
        "broken" if o.error else (o.status, o.result, o.result_rows)
        for o in report.outcomes
    ]


def test_single_query_rules(spark, tables):
    expected = {
        "SELECT count(*) CNT FROM STAFF WHERE Id < 0": ("Successful", 0, 1),
        "/* any case */ with t as (select * from staff) select count(*) cnt from t;": (
            "Failed",
            3,
            1,
        ),
        "SELECT count(*) CNT FROM PACKED WHERE `job title` IS NULL AND Id > 2.5": (
            "Failed",
            1,
            1,
        ),
        "SELECT 0 CNT FROM STAFF": ("Successful", 0, 3),
        "SELECT Id - 2 CNT FROM STAFF": ("Failed", 0, 3),
        "SELECT IF(Id = 1, NULL, 0) CNT FROM STAFF": ("Failed", 0, 3),
        "SELECT sum(1) CNT FROM STAFF WHERE Id < 0": ("Failed", None, 1),
        "SELECT 0 CNT FROM STAFF WHERE Id < 0": "broken",
        "SELECT 0 TOTAL": "broken",
        "SELECT count(*) CNT FROM STAF": "broken",
        "SELECT count(*) CNT FROM LOST": "broken",
        "SELECT count(* CNT FROM STAFF": "broken",
        "SELECT 1 DIV (Id - 1) CNT FROM STAFF": "broken",
        "DROP VIEW STAFF": "broken",
        "DROP VIEW STAFF; SELECT 0 CNT": "broken",
        None: "broken",
    }
    assert (
        dict(zip(expected, outcomes(spark, tables, expected, scripts=False)))
        == expected
    )


def test_script_rules(spark, tables):
    expected = {
        "CREATE TEMP VIEW v AS SELECT * FROM STAFF; SELECT count(*) CNT FROM v;": (
            "Failed",
            3,
            1,
        ),
        "-- a; b\r\nCREATE TEMP VIEW v AS SELECT ';' s;\r\n"
        "WITH w AS (TABLE v) SELECT length(s) CNT FROM w": ("Failed", 1, 1),
        "CREATE TEMP VIEW v AS SELECT 0 CNT; SELECT 5 CNT; SELECT * FROM v; DROP VIEW v; -- done": (
            "Successful",
            0,
            1,
        ),
        "CREATE OR REPLACE TEMP VIEW STAFF AS SELECT 7 CNT; SELECT * FROM STAFF": (
            "Failed",
            7,
            1,
        ),
        "SELECT count(*) CNT FROM v": "broken",
        "CREATE TEMP VIEW v AS SELECT 0 CNT": "broken",
        "SELECT raise_error('early') FROM STAFF; SELECT 0 CNT": "broken",
        "SELECT 0 CNT; /* never closed": "broken",
        None: "broken",
    }
    assert (
        dict(zip(expected, outcomes(spark, tables, expected, scripts=True))) == expected
    )
    assert not spark.catalog.tableExists("v") and not spark.catalog.tableExists("STAFF")


def test_rules_inherit_caller_session_config(spark, configure, tables):
    configure("spark.sql.ansi.enabled", "false")
    assert outcomes(spark, tables, ["SELECT 1 DIV 0 CNT"], scripts=True) == [
        ("Failed", None, 1)
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'a;b', \"c;d\", `e;f`",
        r"SELECT 'it\'s;', 'it''s;', `a``;`",
        r"SELECT r'\', ';'",
        "SELECT 1 /* a; /* b; */ it's; */ + 1",
        "SELECT 1 -- it's;\n",
        "SELECT '--', '/*'",
        "(SELECT 1)",
    ],
)
def test_split_statements_ignores_semicolons_in_comments_and_literals(statement):
    statements = split_statements(f";/* first */ {statement}; SET x = 1;; -- last")
    assert [(s.text, s.is_query) for s in statements] == [
        (statement, True),
        ("SET x = 1", False),
    ]


def test_batch_with_missing_table_is_aborted(spark, tmp_path, tables):
    script_path = write_lines(
        tmp_path / "my rules/count.sql", ["SELECT count(*) CNT", "FROM staff;"]
    )
    control = build_file_control(
        spark,
        tmp_path,
        ['READY|Staff|/in|a|csv|1|"|"', 'UNLOADED|OTHER|/in|a|csv|0|"|"'],
        [
            "READY|R1|\"SELECT length('|') - 1 CNT\"|1|[packed, STAFF,]|0",
            f"READY|R2|{script_path}|1||1",
            f"READY|R3|{tmp_path}/absent.sql|1||1",
            "READY|R4|SELECT 0 CNT|0|ABSENT|0",
            "UNLOADED|R5|SELECT 0 CNT|1||0",
            "LISTING|R6|SELECT 0 CNT|1|[STAFF,Absent,LOST]|",
        ],
    )
    report = check_batches(control, tables)
    assert report.aborted == {"LISTING": ["absent", "lost"], "UNLOADED": ["other"]}
    assert collect_sorted_rows(
        report.table().select("dqc_id", "result", "status", "error")
    ) == [
        ("R1", 0, "Successful", None),
        ("R2", 3, "Failed", None),
        ("R3", None, "Failed", f"Script {tmp_path}/absent.sql does not exist"),
    ]
    assert all(
        row.start_time <= row.end_time and row.duration.endswith(" seconds")
        for row in report.table().collect()
    )
    with pytest.raises(JobFailed, match="LISTING lacks absent"):
        report.raise_on_abort()
    with pytest.raises(JobFailed, match="R2, R3"):
        check_batches(control, tables, "READY").raise_on_failure()


def test_rules_run_after_loads_and_read_previous_table_of_failed_feed(
    spark, tmp_path, warehouse
):
    warehouse.publish("STALE", spark.range(4))
    control = build_file_control(
        spark,
        tmp_path,
        ['GOOD|FRESH|/in|fresh|csv|1|"|"', 'BAD|STALE|/in|stale|csv|1|"|"'],
        [
            "GOOD|R1|SELECT count(*) CNT FROM fresh|1||0",
            "GOOD|R2|SELECT count(*) CNT FROM stale|1|STALE|0",
            "BAD|R3|x|1||0",
        ],
    )
    landing = archive_landing(
        spark,
        {
            "fresh.csv": [SALE_HEADER, "1|1|2020-1-1|"],
            "stale.csv": [SALE_HEADER, "bad"],
        },
    )
    assert collect_sorted_rows(
        run_nightly(control, Loader(landing, warehouse)).table()
    ) == [
        ("check", "GOOD", "R1", 1, "Failed"),
        ("check", "GOOD", "R2", 4, "Failed"),
        ("load", "BAD", "STALE", -1, "Failed"),
        ("load", "GOOD", "FRESH", 1, "Successful"),
    ]


def test_ad_hoc_check_failures_are_isolated(land):
    landing = land({"m.csv": ["a|b", "1|x", "4|y"]})
    checks = {
        "sum": "SELECT sum(a) FROM __TABLE__",
        "words": "SELECT sum(b) FROM __TABLE__",
        "absent": "SELECT c FROM __TABLE__",
    }
    results = {
        row.check_name: row.value or row.error
        for row in check_file(landing, "/in/m.csv", checks).collect()
    }
    assert (
        results["sum"] == "5"
        and "CAST_INVALID_INPUT" in results["words"]
        and "UNRESOLVED_COLUMN" in results["absent"]
    )
    with pytest.raises(FileNotFoundError):
        check_file(landing, "/in/absent.csv", checks)
    with pytest.raises(UnsupportedFormatError):
        check_file(landing, "/in/m.txt", checks)


def test_empty_batch_names_select_all_batches():
    assert [parse_batch_names(names) for names in (None, "", [], " , ")] == [None] * 4
    assert parse_batch_names("B, A,B") == parse_batch_names(["B", "A"]) == ["B", "A"]
