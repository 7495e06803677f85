import pytest

from tablegate.cli import LOAD_AUDIT, REJECTED_FEEDS, RULE_REPORT, main
from tablegate.frames import create_local_dataframe
from tablegate.sinks.files import write_gzip_delimited
from tests.builders import (
    SALE_HEADER,
    build_file_control,
    folder_landing,
    collect_sorted_rows,
    write_lines,
)


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner configured with one valid feed, one feed with an invalid record and a rule for each."""
    build_file_control(
        spark,
        tmp_path,
        ['CLEAN|SALES|/in|sales|csv|1|"|"', 'DIRTY|RETURNS|/in|returns|csv|1|"|"'],
        ["CLEAN|R1|SELECT count(*) CNT FROM sales|1||0", "DIRTY|R2|SELECT 0 CNT|1||0"],
    )
    valid_line = "1|1|2020-1-1|"
    invalid_line = "x|1|2020-1-1|"
    folder_landing(
        spark,
        tmp_path,
        {
            "sales.csv": [SALE_HEADER, valid_line],
            "returns.csv": [SALE_HEADER, valid_line, valid_line, invalid_line],
        },
    )
    control_args = [
        f"--manifest={tmp_path}/manifest.csv",
        f"--sheets={tmp_path}/sheets",
        f"--rules={tmp_path}/rules.csv",
    ]

    def run_command(command: str, *args: str) -> int:
        landing_args = [] if command == "check" else [f"--landing-root={tmp_path}"]
        return main(
            [
                command,
                *args,
                *control_args,
                *landing_args,
                f"--warehouse={warehouse.root}",
            ]
        )

    return run_command


def test_load_and_check_exit_codes(run, warehouse):
    assert run("check", "--batch=CLEAN") == 1
    assert run("load", "--batch=UNKNOWN") == 0
    assert run("load", "--batch=CLEAN", "--run-id=first") == 0
    assert run("check", "--batch=CLEAN") == 0
    assert run("check", "--batch=CLEAN", "--strict") == 1
    assert run("nightly", "--run-id=second") == 1
    assert collect_sorted_rows(
        warehouse.reports(LOAD_AUDIT).select("run_id", "job_name", "status")
    ) == [
        ("first", "SALES", "Successful"),
        ("second", "RETURNS", "Failed"),
        ("second", "SALES", "Successful"),
    ]
    assert (
        collect_sorted_rows(warehouse.reports(RULE_REPORT).select("dqc_id", "result"))
        == [("R1", 1)] * 3
    )


def test_rules_can_query_external_gzip_table(spark, run, tmp_path, warehouse):
    exported_table = write_gzip_delimited(
        create_local_dataframe(spark, [{"Id": 1}, {"Id": 2}], "Id int, Amount int"),
        f"{tmp_path}/export",
    )
    assert (
        run(
            "check",
            "--batch=CLEAN",
            "--delimited-table",
            "SALES",
            exported_table.location,
        )
        == 0
    )
    assert collect_sorted_rows(warehouse.reports(RULE_REPORT).select("result")) == [
        (2,)
    ]


def test_single_feed_load_commands(run, warehouse):
    assert run("load-job", "UNKNOWN") == 1
    assert (run("load-job", "RETURNS"), warehouse.read("RETURNS").count()) == (0, 3)
    assert (run("quarantine", "RETURNS"), warehouse.read("RETURNS").count()) == (0, 2)
    assert (run("merge", "RETURNS", "--key=Id"), warehouse.read("RETURNS").count()) == (
        0,
        1,
    )


def test_check_file_command(run, tmp_path, capsys):
    check_args = ["--check", "all rows", "SELECT count(*) FROM __TABLE__"]
    assert main(["check-file", f"{tmp_path}/in/returns.csv", *check_args]) == 0
    assert "|all rows  |3    |" in capsys.readouterr().out
    assert main(["check-file", f"{tmp_path}/in/absent.csv", *check_args]) == 1


def test_plan_command(spark, tmp_path, data_root):
    assert (
        main(
            [
                "plan",
                "limit_preview",
                str(data_root / "sf0.001"),
                f"--output={tmp_path}/preview",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 100


def test_incremental_loads_and_promotions(run, warehouse):
    assert [run("load-new"), run("load-new")] == [1, 0]
    assert [run("promote", "CLEAN"), run("promote", "DIRTY")] == [0, 1]
    assert list(warehouse.tables()) == ["SALES"]


def test_manifest_supports_reader_options_and_table_format(run, tmp_path, warehouse):
    header = "BatchName|JobName|SourceDirectory|FileName|FileType|Flag|Delimiter|ReaderOptions|TableFormat"
    write_lines(
        tmp_path / "manifest.csv",
        [header, 'CLEAN|SALES|/in|sales|csv|1|"|"|{"comment": "#"}|gzip'],
    )
    write_lines(tmp_path / "in/sales_2.csv", ["# late", SALE_HEADER, "2|1|2020-1-1|"])
    assert run("nightly", "--batch=CLEAN") == 0
    assert warehouse.tables()["SALES"].format == "csv"
    assert collect_sorted_rows(warehouse.reports(RULE_REPORT).select("result")) == [
        (2,)
    ]

    write_lines(tmp_path / "in/sales_3.csv", ["Id"])
    assert run("load") == 1
    assert collect_sorted_rows(warehouse.reports(REJECTED_FEEDS).select("path")) == [
        ("/in/sales_3.csv",)
    ]
