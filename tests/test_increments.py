"""Tests for incremental loads and rule-based batch promotion. The malformed files are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from tablegate.errors import JobFailed
from tablegate.frames import create_local_dataframe
from tablegate.jobs import increments
from tablegate.jobs.increments import DailyTable, IncrementalLoader
from tablegate.jobs.load import Loader
from tablegate.jobs.promotion import promote_batch
from tablegate.sinks.files import write_parquet
from tablegate.sources.landing import ArchiveLanding
from tablegate.storage import Storage
from tests.builders import (
    archive_landing,
    feed,
    build_file_control,
    collect_sorted_rows,
)

ID_COLUMNS = {"Id": "int"}


def test_files_are_ingested_exactly_once_after_interrupted_run(
    spark, land, tmp_path, monkeypatch
):
    feeds = [
        feed("sales", ID_COLUMNS),
        feed("sales_e", ID_COLUMNS),
        feed("sal", {"Id": "point"}),
    ]
    loader = IncrementalLoader(spark, str(tmp_path / "increments"))
    initial_files = {
        "sales_early.csv": ["Id", "1", "1"],
        "sales_bad.csv": ["Id", "2", "x"],
        "sales_bare.csv": ["Id"],
    }
    loader.run(land(initial_files), feeds)

    landing = land(
        {
            "sales_again.csv": ["Id", "1"],
            **initial_files,
            "sales_bad.csv": ["Id", "2"],
            "sales_x.csv": ["X", "3"],
        }
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Storage, "move", lambda *_: 1 / 0)
        loader.run(landing, feeds)
    assert loader.table(feeds[0]).count() == 2

    assert [loader.run(landing, feeds) for _ in range(2)] == [2, 3]
    assert collect_sorted_rows(loader.register()) == [
        ("SALES", "/in/sales_again.csv", 2, "loaded", 1),
        ("SALES", "/in/sales_bad.csv", 1, "refused", 2),
        ("SALES", "/in/sales_bare.csv", 1, "loaded", 0),
        ("SALES", "/in/sales_early.csv", 1, "loaded", 2),
        ("SALES", "/in/sales_x.csv", 2, "refused", 1),
        ("SALES_E", "/in/sales_early.csv", 1, "loaded", 2),
    ]
    assert collect_sorted_rows(loader.table(feeds[0])) == [
        (1, "/in/sales_again.csv"),
        *[(1, "/in/sales_early.csv")] * 2,
    ]


def test_run_validates_clean_lines_once_and_appends_without_reading_register(
    spark, tmp_path, monkeypatch, capsys
):
    written_dfs = {}

    def spy_write_parquet(df, folder):
        written_dfs[Path(folder).name] = df
        return write_parquet(df, folder)

    def get_query_plan(output_name: str) -> str:
        written_dfs[output_name].explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(increments, "write_parquet", spy_write_parquet)
    landing = archive_landing(
        spark,
        {"a.csv": ["Id", "1"], "b_1.csv": ["Id", "2"], "b_2.csv": ["Id", "3", "x"]},
    )
    IncrementalLoader(spark, str(tmp_path)).run(
        landing, [feed("a", ID_COLUMNS), feed("b", ID_COLUMNS)]
    )

    scans = [
        node
        for node in get_query_plan("register").split("\n\n")
        if "ReadSchema" in node
    ]
    (text_scan,) = [scan for scan in scans if "line_text" in scan]
    assert "NOT is_cleared" in text_scan
    assert "Join" not in get_query_plan("A")
    assert "In(file_id" in get_query_plan("B")
    assert not any("/register/" in path for path in written_dfs["B"].inputFiles())


def test_edge_case_lines_and_duplicate_files_are_validated_per_feed_and_path(
    spark, tmp_path
):
    # Synthetic null, empty, padded and duplicate lines; ~ is a placeholder for an invalid UTF-8 byte.
    archive = archive_landing(
        spark,
        {
            "a_twice.csv": ["Id", "1"],
            "a_odd.csv": ["Id", "2", "2", None, "", " ", " 3 "],
            "a_blank.csv": ["Id", "4", '""'],
            "ab_text.csv": ["Id", "5", "x"],
            "ab_bytes.csv": ["Id", "6", "~"],
            "a_empty.csv": [],
        },
    )
    duplicate_file_df = archive.files().where("file_id = 0")
    duplicate_id_df = duplicate_file_df.withColumns(
        {"file_path": lit("/in/a_same_id.csv"), "header_line": lit("X")}
    )
    lines_df = archive.lines().withColumn(
        "line_text", expr("replace(line_text, '~', string(X'E9'))")
    )
    loader = IncrementalLoader(spark, str(tmp_path))
    feeds = [feed("a", ID_COLUMNS), feed("ab", {"Id": "varchar"})]
    loader.run(
        ArchiveLanding(
            archive.files().union(duplicate_file_df).union(duplicate_id_df), lines_df
        ),
        feeds,
    )

    assert collect_sorted_rows(loader.register().drop("run_no")) == [
        ("A", "/in/a_blank.csv", "refused", 2),
        ("A", "/in/a_empty.csv", "refused", 0),
        ("A", "/in/a_odd.csv", "loaded", 3),
        ("A", "/in/a_same_id.csv", "refused", 1),
        ("A", "/in/a_twice.csv", "loaded", 2),
        ("A", "/in/ab_bytes.csv", "refused", 2),
        ("A", "/in/ab_text.csv", "refused", 2),
        ("AB", "/in/ab_bytes.csv", "refused", 2),
        ("AB", "/in/ab_text.csv", "loaded", 2),
    ]
    assert collect_sorted_rows(loader.table(feeds[0]).select("Id")) == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(loader.table(feeds[1])) == [
        ("5", "/in/ab_text.csv"),
        ("x", "/in/ab_text.csv"),
    ]


def test_late_arriving_rows_update_only_affected_partitions(spark, tmp_path):
    days = [
        date(2025, 1, 1),
        date(1, 1, 1),
        None,
        date(1, 1, 1),
        None,
        date(2025, 1, 2),
    ]
    df = create_local_dataframe(spark, enumerate(days), "id int, day date").coalesce(2)
    table = DailyTable(spark, str(tmp_path / "table"), df.schema, key="id")
    table.add(df.where("id < 3"), col("day"))
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("table/batch_day=2025-01-01/*")
    }
    with pytest.raises(Exception, match="disk on fire"):
        table.add(df, expr("IF(id = 5, raise_error('disk on fire'), day)"))
    assert table.read().count() == 3

    for _ in range(2):
        table.add(df.where("id >= 3"), col("day"))
    assert collect_sorted_rows(table.read().select("id", "batch_day")) == list(
        enumerate(days)
    )
    assert (
        original_mtimes
        == {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("table/batch_day=2025-01-01/*")
        }
        != {}
    )


def test_batch_is_promoted_only_if_no_rule_regresses(spark, tmp_path, warehouse):
    manifest = ['DAILY|A|/in|a|csv|1|"|"', 'DAILY|B|/in|b|csv|1|"|"']
    rules = [
        "DAILY|R1|SELECT count_if(Id < 0) CNT FROM A|1||0",
        "DAILY|R2|SELECT 1 CNT FROM absent|1||0",
    ]
    control = build_file_control(
        spark, tmp_path, manifest, rules, {"a": ID_COLUMNS, "b": ID_COLUMNS}
    )

    def run_promotion(a_lines: list[str], b_lines: list[str]):
        landing = archive_landing(
            spark, {"a.csv": ["Id", *a_lines], "b.csv": ["Id", *b_lines]}
        )
        return promote_batch(control, Loader(landing, warehouse), "DAILY")

    run_promotion(["-1"], ["1"]).raise_on_failure()
    blocked_result = run_promotion(["-1", "-2"], ["1", "2"])
    assert collect_sorted_rows(blocked_result.table()) == [
        ("DAILY", "R1", 1, 2, True, False),
        ("DAILY", "R2", None, None, False, False),
    ]
    assert (
        blocked_result.staged["B"].read(spark).count() == 2
        and Path(blocked_result.staged["B"].location).parent.name == "staging"
    )
    with pytest.raises(JobFailed, match="R1"):
        blocked_result.raise_on_failure()
    assert not run_promotion(["1", "2"], ["x"]).promoted
    assert warehouse.row_counts("AB") == {"A": 1, "B": 1}

    assert run_promotion(["-1", "2", "3"], []).promoted
    assert warehouse.row_counts("AB") == {"A": 3, "B": 0}
