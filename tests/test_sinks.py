"""Tests for file exports, the catalog and the warehouse."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablegate.errors import TablegateError
from tablegate.frames import create_local_dataframe
from tablegate.sinks.files import write_delimited, write_gzip_delimited, write_parquet
from tablegate.sources.tables import StoredTable, temporary_catalog
from tablegate.storage import Storage, scratch_folder, shared_folder
from tests.builders import sort_rows, collect_sorted_rows, write_lines

SPECIAL_CHAR_TEXT = st.none() | st.text(' a|;"\\\n\r\t#é😀', max_size=6)


@pytest.mark.parametrize(
    "overrides", [{}, {"delimiter": ";", "compression": "gzip"}], ids=str
)
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=30, max_size=60
    )
)
def test_delimited_export_round_trips_special_characters(spark, overrides, rows):
    exported = write_delimited(
        create_local_dataframe(spark, rows, "a string, b string"),
        scratch_folder(spark, "test"),
        **overrides,
    )
    assert collect_sorted_rows(exported.read(spark)) == sort_rows(
        *((a or None, b or None) for a, b in rows)
    )


def test_delimited_export_preserves_header_like_and_blank_rows(spark, tmp_path):
    rows = [("a",), (None,), (" ",), ("a",)]
    exported = write_delimited(
        create_local_dataframe(spark, rows, "a string").coalesce(1), str(tmp_path)
    )
    assert collect_sorted_rows(exported.read(spark)) == sort_rows(*rows)


def test_export_is_readable_with_original_types_or_as_text(spark, tmp_path):
    row = (2**40, Decimal("-1.50"), date(1, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 7))
    df = create_local_dataframe(
        spark, [row], "n bigint, d decimal(5,2), day date, at timestamp_ntz"
    )
    exported = write_gzip_delimited(df, str(tmp_path), max_files=1)
    text_row = ("1099511627776", "-1.50", "0001-01-01", "2025-03-09 02:30:00.000007")
    assert (
        collect_sorted_rows(exported.read(spark)),
        collect_sorted_rows(exported.as_text().read(spark)),
    ) == ([row], [text_row])
    (part_file,) = tmp_path.glob("part-*.gz")
    assert gzip.decompress(part_file.read_bytes()).decode().splitlines() == [
        "n|d|day|at",
        "|".join(text_row),
    ]


def test_reads_delimited_file_with_crlf_line_endings(spark, tmp_path):
    write_lines(tmp_path / "part-0.csv", ["a|b", '1|"x|y"', "2|z"], "\r\n")
    df = StoredTable.delimited(str(tmp_path)).read(spark)
    assert (df.columns, collect_sorted_rows(df)) == (
        ["a", "b"],
        [("1", "x|y"), ("2", "z")],
    )


def test_max_files_overrides_partition_count_and_max_records_per_file(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxRecordsPerFile", "5")
    for _ in range(2):
        exported = write_parquet(
            spark.range(100, numPartitions=20), str(tmp_path), max_files=3
        )
    assert len(list(tmp_path.glob("part-*"))) == 3
    assert sorted(row.id for row in exported.read(spark).collect()) == list(range(100))


def test_registered_table_keeps_original_location_until_replaced(spark, tmp_path):
    original = write_parquet(spark.range(3), str(tmp_path / "first one"))
    replacement = write_delimited(
        spark.range(2).selectExpr("id AS `a.b`", "id AS c"), str(tmp_path / "second")
    ).as_text()
    with temporary_catalog(spark) as catalog:
        assert catalog.register("Things", original) and catalog.register(
            "THINGS", replacement
        )
        assert not catalog.register("absent", StoredTable(str(tmp_path / "absent")))
        assert collect_sorted_rows(catalog.sizes()) == [("things", 1, 3)]
        assert collect_sorted_rows(catalog.replace("things", replacement)) == [
            ("0", "0"),
            ("1", "1"),
        ]
        assert collect_sorted_rows(catalog.describe()) == [
            ("things", 0, "a.b", "string", 2),
            ("things", 1, "c", "string", 2),
        ]
        assert ("Type", "EXTERNAL", "") in collect_sorted_rows(
            catalog.details("things")
        )
    assert not spark.catalog.databaseExists(catalog.database)
    assert (original.read(spark).count(), replacement.read(spark).count()) == (3, 2)


def test_registered_table_reflects_republished_data(spark, warehouse):
    with temporary_catalog(spark) as catalog:
        for row_count in (3, 5):
            catalog.register("T", warehouse.publish("T", spark.range(row_count)))
            assert catalog.table("T").count() == row_count


def test_replace_rejects_managed_table(spark, tmp_path):
    with temporary_catalog(spark) as catalog:
        spark.range(1).write.saveAsTable(f"{catalog.database}.managed")
        with pytest.raises(ValueError, match="not an external table"):
            catalog.replace("managed", write_parquet(spark.range(2), str(tmp_path)))


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    warehouse.publish("T", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.publish(
            "T",
            spark.range(8, numPartitions=4).selectExpr(
                "IF(id = 7, raise_error('disk on fire'), id) id"
            ),
        )
    assert collect_sorted_rows(warehouse.read("T")) == [(0,), (1,), (2,)]


def test_publish_backs_up_previous_version(spark, warehouse):
    warehouse.publish("T", spark.range(3))
    warehouse.publish("T", warehouse.read("T").where("id > 1"))
    (backup_path,) = Path(warehouse.root).glob("replaced/tables/T/*")
    assert (
        spark.read.parquet(str(backup_path)).count(),
        warehouse.read("T").count(),
    ) == (3, 1)


@pytest.mark.parametrize("moves", range(8))
def test_multi_table_commit_is_atomic_on_crash(spark, warehouse, monkeypatch, moves):
    def commit_tables(row_count: int) -> None:
        warehouse.commit_together(
            {name: warehouse.stage(name, spark.range(row_count)) for name in "AB"}
        )

    def move_or_crash(*args, original_move=Storage.move, call_counter=count()):
        if next(call_counter) == moves:
            raise OSError("lost")
        original_move(*args)

    commit_tables(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Storage, "move", move_or_crash)
        commit_tables(2)
    expected_count = 1 if moves < 3 else 2
    assert {
        name: table.read(spark).count() for name, table in warehouse.tables().items()
    } == {"A": expected_count, "B": expected_count}
    warehouse.publish("A", spark.range(3))
    assert warehouse.row_counts("AB") == {"A": 3, "B": expected_count}


def test_table_names_cannot_cause_path_traversal(spark, warehouse):
    names = ["..", "../up", "_hidden", "a b*%"]
    for name in names:
        warehouse.publish(name, spark.range(1))
    assert {
        name: table.read(spark).count() for name, table in warehouse.tables().items()
    } == dict.fromkeys(names, 1)


def test_create_local_dataframe_accepts_dicts_tuples_and_empty_input(spark):
    assert collect_sorted_rows(
        create_local_dataframe(spark, [{"b": "x"}, (1, None)], "a int, b string")
    ) == [(1, None), (None, "x")]
    assert create_local_dataframe(spark, [], "a array<date>").dtypes == [
        ("a", "array<date>")
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(TablegateError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
