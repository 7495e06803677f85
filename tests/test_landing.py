"""Tests for reading files from archive and folder landing zones. The malformed lines are synthetic."""

import gzip
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate import joins
from tablegate.errors import (
    InvalidOption,
    UnreadableFeed,
    UnsupportedFormatError,
    InvalidSchemaSheetError,
)
from tablegate.feeds import FilePattern, ReadOptions
from tablegate.frames import materialize
from tablegate.jobs.adhoc import check_paths
from tablegate.operators.checks import header_differences, score_files
from tablegate.operators.samples import estimate_defect_rates
from tablegate.sources import multiline, text_files
from tablegate.sources.intake import Intake
from tablegate.sources.landing import ArchiveLanding, FolderLanding
from tablegate.sources.loose_files import (
    infer_file_types,
    measure_files,
    open_file,
    register_file_views,
    deduplicate_column_names,
)
from tablegate.sources.multiline import join_continued_lines
from tablegate.sources.restore import restore_files
from tablegate.sources.scans import (
    scan_by_header,
    scan_permissive,
    scan_text,
    scan_typed,
)
from tests.brute_force import read_fields, read_multi_line
from tests.builders import (
    SALE_HEADER,
    archive_landing,
    feed,
    folder_landing,
    sort_rows,
    collect_sorted_rows,
    write_lines,
)

VARCHAR_COLUMNS = {"A": "varchar", "B": "varchar"}


def test_feed_reads_only_files_matching_pattern(land):
    matching_names = [
        "sales.csv",
        "sales_1.csv",
        "sales (2) 100%+é[x]{y}.csv",
        "sales.csv.csv",
    ]
    ignored_names = [
        "sales_1.CSV",
        "sales_2.csv.tmp",
        "Sales_3.csv",
        "old_sales.csv",
        "sales_old/kept.csv",
        "sales_4xcsv",
    ]
    landing = land({name: ["A|B", "1|2"] for name in matching_names + ignored_names})
    result_df = scan_text(landing, feed(columns=VARCHAR_COLUMNS), ["file_path"])
    assert collect_sorted_rows(result_df) == sort_rows(
        *((f"/in/{name}", "1", "2") for name in matching_names)
    )


def test_manifest_pattern_metacharacters_match_literally(land):
    landing = land({"a[1]*.+_x.csv": ["A|B", "1|2"], "a1_.._x.csv": ["A|B", "3|4"]})
    assert collect_sorted_rows(
        scan_text(landing, feed("a[1]*.+", VARCHAR_COLUMNS))
    ) == [("1", "2")]


def test_feed_without_files_is_empty(land):
    landing = land({"other.csv": ["A|B", "1|2"]})
    assert collect_sorted_rows(scan_typed(landing, feed())) == []
    assert Intake.open(landing, [feed()]).readable().feeds == []


def test_permissive_scan_keeps_every_record(land):
    lines = [
        ' 1 |2.005|2020-1-2|"a|""b"',
        "",
        "   ",
        "2||| x\\",
        "3|1,5|2020-01-02|",
        "4",
        "5|1|2020-1-2|n|",
        SALE_HEADER,
    ]
    assert collect_sorted_rows(
        scan_permissive(land({"sales.csv": [SALE_HEADER, *lines]}), feed())
    ) == sort_rows(
        (1, Decimal("2.01"), date(2020, 1, 2), 'a|"b', None),
        (2, None, None, " x\\", None),
        (3, None, date(2020, 1, 2), None, "3|1,5|2020-01-02|"),
        (4, None, None, None, "4"),
        (5, Decimal("1.00"), date(2020, 1, 2), "n", "5|1|2020-1-2|n|"),
        (None, None, None, "Note", SALE_HEADER),
    )


def test_raw_line_text_is_preserved(land):
    lines = [
        "#not a comment",
        "stray\rreturn",
        " padded ",
        '"open',
        "a\x1fb\x1fc",
        "\x1fa",
        "\\",
        "a\x00b",
        "\x00a",
        "x" * 50_000,
        "null",
    ]
    records_df = Intake.open(
        land({"sales.csv": ["A|B", *lines]}), [feed()]
    ).record_texts()
    assert sorted(row.line_text for row in records_df.collect()) == sorted(lines)


def test_column_names_allow_special_characters_and_internal_names(land):
    special_names_feed = feed(
        columns={
            "Policy No.": "int",
            "Agent`s": "char",
            "fields": "int",
            "line_text": "char",
        }
    )
    result_df = scan_typed(
        land({"sales.csv": ["header", "1|x|2|y"]}), special_names_feed
    )
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        special_names_feed.sheet.names,
        [(1, "x", 2, "y")],
    )


def test_invalid_schema_sheet_is_rejected(land):
    with pytest.raises(InvalidSchemaSheetError):
        scan_typed(land({}), feed(columns={"A": "point"}))


def test_read_options_override_manifest(land):
    european_feed = feed(columns={"Day": "date", "Note": "char"}).with_options(
        delimiter=";", date_format="%d.%m.%Y"
    )
    assert collect_sorted_rows(
        scan_typed(land({"sales.csv": ["h", "7.3.2024;a|b"]}), european_feed)
    ) == [(date(2024, 3, 7), "a|b")]


def test_first_line_of_headerless_file_is_read_as_data(land):
    landing = land(
        {
            "sales_1.csv": ['\N{BYTE ORDER MARK}1|"a', 'b"', "2|c"],
            "sales_2.csv": [],
            "other.csv": ["3|d"],
        }
    )
    headerless_feed = feed(columns=VARCHAR_COLUMNS, header=False, multi_line=True)
    assert Intake.open(landing, [headerless_feed]).is_readable(headerless_feed)
    assert collect_sorted_rows(scan_text(landing, headerless_feed)) == [
        ("1", "a\nb"),
        ("2", "c"),
    ]


def test_scan_by_header_resolves_columns_per_file(land):
    landing = land(
        {
            "sales_1.csv": ["\N{BYTE ORDER MARK}A|B", "1|2", "3"],
            "sales_2.csv": ['"B"|X|A|A', "4|x|5|6"],
            "sales_3.csv": ["a|B ", "7|8"],
            "sales_4.csv": [],
        }
    )
    assert collect_sorted_rows(
        scan_by_header(landing, feed(columns=VARCHAR_COLUMNS), ["file_path"])
    ) == sort_rows(
        ("/in/sales_1.csv", "1", "2"),
        ("/in/sales_1.csv", "3", None),
        ("/in/sales_2.csv", "5", "4"),
        ("/in/sales_3.csv", None, None),
    )


def test_quoted_fields_span_lines_but_not_files(land):
    landing = land(
        {
            "sales_1.csv": ["A|B", '1|"a', 'b|""', 'c"', "", '2|"never', "closed"],
            "sales_2.csv": ["A|B", 'x"|3'],
        }
    )
    result_df = scan_text(landing, feed(columns=VARCHAR_COLUMNS, multi_line=True))
    assert collect_sorted_rows(result_df) == [
        ("1", 'a\nb|"\nc'),
        ("2", "never\nclosed"),
        ('x"', "3"),
    ]


def test_blank_lines_inside_quotes_are_preserved(land):
    landing = land({"sales.csv": ["A|B", '1|"a', "", "  ", 'b"', "  "]})
    assert collect_sorted_rows(
        scan_text(landing, feed(columns=VARCHAR_COLUMNS, multi_line=True))
    ) == [("1", "a\n\n  \nb")]


def test_multi_line_scan_when_chunks_exceed_broadcast_threshold(land, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    landing = land({"sales.csv": ["A|B", '1|"a', 'b"', "2|c"]})
    assert collect_sorted_rows(
        scan_text(landing, feed(columns=VARCHAR_COLUMNS, multi_line=True))
    ) == [("1", "a\nb"), ("2", "c")]


def test_tab_only_line_is_read_as_record(land):
    landing = land({"sales.csv": ["A\tB", "\t", "1\t2"]})
    assert collect_sorted_rows(
        scan_text(landing, feed(columns=VARCHAR_COLUMNS, delimiter="\t"))
    ) == [("1", "2"), (None, None)]


def test_blank_first_line_is_treated_as_header(land):
    landing = land({"sales.csv": ["", "A|B", "1|2"]})
    assert collect_sorted_rows(scan_text(landing, feed(columns=VARCHAR_COLUMNS))) == [
        ("1", "2"),
        ("A", "B"),
    ]
    assert Intake.open(landing, [feed(columns=VARCHAR_COLUMNS)]).readable().feeds == []


@settings(max_examples=6)
@given(
    files=st.lists(
        st.lists(st.text('a|"" ', max_size=5), min_size=5, max_size=25),
        min_size=8,
        max_size=12,
    ),
    lines_per_chunk=st.sampled_from([1, 3, 7]),
)
def test_chunked_multi_line_read_matches_sequential_read(spark, files, lines_per_chunk):
    archive = archive_landing(
        spark, {f"{n}.csv": ["header", *lines] for n, lines in enumerate(files)}
    )
    merged_rows = (
        join_continued_lines(archive.lines(), ReadOptions(), lines_per_chunk)
        .orderBy("line_no")
        .collect()
    )
    for file_id, lines in enumerate(files):
        record_texts = [
            row.line_text
            for row in merged_rows
            if row.file_id == file_id and row.line_text.strip(" ")
        ]
        assert [read_fields(text, "|")[0] for text in record_texts] == read_multi_line(
            lines, "|"
        )


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_only_header_is_skipped_when_file_spans_partitions(
    spark, configure, tmp_path, line_ending
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    lines = [line for n in range(120) for line in (f'{n}|"first', "A|B", 'last"')]
    landing = folder_landing(
        spark, tmp_path, {"sales.csv": ["A|B", *lines]}, line_ending
    )
    assert scan_text(landing, feed(columns=VARCHAR_COLUMNS)).count() == len(lines)
    result_df = scan_text(landing, feed(columns=VARCHAR_COLUMNS, multi_line=True))
    assert collect_sorted_rows(result_df) == sort_rows(
        *((str(n), "first\nA|B\nlast") for n in range(120))
    )


def test_all_headers_are_skipped_when_small_files_share_partition(
    spark, configure, tmp_path
):
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.files.minPartitionNum", "1")
    landing = folder_landing(
        spark, tmp_path, {f"sales_{n}.csv": ["A|B", f"{n}|x"] for n in range(20)}
    )
    assert collect_sorted_rows(
        scan_text(landing, feed(columns=VARCHAR_COLUMNS))
    ) == sort_rows(*((str(n), "x") for n in range(20)))


def test_large_and_small_files_are_read_consistently(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", 100)
    configure("spark.sql.files.maxPartitionBytes", "150")
    files = {
        "sales_1.csv": ["A|B", *["1|2"] * 200],
        "sales_2.csv": ["B|A", *["A|B"] * 100],
        "sales_3.csv": ["A|B", "3|4"],
    }
    intake = Intake.open(
        folder_landing(spark, tmp_path, files), [feed(columns=VARCHAR_COLUMNS)]
    )
    assert collect_sorted_rows(
        intake.record_texts().groupBy("file_path", "header_ok").count()
    ) == [
        ("/in/sales_1.csv", True, 200),
        ("/in/sales_2.csv", False, 100),
        ("/in/sales_3.csv", True, 1),
    ]


def test_reads_compressed_file_with_custom_encoding(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/sales.csv.gz").write_bytes(
        gzip.compress("Café|B\nné|1\n".encode("latin-1"))
    )
    gzip_feed = replace(feed(columns={"Café": "char", "B": "int"}), file_type="csv.gz")
    landing = FolderLanding(spark, str(tmp_path), encoding="ISO-8859-1")
    assert Intake.open(landing, [gzip_feed]).is_readable(gzip_feed)
    assert collect_sorted_rows(scan_typed(landing, gzip_feed)) == [("né", 1)]


def test_part_files_are_read_as_one_file_and_require_matching_headers(spark, tmp_path):
    part_files = {
        "sales.csv/part-0": ["A|B", "1|2"],
        "sales.csv/part-1": ["A|B", "3|4"],
        "sales.csv/_SUCCESS": [],
    }
    landing = folder_landing(spark, tmp_path, part_files)
    sales_feed = feed(columns=VARCHAR_COLUMNS)
    assert collect_sorted_rows(scan_text(landing, sales_feed, ["file_path"])) == [
        ("/in/sales.csv", "1", "2"),
        ("/in/sales.csv", "3", "4"),
    ]
    assert Intake.open(landing, [sales_feed]).is_readable(sales_feed)
    write_lines(tmp_path / "in/sales.csv/part-2", ["B|A", "5|6"])
    assert not Intake.open(landing, [sales_feed]).is_readable(sales_feed)


def test_files_arriving_after_listing_are_ignored(spark, tmp_path):
    intake = Intake.open(
        folder_landing(spark, tmp_path, {"sales_1.csv": ["A|B", "1|2"]}),
        [feed(columns=VARCHAR_COLUMNS)],
    )
    write_lines(tmp_path / "in/sales_2.csv", ["A|B", "3|4"])
    assert intake.records().count() == 1


def test_restored_files_match_archive(spark, tmp_path):
    lines = [line for n in range(10) for line in (f'{n}|"a', "", 'b"')]
    files = {
        "sales (1).csv": ["A|B", *lines],
        "sales_2.csv": ["A|B"],
        "sales_3.csv": [None, "x|y"],
        "other.csv": ["h", "1"],
    }
    archive = archive_landing(spark, files)
    sales_feed = feed(columns=VARCHAR_COLUMNS, multi_line=True)
    restored = restore_files(
        archive, [sales_feed.pattern], str(tmp_path / "restored"), lines_per_part=4
    )
    assert collect_sorted_rows(
        scan_text(restored, sales_feed, ["file_path"])
    ) == collect_sorted_rows(scan_text(archive, sales_feed, ["file_path"]))
    header_status_dfs = [
        Intake.open(landing, [sales_feed]).files.select("file_path", "header_ok")
        for landing in (restored, archive)
    ]
    assert collect_sorted_rows(header_status_dfs[0]) == collect_sorted_rows(
        header_status_dfs[1]
    )


def test_restore_handles_special_file_names_without_path_traversal(spark, tmp_path):
    names = ["sales_10:30.csv", "../../escaped.csv"]
    archive = archive_landing(spark, {name: ["A|B", "1|2"] for name in names})
    restored = restore_files(
        archive,
        [FilePattern(f"/in/{name}") for name in names],
        str(tmp_path / "deep/restored"),
    )
    assert collect_sorted_rows(
        scan_text(restored, feed(columns=VARCHAR_COLUMNS), ["file_path"])
    ) == [("/in/sales_10:30.csv", "1", "2")]
    assert collect_sorted_rows(open_file(restored, "/in/../../escaped.csv")) == [(1, 2)]
    assert [str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")] == [
        "deep/restored"
    ]


def test_line_numbers_and_samples_are_independent_of_partitioning(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", 100)
    line_numbers_by_part = {
        "sales.csv/part-0": range(2, 300),
        "sales.csv/part-1": range(300, 400),
    }
    landing = folder_landing(
        spark,
        tmp_path,
        {
            name: ["A|B", *(f"{n}|x" for n in line_numbers)]
            for name, line_numbers in line_numbers_by_part.items()
        },
    )
    estimates = []
    for split_size in ("150", "1000"):
        configure("spark.sql.files.maxPartitionBytes", split_size)
        intake = Intake.open(landing, [feed(columns=VARCHAR_COLUMNS)])
        numbered_df = (
            intake.with_line_numbers().records().selectExpr("line_no", "int(fields[0])")
        )
        assert sorted(numbered_df.collect()) == [(n, n) for n in range(2, 400)]
        estimates.append(collect_sorted_rows(estimate_defect_rates(intake, 0.5)))
    assert estimates[0] == estimates[1]


def test_header_check_reads_only_first_line_once_per_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The gzip file is truncated, so reading it to the end would raise an error.
    gzip_bytes = gzip.compress("\n".join(["B|A", *map(str, range(500_000))]).encode())
    (tmp_path / "in/sales.gz").write_bytes(gzip_bytes[:-1000])
    intake = Intake.open(
        FolderLanding(spark, str(tmp_path)),
        [replace(feed(columns=VARCHAR_COLUMNS), file_type="gz")],
    )
    (tmp_path / "in/sales.gz").write_bytes(b"unreadable from now on")
    assert collect_sorted_rows(
        header_differences(intake).select("column_no", "found_name")
    ) == [(0, "B"), (1, "A")]


@pytest.mark.parametrize(
    ("few_rows", "pushed"),
    [(1000, "In(file_id, [1,2,3])"), (2, "LessThanOrEqual(file_id,3)")],
)
def test_scan_pushes_down_file_id_filter_regardless_of_file_count(
    spark, monkeypatch, configure, capsys, few_rows, pushed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FEW_ROWS", few_rows)
    configure("spark.sql.maxMetadataStringLength", "2000")
    archive = archive_landing(
        spark,
        {f"{name}.csv": ["A|B", "1|2"] for name in ("a1", "b1", "b2", "b3", "a2")},
    )
    feeds = [feed("a", VARCHAR_COLUMNS), feed("b", VARCHAR_COLUMNS)]
    intake = Intake.open(
        ArchiveLanding(archive.files(), materialize(archive.lines(), "lines")), feeds
    )
    records_df = intake.only(feeds[1:]).record_texts()
    records_df.explain()
    assert pushed in capsys.readouterr().out and records_df.count() == 3


def test_oversized_record_error_includes_line_number_and_path(land, monkeypatch):
    monkeypatch.setattr(multiline, "MAX_RECORD_BYTES", 20)
    landing = land({"sales.csv": ["A|B", '1|"a', 'b"', '2|"open', *["3|and on"] * 3]})
    with pytest.raises(UnreadableFeed, match="line 4 of /in/sales.csv"):
        scan_text(landing, feed(columns=VARCHAR_COLUMNS, multi_line=True))


def test_read_options_are_applied_per_feed(land):
    columns = {"N": "int", "At": "datetime", "Note": "char"}
    options = {
        "sep": ";",
        "escape": "\\",
        "nullValue": "-1",
        "comment": "#",
        "timestampFormat": "dd/MM/yyyy HH:mm",
    }
    lines = [
        r'1;14/03/2021 02:30;"a\";#\\"',
        '# "odd',
        r'-1;14/03/2021 02:30;"-1"',
        r"2;2021-03-14 02:30:00;b\\",
    ]
    landing = land(
        {
            "sales_1.csv": ["\N{BYTE ORDER MARK}# sent", "#", "N;At;Note", *lines],
            "sales_2.csv": ["N;At;Note", "# none"],
            "plain.csv": ["N|At|Note", r'-1|2021-03-14 02:30:00|"c\"', "#"],
        }
    )
    custom_feed = feed(columns=columns).with_options(**options)
    default_feed = feed("plain", columns)
    timestamp = datetime(2021, 3, 14, 2, 30)
    assert collect_sorted_rows(scan_typed(landing, custom_feed)) == [
        (1, timestamp, 'a";#\\'),
        (2, None, "b\\\\"),
        (None, timestamp, None),
    ]
    assert collect_sorted_rows(
        score_files(Intake.open(landing, [custom_feed, default_feed])).drop(
            "job_name", "passes"
        )
    ) == [
        ("/in/plain.csv", True, 2, 1, 0, 1),
        ("/in/sales_1.csv", True, 3, 1, 1, 1),
        ("/in/sales_2.csv", True, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "option", [{"nullvalues": "x"}, {"header": "yes"}, {"escape": "ab"}]
)
def test_invalid_option_error_includes_option_name(option):
    with pytest.raises(InvalidOption, match=next(iter(option))):
        feed().with_options(**option)


def test_globs_match_within_path_segments_and_types_are_inferred_from_all_matches(land):
    files = {
        "a/part0.csv": [],
        "a/part1.csv": ["n", "1"],
        "b/part2.csv": ["other", "2.5"],
        "b/part33.csv": ["n", "x"],
    }
    landing = land({**files, "a/deeper/part4.csv": ["n", "x"]})
    result_df = open_file(landing, "/in/*/part?.csv")
    assert (result_df.dtypes, collect_sorted_rows(result_df)) == (
        [("n", "double")],
        [(1.0,), (2.5,)],
    )
    checks = {
        "sum": "SELECT sum(n) FROM __TABLE__",
        "broken": "SELECT m FROM __TABLE__",
    }
    check_results_df = check_paths(
        landing, ["/in/*/part?.csv", "/in/[ab]/*.csv"], checks
    )
    assert collect_sorted_rows(
        check_results_df.selectExpr("files", "check_name", "value", "error IS NOT NULL")
    ) == [
        (0, "broken", None, True),
        (0, "sum", None, True),
        (3, "broken", None, True),
        (3, "sum", "3.5", False),
    ]


def test_open_file_materializes_parsed_rows(spark, tmp_path):
    result_df = open_file(
        folder_landing(spark, tmp_path, {"m.csv": ["n", "1"]}), "/in/m.csv"
    )
    write_lines(tmp_path / "in/m.csv", ["changed"])
    assert collect_sorted_rows(result_df) == [(1,)]


def test_schema_inference_uses_header_names_and_all_values(land):
    landing = land(
        {
            "m.csv": [
                "n|when|n||empty",
                "1|2020-1-2|true|x",
                "2.5|2020-01-03|FALSE|7||surplus",
            ],
            "e.csv": [],
        }
    )
    result_df = open_file(landing, "/in/m.csv")
    assert result_df.dtypes == [
        ("n", "double"),
        ("when", "date"),
        ("n_2", "boolean"),
        ("_c3", "string"),
        ("empty", "string"),
    ]
    assert collect_sorted_rows(result_df) == [
        (1.0, date(2020, 1, 2), True, "x", None),
        (2.5, date(2020, 1, 3), False, "7", None),
    ]
    assert collect_sorted_rows(
        infer_file_types(landing, FilePattern("/in/", "")).drop("file_path")
    ) == [
        (0, "n", "double", 2),
        (1, "when", "date", 2),
        (2, "n", "boolean", 2),
        (3, None, "string", 2),
        (4, "empty", "string", 0),
    ]


def test_file_extension_determines_format(spark, land, tmp_path):
    landing = land(
        {"a.csv": ["x|y", "1|2", "", "1|2"], "b.CSV": ["x"], "empty.csv": []}
    )
    spark.range(5).write.parquet(parquet_path := str(tmp_path / "t.parquet"))
    paths = {
        "a": "/in/a.csv",
        "b": "/in/b.CSV",
        "c": "/in/c.csv",
        "e": "/in/empty.csv",
        "t": parquet_path,
        "u": "/u.parquet",
    }
    assert collect_sorted_rows(measure_files(landing, paths)) == [
        ("a", "csv", 2, 2),
        ("b", "unsupported", None, None),
        ("c", "csv", None, None),
        ("e", "csv", 0, 0),
        ("t", "parquet", 1, 5),
        ("u", "parquet", None, None),
    ]
    with pytest.raises(UnsupportedFormatError):
        open_file(landing, "/in/b.CSV")


def test_files_can_be_joined_as_views(spark, land):
    landing = land({"a.csv": ["Id", "1", "2"], "b.csv": ["Id", "2", "2", "3"]})
    register_file_views(landing, [("/in/a.csv", "view_a"), ("/in/b.csv", "view_b")])
    joined_df = spark.sql(
        "SELECT a.Id, b.Id FROM view_a a LEFT JOIN view_b b ON a.Id = b.Id"
    )
    assert collect_sorted_rows(joined_df) == [(1, None), (2, 2), (2, 2)]


def test_column_names_are_deduplicated():
    assert deduplicate_column_names(["a", "A", None, "a_1", ""]) == [
        "a",
        "A_1",
        "_c2",
        "a_1_3",
        "_c4",
    ]
