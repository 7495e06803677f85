"""Tests for the Excel and JSON readers. The truncated and malformed inputs are synthetic."""

import json
from datetime import date, datetime

import pytest

from tablegate.frames import create_local_dataframe
from tablegate.sources.excel import CellRange, WorkbookScan
from tablegate.sources.json_records import (
    explode_json_records,
    read_json_files,
    find_unreadable_json,
)
from tests.builders import (
    ExcelSerialDate,
    collect_sorted_rows,
    build_workbook,
    build_workbook_from_xml,
)


def create_workbook_scan(spark, *workbooks: bytes, **scan_options) -> WorkbookScan:
    return WorkbookScan(
        create_local_dataframe(spark, enumerate(workbooks), "id int, xlsx binary"),
        "id",
        "xlsx",
        **scan_options,
    )


@pytest.mark.parametrize("shared_strings", [False, True])
def test_sheets_are_unioned_by_header_name(spark, shared_strings):
    sheets = {
        "A & B": {
            1: ["When", "Code"],
            2: [45383.5, " é "],
            3: [None, ""],
            5: ["2024-04-01", 7],
        },
        "Turned": {
            1: ["Code", "Other", "Code"],
            2: ["left", "x", "right"],
            3: [None, "only other"],
        },
        "Headless": {2: ["When"], 3: [1]},
        "Empty": {},
    }
    result_df = create_workbook_scan(
        spark, build_workbook(sheets, shared_strings=shared_strings)
    ).select("When timestamp_ntz, Code string")
    assert collect_sorted_rows(result_df) == [
        (0, "A & B", 2, datetime(2024, 4, 1, 12), " é "),
        (0, "A & B", 5, None, "7"),
        (0, "Turned", 2, None, "left"),
    ]


def test_cell_range_limits_rows_and_columns(spark):
    rows = {
        1: ["title"],
        2: ["X", "X", "Y", "Z"],
        **{n: [0, n, "y", "z"] for n in range(3, 7)},
    }
    scan = create_workbook_scan(
        spark,
        build_workbook({"S": rows, "s ": rows}),
        sheet_name="S",
        cell_range="B2:C4",
    )
    assert collect_sorted_rows(scan.select("X int, Y string, Z string")) == [
        (0, "S", 3, 3, "y", None),
        (0, "S", 4, 4, "y", None),
    ]


def test_parses_cell_range_addresses():
    assert CellRange.of("$a$1:AB1500") == CellRange(0, 1, 27, 1500)
    with pytest.raises(ValueError, match="not a cell range"):
        CellRange.of("1:5")


def test_unreadable_workbooks_are_reported_and_yield_no_rows(spark):
    valid_workbook = build_workbook({"S": {1: ["X"], 2: [1]}})
    first_sheet = '<row><c t="str"><v>X</v></c></row><row><c><v>2</v></c></row>'
    partially_corrupt_workbook = build_workbook_from_xml(
        {"S": first_sheet, "T": "<row>"}
    )
    scan = create_workbook_scan(
        spark, valid_workbook[:-30], valid_workbook, b"", partially_corrupt_workbook
    )
    assert collect_sorted_rows(scan.select("X int")) == [(1, "S", 2, 1)]
    assert [row[0] for row in collect_sorted_rows(scan.unreadable())] == [0, 2, 3]


def test_rich_text_formulas_and_cells_without_addresses(spark):
    shared_strings_xml = "<si><t>X</t></si><si><r><t>bo</t></r><r><t>ld_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = '<row><c t="s"><v>0</v></c></row><row><c t="s"><v>1</v></c></row><row><c><f>1+1</f><v>2</v></c></row>'
    result_df = create_workbook_scan(
        spark, build_workbook_from_xml({"S": rows_xml}, shared_strings_xml)
    ).select("X string")
    assert collect_sorted_rows(result_df) == [(0, "S", 2, "bold\r"), (0, "S", 3, "2")]


def test_supports_1904_date_system(spark):
    rows_xml = '<row><c t="str"><v>Day</v></c></row><row><c s="1"><v>1.5</v></c></row>'
    scan = create_workbook_scan(
        spark,
        build_workbook_from_xml(
            {"S": rows_xml}, properties='<workbookPr date1904="1"/>'
        ),
    )
    assert collect_sorted_rows(scan.select("Day timestamp_ntz")) == [
        (0, "S", 2, datetime(1904, 1, 2, 12))
    ]


def test_infers_schema_across_all_workbooks(spark):
    header = ["Day", "Units", "Price", "Code", "Open", "Mixed", "row_no"]
    first_workbook = build_workbook(
        {
            "S": {
                1: header,
                2: [
                    ExcelSerialDate(45383),
                    1,
                    2,
                    "007",
                    True,
                    ExcelSerialDate(45383.25),
                ],
            }
        }
    )
    second_workbook = build_workbook(
        {"S": {1: [*header, "Extra"], 2: [None, 2, 2.5, "8", False, "soon", None, 1]}}
    )
    result_df = (
        create_workbook_scan(spark, first_workbook, second_workbook, b"junk")
        .infer()
        .drop("id", "sheet_name", "row_no")
    )
    assert result_df.schema.simpleString() == (
        "struct<Day:timestamp_ntz,Units:int,Price:double,Code:string,Open:boolean,Mixed:string,"
        "row_no_9:string,Extra:int>"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 2, 2.5, "8", False, "soon", None, 1),
        (datetime(2024, 4, 1), 1, 2.0, "007", True, "2024-04-01 06:00:00", None, None),
    ]


@pytest.mark.parametrize("numbers", [1, 200])
def test_single_text_cell_widens_numeric_column_to_string(spark, numbers):
    sheet = {
        1: ["Amount"],
        2: ["1443,79"],
        **{row_no: [7.5] for row_no in range(3, 3 + numbers)},
    }
    result_df = (
        create_workbook_scan(spark, build_workbook({"S": sheet}))
        .infer()
        .select("Amount")
    )
    assert collect_sorted_rows(result_df) == [("1443,79",), *[("7.5",)] * numbers]


def test_preserves_columns_with_duplicate_or_blank_headers(spark):
    first_workbook = build_workbook(
        {"S": {1: ["AMT", "AMT", None, "CODE"], 2: [1, 222, 333, "k", None, 4]}}
    )
    second_workbook = build_workbook(
        {"S": {1: ["CODE", "AMT", "AMT"], 2: ["m", 5, 6]}, "Headless": {2: [7]}}
    )
    result_df = create_workbook_scan(spark, first_workbook, second_workbook).infer()
    assert collect_sorted_rows(
        result_df.select("AMT", "AMT_6", "CODE", "_c0", "_c2", "_c5")
    ) == [
        (1, 222, "k", None, 333, 4),
        (5, 6, "m", None, None, None),
        (None, None, None, 7, None, None),
    ]
    assert len(result_df.columns) == 3 + 6


def test_supports_sheet_qualified_ranges(spark):
    sheets = {
        "It's a!": {
            2: [0, "X", None, ExcelSerialDate(1.5)],
            3: [0, True, " t ", ExcelSerialDate(2), 0],
            4: [0, 1],
        },
        "B": {2: [1]},
    }
    formula_error_workbook = build_workbook_from_xml(
        {"B": '<row r="2"><c t="e"><f>1/0</f><v>#DIV/0!</v></c><c><f>1</f></c></row>'}
    )
    cells_df = create_workbook_scan(
        spark,
        build_workbook(sheets),
        formula_error_workbook,
        cell_range=["'It''s a!'!B2:D3", "B!A1", "Absent!A1"],
    ).cells()
    assert collect_sorted_rows(cells_df) == [
        (0, "It's a!", 3, 2, "X", "boolean", "true"),
        (0, "It's a!", 3, 3, None, "text", " t "),
        (0, "It's a!", 3, 4, "1899-12-31 12:00:00", "date", "1900-01-01 00:00:00"),
        (0, "B", 2, 1, None, "number", "1"),
        (1, "B", 2, 1, None, "error", "#DIV/0!"),
    ]


def test_corruption_outside_range_still_makes_workbook_unreadable(spark):
    valid_row = '<row r="2"><c><v>2</v></c></row>'
    invalid_string_ref_row = '<row r="9"><c t="s"><v>-1</v></c></row>'
    workbook_sheets = [
        {"S": valid_row, "T": "<row>"},
        {"S": valid_row + invalid_string_ref_row},
    ]
    scan = create_workbook_scan(
        spark,
        *(
            build_workbook_from_xml(sheets, "<si><t>x</t></si>")
            for sheets in workbook_sheets
        ),
        cell_range="S!A1:A2",
    )
    assert (scan.cells().count(), scan.unreadable().count()) == (0, 2)


def test_workbooks_are_read_from_files(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(build_workbook({"S": {1: ["Day"], 2: [45383.9]}}))
    result_df = WorkbookScan.of_files(spark, f"{tmp_path}/*.xlsx").select("Day date")
    assert collect_sorted_rows(result_df) == [
        (f"file:{tmp_path}/a.xlsx", "S", 2, date(2024, 4, 1))
    ]


def parse_json_rows(spark, *texts):
    docs_df = create_local_dataframe(spark, enumerate(texts), "id int, text string")
    return collect_sorted_rows(
        explode_json_records(docs_df, "text", "name string, age double")
    )


def test_only_well_formed_json_arrays_yield_records(spark):
    record = '{"name": "a"}'
    texts = [
        None,
        "",
        "[]",
        record,
        f"[{record}",
        f"[{record},]",
        f"[{record}] x",
        f"[{record}]]",
        f"[{record}],[{record}]",
        f'[{record}],["end"]]',
    ]
    texts += [
        "[{'name': 'a'}]",
        '[{"age": NaN}]',
        '[{"age": 01}]',
        '[{"name": "a\nb"}]',
        json.dumps(f"[{record}]"),
    ]
    assert parse_json_rows(spark, *texts) == []
    errors_by_id = dict(
        find_unreadable_json(
            create_local_dataframe(spark, enumerate(texts), "id int, text string"),
            "text",
        ).collect()
    )
    expected = [
        "empty",
        "empty",
        None,
        "not an array",
        *["malformed array"] * 10,
        "not an array",
    ]
    assert [errors_by_id.get(n) for n in range(len(texts))] == expected


def test_invalid_json_value_does_not_affect_other_values(spark):
    text = r"""
        [{"age": 1e2, "name": " \"é\" "}, 7, "{\"name\": \"text\"}", null, [{"name": "nested"}],
         {"name": 5, "age": " 2.5 "}, {"name": {"name": "x"}, "age": true, "Name": "y"}, {"name": "", "age": "NaN"}, {}]
    """
    assert parse_json_rows(spark, text) == [
        (0, 0, ' "é" ', 100.0),
        (0, 5, None, 2.5),
        (0, 6, None, None),
        (0, 7, "", None),
        (0, 8, None, None),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    assert parse_json_rows(
        spark, '[{"name": "a", "name": "b"}, {"age": 1, "x": {"k": 1, "k": 2}}]'
    ) == [
        (0, 0, "b", None),
        (0, 1, None, 1.0),
    ]


def test_json_is_read_from_files(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n{"age": 3},\n{"age": 3}\n]')
    result_df = explode_json_records(
        read_json_files(spark, f"{tmp_path}/*.json"), "json_text", "age int"
    )
    assert collect_sorted_rows(result_df.drop("file_path")) == [(0, 3), (1, 3)]
