"""Builders for small test inputs. All names, values and corruptions are synthetic."""

from datetime import datetime, timedelta
from io import BytesIO
from os import utime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

from pyspark.sql.functions import col

from tablegate.feeds import Feed, ReadOptions
from tablegate.frames import create_local_dataframe
from tablegate.sheets import Sheet
from tablegate.sources.control import FileControl
from tablegate.sources.landing import (
    ARCHIVED_FILE_SCHEMA,
    ARCHIVED_LINE_SCHEMA,
    ArchiveLanding,
    FolderLanding,
)

SALE_COLUMN_TYPES = {
    "Id": "int",
    "Amount": "decimal(8,2)",
    "Day": "date",
    "Note": "varchar(5)",
}
SALE_HEADER = "Id|Amount|Day|Note"
FIRST_ARRIVAL = datetime(2025, 1, 1)
# Raw field values at and just beyond the boundaries of each data type.
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        "  ",
        "-",
        "+",
        ".",
        "e5",
        "1e",
        "1\t",
        "1\n",
        " 1",
        "١٢",
        "１２",
        "1_000",
        "0x1F",
        "1d",
        "1f",
    ),
    *(
        "7",
        " +007 ",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "12,34",
        "1 200",
        "1.5",
        ".5",
        "5.",
        "1.2E3",
        "4e-05",
        "0.005",
        "-0.005",
        "99.994",
        "99.995",
        "1.2.3",
        "5-",
    ),
    *(
        "0e50",
        "1e37",
        "1e38",
        "1e-38",
        "5e-39",
        "1e-9999999",
        "1e999",
        "NaN",
        "Infinity",
        "0" * 60 + "1",
        "9" * 39,
    ),
    *(
        "2020-1-2",
        "2020-02-29",
        "2021-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2020",
        "2020-01",
        "20200102",
    ),
    *(
        "2020-01-02T00",
        "02020-01-02",
        "2020-01-02 03:04:05",
        "2020-1-2 03:04:05",
        "2020-01-02 3:04:05",
    ),
    *(
        "2020-01-02 03:04",
        "2020-01-02 24:00:00",
        "2020-01-02 23:59:60",
        "2020-01-02 03:04:05.1",
        "2021-03-14 02:30:00",
    ),
    *("TRUE", " false ", "t", "yes", "00", "falſe"),
]


def feed(
    name: str = "sales",
    columns: dict[str, str] = SALE_COLUMN_TYPES,
    batch: str = "DAILY",
    **options,
) -> Feed:
    return Feed(
        name.upper(),
        batch,
        "/in",
        name,
        "csv",
        Sheet.declare(name, columns.items()),
        True,
        ReadOptions(**options),
    )


def archive_landing(spark, files: dict[str, list[str]]) -> ArchiveLanding:
    """Build an archive of files in /in from a mapping of name to lines. Files arrive in order, a minute apart."""
    file_rows = [
        (
            file_id,
            f"/in/{name}",
            lines[0] if lines else None,
            "LF",
            FIRST_ARRIVAL + timedelta(minutes=file_id),
        )
        for file_id, (name, lines) in enumerate(files.items())
    ]
    line_rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files.values())
        for line_no, text in enumerate(lines[1:], start=2)
    ]
    return ArchiveLanding(
        create_local_dataframe(spark, file_rows, ARCHIVED_FILE_SCHEMA),
        create_local_dataframe(spark, line_rows[::-1], ARCHIVED_LINE_SCHEMA),
    )


def folder_landing(
    spark, root: Path, files: dict[str, list[str]], line_ending: str = "\n"
) -> FolderLanding:
    for minutes, (name, lines) in enumerate(files.items()):
        path = write_lines(root / "in" / name, lines, line_ending)
        utime(path, (0, (FIRST_ARRIVAL + timedelta(minutes=minutes)).timestamp()))
    return FolderLanding(spark, str(root))


def write_lines(path: Path, lines: list[str], line_ending: str = "\n") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return path


def build_file_control(
    spark,
    root: Path,
    feeds: list[str],
    rules: list[str] = (),
    sheets: dict | None = None,
) -> FileControl:
    """Write control files from the given rows. Each feed uses the sales schema unless ``sheets`` is given."""
    write_lines(
        root / "manifest.csv",
        ["BatchName|JobName|SourceDirectory|FileName|FileType|Flag|Delimiter", *feeds],
    )
    write_lines(
        root / "rules.csv", ["BatchName|DqcId|Scripts|Run|RefTable|SP", *rules], "\r\n"
    )
    for name, columns in (
        sheets or {row.split("|")[3]: SALE_COLUMN_TYPES for row in feeds}
    ).items():
        write_lines(
            root / "sheets" / f"{name}.csv",
            ["ColumnName|DataType", *map("|".join, columns.items())],
            "\r\n",
        )
    return FileControl(
        spark, str(root / "manifest.csv"), str(root / "sheets"), str(root / "rules.csv")
    )


def evaluate_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to values in a Spark task, bypassing the optimizer's folding of local relations."""
    df = create_local_dataframe(
        spark, enumerate(values), f"n int, value {data_type}"
    ).coalesce(1)
    return [
        result for _, result in sorted(df.select("n", function(col("value"))).collect())
    ]


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(*rows: tuple) -> list[tuple]:
    return sorted(rows, key=repr)


class ExcelSerialDate(float):
    """A numeric cell value that is formatted as a date."""


def build_workbook(
    sheets: dict[str, dict[int, list]], *, shared_strings: bool = False
) -> bytes:
    """Build an .xlsx file from each sheet's rows, keyed by row number. Cells set to None are omitted."""
    string_items = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}" s="{int(isinstance(value, ExcelSerialDate))}"><v>{value}</v></c>'
        if shared_strings:
            string_items.append(f"<si><t>{escape(value)}</t></si>")
            return f'<c r="{address}" t="s"><v>{len(string_items) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def render_row(number: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + n)}{number}", value)
            for n, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    sheet_data = {
        name: "".join(render_row(*numbered_row) for numbered_row in rows.items())
        for name, rows in sheets.items()
    }
    return build_workbook_from_xml(sheet_data, "".join(string_items))


def build_workbook_from_xml(
    sheet_data: dict[str, str], shared_strings_xml: str = "", properties: str = ""
) -> bytes:
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="[Red]0.0"/>'
        '</numFmts><cellXfs><xf numFmtId="165"/><xf numFmtId="164"/></cellXfs>'
    )
    parts = [
        *(
            (
                "worksheet",
                f"<worksheet {main_xmlns}><sheetData>{xml}</sheetData></worksheet>",
            )
            for xml in sheet_data.values()
        ),
        ("sharedStrings", f"<sst {main_xmlns}>{shared_strings_xml}</sst>"),
        ("styles", f"<styleSheet {main_xmlns}>{styles}</styleSheet>"),
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{n}"/>'
        for n, name in enumerate(sheet_data)
    )
    relationships_xml = "".join(
        f'<Relationship Id="id{n}" Type="{rel_namespace}/{rel_type}" Target="part{n}.xml"/>'
        for n, (rel_type, _) in enumerate(parts)
    )
    buffer = BytesIO()
    with ZipFile(buffer, "w") as package:
        package.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rel_namespace}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        )
        package.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for n, (_, xml) in enumerate(parts):
            package.writestr(f"xl/part{n}.xml", xml)
    return buffer.getvalue()
