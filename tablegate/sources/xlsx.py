"""Parse cell values from .xlsx files. This is the only step of a workbook scan that runs in Python."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Iterator, Sequence
from decimal import Decimal
from io import BytesIO
from itertools import islice
from typing import IO, NamedTuple
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa

TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"
ERROR = "error"

ROW_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "first_column": pa.int32(),
        "header": pa.list_(pa.string()),
        "header_kinds": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
        "error": pa.string(),
    }
)

# Maximum number of columns in a worksheet.
MAX_SHEET_COLUMNS = 16_384

_ROWS_PER_BATCH = 20_000
# Some workbooks use 1904-01-01 as the date epoch instead of 1899-12-30.
_EPOCH_1904_OFFSET_DAYS = 1462
# IDs of the built-in number formats for dates.
_DATE_FORMAT_IDS = set(range(14, 23))
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^]]*]|\\.')
_ESCAPED_CHARACTER_PATTERN = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

log = logging.getLogger(__name__)


class CellBlock(NamedTuple):
    """A cell range in one sheet or all sheets, starting with a header row. Columns are 0-based and rows 1-based."""

    first_column: int = 0
    first_row: int = 1
    last_column: int = MAX_SHEET_COLUMNS - 1
    last_row: int | None = None
    sheet_name: str | None = None


class _WorkbookContext(NamedTuple):
    """Workbook-level metadata needed to resolve cell values."""

    strings: dict[int, str]
    date_styles: set[str]
    counts_from_1904: bool


def column_index(letters: str) -> int:
    """Convert column letters such as ``AB`` to a 0-based index."""
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def unpack_batches(
    batches: Iterator[pa.RecordBatch], blocks: Sequence[CellBlock]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of (key, file content) into batches with the key and the ``ROW_SCHEMA`` columns.

    A workbook with any corrupt part, even a sheet outside the requested blocks, yields a single
    error row. Rows are therefore buffered as Arrow batches until the whole workbook has been read.
    """
    for batch in batches:
        key_indices, buffered_batches = [], []
        for position, content in enumerate(batch.column(1)):
            try:
                workbook_batches = _to_record_batches(
                    _iter_workbook_rows(content.as_py(), blocks)
                )
            except MemoryError:
                raise
            except Exception as error:
                log.warning(
                    "Workbook %s can't be opened: %r", batch.column(0)[position], error
                )
                workbook_batches = [
                    pa.RecordBatch.from_pylist(
                        [{"error": f"{type(error).__name__}: {error}"}], ROW_SCHEMA
                    )
                ]
            key_indices += [position] * sum(map(len, workbook_batches))
            buffered_batches += workbook_batches
            if key_indices and (
                len(key_indices) >= _ROWS_PER_BATCH or position == batch.num_rows - 1
            ):
                rows = pa.Table.from_batches(buffered_batches).add_column(
                    0, batch.schema.names[0], batch.column(0).take(key_indices)
                )
                yield from rows.combine_chunks().to_batches(2 * _ROWS_PER_BATCH)
                key_indices, buffered_batches = [], []


def _to_record_batches(rows: Iterator[tuple]) -> list[pa.RecordBatch]:
    chunks = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
    return [pa.record_batch(list(zip(*chunk)), schema=ROW_SCHEMA) for chunk in chunks]


def _iter_workbook_rows(content: bytes, blocks: Sequence[CellBlock]) -> Iterator[tuple]:
    with ZipFile(BytesIO(content)) as package:
        relationships = ElementTree.fromstring(
            package.read("xl/_rels/workbook.xml.rels")
        )
        parts = {}
        for relationship in relationships:
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.get("Target"))
            ).lstrip("/")
            parts[relationship.get("Id")] = parts[
                posixpath.basename(relationship.get("Type"))
            ] = part

        def read_optional_part(part_type: str) -> ElementTree.Element:
            return (
                ElementTree.fromstring(package.read(parts[part_type]))
                if part_type in parts
                else ElementTree.Element("none")
            )

        workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
        context = _WorkbookContext(
            dict(
                enumerate(
                    map(
                        _parse_rich_text,
                        read_optional_part("sharedStrings").iterfind("{*}si"),
                    )
                )
            ),
            _find_date_style_ids(read_optional_part("styles")),
            any(
                settings.get("date1904") in ("1", "true")
                for settings in workbook.iterfind("{*}workbookPr")
            ),
        )
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            name = sheet.get("name")
            relationship_id = next(
                value for key, value in sheet.items() if key.endswith("}id")
            )
            sheet_blocks = [
                block for block in blocks if block.sheet_name in (None, name)
            ]
            with package.open(parts[relationship_id]) as stream:
                for row in _iter_block_rows(
                    sheet_blocks, _iter_sheet_rows(stream, context)
                ):
                    yield name, *row, None


def _iter_block_rows(
    blocks: Sequence[CellBlock], rows: Iterator[tuple[int, dict]]
) -> Iterator[tuple]:
    """Yield each block's rows with its header. Header cell types are included only if they affect formatting."""
    headers = dict.fromkeys(blocks, ((), None))
    for row_no, cells in rows:
        for block in headers:
            positions = range(
                block.first_column, min(max(cells), block.last_column) + 1
            )
            if positions and block.first_row <= row_no <= (block.last_row or row_no):
                texts, kinds = zip(
                    *(cells.get(position, (None, None)) for position in positions)
                )
                if row_no == block.first_row:
                    headers[block] = texts, (
                        kinds if {DATE, BOOLEAN} & set(kinds) else None
                    )
                elif any(texts):
                    yield row_no, block.first_column, *headers[block], texts, kinds


def _iter_sheet_rows(
    stream: IO[bytes], context: _WorkbookContext
) -> Iterator[tuple[int, dict]]:
    """Yield each non-empty row's number and a mapping from column index to (text, cell type)."""
    row_no = 0
    for _, row in ElementTree.iterparse(stream):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        cells, position = {}, -1
        for cell in row:
            address = cell.get("r")
            position = (
                column_index(address.rstrip("0123456789")) if address else position + 1
            )
            text, kind = _parse_cell_value(cell, context)
            if text:
                cells[position] = text, kind
        row.clear()
        if cells:
            yield row_no, cells


def _parse_cell_value(
    cell: ElementTree.Element, context: _WorkbookContext
) -> tuple[str | None, str]:
    namespace = cell.tag.removesuffix("c")
    raw_value = cell.findtext(f"{namespace}v")
    match cell.get("t", "n"):
        case "n" if raw_value and cell.get("s", "0") in context.date_styles:
            return (
                str(Decimal(raw_value) + _EPOCH_1904_OFFSET_DAYS)
                if context.counts_from_1904
                else raw_value
            ), DATE
        case "n":
            return raw_value, NUMBER
        case "s":
            return raw_value and context.strings[int(raw_value)], TEXT
        case "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(f"{namespace}is"))), TEXT
        case "b":
            return (
                raw_value and ("TRUE" if raw_value in ("1", "true") else "FALSE"),
                BOOLEAN,
            )
        case "e":
            return raw_value, ERROR
    return raw_value, TEXT


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_style_ids(styles: ElementTree.Element) -> set[str]:
    """Return the IDs of the cell styles that format a number as a date."""
    date_formats = _DATE_FORMAT_IDS | {
        int(custom_format.get("numFmtId"))
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]",
            _FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", "")),
            re.IGNORECASE,
        )
    }
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if int(style.get("numFmtId", 0)) in date_formats
    }
