"""Distributed Excel reader. Python tasks parse the cells; Spark resolves columns, casts values and unions sheets."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    concat,
    expr,
    get,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, DateType, StructType, TimestampNTZType
from pyspark.sql.pandas.types import from_arrow_schema

from tablegate.errors import TablegateError
from tablegate.frames import (
    materialize,
    repartition_if_small,
    with_column_evaluated_once,
)
from tablegate.functions.dates import serial_to_date, serial_to_timestamp
from tablegate.functions.inference import (
    INFERRED_TYPES,
    infer_common_type,
    compatible_types,
)
from tablegate.functions.values import parse_value
from tablegate.sources import xlsx
from tablegate.sources.loose_files import deduplicate_column_names
from tablegate.sources.xlsx import MAX_SHEET_COLUMNS

# Serialize the xlsx parser with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_RANGE_PATTERN = re.compile(r"([A-Z]+)([0-9]+)(?::([A-Z]+)([0-9]+))?")


class CellRange(xlsx.CellBlock):
    """A cell range specified in A1 notation."""

    @classmethod
    def of(cls, address: str, sheet_name: str | None = None) -> CellRange:
        """Parse a range such as ``A1:M1500``, or the top-left cell of an open-ended range, such as ``B3``.

        The address may include a sheet name, as in ``CORE!A1`` or ``'Dealer''s book'!C4:AC1500``.
        """
        sheet, _, range_ref = address.rpartition("!")
        match = _RANGE_PATTERN.fullmatch(range_ref.upper().replace("$", ""))
        if match is None:
            raise ValueError(f"{address!r} is not a cell range")
        if len(sheet) > 2 and sheet[0] == sheet[-1] == "'":
            sheet = sheet[1:-1].replace("''", "'")
        left, top, right, bottom = match.groups()
        end = (xlsx.column_index(right), int(bottom)) if right else ()
        return cls(
            xlsx.column_index(left), int(top), *end, sheet_name=sheet or sheet_name
        )


class WorkbookScan:
    """A scan of the rows below the header in one or all sheets of every workbook in a DataFrame.

    ``key`` is the column that identifies a workbook, and ``content_col`` is its binary content column.
    ``cell_range`` is one or more addresses accepted by ``CellRange.of``. ``rows`` contains the key,
    ``sheet_name``, ``row_no``, the range's ``header``, and the row's cell values (``texts``) and cell
    types (``kinds``). An unreadable workbook yields one row with an ``error`` instead of failing the scan.
    """

    def __init__(
        self,
        workbooks_df: DataFrame,
        key: str,
        content_col: str,
        sheet_name: str | None = None,
        cell_range: str | Sequence[str] = "A1",
    ) -> None:
        addresses = [cell_range] if isinstance(cell_range, str) else cell_range
        blocks = [
            xlsx.CellBlock(*CellRange.of(address, sheet_name)) for address in addresses
        ]
        parse_batches = partial(xlsx.unpack_batches, blocks=blocks)
        schema = StructType(
            [workbooks_df.schema[key], *from_arrow_schema(xlsx.ROW_SCHEMA)]
        )
        self.key = key
        self.rows = repartition_if_small(
            workbooks_df.select(key, content_col)
        ).mapInArrow(parse_batches, schema)

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        glob: str,
        sheet_name: str | None = None,
        cell_range: str | Sequence[str] = "A1",
    ) -> WorkbookScan:
        """Scan .xlsx files, each identified by its ``path``."""
        return cls(
            spark.read.format("binaryFile").load(glob),
            "path",
            "content",
            sheet_name,
            cell_range,
        )

    def unreadable(self) -> DataFrame:
        """Return the key and error message of each unreadable workbook."""
        return self.rows.where(F.col("error").isNotNull()).select(self.key, "error")

    def cells(self) -> DataFrame:
        """Return one row per non-empty cell, with its 1-based sheet position, ``heading``, ``kind`` and ``value``.

        Dates are formatted as yyyy-MM-dd HH:mm:ss and booleans are lowercased. Other values are unchanged.
        """
        cells_df = self.rows.select(
            "*", posexplode("texts").alias("place", "text")
        ).where("text IS NOT NULL")
        kind = get("kinds", "place")
        return cells_df.select(
            self.key,
            "sheet_name",
            "row_no",
            expr("first_column + place + 1 AS column_no"),
            _display_text(get("header", "place"), get("header_kinds", "place")).alias(
                "heading"
            ),
            kind.alias("kind"),
            _display_text(F.col("text"), kind).alias("value"),
        )

    def select(self, schema: str) -> DataFrame:
        """Union the sheets using an explicit schema, matching columns by exact header name.

        Duplicate headers resolve to the leftmost column, and missing columns are null. Rows that are empty
        in all selected columns are dropped. Dates and timestamps are parsed only from Excel serial numbers.
        """
        fields = StructType.fromDDL(schema)
        cell_arrays = {
            col: array(*(_get_cell(col, field.name) for field in fields))
            for col in ("texts", "kinds")
        }
        values = struct(
            *(
                _typed_cell(i, field.dataType).alias(field.name)
                for i, field in enumerate(fields)
            )
        )
        df = self.rows.withColumns(cell_arrays).where("array_max(texts) IS NOT NULL")
        return with_column_evaluated_once(df, "typed", values).select(
            self.key, "sheet_name", "row_no", "typed.*"
        )

    def infer(self) -> DataFrame:
        """Union the sheets with a merged schema, inferring the narrowest type that fits each column's cells.

        All cells are preserved. Columns are matched by header, and duplicate headers by order of occurrence.
        Columns without a header are matched and named by position, e.g. ``_c2``. Date-formatted numbers
        are inferred as timestamps. Cells stored as text remain strings, so codes keep their leading
        zeros, and a single text cell in a numeric column makes it a string column.
        """
        readable_df = self.rows.where(F.col("error").isNull())
        normalized_cols = {
            "texts": zip_with("texts", "kinds", _display_text),
            "header": _column_keys(),
        }
        df = materialize(readable_df.withColumns(normalized_cols), "sheet-rows")
        columns = _infer_column_types(df).take(MAX_SHEET_COLUMNS + 1)
        if len(columns) > MAX_SHEET_COLUMNS:
            raise TablegateError(
                "The sheets have too little in common to be read as one table"
            )
        values = (
            parse_value(_get_cell("texts", key), INFERRED_TYPES[type_name])
            for key, type_name in columns
        )
        lineage_cols = (self.key, "sheet_name", "row_no")
        return df.select(*lineage_cols, *values).toDF(
            *deduplicate_column_names(
                [*lineage_cols, *(key.split(":", 1)[1] for key, _ in columns)]
            )
        )


def _column_keys() -> Column:
    """Build a unique key per column: ``<0-based occurrence>:<header>``, or ``:_c<position>`` if it has no header."""

    def build_key(header: Column, position: Column) -> Column:
        occurrence = size(
            F.filter(F.slice("header", 1, position), lambda other: other == header)
        )
        return coalesce(
            concat(occurrence, lit(":"), header), concat(lit(":_c"), position)
        )

    return transform(arrays_zip("header", "texts")["header"], build_key)


def _get_cell(array_col: str, header_name: str) -> Column:
    """Look up a cell's value (``texts``) or type (``kinds``) by header name."""
    return get(array_col, array_position("header", header_name).cast("int") - 1)


def _typed_cell(position: int, data_type: DataType) -> Column:
    text = get("texts", position)
    from_serial = {DateType: serial_to_date, TimestampNTZType: serial_to_timestamp}.get(
        type(data_type)
    )
    if from_serial is None:
        return parse_value(text, data_type)
    return when(get("kinds", position).isin(xlsx.NUMBER, xlsx.DATE), from_serial(text))


def _display_text(text: Column, kind: Column) -> Column:
    timestamp_text = when(kind == xlsx.DATE, serial_to_timestamp(text).cast("string"))
    return coalesce(timestamp_text, when(kind == xlsx.BOOLEAN, lower(text)), text)


def _infer_column_types(df: DataFrame) -> DataFrame:
    """Return the key and inferred type of each column that has a header or a value, ordered left to right."""
    cells_df = df.select(
        posexplode(arrays_zip("header", "texts", "kinds")).alias("position", "cell")
    )
    inference_input = when(F.col("cell.kinds") == xlsx.TEXT, xlsx.TEXT).otherwise(
        F.col("cell.texts")
    )
    return (
        cells_df.where("cell.texts IS NOT NULL OR NOT startswith(cell.header, ':')")
        .select(
            "position",
            F.col("cell.header").alias("name"),
            compatible_types(inference_input).alias("fits"),
        )
        .groupBy("name")
        .agg(
            avg("position").alias("position"),
            infer_common_type(F.col("fits")).alias("type_name"),
        )
        .orderBy("position", "name")
        .select("name", "type_name")
    )
