import pytest
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablegate.errors import InvalidSchemaSheetError
from tablegate.sheets import Sheet, SheetColumn


@pytest.mark.parametrize(
    ("declared", "data_type", "max_length"),
    [
        ("Varchar(50)", StringType(), 50),
        ("NVarchar ( max )", StringType(), 4000),
        ("char", StringType(), None),
        ("Money", StringType(), None),
        ("TinyInt", IntegerType(), None),
        ("int(11)", IntegerType(), None),
        ("BIGINT", LongType(), None),
        ("Decimal(18, 2)", DecimalType(18, 2), None),
        ("numeric(7)", DecimalType(7, 0), None),
        ("decimal", DecimalType(10, 0), None),
        ("float", DoubleType(), None),
        ("date", DateType(), None),
        ("Date Time", TimestampNTZType(), None),
        ("bit", BooleanType(), None),
    ],
)
def test_declared_types(declared, data_type, max_length):
    column = SheetColumn.declare(0, "c", declared)
    assert (column.data_type, column.max_length) == (data_type, max_length)


@pytest.mark.parametrize(
    "declared",
    [
        None,
        "",
        "Point",
        "decimal(39)",
        "decimal(2,3)",
        "decimal(0)",
        "decimal(a)",
        "int(",
    ],
)
def test_unknown_types_make_a_sheet_unusable(declared):
    sheet = Sheet.declare("s", [("ok", "int"), ("odd", declared)])
    assert sheet.names == ["ok", "odd"]
    with pytest.raises(InvalidSchemaSheetError, match="'odd'"):
        sheet.require_usable()


def test_a_sheet_needs_columns_with_different_names():
    assert not Sheet("s").usable
    assert not Sheet.declare("s", [("Id", "int"), ("ID", "int")]).usable


def test_an_existing_table_supplies_only_the_types_that_are_left_out():
    table = StructType([StructField("a", LongType()), StructField("b", DateType())])
    sheet = Sheet.declare("s", [("A", "int"), ("B", None)]).completed_from(table)
    assert sheet.schema.simpleString() == "struct<A:int,B:date>"
    assert not Sheet.declare("s", [("A", "point")]).completed_from(table).usable


def test_each_filled_in_type_is_warned_about(caplog):
    sheet = Sheet.declare("s", [("A", None), ("B", "int"), ("C", "point")])
    completed = sheet.completed_from(
        StructType([StructField(name, DateType()) for name in "abc"])
    )
    assert [column.data_type for column in completed.columns] == [
        DateType(),
        IntegerType(),
        None,
    ]
    assert caplog.messages == [
        "Schema sheet 's' gives column 'A' no type, so it is read as date"
    ]
