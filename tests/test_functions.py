"""Tests for column expressions, using synthetic malformed strings to cover edge cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from tablegate.frames import create_local_dataframe
from tablegate.functions import dates, text
from tablegate.functions.fields import Dialect
from tablegate.functions.inference import infer_common_type, compatible_types
from tablegate.functions.values import is_blank, parse_value
from tests.brute_force import read_fields, read_value
from tests.builders import EDGE_CASE_VALUES, evaluate_column_function

TYPES = [
    IntegerType(),
    LongType(),
    DecimalType(4, 2),
    DecimalType(38, 0),
    DecimalType(38, 38),
    DoubleType(),
    DateType(),
    TimestampNTZType(),
    BooleanType(),
]


@pytest.mark.parametrize("delimiter", ["|", ",", "\t", "^", "||"])
@given(
    lines=st.lists(
        st.text('ab |,\t^"""\\\n\x1f$😀', max_size=14), min_size=40, max_size=80
    )
)
def test_field_splitting_matches_reference_parser(spark, delimiter, lines):
    def parse_line(line):
        return struct(
            Dialect(delimiter).split(line), Dialect(delimiter).ends_inside_quotes(line)
        )

    assert list(map(tuple, evaluate_column_function(spark, parse_line, lines))) == [
        read_fields(line, delimiter) for line in lines
    ]


def test_long_quoted_fields_are_not_truncated(spark):
    field = 'x"|' * 200_000
    line = '1|"' + field.replace('"', '""') + '"|2'
    assert evaluate_column_function(spark, Dialect().split, [line]) == [
        ["1", field, "2"]
    ]
    assert evaluate_column_function(
        spark, Dialect().ends_inside_quotes, ['"a"|' * 100_000 + '"']
    ) == [True]


def test_split_with_custom_quote_character(spark):
    assert evaluate_column_function(
        spark, Dialect(";", "'").split, ["'a;''b';\"c"]
    ) == [["a;'b", '"c']]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", TYPES, ids=str)
def test_parse_value_matches_reference_on_edge_cases(spark, configure, data_type, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    actual = evaluate_column_function(
        spark, lambda value: parse_value(value, data_type), EDGE_CASE_VALUES
    )
    assert dict(zip(EDGE_CASE_VALUES, actual)) == {
        value: read_value(value, data_type) for value in EDGE_CASE_VALUES
    }


@given(values=st.lists(st.text("0159+-.eE ", max_size=7), min_size=60, max_size=120))
def test_parse_value_matches_reference_on_generated_numbers(spark, values):
    actual = evaluate_column_function(
        spark,
        lambda value: struct(*(parse_value(value, data_type) for data_type in TYPES)),
        values,
    )
    assert list(map(list, actual)) == [
        [read_value(value, data_type) for data_type in TYPES] for value in values
    ]


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert evaluate_column_function(spark, is_blank, [None, "", "  ", "\t", "0"]) == [
        True,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("date_format", "good", "bad"),
    [
        ("%Y-%m-%d", "2024-3-7", [" 2024-3-7", "2024-3-7\n", "2024-13-7", "24-3-7"]),
        (
            "%d/%m/%Y",
            "7/03/2024",
            ["30/2/2024", "7/3/0000", "7-3-2024", "7/3/2024 00:00"],
        ),
        ("%Y%m%d", "20240307", ["2024037", "20241307"]),
        ("%d.%b.%Y", "7.Mar.2024", ["7xMarx2024", "7.Mxr.2024"]),
    ],
)
def test_parse_date_requires_full_format_match(spark, date_format, good, bad):
    actual = evaluate_column_function(
        spark,
        lambda value: dates.parse_date(value, date_format),
        [good, *bad, "", None],
    )
    assert actual == [date(2024, 3, 7)] + [None] * (len(bad) + 2)


def test_parse_date_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="%j"):
        dates.parse_date(lit(""), "%Y-%j")


def test_batch_stamp_formatting(spark):
    actual = evaluate_column_function(
        spark, dates.batch_stamp, [None, "", "2025-3-7", "0099-01-02", "2025-02-30"]
    )
    assert actual == ["20250101", None, "20250307", "00990102", None]


def test_in_years_accepts_integers_and_strings(spark):
    days = [
        date(1991, 12, 31),
        date(1992, 1, 1),
        date(1992, 12, 31),
        date(1993, 6, 1),
        date(2021, 5, 5),
        None,
    ]
    actual = evaluate_column_function(
        spark, lambda day: dates.in_years(day, ["1992", 2021]), days, "date"
    )
    assert actual == [False, True, True, False, True, None]


def test_format_duration_selects_unit_before_rounding(spark):
    expected = {
        "0.125": "0.13 seconds",
        "-0.004": "0.00 seconds",
        "-4000.005": "-4000.01 seconds",
        "59.999": "60.00 seconds",
        "60": "1.00 minutes",
        "3599.9": "60.00 minutes",
        "3617.999999": "1.00 hours",
        "3618": "1.01 hours",
        "36000000": "10000.00 hours",
    }
    actual = evaluate_column_function(
        spark, dates.format_duration, [*map(Decimal, expected), None], "decimal(20,6)"
    )
    assert actual == [*expected.values(), None]


def test_durations_ignore_daylight_saving(spark):
    midnight = expr("TIMESTAMP_NTZ '2025-03-09 00:00:00'")
    end_times = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10, 0, 0, 0, 1)]
    actual = evaluate_column_function(
        spark,
        lambda end: dates.seconds_between(midnight, end),
        end_times,
        "timestamp_ntz",
    )
    assert actual == [9000, Decimal("86400.000001")]


def test_spreadsheet_serial_date_conversion(spark):
    serials = [
        "45383",
        "45382.999999",
        "45361.104166666664",
        "-1.25",
        "4.5383E4",
        "3000000",
        "1e300",
        None,
    ]
    assert evaluate_column_function(spark, dates.serial_to_timestamp, serials) == [
        *(
            datetime(2024, 4, 1),
            datetime(2024, 4, 1),
            datetime(2024, 3, 10, 2, 30),
            datetime(1899, 12, 28, 18),
        ),
        *(datetime(2024, 4, 1), None, None, None),
    ]
    assert evaluate_column_function(spark, dates.serial_to_date, serials[:2]) == [
        date(2024, 4, 1),
        date(2024, 3, 31),
    ]


def test_amount_string_cleaning_and_validation(spark):
    values = ["-1,204.50", "n.a.", "12kk5", "٣", "", None]
    assert evaluate_column_function(spark, text.strip_non_numeric, values) == [
        "1204.50",
        "..",
        "125",
        "",
        "",
        None,
    ]
    assert evaluate_column_function(spark, text.is_non_numeric, values) == [
        False,
        False,
        False,
        True,
        True,
        None,
    ]
    assert evaluate_column_function(
        spark, text.decimal_comma_to_dot, ["1,2,3", None]
    ) == ["1.2.3", None]


def test_bracket_list_parsing(spark):
    actual = evaluate_column_function(
        spark, text.bracket_list, ["A", "[A, b ,,A]", "[]", "[[A]]", " ", None]
    )
    assert actual == [["A"], ["A", "b", "A"], [], ["A"], [], []]


def test_path_functions(spark):
    paths = ["/in/a/in/b.csv", "/inbox/", "b.csv"]
    assert evaluate_column_function(spark, text.base_name, paths) == [
        "b.csv",
        "",
        "b.csv",
    ]
    assert evaluate_column_function(spark, text.folder_of, paths) == [
        "/in/a/in/",
        "/inbox/",
        "",
    ]
    rewritten_paths = evaluate_column_function(
        spark, lambda path: text.replace_root(path, "/in/", "/out/"), paths
    )
    assert rewritten_paths == ["/out/a/in/b.csv", "/inbox/", "b.csv"]


def test_inferred_type_is_compatible_with_all_values(spark):
    cases = [
        ("int", ["1", " 2", None]),
        ("bigint", ["1", "3000000000"]),
        ("double", ["1", "3000000000", "1e3"]),
        ("date", ["2020-1-2"]),
        ("timestamp", ["2020-01-02 03:04:05"]),
        ("boolean", ["TRUE", "false"]),
        ("string", ["true", "1"]),
        ("string", ["2020-1-2", "2020-01-02 03:04:05"]),
        ("string", ["1", " "]),
        ("string", [None]),
    ]
    values_df = create_local_dataframe(
        spark,
        [(n, v) for n, (_, values) in enumerate(cases) for v in values],
        "n int, v string",
    )
    inferred_df = values_df.groupBy("n").agg(
        infer_common_type(compatible_types(col("v")))
    )
    assert [type_name for _, type_name in sorted(inferred_df.collect())] == [
        type_name for type_name, _ in cases
    ]
