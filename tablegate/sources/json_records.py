"""Parse JSON documents that each contain a top-level array of records.

With a typed schema, Spark's parser rejects the whole array if one element does not match. With a
string schema it accepts any value, but cannot distinguish the string "5" from the number 5. Every
JSON string is therefore prefixed with a marker before the document is parsed with a string schema,
and each value is then converted to its type individually.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tablegate.frames import repartition_if_small, with_column_evaluated_once
from tablegate.functions.text import named
from tablegate.functions.values import parse_value

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_MARKER = "~"
_IS_WHOLE_ARRAY = "size(_parsed) = 2 AND get(_parsed, 1) <=> array('end')"


def read_json_files(spark: SparkSession, glob: str) -> DataFrame:
    """Return one row per file, with its ``file_path`` and its full contents as ``json_text``."""
    return spark.read.text(glob, wholetext=True).selectExpr(
        "_metadata.file_path", "value AS json_text"
    )


def explode_json_records(
    documents: DataFrame, text_column: str, schema: str
) -> DataFrame:
    """Explode each top-level array into one row per object: the other input columns, ``record_no`` and parsed values.

    String columns accept only JSON strings. Other columns accept any number or string that is valid
    for their type; fractional numbers have double precision. An invalid value becomes null without
    affecting the others. A document produces no rows unless its entire text is a valid JSON array.
    """
    record_schema = StructType.fromDDL(schema)
    passthrough_columns = [
        named(name) for name in documents.columns if name != text_column
    ]
    objects = (
        _parse_json_array(documents, text_column)
        .where(_IS_WHOLE_ARRAY)
        .select(
            *passthrough_columns,
            posexplode(get("_parsed", 0)).alias("record_no", "_element"),
        )
        .where(col("_element").startswith("{"))
    )
    string_schema = StructType(
        [StructField(_MARKER + field.name, StringType()) for field in record_schema]
    )
    records = with_column_evaluated_once(
        objects, "_record", from_json("_element", string_schema)
    )
    values = [
        _parse_json_value(col("_record")[_MARKER + field.name], field.dataType).alias(
            field.name
        )
        for field in record_schema
    ]
    return records.select(*passthrough_columns, "record_no", *values)


def find_unreadable_json(documents: DataFrame, text_column: str) -> DataFrame:
    """Return the documents that are not valid JSON arrays, replacing the text column with a ``problem`` column."""
    text = coalesce(named(text_column), lit(""))
    problem = (
        when(text.rlike(r"^\s*+\["), "malformed array")
        .when(text.rlike(r"\S"), "not an array")
        .otherwise("empty")
    )
    invalid_df = _parse_json_array(documents, text_column).where(
        f"NOT ({_IS_WHOLE_ARRAY})"
    )
    return invalid_df.withColumn("problem", problem).drop(text_column, "_parsed")


def _parse_json_array(documents: DataFrame, text_column: str) -> DataFrame:
    """Add ``_parsed``: the array's elements as strings, then the sentinel ``["end"]`` if there is no trailing content.

    Spark stops after a document's first value and ignores the rest. Wrapping the document forces it to parse
    up to the sentinel, which is the only string without a marker and so cannot come from the input.
    """
    marked_json = regexp_replace(
        named(text_column), _JSON_STRING_PATTERN, f'"{_MARKER}$1"'
    )
    parsed = from_json(
        concat(lit("["), marked_json, lit(',["end"]]')),
        "array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )
    return with_column_evaluated_once(
        repartition_if_small(documents), "_parsed", parsed
    )


def _parse_json_value(text: Column, data_type: DataType) -> Column:
    string_value = when(text.startswith(_MARKER), substr(text, lit(len(_MARKER) + 1)))
    return (
        string_value
        if isinstance(data_type, StringType)
        else parse_value(string_value.otherwise(text), data_type)
    )
