import pytest

from tablegate.errors import TablegateError
from tablegate.sources.control import FileControl
from tests.builders import write_lines


@pytest.fixture
def control(spark, tmp_path):
    manifest = [
        "\N{BYTE ORDER MARK}JobName|Owner|BatchName|SourceDirectory|FileName|FileType|Delimiter|Flag",
        'A|ops|DAILY|/in|a list|csv|"|"|1',
        'B|ops|DAILY|/in|b|txt|"\t"|',
        "C|ops|WEEKLY|/in|c|csv|,|1",
    ]
    write_lines(tmp_path / "manifest.csv", manifest, "\r\n")
    write_lines(
        tmp_path / "sheets/a list.csv",
        ["ColumnName|DataType", *(f"c{n}|int" for n in range(12))],
        "\r\n",
    )
    write_lines(
        tmp_path / "sheets/b.csv",
        ["Remark|DataType|ColumnName", 'money|Decimal(18,2)|"Net | Gross"'],
    )
    return FileControl(spark, f"{tmp_path}/manifest.csv", f"{tmp_path}/sheets/")


def test_control_file_columns_are_resolved_by_header_name(control):
    assert [
        (f.job_name, str(f.pattern), f.options.delimiter, f.enabled, f.sheet.usable)
        for f in control.feeds
    ] == [
        ("A", "/in/a list*.csv", "|", True, True),
        ("B", "/in/b*.txt", "\t", False, True),
        ("C", "/in/c*.csv", ",", True, False),
    ]
    assert control.feed("A").sheet.names == [f"c{n}" for n in range(12)]
    assert (
        control.feed("B").sheet.schema.simpleString()
        == "struct<Net | Gross:decimal(18,2)>"
    )
    assert control.enabled_feeds(["DAILY"]) == [control.feed("A")]


def test_enabled_rules_raises_without_rule_file(control):
    with pytest.raises(TablegateError, match="No rule file"):
        control.enabled_rules()
