"""Tests for data quality checks on landed feeds. The malformed headers and records are synthetic."""

from dataclasses import replace

import pytest

from tablegate import joins
from tablegate.operators import checks, deliveries, samples
from tablegate.operators.inspection import validate_records
from tablegate.operators.profiling import profile_feed_columns
from tablegate.sheets import NON_TEXT_FAMILIES, TypeFamily
from tablegate.sources.intake import Intake
from tests.brute_force import read_fields, read_value
from tests.builders import (
    EDGE_CASE_VALUES,
    SALE_HEADER,
    archive_landing,
    feed,
    sort_rows,
    collect_sorted_rows,
)

SALES = [
    SALE_HEADER,
    "1|1.00|2020-01-01|fine",
    "1|1.00|2020-01-01|fine",
    '2| |2020-01-01|"é😀|""x"',
    "x|1,5|2020-02-30|too long",
    "3|1000000|2020-01-01|",
    "4|1",
    "5|1|2020-01-01|a|",
    "",
]
ROOMS = feed("rooms", {"No": "bigint", "Open": "bit"}, delimiter=";")
FILES = {
    "sales_1.csv": SALES,
    "sales_2.csv": [SALE_HEADER],
    "rooms.csv": ["No;Open", "3000000000;true", "7;maybe"],
}


@pytest.fixture
def intake(spark):
    empty_feed = feed("idle", {"N": "int", "Name": "char(2)"})
    return Intake.open(
        archive_landing(spark, {**FILES, "idle.csv": ["N|Name"]}),
        [feed(), ROOMS, empty_feed],
    )


def test_header_differences(land):
    landing = land(
        {
            "sales_ok.csv": ['\N{BYTE ORDER MARK}"Id"|Amount|Day|"Note"'],
            "sales_swapped.csv": ["Id|Day|Amount|note"],
            "sales_short.csv": ["Id||Day"],
            "sales_long.csv": [SALE_HEADER + "|"],
            "sales_empty.csv": [],
        }
    )
    assert collect_sorted_rows(
        checks.header_differences(Intake.open(landing, [feed()])).drop("job_name")
    ) == sort_rows(
        ("/in/sales_swapped.csv", 1, "Day", "Amount"),
        ("/in/sales_swapped.csv", 2, "Amount", "Day"),
        ("/in/sales_swapped.csv", 3, "note", "Note"),
        ("/in/sales_short.csv", 1, None, "Amount"),
        ("/in/sales_short.csv", 3, None, "Note"),
        ("/in/sales_long.csv", 4, None, None),
        *(
            ("/in/sales_empty.csv", n, None, name)
            for n, name in enumerate(feed().sheet.names)
        ),
    )


def test_blank_and_invalid_values_are_counted_separately(intake):
    assert collect_sorted_rows(checks.check_values(intake, NON_TEXT_FAMILIES)) == [
        ("IDLE", "N", 0, 0, 0, False),
        ("ROOMS", "No", 2, 0, 0, False),
        ("ROOMS", "Open", 2, 0, 1, True),
        ("SALES", "Amount", 7, 1, 2, True),
        ("SALES", "Day", 7, 1, 1, True),
        ("SALES", "Id", 7, 0, 1, True),
    ]


@pytest.mark.parametrize("delimiter", ["|", "||", ".", "-"])
def test_line_regex_validation_matches_reference_parser_on_edge_cases(spark, delimiter):
    type_names = [
        "int",
        "bigint",
        "decimal(4,2)",
        "decimal(2,2)",
        "decimal(2)",
        "double",
        "date",
        "datetime",
        "bit",
    ]
    feeds = [
        replace(
            feed(columns={"A": "char", "B": type_name}, delimiter=delimiter),
            job_name=type_name,
        )
        for type_name in type_names
    ]
    date_strings = [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2000)
        for month in range(14)
        for day in (0, 28, 29, 30, 31, 32)
    ]
    line_templates = ["a|{}", '"a|"""|"{}"', '"a|{}', "a|{}|", 'a|{}"', "{}"]
    lines = [
        template.replace("|", delimiter).format(value)
        for template in line_templates
        for value in [*EDGE_CASE_VALUES[3:], *date_strings]
    ]

    def is_clean(line, data_type) -> bool:
        fields, _ = read_fields(line, delimiter)
        return len(fields) == 2 and read_value(fields[1], data_type) is not None

    valid_df = validate_records(
        Intake.open(archive_landing(spark, {"sales.csv": ["h", *lines]}), feeds)
    ).where("is_clean")
    expected = [
        (f.job_name, line)
        for f in feeds
        for line in lines
        if is_clean(line, f.sheet.columns[1].data_type)
    ]
    assert collect_sorted_rows(valid_df.select("job_name", "line_text")) == sort_rows(
        *expected
    )


def test_validates_schema_with_thousands_of_columns(spark):
    wide_feed = feed(columns={f"c{n}": "int" if n % 2 else "char" for n in range(3000)})
    landing = archive_landing(
        spark,
        {"sales.csv": ["h", "|".join(["1"] * 3000), "|".join(["1"] * 2999 + ["x"])]},
    )
    assert collect_sorted_rows(
        checks.summarize_rejects(Intake.open(landing, [wide_feed]))
    ) == [("SALES", "c2999: Invalid integer", 1)]


def test_text_lengths_count_code_points_after_unquoting(intake):
    assert collect_sorted_rows(checks.check_text_lengths(intake)) == [
        ("IDLE", "Name", 2, None, 0),
        ("SALES", "Note", 5, 8, 1),
    ]


def test_field_counts(intake):
    result_df = checks.check_field_counts(intake).drop("job_name")
    assert collect_sorted_rows(result_df) == [
        ("/in/sales_1.csv", 2, 4, 1),
        ("/in/sales_1.csv", 5, 4, 1),
    ]


def test_reject_reasons(intake):
    assert collect_sorted_rows(checks.summarize_rejects(intake)) == [
        ("ROOMS", "Open: Invalid bit", 1),
        ("SALES", "Amount: Invalid decimal", 1),
        ("SALES", "Id: Invalid integer, Amount: Invalid decimal, Day: Invalid date", 1),
        ("SALES", "Wrong field count", 2),
    ]


def test_file_scores(land):
    assert collect_sorted_rows(
        checks.score_files(Intake.open(land(FILES), [feed(), ROOMS]))
    ) == [
        ("ROOMS", "/in/rooms.csv", True, 2, 1, 0, 1, False),
        ("SALES", "/in/sales_1.csv", True, 7, 4, 1, 2, False),
        ("SALES", "/in/sales_2.csv", True, 0, 0, 0, 0, True),
    ]


def test_file_matching_two_feeds_is_parsed_with_per_feed_options(land):
    numeric_feed = feed("s", {"A": "int", "B": "int"})
    text_feed = feed(
        "sales", {"A|B": "char", "C": "char"}, delimiter=",", multi_line=True
    )
    intake = Intake.open(
        land({"sales.csv": ["A|B", "1|2", 'x,"y', 'z"']}), [numeric_feed, text_feed]
    )
    assert collect_sorted_rows(checks.score_files(intake).drop("file_path")) == [
        ("S", True, 3, 2, 0, 1, False),
        ("SALES", False, 2, 1, 0, 1, False),
    ]


def test_result_is_unchanged_when_file_list_exceeds_broadcast_limit(
    spark, monkeypatch, intake
):
    expected = collect_sorted_rows(checks.score_files(intake.only([feed(), ROOMS])))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    landing = archive_landing(spark, {**FILES, "stray.csv": ["h", "1"]})
    assert (
        collect_sorted_rows(checks.score_files(Intake.open(landing, [feed(), ROOMS])))
        == expected
    )


def test_reports_are_empty_without_feeds(land):
    intake = Intake.open(land(FILES), []).readable()
    for check in (
        checks.score_files,
        checks.header_differences,
        samples.sample_rejects,
        profile_feed_columns,
    ):
        assert collect_sorted_rows(check(intake)) == []


def test_column_profile(intake):
    assert collect_sorted_rows(
        profile_feed_columns(intake).where("column_name IN ('Name', 'Note', 'Open')")
    ) == [
        ("IDLE", "Name", 0, 0, None, None, None, 0),
        ("ROOMS", "Open", 0, 2, 4, 5, "maybe", 1),
        ("SALES", "Note", 2, 4, 1, 8, "fine", 2),
    ]


def test_sample_size_limits_rows_but_not_totals(intake):
    bad_values_df = samples.sample_bad_values(
        intake, {TypeFamily.DECIMAL}, size=2
    ).drop("job_name", "file_path")
    assert collect_sorted_rows(bad_values_df) == [
        ("Amount", 1, 3, " "),
        ("Amount", 2, 3, "1,5"),
    ]
    rejects_df = samples.sample_rejects(intake, size=1).select(
        "job_name", "reject_no", "malformed_total", "raw_line"
    )
    assert collect_sorted_rows(rejects_df) == [
        ("ROOMS", 1, 1, "7;maybe"),
        ("SALES", 1, 4, SALES[4]),
    ]


def test_first_n_per_group_handles_skewed_groups(spark):
    skewed_df = spark.range(20_000, numPartitions=5).selectExpr(
        "IF(id < 19999, 'hot', 'cold') AS name", "id"
    )
    result_df = samples.first_n_per_group(skewed_df, ["name"], ["id"], 2)
    assert collect_sorted_rows(result_df) == [
        ("cold", 19999, 1, 1),
        ("hot", 0, 1, 19999),
        ("hot", 1, 2, 19999),
    ]


def test_first_n_per_partition_limits_rows_before_shuffle(spark):
    df = spark.range(20_000, numPartitions=5).selectExpr(
        "id % 2 AS name", "hash(id) AS id"
    )
    sampled_df = samples.first_n_per_partition(df, ["name"], ["id"], 100)
    actual = sampled_df.collect()
    assert sum(row.share for row in actual) == 20_000
    assert sorted(row.id for row in actual)[:100] == [
        row.id for row in df.orderBy("id").take(100)
    ]
    stage = (
        sampled_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert (
        stage.shuffle().metrics().apply("shuffleRecordsWritten").value() == 5 * 2 * 100
    )


def test_defect_rates_with_sample_fractions_one_and_zero(intake):
    full_sample_rates = [
        ("IDLE", 0, 0, None),
        ("ROOMS", 2, 2, 0.5),
        ("SALES", 7, 7, 5 / 7),
    ]
    assert (
        collect_sorted_rows(samples.estimate_defect_rates(intake, 1.0))
        == full_sample_rates
    )
    assert collect_sorted_rows(samples.estimate_defect_rates(intake, 0.0)) == [
        (*row[:2], 0, None) for row in full_sample_rates
    ]


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicate_file_detection_is_exact_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            deliveries.F, "xxhash64", lambda column: deliveries.F.lit(1)
        )
    contents = ["aab", "abb", "ba a", "bab", "aab", "ab", "", " ", "ccc"]
    landing = archive_landing(
        spark,
        {f"sales_{n}.csv": [f"header {n}", *lines] for n, lines in enumerate(contents)},
    )
    assert collect_sorted_rows(
        deliveries.find_duplicate_files(Intake.open(landing, [feed()])).drop("job_name")
    ) == [
        ("/in/sales_2.csv", "/in/sales_0.csv", 3),
        ("/in/sales_3.csv", "/in/sales_1.csv", 3),
        ("/in/sales_4.csv", "/in/sales_0.csv", 3),
    ]
