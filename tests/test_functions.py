"""Test the SQL expressions for record parsing, type conversion, market time and glob patterns."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridsheaf import globs
from gridsheaf.functions import market_time, records, values
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.files import make_dataframe

# Synthetic boundary and invalid values for each type.
RAW_VALUES = [
    *[
        None,
        "",
        '""',
        '"',
        '""""',
        '"a""b"',
        'a"b"',
        " x ",
        '" x "',
        "é😀",
        '"😀"',
        "1\n",
    ],
    *[
        "0",
        "-0",
        "007",
        "-12",
        '"12"',
        '""12""',
        '"12',
        "1.5",
        "-0.25",
        "1.",
        ".5",
        "+1",
        "1e3",
    ],
    *[
        "1,000",
        " 1",
        "1 ",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "٣",
        "9" * 18,
        "9" * 19,
        "-",
    ],
    *[
        "2025/03/01 00:30:00",
        '"2025/03/01 00:30:00"',
        '"2024/02/29 23:59:59"',
        "2025/03/01",
    ],
    *['"2025/02/29 00:00:00"', '"2025/04/31 00:00:00"', '"2025/13/01 00:00:00"'],
    *['"2025/03/01 24:00:00"', '"2025/03/01 00:00:60"', "2025/3/1 00:00:00"],
    *[
        "2025-03-01 00:00:00",
        '"0000/01/01 00:00:00"',
        "0001/01/01 00:00:00",
        "1582/10/10 00:00:00",
    ],
    *["2025/10/05 02:30:00", '"9999/12/31 23:59:59"', "2025/03/01 00:00:00 "],
]


def evaluate_expressions(spark, texts, *expressions):
    return make_dataframe(spark, [(text,) for text in texts], "t string").selectExpr(
        "t", *expressions
    )


def test_row_values_preserves_quotes_and_drops_only_trailing_empty_fields(spark):
    expected = {
        'D,T,S,1,"A, B",x': ['"A, B"', "x"],
        'D,T,S,1,"say ""hi, you""", x ': ['"say ""hi, you"""', " x "],
        "D,T,S,1,a,,b,,,": ["a", "", "b"],
        "D,T,S,1,é,": ["é"],
        'D,T,S,1,a,""': ["a", '""'],
        "D,T,S,1,,,": [],
        "D,": [],
        'D,T,S,1,"open': None,
    }
    assert_rows_equal(
        evaluate_expressions(spark, expected, records.row_values("t")), expected.items()
    )


def test_parsing_random_lines_matches_reference_parser(spark):
    rng = random.Random(0)
    lines = [
        rng.choice(["D,", "I,", "C,"])
        + "".join(rng.choices(',,,,"" aé😀\\ ', k=length))
        for length in [*range(30)] * 200
    ]
    valid_lines = [line for line in lines if by_hand.is_record(line)]
    assert_rows_equal(
        evaluate_expressions(
            spark, valid_lines, records.fields("t"), records.row_values("t")
        ),
        [
            (line, by_hand.fields(line), by_hand.fields(line)[4:])
            for line in valid_lines
        ],
    )
    lines += ["", "D", "d,x", " D,x", "X,y"]
    assert_rows_equal(
        evaluate_expressions(spark, lines, records.record_kind("t")),
        [(line, line[0] if by_hand.is_record(line) else None) for line in lines],
    )


def test_parses_multi_megabyte_lines_without_truncation(spark):
    with_commas = '"' + 'word, ""quoted"" ' * 200_000 + '"'
    without_commas = '"' + 'word ""quoted"" ' * 200_000 + '"'
    lines = {
        f"D,T,S,1,{value},end": [value, "end"]
        for value in (with_commas, without_commas)
    }
    assert_rows_equal(
        evaluate_expressions(spark, lines, records.row_values("t")), lines.items()
    )


@pytest.mark.parametrize("value_type", values.CONVERSIONS)
def test_type_conversion_requires_full_match(spark, value_type):
    typed_df = evaluate_expressions(
        spark, RAW_VALUES, values.CONVERSIONS[value_type]("t")
    )
    assert_rows_equal(
        typed_df, [(raw, by_hand.typed(raw, value_type)) for raw in RAW_VALUES]
    )


@pytest.mark.parametrize("value_type", values.FAST_PATH_PATTERNS)
def test_fast_path_patterns_match_only_valid_values(spark, value_type):
    dates = [
        f'"2025/{month:02}/{day:02} 00:00:00"'
        for month in range(14)
        for day in range(33)
    ]
    pattern = rf"^(?:{values.FAST_PATH_PATTERNS[value_type]})\z"
    matches = collect_rows(
        evaluate_expressions(spark, RAW_VALUES + dates).where(F.col("t").rlike(pattern))
    )
    assert matches
    assert [raw for (raw,) in matches if by_hand.typed(raw, value_type) is None] == []


def test_header_parsing_preserves_inner_empty_fields_and_nulls_invalid_dates(spark):
    published = datetime(2025, 3, 1, 4, 10, 59)
    expected = {
        "C,S,R,F,T,2025/03/01,04:10:59,01,,03": (
            "S",
            "R",
            "F",
            "T",
            published,
            "01",
            "",
            "03",
        ),
        "C,S,R,F,T,2025/13/01,04:10:59,01,,": (
            "S",
            "R",
            "F",
            "T",
            None,
            "01",
            None,
            None,
        ),
        'C,"S",,F,T,"2025/03/01",04:10:59': (
            '"S"',
            "",
            "F",
            "T",
            None,
            None,
            None,
            None,
        ),
        "C,": (None,) * 8,
    }
    parsed_df = evaluate_expressions(
        spark, expected, *records.header_columns(records.fields("t"))
    )
    assert_rows_equal(parsed_df, [(line, *header) for line, header in expected.items()])


def test_versions_and_counts_accept_only_digits(spark):
    versions = {
        "03": 3,
        "v2": None,
        "-1": None,
        '"2"': None,
        "1234567890": None,
        "": None,
    }
    lines = {
        f"I,T,S,{raw_version},X": version for raw_version, version in versions.items()
    }
    parsed_df = evaluate_expressions(
        spark, lines, *records.section_columns(records.fields("t"))
    )
    assert_rows_equal(parsed_df.select("t", "report_version"), lines.items())
    counts = {
        'C,"END, AT LAST",035': 35,
        "C,END, 35": None,
        "C,END": None,
        "C,E," + "9" * 19: None,
    }
    counts_df = evaluate_expressions(
        spark, counts, records.declared_count(records.fields("t"))
    )
    assert_rows_equal(counts_df, counts.items())


def test_string_literal_round_trips_special_characters(spark):
    texts = ["it's", "a\\b\\", "${env:HOME}", "\\u0041", "%_", '"`;--', "é😀\n"]
    assert (
        list(spark.range(1).selectExpr(*map(values.string_literal, texts)).first())
        == texts
    )


def test_interval_ending_at_midnight_belongs_to_previous_trading_day(spark):
    expected = [
        (datetime(2025, 3, 3, 0, 0), date(2025, 3, 2), 0, True),
        (datetime(2025, 3, 3, 0, 29, 59), date(2025, 3, 2), 0, True),
        (datetime(2025, 3, 3, 0, 30), date(2025, 3, 3), 1, False),
        (datetime(1969, 12, 31, 23, 45), date(1969, 12, 31), 47, False),
    ]
    df = make_dataframe(spark, [row[:1] for row in expected], "t timestamp")
    calendar_funcs = [
        market_time.trading_day,
        market_time.slot_of_day,
        market_time.is_weekend,
    ]
    assert_rows_equal(
        df.selectExpr("t", *(func("t") for func in calendar_funcs)), expected
    )


@pytest.mark.parametrize(
    ("pattern", "matched", "missed"),
    [
        ("*", ["a.CSV", "a [1]+b"], ["d/a.CSV"]),
        (
            "d/*.CSV",
            ["d/a.CSV"],
            ["d/a.csv", "d/e/a.CSV", "d/aXCSV", "xd/a.CSV", "d/a.CSV\n"],
        ),
        ("d/?.zip", ["d/a.zip", "d/😀.zip"], ["d/ab.zip", "d//.zip"]),
        (
            "a[12-4].{CSV,z{ip,st}}",
            ["a1.CSV", "a3.zip", "a4.zst"],
            ["a5.CSV", "a-.CSV", "a1.z"],
        ),
        ("a[!x]b", ["ayb"], ["axb", "a/b"]),
        ("d/**/a", ["d/a", "d/e/f/a"], ["da", "d/ea"]),
        (globs.escape("a [1]*{x}\\,"), ["a [1]*{x}\\,"], ["a 1x,"]),
    ],
)
def test_glob_patterns(spark, pattern, matched, missed):
    matched_df = evaluate_expressions(spark, matched + missed).where(
        F.col("t").rlike(globs.to_regex(pattern))
    )
    assert_rows_equal(matched_df, [(path,) for path in matched])


@pytest.mark.parametrize("pattern", ["a[1", "a{b,c"])
def test_unclosed_glob_pattern_raises_value_error(pattern):
    with pytest.raises(ValueError, match="unclosed"):
        globs.to_regex(pattern)
