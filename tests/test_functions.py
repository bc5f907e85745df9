"""Tests for text, date and numeric column expressions. The malformed strings are synthetic."""

from __future__ import annotations

import math
import re

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from growthmill.functions import dates, numbers, text
from tests.support import assert_rows, make_df


def assert_expression_results(spark, data_type, expression, expected: dict):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert_rows(
        df.select(expression(col("value"))),
        [(result,) for result in expected.values()],
        ordered=True,
    )


def test_whitespace_matches_unicode_property():
    assert text.WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x110000))))
    )


def test_strip_trims_only_unicode_whitespace(spark):
    space = text.WHITE_SPACE
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_expression_results(
        spark,
        "string",
        text.strip,
        {f"{space}à b…{space}": "à b…", space: "", zero_width: zero_width, None: None},
    )


def test_is_blank_and_is_padded(spark):
    assert_expression_results(
        spark,
        "string",
        text.is_blank,
        {"": True, text.WHITE_SPACE: True, " a": False, None: None},
    )
    assert_expression_results(
        spark,
        "string",
        text.is_padded,
        {"": False, " ": True, "a\n": True, "a b": False, None: None},
    )


def test_plain_ascii(spark):
    assert_expression_results(
        spark,
        "string",
        text.plain_ascii,
        {"Café—Loft #2": "caf loft 2", "★★": "", " A\t\nb_c ": "a b c"},
    )


def test_tokenization_matches_python_regex(spark):
    samples = [
        "The café, the CAFÉ",
        "«Ще» x_1 3½ m² 静かな部屋",
        "",
        "...",
        "don't\nstop",
    ]
    expected = {
        sample: [word for word in re.findall(r"\w+", sample.lower()) if word != "the"]
        for sample in samples
    }
    assert_expression_results(
        spark,
        "string",
        lambda line: F.filter(
            text.split_words(line), lambda w: text.is_word(w, ["The"])
        ),
        expected,
    )


def test_split_list_uses_literal_separator_and_keeps_empty_elements(spark):
    assert_expression_results(
        spark,
        "string",
        lambda value: text.split_list(value, "|."),
        {"a|.b|c|.": ["a", "b|c", ""], None: None},
    )


def test_extract_number_before_unit(spark):
    expected = {
        "95 min": 95.0,
        "1 h 30 min": 30.0,
        "90min": None,
        "7 MIN": None,
        "٣ min": None,
        None: None,
    }
    assert_expression_results(
        spark,
        "string",
        lambda value: text.extract_number_before(value, " min"),
        expected,
    )


def test_label_mapping_and_position_lookup(spark):
    assert_expression_results(
        spark,
        "string",
        lambda code: text.map_code_to_label(code, {"G": "All"}, "?"),
        {"G": "All", "g": "?", None: "?"},
    )
    assert_expression_results(
        spark, "string", lambda code: text.map_code_to_label(code, {}, "?"), {"G": "?"}
    )
    assert_expression_results(
        spark,
        "string",
        lambda day: text.position_in(day, ["Mon", "Tue"]),
        {"Tue": 2, "tue": None, None: None},
    )


def test_parse_date_accepts_only_supported_formats(spark):
    valid = {
        "March 5, 2021": "2021-03-05",
        "MARCH 05, 2021": "2021-03-05",
        "1899-12-31": "1899-12-31",
    }
    invalid = [
        "Mar 5, 2021",
        "February 29, 2021",
        "2021-3-5",
        "2021-03-05\n",
        "31/12/2020",
        "0000-01-01",
        "",
        None,
    ]
    assert_expression_results(
        spark, "string", dates.parse_date, valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-03-10 02:30:00": "2024-03-10 02:30:00",
        "2024-02-29 01:02:03.5": "2024-02-29 01:02:03.500000",
    }
    invalid = [
        "2024-03-16 10",
        "2023-02-29 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:60",
        "now",
        None,
    ]
    assert_expression_results(
        spark, "string", dates.parse_timestamp, valid | dict.fromkeys(invalid)
    )


def test_strict_parsing_raises_on_malformed_input_but_allows_null(spark):
    assert_expression_results(
        spark,
        "string",
        lambda value: dates.parse_timestamp(value, strict=True),
        {None: None},
    )
    with pytest.raises(Exception, match="Unreadable time: pending"):
        assert_expression_results(
            spark,
            "string",
            lambda value: dates.parse_timestamp(value, strict=True),
            {"pending": None},
        )


def test_timestamp_arithmetic_ignores_dst(spark):
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.hour_start,
        {"2024-03-10 02:30:00": "2024-03-10 02:00:00"},
    )
    expected = {"2024-03-09 12:00": "2024-03-11 12:00:00"}
    assert_expression_results(
        spark, "timestamp_ntz", lambda ts: dates.add_days(ts, lit(2)), expected
    )


def test_months_since_ignores_day_of_month(spark):
    start_date = lit("2024-01-31").cast("date")
    expected = {"2024-01-01": 0, "2024-02-01": 1, "2025-01-01": 12}
    assert_expression_results(
        spark, "date", lambda day: dates.months_since(day, start_date), expected
    )


def test_half_up_and_half_even_rounding(spark):
    assert_expression_results(
        spark,
        "bigint",
        lambda total: numbers.rounded_percent(lit(1), total),
        {16: "6.3", 3: "33.3", 0: None},
    )
    assert_expression_results(
        spark,
        "bigint",
        lambda total: numbers.rounded_percent(lit(1), total, half_even=True),
        {16: "6.2"},
    )
    assert_expression_results(
        spark,
        "decimal(12,2)",
        lambda cost: numbers.money_ratio(cost, lit(2)),
        {"2.01": "1.01", "-2.01": "-1.01"},
    )


def test_finite_and_power_of_two(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.finite,
        {1.5: 1.5, math.nan: None, -math.inf: None, None: None},
    )
    assert_expression_results(
        spark,
        "int",
        numbers.power_of_two_floor,
        {-1: None, 0: 0, 1: 1, 7: 4, 8: 8, 2**31 - 1: 2**30},
    )


def test_chi_square_tail(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.chi_square_tail,
        {0.0: 1.0, 3.841458820694124: 0.05, 1e9: 0.0, None: None},
    )
