"""Test cell parsing and decimal arithmetic. The malformed values are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest

from milekeeper.errors import SchemaError
from milekeeper.functions import amounts, cells
from milekeeper.operators.conversion import normalize_headers


def apply_cell_rule(spark, rule, values):
    df = spark.createDataFrame([(value,) for value in values], "`a cell` string")
    return dict(df.select("`a cell`", rule("a cell")).collect())


def test_text_nulls_all_missing_tokens_before_trim_and_a_subset_after(spark):
    expected = {
        **dict.fromkeys([*cells.MISSING_TOKENS, None, " nan ", "\tNone", "\xa0\u3000"]),
        " NA ": "NA",
        "NONE": "NONE",
        "\t007\r\n": "007",
        "\u2003é  é\x85": "é  é",
        "~": "~",
        "\x1fx\u200b": "\x1fx\u200b",
    }
    assert apply_cell_rule(spark, cells.text, expected) == expected


def test_whitespace_matches_unicode_definition():
    spaces = {chr(code) for code in range(0x110000) if chr(code).isspace()}
    assert set(cells.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_number_parsing(spark):
    expected = {
        "12.0": 12,
        "+07": 7,
        ".5": Decimal("0.5"),
        "\xa05.\n": 5,
        "1E-3": Decimal("0.001"),
        "-0": 0,
        "0.00000000005": Decimal("1e-10"),
        "-0.00000000005": Decimal("-1e-10"),
        "999999999999999999": 10**18 - 1,
        "1e00000000002": 100,
        "0e50": 0,
        "7e-99999999999": 0,
    }
    invalid_values = [
        "1e18",
        "1e2147483647",
        "999999999999999999.99999999995",
        "inf",
        "NaN",
        "1d",
    ]
    expected |= dict.fromkeys(
        [*invalid_values, "１２", "\x015", "1,000", "1 0", ".", "1.2.3", ".e5", ""]
    )
    assert apply_cell_rule(spark, cells.number, expected) == expected


def test_short_number_parses_only_plain_values_that_cast_losslessly(spark):
    accepted = ["0", "7", "007", "99999", "99999.999", "5.", "0.125"]
    rejected = [
        "100000",
        "0.1255",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.5\n",
        "1e2",
        "１",
        ".",
        "x",
        "",
        None,
    ]
    expected = {text: Decimal(text) for text in accepted} | dict.fromkeys(rejected)
    assert apply_cell_rule(spark, cells.short_number, expected) == expected


def test_whole_number_preserves_bigint_precision(spark):
    expected = {
        "12.0": 12,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "12.00000000001": 12,
        **dict.fromkeys(
            ["12.5", "9223372036854775808", "-9223372036854775809", "inf", "0x2A", ""]
        ),
    }
    assert apply_cell_rule(spark, cells.whole_number, expected) == expected


def test_number_parsing_matches_python_on_random_text(spark):
    def parse_decimal(text):
        text = text.strip(" \xa0")
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            if Decimal(text).copy_abs() < 10**18:
                return Decimal(text).quantize(
                    Decimal("1e-10"), ROUND_HALF_UP, Context(prec=40)
                )
        return None

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("00011559..eE+-- \xa0", k=rng.randint(1, 9)))
        for _ in range(9000)
    }
    assert apply_cell_rule(spark, cells.number, texts) == {
        text: parse_decimal(text) for text in texts
    }


def test_month_start_is_null_for_out_of_range_year_or_month(spark):
    year_months = [
        (2018, 2),
        (1678, 1),
        (2018, 0),
        (2018, 13),
        (2018, 101),
        (2262, 1),
        (2**40, 1),
    ]
    df = spark.createDataFrame([*year_months, (None, 1)], "y bigint, m bigint")
    month_starts = [
        start for (start,) in df.select(cells.month_start("y", "m")).collect()
    ]
    assert month_starts == [date(2018, 2, 1), date(1678, 1, 1), *[None] * 6]


def test_date_parsing_is_strict(spark):
    invalid_values = [
        "2023-02-29",
        "2023-2-01",
        "2023-02-01T00",
        "2023",
        "1677-12-31",
        "NA",
        None,
    ]
    expected = {" 2024-02-29\n": date(2024, 2, 29), **dict.fromkeys(invalid_values)}
    assert apply_cell_rule(spark, cells.date, expected) == expected


def test_date_parsing_with_custom_format(spark):
    expected = {"5/17/2018": date(2018, 5, 17), "2018-05-17": None, "2/30/2018": None}
    assert (
        apply_cell_rule(spark, lambda column: cells.date(column, "M/d/yyyy"), expected)
        == expected
    )


def test_cleaning_rounds_half_to_even(spark):
    texts = ["0.125", "0.135", "1.015", "-2.345", "9999999999.995"]
    df = spark.createDataFrame([(Decimal(text),) for text in texts], "x decimal(28,10)")
    rounded = df.select(amounts.round_half_even("x", 2, "decimal(12,2)")).collect()
    assert [str(value) for (value,) in rounded] == [
        "0.12",
        "0.14",
        "1.02",
        "-2.34",
        "None",
    ]


def test_ratio_avoids_double_rounding(spark):
    def compute_expected_ratio(dividend, divisor):
        cents = Fraction(dividend * 100, divisor)
        return Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))) / 100

    just_below_midpoint = (5 * 10**15 - 1, 10**18)
    pairs = [(1, 8), (-1, 8), (1, -8), (2, 3), (0, 5), (10**18, 3), just_below_midpoint]
    df = spark.createDataFrame([*pairs, (1, 0)], "n bigint, d bigint")
    ratios = [
        ratio
        for (ratio,) in df.select(
            amounts.ratio("n", "d", amounts.WIDE_DECIMAL_TYPE)
        ).collect()
    ]
    assert ratios == [*[compute_expected_ratio(*pair) for pair in pairs], None]


def test_headers_are_normalized(spark):
    df = spark.sql("SELECT 1, 2, 3, 4").toDF(
        " Total--Flights ", "CLV ($)", "postalCode", "Réf."
    )
    assert normalize_headers(df).columns == [
        "total_flights",
        "clv",
        "postalcode",
        "r_f",
    ]


@pytest.mark.parametrize("headers", [("City", "city "), ("City", "#")])
def test_duplicate_or_empty_normalized_headers_are_rejected(spark, headers):
    with pytest.raises(SchemaError):
        normalize_headers(spark.sql("SELECT 1, 2").toDF(*headers))
