"""Tests for lenient price parsing and strict threshold parsing."""

from itertools import product

import pytest

from footfall.functions.prices import (
    LONG_MAX,
    LONG_MIN,
    lenient_long,
    parse_threshold,
    price_text,
    price_treatment,
    threshold_of,
)
from tests import plain
from tests.support import evaluate_expression

VALID_THRESHOLDS = {
    "50000": 50_000,
    "+007": 7,
    "-0": 0,
    str(LONG_MAX): LONG_MAX,
    str(LONG_MIN): LONG_MIN,
}
INVALID_THRESHOLDS = [
    None,
    "",
    " 5",
    "5\n",
    "5.0",
    "1e3",
    "5_000",
    "50,000",
    "５",
    str(LONG_MAX + 1),
]


def test_lenient_price_parsing(spark):
    expected = {
        None: None,
        "12000": 12_000,
        " 7\t": 7,
        "12.9": 12,
        "-12.9": -12,
        "49999.999999999999999999": 49_999,
        "9007199254740993": 9_007_199_254_740_993,
        "1e3": 1_000,
        "0" * 40 + "5": 5,
        "0." + "0" * 40 + "5e42": 50,
        "1e99999999999999999999": LONG_MAX,
        "-1e30": LONG_MIN,
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
        **dict.fromkeys(
            [
                "",
                "abc",
                "NaN",
                "Infinity",
                "50,000",
                "5 0",
                "$5",
                "５",
                "\u00a05",
                "0x10",
                "5d",
            ],
            0,
        ),
    }
    assert evaluate_expression(spark, expected, lenient_long) == expected


def test_decimal_formats_match_reference_parser(spark):
    integer_parts = [
        "",
        "0",
        "007",
        "49999",
        str(LONG_MAX),
        str(LONG_MAX + 1),
        str(LONG_MAX + 2),
    ]
    combinations = product(
        ["", "+", "-", " -"],
        integer_parts,
        ["", ".", ".0", ".059"],
        ["", "e", "e0", "E+2", "e-3", "e19", " "],
    )
    inputs = list(map("".join, combinations))
    assert evaluate_expression(spark, inputs, lenient_long) == {
        text: plain.parse_price(text) for text in inputs
    }


def test_parses_json_values_as_prices(spark):
    expected = {
        None: (None, "missing"),
        '"007"': (7, "plain"),
        "7": (7, "converted"),
        '" 7"': (7, "converted"),
        '"7.00"': (7, "converted"),
        "1.5e1": (15, "converted"),
        '"0.5"': (0, "truncated"),
        "1e19": (LONG_MAX, "clamped"),
        f'"{LONG_MAX}.5"': (LONG_MAX, "truncated"),
        "true": (1, "defaulted"),
        '"true"': (0, "defaulted"),
        "null": (0, "defaulted"),
        "[7]": (0, "defaulted"),
    }
    prices = evaluate_expression(
        spark, expected, lambda col: lenient_long(price_text(col))
    )
    treatments = evaluate_expression(spark, expected, price_treatment)
    assert {value: (prices[value], treatments[value]) for value in expected} == expected


@pytest.mark.parametrize("text", INVALID_THRESHOLDS)
def test_parse_threshold_rejects_invalid_long(text):
    with pytest.raises(ValueError, match="64-bit integer"):
        parse_threshold(text)


def test_scalar_and_column_threshold_parsers_match(spark):
    assert {
        text: parse_threshold(text) for text in VALID_THRESHOLDS
    } == VALID_THRESHOLDS
    assert evaluate_expression(
        spark, [*VALID_THRESHOLDS, *INVALID_THRESHOLDS], threshold_of
    ) == VALID_THRESHOLDS | dict.fromkeys(INVALID_THRESHOLDS)
