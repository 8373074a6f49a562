"""Tests for cell cleaning and strict parsing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from biotarn.functions import cells
from tests.support import by_hand
from tests.support.odd_lake import EDGE_CASE_DATES, EDGE_CASE_NUMBERS, EDGE_CASE_STRINGS

EDGE_CASE_CELLS = (
    EDGE_CASE_STRINGS
    + EDGE_CASE_NUMBERS
    + EDGE_CASE_DATES
    + ["1804-02-29", "0000-01-01", "1801-05-06\n"]
)


@pytest.mark.parametrize(
    ("expression", "rule"),
    [
        (cells.clean, by_hand.clean),
        (cells.parse_number, by_hand.number),
        (cells.parse_date, by_hand.day),
    ],
)
def test_edge_cases_match_reference_implementation(evaluate, expression, rule):
    assert evaluate(expression, EDGE_CASE_CELLS) == {
        cell: rule(cell) for cell in EDGE_CASE_CELLS
    }


def test_parse_integer_requires_ascii_digits_in_int32_range(evaluate):
    expected = {
        "+7": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        " 1": None,
        "١": None,
    }
    assert evaluate(cells.parse_integer, expected) == expected


def test_parse_rounded_uses_decimal_rounding_half_away_from_zero(evaluate):
    expected = {
        "1.005": 1.01,
        "2.675": 2.68,
        "-0.125": -0.13,
        "1.00499999999999999999": 1.0,
        "5e-3": 0.01,
    }
    expected |= {"1e-400": 0.0, "1e300": 1e300, "1,5": None}
    assert evaluate(lambda text: cells.parse_rounded(text, 2), expected) == expected


def test_add_days_returns_null_for_out_of_range_dates(evaluate):
    start = F.to_date(F.lit("0001-01-02"))
    expected = {-1: datetime.date(1, 1, 1), -2: None, 4_000_000: None}
    assert evaluate(lambda days: cells.add_days(start, days), expected) == expected
