"""Edge cases for column expressions. The malformed values are synthetic."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col

from tillroll.functions.cells import (
    MISSING_TOKENS,
    cell_problem,
    missing_to_null,
    typed_cell,
)
from tillroll.functions.constraints import trim_excess_padding
from tillroll.functions.dates import compact_date, parse_load_date
from tillroll.functions.measures import discount_ratio, report_ratio
from tillroll.functions.text import is_blank, letters_only
from tillroll.model import MONEY_TYPE, Field

BAD_LOAD_DATES = [
    "20250230",
    "2025616",
    "2025-06-16",
    " 20250616",
    "20250616\n",
    "２0250616",
    "00000101",
    "",
]
CENTS = st.integers(1 - 10**10, 10**10 - 1)


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates an expression on the `cell` column and maps each input to its result."""
    return lambda inputs, expr: dict(
        frame(zip(inputs), "cell string").select("cell", expr).collect()
    )


@pytest.mark.parametrize(
    ("kind", "outcomes"),
    [
        (
            "int",
            {
                "2": "2",
                "+02.9": "2",
                "-2.9": "-2",
                "2147483647.9": "2147483647",
                "2147483648": "out_of_range",
                " 2": "not_a_number",
                "2\n": "not_a_number",
                "2.": "not_a_number",
                "1e3": "not_a_number",
                "٢": "not_a_number",
                "NaN": None,
                None: None,
            },
        ),
        (
            "bigint",
            {
                "-9223372036854775808": "-9223372036854775808",
                "9223372036854775808": "out_of_range",
                "0" * 50 + "7": "7",
            },
        ),
        (
            MONEY_TYPE,
            {
                "14.995": "15.00",
                "-14.995": "-15.00",
                "14.99" + "4" + "9" * 50: "14.99",
                "0" * 50 + "7": "7.00",
                "99999999.994": "99999999.99",
                "99999999.995": "out_of_range",
                "9" * 50: "out_of_range",
                ".5": "not_a_number",
            },
        ),
        (
            "date",
            {
                "2024-02-29": "2024-02-29",
                "2025-06-16T23:30-11:00": "2025-06-16",
                "2025-06-16 at\nnoon": "2025-06-16",
                "2025-02-29": "bad_date",
                "2025-6-1": "bad_date",
                "2025-06-16x": "bad_date",
                "0000-01-01": "bad_date",
            },
        ),
    ],
)
def test_cell_is_cast_or_reports_parse_error(evaluate, kind, outcomes):
    field = Field("cell", kind)
    assert (
        evaluate(
            outcomes, coalesce(cell_problem(field), typed_cell(field).cast("string"))
        )
        == outcomes
    )


def test_missing_to_null_matches_only_exact_tokens(evaluate):
    unchanged = {text: text for text in (" ", "na", "NA ", "none")}
    assert (
        evaluate([*MISSING_TOKENS, *unchanged], missing_to_null("cell"))
        == dict.fromkeys(MISSING_TOKENS) | unchanged
    )


def test_trims_only_spaces_beyond_max_length(evaluate):
    expected = {
        "é     ": "é  ",
        "é ": "é ",
        "abc\t": "abc\t",
        "abcd ": "abcd ",
        None: None,
    }
    assert (
        evaluate(expected, trim_excess_padding(Field("cell", "string", max_length=3)))
        == expected
    )


def test_load_date_must_be_valid_ascii_yyyymmdd(evaluate):
    assert parse_load_date("20240229") == date(2024, 2, 29)
    for text in BAD_LOAD_DATES:
        with pytest.raises(ValueError):
            parse_load_date(text)
    expected = dict.fromkeys(BAD_LOAD_DATES) | {"20240229": date(2024, 2, 29)}
    assert evaluate(expected, compact_date(col("cell"))) == expected


def test_is_blank_matches_unicode_whitespace(evaluate):
    expected = {
        "": True,
        " \t\n": True,
        "\u00a0\u0085\u3000": True,
        "\u200b": False,
        "\x1f": False,
        " a": False,
    }
    assert evaluate(expected, is_blank(col("cell"))) == expected


def test_letters_only_normalizes_names(evaluate):
    expected = {" d'Øsén-Š ": "dosens", "12": None}
    assert evaluate(expected, letters_only("cell")) == expected


@given(amounts=st.lists(st.tuples(CENTS, CENTS), min_size=200, max_size=200))
@example(
    amounts=[
        (57, 800),
        (-57, 800),
        (57, -800),
        (1, 0),
        (499_999, 9_999_980_001),
        (10**10 - 1, 1),
    ]
)
def test_discount_ratio_uses_exact_half_up_rounding(frame, amounts):
    rows = [
        (Decimal(discount) / 100, Decimal(price) / 100) for discount, price in amounts
    ]
    ratios_df = frame(
        rows, f"discount_applied {MONEY_TYPE}, original_price {MONEY_TYPE}"
    ).select("*", discount_ratio())
    for discount, price, ratio in ratios_df.collect():
        if not price:
            assert ratio is None
            continue
        basis_points = Fraction(discount) / Fraction(price) * 10_000
        assert ratio * 10_000 == math.trunc(
            basis_points + Fraction(1 if basis_points > 0 else -1, 2)
        )


def test_report_ratios_round_ties_to_even(frame):
    counts_df = frame(
        [(625, 100), (635, 100), (15, 100), (2, 3), (1, 0)], "part bigint, whole bigint"
    )
    ratios_df = counts_df.select(report_ratio(col("part"), col("whole")).cast("string"))
    assert [ratio for (ratio,) in ratios_df.collect()] == [
        "6.2",
        "6.4",
        "0.2",
        "0.7",
        None,
    ]
