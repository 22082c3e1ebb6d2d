from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import formatting, retail
from salesmart.functions.arithmetic import rounded_ratio
from salesmart.functions.parsing import strict_cast
from salesmart.operators.calendar import build_calendar
from salesmart.operators.frames import create_literal_df


def evaluate_expression(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-400, 10**15)), min_size=1
    ),
    st.integers(0, 2),
)
@example([(1, 2), (-1, 2), (5, 0), (10**15 - 1, 2 * 10**15), (201, -2)], 2)
def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark, pairs, scale):
    def expected_ratio(cents, divisor):
        scaled_quotient = Fraction(cents, 100 * divisor) * 10**scale
        return Decimal(
            int(scaled_quotient + Fraction(1 if scaled_quotient > 0 else -1, 2))
        ).scaleb(-scale)

    rows = [(Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs]
    actual = evaluate_expression(
        spark, rounded_ratio("a", "b", scale), "a decimal(28,2), b bigint", rows
    )
    assert actual == [
        expected_ratio(cents, divisor) if divisor else None for cents, divisor in pairs
    ]


@pytest.mark.parametrize(
    ("price", "quantity", "discount", "total"),
    [
        ("80.00", 3, "0.15", "204.00"),
        ("2.01", 1, "0.50", "1.01"),
        ("5.35", 1, "0.50", "2.68"),
        ("9.99", 7, "1.00", "0.00"),
        ("9999999999.99", 999_999, "0.01", "9899990099990100.01"),
    ],
)
def test_line_totals_are_exact(spark, price, quantity, discount, total):
    schema = "unit_price decimal(12,2), quantity bigint, discount decimal(4,2)"
    row = Decimal(price), quantity, Decimal(discount)
    assert evaluate_expression(spark, retail.line_total(), schema, [row]) == [
        Decimal(total)
    ]


def test_price_band_bounds_are_inclusive(spark):
    rows = [
        (Decimal(price), Decimal(10)) for price in ("9.48", "9.49", "10.01", "10.02")
    ]
    schema = "unit_price decimal(12,2), list_price decimal(12,2)"
    assert evaluate_expression(spark, retail.price_band_side(), schema, rows) == [
        "below",
        None,
        None,
        "above",
    ]


def test_rfm_segment_covers_all_score_combinations(spark):
    scores = list(product(range(1, 6), repeat=3))
    labels = evaluate_expression(
        spark, retail.rfm_segment(), "r_score int, f_score int, m_score int", scores
    )
    min_scores = dict(zip(reversed(labels), reversed(scores), strict=True))
    assert {
        label: (count, min_scores[label]) for label, count in Counter(labels).items()
    } == {
        "Champions": (20, (4, 4, 1)),
        "Loyal": (25, (3, 3, 1)),
        "Recent": (20, (4, 1, 1)),
        "Frequent": (20, (1, 4, 1)),
        "Big Spenders": (16, (1, 1, 4)),
        "At Risk": (12, (1, 1, 1)),
        "Needs Attention": (12, (1, 3, 1)),
    }


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            {"-7": -7, "007": 7},
            ["", " 1", "1\n", "+1", "1.0", "1e3", str(2**63), "٣"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01", "2024"],
        ),
        (
            "decimal(4,2)",
            {"0.5": Decimal("0.50"), "-3": Decimal(-3)},
            ["100", ".5", "NaN", "1,5"],
        ),
    ],
)
def test_strict_cast_accepts_only_expected_format(spark, data_type, good, bad):
    rows = [[text] for text in [*good, *bad]]
    actual = evaluate_expression(
        spark, strict_cast(F.col("text"), data_type), "text string", rows
    )
    assert actual == [*good.values(), *[None] * len(bad)]


@pytest.mark.parametrize(
    ("render", "texts"),
    [
        (
            formatting.whole_dollars,
            {"1234.50": "$1,234", "-1235.50": "$-1,236", "-0.40": "$-0"},
        ),
        (formatting.dollars_and_cents, {"1234.5": "$1,234.50", "0.05": "$0.05"}),
        (formatting.grouped, {"9007199254740993": "9,007,199,254,740,993"}),
        (formatting.percentage, {"-3": "-3.0%", "0": "0.0%", "-12345.6": "-12345.6%"}),
        (formatting.days, {"42": "42 days"}),
    ],
)
def test_formatters_render_numbers_and_preserve_nulls(spark, render, texts):
    rows = [[None], *([Decimal(value)] for value in texts)]
    assert evaluate_expression(spark, render("x"), "x decimal(18,2)", rows) == [
        None,
        *texts.values(),
    ]


def test_calendar_matches_standard_library(spark):
    days = [date(2020, 12, 25) + timedelta(offset) for offset in range(1500)]
    rows = build_calendar(spark, days[0], days[-1]).collect()
    assert [row.date for row in rows] == days
    for day, row in zip(days, rows, strict=True):
        assert f"{row.date_id} {row.month_name} {row.day_name}" == f"{day:%Y%m%d %B %A}"
        assert (row.week_of_year, row.day_of_week + 1) == day.isocalendar()[1:]
        assert row.is_weekend == row.day_name.startswith("S")
