"""Small test cases with expected results calculated by hand, independently of the reference SQL."""

from datetime import date

import pytest
from salesmart.operators.frames import create_literal_df
from salesmart.operators.star import StarSchema
from salesmart.reports.products import margin_box_plot
from salesmart.reports.revenue import monthly_growth
from salesmart.reports.sales import revenue_cube
from tests.support import (
    InMemorySource,
    line,
    make_order,
    ordered,
    product,
    rows_of,
    store,
)


def test_growth_skips_missing_months_and_is_null_for_zero_baseline(spark):
    rows = [(1, "A", 100), (2, "B", 0), (3, "A", 150), (3, "B", 50)]
    schema = "year int, month int, category string, gross_revenue int"
    mart_df = create_literal_df(spark, [(2024, *row) for row in rows], schema)
    assert rows_of(monthly_growth(mart_df)) == [
        ("category", "A", "2024-01", 100, None, None),
        ("category", "A", "2024-03", 150, 100, 50.0),
        ("category", "B", "2024-02", 0, None, None),
        ("category", "B", "2024-03", 50, 0, None),
        ("total", None, "2024-01", 100, None, None),
        ("total", None, "2024-02", 0, 100, -100.0),
        ("total", None, "2024-03", 200, 0, None),
    ]


def test_margin_on_iqr_fence_is_whisker_and_beyond_fence_is_outlier(spark):
    # Margins of 24.9, 40, 45, 50 and 65 percent put the IQR fences at 25 and 65.
    costs = ["75.10", "60.00", "55.00", "50.00", "35.00"]
    source = InMemorySource(
        spark,
        bronze_products=[
            product(n, n, cost=cost, price="100.00") for n, cost in enumerate(costs)
        ],
        bronze_orders=[make_order(1, 1)],
        bronze_order_items=[line(n, n, product=n, price="100.00") for n in range(5)],
    )
    box_plot_df = margin_box_plot(StarSchema.from_bronze(source).product_mart)
    assert rows_of(box_plot_df) == [("Sports", 5, 40.0, 45.0, 50.0, 40, 65, 1)]


def test_multi_category_order_is_counted_once_in_cube_totals(spark):
    source = InMemorySource(
        spark,
        bronze_stores=[store(1, 1)],
        bronze_products=[product(1, 1), product(2, 2, category=None)],
        bronze_orders=[
            make_order(1, 1),
            make_order(2, 2, day=date(2023, 5, 1)),
            make_order(3, 3, customer=None),
        ],
        bronze_order_items=[
            line(1, 1),
            line(2, 2, product=2),
            line(3, 3, 2),
            line(4, 4, 3),
        ],
    )
    groups = [
        ([], None, None, 3, 1, 4),
        (["year"], 2023, None, 1, 1, 1),
        (["year"], 2024, None, 2, 1, 3),
        (["category"], None, "Sports", 3, 1, 3),
        (["category"], None, None, 1, 1, 1),
        (["year", "category"], 2023, "Sports", 1, 1, 1),
        (["year", "category"], 2024, "Sports", 2, 1, 2),
        (["year", "category"], 2024, None, 1, 1, 1),
    ]
    expected = [
        (grain or "total", year, region, category, orders, customers, units, 10 * units)
        for group_cols, year, category, orders, customers, units in groups
        for region, region_cols in ((None, []), ("Coast", ["region"]))
        for grain in [
            ",".join(
                sorted(
                    group_cols + region_cols, key=["year", "region", "category"].index
                )
            )
        ]
    ]
    star = StarSchema.from_bronze(source)
    assert rows_of(revenue_cube(star.lines, star.products, star.stores)) == ordered(
        expected
    )
