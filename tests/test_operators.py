from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES
from salesmart.operators.calendar import with_calendar_flag, with_calendar_month
from salesmart.operators.changes import (
    count_changes,
    compute_change_feed,
    with_changes_applied,
)
from salesmart.operators.cleaning import (
    deduplicate_and_validate,
    get_current_records,
    get_rejected_records,
)
from salesmart.operators.frames import create_literal_df
from salesmart.operators.star import StarSchema
from tests.support import (
    InMemorySource,
    make_customer,
    line,
    make_order,
    ordered,
    product,
    rows_of,
    store,
)

# Boundary-value records for each entity, paired with the validation rules they violate.
BOUNDARY_CASES = {
    CUSTOMERS: [
        (make_customer(1, 1, age=18), ""),
        (make_customer(2, 2, age=100), ""),
        (make_customer(3, 3, age=17), "age"),
        (make_customer(4, 4, age=101), "age"),
        (make_customer(5, 5, email="mail.example"), "email"),
        (make_customer(None, 6, email=None, age=None), "customer_id,email,age"),
    ],
    PRODUCTS: [
        (product(1, 1, cost="0.01", price="0.02", category=None), ""),
        (product(2, 2, cost="0.00"), "cost"),
        (product(3, 3, cost="10.00"), "price"),
        (product(4, 4, cost=None), "cost,price"),
    ],
    STORES: [(store(0, 1), ""), (store(None, 2), "store_id")],
    ORDERS: [
        (make_order(1, 1, customer=None, store=None, status="cancelled"), ""),
        (make_order(2, 2, status="Completed"), "status"),
        (make_order(3, 3, status="returned "), "status"),
        (make_order(4, 4, day=None, status=None), "order_date,status"),
    ],
    ORDER_ITEMS: [
        (line(1, 1, order=None, product=None, discount="1.00"), ""),
        (line(2, 2, discount="1.01"), "discount"),
        (line(3, 3, discount="-0.01"), "discount"),
        (
            line(4, 4, quantity=0, price="0.00", discount=None),
            "quantity,unit_price,discount",
        ),
    ],
}


@pytest.mark.parametrize("entity", BOUNDARY_CASES, ids=lambda entity: entity.name)
def test_each_record_is_valid_or_rejected_with_violated_rules(spark, entity):
    cases = BOUNDARY_CASES[entity]
    bronze_df = create_literal_df(
        spark, [record for record, _ in cases], entity.bronze_schema
    )
    valid_rows = [
        (row.source_seq, "") for row in get_current_records(bronze_df, entity).collect()
    ]
    rejected_rows = rows_of(
        get_rejected_records(bronze_df, entity).select("source_seq", "broken_rules")
    )
    assert sorted(valid_rows + rejected_rows) == [
        (record[-2], rules) for record, rules in cases
    ]


def test_newer_invalid_record_drops_key_only_when_deduplicating_before_validation(
    spark,
):
    versions = [(5, "completed"), (5, "completed"), (3, "returned"), (9, "unpaid")]
    records = [make_order(1, seq, status=status) for seq, status in versions]
    bronze_df = create_literal_df(spark, records, ORDERS.bronze_schema)
    assert rows_of(get_current_records(bronze_df, ORDERS).select("source_seq")) == [
        (5,)
    ]
    strict_df = deduplicate_and_validate(
        bronze_df, ["order_id"], ["order_date"], ["source_seq"], ORDERS.rules.values()
    )
    assert strict_df.isEmpty()


@pytest.fixture(scope="module")
def small_star(spark):
    return StarSchema.from_bronze(
        InMemorySource(
            spark,
            bronze_customers=[make_customer(1, 1), make_customer(2, 2, age=5)],
            bronze_products=[product(1, 1, cost="6.00")],
            bronze_stores=[store(1, 1)],
            bronze_orders=[
                make_order(1, 1, day=date(2024, 3, 5)),
                make_order(2, 2, customer=2),
                make_order(3, 3, customer=None),
                make_order(4, 4),
                make_order(5, 5, customer=9, day=date(2024, 3, 9), status="cancelled"),
            ],
            bronze_order_items=[
                line(1, 1, quantity=3),
                line(2, 2, discount="1.00"),
                line(3, 3, order=2, price="10.01"),
                line(4, 4, order=3, product=8),
                line(5, 5, order=5),
            ],
        )
    )


def test_store_mart_counts_orders_with_lines_and_non_null_customers(small_star):
    metrics = small_star.store_mart.first()[-4:]
    assert metrics == (3, 2, Decimal("50.01"), Decimal("16.67"))


def test_product_mart_includes_cost_of_fully_discounted_lines(small_star):
    metrics = small_star.product_mart.first()[-5:]
    assert metrics == (2, 5, Decimal("40.01"), Decimal("10.01"), Decimal("33.3"))


def test_unmatched_customers_and_cancelled_orders_affect_rfm_scores_but_add_no_rows(
    small_star,
):
    mart_df = small_star.customer_mart.drop("full_name", "email", "bronze_segment")
    assert rows_of(mart_df) == [
        (1, 5, 1, Decimal("30.00"), 3, 2, 3, 8, "Needs Attention")
    ]


def test_duplicate_calendar_dates_do_not_fan_out_sales(spark):
    duplicate_date, unique_date, missing_date = (
        date(2024, 3, day) for day in (1, 2, 3)
    )
    days = [
        (duplicate_date, 2024, 3, "March"),
        (duplicate_date, 2024, 3, "MARCH"),
        (unique_date, 2024, 3, "March"),
    ]
    calendar_df = create_literal_df(
        spark, days, "date date, year int, month int, month_name string"
    )
    sales_df = create_literal_df(
        spark, [[duplicate_date], [unique_date], [missing_date]], "order_date date"
    )
    assert (
        rows_of(with_calendar_month(sales_df, calendar_df).select("month_name"))
        == [("MARCH",)] * 2
    )
    assert rows_of(with_calendar_flag(sales_df, calendar_df)) == [
        (duplicate_date, True),
        (unique_date, True),
        (missing_date, False),
    ]


SNAPSHOT_STRATEGY = st.dictionaries(
    st.none() | st.integers(0, 5), st.sampled_from([None, "", "a", "A"])
)


@settings(max_examples=6, deadline=None, database=None)
@given(SNAPSHOT_STRATEGY, SNAPSHOT_STRATEGY)
def test_applying_change_feed_yields_new_snapshot_idempotently(spark, before, after):
    schema = "id int, text string"
    old_df, new_df = (
        create_literal_df(spark, snapshot.items(), schema)
        for snapshot in (before, after)
    )
    changes_df = compute_change_feed(old_df, new_df, ["id"]).checkpoint()
    applied_df = with_changes_applied(old_df, changes_df, ["id"])
    assert rows_of(applied_df) == ordered(after.items())
    assert rows_of(with_changes_applied(applied_df, changes_df, ["id"])) == ordered(
        after.items()
    )
    assert changes_df.count() == len(before.items() ^ after.items())
    assert count_changes(old_df, new_df, ["id"]).first().unchanged == len(
        before.items() & after.items()
    )
