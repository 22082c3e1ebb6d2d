from datetime import date
from decimal import Decimal

import pytest

from salesmart.learning.clusters import refine_segments
from salesmart.learning.demand import forecast
from salesmart.learning.lapse import build_churn_dataset, fit_churn_model
from salesmart.learning.queries import (
    PREDICTION_CUTOFF,
    lapse_risk_model,
    product_demand_forecast,
)
from salesmart.operators.frames import create_literal_df
from tests.awkward_chain import generate_edge_case_tables
from tests.support import assert_same_rows, line, make_order, rows_of, write_tables

MART_SCHEMA = (
    "customer_id int, rfm_segment string, recency_days int, frequency int, monetary int"
)
MONTHLY_SCHEMA = "product_id int, family bigint, age int, units bigint"


def test_cluster_ties_are_broken_by_name(spark):
    mart_df = create_literal_df(
        spark, [(1, "Recent", 5, 2, 9), (2, "Loyal", 5, 2, 9)], MART_SCHEMA
    )
    assert rows_of(refine_segments(mart_df).drop("rfm_segment")) == [
        (1, "Loyal", 0.0, 2),
        (2, "Loyal", 0.0, 2),
    ]


def test_mislabelled_customer_is_reassigned_to_nearest_cluster(spark):
    recencies = [("Recent", 1), ("Recent", 3), ("Recent", 99), ("At Risk", 101)]
    mart_df = create_literal_df(
        spark, [(i, *pair, 1, 1) for i, pair in enumerate(recencies)], MART_SCHEMA
    )
    assignments = refine_segments(mart_df).orderBy("customer_id").collect()
    assert [row.cluster for row in assignments] == [
        "Recent",
        "Recent",
        "At Risk",
        "At Risk",
    ]
    assert [row.distance for row in assignments] == pytest.approx([1 / 2402**0.5] * 4)


def test_single_class_training_data_yields_smoothed_churn_rate(spark):
    schema = "customer_id int, order_date date, order_total decimal(18,2)"
    baskets_df = create_literal_df(
        spark, [(n, date(2024, 1, 1), Decimal(5)) for n in (1, 2)], schema
    )
    training_df = build_churn_dataset(baskets_df, PREDICTION_CUTOFF)
    assert rows_of(training_df.select(fit_churn_model(training_df))) == [(0.75,)] * 2


def test_new_product_forecast_uses_category_seasonality(spark):
    november_peak_rows = [
        (1, 7, age, 3000 if age % 12 == 11 else 1000) for age in range(2, 25)
    ]
    monthly_df = create_literal_df(
        spark, [*november_peak_rows, (1, 7, 1, 990), (2, 7, 1, 10)], MONTHLY_SCHEMA
    )
    assert rows_of(
        forecast(monthly_df, PREDICTION_CUTOFF).filter("product_id = 2")
    ) == [
        (2, "2024-10", 10.0),
        (2, "2024-11", 30.0),
        (2, "2024-12", 10.0),
    ]


def test_forecast_is_flat_with_less_than_a_year_of_history(spark):
    monthly_df = create_literal_df(
        spark, [(1, 7, 1, 40), (1, 7, 2, 40)], MONTHLY_SCHEMA
    )
    assert (
        rows_of(forecast(monthly_df, PREDICTION_CUTOFF).select("forecast_units"))
        == [(40.0,)] * 3
    )


@pytest.mark.parametrize(
    ("query", "outcome"),
    [(lapse_risk_model, "lapsed"), (product_demand_forecast, "actual_units")],
)
def test_holdout_sales_change_labels_without_leaking_into_predictions(
    spark, data_dirs, tmp_path, query, outcome
):
    tables = generate_edge_case_tables()
    for n in range(10_000, 10_040):
        tables["bronze_orders"].append(
            make_order(n, n, customer=n % 40, day=PREDICTION_CUTOFF)
        )
        tables["bronze_order_items"].append(
            line(n, n, order=n, product=n % 30, quantity=500)
        )
    before_df = query(spark, data_dirs["awkward"])
    after_df = query(spark, write_tables(tmp_path, tables))
    assert rows_of(after_df.select(outcome)) != rows_of(before_df.select(outcome))
    assert_same_rows(after_df.drop(outcome), before_df.drop(outcome))
