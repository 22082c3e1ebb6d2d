"""End-to-end tests for every query, against its reference SQL or else its expected properties."""

import inspect
from bisect import bisect_left, bisect_right
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from salesmart.sql_specs import statements
from tests.support import assert_same_rows, run_reference_sql

PACKAGES = (
    "learning monitoring operators plans quality reports sources streaming".split()
)
QUERIES = {
    name: function
    for module in (
        import_module(f"salesmart.{package}.queries") for package in PACKAGES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
DATASETS = ["sample", "awkward", "empty"]


def parametrize_datasets(query_name):
    return pytest.mark.parametrize(
        ("query", "data"), [(query_name, dataset) for dataset in DATASETS]
    )


@pytest.fixture(scope="module")
def running(request, spark, data_dirs):
    """Submit the queries of all selected tests to a thread pool up front and yield their futures."""
    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(
                lambda name, dataset: QUERIES[name](
                    spark, data_dirs[dataset]
                ).toArrow(),
                *case,
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query, data):
    return running[query, data].result()


@pytest.fixture
def spec(data_dirs, data):
    return lambda name: run_reference_sql(data_dirs[data], name)


def assert_approx_quantile(estimate, values, quantile):
    values = sorted(values)
    assert estimate in values
    assert bisect_left(values, estimate) / len(values) <= quantile + 0.01
    assert bisect_right(values, estimate) / len(values) >= quantile - 0.01


def assert_approx_count(estimate, values):
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= (
        max(2, 0.05 * exact_count) if exact_count else 0
    )


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("query", [name for name in QUERIES if name in statements()])
def test_query_matches_reference_sql(query, result, spec):
    expected = spec(query)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@parametrize_datasets("write_clustered_orders")
def test_clustered_orders_are_complete_and_span_at_most_two_files_per_day(result, spec):
    assert_same_rows(result.drop_columns("file_count"), spec("orders_per_day"))
    assert set(result["file_count"].to_pylist()) <= {1, 2}


@parametrize_datasets("approx_rfm_scores")
def test_approx_rfm_scores_are_within_one_percent_of_exact_quintiles(result, spec):
    summary_cols = ["customer_id", "recency_days", "frequency", "monetary"]
    assert_same_rows(
        result.select(summary_cols), spec("customer_order_summary").select(summary_cols)
    )
    rows = result.to_pylist()
    score_measures = {
        "r_score": ("recency_days", -1),
        "f_score": ("frequency", 1),
        "m_score": ("monetary", 1),
    }
    for score_col, (measure_col, sign) in score_measures.items():
        pairs = sorted((sign * row[measure_col], row[score_col]) for row in rows)
        values = [value for value, _ in pairs]
        scores = [score for _, score in pairs]
        assert scores == sorted(scores) and len(set(pairs)) == len(set(values))
        for value, score in set(pairs):
            assert bisect_left(values, value) / len(rows) - 0.01 <= score / 5
            assert bisect_right(values, value) / len(rows) + 0.01 >= (score - 1) / 5
    segment_lookup = spec("segment_by_scores")
    assert all(
        row in segment_lookup.to_pylist()
        for row in result.select(segment_lookup.schema.names).to_pylist()
    )
    assert all(
        row["rfm_score"] == sum(row[score_col] for score_col in score_measures)
        for row in rows
    )


@parametrize_datasets("approx_unique_customers")
def test_approx_customer_counts_are_within_tolerance(result, spec):
    region_by_store = {
        row["store_id"]: row["region"] for row in spec("silver_stores").to_pylist()
    }
    customers_by_group = defaultdict(list)
    for line in spec("completed_lines").to_pylist():
        if (store_id := line["store_id"]) in region_by_store:
            customers_by_group["store", region_by_store[store_id], store_id].append(
                line["customer_id"]
            )
            customers_by_group["region", region_by_store[store_id], None].append(
                line["customer_id"]
            )
            customers_by_group["total", None, None].append(line["customer_id"])
    assert result.num_rows == len(customers_by_group)
    for row in result.to_pylist():
        customer_ids = customers_by_group.pop(
            (row["grain"], row["region"], row["store_id"])
        )
        assert row["line_count"] == len(customer_ids)
        assert_approx_count(row["customer_estimate"], customer_ids)


@parametrize_datasets("approx_basket_quantiles")
def test_approx_basket_quantiles_are_within_tolerance(result, spec):
    basket_totals = defaultdict(lambda: defaultdict(int))
    for line in spec("completed_lines").to_pylist():
        basket_totals[line["store_id"]][line["order_id"]] += line["line_total"]
    count_cols = ["store_id", "total_orders"]
    assert_same_rows(
        result.select(count_cols), spec("gold_store_kpis").select(count_cols)
    )
    for row in result.to_pylist():
        values = basket_totals[row["store_id"]].values()
        assert row["max_basket"] == max(values)
        for percentile in (25, 50, 75, 95):
            assert_approx_quantile(row[f"p{percentile}"], values, percentile / 100)


@parametrize_datasets("rfm_kmeans_segments")
def test_kmeans_matches_numpy_reference(result, spec):
    mart = spec("gold_customer_rfm").sort_by("customer_id")
    segment_cols = ["customer_id", "rfm_segment"]
    assert_same_rows(result.select(segment_cols), mart.select(segment_cols))
    if not mart.num_rows:
        return
    features = (
        mart.select(["recency_days", "frequency", "monetary"])
        .to_pandas()
        .to_numpy(float)
    )
    features[:, 1:] = np.log1p(features[:, 1:])
    features = (features - features.mean(0)) / features.std(0)
    cluster_names, assignments = np.unique(
        mart["rfm_segment"].to_pylist(), return_inverse=True
    )
    centroids = np.zeros((len(cluster_names), 3))
    iterations = 0
    changed = True
    while changed and iterations < 20:
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = features[assignments == cluster_id].mean(0)
        distances = np.linalg.norm(features[:, None] - centroids, axis=2)
        changed = (assignments != distances.argmin(1)).any()
        assignments = distances.argmin(1)
        iterations = iterations + 1

    actual = result.sort_by("customer_id").to_pydict()
    assert actual["cluster"] == cluster_names[assignments].tolist()
    assert actual["distance"] == pytest.approx(distances.min(1).tolist(), abs=1e-9)
    assert set(actual["rounds"]) == {iterations}


def compute_churn_features(spec, cutoff):
    start = pd.Timestamp(cutoff)
    end, start = (start + pd.DateOffset(months=3)).date(), start.date()
    lines_by_customer = defaultdict(list)
    for line in spec("completed_lines").to_pylist():
        lines_by_customer[line["customer_id"]].append(line)
    return {
        customer_id: (
            (start - max(line["order_date"] for line in history)).days,
            len({line["order_id"] for line in history}),
            sum(line["line_total"] for line in history),
            not any(start <= line["order_date"] < end for line in lines),
        )
        for customer_id, lines in lines_by_customer.items()
        if customer_id is not None
        and (history := [line for line in lines if line["order_date"] < start])
    }


@parametrize_datasets("lapse_risk_model")
def test_churn_model_scores_every_customer_with_purchases_before_cutoff(result, spec):
    rows = [tuple(row.values()) for row in result.to_pylist()]
    assert sorted((row[0], row[1:-1]) for row in rows) == sorted(
        compute_churn_features(spec, "2024-10-01").items()
    )
    assert all(0 <= row[-1] <= 1 for row in rows)


@pytest.mark.parametrize(("query", "data"), [("lapse_risk_model", "sample")])
def test_churn_model_beats_baselines_on_holdout_quarter(result, spec):
    scored_pdf = result.to_pandas()

    def roc_auc(score):
        positives = scored_pdf.lapsed.sum()
        negatives = (~scored_pdf.lapsed).sum()
        return (
            score.rank()[scored_pdf.lapsed].sum() - positives * (positives + 1) / 2
        ) / (positives * negatives)

    def brier_score(probability):
        return ((probability - scored_pdf.lapsed) ** 2).mean()

    training_churn_rate = np.mean(
        [row[-1] for row in compute_churn_features(spec, "2024-07-01").values()]
    )
    assert roc_auc(scored_pdf.lapse_probability) > roc_auc(scored_pdf.recency_days)
    assert brier_score(scored_pdf.lapse_probability) < brier_score(training_churn_rate)


@parametrize_datasets("product_demand_forecast")
def test_forecast_covers_every_product_with_sales_history(result, spec):
    catalog_ids = set(spec("silver_products")["product_id"].to_pylist())
    monthly_units = defaultdict(int)
    for line in spec("completed_lines").to_pylist():
        monthly_units[line["product_id"], f"{line['order_date']:%Y-%m}"] += line[
            "quantity"
        ]
    ids_with_history = {
        product_id for product_id, period in monthly_units if period < "2024-10"
    } & catalog_ids
    rows = [tuple(row.values()) for row in result.to_pylist()]
    assert sorted(row[:-1] for row in rows) == [
        (
            product_id,
            period,
            monthly_units[product_id, period],
            monthly_units[product_id, "2024-09"],
        )
        for product_id in sorted(ids_with_history)
        for period in ("2024-10", "2024-11", "2024-12")
    ]
    assert all(0 <= row[-1] < np.inf for row in rows)


@pytest.mark.parametrize(("query", "data"), [("product_demand_forecast", "sample")])
def test_forecast_beats_naive_baseline_on_holdout_quarter(result):
    forecast_pdf = result.to_pandas()
    model_error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    assert (
        model_error
        <= 0.8 * (forecast_pdf.baseline_units - forecast_pdf.actual_units).abs().sum()
    )


@parametrize_datasets("synthetic_order_lines")
def test_synthetic_lines_cover_every_order_with_catalog_products(result, spec):
    prices = {
        row["product_id"]: row["price"] for row in spec("silver_products").to_pylist()
    }
    lines = result.to_pylist()
    assert sorted(line["order_item_id"] for line in lines) == list(
        range(1, len(lines) + 1)
    )
    assert set(result["order_id"].to_pylist()) == set(
        spec("silver_orders")["order_id"].to_pylist()
    )
    assert all(
        95 <= 100 * line["unit_price"] / prices[line["product_id"]] <= 100
        for line in lines
    )
