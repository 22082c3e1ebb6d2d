from collections import Counter

import pytest
from pyspark.sql.types import StructType

from salesmart import model
from salesmart.operators.cleaning import get_current_records
from salesmart.sources import synthetic
from salesmart.sources.synthetic import SyntheticSource, generate_order_lines
from tests.support import rows_of


@pytest.fixture(scope="module")
def chain(spark):
    return SyntheticSource(spark, customers=4000, products=125, stores=30, orders=4000)


def assert_matches_weights(values, weights):
    expected = {
        value: weight / sum(weights.values()) for value, weight in weights.items()
    }
    actual = {value: count / len(values) for value, count in Counter(values).items()}
    assert actual == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("entity", model.ENTITIES, ids=lambda entity: entity.name)
def test_records_are_valid_and_have_contiguous_ids(chain, entity):
    bronze_df = chain.read(entity.bronze)
    assert (
        bronze_df.schema.simpleString()
        == StructType.fromDDL(entity.bronze_schema).simpleString()
    )
    ids = rows_of(get_current_records(bronze_df.dropna(), entity).select(entity.key))
    assert ids == [(i + 1,) for i in range(bronze_df.count())]


def test_products_have_distinct_names_and_markup_within_bounds(chain):
    products = chain.read("bronze_products").collect()
    assert len({product.name for product in products}) == 125
    for product in products:
        product_types, min_cost, max_cost = synthetic.CATEGORY_SPECS[product.category]
        assert (
            product.name.endswith(product_types)
            and min_cost <= product.cost <= max_cost
        )
        assert 1.29 < product.price / product.cost < 2.51


def test_store_state_belongs_to_its_region(chain):
    stores = chain.read("bronze_stores").collect()
    assert all(
        store.state in synthetic.STATES_BY_REGION[store.region] for store in stores
    )


def test_value_distributions_match_weights(chain):
    orders, lines = (
        chain.read(name).collect() for name in ("bronze_orders", "bronze_order_items")
    )
    order_sizes = Counter(line.order_id for line in lines).values()
    assert_matches_weights([order.status for order in orders], synthetic.STATUS_WEIGHTS)
    assert_matches_weights(
        [order.channel for order in orders], synthetic.CHANNEL_WEIGHTS
    )
    assert_matches_weights(list(order_sizes), synthetic.LINE_COUNT_WEIGHTS)
    assert_matches_weights(
        [int(100 * line.discount) for line in lines], synthetic.DISCOUNT_PCT_WEIGHTS
    )


@pytest.mark.usefixtures("many_partitions")
def test_order_lines_depend_on_seed_but_not_partitioning(chain):
    orders_df = chain.read("bronze_orders")
    products_df = chain.read("bronze_products")
    lines = rows_of(generate_order_lines(orders_df.coalesce(1), products_df))
    assert (
        rows_of(
            generate_order_lines(orders_df.repartition(5), products_df.repartition(3))
        )
        == lines
    )
    assert rows_of(generate_order_lines(orders_df, products_df, seed=7)) != lines
