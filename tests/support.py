"""Helpers for building input tables and comparing results."""

from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.model import INPUT_SCHEMAS
from salesmart.operators.frames import create_literal_df
from salesmart.sql_specs import build_standalone_sql

DEFAULT_DATE = date(2024, 3, 1)
DEFAULT_TIMESTAMP = datetime(2024, 3, 1, 12)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def make_order(
    order_id,
    seq,
    customer=1,
    store=1,
    day=DEFAULT_DATE,
    status="completed",
    at=DEFAULT_TIMESTAMP,
):
    return order_id, customer, store, day, status, "web", seq, at


def line(
    item_id,
    seq,
    order=1,
    product=1,
    quantity=1,
    price="10.00",
    discount="0",
    at=DEFAULT_TIMESTAMP,
):
    return (
        item_id,
        order,
        product,
        quantity,
        to_decimal(price),
        to_decimal(discount),
        seq,
        at,
    )


def product(
    product_id, seq, category="Sports", cost="5.00", price="10.00", at=DEFAULT_TIMESTAMP
):
    return (
        product_id,
        "Ball",
        category,
        "Brand",
        to_decimal(cost),
        to_decimal(price),
        seq,
        at,
    )


def make_customer(customer_id, seq, email="someone@mail.example", age=30):
    # The personal details are synthetic test data.
    return (
        customer_id,
        "Some One",
        email,
        "Town",
        "QA",
        DEFAULT_DATE,
        "Standard",
        age,
        seq,
        DEFAULT_TIMESTAMP,
    )


def store(store_id, seq):
    return store_id, "Shop", "Town", "QA", "Coast", DEFAULT_DATE, seq, DEFAULT_TIMESTAMP


def to_decimal(value):
    return None if value is None else Decimal(value)


class InMemorySource:
    """An input source backed by lists of rows. Omitted tables are read as empty."""

    def __init__(self, spark, **tables):
        self.spark = spark
        self.tables = tables

    def read(self, name):
        return create_literal_df(
            self.spark, self.tables.get(name, []), INPUT_SCHEMAS[name]
        )


def write_tables(folder, tables):
    """Write every input table as Parquet and return the folder path."""
    for name, spark_ddl in INPUT_SCHEMAS.items():
        with duckdb.connect() as connection:
            duckdb_ddl = spark_ddl.replace("`", '"').replace(
                "timestamp_ntz", "timestamp"
            )
            connection.sql(f"CREATE TABLE shape ({duckdb_ddl})")
            schema = pa.table(connection.table("shape")).schema
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_reference_sql(data_dir, name):
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                parquet_path = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(parquet_path)).create_view(path.stem)
        return pa.table(connection.sql(build_standalone_sql(name)))


def ordered(rows):
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: list(map(sort_key, row)))


def rows_of(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return ordered(row.values() for row in table.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order: floats within a tolerance, other values exactly."""
    approx_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in rows_of(expected)
    ]
    assert rows_of(actual) == approx_rows


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, after AQE re-optimization."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopping(target, method_name, when=lambda *args, **kwargs: True, after=0):
    """Patch a method to raise ``SimulatedJobFailure`` and assert that the block fails with it.

    Only calls matching ``when`` fail, and the first ``after`` matching calls run normally.
    """
    original_method = getattr(target, method_name)
    call_counter = count()

    def failing_method(*args, **kwargs):
        if when(*args, **kwargs) and next(call_counter) >= after:
            raise SimulatedJobFailure("stopped on purpose")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(target, method_name, failing_method)
        yield
