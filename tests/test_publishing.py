"""Tests for column masking and the serving database. All personal data is synthetic."""

from decimal import Decimal

import pytest

from salesmart.model import CUSTOMER_MART, CUSTOMERS, Table
from salesmart.operators.frames import create_literal_df
from salesmart.sources.serving import URL_SETTING, ServingDatabase

MART_NAME = CUSTOMER_MART.name
SCHEMA = "customer_id bigint, full_name string, email string, monetary decimal(18,2)"
CUSTOMER_ROWS = [
    (1, "Zoë \U0001f600 " * 10_000, "zoe@mail.example", Decimal("9999999999999999.99")),
    (2, None, "", None),
]
MASKED_ROWS = [(row[0], "****", "****", row[3]) for row in CUSTOMER_ROWS]


@pytest.fixture
def serving(spark):
    return ServingDatabase.embedded(spark)


@pytest.fixture
def put(spark, warehouse):
    def replace_table(name, rows=CUSTOMER_ROWS):
        return warehouse.replace(Table(name), create_literal_df(spark, rows, SCHEMA))

    return replace_table


def test_serving_database_is_configured_from_session_conf(spark, serving, put):
    session = spark.newSession()
    session.conf.set(URL_SETTING, serving.url)
    session.conf.set("spark.salesmart.serving.user", "reporting")
    configured_db = ServingDatabase.from_session(session)
    configured_db.stage("gold_a", put("gold_a"))
    configured_db.promote("gold_a")
    assert (configured_db.table_names(), serving.table_names()) == (["gold_a"], [])


def test_rejects_table_names_that_require_quoting(serving):
    with pytest.raises(ValueError, match="plain"):
        serving.promote("gold; DROP TABLE other")
