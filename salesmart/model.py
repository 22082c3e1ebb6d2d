"""The data model: five raw entities with their validation rules, the calendar, and four marts.

Data follows the medallion architecture. Bronze holds raw records as ingested, silver the latest
valid record per id, and gold the business-level aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from salesmart.functions.retail import line_total, list_margin

# Every raw record ends with a source sequence number and an ingestion timestamp. For a given id,
# a higher sequence number is newer, and records with equal sequence numbers are duplicates.
VERSION_COLUMN = "source_seq"
INGESTED_AT_COLUMN = "ingested_at"

# Expected values for categorical columns.
STATUSES = ("completed", "returned", "cancelled")
CATEGORIES = ("Electronics", "Clothing", "Food & Bev", "Home & Garden", "Sports")
SEGMENTS = (
    "Champions",
    "Loyal",
    "Recent",
    "Frequent",
    "Big Spenders",
    "At Risk",
    "Needs Attention",
)

GOLD_PREFIX = "gold_"
MAX_CLUSTER_COLUMNS = 3


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A table definition with its primary key and clustering columns."""

    name: str
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    track_changes: bool = False

    def __post_init__(self) -> None:
        if len(self.cluster_by) > MAX_CLUSTER_COLUMNS:
            raise ValueError(
                f"{self.name}: at most {MAX_CLUSTER_COLUMNS} cluster columns"
            )
        if self.track_changes and not self.key:
            raise ValueError(f"{self.name}: tracking changes needs a key")


@dataclass(frozen=True, eq=False)
class Entity:
    """A business entity with its schema and validation rules.

    ``columns`` are the business columns, primary key first. ``rules`` are SQL predicates that a valid
    record must satisfy, keyed by the column they validate. ``derived`` columns are added in silver.
    ``links`` are foreign keys to other entities.
    """

    name: str
    columns: Mapping[str, str]
    rules: Mapping[str, str]
    cluster_by: tuple[str, ...]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    links: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def bronze(self) -> str:
        """The name of the bronze table."""
        return f"bronze_{self.name}"

    @property
    def landed(self) -> str:
        """The name of the bronze table for records parsed from CSV or JSON landing files."""
        return f"bronze_landed_{self.name}"

    @property
    def bronze_schema(self) -> str:
        """The DDL schema of the bronze table."""
        return to_ddl_schema(
            {
                **self.columns,
                VERSION_COLUMN: "bigint",
                INGESTED_AT_COLUMN: "timestamp_ntz",
            }
        )

    @property
    def silver(self) -> Table:
        """The silver table, which holds the latest valid record per key."""
        return Table(f"silver_{self.name}", (self.key,), self.cluster_by)

    @property
    def silver_columns(self) -> list[str]:
        """The columns of the silver table, excluding audit columns."""
        return [*self.columns, *self.derived, VERSION_COLUMN]


CUSTOMERS = Entity(
    "customers",
    columns={
        "customer_id": "bigint",
        "full_name": "string",
        "email": "string",
        "city": "string",
        "state": "string",
        "signup_date": "date",
        "segment": "string",
        "age": "bigint",
    },
    rules={
        "customer_id": "customer_id IS NOT NULL",
        "email": "contains(email, '@')",
        "age": "age >= 18 AND age <= 100",
    },
    cluster_by=("customer_id",),
)

PRODUCTS = Entity(
    "products",
    columns={
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "brand": "string",
        "cost": "decimal(12,2)",
        "price": "decimal(12,2)",
    },
    rules={
        "product_id": "product_id IS NOT NULL",
        "cost": "cost > 0",
        "price": "price > cost",
    },
    cluster_by=("product_id", "category"),
    derived={"margin_pct": list_margin},
)

STORES = Entity(
    "stores",
    columns={
        "store_id": "bigint",
        "name": "string",
        "city": "string",
        "state": "string",
        "region": "string",
        "opened_date": "date",
    },
    rules={"store_id": "store_id IS NOT NULL"},
    cluster_by=("store_id", "region"),
)

ORDERS = Entity(
    "orders",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "store_id": "bigint",
        "order_date": "date",
        "status": "string",
        "channel": "string",
    },
    rules={
        "order_id": "order_id IS NOT NULL",
        "order_date": "order_date IS NOT NULL",
        "status": f"status IN {STATUSES}",
    },
    cluster_by=("order_date", "customer_id"),
    links=("customer_id", "store_id"),
)

ORDER_ITEMS = Entity(
    "order_items",
    columns={
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": "decimal(12,2)",
        "discount": "decimal(4,2)",
    },
    rules={
        "order_item_id": "order_item_id IS NOT NULL",
        "quantity": "quantity > 0",
        "unit_price": "unit_price > 0",
        "discount": "discount >= 0 AND discount <= 1",
    },
    cluster_by=("order_id", "product_id"),
    derived={"line_total": line_total},
    links=("order_id", "product_id"),
)

ENTITIES = (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS)

CALENDAR_TABLE = "bronze_dates"
CALENDAR_EXTENSION = Table("calendar_added_days", key=("date",))
BRONZE_TABLES = (*(entity.bronze for entity in ENTITIES), CALENDAR_TABLE)

CUSTOMER_FEED_TABLE = "customer_change_feed"
GROUP_MEMBERS_TABLE = "group_members"
LANDING_ORDERS_TABLE = "landing_order_files"
LANDING_CUSTOMERS_TABLE = "landing_customer_files"

_LANDING_SCHEMA = "file_name string, line_no bigint, line_text string"

INPUT_SCHEMAS = {
    **{entity.bronze: entity.bronze_schema for entity in ENTITIES},
    CALENDAR_TABLE: (
        "date_id bigint, date date, year bigint, quarter bigint, month bigint, month_name string, "
        "week_of_year bigint, day_of_week bigint, day_name string, is_weekend boolean"
    ),
    CUSTOMER_FEED_TABLE: (
        f"{to_ddl_schema(CUSTOMERS.columns)}, "
        "change_type string, commit_version bigint, committed_at timestamp_ntz"
    ),
    GROUP_MEMBERS_TABLE: "user_name string, group_name string",
    LANDING_ORDERS_TABLE: _LANDING_SCHEMA,
    LANDING_CUSTOMERS_TABLE: _LANDING_SCHEMA,
}

REVENUE_MART = Table(
    "gold_revenue_by_category_month",
    key=("year", "month", "category"),
    cluster_by=("year", "month", "category"),
    track_changes=True,
)
STORE_MART = Table(
    "gold_store_kpis",
    key=("store_id",),
    cluster_by=("region", "store_id"),
    track_changes=True,
)
PRODUCT_MART = Table(
    "gold_product_performance",
    key=("product_id",),
    cluster_by=("category", "product_id"),
    track_changes=True,
)
CUSTOMER_MART = Table(
    "gold_customer_rfm",
    key=("customer_id",),
    cluster_by=("rfm_segment", "customer_id"),
    track_changes=True,
)

MARTS = (REVENUE_MART, STORE_MART, PRODUCT_MART, CUSTOMER_MART)

# The revenue column and the order count column of each mart.
MART_REVENUE_COLUMNS = {
    REVENUE_MART.name: "gross_revenue",
    STORE_MART.name: "total_revenue",
    PRODUCT_MART.name: "gross_revenue",
    CUSTOMER_MART.name: "monetary",
}
MART_ORDER_COUNT_COLUMNS = {
    REVENUE_MART.name: "num_orders",
    STORE_MART.name: "total_orders",
    PRODUCT_MART.name: "num_orders",
    CUSTOMER_MART.name: "frequency",
}
