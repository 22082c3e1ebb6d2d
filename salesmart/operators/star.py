"""A single entry point to the star schema: validated tables, derived facts and marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.model import Entity, Table
from salesmart.operators import facts, marts, rfm
from salesmart.operators.cleaning import get_current_records
from salesmart.operators.frames import union_all
from salesmart.operators.joins import ROW_ID_METADATA_KEY, with_hot_keys
from salesmart.session import run_concurrently, share

EntityReader = Callable[[Entity], DataFrame]


class TableSource(Protocol):
    """A source that reads tables by name, such as an input folder or a warehouse."""

    def read(self, name: str) -> DataFrame:
        """Read the named table."""


class StoredTables(TableSource, Protocol):
    """A source whose tables are created by jobs and may not exist yet."""

    def exists(self, name: str) -> bool:
        """Return whether the named table exists."""


class StarSchema:
    """Composes the operators into facts and marts. Tables are loaded lazily.

    ``silver`` returns an entity's current valid records. If those are expensive to compute,
    ``at_hand`` returns a stored table with a similar key distribution for cheaper hot key
    detection. ``added_days`` holds extra rows that extend the raw calendar.
    """

    def __init__(
        self,
        silver: EntityReader,
        bronze: TableSource,
        at_hand: EntityReader | None = None,
        added_days: DataFrame | None = None,
    ) -> None:
        self.silver = silver
        self.bronze = bronze
        self._at_hand = at_hand
        self._added_days = added_days

    @classmethod
    def from_bronze(cls, bronze: TableSource) -> StarSchema:
        """Validate the raw tables on the fly. Suitable for ad hoc queries."""

        def read_raw(entity: Entity) -> DataFrame:
            return bronze.read(entity.bronze)

        return cls(
            lambda entity: get_current_records(read_raw(entity), entity),
            bronze,
            at_hand=read_raw,
        )

    @classmethod
    def from_silver(
        cls, source: StoredTables, bronze: TableSource | None = None
    ) -> StarSchema:
        """Read stored silver tables. Raw tables come from ``source`` unless ``bronze`` is given."""
        extension_table = model.CALENDAR_EXTENSION.name
        return cls(
            lambda entity: source.read(entity.silver.name).select(
                *entity.silver_columns
            ),
            bronze or source,
            added_days=(
                source.read(extension_table) if source.exists(extension_table) else None
            ),
        )

    @classmethod
    def from_gold(
        cls, source: StoredTables, bronze: TableSource | None = None
    ) -> StarSchema:
        """Like ``from_silver``, but read the stored marts instead of recomputing them."""
        star = cls.from_silver(source, bronze)
        star.revenue_mart = source.read(model.REVENUE_MART.name)
        star.store_mart = source.read(model.STORE_MART.name)
        star.product_mart = source.read(model.PRODUCT_MART.name)
        star.customer_mart = source.read(model.CUSTOMER_MART.name)
        return star

    def with_tables(self, overrides: Mapping[Entity, DataFrame]) -> StarSchema:
        """Return a new star schema with the given silver tables overridden."""
        return StarSchema(
            lambda entity: (
                overrides[entity] if entity in overrides else self.silver(entity)
            ),
            self.bronze,
            added_days=self._added_days,
        )

    def sharing_lines(self, drop_columns: Sequence[str] = ()) -> StarSchema:
        """Return a copy that joins orders and lines once, for reuse across several marts."""
        star = copy(self)
        star.lines = share(self.lines.drop(*drop_columns), "lines")
        star.baskets = facts.aggregate_baskets(star.lines)
        return star

    def sharing_sales(self) -> StarSchema:
        """Like ``sharing_lines``, but also aggregate baskets once, for building all four marts.

        No mart reads a line's unit price or id, so both are dropped, except that the id is kept
        when it is needed to salt a hot product key.
        """
        unused_columns = {"unit_price", model.ORDER_ITEMS.key}
        unused_columns.discard(
            self.lines.schema["product_id"].metadata.get(ROW_ID_METADATA_KEY)
        )
        star = self.sharing_lines(sorted(unused_columns))
        star.baskets = share(star.baskets, "baskets")
        latest_order_date = self.orders.agg(F.max("order_date").alias("order_date"))
        star._scored_orders = union_all([star.baskets, latest_order_date])
        return star

    def sharing_silver(self) -> StarSchema:
        """Return a new star schema that validates orders and lines once, for repeated reads."""
        entities = (model.ORDERS, model.ORDER_ITEMS)
        jobs = [partial(share, self.silver(entity), entity.name) for entity in entities]
        validated = run_concurrently(self.orders.sparkSession, jobs)
        return self.with_tables(dict(zip(entities, validated, strict=True)))

    @cached_property
    def customers(self) -> DataFrame:
        """The current valid record of each customer."""
        return self.silver(model.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        """The current valid record of each product."""
        return self.silver(model.PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        """The current valid record of each store."""
        return self.silver(model.STORES)

    @cached_property
    def orders(self) -> DataFrame:
        """The current valid record of each order, of any status."""
        return self.silver(model.ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        """The current valid record of each order line."""
        return self.silver(model.ORDER_ITEMS)

    @cached_property
    def joinable_items(self) -> DataFrame:
        """``items`` with hot key metadata for orders and products, for line-level joins."""
        entity = model.ORDER_ITEMS
        sample_source = self._at_hand(entity) if self._at_hand else None
        return with_hot_keys(self.items, entity.links, entity.key, sample_source)

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar dimension, which needs no validation."""
        raw_calendar = self.bronze.read(model.CALENDAR_TABLE)
        if self._added_days is None:
            return raw_calendar
        return raw_calendar.unionByName(
            self._added_days.join(raw_calendar, "date", "left_anti")
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of completed orders."""
        return facts.completed_lines(self.orders, self.joinable_items)

    @cached_property
    def order_totals(self) -> DataFrame:
        """All orders with their line count and order total."""
        return facts.order_totals(self.orders, self.items)

    @cached_property
    def baskets(self) -> DataFrame:
        """Completed orders with at least one line."""
        return self.order_totals.filter(facts.is_completed_sale())

    @cached_property
    def _scored_orders(self) -> DataFrame:
        """The RFM input, which must cover every basket and the latest order date of any status."""
        return self.order_totals

    @cached_property
    def customer_summary(self) -> DataFrame:
        """Recency, frequency and spend of each customer with a sale."""
        return rfm.customer_summary(self._scored_orders)

    @cached_property
    def revenue_mart(self) -> DataFrame:
        """Sales per month and category."""
        return marts.revenue_by_category_month(self.lines, self.products, self.calendar)

    @cached_property
    def store_mart(self) -> DataFrame:
        """Sales per store."""
        return marts.store_kpis(self.baskets, self.stores)

    @cached_property
    def product_mart(self) -> DataFrame:
        """Sales and profit per product."""
        return marts.product_performance(self.lines, self.products)

    @cached_property
    def customer_mart(self) -> DataFrame:
        """RFM scores and segment per customer."""
        return rfm.customer_rfm(self.customer_summary, self.customers)

    def mart(self, table: Table) -> DataFrame:
        """Return the DataFrame for one of the four gold tables."""
        builders = {
            model.REVENUE_MART: lambda: self.revenue_mart,
            model.STORE_MART: lambda: self.store_mart,
            model.PRODUCT_MART: lambda: self.product_mart,
            model.CUSTOMER_MART: lambda: self.customer_mart,
        }
        return builders[table]()

    def all_marts(self) -> dict[str, DataFrame]:
        """Return the revenue, store, product and customer marts, in order, keyed by table name."""
        return {table.name: self.mart(table) for table in model.MARTS}
