"""Synthetic retail data at any scale, for demos and load tests.

Every random value is a hash of the seed, a per-column salt and the row id. Rows can therefore be
generated in parallel, and are deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import model
from salesmart.model import INGESTED_AT_COLUMN, VERSION_COLUMN, Entity
from salesmart.operators.calendar import build_calendar
from salesmart.operators.joins import join_dimension
from salesmart.operators.ranking import with_row_number

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2024, 12, 31)

# Word lists for generated names.
GIVEN_NAMES = (
    "Ada",
    "Bo",
    "Cleo",
    "Dev",
    "Eli",
    "Fen",
    "Gus",
    "Ira",
    "Jun",
    "Kit",
    "Lou",
    "Noor",
)
NAME_STEMS = (
    "Alder",
    "Brook",
    "Cinder",
    "Dun",
    "Elm",
    "Fallow",
    "Gorse",
    "Heath",
    "Larch",
    "Marl",
)
SURNAME_SUFFIXES = ("by", "croft", "ley", "more", "shaw", "well")
CITY_SUFFIXES = ("bridge", "field", "ford", "haven", "port", "wick")
BRAND_SUFFIXES = (" Goods", " Supply", " Works")
PRODUCT_LINES = ("Basic", "Classic", "Compact", "Deluxe", "Signature")

# Category -> (product types, minimum unit cost, maximum unit cost).
CATEGORY_SPECS = {
    "Electronics": (("Camera", "Monitor", "Projector", "Router", "Speaker"), 80, 900),
    "Clothing": (("Cardigan", "Parka", "Sandals", "Scarf", "Shorts"), 8, 120),
    "Food & Bev": (("Cider", "Granola", "Honey", "Olive Oil", "Pasta"), 3, 30),
    "Home & Garden": (("Doormat", "Hammock", "Kettle", "Shears", "Trellis"), 10, 200),
    "Sports": (("Goggles", "Paddle", "Racket", "Skates", "Tent"), 15, 300),
}

# Fictional state codes for each sales region.
STATES_BY_REGION = {
    "Coast": ("QA", "QB", "QC"),
    "Delta": ("QD", "QE", "QF"),
    "Lakes": ("XL", "XM", "XN"),
    "Plains": ("XP", "XQ", "XR"),
    "Uplands": ("ZU", "ZV", "ZW"),
}

# Relative frequencies for weighted sampling.
LABEL_WEIGHTS = {
    "Premium": 10,
    "Standard": 40,
    "Slipping": 15,
    "Starter": 20,
    "Inactive": 15,
}
STATUS_WEIGHTS = {"completed": 3, "returned": 1, "cancelled": 1}
CHANNEL_WEIGHTS = {"web": 2, "counter": 1, "app": 1}
LINE_COUNT_WEIGHTS = {1: 30, 2: 35, 3: 20, 4: 10, 5: 5}
DISCOUNT_PCT_WEIGHTS = {0: 3, 5: 1, 10: 1, 15: 1, 20: 1}


def _value_at(values: Iterable[Any], index: Column) -> Column:
    return F.get(F.lit(list(values)), index.cast("int"))


class SeededRandom:
    """Deterministic random values keyed by the ``ids`` columns, independent for each ``salt``."""

    def __init__(self, seed: int, *ids: str) -> None:
        self.inputs = [F.lit(seed), *map(F.col, ids)]

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return (
            F.pmod(F.xxhash64(F.lit(salt), *self.inputs), F.lit(high - low + 1)) + low
        )

    def uniform(self, salt: str, low: Column | float, high: Column | float) -> Column:
        """Return a uniformly distributed number between ``low`` and ``high``."""
        return self.integer(salt, 0, 2**32) / 2**32 * (high - low) + low

    def day(self, salt: str, start_date: date, end_date: date) -> Column:
        """Return a random date from ``start_date`` to ``end_date``, inclusive."""
        return F.date_add(
            F.lit(start_date),
            self.integer(salt, 0, (end_date - start_date).days).cast("int"),
        )

    def weighted(self, salt: str, weights: Mapping[Any, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        *bounds, total = accumulate(weights.values())
        sample = self.integer(salt, 0, total - 1)
        return _value_at(
            weights, sum(((sample >= bound).cast("int") for bound in bounds), F.lit(0))
        )

    def compound(self, salt: str, *word_lists: Sequence[str]) -> Column:
        """Concatenate one random word from each list."""
        return F.concat(
            *(
                _value_at(words, self.integer(f"{salt} {i}", 0, len(words) - 1))
                for i, words in enumerate(word_lists)
            )
        )


def _to_bronze_records(
    df: DataFrame, entity: Entity, arrived: Column, **columns: Column
) -> DataFrame:
    """Project rows to the entity's bronze schema, with a single version per record."""
    return df.withColumns(columns).select(
        *(F.col(name).cast(data_type) for name, data_type in entity.columns.items()),
        F.col(entity.key).alias(VERSION_COLUMN),
        arrived.cast("timestamp_ntz").alias(INGESTED_AT_COLUMN),
    )


def generate_order_lines(
    orders_df: DataFrame, products_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Generate one to five raw lines per order, with catalog-based prices and consecutive ids."""
    catalog_df = with_row_number(
        products_df.select("product_id", "price"), ["product_id"], name="shelf"
    )
    line_count = SeededRandom(seed, "order_id").weighted("lines", LINE_COUNT_WEIGHTS)
    rng = SeededRandom(seed, "order_id", "line")
    lines_df = orders_df.select(
        "order_id",
        "order_date",
        F.explode(F.sequence(F.lit(1), line_count)).alias("line"),
    ).withColumn("shelf", rng.integer("product", 1, max(1, catalog_df.count())))
    return _to_bronze_records(
        join_dimension(
            with_row_number(lines_df, ["order_id", "line"], name="order_item_id"),
            catalog_df,
            "shelf",
        ),
        model.ORDER_ITEMS,
        arrived=F.col("order_date"),
        quantity=rng.integer("quantity", 1, 4),
        unit_price=F.col("price")
        - F.floor(F.col("price") * rng.uniform("markdown", 0, 0.05), 2),
        discount=rng.weighted("discount", DISCOUNT_PCT_WEIGHTS)
        * F.lit(Decimal("0.01")),
    )


@dataclass(frozen=True)
class SyntheticSource:
    """Generates the six bronze tables, as a drop-in replacement for an input folder."""

    spark: SparkSession
    customers: int = 1_000
    products: int = 100
    stores: int = 20
    orders: int = 10_000
    seed: int = 42

    def read(self, name: str) -> DataFrame:
        """Generate the rows of the named bronze table."""
        generators = {
            model.CUSTOMERS.bronze: self._customers,
            model.PRODUCTS.bronze: self._products,
            model.STORES.bronze: self._stores,
            model.ORDERS.bronze: self._orders,
            model.ORDER_ITEMS.bronze: self._order_items,
            model.CALENDAR_TABLE: lambda: build_calendar(
                self.spark, FIRST_DAY, LAST_DAY
            ),
        }
        return generators[name]()

    def _ids(self, entity: Entity, count: int) -> tuple[DataFrame, SeededRandom]:
        return self.spark.range(1, count + 1).toDF(entity.key), SeededRandom(
            self.seed, entity.key
        )

    def _customers(self) -> DataFrame:
        ids_df, rng = self._ids(model.CUSTOMERS, self.customers)
        name = rng.compound("person", GIVEN_NAMES, [" "], NAME_STEMS, SURNAME_SUFFIXES)
        email_user = F.concat_ws(
            ".", F.translate(F.lower(name), " ", "."), "customer_id"
        )
        states = [code for codes in STATES_BY_REGION.values() for code in codes]
        return _to_bronze_records(
            ids_df,
            model.CUSTOMERS,
            arrived=F.col("signup_date"),
            full_name=name,
            email=F.concat(email_user, F.lit("@mail.example")),
            city=rng.compound("home town", NAME_STEMS, CITY_SUFFIXES),
            state=rng.compound("home state", states),
            signup_date=rng.day("signup", date(2020, 1, 1), LAST_DAY),
            segment=rng.weighted("label", LABEL_WEIGHTS),
            age=rng.integer("age", 18, 75),
        )

    def _products(self) -> DataFrame:
        """Generate products, assigning categories round-robin so even five products cover them all."""
        ids_df, rng = self._ids(model.PRODUCTS, self.products)
        product_types, min_costs, max_costs = zip(*CATEGORY_SPECS.values(), strict=True)
        interleaved_types = [
            product_type
            for row in zip(*product_types, strict=True)
            for product_type in row
        ]
        index = F.col("product_id") - 1
        category_index = index % len(CATEGORY_SPECS)
        cycle = F.floor(index / len(interleaved_types))
        product_line = _value_at(PRODUCT_LINES, cycle % len(PRODUCT_LINES))
        cost = F.round(
            rng.uniform(
                "cost",
                _value_at(min_costs, category_index),
                _value_at(max_costs, category_index),
            ),
            2,
        )
        return _to_bronze_records(
            ids_df,
            model.PRODUCTS,
            arrived=F.lit(FIRST_DAY),
            name=F.concat_ws(
                " ",
                product_line,
                _value_at(interleaved_types, index % len(interleaved_types)),
            ),
            category=_value_at(CATEGORY_SPECS, category_index),
            brand=rng.compound("brand", NAME_STEMS, BRAND_SUFFIXES),
            cost=cost,
            price=cost * rng.uniform("markup", 1.3, 2.5),
        )

    def _stores(self) -> DataFrame:
        ids_df, rng = self._ids(model.STORES, self.stores)
        region_by_state = {
            code: region for region, codes in STATES_BY_REGION.items() for code in codes
        }
        state_index = rng.integer("site", 0, len(region_by_state) - 1)
        city = rng.compound("town", NAME_STEMS, CITY_SUFFIXES)
        return _to_bronze_records(
            ids_df,
            model.STORES,
            arrived=F.col("opened_date"),
            name=F.concat(city, F.lit(" Market")),
            city=city,
            state=_value_at(region_by_state, state_index),
            region=_value_at(region_by_state.values(), state_index),
            opened_date=rng.day("opening", date(2015, 1, 1), FIRST_DAY),
        )

    def _orders(self) -> DataFrame:
        ids_df, rng = self._ids(model.ORDERS, self.orders)
        return _to_bronze_records(
            ids_df,
            model.ORDERS,
            arrived=F.col("order_date"),
            customer_id=rng.integer("buyer", 1, self.customers),
            store_id=rng.integer("store", 1, self.stores),
            order_date=rng.day("ordered", FIRST_DAY, LAST_DAY),
            status=rng.weighted("status", STATUS_WEIGHTS),
            channel=rng.weighted("channel", CHANNEL_WEIGHTS),
        )

    def _order_items(self) -> DataFrame:
        return generate_order_lines(self._orders(), self._products(), self.seed)
