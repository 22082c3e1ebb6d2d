"""Reports on stores and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_sum, rounded_mean
from salesmart.functions.sketches import approximate_quantiles, hll_sketch
from salesmart.operators.frames import alias_columns
from salesmart.operators.ranking import summary_row_number, top_n

BASKET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _ranking_order(measure: str) -> list[Column]:
    return [F.desc(measure), F.asc("store_id")]


def leaderboard(store_mart: DataFrame) -> DataFrame:
    """Rank all stores by revenue, overall and within their region.

    The store count does not grow with sales volume, so ranking in a single partition is safe.
    """
    order_by = _ranking_order("total_revenue")
    region_rank = F.row_number().over(Window.partitionBy("region").orderBy(*order_by))
    rank_columns = {
        "position": summary_row_number(*order_by),
        "region_position": region_rank,
    }
    return store_mart.withColumns(
        {name: rank.cast("bigint") for name, rank in rank_columns.items()}
    )


def get_top_stores(store_mart: DataFrame, measure: str, count: int) -> DataFrame:
    """Return the top ``count`` stores by ``measure``."""
    return top_n(store_mart, _ranking_order(measure), count)


def largest_baskets(store_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` stores by average basket value, with no minimum order count."""
    top_stores_df = get_top_stores(store_mart, "avg_basket_size", count)
    return top_stores_df.drop("city", "state", "unique_customers")


def dominant_region(store_mart: DataFrame, count: int = 15) -> DataFrame:
    """Return the region with the most stores in the top ``count`` by revenue."""
    return (
        get_top_stores(store_mart, "total_revenue", count)
        .filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count("*").alias("top_stores"))
        .orderBy(F.desc("top_stores"), "region")
        .limit(1)
    )


def region_summary(store_mart: DataFrame) -> DataFrame:
    """Aggregate the store mart by non-null region. Customers are counted once per store visited."""
    return (
        store_mart.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            *alias_columns(
                store_count=F.count("*"),
                revenue=money_sum("total_revenue"),
                avg_basket=rounded_mean("avg_basket_size", 2),
                order_count=F.sum("total_orders"),
                customer_count=F.sum("unique_customers"),
            )
        )
        .withColumn("position", summary_row_number(F.desc("revenue"), "region"))
    )


def estimate_distinct_customers(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct customers per store, per region and overall.

    Distinct counts are not additive, but HyperLogLog sketches can be merged, so the orders are
    scanned once to build one sketch per store.
    """
    per_store_df = baskets.groupBy("store_id").agg(
        *alias_columns(lines=F.sum("line_count"), customers=hll_sketch("customer_id"))
    )
    grain = (
        F.when(F.grouping("store_id") == 0, "store")
        .when(F.grouping("region") == 0, "region")
        .otherwise("total")
    )
    return (
        per_store_df.join(stores, "store_id")
        .rollup("region", "store_id")
        .agg(
            *alias_columns(
                grain=grain,
                line_count=F.sum("lines"),
                customer_estimate=F.hll_sketch_estimate(F.hll_union_agg("customers")),
            )
        )
        .select("grain", "region", "store_id", "line_count", "customer_estimate")
    )


def basket_quantiles(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum basket value per store in ``stores``."""
    per_store_df = baskets.groupBy("store_id").agg(
        *alias_columns(
            total_orders=F.count("*"),
            quantiles=approximate_quantiles("order_total", BASKET_QUANTILES.values()),
            max_basket=F.max("order_total"),
        )
    )
    return per_store_df.join(stores.select("store_id"), "store_id").select(
        "store_id",
        "total_orders",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(BASKET_QUANTILES)
        ),
        "max_basket",
    )
