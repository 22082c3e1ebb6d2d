"""Reports that read the sales facts directly because no mart has the required grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_sum, percent
from salesmart.functions.dates import period_label
from salesmart.functions.retail import gross_profit
from salesmart.model import STATUSES
from salesmart.operators.frames import alias_columns
from salesmart.operators.joins import join_dimension
from salesmart.operators.ranking import top_n
from salesmart.session import checkpoint


def revenue_cube(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Cube revenue and exact distinct order and customer counts by year, region and category.

    A plain cube with two distinct counts would expand every order line 24 times. Each order has
    one year, region and customer, so order counts are additive across those dimensions. Lines are
    pre-aggregated per customer, with and without category, and only that result is cubed.
    """
    with_category_df = join_dimension(
        lines, products.select("product_id", "category"), "product_id"
    )
    enriched_df = join_dimension(
        with_category_df, stores.select("store_id", "region"), "store_id"
    ).withColumn("year", F.year("order_date").cast("bigint"))
    group_keys = ["customer_id", "year", "region"]
    per_customer_df = enriched_df.groupingSets(
        [group_keys, [*group_keys, "category"]], *group_keys, "category"
    ).agg(
        *alias_columns(
            by_category=F.grouping("category") == 0,
            orders=F.count_distinct("order_id"),
            units=F.sum("quantity"),
            revenue=money_sum("line_total"),
        )
    )
    grain = F.concat_ws(
        ",",
        F.when(F.grouping("year") == 0, "year"),
        F.when(F.grouping("region") == 0, "region"),
        F.when(F.col("by_category"), "category"),
    )
    base_keys = ["by_category", "category"]
    grouping_sets = [
        [*base_keys, *extra_keys]
        for extra_keys in ([], ["year"], ["region"], ["year", "region"])
    ]
    cube_df = per_customer_df.groupingSets(
        grouping_sets, *base_keys, "year", "region"
    ).agg(
        *alias_columns(
            grain=F.when(grain == "", "total").otherwise(grain),
            order_count=F.sum("orders"),
            customer_count=F.count_distinct("customer_id"),
            units_sold=F.sum("units"),
            revenue=money_sum("revenue"),
        )
    )
    measures = ("order_count", "customer_count", "units_sold", "revenue")
    return cube_df.select("grain", "year", "region", "category", *measures)


def category_mix_by_segment(
    lines: DataFrame, customer_mart: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate customers, orders, revenue and share of segment revenue by segment and category.

    Order lines are pre-aggregated by customer and category before joining the customer mart,
    so a hot key such as a walk-in account contributes only a few rows and does not skew the join.
    """
    per_customer_df = (
        join_dimension(lines, products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(
            *alias_columns(
                orders=F.count_distinct("order_id"), revenue=money_sum("line_total")
            )
        )
    )
    segment_revenue = F.sum("revenue").over(Window.partitionBy("rfm_segment"))
    return (
        per_customer_df.join(
            customer_mart.select("customer_id", "rfm_segment"), "customer_id"
        )
        .groupBy("rfm_segment", "category")
        .agg(
            *alias_columns(
                customer_count=F.count("*"),
                order_count=F.sum("orders"),
                revenue=money_sum("revenue"),
            )
        )
        .withColumn("segment_pct", percent("revenue", segment_revenue))
    )


def top_products_by_store(
    lines: DataFrame, products: DataFrame, stores: DataFrame, count: int = 10
) -> DataFrame:
    """Return each store's top ``count`` products by revenue, with profit and revenue share."""
    per_store_product_df = lines.groupBy("store_id", "product_id").agg(
        *alias_columns(
            units_sold=F.sum("quantity"), gross_revenue=money_sum("line_total")
        )
    )
    product_dim_df = products.select(
        "product_id", F.col("name").alias("product_name"), "cost"
    )
    sales_df = checkpoint(
        join_dimension(per_store_product_df, product_dim_df, "product_id", "left_semi")
    )
    store_revenue_df = (
        sales_df.groupBy("store_id")
        .agg(money_sum("gross_revenue").alias("store_revenue"))
        .join(stores.select("store_id"), "store_id")
    )
    top_products_df = top_n(
        sales_df, [F.desc("gross_revenue"), "product_id"], count, within=["store_id"]
    )
    return join_dimension(
        top_products_df.join(store_revenue_df, "store_id"), product_dim_df, "product_id"
    ).select(
        "store_id",
        "position",
        "product_id",
        "product_name",
        "units_sold",
        "gross_revenue",
        *alias_columns(
            gross_profit=gross_profit(),
            store_pct=percent("gross_revenue", "store_revenue"),
        ),
    )


def return_rates(order_totals: DataFrame) -> DataFrame:
    """Aggregate order counts and revenue by status for each order month and channel.

    ``return_pct`` is returns as a percentage of delivered orders, so it excludes cancellations.
    """
    period = period_label(F.year("order_date"), F.month("order_date"))
    has_status = {status: F.col("status") == status for status in STATUSES}
    delivered_orders = F.col("completed_orders") + F.col("returned_orders")
    return (
        order_totals.groupBy(period.alias("period"), "channel")
        .agg(
            *(
                F.count_if(has_status[status]).alias(f"{status}_orders")
                for status in STATUSES
            ),
            *(
                money_sum(F.when(has_status[status], F.col("order_total"))).alias(
                    f"{status}_revenue"
                )
                for status in STATUSES
            ),
        )
        .withColumn("return_pct", percent("returned_orders", delivered_orders))
    )
