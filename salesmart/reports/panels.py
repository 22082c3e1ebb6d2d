"""The dashboard's five ranked panels in one DataFrame, so clients fetch them in one request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import MONEY_TYPE, money_sum
from salesmart.functions.dates import period_label
from salesmart.operators.frames import alias_columns, union_all
from salesmart.operators.ranking import summary_row_number
from salesmart.reports.customers import ALL_SEGMENTS, best_customers
from salesmart.reports.products import with_revenue_rank
from salesmart.reports.stores import leaderboard, region_summary


def _build_panel(
    name: str,
    rows: DataFrame,
    item: str,
    amount: str,
    orders: str,
    label: str = "NULL",
    email: str = "NULL",
) -> DataFrame:
    return rows.select(
        *alias_columns(
            panel=F.lit(name),
            item=F.col(item).cast("string"),
            position=F.col("position").cast("bigint"),
            label=F.expr(label).cast("string"),
            email=F.expr(email).cast("string"),
            amount=F.col(amount).cast(MONEY_TYPE),
            order_count=F.col(orders),
        )
    )


def ranked_panels(
    revenue: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Union the chronological month panel with the region, store, product and customer rankings.

    Each row holds an ``item``, its ``position`` within its ``panel``, its revenue and order count.
    """
    sales_columns = ("gross_revenue", "num_orders")
    monthly_sales = (
        revenue.groupBy(period_label().alias("period"))
        .agg(
            *alias_columns(
                gross_revenue=money_sum("gross_revenue"), num_orders=F.sum("num_orders")
            )
        )
        .withColumn("position", summary_row_number("period"))
    )
    ranked_stores = leaderboard(stores)
    ranked_products = with_revenue_rank(
        products.select("product_id", "product_name", *sales_columns)
    )
    top_customers = best_customers(customers).filter(F.col("selection") == ALL_SEGMENTS)
    contact_columns = {"label": "full_name", "email": "email"}
    return union_all(
        [
            _build_panel("months", monthly_sales, "period", *sales_columns),
            _build_panel(
                "regions", region_summary(stores), "region", "revenue", "order_count"
            ),
            _build_panel(
                "stores",
                ranked_stores,
                "store_id",
                "total_revenue",
                "total_orders",
                "store_name",
            ),
            _build_panel(
                "products",
                ranked_products,
                "product_id",
                *sales_columns,
                "product_name",
            ),
            _build_panel(
                "customers",
                top_customers,
                "customer_id",
                "monetary",
                "frequency",
                **contact_columns,
            ),
        ]
    )
