"""Referential integrity audits for orphaned rows, dropped revenue and missing customers.

The star schema's foreign keys are not enforced. Facts are aggregated per key before being joined
to a dimension, so each null or hot key is reduced to a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import model
from salesmart.functions.arithmetic import money_sum, coalesce_zero
from salesmart.operators.calendar import with_calendar_flag
from salesmart.operators.facts import is_completed
from salesmart.operators.frames import alias_columns, combine_aggregates, union_all
from salesmart.operators.marts import compute_control_totals
from salesmart.operators.star import StarSchema
from salesmart.quality.gate import STANDARDS


def _count_rows_by_foreign_key(
    child_df: DataFrame, foreign_key: str, **parent_dfs: DataFrame
) -> DataFrame:
    """Count child ``rows`` per foreign key value, with an existence flag for each named parent."""
    tagged_df = union_all(
        df.select(foreign_key, F.lit(name).alias("origin"))
        for name, df in {"child": child_df, **parent_dfs}.items()
    )
    origin = F.col("origin")
    return (
        tagged_df.groupBy(foreign_key)
        .agg(
            F.count_if(origin == "child").alias("rows"),
            *(F.bool_or(origin == name).alias(name) for name in parent_dfs),
        )
        .filter("rows > 0")
    )


def orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    raw_parent_df: DataFrame,
) -> DataFrame:
    """Return one row counting child rows with null, matched, rejected and unknown foreign keys."""
    match_status = (
        F.when(F.col(foreign_key).isNull(), "null")
        .when(F.col("valid"), "matched")
        .when(F.col("raw"), "rejected")
        .otherwise("unknown")
    )
    return _count_rows_by_foreign_key(
        child_df, foreign_key, valid=parent_df, raw=raw_parent_df
    ).agg(
        F.lit(foreign_key).alias("column_name"),
        coalesce_zero(F.sum("rows")).alias("row_count"),
        *(
            coalesce_zero(F.sum(F.when(match_status == status, F.col("rows")))).alias(
                f"{status}_rows"
            )
            for status in ("null", "matched", "rejected", "unknown")
        ),
        F.count_if(match_status.isin("rejected", "unknown")).alias("orphan_values"),
    )


def orphan_report(star: StarSchema) -> DataFrame:
    """Run ``orphans`` for each of the five foreign keys in the fact tables."""
    calendar_dates = star.calendar.select(F.col("date").alias("order_date"))

    def get_relationship(parent: model.Entity) -> tuple[str, DataFrame, DataFrame]:
        return parent.key, star.silver(parent), star.bronze.read(parent.bronze)

    relationships_by_child = {
        model.ORDERS: [
            get_relationship(model.CUSTOMERS),
            get_relationship(model.STORES),
            ("order_date", calendar_dates, calendar_dates),
        ],
        model.ORDER_ITEMS: [
            get_relationship(model.ORDERS),
            get_relationship(model.PRODUCTS),
        ],
    }
    return union_all(
        orphans(star.silver(child), *relationship).select(
            F.lit(child.silver.name).alias("table_name"), "*"
        )
        for child, relationships in relationships_by_child.items()
        for relationship in relationships
    )


def coverage_gaps(star: StarSchema) -> DataFrame:
    """Find customers with a completed order but no row in the customer mart, with the reason."""
    order_counts = _count_rows_by_foreign_key(
        star.orders.filter(is_completed()),
        "customer_id",
        raw=star.bronze.read(model.CUSTOMERS.bronze),
        valid=star.customers,
        scored=star.customer_mart,
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(~F.col("raw"), "unknown_customer")
        .when(~F.col("valid"), "rejected_customer")
        .otherwise("no_valid_lines")
    )
    return order_counts.filter(~F.col("scored")).select(
        "customer_id", *alias_columns(completed_orders=F.col("rows"), reason=reason)
    )


def _compute_dropped_revenue(
    lines: DataFrame, join_key: str, dimension_df: DataFrame, needs_calendar: bool
) -> DataFrame:
    """Return one row with total revenue and the amounts a mart joined to ``dimension_df`` drops."""

    def sum_revenue_if(condition: Column, amount_column: str = "revenue") -> Column:
        return money_sum(F.when(condition, F.col(amount_column)))

    is_off_calendar = ~F.col("in_calendar") & F.lit(needs_calendar)
    revenue_by_key = lines.groupBy(join_key).agg(
        *alias_columns(
            revenue=money_sum("line_total"),
            undated=sum_revenue_if(is_off_calendar, "line_total"),
        )
    )
    has_key = F.col(join_key).isNotNull()
    is_matched = F.col("known").isNotNull()
    return revenue_by_key.join(
        dimension_df.select(join_key, F.lit(True).alias("known")), join_key, "left"
    ).agg(
        *alias_columns(
            source_revenue=money_sum("revenue"),
            null_key_revenue=sum_revenue_if(~has_key),
            unmatched_key_revenue=sum_revenue_if(has_key & ~is_matched),
            off_calendar_revenue=sum_revenue_if(is_matched, "undated"),
        )
    )


def revenue_bridge(
    star: StarSchema, tolerance: float = STANDARDS.revenue_gap_below
) -> DataFrame:
    """Reconcile each mart's revenue with all completed order lines, breaking down the gap."""
    dimension_by_mart = {
        model.REVENUE_MART: model.PRODUCTS,
        model.STORE_MART: model.STORES,
        model.PRODUCT_MART: model.PRODUCTS,
        model.CUSTOMER_MART: model.CUSTOMERS,
    }
    star = star.sharing_lines()
    lines = with_calendar_flag(star.lines, star.calendar)
    dropped_revenue_dfs = (
        _compute_dropped_revenue(
            lines,
            entity.key,
            star.silver(entity),
            needs_calendar=mart == model.REVENUE_MART,
        ).withColumn("table_name", F.lit(mart.name))
        for mart, entity in dimension_by_mart.items()
    )
    return combine_aggregates(
        compute_control_totals(star.all_marts()),
        *dropped_revenue_dfs,
        by=["table_name"],
    ).select(
        "table_name",
        "source_revenue",
        F.col("amount").alias("mart_revenue"),
        "null_key_revenue",
        "unmatched_key_revenue",
        "off_calendar_revenue",
        (F.abs(F.col("source_revenue") - F.col("amount")) < tolerance).alias(
            "reconciled"
        ),
    )
