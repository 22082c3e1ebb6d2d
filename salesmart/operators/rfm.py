"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import MONEY_TYPE
from salesmart.functions.retail import rfm_segment
from salesmart.functions.sketches import approximate_quantiles
from salesmart.operators.facts import is_completed_sale
from salesmart.operators.frames import alias_columns, named_struct
from salesmart.operators.ranking import with_ntiles
from salesmart.session import checkpoint

NUM_SCORE_BUCKETS = 5
SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def customer_summary(order_totals: DataFrame) -> DataFrame:
    """Compute the last order date, recency, order count and spend of each customer with a sale.

    Unknown customers are kept, and orders with a null customer form one row. Recency is measured to
    the day after the latest order of any status, so the result doesn't depend on the current date.
    """
    is_sale = is_completed_sale()
    activity = checkpoint(
        order_totals.groupBy("customer_id").agg(
            *alias_columns(
                last_seen=F.max("order_date"),
                last_order_date=F.max(F.when(is_sale, F.col("order_date"))),
                frequency=F.count_if(is_sale),
                monetary=F.sum(F.when(is_sale, F.col("order_total"))).cast(MONEY_TYPE),
            )
        )
    )
    reference_date = activity.agg(F.date_add(F.max("last_seen"), 1)).scalar()
    return activity.filter("frequency > 0").select(
        "customer_id",
        "last_order_date",
        F.datediff(reference_date, "last_order_date").alias("recency_days"),
        "frequency",
        "monetary",
    )


def _ranking_measures() -> dict[str, Column]:
    """Map each score to the measure it ranks, in a common type. Higher or later is better."""
    measures = (F.unix_date("last_order_date"), F.col("frequency"), F.col("monetary"))
    return {
        score: measure.cast(MONEY_TYPE)
        for score, measure in zip(SCORE_COLUMNS, measures, strict=True)
    }


def _assign_segments(scored: DataFrame) -> DataFrame:
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        *SCORE_COLUMNS,
        F.expr(" + ".join(SCORE_COLUMNS)).alias("rfm_score"),
        rfm_segment().alias("rfm_segment"),
    )


def compute_exact_scores(summary: DataFrame) -> DataFrame:
    """Score and segment customers by exact quintiles. On a tie, the smaller id ranks lower."""
    return _assign_segments(
        with_ntiles(summary, "customer_id", _ranking_measures(), NUM_SCORE_BUCKETS)
    )


def compute_approximate_scores(summary: DataFrame) -> DataFrame:
    """Score and segment customers using approximate quintile boundaries, avoiding a sort.

    Equal values get equal scores, so quintiles differ in size where many customers tie.
    """
    measures = _ranking_measures()
    probabilities = [
        bucket / NUM_SCORE_BUCKETS for bucket in range(1, NUM_SCORE_BUCKETS)
    ]
    quantiles = {
        name: approximate_quantiles(measure, probabilities)
        for name, measure in measures.items()
    }
    summary_with_bounds = summary.withColumn(
        "bounds", summary.agg(named_struct(**quantiles)).scalar()
    )

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            measures[name] > F.col("bounds")[name][i] for i in range(len(probabilities))
        )
        return sum((flag.cast("int") for flag in exceeded_flags), F.lit(1))

    return _assign_segments(
        summary_with_bounds.withColumns(
            {name: compute_score(name) for name in SCORE_COLUMNS}
        )
    )


def customer_rfm(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the customer mart. Quintiles cover all buyers, but only known customers are kept."""
    customer_attributes = customers.select(
        "customer_id", "full_name", "email", F.col("segment").alias("bronze_segment")
    )
    return customer_attributes.join(compute_exact_scores(summary), "customer_id")


def segments_as_of(
    baskets: DataFrame, customers: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each known customer's spend and segment at the end of each ``as_of`` date.

    Each date has its own population and exact quintiles, but the orders are read once and all
    dates share one sort. Ranking by last purchase date is equivalent to ranking by recency.
    """
    aggregations = {}
    for i, as_of_date in enumerate(as_of_dates):
        is_on_or_before = F.col("order_date") <= F.lit(as_of_date)
        aggregations[f"r_score_{i}"] = F.max(
            F.when(is_on_or_before, F.unix_date("order_date"))
        )
        aggregations[f"f_score_{i}"] = F.sum(F.when(is_on_or_before, 1))
        aggregations[f"m_score_{i}"] = F.sum(
            F.when(is_on_or_before, F.col("order_total"))
        )
    history = checkpoint(
        baskets.groupBy("customer_id").agg(
            *(
                expr.cast(MONEY_TYPE).alias(f"{name}_merit")
                for name, expr in aggregations.items()
            )
        )
    )
    measures = {name: F.col(f"{name}_merit") for name in aggregations}
    snapshots = (
        named_struct(
            as_of=F.lit(as_of_date),
            monetary=measures[f"m_score_{i}"],
            **{score: F.col(f"{score}_{i}") for score in SCORE_COLUMNS},
        )
        for i, as_of_date in enumerate(as_of_dates)
    )
    return (
        with_ntiles(history, "customer_id", measures, NUM_SCORE_BUCKETS)
        .join(customers, "customer_id", "left_semi")
        .select("customer_id", F.inline(F.array(*snapshots)))
        .filter(F.col("monetary").isNotNull())
        .select("as_of", "customer_id", "monetary", rfm_segment().alias("rfm_segment"))
    )
