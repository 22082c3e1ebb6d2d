"""Churn model: the probability that a customer makes no purchase in the coming months."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_sum
from salesmart.operators.frames import alias_columns

HORIZON_MONTHS = 3
RIDGE_PENALTY = 0.001
TOLERANCE = 1e-4


def build_churn_dataset(
    baskets: DataFrame, cutoff: date, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Build features as of ``cutoff`` and the ``lapsed`` label for customers with prior orders.

    A customer has churned (``lapsed``) if they place no order in the ``months`` months starting
    at the cutoff.
    """
    order_date = F.col("order_date")
    cutoff_date = F.lit(cutoff)
    before_cutoff = order_date < cutoff_date
    return (
        baskets.filter(
            F.col("customer_id").isNotNull()
            & (order_date < F.add_months(cutoff_date, months))
        )
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                recency_days=F.datediff(
                    cutoff_date, F.max(F.when(before_cutoff, order_date))
                ),
                frequency=F.count_if(before_cutoff),
                monetary=money_sum(F.when(before_cutoff, F.col("order_total"))),
                tenure_days=F.datediff(cutoff_date, F.min(order_date)),
                lapsed=F.bool_and(before_cutoff),
            )
        )
        .filter("frequency > 0")
    )


def _feature_columns() -> list[Column]:
    """Return the model features, log-transformed to reduce skew, plus square-root recency.

    Missed orders are those expected since the last purchase at the customer's own order rate.
    """
    missed_orders = F.col("recency_days") * F.col("frequency") / F.col("tenure_days")
    skewed_features = [
        "recency_days",
        "frequency",
        "monetary",
        "tenure_days",
        missed_orders,
    ]
    return [*map(F.log1p, skewed_features), F.sqrt("recency_days")]


def fit_churn_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression on all rows of a ``build_churn_dataset`` result.

    The model is returned as a column expression over the same schema, so scoring is a plain
    projection. With fewer than two label classes, it falls back to the smoothed churn rate.
    """
    examples = training_df.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    ).persist()
    try:
        row_count, churn_count = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if churn_count in (0, row_count):
            return F.lit((churn_count + 1) / (row_count + 2))
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=TOLERANCE).fit(examples)
    finally:
        examples.unpersist()
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight
        for feature, weight in zip(_feature_columns(), weights, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
