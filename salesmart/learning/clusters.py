"""Refine the rule-based customer segments into clusters with Lloyd's k-means.

Spark ML's k-means only supports random initialisation. Initialising the centroids from the
segments makes the result reproducible and gives each cluster a name the business already knows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import alias_columns
from salesmart.session import checkpoint

MAX_ITERATIONS = 20

# SQL expressions for the customer features, before standardisation.
FEATURE_EXPRESSIONS = {
    "x": "double(recency_days)",
    "y": "ln(1 + frequency)",
    "z": "ln(1 + monetary)",
}

Centroids = Mapping[str, Sequence[float]]


def _standardise_features(customer_mart: DataFrame) -> DataFrame:
    """Scale customer features to zero mean and unit variance. Constant features become 0."""
    feature_exprs = (
        f"{expr} AS {feature}" for feature, expr in FEATURE_EXPRESSIONS.items()
    )
    features_df = checkpoint(
        customer_mart.selectExpr("customer_id", "rfm_segment", *feature_exprs)
    )
    stats = features_df.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in FEATURE_EXPRESSIONS
        )
    ).first()
    return features_df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if has_variance else F.lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(
                FEATURE_EXPRESSIONS, stats, strict=True
            )
        }
    )


def _nearest_centroid(centroids: Centroids) -> tuple[Column, Column]:
    """Return the nearest centroid's name and distance. Ties go to the name that sorts first."""

    def squared_distance_sql(name: str) -> str:
        diffs = (
            f"({feature} - {value!r}D)"
            for feature, value in zip(FEATURE_EXPRESSIONS, centroids[name], strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    names = sorted(centroids)
    sq_distances = F.expr(f"array({', '.join(map(squared_distance_sql, names))})")
    min_sq_distance = F.array_min(sq_distances)
    return F.element_at(
        F.lit(names), F.array_position(sq_distances, min_sq_distance).cast("int")
    ), F.sqrt(min_sq_distance)


def _summarise_clusters(
    features_df: DataFrame, cluster: Column
) -> tuple[Centroids, dict[str, int]]:
    """Return the mean and a 64-bit membership hash for each non-empty cluster."""
    summaries = (
        features_df.groupBy(cluster.alias("cluster"))
        .agg(
            *alias_columns(
                mean=F.array(*map(F.avg, FEATURE_EXPRESSIONS)),
                members=F.bit_xor(F.xxhash64("customer_id")),
            )
        )
        .collect()  # One row per segment.
    )
    means = {row.cluster: row.mean for row in summaries}
    return means, {row.cluster: row.members for row in summaries}


def refine_segments(
    customer_mart: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each customer's ``cluster`` and ``distance`` to its centroid, and the iteration count.

    Each iteration moves the centroids to their cluster means and reassigns customers to the
    nearest one. Empty clusters keep their centroid. An iteration takes a single scan, which also
    computes the next means.
    """
    if max_iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    features_df = _standardise_features(customer_mart).persist()
    try:
        means, member_hashes = _summarise_clusters(features_df, F.col("rfm_segment"))
        centroids: Centroids = means or {"": [0.0] * len(FEATURE_EXPRESSIONS)}
        iterations, assignments_changed = 0, True
        while assignments_changed and iterations < max_iterations:
            iterations += 1
            centroids, previous_hashes = {**centroids, **means}, member_hashes
            cluster, distance = _nearest_centroid(centroids)
            means, member_hashes = _summarise_clusters(features_df, cluster)
            assignments_changed = member_hashes != previous_hashes
    finally:
        features_df.unpersist()
    return features_df.select(
        "customer_id",
        "rfm_segment",
        *alias_columns(cluster=cluster, distance=distance, rounds=F.lit(iterations)),
    )
