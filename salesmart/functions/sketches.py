"""Approximate aggregates that trade a small, known error for bounded memory."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch of 2**15 registers counts distinct values with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def hll_sketch(value: Column | str) -> Column:
    """Aggregate: build a mergeable HyperLogLog sketch of an integer or string column."""
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)


def approximate_quantiles(
    value: Column | str, probabilities: Iterable[float | Decimal]
) -> Column:
    """Aggregate: return an array with an observed value near each quantile; null if no values."""
    return F.percentile_approx(
        value, list(map(float, probabilities)), QUANTILE_ACCURACY
    )
