"""Audits for diagnosing failed quality checks, each run on a full star schema and its marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from salesmart import model
from salesmart.operators.frames import union_all
from salesmart.operators.star import StarSchema
from salesmart.quality import integrity, pricing, records


def duplicates(star: StarSchema) -> DataFrame:
    """Find duplicate ids in each of the five raw tables."""
    return union_all(
        records.find_duplicate_ids(star.bronze.read(entity.bronze), entity)
        for entity in model.ENTITIES
    )


def domains(star: StarSchema) -> DataFrame:
    """Check mart categories, RFM segments and raw order statuses against their accepted values."""
    raw_orders = star.bronze.read(model.ORDERS.bronze)
    findings = [
        records.check_accepted_values(
            star.revenue_mart, "category", model.CATEGORIES, all_required=True
        ),
        records.check_accepted_values(
            star.customer_mart, "rfm_segment", model.SEGMENTS
        ),
        records.check_accepted_values(raw_orders, "status", model.STATUSES),
    ]
    return union_all(findings)


def discounts(star: StarSchema) -> DataFrame:
    """Summarize discounts across all valid order lines, regardless of order status."""
    return records.summarize_discounts(star.items)


def prices(star: StarSchema) -> DataFrame:
    """Return the order lines that the quality gate flags as outside the price band."""
    return pricing.outside_current_band(star.joinable_items, star.products)


def prices_when_sold(star: StarSchema) -> DataFrame:
    """Return sold lines outside the price band as of the order date, ignoring later repricing."""
    return pricing.outside_band_when_sold(
        star.lines, star.bronze.read(model.PRODUCTS.bronze)
    )


AUDITS: Mapping[str, Callable[[StarSchema], DataFrame]] = {
    "pass-rates": records.pass_rates,
    "scorecard": records.scorecard,
    "duplicates": duplicates,
    "domains": domains,
    "discounts": discounts,
    "prices": prices,
    "prices-when-sold": prices_when_sold,
    "orphans": integrity.orphan_report,
    "coverage": integrity.coverage_gaps,
    "revenue": integrity.revenue_bridge,
}
