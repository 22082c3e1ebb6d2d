"""Entry points that run the quality gates and audits on a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from salesmart import model
from salesmart.plans.silver import refresh_silver
from salesmart.quality import audits, integrity, records
from salesmart.sources.folder import PREVIOUS_RUN_DATE, InputFolder, load_star_schema
from salesmart.sources.warehouse import Warehouse

LOAD_CUTOFF_DATES = (date(2023, 1, 15), PREVIOUS_RUN_DATE)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bronze-to-silver pass rate per table and the counts of anomalous mart rows."""
    return records.scorecard(load_star_schema(spark, data_dir).sharing_silver())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate raw ids, distinguishing exact duplicates, updates and late arrivals."""
    return audits.duplicates(load_star_schema(spark, data_dir))


def domain_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected categories, segments and statuses."""
    return audits.domains(load_star_schema(spark, data_dir).sharing_lines())


def discount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order line discounts and flag non-standard values."""
    return audits.discounts(load_star_schema(spark, data_dir))


def order_files_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in order landing files, and when each first appeared."""
    lines = InputFolder(spark, data_dir).read(model.LANDING_ORDERS_TABLE)
    return records.profile_json_fields(lines, declared=model.ORDERS.columns)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, matched, rejected and unknown rows for each foreign key."""
    return integrity.orphan_report(load_star_schema(spark, data_dir).sharing_silver())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart with the completed order lines, accounting for all dropped revenue."""
    return integrity.revenue_bridge(load_star_schema(spark, data_dir))


def rfm_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with a completed order but no row in the customer mart, with the reason."""
    return integrity.coverage_gaps(load_star_schema(spark, data_dir))


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced outside the allowed band around the current list price."""
    return audits.prices(load_star_schema(spark, data_dir))


def price_band_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold lines priced outside the band around the list price as of the order date."""
    return audits.prices_when_sold(load_star_schema(spark, data_dir))
